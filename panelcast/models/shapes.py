"""Normalised yearly seasonal profiles (shapes) and their k-means clusters."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.spec import SALES, PanelSpec
from panelcast.workspace import checkpoint

MONTHS = 12


def _l2_norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def compute_yearly_shapes(panel: DataFrame, spec: PanelSpec = SALES) -> DataFrame:
    """Compute each series' ``shape``: its 12 monthly means, centred and scaled to unit L2 norm.

    Series with a missing month are dropped, as are near-constant series, where scaling would only
    amplify noise.
    """
    month = F.col("_month")
    target = F.col(spec.target)
    means = F.array(*(F.avg(F.when(month == i + 1, target)) for i in range(MONTHS)))
    return (
        panel.withColumn("_month", F.month(spec.date))
        .groupBy(*spec.keys)
        .agg(means.alias("means"))
        .withColumn(
            "centre", F.aggregate("means", F.lit(0.0), lambda acc, x: acc + x) / MONTHS
        )
        .withColumn("swings", F.transform("means", lambda mean: mean - F.col("centre")))
        .withColumn("length", _l2_norm(F.col("swings")))
        .filter(F.col("length") >= 1)
        .select(
            *spec.keys,
            F.transform("swings", lambda x: x / F.col("length")).alias("shape"),
        )
    )


def cluster_shapes(shapes: DataFrame, n_clusters: int = 6, seed: int = 42) -> DataFrame:
    """Replace ``shape`` with its k-means ``cluster_id`` and its ``distance`` to the centroid."""
    points = checkpoint(shapes).withColumn("features", array_to_vector("shape"))
    keys = [name for name in shapes.columns if name != "shape"]
    # MLlib can fail when k exceeds the number of distinct points.
    k = points.select("shape").distinct().limit(n_clusters).count()
    if k < 2:
        return points.select(
            *keys, F.lit(0).alias("cluster_id"), F.lit(0.0).alias("distance")
        )
    k_means = KMeans(k=k, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster_id")
    clustered = k_means.fit(points).transform(points)
    centroids = clustered.groupBy("cluster_id").agg(
        F.array(*(F.avg(F.col("shape")[month]) for month in range(MONTHS))).alias(
            "centre"
        )
    )
    offset = F.zip_with("shape", "centre", lambda x, y: x - y)
    # Safe to broadcast: there is only one centroid per cluster.
    return clustered.join(F.broadcast(centroids), "cluster_id").select(
        *keys, "cluster_id", _l2_norm(offset).alias("distance")
    )
