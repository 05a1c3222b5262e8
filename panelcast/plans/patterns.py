"""Pattern analysis jobs: autocorrelation, seasonality, series similarity and store effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.models.effects import fit_store_effects
from panelcast.models.neighbours import find_peers
from panelcast.models.shapes import cluster_shapes, compute_yearly_shapes
from panelcast.operators.diagnostics import autocorrelations, decompose
from panelcast.plans.inputs import RetailData
from panelcast.plans.results import zero_out_float_noise
from panelcast.spec import SALES


def lag_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales autocorrelation per series at each of the seven lags."""
    return zero_out_float_noise(autocorrelations(RetailData(spark, data_dir).panel))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series into trend, week-of-year seasonality and remainder."""
    return zero_out_float_noise(
        decompose(RetailData(spark, data_dir).panel.select(*SALES.columns))
    )


def seasonal_shape_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 6
) -> DataFrame:
    """Cluster series by yearly sales pattern, independent of scale."""
    return cluster_shapes(
        compute_yearly_shapes(RetailData(spark, data_dir).panel), clusters
    )


def similar_series(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each series' nearest neighbours in other stores by yearly pattern, for proxy history."""
    return find_peers(
        compute_yearly_shapes(RetailData(spark, data_dir).panel), count=count
    )


def store_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate store fixed effects on sales, controlling for department and date."""
    return zero_out_float_noise(fit_store_effects(RetailData(spark, data_dir).panel))
