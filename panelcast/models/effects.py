"""Store fixed effects on sales, controlling for department mix and the weeks a store was open.

Log sales are modelled as the sum of a department, a date and a store effect. Each iteration refits
the three in turn, holding the other two fixed (backfitting). The updates depend only on aggregates
over co-occurring pairs of levels, so the panel is read once. Each update is then the product of a
sparse matrix and the effects vector, computed with a join and a sum.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.keyed import lookup_join
from panelcast.spec import SALES
from panelcast.workspace import checkpoint, run_concurrently, create_local_df

FACTORS = ("dept", "date", "store")

# Id of an extra entry in the effects vector, fixed at 1 so that a matrix can add constant terms.
UNIT = -1

# Upper bounds on the size of an effect row and a level row in a join's hash table.
EFFECT_BYTES, LEVEL_BYTES = 64, 160


def fit_store_effects(panel: DataFrame, sweeps: int = 10) -> DataFrame:
    """Return each store's ``n_rows`` with positive sales and its ``effect``; effects sum to zero."""
    if sweeps < 1:
        raise ValueError(f"sweeps must be at least 1, got {sweeps}")
    spark = panel.sparkSession
    pairs = checkpoint(_aggregate_level_pairs(panel))
    levels = checkpoint(_aggregate_levels(pairs))
    n_levels = levels.count()
    terms = checkpoint(_build_update_terms(pairs, levels, n_levels * LEVEL_BYTES))
    update_matrices = run_concurrently(
        spark,
        lambda factor: checkpoint(_build_update_matrix(factor, terms, levels)),
        FACTORS,
    )

    # The vector is sparse: missing effects are 0.
    effects = create_local_df(spark, [(UNIT, 1.0)], "id bigint, effect double")
    target = F.col("target").alias("id")
    dot_product = F.sum(F.col("weight") * F.col("effect"))
    for _ in range(sweeps):
        for matrix in update_matrices:
            joined = lookup_join(
                matrix, effects, ["id"], "inner", n_levels * EFFECT_BYTES
            )
            effects = joined.groupBy(target).agg(dot_product.alias("effect"))
        effects = checkpoint(effects)

    stores = levels.filter(F.col("level.factor") == "store").join(effects, "id")
    centred = F.col("effect") - stores.agg(F.avg("effect")).scalar()
    return stores.select(
        F.col("level.value").alias("store"), "n_rows", centred.alias("effect")
    )


def _aggregate_level_pairs(panel: DataFrame) -> DataFrame:
    """Compute the row count ``n`` and log-sales sum ``log`` per (``level``, ``other``) pair."""

    def to_level(factor: str) -> Column:
        value = F.col(factor).cast("bigint").alias("value")
        return F.when(value.isNotNull(), F.struct(F.lit(factor).alias("factor"), value))

    pair_totals = (
        panel.filter(F.col(SALES.target) > 0)
        .withColumn("date", F.unix_date("date"))
        .groupingSets(list(combinations(FACTORS, 2)), *FACTORS)
        .agg(F.count("*").alias("n"), F.sum(F.log(SALES.target)).alias("log"))
    )
    first, middle, last = map(to_level, FACTORS)
    pair = F.coalesce(first, middle), F.coalesce(last, middle)
    symmetric_pairs = (
        F.struct(a.alias("level"), b.alias("other")) for a, b in (pair, pair[::-1])
    )
    return pair_totals.select(F.inline(F.array(*symmetric_pairs)), "n", "log")


def _aggregate_levels(pairs: DataFrame) -> DataFrame:
    """Compute each level's ``id``, ``n_rows`` and ``mean_log``. Its pairs count every row twice."""
    totals = pairs.groupBy("level").agg(
        (F.sum("n") / 2).cast("bigint").alias("n_rows"),
        (F.sum("log") / F.sum("n")).alias("mean_log"),
    )
    return totals.withColumn("id", F.monotonically_increasing_id())


def _build_update_terms(
    pairs: DataFrame, levels: DataFrame, size_bytes: int
) -> DataFrame:
    """Express each ``target`` effect as a weighted sum: mean log minus the mean of other effects."""
    factor = F.col("level.factor")
    targets = levels.withColumnRenamed("id", "target")
    other_ids = levels.select(F.col("level").alias("other"), "id")
    indexed_pairs = lookup_join(pairs, other_ids, ["other"], "inner", size_bytes)
    cross_terms = lookup_join(
        indexed_pairs, targets, ["level"], "inner", size_bytes
    ).select(factor, "target", "id", (-F.col("n") / F.col("n_rows")).alias("weight"))
    return cross_terms.union(targets.select(factor, "target", F.lit(UNIT), "mean_log"))


def _build_update_matrix(factor: str, terms: DataFrame, levels: DataFrame) -> DataFrame:
    """Build the matrix that refits one factor's effects and leaves all other entries unchanged."""
    unit = create_local_df(terms.sparkSession, [(UNIT,)], "id bigint")
    unchanged = levels.filter(F.col("level.factor") != factor).select("id").union(unit)
    refitted = terms.filter(F.col("factor") == factor).select("target", "id", "weight")
    return refitted.union(unchanged.select("id", "id", F.lit(1.0))).hint(
        "rebalance", "target"
    )
