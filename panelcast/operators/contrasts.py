"""Scale-free error metrics and significance tests for comparing forecast models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.metrics import wape
from panelcast.functions.numeric import zero_if_negligible
from panelcast.operators.split import Holdout
from panelcast.spec import SALES, PanelSpec

NAIVE_SCALE_COLUMN = "typical_step"

# Maps each loss function to the exponent applied to the absolute error.
LOSSES = {"absolute": 1, "squared": 2}


def add_naive_scale(
    panel: DataFrame, holdout: Holdout, spec: PanelSpec = SALES
) -> DataFrame:
    """Add the MASE scale: each series' mean absolute change between consecutive training rows."""
    abs_diff = F.abs(F.col(spec.target) - F.lag(spec.target).over(spec.timeline()))
    diffs_df = panel.withColumn(
        NAIVE_SCALE_COLUMN, F.when(holdout.is_training(), abs_diff)
    )
    return diffs_df.withColumn(
        NAIVE_SCALE_COLUMN, F.avg(NAIVE_SCALE_COLUMN).over(spec.series())
    )


def compute_scale_free_errors(
    df: DataFrame,
    models: Mapping[str, str],
    group_cols: Sequence[str],
    actual_col: str = SALES.target,
) -> DataFrame:
    """Compute ``wape`` and the mean absolute scaled error (``mase``) per group and model.

    ``mase`` divides each absolute error by its series' naive scale (Hyndman and Koehler, 2006), so
    a value below 1 beats the in-sample one-step naive forecast. It only covers rows whose series
    varied during training; ``scaled_rows`` counts them.
    """
    predictions = [F.col(column).alias(name) for name, column in models.items()]
    actual = F.col(actual_col)
    prediction = F.col("prediction")
    scaled_error = F.try_divide(F.abs(prediction - actual), F.col(NAIVE_SCALE_COLUMN))
    return (
        df.dropna(subset=actual_col)
        .unpivot(
            [*group_cols, actual_col, NAIVE_SCALE_COLUMN],
            predictions,
            "model",
            "prediction",
        )
        .groupBy(*group_cols, "model")
        .agg(
            F.count("*").alias("scored_rows"),
            wape(actual, prediction).alias("wape"),
            F.count(scaled_error).alias("scaled_rows"),
            F.avg(scaled_error).alias("mase"),
        )
    )


def compute_loss_differential(
    df: DataFrame,
    challenger_col: str,
    baseline_col: str,
    cluster_col: str,
    *,
    actual_col: str = SALES.target,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute the mean per-row loss differential (baseline minus challenger) for each ``loss``.

    Errors within a cluster, such as a store, are correlated, so the ``standard_error`` of
    ``mean_lead`` is cluster-robust (Liang and Zeger, 1986). It is null with a single cluster.
    ``is_clear`` flags a statistically significant difference in either direction; the test needs
    a few dozen clusters to be reliable.
    """
    challenger_error, baseline_error = (
        F.abs(F.col(name) - F.col(actual_col))
        for name in (challenger_col, baseline_col)
    )
    loss_diffs = (
        F.sum(baseline_error**power - challenger_error**power).alias(name)
        for name, power in LOSSES.items()
    )
    size = F.col("size")
    diff = F.col("lead")
    mean = F.sum("lead") / F.sum("size")
    # Expand Var(diff - mean * size) algebraically to avoid a second pass.
    variance = (
        F.var_samp(diff)
        - 2 * mean * F.covar_samp(diff, size)
        + mean**2 * F.var_samp(size)
    )
    margin_of_error = NormalDist().inv_cdf((1 + confidence) / 2) * F.col(
        "standard_error"
    )
    return (
        df.dropna(subset=actual_col)
        .groupBy(cluster_col)
        .agg(F.count("*").alias("size"), *loss_diffs)
        .unpivot("size", list(LOSSES), "loss", "lead")
        .groupBy("loss")
        .agg(
            F.count("*").alias(f"n_{cluster_col}s"),
            F.sum(size).alias("scored_rows"),
            zero_if_negligible(mean).alias("mean_lead"),
            (F.sqrt(F.abs(variance) * F.count("*")) / F.sum(size)).alias(
                "standard_error"
            ),
        )
        .withColumn("is_clear", (F.abs("mean_lead") > margin_of_error).eqNullSafe(True))
    )
