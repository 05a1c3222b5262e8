"""Weighted blend of the two baselines, with the weight fitted per series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numeric import zero_if_negligible
from panelcast.operators.baselines import overall_mean, series_estimates
from panelcast.operators.split import Holdout
from panelcast.spec import SALES, PanelSpec


def blend_baselines(
    panel: DataFrame, holdout: Holdout, tuning: Holdout, spec: PanelSpec = SALES
) -> DataFrame:
    """Return the validation rows with their series' ``seasonal_weight`` and blended ``prediction``.

    The weight, between 0 and 1, minimises the squared error on the earlier ``tuning`` holdout and
    defaults to 0.5 if it cannot be estimated. A row with only one baseline uses that baseline, and
    a row with neither falls back to the overall training mean. Estimates for both cutoffs are
    computed in a single pass over each series.
    """
    tuning_preds, holdout_preds = (
        series_estimates(split.is_training(), spec) for split in (tuning, holdout)
    )
    estimates = panel.withColumns(
        {
            name: F.when(holdout.is_validation(), holdout_preds[name]).otherwise(
                tuning_preds[name]
            )
            for name in holdout_preds
        }
    ).filter(tuning.is_validation() | holdout.is_validation())

    naive, actual = F.col("naive"), F.col(spec.target)
    diff = F.col("seasonal") - naive
    tuning_diff = F.when(
        tuning.is_validation() & actual.isNotNull(), zero_if_negligible(diff)
    )
    sum_xy, sum_xx = (
        F.sum(tuning_diff * other).over(spec.series())
        for other in (actual - naive, tuning_diff)
    )
    raw_weight = F.coalesce(F.try_divide(sum_xy, sum_xx), F.lit(0.5))
    blend = naive + F.col("seasonal_weight") * diff
    fallback = overall_mean(panel.filter(holdout.is_training()), spec).scalar()
    return (
        estimates.withColumn(
            "seasonal_weight", F.least(F.greatest(raw_weight, F.lit(0.0)), F.lit(1.0))
        )
        .filter(holdout.is_validation())
        .withColumn("prediction", F.coalesce(blend, naive, fallback))
        .drop(*holdout_preds)
    )
