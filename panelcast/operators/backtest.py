"""Evaluation beyond a single holdout: multi-fold backtests, one-step models and planner accuracy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.metrics import METRICS, mae
from panelcast.functions.numeric import ZERO_TOLERANCE, finite_or_null
from panelcast.operators.baselines import BASELINES, overall_mean, series_estimates
from panelcast.operators.evaluation import (
    REPORT_DECIMALS,
    STANDARD_METRICS,
    pair_with_actuals,
    score_models,
)
from panelcast.operators.features import add_lag_features, add_rolling_features
from panelcast.operators.keyed import latest_per_key, lookup_join
from panelcast.operators.panel import drop_null_keys
from panelcast.operators.split import Holdout
from panelcast.spec import SALES, PanelSpec

# Maps each one-step model to the feature column used as its forecast.
ONE_STEP_MODELS = {
    "previous_row": "lag_1",
    "mean_of_4": "rolling_mean_4",
    "previous_year": "lag_52",
}


def backtest_baselines(
    panel: DataFrame, folds: Sequence[Holdout], spec: PanelSpec = SALES
) -> DataFrame:
    """Score both baselines on each of several disjoint holdouts, numbered from 1.

    All folds are computed in a single pass over the series, so the panel is neither copied nor
    shuffled per fold. Folds without training values or scored rows are omitted.
    """
    if not folds:
        raise ValueError(
            "A backtest needs at least one fold, but the panel has no dates"
        )
    training_means = panel.agg(
        F.array(
            *(F.avg(F.when(fold.is_training(), F.col(spec.target))) for fold in folds)
        )
    ).scalar()

    def forecast_fold(fold_id: int, fold: Holdout) -> Column:
        estimates = series_estimates(fold.is_training(), spec)
        fields = {"fold": F.lit(fold_id), "cutoff": F.lit(fold.cutoff), **estimates}
        forecast = F.struct(*(value.alias(name) for name, value in fields.items()))
        return F.when(fold.is_validation(), forecast)

    forecasts = [
        forecast_fold(fold_id, fold) for fold_id, fold in enumerate(folds, start=1)
    ]
    predictions = (
        panel.select(spec.target, F.coalesce(*forecasts).alias("forecast"))
        .select(spec.target, "forecast.*")
        .withColumn("fallback", F.element_at(training_means, F.col("fold")))
        .filter(F.col("fallback").isNotNull())
        .withColumns(
            {column: F.coalesce(name, "fallback") for name, column in BASELINES.items()}
        )
    )
    return score_models(
        predictions,
        BASELINES,
        ["fold", "cutoff"],
        actual=spec.target,
        decimals=REPORT_DECIMALS,
    )


def score_one_step_models(
    panel: DataFrame, holdout: Holdout, spec: PanelSpec = SALES
) -> DataFrame:
    """Score one-step-ahead baselines that, like the boosted model, can use all previous rows."""
    features = add_rolling_features(
        add_lag_features(panel, spec, lags=(1, 52)), spec, widths=(4,)
    )
    fallback = overall_mean(panel.filter(holdout.is_training()), spec).scalar()
    predictions = features.filter(holdout.is_validation()).withColumns(
        {column: F.coalesce(column, fallback) for column in ONE_STEP_MODELS.values()}
    )
    return score_models(
        predictions, ONE_STEP_MODELS, actual=spec.target, decimals=REPORT_DECIMALS
    )


def score_prediction_intervals(
    intervals: DataFrame, validation: DataFrame, spec: PanelSpec = SALES
) -> DataFrame:
    """Compute the shares of actuals below, above and within their interval for each ``horizon``.

    A series' first non-null validation value is matched to its interval for horizon 1, and so on.
    """
    actual = F.col(spec.target)
    lower = F.col("lower_bound")
    upper = F.col("upper_bound")
    observed = validation.filter(actual.isNotNull())
    actuals = observed.withColumn("horizon", F.row_number().over(spec.timeline()))
    below = actual < lower - ZERO_TOLERANCE
    above = actual > upper + ZERO_TOLERANCE
    conditions = {
        "share_below": below,
        "share_above": above,
        "coverage": ~(below | above),
    }
    # The aggregates already skip null intervals. Filtering them out would recompute each interval.
    return (
        intervals.join(actuals, [*spec.keys, "horizon"])
        .groupBy("horizon")
        .agg(
            F.count(lower).alias("scored_rows"),
            *(
                F.avg(condition.cast("int")).alias(name)
                for name, condition in conditions.items()
            ),
            F.avg(upper - lower).alias("mean_width"),
        )
        .filter(F.col("scored_rows") > 0)
    )


def filter_valid_plans(plans: DataFrame, spec: PanelSpec = SALES) -> DataFrame:
    """Keep plans with non-null keys and a finite amount that were issued before the week closed."""
    is_on_time = F.col("issued_on") < F.col(spec.date)
    return drop_null_keys(plans, spec).filter(
        is_on_time & finite_or_null(F.col("planned_sales")).isNotNull()
    )


def score_planners(
    plans: DataFrame, panel: DataFrame, spec: PanelSpec = SALES
) -> DataFrame:
    """Score each planner's latest valid plan per row. Planners with no actuals get null metrics."""
    latest_plans = latest_per_key(
        filter_valid_plans(plans, spec),
        ["planner", *spec.row_key],
        ["issued_on", "plan_id"],
    )
    actual = F.col(spec.target)
    planned = F.col("planned_sales")
    return (
        pair_with_actuals(latest_plans, panel, spec)
        .groupBy("planner")
        .agg(
            F.count("*").alias("n_plans"),
            F.count(actual).alias("scored_rows"),
            *(
                F.round(METRICS[name](actual, planned), REPORT_DECIMALS).alias(name)
                for name in STANDARD_METRICS
            ),
        )
    )


def planner_value_added(
    plans: DataFrame, panel: DataFrame, spec: PanelSpec = SALES
) -> DataFrame:
    """Compute forecast value added over a naive benchmark, per planner and lead time.

    The benchmark is the last value observed before the plan was issued. Every valid plan counts,
    including revisions, because each was a decision at its lead time. A single join attaches the
    series' history, which provides both the actual and the benchmark.
    """
    observed = panel.filter(F.col(spec.target).isNotNull())
    weeks = F.sort_array(F.collect_list(F.struct(spec.date, spec.target)))
    histories = observed.groupBy(*spec.keys).agg(
        weeks[spec.date].alias("dates"), weeks[spec.target].alias("values")
    )
    planned_week_pos = F.array_position("dates", F.col(spec.date)).cast("int")
    n_closed_weeks = F.size(F.filter("dates", lambda date: date < F.col("issued_on")))
    scored = lookup_join(
        filter_valid_plans(plans, spec), histories, spec.keys, "inner"
    ).withColumns(
        {
            spec.target: F.get("values", planned_week_pos - 1),
            "benchmark": F.get("values", n_closed_weeks - 1),
        }
    )
    lead_weeks = (
        F.ceil(F.datediff(spec.date, "issued_on") / 7).cast("int").alias("lead_weeks")
    )
    actual = F.col(spec.target)
    return (
        scored.dropna(subset=[spec.target, "benchmark"])
        .groupBy("planner", lead_weeks)
        .agg(
            F.count("*").alias("scored_rows"),
            mae(actual, F.col("planned_sales")).alias("plan_mae"),
            mae(actual, F.col("benchmark")).alias("naive_mae"),
        )
        .withColumn("value_added", F.col("naive_mae") - F.col("plan_mae"))
    )
