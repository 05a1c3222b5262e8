"""Forecast accuracy jobs: errors by store, horizon, series, season and planning team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.models.smoothing import naive_intervals
from panelcast.operators import backtest, contrasts
from panelcast.operators.baselines import BASELINES, forecast_holdout
from panelcast.operators.evaluation import (
    STANDARD_METRICS,
    best_model_per_series,
    largest_misses,
    score_by_holiday,
    score_models,
)
from panelcast.operators.split import HOLDOUT_DATES, build_rolling_holdouts
from panelcast.plans.inputs import RetailData
from panelcast.plans.results import zero_out_float_noise
from panelcast.spec import SALES


def _baseline_forecasts(spark: SparkSession, data_dir: str, holdout: int) -> DataFrame:
    data = RetailData(spark, data_dir)
    split = data.holdout(holdout)
    return forecast_holdout(data.panel, split).withColumn("horizon", split.horizon())


def errors_by_store(
    spark: SparkSession, data_dir: str, holdout: int = HOLDOUT_DATES
) -> DataFrame:
    """Compare both baselines' accuracy and bias across stores."""
    forecasts = _baseline_forecasts(spark, data_dir, holdout)
    return zero_out_float_noise(
        score_models(
            forecasts, BASELINES, ["store"], metrics=[*STANDARD_METRICS, "bias"]
        )
    )


def scaled_errors_by_store(
    spark: SparkSession, data_dir: str, holdout: int = HOLDOUT_DATES
) -> DataFrame:
    """Compare stores by scale-free WAPE and MASE, since a few near-zero actuals distort MAPE."""
    data = RetailData(spark, data_dir)
    split = data.holdout(holdout)
    forecasts = forecast_holdout(contrasts.add_naive_scale(data.panel, split), split)
    return zero_out_float_noise(
        contrasts.compute_scale_free_errors(forecasts, BASELINES, ["store"])
    )


def baseline_significance(
    spark: SparkSession, data_dir: str, holdout: int = HOLDOUT_DATES
) -> DataFrame:
    """Test the seasonal vs. naive loss differential for significance, clustering by store."""
    forecasts = _baseline_forecasts(spark, data_dir, holdout)
    return contrasts.compute_loss_differential(
        forecasts, BASELINES["seasonal"], BASELINES["naive"], "store"
    )


def errors_by_horizon(
    spark: SparkSession, data_dir: str, holdout: int = HOLDOUT_DATES
) -> DataFrame:
    """Compute both baselines' error metrics at each forecast horizon."""
    forecasts = _baseline_forecasts(spark, data_dir, holdout)
    scores = score_models(forecasts, BASELINES, ["date", "horizon"])
    return scores.select("date", "model", "horizon", "scored_rows", *STANDARD_METRICS)


def best_baseline_per_series(
    spark: SparkSession, data_dir: str, holdout: int = HOLDOUT_DATES
) -> DataFrame:
    """Choose the better baseline for each store and department."""
    return zero_out_float_noise(
        best_model_per_series(_baseline_forecasts(spark, data_dir, holdout), BASELINES)
    )


def largest_forecast_misses(
    spark: SparkSession, data_dir: str, holdout: int = HOLDOUT_DATES, count: int = 10
) -> DataFrame:
    """Return each store's ``count`` largest seasonal forecast errors, which dominate its RMSE."""
    forecasts = _baseline_forecasts(spark, data_dir, holdout)
    seasonal = forecasts.withColumnRenamed(BASELINES["seasonal"], "prediction")
    top_errors = largest_misses(seasonal, ["store"], count)
    return zero_out_float_noise(
        top_errors.select(
            "store", "miss_rank", "dept", "date", SALES.target, "prediction", "error"
        )
    )


def rolling_origin_backtest(
    spark: SparkSession, data_dir: str, holdout: int = HOLDOUT_DATES, folds: int = 4
) -> DataFrame:
    """Backtest the baselines at successive cutoffs so that the comparison covers several seasons.

    Fold 1 is the most recent, and each fold trains only on data before its cutoff.
    """
    data = RetailData(spark, data_dir)
    splits = build_rolling_holdouts(data.outline, holdout, folds)
    scores = backtest.backtest_baselines(data.panel, splits)
    return scores.select("fold", "model", "cutoff", "scored_rows", *STANDARD_METRICS)


def one_step_comparison(
    spark: SparkSession, data_dir: str, holdout: int = HOLDOUT_DATES
) -> DataFrame:
    """Score one-step-ahead baselines as a fair benchmark for the tree models."""
    data = RetailData(spark, data_dir)
    split = data.holdout(holdout)
    return backtest.score_one_step_models(data.panel, split)


def score_sales_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each planning team's latest valid plans against actual sales."""
    data = RetailData(spark, data_dir)
    return backtest.score_planners(data.plans, data.panel_spanning(data.plans))


def plan_value_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute planners' value added over a naive forecast as of the issue date, by lead time."""
    data = RetailData(spark, data_dir)
    return zero_out_float_noise(backtest.planner_value_added(data.plans, data.panel))


def holiday_weighted_errors(
    spark: SparkSession,
    data_dir: str,
    holdout: int = HOLDOUT_DATES,
    holiday_weight: float = 5.0,
) -> DataFrame:
    """Score both baselines with extra weight on holiday weeks, when errors are most costly."""
    forecasts = _baseline_forecasts(spark, data_dir, holdout)
    return score_by_holiday(forecasts, BASELINES, holiday_weight)


def interval_calibration(
    spark: SparkSession, data_dir: str, holdout: int = HOLDOUT_DATES
) -> DataFrame:
    """Measure holdout coverage of the 80% prediction intervals fitted at the cutoff, by horizon.

    Safety stock is based on these intervals, so ``share_above`` is the implied stockout rate.
    """
    data = RetailData(spark, data_dir)
    split = data.holdout(holdout)
    train, validation = map(
        data.panel_where, (split.is_training(), split.is_validation())
    )
    return backtest.score_prediction_intervals(
        naive_intervals(train, horizons=holdout), validation
    )
