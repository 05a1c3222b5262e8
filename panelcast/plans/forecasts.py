"""Forecasting jobs for the baseline and per-series models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.models.additive import TrendSeason, forecast_each_series
from panelcast.models.blending import blend_baselines
from panelcast.models.pooling import forecast_new_series, split_store_forecasts
from panelcast.models.smoothing import fit_exponential_smoothing, naive_intervals
from panelcast.operators.baselines import (
    BASELINES,
    forecast_holdout,
    forecast_requests,
    last_values,
    mean_of_profile,
    fit_week_profile,
)
from panelcast.operators.split import (
    HOLDOUT_DATES,
    require_training_dates,
    build_rolling_holdouts,
)
from panelcast.plans.inputs import RetailData
from panelcast.plans.results import zero_out_float_noise
from panelcast.sources.tables import OutputFolder
from panelcast.spec import SALES


def _forecast_baseline(data: RetailData, holdout: int, model: str) -> DataFrame:
    split = data.holdout(holdout)
    return forecast_holdout(data.panel, split).select(
        *SALES.columns,
        F.col(BASELINES[model]).alias("prediction"),
        F.col(f"{model}_fallback").alias("used_fallback"),
    )


def forecast_naive(
    spark: SparkSession, data_dir: str, holdout: int = HOLDOUT_DATES
) -> DataFrame:
    """Forecast each holdout row using its series' last non-null training sales."""
    return _forecast_baseline(RetailData(spark, data_dir), holdout, "naive")


def forecast_seasonal(
    spark: SparkSession, data_dir: str, holdout: int = HOLDOUT_DATES
) -> DataFrame:
    """Forecast each holdout row using its series' mean training sales for that week of year."""
    return zero_out_float_noise(
        _forecast_baseline(RetailData(spark, data_dir), holdout, "seasonal")
    )


def series_last_value(
    spark: SparkSession,
    data_dir: str,
    holdout: int = HOLDOUT_DATES,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit the naive baseline and write ``last_values``, with each value's age at the cutoff."""
    data = RetailData(spark, data_dir)
    split = data.holdout(holdout)
    baseline_df = last_values(data.panel_where(split.is_training()))
    age_days = F.datediff(F.lit(split.cutoff), "last_date")
    return OutputFolder(spark, output_dir).write(
        "last_values", baseline_df.withColumn("age_days", age_days)
    )


def seasonal_profile(
    spark: SparkSession,
    data_dir: str,
    holdout: int = HOLDOUT_DATES,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit the seasonal baseline: mean training sales per series and week of year.

    Writes the ``profile`` and ``overall_mean`` tables used by ``forecast_from_profile``.
    """
    data = RetailData(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    split = data.holdout(holdout)
    profile_df = output.write(
        "profile",
        zero_out_float_noise(fit_week_profile(data.panel_where(split.is_training()))),
    )
    output.write("overall_mean", mean_of_profile(profile_df))
    return profile_df


def forecast_requested_weeks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit both baselines on the full history and write ``forecasts`` for the requested rows."""
    data = RetailData(spark, data_dir)
    forecasts_df = zero_out_float_noise(forecast_requests(data.panel, data.requests))
    return OutputFolder(spark, output_dir).write("forecasts", forecasts_df)


def forecast_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast requested series with no history using the same department in similar stores."""
    data = RetailData(spark, data_dir)
    return forecast_new_series(data.panel, data.requests, data.stores)


def forecast_top_down(
    spark: SparkSession, data_dir: str, holdout: int = HOLDOUT_DATES
) -> DataFrame:
    """Forecast store totals and allocate them to departments so that both levels reconcile.

    Department shares are computed from the last ``holdout`` dates before the cutoff.
    """
    data = RetailData(spark, data_dir)
    split, share_split = require_training_dates(
        build_rolling_holdouts(data.outline, holdout, 2), holdout
    )
    return split_store_forecasts(data.panel, split, share_split)


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute naive 80% prediction intervals for horizons 1 to 12, for sizing safety stock."""
    return zero_out_float_noise(naive_intervals(RetailData(spark, data_dir).panel))


def forecast_exponential_smoothing(
    spark: SparkSession, data_dir: str, holdout: int = HOLDOUT_DATES
) -> DataFrame:
    """Fit simple exponential smoothing with a separate smoothing parameter for each series."""
    data = RetailData(spark, data_dir)
    split = data.holdout(holdout)
    return zero_out_float_noise(
        fit_exponential_smoothing(data.panel_where(split.is_training()))
    )


def forecast_trend_season(
    spark: SparkSession, data_dir: str, holdout: int = HOLDOUT_DATES
) -> DataFrame:
    """Forecast holdout rows using a linear trend and yearly seasonality fitted per series.

    Series with less than a year of training sales get no prediction.
    """
    data = RetailData(spark, data_dir)
    split = data.holdout(holdout)
    return forecast_each_series(data.panel.select(*SALES.columns), split, TrendSeason())


def forecast_blend(
    spark: SparkSession, data_dir: str, holdout: int = HOLDOUT_DATES
) -> DataFrame:
    """Forecast holdout rows with a baseline blend tuned per series on the preceding window."""
    data = RetailData(spark, data_dir)
    split, tuning_split = require_training_dates(
        build_rolling_holdouts(data.outline, holdout, 2), holdout
    )
    return zero_out_float_noise(
        blend_baselines(data.panel.select(*SALES.columns), split, tuning_split)
    )
