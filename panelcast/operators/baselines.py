"""Naive and seasonal baseline forecasts, used as benchmarks for other models.

The naive baseline repeats a series' last non-null value. The seasonal baseline uses the series'
mean for the same ISO week across all training years. When a series has no such value, both fall
back to the global mean of the training data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.keyed import lookup_join
from panelcast.operators.split import Holdout
from panelcast.spec import SALES, PanelSpec
from panelcast.workspace import checkpoint

# Maps each model name to its prediction column.
BASELINES = {"naive": "naive_prediction", "seasonal": "seasonal_prediction"}

# Display labels for the same models in comparison reports.
BASELINE_LABELS = {
    "Naive (last value)": "naive_prediction",
    "Seasonal (same week last year)": "seasonal_prediction",
}

WEEK = "week_of_year"


def overall_mean(train: DataFrame, spec: PanelSpec = SALES) -> DataFrame:
    """Return a single-row DataFrame with the fallback forecast, ``overall_mean``."""
    return train.agg(F.avg(spec.target).alias("overall_mean"))


def last_values(train: DataFrame, spec: PanelSpec = SALES) -> DataFrame:
    """Fit the naive baseline: ``last_sales`` and ``last_date`` per series, ignoring null targets."""
    non_null_df = train.filter(F.col(spec.target).isNotNull())
    return non_null_df.groupBy(*spec.keys).agg(*_last_value(spec.date, spec.target))


def fit_week_profile(train: DataFrame, spec: PanelSpec = SALES) -> DataFrame:
    """Fit the seasonal baseline: ``n_values`` and ``mean_sales`` per series and ISO week."""
    week = F.weekofyear(spec.date).alias(WEEK)
    return train.groupBy(*spec.keys, week).agg(*_week_statistics(spec))


def mean_of_profile(profile: DataFrame) -> DataFrame:
    """Compute ``overall_mean`` from ``fit_week_profile`` output without rescanning the data."""
    return profile.agg(_pooled_mean().alias("overall_mean"))


def _last_value(date_col: str, value_col: str) -> list[Column]:
    return [
        F.max(date_col).alias("last_date"),
        F.max_by(value_col, date_col).alias("last_sales"),
    ]


def _week_statistics(spec: PanelSpec) -> list[Column]:
    return [
        F.count(spec.target).alias("n_values"),
        F.avg(spec.target).alias("mean_sales"),
    ]


def _pooled_mean() -> Column:
    return F.try_divide(
        F.sum(F.col("mean_sales") * F.col("n_values")), F.sum("n_values")
    )


def naive_forecast(
    train: DataFrame, rows: DataFrame, spec: PanelSpec = SALES
) -> DataFrame:
    """Add the naive ``prediction`` and ``used_fallback`` to rows with series keys."""
    fitted_df = last_values(train, spec).select(
        *spec.keys, F.col("last_sales").alias("prediction")
    )
    return _with_fallback(
        lookup_join(rows, fitted_df, spec.keys), overall_mean(train, spec)
    )


def seasonal_forecast(
    train: DataFrame, rows: DataFrame, spec: PanelSpec = SALES
) -> DataFrame:
    """Add the seasonal ``prediction`` and ``used_fallback`` to rows with series keys and a date."""
    return forecast_from_profile(
        fit_week_profile(train, spec), overall_mean(train, spec), rows, spec
    )


def forecast_from_profile(
    profile: DataFrame, mean_df: DataFrame, rows: DataFrame, spec: PanelSpec = SALES
) -> DataFrame:
    """Like ``seasonal_forecast``, using stored ``fit_week_profile`` and ``overall_mean`` output."""
    fitted_df = profile.select(
        *spec.keys, F.col(WEEK).alias("_week"), F.col("mean_sales").alias("prediction")
    )
    with_week_df = rows.withColumn("_week", F.weekofyear(spec.date))
    return _with_fallback(
        lookup_join(with_week_df, fitted_df, [*spec.keys, "_week"]).drop("_week"),
        mean_df,
    )


def series_estimates(is_training: Column, spec: PanelSpec = SALES) -> dict[str, Column]:
    """Return both baselines as window expressions over the rows matching ``is_training``.

    This forecasts the panel's own rows without a join and with only the shuffle by series key.
    Each estimate is null where the fallback applies.
    """
    value = F.when(is_training, F.col(spec.target))
    week_window = Window.partitionBy(*spec.keys, F.weekofyear(spec.date))
    return {
        "naive": F.max_by(value, F.when(value.isNotNull(), F.col(spec.date))).over(
            spec.series()
        ),
        "seasonal": F.avg(value).over(week_window),
    }


def forecast_holdout(
    panel: DataFrame, holdout: Holdout, spec: PanelSpec = SALES
) -> DataFrame:
    """Return validation rows with ``<model>_prediction`` and ``<model>_fallback`` per baseline.

    The baselines are fitted on training rows only, so validation values cannot leak into them.
    """
    estimates = series_estimates(holdout.is_training(), spec)
    holdout_weeks = {date.isocalendar().week for date in holdout.dates}
    # Filter to the holdout's ISO weeks before the seasonal window, which needs another sort.
    predictions_df = (
        panel.withColumn(BASELINES["naive"], estimates["naive"])
        .filter(F.weekofyear(spec.date).isin(holdout_weeks))
        .withColumn(BASELINES["seasonal"], estimates["seasonal"])
    )
    mean_df = overall_mean(panel.filter(holdout.is_training()), spec)
    return _with_fallbacks(predictions_df.filter(holdout.is_validation()), mean_df)


def forecast_requests(
    train: DataFrame, rows: DataFrame, spec: PanelSpec = SALES
) -> DataFrame:
    """Add the same columns as ``forecast_holdout`` to any rows with series keys and a date.

    Both baselines are fitted in one pass into a lookup table with one row per series.
    """
    weekly_stats_df = (
        train.filter(F.col(spec.target).isNotNull())
        .groupBy(*spec.keys, F.weekofyear(spec.date).alias(WEEK))
        .agg(*_week_statistics(spec), *_last_value(spec.date, spec.target))
    )
    fitted_df = checkpoint(
        weekly_stats_df.groupBy(*spec.keys).agg(
            *_last_value("last_date", "last_sales"),
            F.map_from_entries(F.collect_list(F.struct(WEEK, "mean_sales"))).alias(
                "week_means"
            ),
            F.sum("n_values").alias("n_values"),
            _pooled_mean().alias("mean_sales"),
        )
    )
    models_df = fitted_df.select(
        *spec.keys, F.struct("last_sales", "week_means").alias("_fit")
    )
    predictions_df = lookup_join(rows, models_df, spec.keys).withColumns(
        {
            BASELINES["naive"]: F.col("_fit.last_sales"),
            BASELINES["seasonal"]: F.try_element_at(
                "_fit.week_means", F.weekofyear(spec.date)
            ),
        }
    )
    return _with_fallbacks(predictions_df.drop("_fit"), mean_of_profile(fitted_df))


def _with_fallbacks(rows: DataFrame, mean_df: DataFrame) -> DataFrame:
    for model, prediction_col in BASELINES.items():
        rows = _with_fallback(rows, mean_df, prediction_col, f"{model}_fallback")
    return rows


def _with_fallback(
    rows: DataFrame,
    mean_df: DataFrame,
    prediction_col: str = "prediction",
    flag_col: str = "used_fallback",
) -> DataFrame:
    fallback = mean_df.select("overall_mean").scalar()
    return rows.withColumns(
        {
            prediction_col: F.coalesce(prediction_col, fallback),
            flag_col: F.isnull(prediction_col),
        }
    )
