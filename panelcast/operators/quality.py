"""Data quality checks for the assumptions that features and joins rely on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import FRIDAY
from panelcast.functions.numeric import finite_or_null
from panelcast.operators.features import add_rolling_features
from panelcast.operators.panel import all_not_null
from panelcast.spec import SALES, PanelSpec


def _sum_if(value: Column, condition: Column) -> Column:
    return F.sum(F.when(condition, value).otherwise(0))


def audit_raw_rows(
    df: DataFrame, group_col: str = "store", spec: PanelSpec = SALES
) -> DataFrame:
    """Count null keys, duplicates, null/zero/negative targets and non-Friday dates per group.

    ``group_col`` must be a key column. ``surplus_rows`` counts duplicates beyond the first row of
    each key. ``conflicting_keys`` counts keys whose duplicates have different target values,
    treating null as distinct from any number.
    """
    target = finite_or_null(F.col(spec.target))
    row_count = F.col("copies")
    per_key = df.groupBy(*spec.row_key).agg(
        F.count("*").alias("copies"),
        F.count_if(target.isNull()).alias("nulls"),
        F.count_if(target == 0).alias("zeros"),
        F.count_if(target < 0).alias("negatives"),
        (F.min(target) < F.max(target)).alias("amounts_differ"),
    )
    has_valid_key = all_not_null(spec.row_key)
    has_conflict = F.col("amounts_differ") | F.col("nulls").between(1, row_count - 1)
    return per_key.groupBy(group_col).agg(
        F.sum(row_count).alias("n_rows"),
        _sum_if(row_count, ~has_valid_key).alias("null_key_rows"),
        _sum_if(row_count - 1, has_valid_key).alias("surplus_rows"),
        F.count_if(has_valid_key & has_conflict).alias("conflicting_keys"),
        F.sum("nulls").alias("null_sales_rows"),
        F.sum("zeros").alias("zero_sales_rows"),
        F.sum("negatives").alias("negative_sales_rows"),
        _sum_if(row_count, F.weekday(spec.date) != FRIDAY).alias("off_friday_rows"),
    )


def describe_series(
    panel: DataFrame, latest_date: dt.date | None, spec: PanelSpec = SALES
) -> DataFrame:
    """Summarise each series' date range, irregular intervals and longest consecutive weekly run."""
    series_window = spec.timeline()
    date, step_days = F.col(spec.date), F.col("step")
    run_start = F.max(F.when(~step_days.eqNullSafe(7), date)).over(
        series_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        panel.withColumn("step", F.datediff(date, F.lag(date).over(series_window)))
        .withColumn("run_days", F.datediff(date, run_start))
        .groupBy(*spec.keys)
        .agg(
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(spec.target)).alias("null_sales_rows"),
            F.count_if(step_days != 7).alias("irregular_steps"),
            F.max(step_days).alias("longest_step_days"),
            (F.max("run_days") / 7 + 1).cast("bigint").alias("longest_run_rows"),
            (F.max(date) == F.lit(latest_date)).alias("is_current"),
        )
    )


def audit_joins(
    sales: DataFrame, stores: DataFrame, covariates: DataFrame
) -> DataFrame:
    """Report per-store join coverage of sales against the stores and covariates tables.

    The three tables are unioned and aggregated rather than joined, so partial aggregation
    collapses duplicate keys from any table before the shuffle.
    """
    source = F.col("source")
    join_keys = (
        sales.select("store", "date", F.lit("sales").alias("source"))
        .unionByName(
            covariates.select("store", "date", F.lit("covariates").alias("source"))
        )
        .unionByName(
            stores.select("store", F.lit("stores").alias("source")),
            allowMissingColumns=True,
        )
    )
    per_week = (
        join_keys.filter(F.col("store").isNotNull())
        .groupBy("store", "date")
        .agg(
            F.count_if(source == "sales").alias("sold"),
            F.bool_or((source == "covariates") & F.col("date").isNotNull()).alias(
                "covered"
            ),
            F.bool_or(source == "stores").alias("listed"),
        )
    )
    sales_row_count = F.col("sold")
    has_covariates = F.col("covered")
    return per_week.groupBy("store").agg(
        F.bool_or("listed").alias("in_stores"),
        F.sum(sales_row_count).alias("sales_rows"),
        _sum_if(sales_row_count, ~has_covariates).alias("rows_without_covariates"),
        F.count_if(has_covariates).alias("covariate_weeks"),
        F.count_if(has_covariates & (sales_row_count == 0)).alias(
            "weeks_without_sales"
        ),
    )


def find_anomalies(
    panel: DataFrame,
    spec: PanelSpec = SALES,
    *,
    window_size: int = 26,
    min_periods: int = 12,
    z_threshold: float = 4.0,
) -> DataFrame:
    """Return rows whose absolute rolling z-score exceeds ``z_threshold``.

    The z-score uses the preceding ``window_size`` rows. The standard deviation is floored at 1 so
    that a tiny change in a constant series is not flagged.
    """
    mean_col = f"rolling_mean_{window_size}"
    std_col = f"rolling_std_{window_size}"
    non_null_count = F.count(spec.target).over(
        spec.timeline().rowsBetween(-window_size, -1)
    )
    z_score = (F.col(spec.target) - F.col(mean_col)) / F.greatest(std_col, F.lit(1.0))
    return (
        add_rolling_features(panel, spec, widths=(window_size,))
        .withColumn("score", F.when(non_null_count >= min_periods, z_score))
        .filter(F.abs("score") > z_threshold)
        .select(*spec.columns, mean_col, std_col, "score")
    )
