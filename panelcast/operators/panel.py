"""Clean raw rows into a panel with unique, non-null keys and a finite or null target."""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.calendar import friday_on_or_after
from panelcast.functions.numeric import finite_or_null
from panelcast.operators.keyed import latest_per_key
from panelcast.spec import SALES, PanelSpec, require_columns

# A series is considered skewed at roughly PROBE_HITS / PROBE_RATE = 15,000 raw rows or more.
PROBE_RATE = 0.001
PROBE_HITS = 15

_EPOCH = dt.date(1970, 1, 1)


class PanelStats(NamedTuple):
    """Statistics of the raw input, used to plan jobs.

    ``days`` holds the distinct dates as ascending epoch days; its size is bounded by the date range.
    ``crowded`` is a sampled skew estimate, used only to choose between two equivalent plans.
    """

    days: list[int]
    crowded: bool

    def latest_dates(self, count: int) -> list[dt.date]:
        """Return up to ``count`` of the latest dates in ascending order."""
        return [
            _EPOCH + dt.timedelta(day)
            for day in self.days[max(len(self.days) - count, 0) :]
        ]


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that all columns are non-null, in a form that supports Parquet pushdown."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def drop_null_keys(df: DataFrame, spec: PanelSpec = SALES) -> DataFrame:
    """Drop rows with a null series key or date."""
    return df.filter(all_not_null(spec.row_key))


def clean_panel(
    df: DataFrame,
    spec: PanelSpec = SALES,
    order_cols: Sequence[str] = ("row_id",),
    crowded: bool | None = None,
) -> DataFrame:
    """Keep the latest row by ``order_cols`` for each non-null key, including its null values.

    Deduplication normally shares the shuffle and sort by series that features and baselines already
    need, so a job over raw rows shuffles once. That sends all duplicates of a key to one task, so
    skewed input (``crowded``) is deduplicated with an aggregate first, at the cost of a second
    shuffle. Both plans return the same rows. By default, ``has_skewed_series`` selects the plan.
    """
    require_columns(df, [*spec.columns, *order_cols])
    valid_df = drop_null_keys(df, spec).withColumn(
        spec.target, finite_or_null(F.col(spec.target))
    )
    if has_skewed_series(df, spec) if crowded is None else crowded:
        return latest_per_key(valid_df, spec.row_key, order_cols).drop(*order_cols)
    flagged_df = valid_df.withColumn("_superseded", is_superseded(spec, order_cols))
    return flagged_df.filter(~F.col("_superseded")).drop("_superseded", *order_cols)


def find_discarded_rows(
    df: DataFrame,
    spec: PanelSpec = SALES,
    id_col: str = "row_id",
    crowded: bool | None = None,
) -> DataFrame:
    """Return the raw rows that ``clean_panel`` drops, with a ``reason``. Row IDs must be unique."""
    null_key_df = df.filter(~all_not_null(spec.row_key))
    valid_df = drop_null_keys(df, spec)
    if has_skewed_series(df, spec) if crowded is None else crowded:
        latest_ids_df = valid_df.groupBy(*spec.row_key).agg(F.max(id_col).alias(id_col))
        superseded_df = valid_df.join(latest_ids_df, id_col, "left_anti")
    else:
        flagged_df = valid_df.withColumn("_superseded", is_superseded(spec, [id_col]))
        superseded_df = flagged_df.filter("_superseded").drop("_superseded")
    return null_key_df.withColumn("reason", F.lit("null_key")).unionByName(
        superseded_df.withColumn("reason", F.lit("superseded"))
    )


def is_superseded(spec: PanelSpec, order_cols: Sequence[str]) -> Column:
    """Flag rows that have a later row with the same key, by ``order_cols`` with nulls first."""
    next_date = F.lead(spec.date).over(spec.series().orderBy(spec.date, *order_cols))
    return next_date.eqNullSafe(F.col(spec.date))


def compute_panel_stats(df: DataFrame, spec: PanelSpec = SALES) -> PanelStats:
    """Collect the distinct dates and sample for skewed series in one scan of the key columns."""
    day, series = F.col("day"), F.col("series")
    sampled_key_hash = F.when(F.rand(seed=0) < PROBE_RATE, F.xxhash64(*spec.keys))
    days, max_sample_count = (
        drop_null_keys(df, spec)
        .select(
            F.unix_date(F.col(spec.date).cast("date")).alias("day"),
            sampled_key_hash.alias("series"),
        )
        .groupingSets([[day], [series]], day, series)
        .count()
        .agg(F.collect_set(day), F.max(F.when(series.isNotNull(), F.col("count"))))
        .first()
    )
    return PanelStats(sorted(days), crowded=(max_sample_count or 0) >= PROBE_HITS)


def has_skewed_series(df: DataFrame, spec: PanelSpec = SALES) -> bool:
    """Estimate whether any series has far more rows than it could have distinct dates."""
    return compute_panel_stats(df, spec).crowded


def validate_panel(df: DataFrame, spec: PanelSpec = SALES) -> None:
    """Raise ``ValueError`` unless every row has a unique, non-null key.

    Use this for inputs with no arrival order to deduplicate by.
    """
    require_columns(df, spec.columns)
    key_counts_df = df.groupBy(*spec.row_key).count()
    invalid_keys = key_counts_df.filter(
        (F.col("count") > 1) | ~all_not_null(spec.row_key)
    ).take(3)
    if invalid_keys:
        examples = [row.asDict() for row in invalid_keys]
        raise ValueError(
            f"Keys must be complete and unique, but the input has {examples}"
        )


def roll_up_weeks(transactions: DataFrame, spec: PanelSpec = SALES) -> DataFrame:
    """Sum transactions per series into weeks ending on Friday, with the row count as ``n_lines``.

    Weeks without transactions are omitted, and a week whose amounts are all missing has a null target.
    """
    week = friday_on_or_after(F.col(spec.date).cast("date")).alias(spec.date)
    return (
        drop_null_keys(transactions, spec)
        .groupBy(*spec.keys, week)
        .agg(
            F.sum(finite_or_null(F.col(spec.target))).alias(spec.target),
            F.count("*").alias("n_lines"),
        )
    )


def sum_series(
    panel: DataFrame, output_spec: PanelSpec, spec: PanelSpec = SALES
) -> DataFrame:
    """Sum the target to the coarser grain defined by ``output_spec``, such as store level."""
    return panel.groupBy(*output_spec.row_key).agg(
        F.sum(spec.target).alias(output_spec.target)
    )


def values_in_date_order(spec: PanelSpec = SALES) -> Column:
    """Return an aggregate that collects a series' targets into a date-sorted array, keeping nulls."""
    return F.sort_array(F.collect_list(F.struct(spec.date, spec.target)))[spec.target]
