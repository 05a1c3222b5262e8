"""Apply the change feed to the panel: inserts, full-row updates and retractions (deletes)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numeric import finite_or_null
from panelcast.operators.baselines import WEEK
from panelcast.operators.features import add_features, within_reach
from panelcast.operators.keyed import (
    latest_per_key,
    semi_join,
    deduplicate_by_key,
    split_by_bloom_filter,
)
from panelcast.operators.panel import all_not_null, is_superseded, drop_null_keys
from panelcast.spec import SALES, PanelSpec

# Ordering columns for deduplication: the highest-sorting message per row key is kept.
MESSAGE_ORDER = ("sent_at", "message_id")


def winning_messages(messages: DataFrame, spec: PanelSpec = SALES) -> DataFrame:
    """Return the latest message per non-null key, including retractions.

    Non-finite targets are set to null.
    """
    valid_df = drop_null_keys(messages, spec).withColumn(
        spec.target, finite_or_null(F.col(spec.target))
    )
    return latest_per_key(valid_df, spec.row_key, MESSAGE_ORDER)


def find_null_key_messages(messages: DataFrame, spec: PanelSpec = SALES) -> DataFrame:
    """Return messages with a null in any key column, deduplicated by ``message_id``."""
    return deduplicate_by_key(
        messages.filter(~all_not_null(spec.row_key)), ["message_id"]
    )


def filter_affected_weeks(
    df: DataFrame, latest_messages: DataFrame, spec: PanelSpec = SALES
) -> DataFrame:
    """Return the rows that match a message on series and ISO week, regardless of year."""
    week = F.weekofyear(spec.date).alias(WEEK)
    return semi_join(
        df.select("*", week), latest_messages.select(*spec.keys, week).distinct()
    ).drop(WEEK)


def _union_panel_and_messages(
    panel: DataFrame, latest_messages: DataFrame, spec: PanelSpec
) -> DataFrame:
    """Union the panel rows with the messages.

    ``retracted`` is null on panel rows, and ``_live`` flags the rows that remain after applying the
    messages. A union needs only the shuffle by series that callers already require, whereas a join
    on the full row key would add another.
    """
    combined_df = panel.unionByName(
        latest_messages.select(*panel.columns, "retracted"), allowMissingColumns=True
    )
    is_live = ~is_superseded(spec, ["retracted"]) & ~F.col("retracted").eqNullSafe(True)
    return combined_df.withColumn("_live", is_live)


def recompute_affected_features(
    panel: DataFrame,
    latest_messages: DataFrame,
    spec: PanelSpec = SALES,
    own_growth: bool = True,
) -> DataFrame:
    """Apply the messages and return the affected rows with recomputed features.

    Features only look back, so the affected rows start at each series' earliest message date.
    Other series are skipped, and older rows are used only within the feature lookback.
    """
    date, since = F.col(spec.date), F.col("_since")
    first_message_date = F.min(F.when(F.col("retracted").isNotNull(), date)).over(
        spec.series()
    )
    candidates_df, _ = split_by_bloom_filter(panel, latest_messages.select(*spec.keys))
    history_df = (
        _union_panel_and_messages(candidates_df, latest_messages, spec)
        .withColumn("_since", first_message_date)
        .filter(F.col("_live") & since.isNotNull())
        .transform(within_reach, since, spec)
        .select(*panel.columns, since)
    )
    return (
        add_features(history_df, spec, own_growth).filter(date >= since).drop("_since")
    )


def compute_profile_changes(
    panel: DataFrame, latest_messages: DataFrame, spec: PanelSpec = SALES
) -> DataFrame:
    """Compute the count and mean before and after the messages, per affected series and ISO week.

    ``emptied`` flags groups with no remaining rows. Only the panel rows returned by
    ``filter_affected_weeks`` are needed.
    """
    target = F.col(spec.target)
    is_panel_row = F.col("retracted").isNull()
    old_value = F.when(is_panel_row, target)
    new_value = F.when(F.col("_live"), target)
    return (
        _union_panel_and_messages(panel.select(*spec.columns), latest_messages, spec)
        .groupBy(*spec.keys, F.weekofyear(spec.date).alias(WEEK))
        .agg(
            F.count(old_value).alias("old_n"),
            F.avg(old_value).alias("old_mean"),
            F.count(new_value).alias("new_n"),
            F.avg(new_value).alias("new_mean"),
            (~F.bool_or("_live")).alias("emptied"),
            F.bool_or(~is_panel_row).alias("_touched"),
        )
        .filter("_touched")
        .drop("_touched")
    )
