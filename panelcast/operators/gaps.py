"""Resample series to a regular weekly frequency so that row offsets correspond to weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import friday_of_week
from panelcast.spec import SALES, PanelSpec


def fill_weekly_gaps(panel: DataFrame, spec: PanelSpec = SALES) -> DataFrame:
    """Resample each series to one row per Friday, from its first week to its last.

    Rows are aligned to the Friday of their week, keeping the latest row per week. ``is_added``
    flags weeks that had no row. ``filled_sales`` is the target with missing values linearly
    interpolated, or filled with the nearest known value at either end of the series.
    Filling uses future values, so it suits descriptive analysis rather than backtests.

    Window functions find each row's previous and next observations, then the row is exploded into
    the missing weeks that follow it. This avoids building and joining a date spine.
    """
    window = spec.timeline()
    week, target = F.col("week"), F.col(spec.target)
    weekly_df = (
        panel.withColumn("week", friday_of_week(F.col(spec.date)))
        .withColumn(
            "next_week", F.coalesce(F.lead(week).over(window), F.date_add(week, 7))
        )
        .filter(F.col("next_week") > week)
        .withColumn(
            "known", F.when(target.isNotNull(), F.struct(week, target.alias("value")))
        )
        .withColumns(
            {
                "before": F.last("known", ignorenulls=True).over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "after": F.expr("lead(known) IGNORE NULLS").over(window),
            }
        )
    )
    offsets = F.sequence(F.lit(0), F.datediff("next_week", week) - 7, F.lit(7))
    resampled_df = weekly_df.withColumn("offset", F.explode(offsets))

    date = F.date_add(week, F.col("offset"))
    is_added = F.col("offset") > 0
    observed = F.when(~is_added, target)
    start = F.col("before.value")
    end = F.col("after.value")
    weight = F.datediff(date, "before.week") / F.datediff("after.week", "before.week")
    return resampled_df.select(
        *spec.keys,
        date.alias(spec.date),
        observed.alias(spec.target),
        F.coalesce(observed, start + (end - start) * weight, start, end).alias(
            "filled_sales"
        ),
        is_added.alias("is_added"),
    )
