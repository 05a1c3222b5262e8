"""Calendar-based lag features and cross-series features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from panelcast.functions.numeric import zero_if_negligible
from panelcast.operators.features import LAGS, WIDTHS, require_positive
from panelcast.operators.keyed import lookup_join
from panelcast.spec import SALES, PanelSpec

DAY = "_day"


def with_day_number(panel: DataFrame, spec: PanelSpec = SALES) -> DataFrame:
    """Add the epoch-day column that ``days_around`` orders by, so all frames share one sort."""
    return panel.withColumn(DAY, F.unix_date(spec.date))


def days_around(start: int, end: int, spec: PanelSpec = SALES) -> WindowSpec:
    """Return a per-series range window from day offset ``start`` to ``end`` (negative is past)."""
    return spec.series().orderBy(DAY).rangeBetween(start, end)


def weeks_earlier(weeks: int, spec: PanelSpec = SALES) -> Column:
    """Return the series' target exactly ``weeks`` weeks earlier, or null if that date is missing."""
    return F.max(spec.target).over(days_around(-7 * weeks, -7 * weeks, spec))


def add_calendar_lags(
    panel: DataFrame,
    spec: PanelSpec = SALES,
    lags: Sequence[int] = LAGS,
    widths: Sequence[int] = WIDTHS,
) -> DataFrame:
    """Add date-based ``week_lag_<k>`` and ``week_mean_<w>``, which stay aligned across gaps."""
    require_positive([*lags, *widths], "Lags and widths")
    columns = {f"week_lag_{lag}": weeks_earlier(lag, spec) for lag in lags}
    for width in widths:
        columns[f"week_mean_{width}"] = F.avg(spec.target).over(
            days_around(-7 * width, -1, spec)
        )
    return with_day_number(panel, spec).withColumns(columns).drop(DAY)


def add_peer_context(panel: DataFrame, spec: PanelSpec = SALES) -> DataFrame:
    """Add store-level and department-level sales features, lagged by exactly one week.

    Adds the store total (``store_prev_total``), the series' share of it (``prev_store_share``) and
    the department's mean across other stores (``dept_prev_mean``). ``spec.keys`` must be the store
    and the department. Totals are aggregated and joined back, then the row's own contribution is
    subtracted, because a window partitioned by store or department would send the largest group
    to a single task.
    """
    store_col, dept_col = spec.keys
    following_week = F.date_add(spec.date, 7).alias(spec.date)
    store_totals = panel.groupBy(store_col, following_week).agg(
        zero_if_negligible(F.sum(spec.target)).alias("store_prev_total")
    )
    dept_totals = panel.groupBy(dept_col, following_week).agg(
        F.sum(spec.target).alias("_dept_total"),
        F.count(spec.target).alias("_dept_values"),
    )
    df = with_day_number(panel, spec).withColumn("_own", weeks_earlier(1, spec))
    df = lookup_join(
        lookup_join(df, store_totals, [store_col, spec.date]),
        dept_totals,
        [dept_col, spec.date],
    )
    prev_sales = F.col("_own")
    peer_total = F.col("_dept_total") - F.coalesce(prev_sales, F.lit(0.0))
    peer_count = F.col("_dept_values") - prev_sales.isNotNull().cast("int")
    return df.select(
        *panel.columns,
        "store_prev_total",
        F.try_divide(prev_sales, F.col("store_prev_total")).alias("prev_store_share"),
        F.try_divide(peer_total, peer_count).alias("dept_prev_mean"),
    )
