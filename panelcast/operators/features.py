"""The 38 standard features: 13 calendar, 7 lag, 16 rolling and 2 growth columns.

Offsets count rows, not weeks: after a missing week, ``lag_52`` looks back more than a year.
All history features share one window, so together they cost one shuffle and one sort. Inputs
must have one row per series and date, as ``clean_panel`` ensures.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from itertools import pairwise
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, NumericType

from panelcast.functions.calendar import calendar_columns
from panelcast.functions.numeric import relative_change
from panelcast.operators.ordering import number_rows
from panelcast.spec import HOLIDAY_COLUMN, SALES, PanelSpec

# The standard lags, rolling window widths and growth periods, all in rows.
LAGS = (1, 2, 4, 8, 12, 26, 52)
WIDTHS = (4, 8, 12, 26)
GROWTH_BASES = {"wow_growth": 1, "yoy_growth": 52}

ROLLING_STATISTICS = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}

LAG_FEATURES = tuple(f"lag_{lag}" for lag in LAGS)
ROLLING_FEATURES = tuple(
    f"rolling_{name}_{width}" for width in WIDTHS for name in ROLLING_STATISTICS
)
HISTORY_FEATURES = (*LAG_FEATURES, *ROLLING_FEATURES, *GROWTH_BASES)

# Maximum lookback of any standard feature, in rows; determined by ``prev_yoy_growth``.
MAX_LOOKBACK = max(*LAGS, *WIDTHS, max(GROWTH_BASES.values()) + 1)

# Above these limits, Spark's generated code for lag-based rolling features is too large to compile.
MAX_LAGGED_WIDTH, MAX_LAGGED_FRAMES = 26, 4

# Rows per independently computed chunk, for window frames that cross series boundaries.
CHUNK_ROWS = 4000

Scope = Literal["series", "panel"]


def add_calendar_features(rows: DataFrame, date: str = SALES.date) -> DataFrame:
    """Add the 13 calendar columns. The date column may be a date, a timestamp or an ISO string."""
    return rows.withColumns(calendar_columns(F.col(date).cast("date")))


def add_lag_features(
    panel: DataFrame, spec: PanelSpec = SALES, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Add ``lag_<k>``, the target k rows earlier in the series, for each k in ``lags``."""
    require_positive(lags, "Lags")
    window = spec.timeline()
    return panel.withColumns(
        {f"lag_{lag}": F.lag(spec.target, lag).over(window) for lag in lags}
    )


def add_rolling_features(
    panel: DataFrame,
    spec: PanelSpec = SALES,
    widths: Sequence[int] = WIDTHS,
    scope: Scope = "series",
    from_lags: bool = False,
) -> DataFrame:
    """Add ``rolling_<mean|std|min|max>_<w>`` over the preceding w rows, excluding the current row.

    Partial frames are allowed. Null targets count towards the frame size but are not aggregated.
    With ``scope="panel"``, a series' first frames include rows from the preceding series. This
    mixes unrelated series and is only for compatibility with feature tables built by shifting
    per series and then rolling over the whole sorted table.

    Spark recomputes every frame for each row. ``from_lags`` instead shares computation between a
    few short per-series frames of doubles. Standard deviations may then differ by rounding, so
    leave it off when features must match those of a stored table or model bit for bit.
    """
    require_positive(widths, "Widths")
    if scope == "panel":
        return _add_rolling_across_series(panel, spec, widths)
    if scope != "series":
        raise ValueError(f"scope must be 'series' or 'panel', got {scope!r}")
    within_limits = (
        0 < len(widths) <= MAX_LAGGED_FRAMES and max(widths) <= MAX_LAGGED_WIDTH
    )
    if (
        from_lags
        and within_limits
        and panel.select(spec.target).schema[0].dataType == DoubleType()
    ):
        return _add_rolling_from_lags(panel, spec, widths)
    window = spec.timeline()
    return panel.withColumns(
        _rolling_columns(
            spec.target, widths, lambda width: window.rowsBetween(-width, -1)
        )
    )


def _add_rolling_from_lags(
    panel: DataFrame, spec: PanelSpec, widths: Sequence[int]
) -> DataFrame:
    """Compute each lag once and build rolling statistics incrementally, shortest frame first.

    The sum of squares is centred on the latest non-null value, which is in every frame with data.
    This keeps the variance numerically stable for large means, and zero for constant values.
    """
    window, zero = spec.timeline(), F.lit(0.0)
    lag_exprs = {
        f"_lag_{k}": F.lag(spec.target, k).over(window)
        for k in range(1, max(widths) + 1)
    }
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    latest_value = F.last(spec.target, ignorenulls=True).over(preceding_window)
    values = [F.col(name) for name in lag_exprs]

    minimum = values[0]
    maximum = values[0]
    count = zero
    sum_squares = zero
    statistics = {}
    for start, width in pairwise([0, *sorted(set(widths))]):
        minimum = F.least(minimum, *values[start:width])
        maximum = F.greatest(maximum, *values[start:width])
        for value in values[start:width]:
            delta = F.coalesce(value - F.col("_latest"), zero)
            count += value.isNotNull().cast("double")
            sum_squares += delta * delta
        # Sum oldest to newest to match the floating-point rounding of a window aggregate.
        total = reduce(
            operator.add, (F.coalesce(value, zero) for value in values[:width][::-1])
        )
        mean = F.try_divide(total, count)
        # Keep overflow as infinity rather than NaN, and clamp negative rounding errors to zero.
        sum_sq_dev = F.nanvl(
            sum_squares - count * (mean - F.col("_latest")) ** 2, sum_squares
        )
        stddev = F.sqrt(
            F.try_divide(F.greatest(sum_sq_dev, zero), F.greatest(count - 1, zero))
        )
        statistics[width] = {
            "mean": mean,
            "std": stddev,
            "min": minimum,
            "max": maximum,
        }
    rolling_exprs = {
        f"rolling_{name}_{width}": statistics[width][name]
        for width in widths
        for name in ROLLING_STATISTICS
    }
    lagged_df = panel.withColumns({**lag_exprs, "_latest": latest_value})
    return lagged_df.withColumns(rolling_exprs).drop(*lag_exprs, "_latest")


def _rolling_columns(
    value_col: str, widths: Sequence[int], make_frame: Callable[[int], WindowSpec]
) -> dict[str, Column]:
    statistics = {
        name: aggregate(value_col) for name, aggregate in ROLLING_STATISTICS.items()
    }
    frames = {width: make_frame(width) for width in widths}
    return {
        f"rolling_{name}_{width}": statistic.over(frame)
        for width, frame in frames.items()
        for name, statistic in statistics.items()
    }


def _add_rolling_across_series(
    panel: DataFrame, spec: PanelSpec, widths: Sequence[int]
) -> DataFrame:
    """Compute rolling features over the globally sorted panel, in overlapping chunks."""
    overlap = max(widths, default=0)
    chunk_size = max(CHUNK_ROWS, overlap)
    chunk_id = F.expr(f"_index div {chunk_size}")
    overlap_chunk_id = F.expr(f"(_index + {overlap}) div {chunk_size}")
    window = Window.partitionBy("_stretch").orderBy("_index")
    series_key = F.struct(*spec.keys)
    shifted = F.when(
        F.lag(series_key).over(window) == series_key, F.lag(spec.target).over(window)
    )
    return (
        number_rows(panel, spec.row_key, "_index")
        .withColumn("_stretch", F.explode(F.sequence(chunk_id, overlap_chunk_id)))
        .withColumn("_shifted", shifted)
        .withColumns(
            _rolling_columns(
                "_shifted", widths, lambda width: window.rowsBetween(1 - width, 0)
            )
        )
        .filter(F.col("_stretch") == chunk_id)
        .drop("_index", "_stretch", "_shifted")
    )


def add_growth_features(
    panel: DataFrame, spec: PanelSpec = SALES, own_growth: bool = True
) -> DataFrame:
    """Add ``wow_growth`` and ``yoy_growth``, the relative change from 1 and 52 rows earlier.

    The current row's growth, combined with its lag, leaks the target. ``own_growth=False`` adds
    the previous row's growth instead, as ``prev_wow_growth`` and ``prev_yoy_growth``, which are
    safe to use for forecasting.
    """
    window = spec.timeline()
    prefix, shift = ("", 0) if own_growth else ("prev_", 1)
    value = F.lag(spec.target, shift).over(window) if shift else F.col(spec.target)
    return panel.withColumns(
        {
            prefix
            + name: relative_change(
                value, F.lag(spec.target, period + shift).over(window)
            )
            for name, period in GROWTH_BASES.items()
        }
    )


def add_features(
    panel: DataFrame,
    spec: PanelSpec = SALES,
    own_growth: bool = True,
    scope: Scope = "series",
) -> DataFrame:
    """Add all 38 standard features, passing options through to the growth and rolling steps."""
    return (
        panel.transform(add_calendar_features, spec.date)
        .transform(add_lag_features, spec)
        .transform(add_rolling_features, spec, scope=scope)
        .transform(add_growth_features, spec, own_growth)
    )


def within_reach(panel: DataFrame, since: Column, spec: PanelSpec = SALES) -> DataFrame:
    """Return the rows from ``since`` onwards, plus the lookback rows their features need."""
    outside_lookback = F.lead(spec.date, MAX_LOOKBACK).over(spec.timeline()) < since
    flagged_df = panel.withColumn("_needed", ~outside_lookback.eqNullSafe(True))
    return flagged_df.filter("_needed").drop("_needed")


def model_inputs(
    features_df: DataFrame,
    spec: PanelSpec = SALES,
    exclude: Collection[str] = (HOLIDAY_COLUMN,),
) -> list[str]:
    """List numeric and boolean columns in schema order, omitting keys, target and ``exclude``."""
    excluded_cols = {*spec.columns, *exclude}
    return [
        field.name
        for field in features_df.schema
        if isinstance(field.dataType, NumericType | BooleanType)
        and field.name not in excluded_cols
    ]


def require_positive(offsets: Sequence[int], label: str) -> None:
    """Raise ``ValueError`` for offsets below 1, which would leak current or future values."""
    if any(offset < 1 for offset in offsets):
        raise ValueError(f"{label} must be at least 1, got {list(offsets)}")
