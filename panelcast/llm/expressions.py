"""Column expressions for per-row array operations, all of which run in subquadratic time."""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns, blocking predicate pushdown to avoid recomputing it."""
    return F.inline(F.array(struct))


def _powers_of_two(limit: Column) -> Column:
    exponents = F.sequence(F.lit(0), F.length(F.bin(limit)) - 1)
    return F.transform(
        exponents, lambda exponent: F.pow(F.lit(2), exponent).cast("int")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride on each pass (Hillis-Steele)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    return let(
        values,
        lambda bound: F.aggregate(_powers_of_two(F.size(bound)), bound, scan_step),
    )


def sorted_contains(values: Column, target: Column) -> Column:
    """Binary search a sorted array (false if null). Both arguments must be cheap to evaluate."""
    floor_idx = F.aggregate(
        F.reverse(_powers_of_two(F.array_size(values))),
        F.lit(0),
        lambda low, step: F.when(
            F.get(values, low + step) <= target, low + step
        ).otherwise(low),
    )
    return F.coalesce(F.get(values, floor_idx) == target, F.lit(False))


def filter_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values with a duplicate key. Sorting the values must also sort their keys."""

    def keep_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(F.get(sorted_values, i + 1)) == key(value))
            | (key(F.get(sorted_values, i - 1)) == key(value)),
        )

    return let(F.sort_array(values), keep_duplicates)


def locate_all(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = F.length
) -> Column:
    """Return ``start``, ``end`` and ``value`` for the leftmost non-overlapping regex matches.

    Matches must be non-empty. Offsets are measured with ``length_fn``, in code points by default.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        deltas = F.zip_with(
            gaps, matches, lambda gap, value: length_fn(gap) + length_fn(value)
        )
        ends = F.when(F.size(matches) > 0, prefix_scan(deltas, add)).otherwise(
            F.array()
        )
        return F.zip_with(
            matches,
            ends,
            lambda value, end: F.struct(
                (end - length_fn(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(F.regexp_extract_all(text, pattern, 0), build_spans)


def drop_nested_intervals(
    intervals: Column, rank: Callable[[Column], Column]
) -> Column:
    """Drop intervals (``start``, ``end``) contained in another, and sort the rest by start.

    Among identical intervals, the one with the lowest ``rank`` is kept.
    """
    keyed = F.transform(
        intervals,
        lambda x: F.struct(x["start"], -x["end"], rank(x), x.alias("interval")),
    )

    def keep_outermost(sorted_intervals: Column) -> Column:
        return let(
            prefix_scan(sorted_intervals["end"], F.greatest),
            lambda max_ends: F.filter(
                sorted_intervals, lambda x, i: (i == 0) | (x["end"] > max_ends[i - 1])
            ),
        )

    return let(F.sort_array(keyed)["interval"], keep_outermost)
