"""Lag-based rolling statistics must match window frame results at a lower cost."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelcast.operators.features import WIDTHS, add_rolling_features
from tests.panels import make_panel, rows_of, make_seasonal_series, make_weekly_panel

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_METHOD_LIMIT_BYTES = 8000


@pytest.mark.parametrize("widths", [WIDTHS, (3, 1, 3), (40,), ()])
def test_lag_based_features_match_window_frame_features(spark, widths):
    series = make_seasonal_series(2, 40) | {
        (1, 1): [None, None, 5.0, None, -5.0, 0.0, *[None] * 30, 7.25, 1.5],
        (1, 2): [1e9, *[0.1] * 30],
        (1, 3): [123456789.01] * 30,
        (1, 4): [1e6 + week % 3 for week in range(30)],
        (1, 5): [1e200, -1e200, 3.0, 4.0, 5.0, 6.0, 7.0],
        (2, 1): [None] * 3,
        (None, None): [1.0, 2.0, 4.0],
    }
    panel_df = make_weekly_panel(spark, series)
    frame_based_df = add_rolling_features(panel_df, widths=widths)
    lag_based_df = add_rolling_features(panel_df, widths=widths, from_lags=True)
    assert lag_based_df.dtypes == frame_based_df.dtypes
    for actual_row, expected_row in zip(
        rows_of(lag_based_df), rows_of(frame_based_df), strict=True
    ):
        for column, actual, expected in zip(
            frame_based_df.columns, actual_row, expected_row
        ):
            use_tolerance = "std" in column and expected is not None
            assert actual == (
                pytest.approx(expected, rel=1e-8, abs=0) if use_tolerance else expected
            )


def test_rolling_window_counts_rows_with_duplicate_or_null_dates(spark):
    sales_rows = [
        (None, 8.0),
        ("2020-01-03", 2.0),
        ("2020-01-03", 2.0),
        ("2020-01-10", 1.0),
    ]
    panel_df = make_panel(spark, [(1, 1, *row) for row in sales_rows])
    lag_based_df = add_rolling_features(panel_df, widths=[2], from_lags=True)
    assert rows_of(lag_based_df, "rolling_mean_2") == [(None,), (2.0,), (5.0,), (8.0,)]
    assert add_rolling_features(panel_df.limit(0), from_lags=True).isEmpty()


def test_lag_based_features_preserve_result_types_for_decimal_target(spark):
    panel_df = make_weekly_panel(spark, {(1, 1): [1.0, 2.0]})
    decimal_df = panel_df.withColumn(
        "weekly_sales", F.col("weekly_sales").cast("decimal(9,2)")
    )
    assert (
        add_rolling_features(decimal_df, from_lags=True).dtypes
        == add_rolling_features(decimal_df).dtypes
    )
