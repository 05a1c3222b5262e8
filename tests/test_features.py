"""Tests for feature values and the invariants that forecasts depend on."""

from __future__ import annotations

import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast import (
    PanelSpec,
    add_calendar_features,
    add_features,
    add_growth_features,
    add_lag_features,
    add_rolling_features,
    model_inputs,
)
from panelcast.operators import features
from panelcast.workspace import create_local_df
from tests.panels import (
    collect_column,
    friday,
    make_panel,
    rows_of,
    make_seasonal_series,
    make_weekly_panel,
)


@pytest.fixture(scope="module")
def awkward(spark):
    """Panel with a missing week, zero and negative sales, and a second series containing a null."""
    rows = [
        (1, 1, "2010-02-05", 10.0),
        (1, 1, "2010-02-12", 20.0),
        (1, 1, "2010-02-19", 0.0),
        (1, 1, "2010-03-05", -5.0),
        (1, 1, "2010-03-12", 40.0),
        (1, 2, "2010-02-05", 0.5),
        (1, 2, "2010-02-12", 2.5),
        (1, 2, "2010-02-19", None),
        (1, 2, "2010-02-26", 6.0),
    ]
    return make_panel(spark, rows[::-1])


@pytest.mark.parametrize(
    ("feature", "expected"),
    [
        ("lag_1", [None, 10, 20, 0, -5, None, 0.5, 2.5, None]),
        ("rolling_mean_4", [None, 10, 15, 10, 6.25, None, 0.5, 1.5, 1.5]),
        (
            "rolling_std_4",
            [None, None, 7.0711, 10, 11.0868, None, None, 1.4142, 1.4142],
        ),
        ("rolling_min_4", [None, 10, 10, 0, -5, None, 0.5, 0.5, 0.5]),
        ("rolling_max_4", [None, 10, 20, 20, 20, None, 0.5, 2.5, 2.5]),
        ("wow_growth", [None, 1, -1, -5, 9, None, 2, None, None]),
    ],
)
def test_history_features_match_expected_values(awkward, feature, expected):
    assert collect_column(add_features(awkward), feature) == pytest.approx(
        expected, abs=1e-4
    )


def test_panel_scope_window_crosses_series_boundaries(awkward):
    rolling_df = add_rolling_features(awkward, widths=[4], scope="panel")
    expected = [None, 10, 15, 10, 6.25, 5, -1.5, -0.6667, 1.5]
    assert collect_column(rolling_df, "rolling_mean_4") == pytest.approx(
        expected, abs=1e-4
    )


def test_yearly_features_start_at_the_53rd_row(spark):
    features_df = add_features(make_weekly_panel(spark, {(1, 1): range(1, 55)}))
    assert collect_column(features_df, "lag_52") == [None] * 52 + [1, 2]
    assert collect_column(features_df, "yoy_growth") == [None] * 52 + [52, 26]


def test_calendar_features_handle_boundary_and_null_dates(spark):
    expected = [
        (None, None, None, None, None, None, None),
        ("2010-01-01", 2010, 4, 53, 1, 0, 0),
        ("2010-12-31", 2010, 4, 52, 4, 1, 0),
        ("2011-01-01", 2011, 5, 52, 1, 0, 1),
        ("2012-01-01", 2012, 6, 52, 1, 0, 1),
        ("2012-02-29", 2012, 2, 9, 1, 1, 0),
        ("2012-12-31", 2012, 0, 1, 4, 1, 0),
    ]
    dates = create_local_df(spark, [row[:1] for row in expected], "date string")
    columns = [
        "date",
        "year",
        "day_of_week",
        "week_of_year",
        "quarter",
        "is_month_end",
        "is_weekend",
    ]
    assert rows_of(add_calendar_features(dates), *columns) == expected


def test_keys_target_and_offsets_are_configurable(spark):
    spec = PanelSpec(keys=("sku",), date="day", target="units")
    rows = [("a", friday(week), week + 1) for week in range(4)] + [
        ("b", friday(9), 100)
    ]
    features_df = (
        create_local_df(spark, rows, "sku string, day date, units int")
        .transform(add_lag_features, spec, lags=[3])
        .transform(add_rolling_features, spec, widths=[2])
        .transform(add_growth_features, spec)
    )
    assert rows_of(features_df, "units", "lag_3", "rolling_mean_2", "wow_growth")[
        2:
    ] == [
        (3, None, 1.5, 0.5),
        (4, 1, 2.5, pytest.approx(1 / 3)),
        (100, None, None, None),
    ]


def test_rejects_target_leaking_offsets_and_unknown_scope(awkward):
    with pytest.raises(ValueError, match="at least 1"):
        add_lag_features(awkward, lags=[0])
    with pytest.raises(ValueError, match="at least 1"):
        add_rolling_features(awkward, widths=[-4])
    with pytest.raises(ValueError, match="scope"):
        add_rolling_features(awkward, scope="store")


def test_model_inputs_lists_numeric_feature_columns_in_order(awkward):
    extra_columns = {"isholiday": True, "price": 1.5, "note": "x", "open": True}
    extended_df = awkward.withColumns(
        {name: F.lit(value) for name, value in extra_columns.items()}
    )
    inputs = model_inputs(add_features(extended_df))
    assert inputs[:3] == ["price", "open", "year"]
    assert inputs[15:] == list(features.HISTORY_FEATURES)
    assert len(inputs) == 40


def test_target_change_affects_only_later_features_in_same_series(spark):
    series = make_seasonal_series(count=3, weeks=70)
    before = add_features(make_weekly_panel(spark, series), own_growth=False).drop(
        "weekly_sales"
    )
    series[0, 1][60] *= 3
    after = add_features(make_weekly_panel(spark, series), own_growth=False).drop(
        "weekly_sales"
    )
    changed_keys = sorted(row[:3] for row in set(rows_of(after)) - set(rows_of(before)))
    assert changed_keys == [(0, 1, friday(week)) for week in range(61, 70)]


AMOUNT_STRATEGY = st.none() | st.integers(-(10**8), 10**8).map(
    lambda cents: cents / 100
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(AMOUNT_STRATEGY, min_size=1, max_size=12),
    st.integers(1, 5),
    st.integers(1, 4),
)
def test_rolling_statistics_match_python_reference(spark, values, width, partitions):
    panel = make_weekly_panel(spark, {(1, 1): values}).repartition(partitions)
    for index, row in enumerate(rows_of(add_rolling_features(panel, widths=[width]))):
        window = [
            value
            for value in values[max(index - width, 0) : index]
            if value is not None
        ]
        expected = (
            statistics.mean(window) if window else None,
            statistics.stdev(window) if len(window) > 1 else None,
            min(window, default=None),
            max(window, default=None),
        )
        assert row[4:] == pytest.approx(expected, abs=1e-6)
