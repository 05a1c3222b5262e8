"""Tests for jobs on sales histories small enough to verify by hand, each with an edge case."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from panelcast.operators.enrich import MEASURES
from panelcast.plans import accuracy, forecasts, patterns, preparation
from tests.odd_tables import write_sales_history, write_table
from tests.panels import friday, rows_of

# Skips from week 1 to week 52, which has the same ISO week number as week 0.
REST_OF_YEAR_GAP = [...] * 50

# Eleven values with first differences of 1 to 10, whose 0.1 and 0.9 quantiles are 1.9 and 9.1.
INCREASING_SALES = [0.0, 1.0, 3.0, 6.0, 10.0, 15.0, 21.0, 28.0, 36.0, 45.0, 55.0]


def approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row) for row in rows]


@pytest.fixture(scope="module")
def two_stores(tmp_path_factory) -> str:
    """Write a two-store sales history and return its directory.

    Absolute errors over the last two weeks are 8, 6, 10, 5 for the naive baseline
    and 2, 6, 10, 5 for the seasonal baseline.
    """
    series = {
        (1, 1): [10, 20, *REST_OF_YEAR_GAP, 12, 26],
        (2, 1): [50, 50, *REST_OF_YEAR_GAP, 40, 55],
    }
    return write_sales_history(tmp_path_factory.mktemp("two"), series, holidays=[53])


def test_blend_weight_is_fitted_clipped_or_defaults_to_half(spark, tmp_path):
    series = {
        (1, 1): [10, 20, *REST_OF_YEAR_GAP, 12.5, 99],
        (1, 2): [10, 20, *REST_OF_YEAR_GAP, 30, 99],
        (1, 3): [..., ..., *REST_OF_YEAR_GAP, ..., 99],
    }
    blend_df = forecasts.forecast_blend(
        spark, write_sales_history(tmp_path, series), holdout=1
    )
    assert rows_of(blend_df, "dept", "seasonal_weight", "prediction") == approx_rows(
        (1, 0.75, 18.125), (2, 0, 30), (3, 0.5, 102.5 / 6)
    )


def test_improvement_in_one_of_two_stores_is_not_significant(spark, two_stores):
    assert rows_of(
        accuracy.baseline_significance(spark, two_stores, holdout=2)
    ) == approx_rows(
        ("absolute", 2, 4, 1.5, 1.5, False), ("squared", 2, 4, 15, 15, False)
    )


@pytest.mark.parametrize(("stores", "error", "clear"), [(1, None, False), (2, 0, True)])
def test_significance_requires_at_least_two_stores(
    spark, tmp_path, stores, error, clear
):
    series = {
        (store, 1): [10, 20, *REST_OF_YEAR_GAP, 12, 26] for store in range(stores)
    }
    report_df = accuracy.baseline_significance(
        spark, write_sales_history(tmp_path, series), holdout=2
    )
    assert rows_of(report_df)[0] == ("absolute", stores, 2 * stores, 3, error, clear)


def test_scaled_errors_exclude_constant_series(spark, two_stores):
    assert rows_of(
        accuracy.scaled_errors_by_store(spark, two_stores, holdout=2)
    ) == approx_rows(
        (1, "naive", 2, 1400 / 38, 2, 0.7),
        (1, "seasonal", 2, 800 / 38, 2, 0.4),
        (2, "naive", 2, 1500 / 95, 0, None),
        (2, "seasonal", 2, 1500 / 95, 0, None),
    )


def test_holiday_rows_have_weight_five_with_or_without_regular_rows(spark, two_stores):
    assert rows_of(
        accuracy.holiday_weighted_errors(spark, two_stores, holdout=2)
    ) == approx_rows(
        ("naive", 4, 2, 5.5, 9, 73 / 12), ("seasonal", 4, 2, 5.5, 6, 67 / 12)
    )
    assert rows_of(
        accuracy.holiday_weighted_errors(spark, two_stores, holdout=1)
    ) == approx_rows(
        ("naive", 2, 2, 14.5, None, 14.5), ("seasonal", 2, 2, 5.5, None, 5.5)
    )


def test_prediction_interval_requires_at_least_ten_differences(spark, tmp_path):
    intervals_df = forecasts.forecast_intervals(
        spark, write_sales_history(tmp_path, {(1, 1): [*INCREASING_SALES, None]})
    )
    rows = rows_of(
        intervals_df, "horizon", "prediction", "n_changes", "lower_bound", "upper_bound"
    )
    assert [rows[0], rows[1], rows[-1]] == approx_rows(
        (1, 55, 10, 56.9, 64.1), (2, 55, 9, None, None), (12, 55, 0, None, None)
    )


def test_interval_coverage_includes_boundary_values(spark, tmp_path):
    series = {
        (1, dept): [*INCREASING_SALES, actual]
        for dept, actual in enumerate([50, 56.9, 60, 70])
    }
    series[2, 0] = [None, *INCREASING_SALES[1:], 999]
    report_df = accuracy.interval_calibration(
        spark, write_sales_history(tmp_path, series), holdout=1
    )
    assert rows_of(report_df) == approx_rows((1, 4, 0.25, 0.25, 0.5, 7.2))


def test_gaps_are_interpolated_and_edges_use_nearest_value(spark, tmp_path):
    series = {(1, 1): [None, 10, ..., None, 40, None], (1, 2): [None]}
    filled_df = preparation.gap_filled_panel(
        spark, write_sales_history(tmp_path, series)
    )
    assert rows_of(filled_df, "dept", "date", "filled_sales", "is_added") == [
        *(
            (1, friday(n), value, n == 2)
            for n, value in enumerate([10, 10, 20, 30, 40, 40])
        ),
        (2, friday(0), None, False),
    ]


def test_covariates_are_forward_filled_but_not_backfilled(spark, tmp_path):
    def make_row(week: int, **measures: float) -> tuple:
        return (1, friday(week), *map(measures.get, MEASURES))

    rows = [
        make_row(1, temperature=5, cpi=100),
        make_row(2, temperature=math.nan, fuel_price=3),
    ]
    schema = ", ".join(
        ["store int64", "date date32", *(f"{name} double" for name in MEASURES)]
    )
    write_table(tmp_path / "store_weeks.parquet", schema, rows)
    covariates_df = preparation.covariates_as_of(
        spark, write_sales_history(tmp_path, {(1, 1): [1, 1, 1, 1]})
    )
    assert rows_of(covariates_df) == [
        (1, friday(0), None, None, None, None, None),
        (1, friday(1), 5, None, 100, None, 0),
        (1, friday(2), 5, 3, 100, None, 7),
        (1, friday(3), 5, 3, 100, None, 14),
    ]


def test_store_forecast_is_allocated_to_departments_with_positive_sales(
    spark, tmp_path
):
    series = {
        (1, 1): [10, 30, *REST_OF_YEAR_GAP, 99],
        (1, 2): [20, 10],
        (1, 3): [10, -5],
        (2, 1): [..., 8],
    }
    forecast_df = forecasts.forecast_top_down(
        spark, write_sales_history(tmp_path, series), holdout=1
    )
    assert rows_of(forecast_df.drop("date")) == [
        (1, 1, 0.75, 40, 30),
        (1, 2, 0.25, 40, 10),
        (2, 1, 1, None, None),
    ]


def test_cold_start_falls_back_to_most_specific_group_with_sales(spark, tmp_path):
    stores = [(1, "A"), (2, "B"), (3, "A"), (4, None)]
    requests = [(*key, friday(52)) for key in [(1, 1), (3, 1), (3, 2), (4, 1)]]
    write_table(tmp_path / "stores.parquet", "store int64, store_type string", stores)
    write_table(
        tmp_path / "forecast_requests.parquet",
        "store int64, dept int64, date date32",
        requests,
    )
    data_dir = write_sales_history(
        tmp_path, {(1, 1): [10], (2, 1): [30], (2, 2): [..., 80]}
    )
    assert rows_of(forecasts.forecast_cold_start(spark, data_dir).drop("date")) == [
        (3, 1, 10, "store_type"),
        (3, 2, 40, "overall"),
        (4, 1, 20, "dept"),
    ]


def test_smoothing_selects_best_alpha_and_smallest_on_ties(spark, tmp_path):
    series = {
        (1, 1): [0, 10, 5, 99],
        (1, 2): [7, 7, None, 99],
        (1, 3): [3, None, None, 99],
    }
    fits_df = forecasts.forecast_exponential_smoothing(
        spark, write_sales_history(tmp_path, series), 1
    )
    assert rows_of(fits_df) == approx_rows(
        (1, 1, 0.5, math.sqrt(50), 5), (1, 2, 0.1, 0, 7)
    )


def test_plan_baseline_uses_only_sales_before_issue_date(spark, tmp_path):
    planned_sales = {
        friday(1): 35,
        friday(1) - dt.timedelta(days=1): 50,
        friday(2): 40,
        friday(0): 40,
    }
    plans = [
        (plan_id, "team", issued_on, 1, 1, friday(2), planned_sales[issued_on])
        for plan_id, issued_on in enumerate(planned_sales)
    ]
    schema = (
        "plan_id int64, planner string, issued_on date32, store int64, dept int64, date date32, "
        "planned_sales double"
    )
    write_table(tmp_path / "sales_plans.parquet", schema, plans)
    value_added_df = accuracy.plan_value_added(
        spark, write_sales_history(tmp_path, {(1, 1): [10, 20, 40]})
    )
    assert rows_of(value_added_df) == [
        ("team", 1, 1, 5, 30, 25),
        ("team", 2, 1, 10, 30, 20),
    ]


def test_backtest_trains_on_prior_data_and_skips_folds_without_history(spark, tmp_path):
    data_dir = write_sales_history(tmp_path, {(1, 1): [10, 20, 40]})
    assert rows_of(accuracy.rolling_origin_backtest(spark, data_dir, holdout=1)) == [
        (1, "naive", friday(2), 1, 20, 20, 50),
        (1, "seasonal", friday(2), 1, 25, 25, 62.5),
        (2, "naive", friday(1), 1, 10, 10, 50),
        (2, "seasonal", friday(1), 1, 10, 10, 50),
    ]


def test_store_effects_are_log_ratios_to_geometric_mean(spark, tmp_path):
    series = {
        (1, 1): [10, 30, 0],
        (1, 2): [100, 300, -5],
        (2, 1): [40, 120],
        (2, 2): [400, 1200],
    }
    effects_df = patterns.store_effects(spark, write_sales_history(tmp_path, series))
    assert rows_of(effects_df) == approx_rows((1, 4, -math.log(2)), (2, 4, math.log(2)))
