"""Tests for the naive and seasonal baselines against hand-computed values and reference SQL."""

from __future__ import annotations

import math

import pytest

from panelcast import (
    OutputFolder,
    find_holdout,
    forecast_holdout,
    naive_forecast,
    seasonal_forecast,
)
from panelcast.operators.baselines import (
    BASELINES,
    forecast_from_profile,
    forecast_requests,
)
from panelcast.plans import forecasts_sql
from panelcast.plans.forecasts import forecast_requested_weeks, seasonal_profile
from panelcast.plans.inputs import RetailData
from panelcast.workspace import create_local_df
from tests.panels import collect_column, make_panel
from tests.sql_check import assert_matches_sql


@pytest.fixture(scope="module")
def panel(spark):
    """Panel with a trailing null, a week seen in two years, an unseen week, a new series and a zero."""
    rows = [
        (1, 1, "2010-02-05", 10.0),
        (1, 1, "2011-02-04", 30.0),
        (1, 1, "2012-01-20", 50.0),
        (1, 1, "2012-01-27", None),
        (1, 2, "2012-01-27", 70.0),
        (1, 1, "2012-02-03", 25.0),
        (1, 1, "2012-02-10", 0.0),
        (2, 1, "2012-02-03", -20.0),
    ]
    return make_panel(spark, rows)


@pytest.mark.parametrize(
    ("model", "forecast", "predictions", "fallbacks"),
    [
        ("naive", naive_forecast, [50, 50, 40], [False, False, True]),
        ("seasonal", seasonal_forecast, [20, 40, 40], [False, True, True]),
    ],
)
def test_all_forecast_entry_points_return_expected_predictions(
    panel, model, forecast, predictions, fallbacks
):
    holdout = find_holdout(panel, 2)
    single_model_df = forecast(*holdout.split(panel))
    assert collect_column(single_model_df, "prediction") == predictions
    assert collect_column(single_model_df, "used_fallback") == fallbacks
    for combined_df in (
        forecast_holdout(panel, holdout),
        forecast_requests(*holdout.split(panel)),
    ):
        assert collect_column(combined_df, BASELINES[model]) == predictions
        assert collect_column(combined_df, f"{model}_fallback") == fallbacks


def _make_predictions_df(spark, rows):
    return create_local_df(
        spark, rows, "weekly_sales double, first double, second double"
    )


def test_stored_profile_reproduces_seasonal_forecast(spark, odd_chain, tmp_path):
    seasonal_profile(spark, odd_chain, output_dir=str(tmp_path))
    data = RetailData(spark, odd_chain)
    output = OutputFolder(spark, str(tmp_path))
    _, holdout_df = data.holdout(12).split(data.panel.drop("isholiday"))
    forecasts = forecast_from_profile(
        output.read("profile"), output.read("overall_mean"), holdout_df
    )
    assert_matches_sql(forecasts, forecasts_sql.FORECAST_SEASONAL, odd_chain)


def test_publishing_forecasts_is_idempotent(spark, odd_chain, tmp_path):
    for _ in range(2):
        forecast_requested_weeks(spark, odd_chain, str(tmp_path))
    published_df = OutputFolder(spark, str(tmp_path)).read("forecasts")
    assert_matches_sql(published_df, forecasts_sql.FORECAST_REQUESTED_WEEKS, odd_chain)
