"""Tests for per-series models against a NumPy reference and synthetic data with known patterns."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelcast.plans.forecasts import forecast_trend_season
from panelcast.plans.inputs import RetailData
from tests.panels import FIRST_FRIDAY, rows_of, make_weekly_panel


def _regression_terms(date: dt.date) -> list[float]:
    years = (date - dt.date(1970, 1, 1)).days / 365.25
    fourier_terms = (
        fn(math.tau * k * years) for k in (1, 2, 3) for fn in (math.sin, math.cos)
    )
    return [1, years, *fourier_terms]


@pytest.mark.parametrize("chain", ["small_chain", "odd_chain"])
def test_trend_season_matches_per_series_least_squares(spark, request, chain):
    data = RetailData(spark, request.getfixturevalue(chain))
    train, validation = map(
        rows_of, data.holdout(12).split(data.panel.drop("isholiday"))
    )
    histories = {}
    for store, dept, date, sales in train:
        if sales is not None:
            histories.setdefault((store, dept), {})[date] = sales
    coefficients = {
        key: np.linalg.lstsq(
            np.array(list(map(_regression_terms, history))),
            list(history.values()),
            rcond=None,
        )[0]
        for key, history in histories.items()
        if len(history) >= 52 and (max(history) - min(history)).days >= 364
    }
    expected = [
        (
            coefficients[row[:2]] @ _regression_terms(row[2])
            if row[:2] in coefficients
            else None
        )
        for row in validation
    ]

    forecasts = rows_of(forecast_trend_season(spark, data.folder))
    assert [row[:4] for row in forecasts] == validation
    assert [row[4] for row in forecasts] == pytest.approx(expected, abs=1e-6)
    assert None in expected


@pytest.fixture(scope="module")
def planted(spark):
    """Build a synthetic panel with yearly seasonality, holiday effects and Gaussian noise.

    Each series has an upward trend changepoint at week 90 and an outlier at week 140.
    """
    rng = random.Random(3)

    def simulate_sales(week: int) -> float:
        trend = 1000 + 6 * max(week - 90, 0)
        calendar_effects = 200 * math.sin(math.tau * week * 7 / 365.25) + 300 * (
            week % 13 == 5
        )
        return trend + calendar_effects + rng.gauss(0, 25) + 20_000 * (week == 140)

    panel_df = make_weekly_panel(
        spark, {(1, dept): list(map(simulate_sales, range(168))) for dept in range(25)}
    )
    return panel_df.withColumn(
        "isholiday", F.datediff("date", F.lit(FIRST_FRIDAY)) % 91 == 35
    )
