"""Tests for the gradient-boosted tree model and its jobs, evaluated on holdout data."""

from __future__ import annotations

import datetime as dt
import logging
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast import (
    OutputFolder,
    add_features,
    find_holdout,
    model_inputs,
)
from panelcast.cli import main
from panelcast.workspace import checkpoint
from tests.odd_tables import write_table
from tests.panels import collect_column, friday, make_seasonal_series, make_weekly_panel


@pytest.fixture(scope="module")
def panel(spark):
    series = make_seasonal_series()
    series[0, 0][100:104] = [None, 0.0, -50.0, None]
    series[0, 1][150] = None
    series[9, 9] = [0.0] * 156
    cold_start_df = make_weekly_panel(spark, {(8, 8): [40.0] * 156}).filter(
        F.col("date") >= friday(154)
    )
    return make_weekly_panel(spark, series).union(cold_start_df)


@pytest.fixture(scope="module")
def sides(panel):
    return find_holdout(panel).split(checkpoint(add_features(panel, own_growth=False)))


def _as_csv(header: str, row_template: str) -> str:
    rows = (
        row_template.format(*key, friday(week), round(value, 2))
        for key, values in make_seasonal_series(count=8, weeks=110).items()
        for week, value in enumerate(values)
    )
    return "\n".join([header, *rows])


def test_cli_reproduces_legacy_feature_tables(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(
        _as_csv("Store,Dept,Date,Weekly_Sales", "{},{},{},{}")
    )
    output = OutputFolder(spark, str(tmp_path / "out"))
    options = [
        "--own-growth",
        "--scope",
        "panel",
        "--max-rounds",
        "1",
        "--output-dir",
        output.path,
    ]
    main(["single_table_comparison", str(tmp_path / "sales.csv"), *options])
    features = output.read("features")
    first_week_means = collect_column(
        features.filter(F.col("date") == friday(0)), "rolling_mean_4"
    )
    assert "wow_growth" in model_inputs(features)
    assert [mean is None for mean in first_week_means] == [True] + [False] * 7
