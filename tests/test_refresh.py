"""Tests that incremental updates produce the same results as a full rebuild."""

from __future__ import annotations

import datetime as dt

import pytest
from panelcast.operators import keyed
from panelcast.operators.feed import recompute_affected_features, filter_affected_weeks
from panelcast.plans import refresh_sql
from tests.odd_tables import write_table
from tests.panels import (
    friday,
    make_panel,
    rows_of,
    count_shuffled_rows,
    make_weekly_panel,
)
from tests.sql_check import run_sql


@pytest.fixture(scope="module")
def merged_panel(spark, odd_chain):
    return spark.createDataFrame(run_sql(refresh_sql.PANEL_UPSERT, odd_chain)).drop(
        "origin"
    )


def test_profile_refresh_selects_only_affected_weeks_per_series(spark):
    history_df = make_weekly_panel(spark, {(1, dept): [1.0] * 60 for dept in (1, 2, 3)})
    updates_df = make_panel(
        spark, [(1, 1, str(friday(0)), 2.0), (1, 2, str(friday(53)), 2.0)]
    )
    expected = [(1, friday(0)), (1, friday(52)), (2, friday(1)), (2, friday(53))]
    assert (
        rows_of(filter_affected_weeks(history_df, updates_df), "dept", "date")
        == expected
    )


@pytest.mark.parametrize("words", [1, keyed.SIEVE_WORDS])
def test_recomputing_features_shuffles_panel_once(spark, configure, monkeypatch, words):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(keyed, "SIEVE_WORDS", words)
    history_df = make_weekly_panel(
        spark, {(1, dept): [1.0] * 20 for dept in range(100)}
    )
    messages_df = make_panel(
        spark, [(1, dept, str(friday(20)), 2.0) for dept in range(80)]
    )
    updates_df = messages_df.withColumn("dept", messages_df.dept.cast("int"))
    features_df = recompute_affected_features(
        history_df, updates_df.selectExpr("*", "false AS retracted")
    )
    assert 1600 < count_shuffled_rows(features_df) < 2200
    assert rows_of(features_df, "dept", "lag_1") == [(dept, 1.0) for dept in range(80)]
