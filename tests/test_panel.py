"""Tests for cleaning, validating and splitting a panel."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from panelcast import OutputFolder, PanelSpec, clean_panel, find_holdout, validate_panel
from panelcast.operators.panel import find_discarded_rows, has_skewed_series
from panelcast.operators.split import build_rolling_holdouts
from panelcast.plans.preparation import enriched_panel, sorted_panel, time_split
from tests.odd_tables import write_table
from tests.panels import (
    day,
    get_final_plan,
    friday,
    make_panel,
    rows_of,
    make_weekly_panel,
)


@pytest.fixture
def raw(spark):
    rows = [
        (1, 1, "2020-01-03", 10.0, 1, True),
        (1, 1, "2020-01-03", None, 9, None),
        (1, 1, "2020-01-03", 30.0, 5, False),
        (1, 1, "2020-01-10", math.nan, 2, False),
        (1, 2, "2020-01-10", -math.inf, 3, True),
        (None, 1, "2020-01-17", 1.0, 4, True),
        (1, 1, None, 1.0, 6, True),
    ]
    return make_panel(spark, rows, "row_id bigint, isholiday boolean")


@pytest.fixture
def crowded(spark):
    """Skewed panel of 900,000 rows, a third of which share a single hot key."""
    row_id = F.col("id")
    return spark.range(900_000, numPartitions=6).select(
        row_id.alias("row_id"),
        F.when(row_id % 3 == 0, -1).otherwise(row_id).alias("store"),
        F.lit(1).alias("dept"),
        F.lit(friday(0)).alias("date"),
        (row_id * 1.0).alias("weekly_sales"),
    )


def test_clean_panel_keeps_entire_latest_record_and_nulls_non_finite_sales(raw):
    assert rows_of(clean_panel(raw)) == [
        (1, 1, day("2020-01-03"), None, None),
        (1, 1, day("2020-01-10"), None, False),
        (1, 2, day("2020-01-10"), None, True),
    ]


def test_discarded_rows_include_reason(raw):
    assert rows_of(find_discarded_rows(raw), "row_id", "reason") == [
        (1, "superseded"),
        (4, "null_key"),
        (5, "superseded"),
        (6, "null_key"),
    ]


def test_hot_key_duplicates_are_aggregated_before_shuffle(crowded):
    assert has_skewed_series(crowded)
    assert not has_skewed_series(crowded.filter("store >= 0"))
    panel = clean_panel(crowded)
    hot_key_df = panel.filter("store = -1")
    assert "partial_max_by" in get_final_plan(hot_key_df)
    assert rows_of(hot_key_df, "weekly_sales") == [(899_997.0,)]
    assert (panel.count(), find_discarded_rows(crowded).count()) == (600_001, 299_999)


def test_validation_rejects_duplicate_and_null_keys(raw):
    validate_panel(clean_panel(raw))
    for invalid_df in (raw.filter("row_id in (1, 5)"), raw.filter("row_id = 4")):
        with pytest.raises(ValueError, match="complete and unique"):
            validate_panel(invalid_df)


@pytest.mark.parametrize("keys", ["store", (), ("store", "date")])
def test_spec_rejects_invalid_keys(keys):
    with pytest.raises(ValueError):
        PanelSpec(keys=keys)


@pytest.mark.parametrize("job", [sorted_panel])
def test_schema_error_lists_missing_and_found_columns(spark, tmp_path, job):
    write_table(
        tmp_path / "dept_sales.parquet", "row_id int64, Store int64, takings double", []
    )
    message = r"missing \['dept', 'date', 'weekly_sales'\], found \['row_id', 'store', 'takings'\]"
    with pytest.raises(ValueError, match=message):
        job(spark, str(tmp_path))


def test_holdout_counts_distinct_dates_of_rows_with_non_null_keys(raw):
    holdout = find_holdout(raw, 1)
    assert holdout.cutoff == day("2020-01-10")
    assert [split_df.count() for split_df in holdout.split(clean_panel(raw))] == [1, 2]


@pytest.mark.parametrize("length", [0, -1, 2, 3])
def test_holdout_requires_non_empty_train_and_validation_splits(raw, length):
    with pytest.raises(ValueError):
        find_holdout(raw, length)


def test_rolling_holdouts_stop_at_earliest_date(spark):
    holdouts = build_rolling_holdouts(
        make_weekly_panel(spark, {(1, 1): [1.0] * 5}), 2, 4
    )
    expected_weeks = [(3, 4), (1, 2), (0,)]
    assert [holdout.dates for holdout in holdouts] == [
        tuple(map(friday, weeks)) for weeks in expected_weeks
    ]


def _collect_in_file_order(spark, df, *columns):
    file_dfs = (
        spark.read.parquet(file).select(*columns) for file in sorted(df.inputFiles())
    )
    return [tuple(row) for file_df in file_dfs for row in file_df.collect()]


def test_sorted_panel_and_quarantine_account_for_every_row(
    spark, odd_chain, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    panel = sorted_panel(spark, odd_chain, str(tmp_path))
    quarantine = OutputFolder(spark, str(tmp_path)).read("quarantine")
    raw_count = spark.read.parquet(f"{odd_chain}/dept_sales.parquet").count()
    assert len(panel.inputFiles()) > 1
    expected_indexes = [(index,) for index in range(raw_count - quarantine.count())]
    assert _collect_in_file_order(spark, panel, "row_index") == expected_indexes


def test_enriched_table_is_stored_in_key_order(spark, odd_chain, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    keys = _collect_in_file_order(
        spark, enriched_panel(spark, odd_chain), "store", "dept", "date"
    )
    assert keys == sorted(keys, key=lambda key: [(part is None, part) for part in key])


def test_time_split_summary_matches_stored_splits(spark, odd_chain, tmp_path):
    summary = time_split(spark, odd_chain, holdout=3, output_dir=str(tmp_path))
    output = OutputFolder(spark, str(tmp_path))
    stored_counts = [
        (split, output.read(split).count()) for split in ("train", "validation")
    ]
    assert rows_of(summary, "side", "n_rows") == stored_counts
    assert output.read("validation").select("date").distinct().count() == 3
