"""Tests that streaming jobs produce the same tables regardless of batching, replays or restarts."""

from __future__ import annotations

import datetime as dt
import random
import shutil
from unittest import mock

import pytest

from panelcast import OutputFolder
from panelcast.streaming import csv_ingest, feed, feed_sql, runner
from panelcast.streaming.csv_ingest import stream_csv_ingest
from panelcast.workspace import setting
from tests.failures import stopping_in_merge
from tests.odd_tables import (
    BYTE_ORDER_MARK,
    FEED_COLUMNS,
    SALES_FILES,
    generate_feed_messages,
    write_csv_deliveries,
    write_table,
)
from tests.panels import day, friday, rows_of
from tests.sql_check import assert_matches_sql


def write_feed_batch(data_dir, batch_id: int, messages: list[tuple]) -> None:
    write_table(
        data_dir / "sales_feed.parquet" / f"{batch_id}.parquet", FEED_COLUMNS, messages
    )


@pytest.mark.parametrize(
    ("job", "last_table", "completed"),
    [
        (feed.stream_panel_upsert, "reported_sales", True),
        (feed.stream_weekly_totals, "summary", False),
        (feed.stream_series_features, "reported_sales", False),
        (feed.stream_forecast_monitor, "summary", True),
        (feed.stream_reporting_delay, "summary", True),
    ],
)
def test_feed_stream_recovers_after_interrupted_batch(
    spark, odd_chain, tmp_path, monkeypatch, job, last_table, completed
):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    messages = generate_feed_messages(random.Random(2))
    monkeypatch.setattr(runner, "BATCH_BYTES", 1)
    write_feed_batch(data_dir, 0, messages[:150])
    shutil.copy(f"{odd_chain}/dept_sales.parquet", data_dir)
    reference_sql = getattr(feed_sql, job.__name__.upper())
    assert_matches_sql(job(spark, str(data_dir), output_dir), reference_sql, data_dir)

    write_feed_batch(data_dir, 1, messages[150:300])
    with stopping_in_merge(last_table, completed):
        job(spark, str(data_dir), output_dir)
    write_feed_batch(data_dir, 2, messages[300:])
    write_feed_batch(data_dir, 3, messages[100:200])
    assert_matches_sql(job(spark, str(data_dir), output_dir), reference_sql, data_dir)


def test_retracting_last_row_deletes_group_until_newer_update(spark, tmp_path):
    totals = []
    for batch_id, (hour, retracted) in enumerate(
        [(8, False), (10, True), (9, False), (11, False)]
    ):
        message = (
            batch_id,
            dt.datetime(2020, 1, 1, hour),
            1,
            1,
            friday(0),
            hour,
            None,
            retracted,
        )
        write_feed_batch(tmp_path, batch_id, [message])
        totals_df = feed.stream_weekly_totals(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        totals.append(rows_of(totals_df, "total_sales"))
    assert totals == [[(8.0,)], [], [], [(11.0,)]]


def test_null_key_messages_are_quarantined_once(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path / "out"))
    null_key_message = (
        7,
        dt.datetime(2020, 1, 1),
        1,
        None,
        friday(0),
        1.0,
        None,
        False,
    )
    write_table(
        tmp_path / "sales_feed.parquet",
        FEED_COLUMNS,
        [null_key_message, null_key_message],
    )
    assert feed.stream_panel_upsert(spark, str(tmp_path), output.path).isEmpty()
    assert rows_of(output.keyed_table("quarantine", ["message_id"]).read()) == [
        null_key_message
    ]


def test_csv_stream_prefers_highest_file_id_regardless_of_arrival_order(
    spark, tmp_path
):
    output = OutputFolder(spark, str(tmp_path / "out"))
    landing_dir = write_csv_deliveries(tmp_path / "landing")
    assert stream_csv_ingest(spark, landing_dir, output.path).isEmpty()

    write_csv_deliveries(tmp_path / "landing", *SALES_FILES[5:], first_id=6)
    with stopping_in_merge("panel", completed=False):
        stream_csv_ingest(spark, landing_dir, output.path)
    write_csv_deliveries(tmp_path / "landing", *SALES_FILES[:5])
    assert rows_of(stream_csv_ingest(spark, landing_dir, output.path)) == [
        (-7, 2, day("2020-02-21"), None, None, 2, 12),
        (1, 1, day("2020-01-03"), 12.0, None, 9, 3),
        (1, 1, day("2020-01-10"), None, None, 1, 4),
        (1, 2, day("2020-01-03"), -4.0, None, 2, 2),
    ]
    rejected_files_df = output.keyed_table("refused_files", ["file"]).read()
    assert rows_of(rejected_files_df, "file_id") == [(3,), (4,), (5,), (6,), (7,), (8,)]
    assert (
        output.keyed_table("rejected_lines", ["file", "line_no"]).read().count() == 16
    )


def test_csv_stream_skips_already_ingested_files(spark, tmp_path, monkeypatch):
    output = OutputFolder(spark, str(tmp_path / "out"))
    landing_dir = write_csv_deliveries(
        tmp_path / "landing", SALES_FILES[0], "", BYTE_ORDER_MARK
    )
    stream_csv_ingest(spark, landing_dir, output.path)
    rejected_files = output.keyed_table("refused_files", ["file"])
    prior_commits = rejected_files.commits()

    empty_files_spy = mock.Mock(wraps=csv_ingest.empty_files)
    monkeypatch.setattr(csv_ingest, "empty_files", empty_files_spy)
    monkeypatch.setattr(runner, "BATCH_BYTES", 1)
    write_csv_deliveries(tmp_path / "landing", "spoiled after it was taken")
    write_csv_deliveries(
        tmp_path / "landing", SALES_FILES[0], SALES_FILES[0], first_id=4
    )
    assert rows_of(stream_csv_ingest(spark, landing_dir, output.path), "file_id") == [
        (5,),
        (5,),
    ]
    new_commit_paths = [
        commit.path
        for commit in rejected_files.commits()
        if commit not in prior_commits
    ]
    assert (
        empty_files_spy.call_count == 1
        and len(new_commit_paths) == 3
        and spark.read.parquet(*new_commit_paths).isEmpty()
    )
    assert rows_of(rejected_files.read(), "file_id") == [(2,), (3,)]


def test_small_files_are_packed_into_few_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "8m")
    csv_contents = (
        f"store,dept,date,weekly_sales\n1,{dept},{friday(0)},1\n" for dept in range(100)
    )
    output = OutputFolder(spark, str(tmp_path / "out"))
    original_parse_files = csv_ingest.parse_files
    partition_counts = []

    def parse_and_count_partitions(lines, layout):
        parse_result = original_parse_files(lines, layout)
        partition_counts.append(parse_result.rows.rdd.getNumPartitions())
        return parse_result

    with (
        setting(spark, "spark.sql.files.minPartitionNum", 1),
        mock.patch.object(csv_ingest, "parse_files", parse_and_count_partitions),
    ):
        panel_df = stream_csv_ingest(
            spark, write_csv_deliveries(tmp_path / "in", *csv_contents), output.path
        )
    assert partition_counts == [2]
    assert rows_of(panel_df, "dept", "line_no") == [(dept, 2) for dept in range(100)]
