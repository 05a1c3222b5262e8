"""Fault injection helpers for testing job recovery."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from panelcast.sources import tables
from panelcast.sources.tables import KeyedTable


def evict_cached_partitions(spark: SparkSession) -> int:
    """Unpersist every cached RDD to simulate losing all executors, and return the RDD count."""
    cached_rdds = list(spark.sparkContext._jsc.getPersistentRDDs().values())
    for rdd in cached_rdds:
        rdd.unpersist(True)
    return len(cached_rdds)


@contextmanager
def stopping_in_merge(table_name: str, completed: bool) -> Iterator[None]:
    """Fail the next merge into a table after its files are written, and expect the job to fail.

    If ``completed`` is true, the merge commits first; otherwise no ``_SUCCESS`` marker is written.
    """
    original_merge = KeyedTable.merge

    def merge_then_fail(table: KeyedTable, changes_df):
        if Path(table.path).name != table_name:
            return original_merge(table, changes_df)
        marker_options = dict.fromkeys(tables._MARK_SUCCESS, str(completed).lower())
        with mock.patch.object(tables, "_MARK_SUCCESS", marker_options):
            original_merge(table, changes_df)
        raise RuntimeError("stopped by the test")

    with (
        mock.patch.object(KeyedTable, "merge", merge_then_fail),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield
