"""Tests that results depending on row order are stable after cached partitions are evicted."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelcast.operators.ordering import number_rows
from tests.failures import evict_cached_partitions
from tests.panels import rows_of


def test_row_numbers_are_stable_after_cache_eviction(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = number_rows(spark.range(1000), [F.desc("id")], "place")
    evict_cached_partitions(spark)
    assert rows_of(numbered_df) == [
        (row_number, 999 - row_number) for row_number in range(1000)
    ]
