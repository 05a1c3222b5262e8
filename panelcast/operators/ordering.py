"""Assign global row numbers without moving all rows into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.workspace import checkpoint, create_local_df


def number_rows(
    df: DataFrame, order_cols: Sequence[str | Column], output_col: str, start: int = 0
) -> DataFrame:
    """Sort by ``order_cols``, which must have no ties, and add consecutive row numbers.

    Each range partition is numbered locally, then offset by the row count of earlier partitions.
    Spark resamples range boundaries on every sort, so the sorted rows are checkpointed to keep
    the counts and row numbers consistent. The result preserves the sort order.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_cols).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    # One row per shuffle partition, which bounds both the collect and the broadcast.
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets, next_number = [], start
    for partition_id, min_row_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, next_number - min_row_id))
        next_number += row_count
    offsets_df = create_local_df(df.sparkSession, offsets, "_range int, _shift bigint")
    return sorted_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )
