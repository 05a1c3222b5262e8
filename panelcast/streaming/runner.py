"""Helpers for running file-source streams in micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from panelcast.sources.folders import exists
from panelcast.sources.tables import OutputFolder
from panelcast.workspace import setting

# Process a backlog in batches of about this size to limit the work lost on failure.
BATCH_BYTES = 64 * 1024**3

UPKEEP_SECONDS = 3600

# With the default value, Spark launches a separate listing task for every file in a batch.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that picks up every file regardless of its age."""
    return spark.readStream.options(
        maxBytesPerTrigger=str(BATCH_BYTES), maxFileAge="36500d"
    )


def run_stream(
    stream_df: DataFrame,
    output: OutputFolder,
    process_batch: Callable[[DataFrame], None],
    every: str | None = None,
    upkeep: Callable[[], None] = lambda: None,
) -> None:
    """Pass each micro-batch to ``process_batch``, which must be idempotent, until the stream ends.

    ``upkeep`` is a maintenance callback for work too expensive to run on every batch. It runs
    periodically, concurrently with the batches, and once after the last batch.
    """
    checkpoint_path = f"{output.path}/progress"
    is_first_run = not exists(output.spark, checkpoint_path)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    ).trigger(**trigger)
    with setting(
        output.spark, LISTING_TASKS, output.spark.sparkContext.defaultParallelism
    ):
        query = writer.start(checkpointLocation=checkpoint_path)
        try:
            while not query.awaitTermination(UPKEEP_SECONDS):
                upkeep()
        finally:
            query.stop()
    if is_first_run and not any(
        progress.numInputRows for progress in query.recentProgress
    ):
        # No input has ever arrived, so process an empty batch to create the job's tables.
        process_batch(output.spark.createDataFrame([], stream_df.schema))
    upkeep()
