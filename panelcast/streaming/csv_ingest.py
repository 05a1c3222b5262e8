"""Streaming ingestion of sales CSV files from a landing directory into a panel table."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.keyed import latest_per_key
from panelcast.sources.csv_intake import ORIGIN, parse_files, refuse_empty
from panelcast.sources.csv_layouts import SALES_CSV
from panelcast.sources.tables import OutputFolder
from panelcast.sources.text_lines import empty_files, packing_small_files, scan_text
from panelcast.streaming.runner import create_file_stream_reader, run_stream
from panelcast.workspace import run_concurrently


def stream_csv_ingest(
    spark: SparkSession,
    csv_folder: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Watch a directory for sales files and upsert them into a typed ``panel`` table.

    For each key, the last line of the file with the highest delivery number wins, regardless of
    arrival order. Invalid input never stops the stream: it goes to ``refused_files`` and
    ``rejected_lines``. Each file is read once, so write it elsewhere and move it in when complete.
    Empty files never appear in a batch; a directory scan rejects them hourly and when the stream
    ends.
    """
    output = OutputFolder(spark, output_dir)
    panel = output.keyed_table("panel", SALES_CSV.keys, precedence=ORIGIN)
    refused_files = output.keyed_table("refused_files", ["file"])
    rejected_lines = output.keyed_table("rejected_lines", ["file", "line_no"])
    write_lock = Lock()

    def process_batch(lines_df: DataFrame) -> None:
        parsed = parse_files(lines_df, SALES_CSV)
        changes = {
            panel: latest_per_key(parsed.rows, SALES_CSV.keys, ORIGIN),
            rejected_lines: parsed.rejected_lines,
            refused_files: parsed.refused_files,
        }
        with write_lock:
            run_concurrently(spark, lambda table: table.merge(changes[table]), changes)

    def reject_empty_files() -> None:
        empty_files_df = empty_files(spark, csv_folder)
        with write_lock:
            if refused_files.exists():
                empty_files_df = empty_files_df.join(
                    refused_files.read(), "file", "left_anti"
                )
            refused_files.merge(refuse_empty(empty_files_df, SALES_CSV))

    lines_df = scan_text(create_file_stream_reader(spark), csv_folder)
    with packing_small_files(spark):
        run_stream(lines_df, output, process_batch, every, upkeep=reject_empty_files)
    return panel.read().select(
        *SALES_CSV.columns, "file_id", F.col("line_no").cast("int")
    )
