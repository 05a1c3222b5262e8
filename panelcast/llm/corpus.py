"""Corpus readers and Spark utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.batches import slice_batches
from panelcast.operators.keyed import lookup_join
from panelcast.workspace import checkpoint, setting

# A corpus with fewer stored bytes per core than this is repartitioned before processing.
MIN_BYTES_PER_CORE = 4 * 1024**2

# Per-row overhead in a broadcast hash table, excluding the row's values.
ROW_OVERHEAD_BYTES = 64

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

ROW_KEY = ("id_key", "text_key")

Value = TypeVar("Value")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with enough partitions to use every core."""
    return repartition_small_corpus(read_table(spark, data_dir, "documents"))


def repartition_small_corpus(docs: DataFrame) -> DataFrame:
    """Repartition a small stored corpus across all cores; Spark would use only one or two tasks."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        docs.repartition(cores, "doc_id")
        if size_bytes < cores * MIN_BYTES_PER_CORE
        else docs
    )


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid clashes with intermediate columns."""
    return F.struct("*").alias("row")


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns, a non-null composite key of document id and text hash."""
    return [
        F.coalesce(doc_id(), F.lit(-1)).alias("id_key"),
        F.xxhash64(text_or_empty()).alias("text_key"),
    ]


def unpack_with_results(df: DataFrame, result_cols: Sequence[str]) -> DataFrame:
    """Unpack the ``pack_row`` struct and append ``result_cols``, replacing same-named columns."""
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in input_cols), *result_cols
    )


def annotate_texts(
    docs: DataFrame, annotate: Callable[[pa.Array], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``annotate`` to the text column in slices and add the columns that it returns."""

    def annotate_batch(texts: pa.Array) -> pa.Array:
        results = [
            annotate(batch["text"])
            for batch in slice_batches([pa.record_batch({"text": texts})])
        ]
        return pa.concat_batches(results).to_struct_array()

    annotated = docs.select(
        pack_row(), F.arrow_udf(annotate_batch, schema)(text_or_empty()).alias("found")
    )
    flattened = annotated.select("row", "found.*")
    return unpack_with_results(flattened, flattened.columns[1:])


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory and clean up its upstream shuffle files."""
    with setting(df.sparkSession, SHUFFLE_CLEANUP_SETTING, True):
        return checkpoint(df.select("*"))


def size_aware_lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one row per key, broadcasting it if it is small enough.

    The lookup table is materialized first to estimate its size. Above the broadcast threshold, both
    sides are shuffled in a way that lets Spark split skewed keys.
    """
    materialized = materialize(lookup)
    row_bytes = F.octet_length(F.struct("*").cast("string")) + ROW_OVERHEAD_BYTES
    return lookup_join(
        df, materialized, on, how, materialized.agg(F.sum(row_bytes)).first()[0] or 0
    )


class WorkerCached(Generic[Value]):
    """A bounded-size broadcast value, unpickled once per Python worker and cached across tasks."""

    def __init__(self, spark: SparkSession, value: Value):
        self._cell = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get(self) -> Value:
        """Return this worker's cached copy, unpickling it on first access."""
        cache = self._cell.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["pickled"])
        return cache["value"]
