"""Compact storage of token ids as Stream VByte-encoded frequency ranks.

Ids are replaced by their frequency rank in the corpus, so the 256 most frequent take one byte. Each
rank is stored in one to four data bytes, and one control byte holds the lengths of four ranks
(Lemire, Kurz and Rupp, 2018). Decoding uses a control byte lookup table and has no per-token loop.

The output folder holds two Parquet tables, so it works on any file system Spark can write to:

``tokens``      shards in ascending ``doc_id`` order, with one row per document: ``doc_id``,
                ``start`` (its global token offset), ``n_tokens``, ``control`` and ``data``.
``vocabulary``  ``rank``, ``id`` and ``occurrences`` of every id in use. It is written last, so a
                folder without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.batches import (
    sizes_to_bounds,
    from_binary,
    concat_ranges,
    slice_batches,
    to_binary,
)
from panelcast.llm.tokenizing import Encoder, build_token_streams

_CODE_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)

# Maps each control byte to a mask of the stored bytes in four little-endian 32-bit values.
STORED_BYTES = (
    np.arange(4) <= ((np.arange(256)[:, None] >> _CODE_SHIFTS) & 3)[:, :, None]
).reshape(256, 16)


def encode_values(values: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode each row as control and data bytes, zero-padding it to a multiple of four values."""
    sizes = np.diff(bounds)
    control_bounds = sizes_to_bounds((sizes + 3) // 4)
    padded = np.zeros(4 * control_bounds[-1], "<u4")
    padded[concat_ranges(4 * control_bounds[:-1], sizes)] = values
    codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(codes[lane::4] << shift for lane, shift in enumerate(_CODE_SHIFTS))
    data = padded.view(np.uint8)[STORED_BYTES.take(control, axis=0).ravel()]
    data_bounds = sizes_to_bounds(STORED_BYTES.sum(axis=1)[control])[control_bounds]
    return to_binary(control, control_bounds), to_binary(data, data_bounds)


def decode_values(control: pa.Array, data: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """Decode all rows; raise ``ValueError`` if a row's bytes are inconsistent with its size."""
    control_bytes, control_bounds = from_binary(control, "u1")
    data_bytes, data_bounds = from_binary(data, "u1")
    expected = sizes_to_bounds(STORED_BYTES.sum(axis=1)[control_bytes])[control_bounds]
    if (np.diff(control_bounds) != (sizes + 3) // 4).any() or (
        expected != data_bounds
    ).any():
        raise ValueError(
            "Damaged token file: control bytes, data bytes and sizes disagree"
        )
    padded = np.zeros(16 * len(control_bytes), np.uint8)
    padded[STORED_BYTES.take(control_bytes, axis=0).ravel()] = data_bytes
    return padded.view("<u4")[concat_ranges(4 * control_bounds[:-1], sizes)]


def write_token_files(docs: DataFrame, folder: str, encoder: Encoder) -> None:
    """Tokenize every document and write the ids to a folder with no existing token files.

    Null or empty text encodes to just the EOS token. Rows with a null ``doc_id`` sort first, and
    rows with a duplicate ``doc_id`` are all written. An empty corpus produces empty tables. Other
    columns are ignored.
    """
    dtype = encoder.dtype
    vocab_size = encoder.id_count
    encoded = build_token_streams(
        docs.select("doc_id", "text", F.lit(0).alias("stream")), encoder
    )
    vocabulary = _rank_ids_by_frequency(encoded, dtype, vocab_size)
    id_to_rank = np.zeros(vocab_size, np.uint32)
    id_to_rank[vocabulary["id"].to_numpy()] = vocabulary["rank"].to_numpy()

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            ids, bounds = from_binary(batch["ids"], dtype)
            control, data = encode_values(id_to_rank[ids], bounds)
            metadata = batch.drop_columns("ids")
            yield metadata.append_column("control", control).append_column("data", data)

    shards = encoded.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        compress,
        "doc_id bigint, start bigint, n_tokens bigint, control binary, data binary",
    )
    shards.write.parquet(f"{folder}/tokens", compression="none")
    docs.sparkSession.createDataFrame(vocabulary).coalesce(1).write.parquet(
        f"{folder}/vocabulary"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per stored document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    vocabulary = spark.read.parquet(f"{folder}/vocabulary").toArrow().sort_by("rank")
    rank_to_id = vocabulary["id"].to_numpy().astype("<u4")

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "data"):
            sizes = batch["n_tokens"].to_numpy()
            ids = rank_to_id[decode_values(batch["control"], batch["data"], sizes)]
            metadata = batch.select(["doc_id", "start", "n_tokens"])
            yield metadata.append_column("ids", to_binary(ids, sizes_to_bounds(sizes)))

    return spark.read.parquet(f"{folder}/tokens").mapInArrow(
        decompress, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _rank_ids_by_frequency(
    encoded: DataFrame, dtype: np.dtype, vocab_size: int
) -> pa.Table:
    """Rank the token ids in use by descending frequency, breaking ties by ascending id.

    The result is collected to the driver, but is bounded by the vocabulary size.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            totals += np.bincount(
                from_binary(batch["ids"], dtype)[0], minlength=vocab_size
            )
        used_ids = np.flatnonzero(totals)
        yield pa.record_batch({"id": used_ids, "occurrences": totals[used_ids]})

    counts = encoded.select("ids").mapInArrow(
        count_tokens, "id bigint, occurrences bigint"
    )
    totals = (
        counts.groupBy("id").agg(F.sum("occurrences").alias("occurrences")).toArrow()
    )
    ranked = totals.sort_by([("occurrences", "descending"), ("id", "ascending")])
    return ranked.add_column(0, "rank", pa.array(np.arange(len(ranked))))
