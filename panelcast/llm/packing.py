"""Pack documents into training sequences that each follow a target source mixture.

Each source is a token queue with its documents in ascending id order. Queues are scheduled by
deficit round-robin (Shreedhar and Varghese, 1996): in each round, a queue receives its share of one
sequence as credit, emits as many whole packets as the credit covers, and carries the remainder
forward. The output is split into sequences, so only the last one needs padding.

The deficit after any number of rounds can be computed from the queue's share alone. Each partition
can therefore place its documents independently and match a sequential pass over the corpus exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import (
    sizes_to_bounds,
    from_binary,
    sizes_to_row_indices,
    concat_ranges,
    find_run_starts,
    slice_batches,
    to_binary,
)
from panelcast.llm.corpus import materialize, size_aware_lookup_join
from panelcast.llm.tokenizing import Encoder, build_token_streams
from panelcast.operators.keyed import lookup_join

# Fixed-point scale for credit, which keeps the arithmetic exact.
CREDIT_PER_TOKEN = 1 << 16

# Multiples of this value modulo 1 form a low-discrepancy sequence, evenly spread at any length.
GOLDEN_RATIO = (5**0.5 - 1) / 2

PACKET_SCHEMA = (
    "due double, stream int, start bigint, size bigint, doc_id bigint, skipped bigint, "
    "n_tokens bigint, ids binary"
)
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, queue string, ids binary"
)


def cut_at_multiples(
    starts: np.ndarray, sizes: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split intervals at multiples of ``step``; return each part's interval index, start and size."""
    ends = starts + sizes
    n_parts = (ends - 1) // step - starts // step + 1
    interval_idx = sizes_to_row_indices(n_parts)
    grid = step * concat_ranges(starts // step, n_parts)
    part_starts = np.maximum(grid, starts[interval_idx])
    return (
        interval_idx,
        part_starts,
        np.minimum(grid + step, ends[interval_idx]) - part_starts,
    )


class DeficitRoundRobin:
    """Random-access deficit round-robin schedule over queues of known sizes."""

    def __init__(
        self, sizes: np.ndarray, shares: np.ndarray, length: int, packet_size: int
    ):
        self.sizes, self.packet = sizes, packet_size
        self.quanta = np.maximum(np.ceil(shares * length * CREDIT_PER_TOKEN), 1).astype(
            np.int64
        )

    def sent(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Count the tokens a queue has emitted after ``rounds``; unused credit is its deficit."""
        size = self.sizes[queue]
        quantum = self.quanta[queue]
        rounds_to_drain = -(-size * CREDIT_PER_TOKEN // quantum)
        token_budget = np.minimum(rounds, rounds_to_drain) * quantum // CREDIT_PER_TOKEN
        return np.where(
            token_budget >= size, size, token_budget - token_budget % self.packet
        )

    def visit_of(self, queues: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the one-based round in which each token is emitted."""
        packet_ends = np.minimum(
            (positions // self.packet + 1) * self.packet, self.sizes[queues]
        )
        return -(-packet_ends * CREDIT_PER_TOKEN // self.quanta[queues])

    def sent_by_others(self, queues: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Count the tokens emitted by all other queues before each queue's turn in its round."""
        total = np.zeros(len(queues), np.int64)
        for other in range(len(self.sizes)):
            total += (other != queues) * self.sent(other, rounds - (other > queues))
        return total

    def place(
        self, queues: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split queued documents into runs that are contiguous in the output.

        Returns each run's document index, output position and size.
        """
        doc_idx, position, size = cut_at_multiples(starts, sizes, self.packet)
        rounds = self.visit_of(queues[doc_idx], position)
        turn_starts = find_run_starts(doc_idx, rounds)
        offsets = self.sent_by_others(queues[doc_idx[turn_starts]], rounds[turn_starts])
        first_turns = find_run_starts(doc_idx[turn_starts], offsets)
        run_starts = turn_starts[first_turns]
        return (
            doc_idx[run_starts],
            position[run_starts] + offsets[first_turns],
            np.add.reduceat(size, run_starts),
        )


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    length: int = 4096,
    shares: Mapping[str, float] | None = None,
    packet_size: int = 32,
    n_top_sources: int = 64,
) -> DataFrame:
    """Split documents into pieces and assign each a position in a sequence of ``length`` tokens.

    ``shares`` maps sources to their fraction of each sequence. Other sources split the remainder in
    proportion to their token counts, so by default every sequence matches the corpus mixture. An
    exhausted queue's share is redistributed; no token is repeated or dropped. Sources in ``shares``
    and the ``n_top_sources`` largest by token count get dedicated queues. All others, including
    null, share one queue, where their packets are interleaved in proportion to their token counts
    to preserve their shares. A larger ``packet_size`` gives longer pieces and a coarser mixture.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` ids, its ``sequence_id`` and ``offset`` in that sequence, its ``queue`` (null for
    the shared queue) and its ``ids`` as little-endian unsigned 32-bit integers. Null or empty text
    yields only the end token. Rows with null or duplicate ids are packed normally, and empty input
    produces empty output.
    """
    shares = dict(shares or {})
    if min(shares.values(), default=1) <= 0 or sum(shares.values()) > 1 + 1e-9:
        raise ValueError("Shares must be positive and add up to at most 1")
    if not 1 <= packet_size <= length:
        raise ValueError(
            "A packet must hold at least one token and at most one sequence"
        )

    encoded, sources = _encode_by_source(docs, encoder)
    top_sources = (
        sources.dropna()
        .orderBy(F.desc("tokens"), "source")
        .limit(n_top_sources)
        .collect()
    )
    requested_sources = sources.filter(F.col("source").isin(*shares)).collect()
    dedicated = {row.source: row for row in (*top_sources, *requested_sources)}
    dedicated_names = sorted({*shares, *dedicated})
    queue_names = [None, *dedicated_names]
    streams = F.lit(
        [
            dedicated[name].stream if name in dedicated else -1
            for name in dedicated_names
        ]
    ).cast("array<int>")
    queued = encoded.withColumns(
        {
            "queue": F.array_position(streams, F.col("stream")),
            "position": F.col("start"),
            "skipped": F.lit(0).cast("bigint"),
        }
    )
    n_sources, n_tokens = sources.agg(F.count("*"), F.sum("tokens")).first()
    if n_sources - len(dedicated) > 1:
        shared = _interleave(
            queued.filter("queue = 0"), sources, packet_size, encoder.dtype
        )
        queued = queued.filter("queue > 0").unionByName(
            shared.withColumn("queue", F.lit(0))
        )

    dedicated_sizes = [
        dedicated[name].tokens if name in dedicated else 0 for name in dedicated_names
    ]
    queue_sizes = np.array(
        [(n_tokens or 0) - sum(dedicated_sizes), *dedicated_sizes], np.int64
    )
    fixed_shares = np.array([shares.get(name, 0.0) for name in queue_names])
    other_sizes = np.where(fixed_shares > 0, 0, queue_sizes)
    mixture = fixed_shares + max(1 - fixed_shares.sum(), 0) * other_sizes / max(
        other_sizes.sum(), 1
    )
    schedule = DeficitRoundRobin(queue_sizes, mixture, length, packet_size)
    dtype = encoder.dtype

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            ids, doc_bounds = from_binary(batch["ids"], dtype)
            queues = batch["queue"].to_numpy()
            starts = batch["position"].to_numpy()
            run_doc_idx, *runs = schedule.place(queues, starts, np.diff(doc_bounds))
            run_idx, position, size = cut_at_multiples(*runs, length)
            doc_idx = run_doc_idx[run_idx]
            bounds = sizes_to_bounds(size)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": batch["skipped"].to_numpy()[doc_idx]
                    + bounds[:-1]
                    - doc_bounds[doc_idx],
                    "length": size,
                    "doc_tokens": batch["n_tokens"].take(doc_idx),
                    "sequence_id": position // length,
                    "offset": position % length,
                    "queue": pa.array(queue_names, pa.string()).take(queues[doc_idx]),
                    "ids": to_binary(ids.astype("<u4"), bounds),
                }
            )

    return queued.mapInArrow(split_into_pieces, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into sequences: ``sequence_id``, ``n_tokens``, ``offsets`` and ``ids``.

    ``offsets`` holds the start of each piece, for building attention masks. A short sequence is
    padded to ``length``, unless its size is already a power of two.
    """
    n_tokens = F.col("n_tokens")
    padding = (
        F.when(F.bit_count(n_tokens) == 1, 0).otherwise(length - n_tokens).cast("int")
    )
    pad_bytes = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), padding))
    token_bytes = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.offset").alias("offsets"),
            F.concat(token_bytes, pad_bytes).alias("ids"),
        )
    )


def _encode_by_source(docs: DataFrame, encoder: Encoder) -> tuple[DataFrame, DataFrame]:
    """Return one token stream per source and a table of ``stream``, ``tokens`` and ``source``."""
    source = F.col("source").cast("string").alias("source")
    source_key = F.xxhash64(source).alias("source_key")
    sorted_sources = (
        docs.select(source).distinct().orderBy("source").withColumn("size", F.lit(1))
    )
    stream_ids = _add_global_positions(sorted_sources).selectExpr(
        "source", "int(position) AS stream"
    )
    docs_with_stream = size_aware_lookup_join(
        docs.select("doc_id", "text", source_key),
        stream_ids.select(source_key, "stream"),
        ["source_key"],
    )
    encoded = build_token_streams(docs_with_stream, encoder, stream_ids.count())
    token_counts = encoded.groupBy("stream").agg(F.sum("n_tokens").alias("tokens"))
    return encoded, materialize(
        lookup_join(token_counts, stream_ids, ["stream"], "inner")
    )


def _interleave(
    encoded: DataFrame, sources: DataFrame, packet_size: int, dtype: np.dtype
) -> DataFrame:
    """Merge streams into one queue, ordering packets by their relative position in their stream.

    Each output row is the part of a document that falls in one packet. ``skipped`` is its token
    offset in the document and ``position`` is its offset in the queue.
    """

    def split_into_packets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            ids, doc_bounds = from_binary(batch["ids"], dtype)
            doc_starts = batch["start"].to_numpy()
            doc_idx, start, size = cut_at_multiples(
                doc_starts, np.diff(doc_bounds), packet_size
            )
            stream = batch["stream"].to_numpy()[doc_idx]
            stream_size = batch["tokens"].to_numpy()[doc_idx]
            # Stagger the streams so that single-packet streams are not all scheduled together.
            packet_start = start - start % packet_size
            phase = stream * GOLDEN_RATIO % 1
            yield pa.record_batch(
                {
                    "due": (
                        packet_start
                        + phase * np.minimum(packet_size, stream_size - packet_start)
                    )
                    / stream_size,
                    "stream": stream,
                    "start": start,
                    "size": size,
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "skipped": start - doc_starts[doc_idx],
                    "n_tokens": batch["n_tokens"].take(doc_idx),
                    "ids": to_binary(ids, sizes_to_bounds(size)),
                }
            )

    with_stream_sizes = size_aware_lookup_join(
        encoded, sources.drop("source"), ["stream"], "inner"
    )
    packets = with_stream_sizes.mapInArrow(split_into_packets, PACKET_SCHEMA).orderBy(
        "due", "stream", "start"
    )
    return _add_global_positions(packets.drop("due")).drop("size")


def _add_global_positions(sorted_df: DataFrame) -> DataFrame:
    """Add ``position``, the exclusive prefix sum of ``size``, to sorted rows without moving them."""

    def add_local_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            bounds = running_total + sizes_to_bounds(batch["size"].to_numpy())
            running_total = bounds[-1]
            yield batch.append_column("position", pa.array(bounds[:-1]))

    schema = sorted_df.withColumn("position", F.lit(None).cast("bigint")).schema
    with_positions = sorted_df.mapInArrow(add_local_positions, schema)
    materialized = materialize(
        with_positions.withColumn("part", F.spark_partition_id())
    )
    totals = dict(materialized.groupBy("part").sum("size").collect())
    partition_sizes = np.array(
        [totals.get(part, 0) for part in range(max(totals, default=0))], np.int64
    )
    partition_offset = F.lit(sizes_to_bounds(partition_sizes).tolist())[F.col("part")]
    return materialized.withColumn(
        "position", F.col("position") + partition_offset
    ).drop("part")
