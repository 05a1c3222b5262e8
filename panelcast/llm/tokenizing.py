"""Tokenize documents into numbered streams of token ids."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm.batches import (
    sizes_to_bounds,
    split_by_budget,
    concat_ranges,
    slice_batches,
    to_binary,
)
from panelcast.llm.corpus import (
    WorkerCached,
    doc_id,
    materialize,
    size_aware_lookup_join,
    text_or_empty,
)
from panelcast.llm.words import Words

END_ID = 2

# Size of each worker's word cache. A slot takes 16 bytes, excluding the cached token ids.
CACHE_SLOTS = 1 << 22

# Uncached words are encoded in chunks of about this many bytes, with a sentinel after each word.
_BYTES_PER_CALL = 2048
_SENTINEL = "\x01"

_SPACING_PROBE = " The  cat's\ttail:\n\n42 élan, 猫 ...\x0b\x0cand\r\nmore "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTokenCache:
    """An open-addressing hash table that caches token ids by 64-bit word hash."""

    def __init__(self, n_slots: int, dtype: np.dtype):
        self.keys = np.zeros(n_slots, np.uint64)
        self.starts = np.zeros(n_slots, np.int32)
        self.sizes = np.zeros(n_slots, np.int32)
        # Position 0 is reserved, so a start of 0 indicates a cache miss.
        self.ids = np.zeros(1, dtype)
        self.known = 0

    @property
    def full(self) -> bool:
        return self.known > len(self.keys) // 2 or len(self.ids) > 4 * len(self.keys)

    def slots_of(self, hashes: np.ndarray) -> np.ndarray:
        """Find each hash's slot by linear probing, allocating free slots to new hashes."""
        hashes = np.maximum(hashes, 1)
        slots = (hashes % len(self.keys)).astype(np.intp)
        pending = np.flatnonzero(self.keys[slots] != hashes)
        while len(pending):
            to_insert = pending[self.keys[slots[pending]] == 0]
            self.keys[slots[to_insert]] = hashes[to_insert]
            pending = pending[self.keys[slots[pending]] != hashes[pending]]
            slots[pending] = (slots[pending] + 1) % len(self.keys)
        return slots

    def store(self, slots: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.starts[slots] = len(self.ids) + sizes_to_bounds(sizes)[:-1]
        self.sizes[slots] = sizes
        self.ids = np.concatenate([self.ids, ids])
        self.known += len(slots)


class Encoder:
    """A ``tokenizers`` wrapper that appends the EOS token ``end_id`` and no other special tokens.

    If the tokenizer discards whitespace, a text's token ids are the concatenation of its words'
    ids. Each distinct word is then tokenized once per worker and cached, which is several times
    faster and gives the same ids. Otherwise, texts are tokenized whole.
    """

    def __init__(self, path: str, end_id: int = END_ID, memo_slots: int = CACHE_SLOTS):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end_id = end_id
        self.id_count = max(end_id, *self.tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.id_count <= 1 << 16 else "<u4")
        probe_ids, _ = self._encode_each([_SPACING_PROBE])
        self.by_word = np.array_equal(
            probe_ids, self._encode_each(_SPACING_PROBE.split())[0]
        )
        self._mark_ids, _ = self._encode_each([_SENTINEL])
        self._memo_slots = memo_slots
        self._memo: WordTokenCache | None = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the flattened token ids and their row bounds."""
        if self.by_word:
            ids, bounds = self._encode_by_word(Words(texts))
        else:
            ids, sizes = self._encode_each(texts.to_pylist())
            bounds = sizes_to_bounds(sizes)
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.dtype
        )
        return ids, np.fromiter(map(len, encodings), np.int64)

    def _encode_new_words(
        self, raw_words: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in sentinel-delimited chunks to reduce tokenizer overhead.

        Falls back to encoding each word separately if the sentinel is not a single token or a
        word's tokens include the sentinel id.
        """
        words = [word.decode(errors="replace") for word in raw_words]
        if len(self._mark_ids) == 1:
            chunks = split_by_budget(
                np.fromiter(map(len, raw_words), np.int64), _BYTES_PER_CALL
            )
            ids, _ = self._encode_each(
                [f" {_SENTINEL} ".join([*words[chunk], ""]) for chunk in chunks]
            )
            sentinel_indices = np.flatnonzero(ids == self._mark_ids[0])
            if len(sentinel_indices) == len(words):
                return (
                    np.delete(ids, sentinel_indices),
                    np.diff(sentinel_indices, prepend=-1) - 1,
                )
        return self._encode_each(words)

    def _encode_by_word(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        hashes = words.hashes()
        chunk_size = self._memo_slots // 8
        ids = [np.zeros(0, self.dtype)]
        sizes = [np.zeros(0, np.int32)]
        for offset in range(0, len(words), chunk_size):
            if self._memo is None or self._memo.full:
                self._memo = WordTokenCache(self._memo_slots, self.dtype)
            cache = self._memo
            slots = cache.slots_of(hashes[offset : offset + chunk_size])
            misses = np.flatnonzero(cache.starts[slots] == 0)
            new_slots, first_indices = np.unique(slots[misses], return_index=True)
            word_indices = offset + misses[first_indices]
            cache.store(
                new_slots,
                *self._encode_new_words(
                    words.stretches(word_indices, word_indices + 1)
                ),
            )
            sizes.append(cache.sizes[slots])
            ids.append(cache.ids[concat_ranges(cache.starts[slots], sizes[-1])])
        return np.concatenate(ids), sizes_to_bounds(np.concatenate(sizes))[words.bounds]


def build_token_streams(
    docs: DataFrame, encoder: Encoder, n_streams: int = 1
) -> DataFrame:
    """Tokenize each row once and assign contiguous offsets per stream in ``doc_id`` order.

    ``docs.stream`` is a zero-based stream id. The result is materialized in the shared folder,
    sorted by ``doc_id`` across partitions, with ``stream``, ``doc_id``, ``start`` (the row's token
    offset in its stream), ``n_tokens`` and ``ids`` (raw values of ``encoder.dtype``). Null text is
    treated as empty, and a null ``doc_id`` sorts first. Rows with a duplicate ``doc_id`` are all
    kept, ordered by a hash of their text.
    """
    cached_encoder = WorkerCached(docs.sparkSession, encoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream_lengths = np.zeros(n_streams, np.int64)
        for batch in slice_batches(batches):
            ids, bounds = cached_encoder.get().encode(batch["text"])
            sizes = np.diff(bounds)
            stream_ids = batch["stream"].to_numpy()
            starts = np.empty_like(sizes)
            for stream_id in np.unique(stream_ids):
                in_stream = stream_ids == stream_id
                offsets = stream_lengths[stream_id] + sizes_to_bounds(sizes[in_stream])
                starts[in_stream], stream_lengths[stream_id] = offsets[:-1], offsets[-1]
            yield pa.record_batch(
                [
                    batch["stream"],
                    batch["doc_id"],
                    starts,
                    sizes,
                    to_binary(ids, bounds),
                ],
                ["stream", "doc_id", "start", "n_tokens", "ids"],
            )

    encoded = materialize(
        docs.select("stream", doc_id(), text_or_empty())
        .orderBy("doc_id", F.xxhash64("text"), "stream")
        .mapInArrow(
            encode_partition,
            "stream int, doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )
        .withColumn("part", F.spark_partition_id())
    )
    # Each stream's window has at most one row per Spark partition, regardless of document count.
    partition_offsets = (
        encoded.groupBy("stream", "part")
        .agg(F.sum("n_tokens").alias("tokens"))
        .selectExpr(
            "stream",
            "part",
            "sum(tokens) OVER (PARTITION BY stream ORDER BY part) - tokens shift",
        )
    )
    return size_aware_lookup_join(
        encoded, partition_offsets, ["stream", "part"], "inner"
    ).select(
        "stream",
        "doc_id",
        (F.col("start") + F.col("shift")).alias("start"),
        "n_tokens",
        "ids",
    )
