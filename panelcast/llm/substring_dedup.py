"""Substring deduplication using relative Lempel-Ziv parsing.

Factorizing every document against the whole corpus would take quadratic time, so the corpus is
partitioned into reference blocks such that all occurrences of a word window share a block:

1. A window's anchor is its minimizer: the short word n-gram with the smallest hash. Identical
   windows have the same anchor, and consecutive windows that share an anchor form a passage.
2. A passage with a unique anchor has no long factor in any block, so it is filtered out.
3. The remaining passages are deduplicated and partitioned by anchor. For a hot anchor, each window
   is partitioned by its own hash instead, so skew cannot make a block too large for one task.
4. A suffix array is built per block, and each passage is greedily factorized against the rest of
   the block. Factors at least one window long are duplicates. Greedy parsing can split a duplicate
   across two factors, so windows that cross a factor boundary are looked up as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import (
    sizes_to_bounds,
    covered,
    from_lists,
    sizes_to_row_indices,
    split_by_budget,
    concat_ranges,
    find_run_starts,
    slice_batches,
    to_lists,
    rebatch_by_key,
)
from panelcast.llm.corpus import ROW_KEY, doc_id, materialize, row_key, text_or_empty
from panelcast.llm.words import Words, sliding_reduce, window_hashes
from panelcast.operators.keyed import lookup_join

Batches = Iterator[pa.RecordBatch]

_KEY_SCHEMA = "id_key bigint, text_key bigint"
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 35, skew_threshold: int = 1000
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected
    on the original input, and all occurrences are removed, including those within one document.
    An anchor's block is split if it has more than ``skew_threshold`` passages; this never changes
    the result.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans``
    (word positions, end exclusive) and the remaining ``text`` in its original layout. Null text is
    treated as empty. Rows with null or duplicate ids are not merged, so a duplicate row counts as
    duplicate text. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("The window must hold at least one word")
    texts = docs.select(*row_key(), doc_id(), text_or_empty())
    runs = texts.mapInArrow(
        partial(_find_runs, window),
        f"{_KEY_SCHEMA}, anchor bigint, first int, windows int",
    )
    shared_anchors = (
        runs.groupBy("anchor")
        .count()
        .filter("count > 1")
        .select("anchor", (F.col("count") > skew_threshold).alias("crowded"))
    )
    shared_runs = materialize(
        lookup_join(runs, shared_anchors, ["anchor"], "inner")
        .groupBy(*ROW_KEY)
        .agg(
            F.collect_set(F.struct("anchor", "first", "windows", "crowded")).alias(
                "runs"
            )
        )
    )
    passages = texts.join(shared_runs, list(ROW_KEY)).mapInArrow(
        partial(_extract_passages, window),
        f"{_KEY_SCHEMA}, block bigint, first int, passage binary",
    )
    passage_key = F.xxhash64("passage").alias("passage_key")
    duplicate_spans = (
        passages.groupBy("block", "passage")
        .agg((F.count("*") > 1).alias("copied"))
        .repartition("block")
        .sortWithinPartitions("block")
        .select("*", passage_key)
        .mapInArrow(
            partial(_find_duplicate_spans, window),
            "block bigint, passage_key bigint, low int, high int",
        )
    )
    occurrences = passages.select(*ROW_KEY, "first", "block", passage_key)
    doc_spans = (
        lookup_join(occurrences, duplicate_spans, ["block", "passage_key"], "inner")
        .groupBy(*ROW_KEY)
        .agg(
            F.expr(
                "collect_set(struct(first + low AS start, first + high AS end)) AS spans"
            )
        )
    )
    return texts.join(doc_spans, list(ROW_KEY), "left").mapInArrow(
        _remove_spans,
        "doc_id bigint, n_words bigint, n_removed bigint, "
        "spans array<struct<start: bigint, end: bigint>>, text string",
    )


class ReferenceBlock:
    """Concatenated passages with a word-level suffix array built by prefix doubling."""

    def __init__(self, passages: pa.Array):
        words = Words(passages)
        vocabulary, codes = words.vocabulary()
        # A unique sentinel after each passage prevents matches from crossing passage boundaries.
        passage_indices = np.arange(len(passages))
        rank = np.insert(codes, words.bounds[1:], len(vocabulary) + passage_indices)
        self.starts = words.bounds[:-1] + passage_indices
        self.ends = self.starts + words.counts

        # Level k ranks the suffixes by their first 2 ** k symbols.
        self.levels = [rank]
        while (prefix_length := 1 << len(self.levels) - 1) <= words.counts.max():
            pairs = rank.astype(np.int64) << 32
            pairs[:-prefix_length] |= rank[prefix_length:]
            rank = np.unique(pairs, return_inverse=True)[1].astype(np.int32)
            self.levels.append(rank)
        self.suffixes = np.empty(len(rank), np.int64)
        self.suffixes[rank] = np.arange(len(rank))

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of each position's longest match elsewhere in the block."""
        rank = self.levels[-1][positions]
        neighbours = self.suffixes.take([rank - 1, rank + 1], mode="wrap")
        lcp = np.zeros_like(neighbours)
        for level, ranks in reversed(list(enumerate(self.levels[:-1]))):
            lcp += (ranks[positions + lcp] == ranks[neighbours + lcp]) * (1 << level)
        return lcp.max(axis=0)

    def parse(self, passage_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of the passages' greedy factors; literals have length 0."""
        positions = self.starts[passage_indices]
        ends = self.ends[passage_indices]
        starts, lengths = [positions[:0]], [positions[:0]]
        while len(positions):
            starts.append(positions)
            lengths.append(self.longest_match(positions))
            positions = positions + np.maximum(lengths[-1], 1)
            positions, ends = positions[positions < ends], ends[positions < ends]
        return np.concatenate(starts), np.concatenate(lengths)

    def long_factors(
        self, passage_indices: np.ndarray, window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of matches covering all duplicate windows in the passages."""
        starts, lengths = self.parse(passage_indices)
        factor_ids = np.cumsum(np.bincount(starts, minlength=len(self.suffixes)))
        sizes = self.ends[passage_indices] - self.starts[passage_indices]
        window_starts = concat_ranges(self.starts[passage_indices], sizes - window + 1)
        crossing_starts = window_starts[
            factor_ids[window_starts + window - 1] > factor_ids[window_starts]
        ]
        starts = np.concatenate([starts, crossing_starts])
        lengths = np.concatenate([lengths, self.longest_match(crossing_starts)])
        return starts[lengths >= window], (starts + lengths)[lengths >= window]


def _build_keyed_batch(
    batch: pa.RecordBatch, indices: np.ndarray, **columns
) -> pa.RecordBatch:
    """Build a record batch from the row keys at ``indices`` and the given columns."""
    return pa.record_batch(
        {**{name: batch[name].take(indices) for name in ROW_KEY}, **columns}
    )


def _find_runs(window: int, batches: Batches) -> Batches:
    """Yield the anchor, first word position and window count of each passage."""
    ngram_size = max(window // 3, 1)
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        ngram_hashes = window_hashes(words.hashes(), ngram_size)
        # Pack the position into the low bits so the minimum also locates the leftmost minimizer.
        packed = ngram_hashes & ~_POSITION_MASK | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        starts = words.window_starts(window)
        anchor_positions = (
            sliding_reduce(packed, window - ngram_size + 1, np.minimum)[starts]
            & _POSITION_MASK
        )
        run_starts = find_run_starts(anchor_positions)
        doc_indices = np.searchsorted(words.bounds, starts[run_starts], "right") - 1
        yield _build_keyed_batch(
            batch,
            doc_indices,
            anchor=ngram_hashes[anchor_positions[run_starts]].view(np.int64),
            first=(starts[run_starts] - words.bounds[doc_indices]).astype(np.int32),
            windows=np.diff(run_starts, append=len(starts)).astype(np.int32),
        )


def _extract_passages(window: int, batches: Batches) -> Batches:
    """Yield the text and block key of each shared passage, or of each window for hot anchors."""
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        runs, bounds = from_lists(batch["runs"])
        anchors, offsets, n_windows, is_hot = (
            np.asarray(field) for field in runs.flatten()
        )
        rows_per_run = np.where(is_hot, n_windows, 1)
        run_indices = sizes_to_row_indices(rows_per_run)
        offsets = concat_ranges(offsets, rows_per_run)
        doc_indices = sizes_to_row_indices(np.diff(bounds))[run_indices]
        starts = words.bounds[doc_indices] + offsets
        sizes = np.where(is_hot, window, window + n_windows - 1)[run_indices]
        block_keys = anchors[run_indices]
        if is_hot.any():
            window_keys = window_hashes(words.hashes(), window).view(np.int64)
            block_keys = np.where(is_hot[run_indices], window_keys[starts], block_keys)
        for chunk in split_by_budget(sizes, 1 << 20):
            passages = pa.array(
                words.stretches(starts[chunk], starts[chunk] + sizes[chunk]),
                pa.binary(),
            )
            chunk_offsets = offsets[chunk].astype(np.int32)
            yield _build_keyed_batch(
                batch,
                doc_indices[chunk],
                block=block_keys[chunk],
                first=chunk_offsets,
                passage=passages,
            )


def _find_duplicate_spans(window: int, batches: Batches) -> Batches:
    """Yield each passage's duplicate span. Its windows all overlap, so there is at most one."""
    for batch in rebatch_by_key(slice_batches(batches, "passage"), "block"):
        block = ReferenceBlock(batch["passage"])
        is_duplicate = np.asarray(batch["copied"])
        # A passage that occurs more than once matches in full, so it needs no parsing.
        sizes = block.ends - block.starts
        low = np.where(is_duplicate, 0, sizes)
        high = np.where(is_duplicate, sizes, 0)
        starts, ends = block.long_factors(np.flatnonzero(~is_duplicate), window)
        passage_indices = np.searchsorted(block.starts, starts, "right") - 1
        np.minimum.at(low, passage_indices, starts - block.starts[passage_indices])
        np.maximum.at(high, passage_indices, ends - block.starts[passage_indices])
        yield pa.record_batch(
            [
                batch["block"],
                batch["passage_key"],
                low.astype(np.int32),
                high.astype(np.int32),
            ],
            ["block", "passage_key", "low", "high"],
        ).filter(low < high)


def _remove_spans(batches: Batches) -> Batches:
    """Merge each document's spans and remove them and their trailing whitespace from its text."""
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        spans, bounds = from_lists(batch["spans"])
        doc_offsets = words.bounds[:-1].repeat(np.diff(bounds))
        is_removed = covered(
            *(doc_offsets + field.to_numpy() for field in spans.flatten()), len(words)
        )

        word_to_doc = words.owners()
        run_starts = find_run_starts(word_to_doc, is_removed)
        run_ends = np.append(run_starts[1:], len(words))[: len(run_starts)]
        starts = run_starts[is_removed[run_starts]]
        ends = run_ends[is_removed[run_starts]]
        doc_indices = word_to_doc[starts]
        merged = pa.StructArray.from_arrays(
            [starts - words.bounds[doc_indices], ends - words.bounds[doc_indices]],
            ["start", "end"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": np.diff(sizes_to_bounds(is_removed)[words.bounds]),
                "spans": to_lists(
                    merged,
                    sizes_to_bounds(np.bincount(doc_indices, minlength=len(batch))),
                ),
                "text": words.texts_without(starts, ends),
            }
        )
