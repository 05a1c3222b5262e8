"""Detect benchmark contamination in training documents with approximate string matching.

Texts are tokenized into lowercase alphanumeric words. An item of ``m`` words matches a document
span within a word-level edit distance of ``k = floor(m * error_rate)``. If the item is split into
``k + 1`` pieces, at least one must match exactly (pigeonhole principle). Exact piece matches thus
yield all candidate regions, which are verified with the bit-parallel algorithm of Myers (1999).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import (
    sizes_to_row_indices,
    split_by_budget,
    concat_ranges,
    find_run_starts,
    slice_batches,
)
from panelcast.llm.corpus import (
    ROW_KEY,
    WorkerCached,
    unpack_with_results,
    size_aware_lookup_join,
    row_key,
    pack_row,
    text_or_empty,
)
from panelcast.llm.words import Words, window_hashes

# Target bytes of benchmark text per broadcast index. Larger benchmarks need one pass per block.
BLOCK_BYTES = 16 * 1024**2

RESULT_COLUMNS = ("contaminated", "n_items", "item_ids", "min_distance")


def min_substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text.

    Bit ``i`` of ``vp`` or ``vn`` marks a vertical delta of +1 or -1 from row ``i`` to the next in
    the current column of the distance matrix. ``hp`` and ``hn`` mark horizontal deltas, and ``d0``
    zero diagonal deltas. Python's arbitrary-precision integers support patterns of any length.
    """
    match_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        match_masks[symbol] = match_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << len(pattern) - 1
    vp, vn = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        xv = match_masks.get(symbol, 0) | vn
        d0 = (((xv & vp) + vp) ^ vp) | xv
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & last_bit) - bool(hn & last_bit)
        min_distance = min(min_distance, distance)
        vn = hp << 1 & d0 & full_mask
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
    return min_distance


class PieceIndex:
    """Index of benchmark item pieces (word n-grams), sorted by hash."""

    def __init__(self, items: pa.Table, error_rate: float, min_words: int):
        words = Words.folded(items["text"].combine_chunks())
        self.item_ids = items["item_id"].combine_chunks()
        self.words = words.hashes()
        self.bounds = words.bounds
        self.sizes = words.counts
        self.budgets = np.floor(self.sizes * error_rate + 1e-9).astype(np.int64)

        piece_counts = np.where(self.sizes >= min_words, self.budgets + 1, 0)
        item_idx = sizes_to_row_indices(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        offsets = piece_idx * self.sizes[item_idx] // piece_counts[item_idx]
        widths = (piece_idx + 1) * self.sizes[item_idx] // piece_counts[
            item_idx
        ] - offsets
        self.widths = np.unique(widths).tolist()
        hashes = np.zeros(len(item_idx), np.uint64)
        starts = self.bounds[item_idx] + offsets
        for width in self.widths:
            hashes[widths == width] = window_hashes(self.words, width)[
                starts[widths == width]
            ]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.item = item_idx[order]
        self.offset = offsets[order]

        # Prefilter on the leading hash bits so that most windows skip the binary search.
        self.shift = 64 - max(len(hashes).bit_length() + 4, 16)
        self.sieve = np.zeros(1 << 64 - self.shift, bool)
        self.sieve[hashes >> self.shift] = True

    def matches(self, texts: pa.Array) -> dict[tuple[int, int], int]:
        """Map (text index, item index) to edit distance for matches within the item's limit."""
        words = Words.folded(texts)
        hashes, distances = words.hashes(), {}
        for positions, piece_idx in self._hits(words, hashes):
            for text_idx, item_idx, low, high in self._regions(
                words.bounds, positions, piece_idx
            ):
                if distances.get((text_idx, item_idx)) == 0:
                    continue
                pattern = self.words[self.bounds[item_idx] : self.bounds[item_idx + 1]]
                distance = min_substring_edit_distance(
                    pattern.tolist(), hashes[low:high].tolist()
                )
                if distance <= distances.get(
                    (text_idx, item_idx), self.budgets[item_idx]
                ):
                    distances[text_idx, item_idx] = distance
        return distances

    def _hits(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word positions and piece indices of exact matches in bounded batches."""
        for width in self.widths:
            windows = window_hashes(hashes, width)
            positions = np.flatnonzero(
                self.sieve[(windows >> self.shift).view(np.int64)]
            )
            starts = np.searchsorted(self.hashes, windows[positions], "left")
            counts = np.searchsorted(self.hashes, windows[positions], "right") - starts
            text_ends = words.bounds[np.searchsorted(words.bounds, positions, "right")]
            counts[positions + width > text_ends] = 0
            for batch in split_by_budget(counts, 1 << 18):
                if counts[batch].any():
                    yield positions[batch].repeat(counts[batch]), concat_ranges(
                        starts[batch], counts[batch]
                    )

    def _regions(
        self, text_bounds: np.ndarray, positions: np.ndarray, piece_idx: np.ndarray
    ) -> list[list[int]]:
        """Expand hits into merged candidate regions: text index, item index and word range."""
        text_idx = np.searchsorted(text_bounds, positions, "right") - 1
        item_idx = self.item[piece_idx]
        starts = positions - self.offset[piece_idx]
        order = np.lexsort((starts, item_idx, text_idx))
        text_idx = text_idx[order]
        item_idx = item_idx[order]
        starts = starts[order]
        low = np.maximum(starts - self.budgets[item_idx], text_bounds[text_idx])
        high = np.minimum(
            starts + self.sizes[item_idx] + self.budgets[item_idx],
            text_bounds[text_idx + 1],
        )
        run_starts = np.union1d(
            find_run_starts(text_idx, item_idx),
            np.flatnonzero(low[1:] >= high[:-1]) + 1,
        )
        merged = [
            text_idx[run_starts],
            item_idx[run_starts],
            low[run_starts],
            np.maximum.reduceat(high, run_starts),
        ]
        return np.column_stack(merged).tolist()


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag documents that contain an item from ``benchmark`` (``item_id``, ``text``).

    Adds ``contaminated``, ``n_items``, the sorted ``item_ids``, and ``min_distance``, the minimum
    word-level edit distance (null if nothing matches). Items shorter than ``min_words`` words,
    including null and empty ones, are ignored because they are not evidence of leakage. Null and
    empty documents are never flagged, and an empty benchmark flags nothing. Returns one row per
    input row, regardless of its id. Items that share an id count once, and a null item id is
    counted in ``n_items`` but omitted from ``item_ids``.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError("error_rate must be in [0, 1) and min_words at least 1")
    items = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty()
    ).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    indexes = (
        PieceIndex(items.filter(block_id == block).toArrow(), error_rate, min_words)
        for block in range(num_blocks)
    )
    matches = reduce(
        DataFrame.union, (_find_benchmark_matches(docs, index) for index in indexes)
    )
    summary = matches.groupBy(*ROW_KEY).agg(
        F.size(F.collect_set(F.struct("item_id"))).cast("bigint").alias("n_items"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.min("distance").alias("min_distance"),
    )
    flagged = size_aware_lookup_join(
        docs.select(pack_row(), *row_key()), summary, ROW_KEY
    ).withColumns(
        {
            "contaminated": F.col("n_items").isNotNull(),
            "n_items": F.coalesce("n_items", F.lit(0)),
            "item_ids": F.coalesce("item_ids", F.array().cast("array<bigint>")),
        }
    )
    return unpack_with_results(flagged, RESULT_COLUMNS)


def _find_benchmark_matches(docs: DataFrame, index: PieceIndex) -> DataFrame:
    """Return one row per matching pair of document and indexed benchmark item."""
    cached_index = WorkerCached(docs.sparkSession, index)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_index = cached_index.get()
        for batch in slice_batches(batches):
            if distances := worker_index.matches(batch["text"]):
                text_idx, item_idx = map(list, zip(*distances, strict=True))
                keys = batch.select(list(ROW_KEY)).take(text_idx)
                keys = keys.append_column(
                    "item_id", worker_index.item_ids.take(item_idx)
                )
                yield keys.append_column(
                    "distance", pa.array(distances.values(), pa.int64())
                )

    return docs.select(*row_key(), text_or_empty()).mapInArrow(
        match_batches, "id_key bigint, text_key bigint, item_id bigint, distance bigint"
    )
