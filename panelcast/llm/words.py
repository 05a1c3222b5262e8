"""Vectorised tokenisation and word hashing for batches of texts, with no per-word Python loop."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.batches import (
    sizes_to_bounds,
    sizes_to_row_indices,
    concat_ranges,
    to_binary,
)

# Lookup tables for ``bytes.translate`` that map word bytes to 1 and separators to 0.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte >= 128 or bytes([byte]).isalnum() for byte in range(256))

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom permutation of 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining two halves, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` words."""
    return sliding_reduce(
        word_hashes, width, lambda left, right: mix64(left * _GOLDEN_GAMMA + right)
    )


class Words:
    """A batch of tokenised texts, split on ASCII whitespace by default.

    Word ``i`` is ``raw[starts[i]:ends[i]]``, and text ``t`` has words ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NOT_SPACE):
        encoded = texts.cast(pa.large_binary())
        # Prefix each text with a space, and pad the end with eight so that hashing can read ahead.
        self.raw = b" ".join([b"", *encoded.to_numpy(zero_copy_only=False), b" " * 7])
        self.inside = np.frombuffer(self.raw.translate(word_bytes), bool)
        boundaries = np.flatnonzero(self.inside[1:] != self.inside[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = sizes_to_bounds(pc.binary_length(encoded).to_numpy() + 1) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    @classmethod
    def folded(cls, texts: pa.Array, word_bytes: bytes = ALPHANUMERIC) -> Words:
        """Tokenise texts into lowercase runs of Unicode letters and digits."""
        cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
        return cls(pc.utf8_lower(cleaned), word_bytes)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return sizes_to_row_indices(self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        chunks = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=1)

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            value = chunks[starts] & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
            return mix64(mix64(value) + remaining_bytes.view(np.uint64) * _GOLDEN_GAMMA)

        lengths = self.ends - self.starts
        if max_bytes is not None:
            lengths = np.minimum(lengths, max_bytes)
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        offset = 8 * concat_ranges(1, extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(self.starts[word_idx] + offset, lengths[word_idx] - offset),
        )
        return hashes

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words as bytes, and each word's index into them."""
        data = np.frombuffer(self.raw, np.uint8)[self.inside]
        encoded = to_binary(
            data, sizes_to_bounds(self.ends - self.starts)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def stretches(self, start: np.ndarray, end: np.ndarray) -> list[bytes]:
        """Return the text of each word range from ``start`` (inclusive) to ``end`` (exclusive)."""
        byte_starts = self.starts[start].tolist()
        byte_ends = self.ends[end - 1].tolist()
        return [
            self.raw[low:high] for low, high in zip(byte_starts, byte_ends, strict=True)
        ]

    def texts_without(self, start: np.ndarray, end: np.ndarray) -> pa.Array:
        """Return the texts with these disjoint word ranges and their trailing whitespace removed."""
        text_ids = np.searchsorted(self.bounds, start, "right") - 1
        byte_starts = self.starts[start]
        next_starts = np.append(self.starts, len(self.raw))[end]
        byte_ends = np.minimum(next_starts, self.text_starts[text_ids + 1] - 1)
        keep_mask = np.ones(self.text_starts[-1], bool)
        keep_mask[self.text_starts - 1] = False
        keep_mask[concat_ranges(byte_starts, byte_ends - byte_starts)] = False
        sizes = np.diff(self.text_starts) - 1
        np.subtract.at(sizes, text_ids, byte_ends - byte_starts)
        remaining = np.frombuffer(self.raw, np.uint8, len(keep_mask))[keep_mask]
        return to_binary(remaining, sizes_to_bounds(sizes)).view(pa.string())
