"""Build each document's shingle set, ordered by ascending document frequency.

Exploding to one row per shingle would make the shuffle many times larger than the corpus. Instead,
documents are hash-partitioned into shards and shingles into buckets. Each shard sends every bucket
one packed message with its distinct shingles and their counts, and receives a one-byte frequency
level for each. Even a shingle in a third of all documents adds only one entry per shard to its
bucket.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import (
    sizes_to_bounds,
    from_binary,
    sizes_to_row_indices,
    concat_ranges,
    find_run_starts,
    to_binary,
    to_lists,
)
from panelcast.llm.corpus import doc_id, materialize, text_or_empty
from panelcast.llm.words import Words, mix64, window_hashes

# Shard size scales with the square root of corpus size, within these limits, to avoid tiny messages.
MIN_SHARD_BYTES = 4 * 1024**2
MAX_SHARD_BYTES = 64 * 1024**2

PROFILE_SCHEMA = (
    "doc_id bigint, size bigint, fingerprint binary, prefix_size int, group bigint, home bigint, "
    "shared array<bigint>"
)


def meets_jaccard_threshold(overlap, total_size, threshold: Fraction):
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


class ShingleSets:
    """The shingle sets of a shard's documents, as indices into its sorted 64-bit ``hashes``."""

    def __init__(self, shard: pa.Table, width: int):
        docs = shard.group_by("doc_id", use_threads=False).aggregate([("text", "max")])
        self.doc_ids = docs["doc_id"]
        words = Words(pc.ascii_lower(docs["text_max"]).combine_chunks())

        # Zero-pad texts shorter than the shingle width to one full shingle.
        counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
        bounds = sizes_to_bounds(np.maximum(words.counts, width))
        padded = np.zeros(bounds[-1], np.uint64)
        padded[concat_ranges(bounds[:-1], words.counts)] = words.hashes()
        shingles = window_hashes(padded, width)[concat_ranges(bounds[:-1], counts)]

        self.hashes, hash_indices = np.unique(shingles, return_inverse=True)
        entries = np.sort(sizes_to_row_indices(counts) << 32 | hash_indices)
        entries = entries[find_run_starts(entries)]
        self.owners = entries >> 32
        self.numbers = entries & 0xFFFFFFFF
        self.sizes = np.bincount(self.owners, minlength=len(docs))


def build_shingle_profiles(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Build document profiles for a prefix-filter join and materialize them in the shared folder.

    A set's prefix holds enough of its rarest shingles that any similar set must have one of them
    in its own prefix. Shingles unique to one document cannot match, so they are only counted.

    ``size``         the number of shingles.
    ``fingerprint``  a 128-bit hash of the set.
    ``prefix_size``  the number of prefix shingles shared with other documents; 0 rules out a match.
    ``group``        a hash of the set size and the shared prefix shingles.
    ``home``         the most frequent shared prefix shingle, used to co-locate near-duplicates.
    ``shared``       all shingles shared with other documents, rarest first. Empty if no match is
                     possible, and for all but one copy of a set in each shard.
    """
    texts = docs.select(doc_id(), text_or_empty()).dropna()
    corpus_bytes = texts.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    shard_bytes = min(
        max(math.isqrt(512 * corpus_bytes), MIN_SHARD_BYTES), MAX_SHARD_BYTES
    )
    n_shards = max(
        math.ceil(corpus_bytes / shard_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )

    def build_requests(shard: pa.Table) -> pa.Table:
        return _build_frequency_requests(
            shard["shard"][0].as_py(), ShingleSets(shard, width), n_shards
        )

    def build_profiles(shard: pa.Table, responses: pa.Table) -> pa.Table:
        levels, _ = from_binary(
            responses.sort_by("bucket")["levels"].combine_chunks(), "u1"
        )
        return _build_shard_profiles(ShingleSets(shard, width), levels, threshold)

    shards = texts.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), F.lit(n_shards))
    ).groupBy("shard")
    responses = (
        shards.applyInArrow(
            build_requests, "sender bigint, bucket bigint, tags binary, counts binary"
        )
        .groupBy("bucket")
        .applyInArrow(
            _compute_frequency_levels, "sender bigint, bucket bigint, levels binary"
        )
    )
    profiles = shards.cogroup(responses.groupBy("sender")).applyInArrow(
        build_profiles, PROFILE_SCHEMA
    )
    return materialize(profiles)


def _build_frequency_requests(
    shard_id: int, sets: ShingleSets, n_buckets: int
) -> pa.Table:
    """Pack a shard's shingle hashes and counts into one frequency request per bucket.

    The upper 32 bits of a hash select the bucket, and only the lower 32 bits are sent. Collisions
    inflate a shingle's frequency equally for all documents, so they can add candidate pairs but
    never cause a false negative.
    """
    bucket_ids = ((sets.hashes >> 32) * n_buckets >> 32).astype(np.int64)
    bucket_starts = find_run_starts(bucket_ids)
    bounds = np.append(bucket_starts, len(bucket_ids))
    return pa.table(
        {
            "sender": np.full(len(bucket_starts), shard_id),
            "bucket": bucket_ids[bucket_starts],
            "tags": to_binary(sets.hashes.astype(np.uint32), bounds),
            "counts": to_binary(np.bincount(sets.numbers).astype(np.uint32), bounds),
        }
    )


def _compute_frequency_levels(messages: pa.Table) -> pa.Table:
    """Return each requested shingle's frequency level, ``ceil(log2(document frequency))``."""
    tags, bounds = from_binary(messages["tags"].combine_chunks(), np.uint32)
    counts, _ = from_binary(messages["counts"].combine_chunks(), np.uint32)
    tag_indices = np.unique(tags, return_inverse=True)[1]
    levels = np.ceil(np.log2(np.bincount(tag_indices, counts))).astype(np.uint8)[
        tag_indices
    ]
    return messages.select(["sender", "bucket"]).append_column(
        "levels", to_binary(levels, bounds)
    )


def _build_shard_profiles(
    sets: ShingleSets, levels: np.ndarray, threshold: Fraction
) -> pa.Table:
    frequency_order = np.argsort(levels, kind="stable")
    rank = np.empty_like(frequency_order)
    rank[frequency_order] = np.arange(len(rank))
    hash_indices = frequency_order[
        np.sort(sets.owners << 32 | rank[sets.numbers]) & 0xFFFFFFFF
    ]
    hashes = sets.hashes[hash_indices]
    bounds = sizes_to_bounds(sets.sizes)
    starts, ends = bounds[:-1], bounds[1:]

    # The (document, level) keys are sorted, so binary search finds a level's start in any document.
    doc_levels = sets.owners << 8 | levels[hash_indices]
    first_shared = np.searchsorted(doc_levels, np.arange(len(starts)) << 8 | 1)
    min_overlap = -(-sets.sizes * threshold.numerator // threshold.denominator)
    prefix_ends = np.clip(ends - min_overlap + 1, first_shared, ends)
    candidates = np.flatnonzero(prefix_ends > first_shared)
    locality_keys = np.zeros(len(starts), np.uint64)
    locality_keys[candidates] = hashes[
        np.searchsorted(doc_levels, doc_levels[prefix_ends[candidates] - 1])
    ]

    hash_sums = np.zeros((len(hashes) + 1, 2), np.uint64)
    hash_sums[1:, 0], hash_sums[1:, 1] = np.cumsum(hashes), np.cumsum(mix64(hashes))
    fingerprints = (hash_sums[ends] - hash_sums[starts]).view("V16").ravel()
    group_keys = (
        mix64(hash_sums[prefix_ends, 0] - hash_sums[first_shared, 0]).view(np.int64)
        + sets.sizes
    )
    shared_sizes = np.zeros(len(starts), np.int64)
    representatives = candidates[
        np.unique(fingerprints[candidates], return_index=True)[1]
    ]
    shared_sizes[representatives] = (ends - first_shared)[representatives]
    shared_hashes = hashes[concat_ranges(first_shared, shared_sizes)].view(np.int64)
    return pa.table(
        {
            "doc_id": sets.doc_ids,
            "size": sets.sizes,
            "fingerprint": to_binary(fingerprints, np.arange(len(bounds))),
            "prefix_size": (prefix_ends - first_shared).astype(np.int32),
            "group": group_keys,
            "home": locality_keys.view(np.int64),
            "shared": to_lists(shared_hashes, sizes_to_bounds(shared_sizes)),
        }
    )
