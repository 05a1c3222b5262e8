"""Exact Jaccard self-join over word shingles using grouped prefix filtering (Bouros et al., 2012).

1. Order shingles by ascending frequency, which leaves most documents without any candidate.
2. Deduplicate identical sets, and group sets with the same prefix and size.
3. Assign groups to buckets (the ``home`` column). The core of a large bucket is proven to be linked
   without pairwise comparisons, and moves to its own bucket.
4. Find candidate bucket pairs (``host``, ``guest``) with an inverted index of prefix shingles.
5. Partition the comparisons into tiles of bounded size. Each tile applies prefix, length and count
   filters to its group pairs, expands the remaining ones to set pairs and verifies them on bitsets.
6. Emit only link counts and a spanning forest from each tile, never the pairs, so a loose cluster
   of near-duplicates costs bit operations across many tasks instead of causing a row explosion.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import (
    from_lists,
    sizes_to_row_indices,
    split_by_budget,
    concat_ranges,
)
from panelcast.llm.components import connected_components, union_components
from panelcast.llm.cores import deduplicate_sets
from panelcast.llm.corpus import materialize, size_aware_lookup_join
from panelcast.llm.shingles import build_shingle_profiles, meets_jaccard_threshold
from panelcast.operators.keyed import lookup_join

# Lower and upper bounds on the target number of shingles per tile side when a bucket is split.
MIN_TILE_SHINGLES = 1 << 15
TILE_SHINGLES = 1 << 19

# Minimum weight of a set, in shingles. This also bounds the number of pairs per tile.
MIN_WEIGHT = 256


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
    count_links: bool = True,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. Each set holds the
    distinct ``width``-word shingles as 64-bit hashes; a shorter text is a single shingle. Null
    texts and texts without words have empty sets and are never linked.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest id in its
    connected component) and ``n_links`` (the number of directly linked documents). Rows with a
    null id are dropped, and rows that share an id are deduplicated to the text that sorts last.
    Other columns are ignored. ``tile_shingles`` bounds memory and never changes the result.
    Disabling ``count_links`` omits ``n_links`` and finds the same components in fewer comparisons.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("The width must be at least 1, and the threshold in (0, 1]")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    profiles = build_shingle_profiles(docs, width, exact_threshold)
    sets = deduplicate_sets(profiles, exact_threshold, cliques=count_links)

    def compute_tile_links(rows: pa.Table) -> pa.Table:
        return Tile(rows, exact_threshold).links()

    links = materialize(
        _partition_into_tiles(sets.drop("fingerprint"), exact_threshold, tile_shingles)
        .groupBy("host", "host_part", "guest_part")
        .applyInArrow(compute_tile_links, "set_id bigint, root bigint, links bigint")
        .union(_core_links(sets))
    )
    components = connected_components(links.selectExpr("set_id AS a", "root AS b"))
    set_summary = (
        sets.selectExpr(
            "set_id", "set_id AS root", "copies - 1 AS links", "fingerprint"
        )
        .unionByName(links, allowMissingColumns=True)
        .unionByName(components.toDF("set_id", "root"), allowMissingColumns=True)
        .groupBy("set_id")
        .agg(
            F.max("fingerprint").alias("fingerprint"),
            F.min("root").alias("root"),
            F.sum("links").alias("links"),
        )
    )
    members = profiles.select("doc_id", "size", "fingerprint")
    joined = lookup_join(members, set_summary, ["fingerprint"]).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "doc_id").alias("component_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
    )
    return joined if count_links else joined.drop("n_links")


def _core_links(sets: DataFrame) -> DataFrame:
    """Return roots and link counts in the tile output schema, treating each core as a clique."""
    members = sets.filter("in_core").select("home", "set_id", "copies")
    cores = members.groupBy("home").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("documents")
    )
    linked = lookup_join(members, cores, ["home"], "inner")
    return linked.selectExpr("set_id", "root", "documents - copies AS links")


def find_candidate_bucket_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the bucket pairs to compare, with the lower-weight bucket as ``guest``.

    Any bucket other than a core may also be paired with itself.
    """
    groups = sets.groupBy(
        "home", "size", F.slice("shared", 1, "prefix_size").alias("prefix")
    ).agg(
        F.max(F.size("shared")).cast("bigint").alias("shared_size"),
        F.sum(F.greatest(F.size("shared"), F.lit(MIN_WEIGHT))).alias("weight"),
        F.count_if(~F.col("in_core")).alias("loose"),
    )
    buckets = groups.groupBy("home").agg(
        F.sum("weight").alias("weight"), F.sum("loose").alias("loose")
    )
    # The overlap of two sets is bounded by the shorter suffix from their first common shingle.
    postings = (
        lookup_join(groups.drop("weight", "loose"), buckets, ["home"], "inner")
        .select("*", F.posexplode("prefix").alias("position", "shingle"))
        .groupBy("shingle", "home", "weight", "loose")
        .agg(F.min("size").alias("size"), F.expr("max(shared_size - position) AS rest"))
    )
    is_candidate = meets_jaccard_threshold(
        F.least("host.rest", "guest.rest"),
        F.col("host.size") + F.col("guest.size"),
        threshold,
    )
    return (
        postings.alias("host")
        .join(postings.alias("guest"), "shingle")
        .filter(is_candidate)
        .filter(
            "(host.weight, host.home) > (guest.weight, guest.home)"
            " OR host.home = guest.home AND host.loose > 1"
        )
        .select("host.home", "host.weight", "guest.home", "guest.weight")
        .toDF("host", "host_weight", "guest", "guest_weight")
        .distinct()
    )


def _choose_tile_size(bucket_pairs: DataFrame, tile_shingles: int) -> float:
    """Choose the number of shingles per tile side.

    Larger tiles replicate fewer sets, but no tile should exceed half the average work per task.
    """
    total_cost = (
        bucket_pairs.agg(F.expr("sum(double(host_weight) * guest_weight)")).first()[0]
        or 0
    )
    num_partitions = int(
        bucket_pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return min(
        max(math.sqrt(total_cost / num_partitions / 2), MIN_TILE_SHINGLES),
        tile_shingles,
    )


def _partition_into_tiles(
    sets: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Hash-partition each host bucket and its guest sets, with one tile per partition pair."""
    bucket_pairs = materialize(find_candidate_bucket_pairs(sets, threshold))
    tile_size = _choose_tile_size(bucket_pairs, tile_shingles)
    grids = bucket_pairs.groupBy("host").agg(
        F.ceil(F.max("host_weight") / tile_size).alias("host_parts"),
        F.ceil(F.sum("guest_weight") / tile_size).alias("guest_parts"),
    )
    host_side = grids.selectExpr("host AS home", "true AS is_host", *grids.columns)
    guest_side = lookup_join(bucket_pairs, grids, ["host"], "inner").selectExpr(
        "guest", "false", *grids.columns
    )
    return (
        size_aware_lookup_join(sets, host_side.union(guest_side), ["home"], "inner")
        .selectExpr(
            "*",
            "explode(sequence(0, if(is_host, guest_parts, host_parts) - 1)) AS facing",
        )
        .selectExpr(
            *(f"`{name}`" for name in sets.columns),
            "is_host",
            "host",
            "if(is_host, pmod(xxhash64(set_id), host_parts), facing) AS host_part",
            "if(is_host, facing, pmod(xxhash64(set_id), guest_parts)) AS guest_part",
        )
    )


class Tile:
    """A block of the join that compares one host bucket partition with one guest partition."""

    GUEST_SHINGLES = 1 << 15
    BIT_WORDS = 1 << 19

    def __init__(self, rows: pa.Table, threshold: Fraction):
        self.threshold = threshold
        shingles, offsets = from_lists(rows["shared"].combine_chunks())
        unique_shingles, self.shingles = np.unique(
            shingles.to_numpy(), return_inverse=True
        )
        self.vocabulary = len(unique_shingles)
        self.starts = offsets[:-1]
        self.shared_size = np.diff(offsets)
        self.size, self.prefix_size, self.group, self.copies, self.is_host = (
            rows[name].to_numpy()
            for name in ("size", "prefix_size", "group", "copies", "is_host")
        )
        self.foreign = rows["home"].to_numpy() != rows["host"].to_numpy()
        self.set_ids, self.node = np.unique(
            rows["set_id"].to_numpy(), return_inverse=True
        )

    def links(self) -> pa.Table:
        """Return each linked set's tile-local root (smallest set id) and linked document count."""
        hosts = np.flatnonzero(self.is_host)
        guests = np.flatnonzero(~self.is_host)
        guests = guests[np.argsort(self.group[guests])]
        roots = np.arange(len(self.set_ids))
        link_counts = np.zeros(len(self.set_ids), np.int64)
        for batch in split_by_budget(
            np.maximum(self.shared_size[guests], MIN_WEIGHT), self.GUEST_SHINGLES
        ):
            candidates = self._candidates(hosts, guests[batch])
            left = hosts[candidates[0]]
            right = guests[batch][candidates[1]]
            overlap = self._overlaps(
                hosts, guests[batch], self.shared_size, *candidates
            )
            is_similar = meets_jaccard_threshold(
                overlap, self.size[left] + self.size[right], self.threshold
            )
            left, right = left[is_similar], right[is_similar]
            np.add.at(link_counts, self.node[left], self.copies[right])
            np.add.at(link_counts, self.node[right], self.copies[left])
            roots = union_components(roots, self.node[left], self.node[right])
        columns = {
            "set_id": self.set_ids,
            "root": self.set_ids[roots],
            "links": link_counts,
        }
        return pa.table(
            {name: values[link_counts > 0] for name, values in columns.items()}
        )

    def _candidates(
        self, hosts: np.ndarray, guests: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter group pairs and expand them to index pairs into ``hosts`` and ``guests``."""
        (left, host_group), (right, guest_group) = self._groups(hosts), self._groups(
            guests
        )
        size_sums = self.size[left, None] + self.size[right]
        min_sizes = np.minimum.outer(self.size[left], self.size[right])
        is_candidate = meets_jaccard_threshold(min_sizes, size_sums, self.threshold)
        i, j = np.nonzero(is_candidate)
        # Any common shingle not in both prefixes is in the suffix of the set whose prefix ends first.
        prefix_overlap = self._overlaps(left, right, self.prefix_size, i, j)
        suffix_sizes = self.shared_size - self.prefix_size
        max_overlap = prefix_overlap + np.maximum(
            suffix_sizes[left[i]], suffix_sizes[right[j]]
        )
        is_candidate[i, j] = (prefix_overlap > 0) & meets_jaccard_threshold(
            max_overlap, size_sums[i, j], self.threshold
        )
        # Pairs within a bucket appear in both orders, so keep only one.
        is_canonical = self.foreign[guests] | (
            self.node[hosts, None] < self.node[guests]
        )
        return np.nonzero(is_candidate[host_group][:, guest_group] & is_canonical)

    def _groups(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return one representative row per group, and each row's group index."""
        _, first_idx, group_idx = np.unique(
            self.group[rows], return_index=True, return_inverse=True
        )
        return rows[first_idx], group_idx

    def _overlaps(
        self,
        left: np.ndarray,
        right: np.ndarray,
        lengths: np.ndarray,
        i: np.ndarray,
        j: np.ndarray,
    ) -> np.ndarray:
        """Count shingles common to ``left[i]`` and ``right[j]``, each truncated to ``lengths``."""
        sides = [
            self.shingles[concat_ranges(self.starts[rows], lengths[rows])]
            for rows in (left, right)
        ]
        present = np.zeros((2, self.vocabulary), bool)
        present[0, sides[0]] = present[1, sides[1]] = True
        is_common = present[0] & present[1]
        bit_idx = np.cumsum(is_common) - 1
        num_words = np.count_nonzero(is_common) // 64 + 1

        def build_bitsets(rows: np.ndarray, shingles: np.ndarray) -> np.ndarray:
            bits = (
                sizes_to_row_indices(lengths[rows]) * (64 * num_words)
                + bit_idx[shingles]
            )[is_common[shingles]]
            words = np.zeros(len(rows) * num_words, np.int64)
            np.add.at(words, bits >> 6, 1 << (bits & 63))
            return words.view(np.uint64).reshape(len(rows), num_words)

        left_bits = build_bitsets(left, sides[0])
        right_bits = build_bitsets(right, sides[1])
        overlaps = np.empty(len(i), np.int64)
        batch_size = self.BIT_WORDS // num_words + 1
        for batch_start in range(0, len(i), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            overlaps[batch] = np.bitwise_count(
                left_bits[i[batch]] & right_bits[j[batch]]
            ).sum(axis=1)
        return overlaps
