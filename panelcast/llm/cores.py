"""Find the core of a large near-duplicate cluster without pairwise comparisons.

Each hot bucket (the ``home`` column) gets a centroid: the shingles present in most of its sets.
Each set is compared only with that centroid, and sufficiently similar sets are moved to a separate
bucket, the core.

- When links are counted, a core is a clique. Sets that share ``a`` and ``b`` shingles with a
  centroid of size ``c`` share at least ``a + b - c`` with each other. The threshold test is linear,
  so if two sets each pass it under this bound when paired with themselves, the pair passes too.
- When only components are needed, a core is a star, which has about twice the radius. The centroid
  is replaced by the nearest actual set, and all sets linked to that set are in one component.

Both guarantees hold for any centroid. A better centroid only makes the core larger.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.corpus import materialize, size_aware_lookup_join
from panelcast.llm.shingles import meets_jaccard_threshold
from panelcast.operators.keyed import lookup_join

# For buckets with fewer sets than this, pairwise comparison is cheaper than finding a core.
HOT_BUCKET_THRESHOLD = 32


def deduplicate_sets(
    profiles: DataFrame, threshold: Fraction, cliques: bool = True
) -> DataFrame:
    """Materialize the distinct candidate sets, adding ``set_id``, ``copies`` and ``in_core``."""
    # Use even bucket ids, reserving odd ids for the cores.
    candidates = profiles.filter("prefix_size > 0").withColumn(
        "home", F.shiftleft("home", 1)
    )
    distinct_sets = candidates.groupBy(
        "fingerprint", "size", "prefix_size", "group", "home"
    ).agg(
        F.min("doc_id").alias("set_id"),
        F.count("*").alias("copies"),
        F.max("shared").alias("shared"),
    )
    shingle_sets = candidates.filter("size(shared) > 0").select(
        "home", "size", "shared", "fingerprint"
    )
    centroids = _compute_centroids(shingle_sets, threshold)
    overlap = _intersection_size("shared", "centre")
    if cliques:
        in_core = meets_jaccard_threshold(
            2 * overlap - _size("centre"), 2 * F.col("size"), threshold
        )
    else:
        centroids = _find_nearest_sets(shingle_sets, centroids)
        in_core = meets_jaccard_threshold(
            overlap, F.col("size") + F.col("centre_size"), threshold
        )
    return materialize(
        size_aware_lookup_join(distinct_sets, centroids, ["home"])
        .withColumn("in_core", F.coalesce(in_core, F.lit(False)))
        .withColumn("home", F.expr("if(in_core, core, home)"))
        .select(*distinct_sets.columns, "in_core")
    )


def _compute_centroids(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute the ``core`` id and centroid (``centre``) of each hot bucket.

    A centroid is less than twice the mean set size. Text edits can spread a cluster over several
    buckets, whose centroids usually have the same maximum hash. Buckets are grouped by that hash
    and use the core of the group's largest bucket if their centroids are similar enough.
    """
    bucket_sizes = shingle_sets.groupBy("home").agg(F.count("*").alias("members"))
    centroids = materialize(
        size_aware_lookup_join(
            shingle_sets,
            bucket_sizes.filter(F.col("members") >= HOT_BUCKET_THRESHOLD),
            ["home"],
            "inner",
        )
        .select("home", "members", F.explode("shared").alias("shingle"))
        .groupBy("home", "members", "shingle")
        .count()
        .filter("2 * count > members")
        .groupBy("home", "members")
        .agg(
            F.collect_list("shingle").alias("centre"), F.max("shingle").alias("family")
        )
        .selectExpr(
            "home", "family", "struct(members, home + 1 AS core, centre) AS own"
        )
    )
    largest_buckets = centroids.groupBy("family").agg(F.max("own").alias("leader"))
    columns = "own.centre", "leader.centre"
    is_similar = meets_jaccard_threshold(
        _intersection_size(*columns), _size(columns[0]) + _size(columns[1]), threshold
    )
    return (
        lookup_join(centroids, largest_buckets, ["family"], "inner")
        .withColumn(
            "chosen", F.when(is_similar, F.col("leader")).otherwise(F.col("own"))
        )
        .select("home", "chosen.core", "chosen.centre")
    )


def _find_nearest_sets(shingle_sets: DataFrame, centroids: DataFrame) -> DataFrame:
    """Replace each centroid with the nearest actual set and add that set's size."""
    candidate = F.struct(
        F.col("shared").alias("centre"), F.col("size").alias("centre_size")
    )
    similarity = F.struct(
        2 * _intersection_size("shared", "centre") - F.col("size"), "fingerprint"
    )
    nearest = (
        size_aware_lookup_join(shingle_sets, centroids, ["home"], "inner")
        .groupBy("core")
        .agg(F.max_by(candidate, similarity).alias("nearest"))
    )
    return lookup_join(
        centroids.drop("centre"), nearest.select("core", "nearest.*"), ["core"], "inner"
    )


def _size(shingles: Column | str) -> Column:
    return F.array_size(shingles).cast("bigint")


def _intersection_size(left: str, right: str) -> Column:
    return _size(F.array_intersect(left, right))
