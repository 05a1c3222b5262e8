"""Approximate nearest-neighbour search for similar series in other stores, avoiding a cross join.

Random-hyperplane LSH gives each shape a sign-bit code, and similar shapes tend to share a prefix
(Charikar, 2002). Spark sorts the shapes by code, each is compared with those near it in sort order,
and the top matches from several independent orderings are merged. Cost is linear in the number
of series, and range partitioning avoids skew even when many shapes are identical.

A very large store can fill entire blocks with its own series. Those blocks are also compared with
fallback candidates (``reserve``): the exact neighbours of a few hundred pivots (``scouts``). Pivots
are sampled by hash of the series key, so the largest stores get the most.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.spec import SALES, PanelSpec
from panelcast.workspace import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CODE_BITS = 62

# Shapes per search block. Each block is compared with itself and half a block on either side.
BLOCK_SIZE = 256

# Fallback candidates are collected and sent to every task; the product of these bounds their count.
NUM_PIVOTS = 512
PEERS_PER_PIVOT = 16


def find_peers(
    shapes: DataFrame,
    spec: PanelSpec = SALES,
    count: int = 5,
    n_orderings: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Find each series' ``count`` most similar series among those with a different first key.

    Returns ``peer_rank``, the peer's keys as ``peer_<key>`` and the exact ``similarity``. A series
    gets fewer peers only if fewer exist. The search is approximate; increase ``n_orderings`` to
    improve recall.
    """
    keys = list(spec.keys)
    peer_keys = [f"peer_{key}" for key in keys]
    hashes = {"owner": F.xxhash64(keys[0]), "lot": F.xxhash64(*keys)}
    points = checkpoint(shapes.select(*keys, "shape").withColumns(hashes))
    search = partial(
        _search_neighbours,
        reserve=_build_fallback_candidates(points, count),
        keys=keys,
        count=count,
    )

    @F.arrow_udf("array<bigint>")
    def compute_codes(shape: pa.Array) -> pa.Array:
        return _sign_codes(_to_matrix(shape), n_orderings, seed)

    output_template = points.select(
        *keys,
        *(F.col(key).alias(name) for key, name in zip(keys, peer_keys)),
        F.lit(0.0).alias("similarity"),
    )
    candidate_pairs = (
        points.select(
            "*", F.posexplode(compute_codes("shape")).alias("ordering", "code")
        )
        .repartitionByRange("ordering", "code", "lot")
        .sortWithinPartitions("ordering", "code", "lot")
        .mapInArrow(search, output_template.schema.toNullable())
    )
    rank_window = spec.series().orderBy(F.desc("similarity"), *peer_keys)
    return (
        candidate_pairs.repartition(*keys)
        .groupBy(*keys, *peer_keys)
        .agg(F.max("similarity").alias("similarity"))
        .select(
            *keys,
            F.row_number().over(rank_window).alias("peer_rank"),
            *peer_keys,
            "similarity",
        )
        .filter(F.col("peer_rank") <= count)
    )


def _build_fallback_candidates(points: DataFrame, count: int) -> pa.Table:
    """Collect the pivots' exact neighbours, plus a cross-store sample to ensure enough peers."""

    def take_per_group(
        df: DataFrame, group: str, order: Column, limit: int
    ) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(group).orderBy(order))
        return df.withColumn("turn", row_number).filter(F.col("turn") <= limit)

    pivots = points.orderBy("lot").limit(NUM_PIVOTS).toArrow()
    template = points.withColumns({"scout": F.col("lot"), "similarity": F.lit(0.0)})
    matches = points.mapInArrow(
        partial(_find_pivot_neighbours, scouts=pivots), template.schema.toNullable()
    )
    nearest = take_per_group(matches, "scout", F.desc("similarity"), PEERS_PER_PIVOT)
    # With at most ``count`` rows per store, ``2 * count`` rows include ``count`` from other stores.
    store_sample = (
        take_per_group(points, "owner", F.col("lot"), count)
        .orderBy("turn", "lot")
        .limit(2 * count)
    )
    candidates = nearest.select(*points.columns).union(
        store_sample.select(*points.columns)
    )
    return candidates.distinct().toArrow()


def _to_matrix(shapes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(shapes).to_numpy().reshape(len(shapes), -1)


def _sign_codes(vectors: np.ndarray, n_orderings: int, seed: int) -> pa.Array:
    planes = np.random.default_rng(seed).normal(
        size=(n_orderings, vectors.shape[1], CODE_BITS)
    )
    codes = (vectors @ planes > 0) @ (1 << np.arange(CODE_BITS))
    return pa.FixedSizeListArray.from_arrays(codes.T.ravel(), n_orderings).cast(
        pa.list_(pa.int64())
    )


def _find_top_k_candidates(
    queries: pa.Table, candidates: pa.Table, count: int
) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """Return each query's top matches with another ``owner``: aligned queries, peers and scores."""
    similarity = _to_matrix(queries["shape"]) @ _to_matrix(candidates["shape"]).T
    similarity[
        queries["owner"].to_numpy()[:, None] == candidates["owner"].to_numpy()
    ] = -np.inf
    top_k = np.argpartition(-similarity, min(count, len(candidates)) - 1)[:, :count]
    scores = np.take_along_axis(similarity, top_k, axis=1)
    row, col = np.nonzero(np.isfinite(scores))
    return queries.take(row), candidates.take(top_k[row, col]), scores[row, col]


def _find_pivot_neighbours(
    batches: Iterator[pa.RecordBatch], scouts: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield the shapes in each batch that are most similar to each pivot in ``scouts``."""
    for batch in batches:
        pivots, peers, scores = _find_top_k_candidates(
            scouts, pa.table(batch), PEERS_PER_PIVOT
        )
        matches = peers.append_column("scout", pivots["lot"]).append_column(
            "similarity", [scores]
        )
        yield from matches.to_batches()


def _search_neighbours(
    batches: Iterator[pa.RecordBatch], reserve: pa.Table, keys: list[str], count: int
) -> Iterator[pa.RecordBatch]:
    """Yield the nearest neighbours from other stores for every shape in the sorted batches."""
    for batch in batches:
        for block, candidates in _iter_candidate_blocks(pa.table(batch), reserve):
            queries, peers, scores = _find_top_k_candidates(block, candidates, count)
            yield from pa.table(
                {
                    **{key: queries[key] for key in keys},
                    **{f"peer_{key}": peers[key] for key in keys},
                    "similarity": scores,
                }
            ).to_batches()


def _iter_candidate_blocks(
    batch: pa.Table, reserve: pa.Table
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield each block of a sorted batch with the candidates to compare it against."""
    for ordering in batch["ordering"].unique():
        rows = batch.filter(pc.equal(batch["ordering"], ordering))
        for start in range(0, len(rows), BLOCK_SIZE):
            block = rows[start : start + BLOCK_SIZE]
            candidates = rows[
                max(start - BLOCK_SIZE // 2, 0) : start + BLOCK_SIZE + BLOCK_SIZE // 2
            ]
            yield block, candidates
            max_store_rows = np.unique(block["owner"], return_counts=True)[1].max()
            if len(block) - max_store_rows < BLOCK_SIZE // 2:
                yield block, reserve
