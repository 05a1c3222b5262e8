"""Connected components for in-memory and distributed graphs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.corpus import materialize
from panelcast.operators.keyed import lookup_join

# Initial iterations that rank nodes by id. Typical inputs are star graphs centred on their
# smallest node, which contract in a single iteration under this ordering.
_STEPS_BY_ID = 2


def union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components joined by the given edges, labelling each with its smallest node."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels != (parent_labels := labels[labels])).any():
            labels = parent_labels
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of an edge list with columns ``a`` and ``b``.

    Returns each ``node`` with its ``component``, the smallest reachable node id. Nodes without an
    edge to another node are omitted.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is relabelled with the
    first-ranked node among itself and its neighbours, and self-loops are dropped. Random ranks
    shrink any graph by a constant factor per iteration. Only aggregations and lookup joins are
    used, so no task needs all the edges of one node.
    """
    edges = edges.select("a", "b").filter("a != b")
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        step = len(mappings)
        adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        parent = F.least(
            F.min(_node_priority("neighbour", step)), _node_priority("node", step)
        )
        mappings.append(
            materialize(adjacency.groupBy("node").agg(parent["id"].alias("name")))
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        ).filter("a != b")
        edges = materialize(
            contracted.selectExpr("least(a, b) a", "greatest(a, b) b").distinct()
        )
    if not mappings:
        return edges.toDF("node", "component").limit(0)

    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        labels = _relabel_nodes(mapping, "name", labels)
    if len(mappings) > _STEPS_BY_ID:
        labels = materialize(labels)
        min_node_ids = labels.groupBy("name").agg(F.min("node")).toDF("node", "name")
        labels = _relabel_nodes(labels, "name", min_node_ids)
    return labels.select("node", F.col("name").alias("component"))


def _node_priority(column: str, step: int) -> Column:
    rank = F.lit(0) if step < _STEPS_BY_ID else F.xxhash64(column, F.lit(step))
    return F.struct(rank.alias("draw"), F.col(column).alias("id"))


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their labels, leaving unmatched ids unchanged."""
    joined = lookup_join(
        df, labels.select("node", "name").toDF(column, "new_name"), [column]
    )
    return joined.withColumn(column, F.coalesce("new_name", column)).drop("new_name")
