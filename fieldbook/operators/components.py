"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the lowest-hash node it is known to be connected to. This
removes a constant fraction of the nodes regardless of the graph's shape, so even a long chain takes
a logarithmic number of progressively cheaper iterations. Each task also computes the components of
its own edges locally, which avoids most of the final iterations.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.operators.joins import lookup
from fieldbook.runtime import checkpoint, register_module_by_value

register_module_by_value(__name__)

# Number of Arrow batches of edges that a task holds in memory at a time.
_BATCHES_PER_CHUNK = 100

# A task with more edges can contract longer paths, so coalesce to fewer partitions as the graph shrinks.
EDGES_PER_TASK = 500_000


def find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's connected component. Nodes are numbered from 0."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _propose_merges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in itertools.batched(batches, _BATCHES_PER_CHUNK):
        a, b, hash_a, hash_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        nodes, first_indices, endpoints = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        by_hash = np.argsort(np.concatenate([hash_a, hash_b])[first_indices])
        roots = find_component_roots(
            *np.split(np.argsort(by_hash)[endpoints], 2), len(nodes)
        )
        yield pa.record_batch(
            {"node": nodes[by_hash], "merged_into": nodes[by_hash][roots]}
        )


def _merges(edges: DataFrame, seed: int) -> DataFrame:
    """For each node with an edge, select the lowest-hash merge target proposed by any task."""
    hashed = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS hash_a", f"xxhash64({seed}, b) AS hash_b"
    )
    proposals = hashed.mapInArrow(_propose_merges, "node bigint, merged_into bigint")
    return proposals.groupBy("node").agg(
        F.expr(f"min_by(merged_into, xxhash64({seed}, merged_into)) AS merged_into")
    )


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each merged node in ``column`` with its merge target."""
    merged = lookup(df, merges.toDF(column, "_successor"), [column])
    return merged.withColumn(column, F.coalesce("_successor", column)).drop(
        "_successor"
    )


def with_component(
    nodes: DataFrame,
    node_col: str,
    edges: DataFrame,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add a ``component`` label that two ``node_col`` values share if and only if ``edges`` connect them.

    ``edges`` must have two non-null integer columns.
    """
    merge_history = []
    edges = checkpoint(edges.toDF("a", "b").where("a <> b"))
    while n_edges := edges.count():
        edges = edges.coalesce(math.ceil(n_edges / edges_per_task))
        merge_history.append(
            merges := checkpoint(_merges(edges, seed=len(merge_history)))
        )
        contracted = _apply_merges(
            _apply_merges(edges, "a", merges), "b", merges
        ).where("a <> b")
        edges = checkpoint(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
    labelled = nodes.withColumn("component", F.col(node_col))
    if not merge_history:
        return labelled
    # Later iterations produce smaller mappings, so compose the merges in reverse order.
    composed_merges = merge_history.pop()
    for merges in reversed(merge_history):
        composed_merges = checkpoint(
            _apply_merges(merges, "merged_into", composed_merges)
        )
    return _apply_merges(labelled, "component", composed_merges)
