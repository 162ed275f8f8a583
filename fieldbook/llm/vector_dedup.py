"""Find near-duplicate embeddings with an inverted multi-index and verify them by exact cosine similarity.

Every vector is indexed as a *member* of its nearest cell and probes its nearest few cells as a *query*. Spark groups
each cell's members and queries into tiles whose size stays bounded even for skewed cells. Each tile returns link counts
and a spanning forest rather than all matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.arrays import list_array, lengths_to_offsets, get_segment_ids
from fieldbook.llm.frames import (
    bounded_sample,
    draw,
    materialize,
    join_lookup,
    with_component_min,
    workspace,
)
from fieldbook.llm.multi_index import MultiIndex, l2_normalize
from fieldbook.operators.components import find_component_roots
from fieldbook.operators.joins import lookup
from fieldbook.runtime import register_module_by_value

register_module_by_value(__name__)

MIN_COSINE = 0.95

# The index is tuned to this recall for pairs exactly at the threshold. Recall is higher for more similar pairs.
TARGET_RECALL = 0.99

# Maximum number of vectors used to fit the codebooks.
SAMPLE_VECTORS = 20_000

# Approximate limit on the number of queries, and on the number of members, in a tile.
TILE_VECTORS = 1024

_VECTORS_PER_CELL = 64
_CENTROIDS = range(4, 2049)
_VECTORS_PER_BATCH = 1024


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with ``dim`` columns. Shorter ones are padded and longer ones wrap around.

    Each vector is scaled by a power of two, which is exact and prevents overflow or underflow when squaring.
    """
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = vectors.flatten().to_numpy().astype(np.float64)
    offsets = lengths_to_offsets(vectors.value_lengths().to_numpy())
    row_ids = get_segment_ids(offsets)
    values = np.ldexp(
        values, -np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))[1][row_ids]
    )
    flat_indices = row_ids * dim + (np.arange(len(values)) - offsets[row_ids]) % dim
    return np.bincount(flat_indices, values, len(vectors) * dim).reshape(-1, dim)


def _with_cells(
    points: DataFrame, min_cosine: float, target_recall: float, sample_vectors: int
) -> DataFrame:
    """Add the ``cells`` that each vector probes, starting with the cell it belongs to."""
    n_points, dim = points.agg(
        F.count("*"), F.mode(F.size("vector"), deterministic=True)
    ).first()
    sample = bounded_sample(
        points.select("vector"), draw("vector") * n_points, sample_vectors
    )
    if not len(sample):
        return points.withColumn("cells", F.array(F.lit(0)))
    sample = l2_normalize(_to_matrix(sample["vector"], dim))
    n_centroids = min(
        max(math.isqrt(n_points // _VECTORS_PER_CELL), _CENTROIDS[0]), _CENTROIDS[-1]
    )
    index = MultiIndex.fit(sample, n_centroids)
    n_probes = index.cells_for_recall(sample, min_cosine, target_recall)

    def assign_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_PER_BATCH):
                cells = index.nearest_cells(
                    l2_normalize(
                        _to_matrix(batch.slice(start, _VECTORS_PER_BATCH), dim)
                    ),
                    n_probes,
                )
                yield list_array(
                    np.arange(len(cells) + 1) * n_probes, cells.ravel().astype(np.int32)
                )

    return points.withColumn("cells", F.arrow_udf(assign_cells, "array<int>")("vector"))


def _assign_tiles(indexed: DataFrame, tile_vectors: int) -> DataFrame:
    """Replicate each vector to all of its tiles. Vectors of different dimensions never share a tile."""
    probes = indexed.select(
        "*",
        F.size("vector").alias("width"),
        F.posexplode("cells").alias("visit", "cell"),
    )
    grid_shape = [
        F.ceil(count / tile_vectors).cast("int")
        for count in (F.count_if(F.col("visit") == 0), F.count("*"))
    ]
    grids = probes.groupBy("width", "cell").agg(
        grid_shape[0].alias("n_columns"), grid_shape[1].alias("n_rows")
    )
    column, row = (
        F.pmod(F.hash("node"), F.col(count)) for count in ("n_columns", "n_rows")
    )

    def make_tile(column: Column, row: Column, is_member: bool) -> Column:
        return F.struct(
            column.alias("tile_column"),
            row.alias("tile_row"),
            F.lit(is_member).alias("is_member"),
        )

    query_tiles = F.transform(
        F.sequence(F.lit(0), F.col("n_columns") - 1), lambda i: make_tile(i, row, False)
    )
    member_tiles = F.transform(
        F.sequence(F.lit(0), F.col("n_rows") - 1), lambda i: make_tile(column, i, True)
    )
    tiles = F.when(F.col("visit") == 0, F.concat(query_tiles, member_tiles)).otherwise(
        query_tiles
    )
    joined = lookup(probes, grids.where("n_columns > 0"), ["width", "cell"], "inner")
    return joined.select(
        "width", "cell", F.inline(tiles), "node", "copies", "cells", "vector"
    )


def _verify_candidates(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """For each linked vector in a tile, return its link count there and a representative of its connected component."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        vectors = _to_matrix(tile["vector"], tile["width"][0].as_py())
        node, copies, is_member = (
            tile[column].to_numpy() for column in ("node", "copies", "is_member")
        )
        queries = np.flatnonzero(~is_member)
        members = np.flatnonzero(is_member)
        norms = np.linalg.norm(vectors, axis=1)
        cosines = (
            vectors[queries]
            @ vectors[members].T
            / np.outer(norms[queries], norms[members])
        )
        rows, columns = np.nonzero(
            (cosines >= min_cosine) & (node[queries, None] != node[members])
        )
        query_idx = queries[rows]
        member_idx = members[columns]
        # Count each link for the query, and also for the member unless the member's own probes will find it.
        cells = (
            tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        query_cell = cells[query_idx, 0]
        is_one_way = np.ones(len(member_idx), bool)
        for probed_cells in cells.T:
            is_one_way &= probed_cells[member_idx] != query_cell
        n_links = np.bincount(query_idx, copies[member_idx], len(tile))
        n_links += np.bincount(member_idx, copies[query_idx] * is_one_way, len(tile))
        root = find_component_roots(query_idx, member_idx, len(tile))
        links = pa.table(
            {"node": node, "n_links": n_links.astype(np.int64), "connected": node[root]}
        )
        return links.filter((n_links > 0) | (node[root] != node))

    grouped = tiles.groupBy("width", "cell", "tile_column", "tile_row")
    return grouped.applyInArrow(
        verify_tile, "node bigint, n_links bigint, connected bigint"
    )


def _usable_vector(vectors: DataFrame) -> Column:
    """Return the embedding, or null if it is empty, all zeros, or contains a null or non-finite value."""
    is_float = vectors.select("embedding").dtypes[0][1] == "array<float>"
    vector = (
        F.col("embedding") if is_float else F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return F.when(is_finite & F.exists(vector, lambda value: value != 0), vector)


def with_vector_groups(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    target_recall: float = TARGET_RECALL,
    sample_vectors: int = SAMPLE_VECTORS,
    tile_vectors: int = TILE_VECTORS,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity, computed in double precision, is at least ``min_cosine``.

    Adds ``n_links`` (the number of other rows linked directly), ``component_id`` (the smallest ``vec_id`` in the
    connected component) and ``kept`` (whether that is the row's own id). The index is fitted on at most
    ``sample_vectors`` vectors but covers every row. It may miss about ``1 - target_recall`` of the links exactly at the
    threshold, but produces no false positives.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, nor are vectors of
    different dimensions. Identical vectors are deduplicated for the search, but every occurrence is counted, including
    duplicate rows. Sharing an id does not link rows, and ``component_id`` is null only if all ids in the component are
    null. Empty input produces empty output.
    """
    if not (-1 <= min_cosine <= 1 and 0 < target_recall <= 1):
        raise ValueError(
            "min_cosine must lie between -1 and 1, and target_recall between 0 and 1"
        )
    vector = _usable_vector(vectors)
    valid_vectors = vectors.select("vec_id", vector.alias("vector")).where(
        "vector IS NOT NULL"
    )
    points = valid_vectors.groupBy("vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    with workspace(vectors.sparkSession, "vectors") as store:
        points = store(points.withColumn("node", F.monotonically_increasing_id()))
        indexed = store(
            _with_cells(
                points.drop("first_id"), min_cosine, target_recall, sample_vectors
            )
        )
        links = store(
            _verify_candidates(_assign_tiles(indexed, tile_vectors), min_cosine)
        )
        link_counts = points.join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_others")),
            "node",
            "left",
        )
        link_counts = link_counts.withColumn(
            "n_links", F.expr("nvl(n_others, 0) + copies - 1")
        )
        edges = links.select("node", "connected")
        groups = with_component_min(
            link_counts, "node", edges, "first_id", "component_id"
        )
        groups = materialize(
            groups.select("vector", "n_links", "component_id"), "vector-groups"
        )
    singleton_defaults = {
        "n_links": F.coalesce("n_links", F.lit(0)),
        "component_id": F.coalesce("component_id", "vec_id"),
    }
    linked = join_lookup(vectors, vector, groups, "vector").withColumns(
        singleton_defaults
    )
    return linked.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
