"""Partition documents into equal-sized shards, using balanced label propagation to co-locate linked documents.

Linked documents are initially distributed evenly. In each round, every document proposes a move to the shard with the
most of its neighbours, and the highest-gain moves are accepted subject to quotas: two shards may swap any number of
documents, and beyond that a shard only accepts documents up to its capacity (based on Ugander and Backstrom, 2013).
Neighbours never move in the same round, so every move reduces the edge cut. Unlinked documents fill the free slots.

Implemented entirely with DataFrame operations.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.llm.frames import (
    Store,
    materialize,
    unique_column_name,
    join_lookup,
    workspace,
)
from fieldbook.operators.joins import lookup, drop_nulls

N_SHARDS = 24
MAX_ROUNDS = 8

# Convergence threshold: stop once at most this fraction of the linked documents moves in a round.
TOLERANCE = 0.01

# Row numbers are computed in buckets of roughly this size, regardless of group size.
_ROWS_PER_PIECE = 1_000_000
_MIN_PIECE_BITS = 10


def build_links_by_value(documents: DataFrame, value: Column) -> DataFrame:
    """Link each document to the smallest ``doc_id`` with the same value. Null values never match."""
    doc_values = drop_nulls(
        documents.select("doc_id", value.alias("value")), "doc_id", "value"
    )
    groups = doc_values.groupBy("value").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("size")
    )
    matched = lookup(doc_values, groups.where("size > 1"), ["value"], "inner")
    return matched.where("doc_id <> first_id").select("doc_id", "first_id")


def _build_graph(
    df: DataFrame, links: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return one ``node`` per row with a pseudo-random sort key (``draw``), and distinct edges in both directions."""
    min_nodes = store(
        drop_nulls(df, "doc_id").groupBy("doc_id").agg(F.min("node").alias("first"))
    )
    # Node ids depend on the input partitioning, so hash doc_id instead wherever it identifies the row.
    sort_key = F.when(F.col("node") == F.col("first"), F.xxhash64("doc_id")).otherwise(
        F.xxhash64("node", "first")
    )
    nodes = store(
        lookup(df, min_nodes, ["doc_id"]).select(
            "node", "first", sort_key.alias("draw")
        )
    )
    sources = lookup(
        links.toDF("doc_id", "other_id"), min_nodes, ["doc_id"], "inner"
    ).selectExpr("first AS node", "other_id")
    edges = lookup(
        sources, min_nodes.toDF("other_id", "first"), ["other_id"], "inner"
    ).select("node", "first")
    edges = edges.union(nodes.select("node", "first")).where("node <> first")
    symmetric_edges = edges.selectExpr(
        "stack(2, node, first, first, node) AS (node, neighbour)"
    )
    return nodes.drop("first"), store(symmetric_edges.distinct())


def _propose_moves(labels: DataFrame, edges: DataFrame, seed: int) -> DataFrame:
    """Return nodes with more neighbours in a ``target`` shard than in their current one, and the ``gain`` of moving."""
    neighbour_labels = lookup(
        edges, labels.selectExpr("node AS neighbour", "shard"), ["neighbour"], "inner"
    )
    votes = neighbour_labels.selectExpr(
        "node", "shard", "1 AS vote", "CAST(NULL AS bigint) AS draw"
    )
    # Add a zero-vote row for each node's current shard. It is the node's only row with a non-null ``draw``.
    votes = votes.unionByName(labels.selectExpr("node", "shard", "0 AS vote", "draw"))
    vote_counts = votes.groupBy("node", "shard").agg(
        F.sum("vote").alias("votes"), F.max("draw").alias("draw")
    )
    current = F.max(
        F.when(F.col("draw").isNotNull(), F.struct("draw", "shard", "votes"))
    ).over(Window.partitionBy("node"))
    candidates = vote_counts.withColumn("own", current).where("votes > own.votes")
    best_shard = F.max_by(
        "shard", F.struct("votes", F.xxhash64(F.lit(seed), "own.draw", "shard"))
    )
    proposals = candidates.groupBy("node", "own").agg(
        best_shard.alias("target"), F.max("votes").alias("votes")
    )
    return proposals.selectExpr(
        "node", "own.draw", "own.shard", "target", "votes - own.votes AS gain"
    )


def _resolve_move_conflicts(
    proposals: DataFrame, edges: DataFrame, seed: int
) -> DataFrame:
    """Drop a proposed move if a neighbour with a higher pseudo-random priority also proposes one."""
    priorities = proposals.select(
        "node", F.struct(F.xxhash64(F.lit(seed), "draw"), "node").alias("lot")
    )
    neighbour_priorities = lookup(
        edges, priorities.toDF("neighbour", "rival"), ["neighbour"], "inner"
    )
    neighbour_max = neighbour_priorities.groupBy("node").agg(
        F.max("rival").alias("rival")
    )
    has_priority = F.struct(F.xxhash64(F.lit(seed), "draw"), "node") > F.col("rival")
    return (
        proposals.join(neighbour_max, "node", "left")
        .where(F.col("rival").isNull() | has_priority)
        .drop("rival")
    )


@dataclass(frozen=True)
class _SlotAllocator:
    """Allocates one slot per row. Global position ``i`` maps to slot ``i div n_shards`` of shard ``i mod n_shards``."""

    n_rows: int
    n_shards: int

    @property
    def piece_bits(self) -> int:
        return max(_MIN_PIECE_BITS, (self.n_rows // _ROWS_PER_PIECE).bit_length())

    def in_pieces(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "piece", F.shiftrightunsigned("draw", 64 - self.piece_bits)
        )

    def lined_up(self, df: DataFrame) -> DataFrame:
        """Add a global zero-based row ``number`` by ``draw``. Only per-bucket counts are collected to the driver."""
        df = self.in_pieces(df)
        counts = dict(df.groupBy("piece").count().collect())
        offsets = itertools.accumulate(
            (counts.get(bucket, 0) for bucket in range(1 << self.piece_bits)), initial=0
        )
        bucket_offset = F.expr(
            f"array({', '.join(f'{offset}L' for offset in offsets)})[piece]"
        )
        local_index = (
            F.row_number().over(Window.partitionBy("piece").orderBy("draw", "node")) - 1
        )
        return df.withColumn("number", bucket_offset + local_index).drop("piece")

    def numbered(
        self, df: DataFrame, group_by: Sequence[str], order_by: Sequence[str] = ()
    ) -> DataFrame:
        """Add a zero-based row ``number`` within each group, ordered by ``order_by`` and then ``draw``."""
        df = self.in_pieces(df)
        bucket_keys = [*group_by, *order_by, "piece"]
        bucket_offset = F.sum("count").over(
            Window.partitionBy(*group_by).orderBy(*order_by, "piece")
        ) - F.col("count")
        offsets = (
            df.groupBy(*bucket_keys)
            .count()
            .select(*bucket_keys, bucket_offset.alias("before"))
        )
        local_index = (
            F.row_number().over(
                Window.partitionBy(*bucket_keys).orderBy("draw", "node")
            )
            - 1
        )
        return (
            df.join(offsets, bucket_keys)
            .withColumn("number", F.col("before") + local_index)
            .drop("piece", "before")
        )

    def spread(self, nodes: DataFrame) -> DataFrame:
        shard = (F.col("number") % self.n_shards).cast("int")
        return self.lined_up(nodes).select("node", "draw", shard.alias("shard"))

    def quotas(self, labels: DataFrame, proposals: DataFrame) -> DataFrame:
        """Return the maximum number of moves allowed from each ``shard`` to each ``target``."""
        demand = proposals.groupBy("shard", "target").agg(F.count("*").alias("wanted"))
        reverse_demand = demand.selectExpr(
            "target AS shard", "shard AS target", "wanted AS opposite"
        )
        loads = labels.groupBy(F.col("shard").alias("target")).agg(
            F.count("*").alias("load")
        )
        swaps = F.least("wanted", F.coalesce("opposite", F.lit(0)))
        unmet_demand = F.col("wanted") - swaps
        capacity = self.n_rows // self.n_shards + (
            F.col("target") < self.n_rows % self.n_shards
        ).cast("long")
        reserved = (
            F.sum(unmet_demand).over(Window.partitionBy("target").orderBy("shard"))
            - unmet_demand
        )
        extra_moves = F.greatest(
            F.lit(0), F.least(unmet_demand, capacity - F.col("load") - reserved)
        )
        joined = demand.join(reverse_demand, ["shard", "target"], "left").join(
            loads, "target"
        )
        return joined.select("shard", "target", (swaps + extra_moves).alias("quota"))

    def granted(self, labels: DataFrame, proposals: DataFrame) -> DataFrame:
        ranked = self.numbered(
            proposals.withColumn("loss", -F.col("gain")), ["shard", "target"], ["loss"]
        )
        accepted = lookup(
            ranked, self.quotas(labels, proposals), ["shard", "target"], "inner"
        ).where("number < quota")
        return accepted.select("node", "target")

    def seats(self, nodes: DataFrame, labels: DataFrame) -> DataFrame:
        """Assign labelled nodes to the first slots of their shards and all other nodes to the remaining slots."""
        linked = self.numbered(labels, ["shard"]).selectExpr(
            "node", "shard", "number AS slot"
        )
        counts = dict(labels.groupBy("shard").count().collect())
        loads = [counts.get(shard, 0) for shard in range(self.n_shards)]
        n_free = (
            len(range(shard, self.n_rows, self.n_shards)) - load
            for shard, load in enumerate(loads)
        )
        load, free_offset = (
            F.lit(values)[F.col("shard")]
            for values in (loads, [0, *itertools.accumulate(n_free)])
        )
        slots = nodes.sparkSession.range(self.n_rows)
        slots = slots.selectExpr(
            f"CAST(id % {self.n_shards} AS int) AS shard",
            f"id DIV {self.n_shards} AS slot",
        )
        free_slots = slots.where(F.col("slot") >= load).withColumn(
            "number", free_offset + F.col("slot") - load
        )
        unlinked = self.lined_up(nodes.join(labels, "node", "left_anti")).join(
            free_slots, "number"
        )
        return linked.unionByName(unlinked.select("node", "shard", "slot"))


def with_shards(
    documents: DataFrame,
    links: DataFrame,
    n_shards: int = N_SHARDS,
    max_rounds: int = MAX_ROUNDS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add a ``shard`` and a ``slot`` within it, both contiguous from 0. Shard row counts differ by at most one.

    ``links`` has two columns of ``doc_id`` values. Links are undirected and deduplicated, and links to a null or
    unknown id are ignored. Every row gets its own slot: rows that share an id are linked to one representative, and
    rows with a null id are unlinked. Groups larger than a shard are split. Ties are broken by id hashes, so with unique
    ids the result is independent of the input partitioning. Empty input returns an empty result.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    row_id_col = unique_column_name(documents, "row")
    documents = materialize(
        documents.withColumn(row_id_col, F.monotonically_increasing_id()),
        "numbered-documents",
    )
    allocator = _SlotAllocator(documents.count(), n_shards)
    # Each round writes many narrow tables, so base the file count on row count rather than on shuffle partitions.
    n_files = max(
        documents.sparkSession.sparkContext.defaultParallelism,
        allocator.n_rows // _ROWS_PER_PIECE,
    )
    with workspace(documents.sparkSession, "shards", n_files) as store:
        nodes, edges = _build_graph(
            documents.select("doc_id", F.col(row_id_col).alias("node")), links, store
        )
        labels = store(
            allocator.spread(nodes.join(edges.select("node").distinct(), "node"))
        )
        n_linked = labels.count()
        for seed in range(max_rounds):
            proposals = store(
                _resolve_move_conflicts(
                    store(_propose_moves(labels, edges, seed)), edges, seed
                )
            )
            moves = store(allocator.granted(labels, proposals))
            labels = store(
                labels.join(moves, "node", "left").selectExpr(
                    "node", "draw", "nvl(target, shard) AS shard"
                )
            )
            if moves.count() <= tolerance * n_linked:
                break
        assignments = materialize(allocator.seats(nodes, labels), "seats")
    return join_lookup(documents, F.col(row_id_col), assignments, "node").drop(
        row_id_col
    )
