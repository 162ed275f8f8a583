"""Build a globally sorted index of web captures using an external merge sort.

Each task sorts its captures into runs and splits them into blocks at sampled range boundaries (splitters). All blocks
in a range are then shuffled to one task and merged with a loser tree. The sort key includes tiebreakers after the URL
and timestamp, so captures of a heavily skewed URL can be spread across ranges.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from fieldbook.llm.arrays import list_array, lengths_to_offsets
from fieldbook.llm.frames import bounded_sample, draw, materialize, workspace
from fieldbook.llm.urls import url_key
from fieldbook.operators.joins import lookup
from fieldbook.runtime import register_module_by_value

register_module_by_value(__name__)

# Approximate number of captures merged per task.
CAPTURES_PER_RANGE = 200_000

_RANGES_PER_CORE = 4
_SAMPLED_PER_RANGE = 32
_MAX_SAMPLED = 1_000_000

_ADDED_COLUMNS = ("url_key", "position", "capture_number", "n_captures")


def loser_tree_merge(runs: Sequence[Iterable[bytes]]) -> Iterator[int]:
    """Merge sorted runs, yielding each key's source run index in sorted order. Ties go to the earlier run.

    The runs are the leaves of a tournament tree whose internal nodes store the loser of each comparison. When the
    winning run advances, only the nodes on its path to the root are updated, with one comparison per node.
    """
    iterators = [iter(run) for run in runs]

    def next_entry(run_idx: int) -> tuple[bool, bytes, int]:
        key = next(iterators[run_idx], None)
        return key is None, key or b"", run_idx

    if not (n_runs := len(iterators)):
        return
    winners = [None] * n_runs + [next_entry(run_idx) for run_idx in range(n_runs)]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    is_exhausted, _, run_idx = winners[1]
    while not is_exhausted:
        yield run_idx
        winner = next_entry(run_idx)
        node = n_runs + run_idx
        while node := node // 2:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
        is_exhausted, _, run_idx = winner


def _build_sort_key(key: Column) -> Column:
    """Build a binary sort key that orders by URL key, capture time, page ID, archive and offset, with nulls first."""

    def to_sortable_hex(column: Column) -> Column:
        return F.lpad(F.hex(column.cast("long").bitwiseXOR(F.lit(-(2**63)))), 16, "0")

    timestamp, page_id, offset = map(
        to_sortable_hex,
        (F.unix_micros("captured_at"), F.col("page_id"), F.col("offset")),
    )
    parts = [
        F.coalesce(part, F.lit(""))
        for part in (key, timestamp, page_id, F.col("archive"), offset)
    ]
    return F.concat_ws("\0", *parts).cast("binary")


def _sample_range_bounds(keyed_df: DataFrame, captures_per_range: int) -> list[bytes]:
    n_captures = keyed_df.count()
    n_cores = keyed_df.sparkSession.sparkContext.defaultParallelism
    n_ranges = max(
        math.ceil(n_captures / captures_per_range), _RANGES_PER_CORE * n_cores
    )
    sample_size = min(_SAMPLED_PER_RANGE * n_ranges, _MAX_SAMPLED)
    sample = bounded_sample(
        keyed_df.select("sort_key"), draw("sort_key") * n_captures, sample_size
    )
    step = math.ceil(len(sample) / n_ranges) or 1
    return sorted(sample["sort_key"].to_pylist())[step::step]


def _build_sorted_blocks(
    splitters: list[bytes], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sorted_run = batch.sort_by("sort_key")
        range_ids = np.array(
            [
                bisect.bisect(splitters, key)
                for key in sorted_run["sort_key"].to_pylist()
            ],
            np.int32,
        )
        range_ids, starts = np.unique(range_ids, return_index=True)
        blocks = list_array(
            np.append(starts, len(sorted_run)), sorted_run.to_struct_array()
        )
        yield pa.record_batch({"range": range_ids, "block": blocks})


def _merge_blocks(group: pa.Table) -> pa.Table:
    """Merge one range's sorted blocks, adding each capture's index within the range as ``place``."""
    blocks = group["block"].combine_chunks()
    captures = pa.Table.from_struct_array(blocks.flatten())
    row_cursors = [itertools.count(start) for start in blocks.offsets.to_pylist()]
    merge_order = loser_tree_merge(
        [block.values.field("sort_key").to_pylist() for block in blocks]
    )
    captures = captures.take(
        [next(row_cursors[run_idx]) for run_idx in merge_order]
    ).drop_columns("sort_key")
    captures = captures.append_column(
        "range", pa.repeat(group["range"][0], len(captures))
    )
    return captures.append_column("place", pa.array(np.arange(len(captures))))


def with_capture_history(
    df: DataFrame, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Index captures from any number of archives in order of URL key and ``captured_at``.

    Adds ``url_key`` (derived from ``url``), ``position`` (a contiguous 0-based global index), ``capture_number``
    (1-based within the URL key) and ``n_captures`` (the count per URL key). Ties are broken by ``page_id``,
    ``archive`` and ``offset``. Nulls sort first, and duplicate rows get consecutive positions. Empty input produces
    empty output.
    """
    spark = df.sparkSession
    key = url_key(F.col("url"))
    keyed_df = (
        df.drop(*_ADDED_COLUMNS)
        .select(_build_sort_key(key), key, F.struct("*"))
        .toDF("sort_key", "url_key", "capture")
    )
    with workspace(spark, "capture-runs") as checkpoint:
        keyed_df = checkpoint(keyed_df)
        block_schema = (
            StructType()
            .add("range", "integer")
            .add("block", ArrayType(keyed_df.schema))
        )
        runs_df = checkpoint(
            keyed_df.mapInArrow(
                partial(
                    _build_sorted_blocks,
                    _sample_range_bounds(keyed_df, captures_per_range),
                ),
                block_schema,
            )
        )
        schema = (
            keyed_df.drop("sort_key")
            .schema.add("range", "integer")
            .add("place", "long")
        )
        arrow_schema = to_arrow_schema(schema)
        merged_df = runs_df.groupBy("range").applyInArrow(
            lambda group: _merge_blocks(group).cast(arrow_schema), schema
        )
        merged_df = materialize(merged_df, "capture-index")
    # Safe to collect to the driver: the number of ranges is bounded by the sample size.
    counts = merged_df.groupBy("range").count().toArrow().sort_by("range")
    offsets = pa.table(
        {
            "range": counts["range"],
            "before": lengths_to_offsets(counts["count"].to_numpy())[:-1],
        }
    )
    indexed_df = merged_df.join(F.broadcast(spark.createDataFrame(offsets)), "range")
    indexed_df = indexed_df.selectExpr(
        "capture", "url_key", "before + place AS position"
    )
    stats_df = indexed_df.groupBy("url_key").agg(
        F.min("position").alias("first"), F.count("*").alias("n_captures")
    )
    numbered_df = lookup(indexed_df, stats_df, ["url_key"]).withColumn(
        "capture_number", F.expr("position - first + 1")
    )
    return numbered_df.select("capture.*", *_ADDED_COLUMNS)
