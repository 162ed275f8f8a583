"""Exact substring deduplication: remove every substring of a minimum length that occurs more than once in a corpus.

A *window* is a substring of that length. The corpus is too large for a single suffix array, so windows are partitioned
such that identical ones land in the same shard. A window's *anchor* (minimizer) is its lowest-hash substring of a
fixed, shorter length. Identical windows have identical anchors, and adjacent windows usually share one; a *segment* is
the span of text covering one such run of windows. Spark groups the segments by anchor. Each shard's Burrows-Wheeler
transform is then used to compute its longest common prefix (LCP) array, which identifies the repeated windows.

Anchor hashes only determine which bytes are compared, so anchor hash collisions cannot affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.arrays import (
    encode_texts,
    ranges_to_mask,
    concat_texts,
    list_array,
    lengths_to_offsets,
    get_segment_ids_at,
    get_segment_ids,
    iter_slices,
    struct_array,
    find_true_runs,
)
from fieldbook.llm.frames import (
    Store,
    digest,
    document_key,
    materialize,
    unique_column_name,
    to_utf8_bytes,
    with_struct_fields,
    join_lookup,
    workspace,
)
from fieldbook.llm.suffix_arrays import (
    build_bounded_lcp_array,
    burrows_wheeler,
    build_suffix_array,
)
from fieldbook.operators.joins import lookup
from fieldbook.runtime import register_module_by_value

register_module_by_value(__name__)

MIN_LENGTH = 200

# An anchor with more distinct segments than this is considered skewed and is split using longer anchors.
SEGMENTS_PER_ANCHOR = 1000

# Target average shard size. Small shards fit in the CPU cache.
SHARD_BYTES = 1 << 17

# Anchor lengths, as fractions of the window length.
_ANCHOR_SHARES = (1 / 3, 7 / 8, 1)

_SLICE_BYTES = 1 << 21
_WINDOWS_AT_ONCE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_MULTIPLIER = 0x9E3779B97F4A7C15

_SPANS = "array<struct<start: int, end: int>>"


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that build a rolling aggregate of size ``width`` by combining an array with its shifted copy."""
    current_width = 1
    while current_width < width:
        yield (step := min(current_width, width - current_width))
        current_width += step


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = data.astype(np.uint64)
    for step in _doubling_steps(length):
        hashes = (
            hashes[:-step] * np.uint64(pow(_MULTIPLIER, step, 1 << 64)) + hashes[step:]
        )
    return (hashes ^ hashes >> np.uint64(29)) * np.uint64(_MULTIPLIER)


def _find_anchor_changes(
    data: np.ndarray, window: int, anchor_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the window offsets at which the anchor position changes, along with the hashes of the new anchors."""
    for block_start in range(0, len(data) - window + 1, _WINDOWS_AT_ONCE):
        slice_start = max(block_start - 1, 0)
        hashes = _substring_hashes(
            data[slice_start : block_start + _WINDOWS_AT_ONCE + window - 1],
            anchor_length,
        )
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(window - anchor_length + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        change_offsets = np.flatnonzero(
            np.concatenate([[block_start == 0], minimizers[1:] != minimizers[:-1]])
        )
        yield slice_start + change_offsets, hashes[
            minimizers[change_offsets] & _POSITION_MASK
        ].view(np.int64)


def _segments(texts: DataFrame, window: int, anchor_length: int) -> DataFrame:
    """Return the position and anchor of each segment in ``texts``. Each window belongs to exactly one segment."""

    def locate_segments(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = concat_texts(batch["body"])
        blocks = _find_anchor_changes(
            np.frombuffer(data, np.uint8), window, anchor_length
        )
        change_offsets, anchor_hashes = map(np.concatenate, zip(*blocks))
        starts = np.union1d(change_offsets, offsets[:-1])
        text_ids = get_segment_ids_at(offsets, starts)
        ends = np.minimum(
            np.append(starts[1:], len(data)) + window - 1, offsets[text_ids + 1]
        )
        columns = {
            "key": batch["key"].take(text_ids),
            "copies": batch["copies"].take(text_ids),
            "start": (starts - offsets[text_ids]).astype(np.int32),
            "length": (ends - starts).astype(np.int32),
            "anchor": anchor_hashes[get_segment_ids_at(change_offsets, starts)],
        }
        return pa.record_batch(columns).filter(ends - starts >= window)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            locate_segments(batch[chunk])
            for batch in batches
            for chunk in iter_slices(batch["body"], _SLICE_BYTES)
        )

    schema = "key binary, copies bigint, start int, length int, anchor bigint"
    return texts.where(F.length("body") >= window).mapInArrow(process_batches, schema)


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each text's ``segments`` array into one row per segment, containing that segment's bytes."""
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in iter_slices(batch["body"], _SLICE_BYTES)
    ):
        bodies, text_ids = encode_texts(rows["body"]), get_segment_ids(
            rows["segments"].offsets.to_numpy()
        )
        start, length, anchor = rows["segments"].flatten().flatten()
        positions = zip(
            text_ids.tolist(), start.to_numpy().tolist(), length.to_numpy().tolist()
        )
        body = pa.array(
            [
                bodies[text_id][offset : offset + size]
                for text_id, offset, size in positions
            ],
            pa.binary(),
        )
        key = rows["key"].take(text_ids)
        copies = rows["copies"].take(text_ids)
        yield pa.record_batch(
            {
                "key": key,
                "copies": copies,
                "start": start,
                "anchor": anchor,
                "body": body,
            }
        )


def _find_candidate_segments(
    texts: DataFrame, window: int, anchor_length: int, store: Store
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, with their bytes. Only these can contain repeats."""
    with workspace(texts.sparkSession, "anchors") as temp_store:
        segments = temp_store(_segments(texts, window, anchor_length))
        shared_anchors = (
            segments.groupBy("anchor")
            .agg(F.sum("copies").alias("total"))
            .where("total > 1")
            .select("anchor")
        )
        positions = F.sort_array(
            F.collect_set(F.struct("start", "length", "anchor"))
        ).alias("segments")
        segments_by_text = temp_store(
            lookup(segments, shared_anchors, ["anchor"], "left_semi")
            .groupBy("key")
            .agg(positions)
        )
        schema = "key binary, copies bigint, start int, anchor bigint, body binary"
        candidates = lookup(texts, segments_by_text, ["key"], "inner").mapInArrow(
            _extract_segments, schema
        )
        return store(candidates.withColumn("segment", digest(F.col("body"))))


def _search_shards(segments: DataFrame, window: int, n_shards: int) -> DataFrame:
    """Given distinct segments and their ``copies``, return the runs of repeated windows in those that occur once."""

    def search_shard(shard: pa.Table) -> pa.Table:
        data, offsets = concat_texts(shard["body"], b"\0")
        symbols = np.frombuffer(data, np.uint8).astype(np.int32)
        symbols[offsets[1:] - 1] = 256 + np.arange(len(shard))
        suffix_array = build_suffix_array(symbols)
        lcp = build_bounded_lcp_array(burrows_wheeler(symbols, suffix_array), window)
        # Adjacent suffixes whose LCP reaches the bound start with the same window, so they share an ID.
        window_ids = np.cumsum(lcp < window)
        copies = np.repeat(shard["copies"].to_numpy(), np.diff(offsets))
        copies *= ranges_to_mask(offsets[:-1], offsets[1:] - window, len(symbols))
        is_repeated = np.empty(len(symbols), bool)
        is_repeated[suffix_array] = (np.bincount(window_ids, copies[suffix_array]) > 1)[
            window_ids
        ]
        starts, ends = find_true_runs(is_repeated)
        segment_ids = get_segment_ids_at(offsets, starts)
        first = (starts - offsets[segment_ids]).astype(np.int32)
        last = (ends - 1 - offsets[segment_ids]).astype(np.int32)
        runs = pa.table(
            {"key": shard["key"].take(segment_ids), "first": first, "last": last}
        )
        return runs.filter(copies[starts] == 1)

    shards = segments.withColumn(
        "shard", F.pmod(F.xxhash64("anchor"), F.lit(n_shards))
    ).groupBy("shard")
    return shards.applyInArrow(search_shard, "key binary, first int, last int")


def _find_repeated_windows(
    texts: DataFrame,
    window: int,
    anchor_lengths: list[int],
    skew_threshold: int,
    store: Store,
) -> DataFrame:
    """Return the runs of repeated windows in texts (key, copies, body), as ``first`` and ``last`` window start offsets.

    Segments are deduplicated before the search, and an anchor skips it if all of its segments have duplicates. The
    segments of a skewed anchor are processed recursively as texts, using the next anchor length. The final length equals
    the window length, where each anchor has a single segment, which keeps shard sizes bounded.
    """
    anchor_length, *remaining_lengths = anchor_lengths
    candidates = _find_candidate_segments(texts, window, anchor_length, store)
    segment_counts = candidates.groupBy("anchor", "body").agg(
        F.sum("copies").alias("copies")
    )
    distinct_segments = store(
        segment_counts.withColumns(
            {"key": digest(F.col("body")), "length": F.length("body")}
        )
    )
    agg_exprs = (
        F.count("*").alias("n_segments"),
        F.sum("length").alias("n_bytes"),
        F.min("copies").alias("fewest"),
    )
    anchor_stats = store(
        distinct_segments.groupBy("anchor").agg(*agg_exprs).where("fewest = 1")
    )
    is_skewed = (F.col("n_segments") > skew_threshold) & F.lit(bool(remaining_lengths))
    n_bytes, n_skewed = anchor_stats.agg(
        F.sum(F.when(~is_skewed, F.col("n_bytes"))), F.count_if(is_skewed)
    ).first()
    # Materialize so the segment bytes are shuffled once, not separately for the skewed and non-skewed branches.
    segments_to_search = store(
        lookup(
            distinct_segments,
            anchor_stats.select("anchor", "n_segments"),
            ["anchor"],
            "inner",
        )
    )
    non_skewed_segments = segments_to_search.where(~is_skewed).select(
        "anchor", "key", "copies", "body"
    )
    duplicate_runs = distinct_segments.where("copies > 1").selectExpr(
        "key", "0 AS first", f"length - {window} AS last"
    )
    runs = _search_shards(
        non_skewed_segments, window, (n_bytes or 0) // SHARD_BYTES + 1
    ).unionByName(duplicate_runs)
    if n_skewed:
        skewed_segments = segments_to_search.where(is_skewed).select(
            "key", "copies", "body"
        )
        runs = runs.unionByName(
            store(
                _find_repeated_windows(
                    skewed_segments, window, remaining_lengths, skew_threshold, store
                )
            )
        )
    positions = candidates.select("key", "start", "segment")
    runs = lookup(
        positions, runs.withColumnRenamed("key", "segment"), ["segment"], "inner"
    )
    return runs.selectExpr("key", "start + first AS first", "start + last AS last")


def _remove_spans(rows: pa.StructArray) -> pa.StructArray:
    """Remove each text's spans, merging any that overlap."""
    data, offsets = concat_texts(rows.field("body"), b"\0")
    base_offsets = offsets[get_segment_ids(rows.field("spans").offsets.to_numpy())]
    is_removed = ranges_to_mask(
        *(
            bound.to_numpy() + base_offsets
            for bound in rows.field("spans").flatten().flatten()
        ),
        len(data),
    )
    starts, ends = find_true_runs(is_removed)
    span_offsets = np.searchsorted(starts, offsets)
    base_offsets = offsets[get_segment_ids(span_offsets)]
    spans = struct_array(
        start=(starts - base_offsets).astype(np.int32),
        end=(ends - base_offsets).astype(np.int32),
    )
    kept_bytes, kept_text = [], []
    for i in range(len(rows)):
        row_spans = slice(span_offsets[i], span_offsets[i + 1])
        parts = [
            data[start:end]
            for start, end in zip(
                [offsets[i], *ends[row_spans]], [*starts[row_spans], offsets[i + 1] - 1]
            )
        ]
        kept_bytes.append(b"".join(parts))
        kept_text.append("".join(part.decode(errors="ignore") for part in parts))
    return struct_array(
        removed_spans=list_array(span_offsets, spans),
        n_removed=np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        kept_bytes=pa.array(kept_bytes, pa.binary()),
        kept_text=pa.array(kept_text, pa.string()),
    )


def _remove_spans_in_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return (
        _remove_spans(batch[chunk])
        for batch in batches
        for chunk in iter_slices(batch.field("body"), _SLICE_BYTES)
    )


def _with_removal_result(
    documents: DataFrame, name: str, min_length: int, segments_per_anchor: int
) -> DataFrame:
    """Add a struct column ``name`` with the fields documented in :func:`with_repeats_removed`."""
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts = documents.select(
        document_key(), F.lit(1).cast("long"), to_utf8_bytes("text")
    ).toDF("key", "copies", "body")
    anchor_lengths = sorted(
        {math.ceil(min_length * fraction) for fraction in _ANCHOR_SHARES}
    )
    with workspace(documents.sparkSession, "repeats") as store:
        runs = _find_repeated_windows(
            texts, min_length, anchor_lengths, segments_per_anchor, store
        )
        span = F.struct(
            F.col("first").alias("start"), (F.col("last") + min_length).alias("end")
        )
        spans = materialize(
            runs.groupBy("key").agg(F.collect_set(span).alias(name)), "repeated-spans"
        )
    remove_spans_udf = F.arrow_udf(
        _remove_spans_in_batches,
        f"removed_spans {_SPANS}, n_removed bigint, kept_bytes binary, kept_text string",
    )
    udf_input = F.struct(
        to_utf8_bytes("text").alias("body"),
        F.coalesce(name, F.array().cast(_SPANS)).alias("spans"),
    )
    return join_lookup(documents, document_key(), spans).withColumn(
        name, remove_spans_udf.asNondeterministic()(udf_input)
    )


def with_repeats_removed(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    segments_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Find every byte of ``text`` covered by a ``min_length``-byte substring that also occurs elsewhere in the corpus.

    Adds ``removed_spans`` (maximal runs of such bytes, as half-open byte ranges of the UTF-8 text), ``n_removed``,
    ``kept_bytes`` (the remaining bytes) and ``kept_text`` (the characters with none of their bytes removed).

    All occurrences are removed, including the first, overlapping ones and those within a single document, but matches
    never cross document boundaries. Null text is treated as empty. Every row counts as an occurrence regardless of its
    ``doc_id``, so duplicate rows match each other. Long texts are never truncated, and empty input yields empty output.
    """
    name = unique_column_name(documents, "removal")
    return with_struct_fields(
        _with_removal_result(documents, name, min_length, segments_per_anchor),
        F.col(name),
    ).drop(name)


def remove_repeated_substrings(
    documents: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Replace ``text`` with its ``kept_text`` and drop rows that become blank as a result."""
    name = unique_column_name(documents, "removal")
    is_unchanged = F.col(name)["n_removed"] == 0
    kept_text = F.col(name)["kept_text"]
    filtered = _with_removal_result(
        documents, name, min_length, SEGMENTS_PER_ANCHOR
    ).where(is_unchanged | kept_text.rlike(r"\S"))
    return filtered.withColumn(
        "text", F.when(is_unchanged, F.col("text")).otherwise(kept_text)
    ).drop(name)
