"""Detect benchmark contamination in training documents using per-shard suffix arrays.

The corpus is not shuffled. Each task splits its documents into shards, builds a word-level suffix array per shard,
and binary-searches it for every suffix of every benchmark item to find the length and position of the longest exact
match. The benchmark is sent to the tasks in size-limited blocks, with one pass over the corpus per block.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.arrays import (
    ranges_to_mask,
    expand_ranges,
    list_array,
    get_segment_ids_at,
    get_segment_ids,
    iter_slices,
    split_words,
    struct_array,
)
from fieldbook.llm.frames import (
    materialize,
    map_texts,
    unique_column_name,
    to_utf8_bytes,
    with_struct_fields,
)
from fieldbook.llm.suffix_arrays import SuffixArraySearch
from fieldbook.operators.dedup import first_per_key
from fieldbook.operators.joins import union_all
from fieldbook.runtime import register_module_by_value

register_module_by_value(__name__)

WINDOW_WORDS = 13

# A document is contaminated if at least 1 / WORDS_PER_HIT of its words match the benchmark.
WORDS_PER_HIT = 20

# Maximum benchmark text sent to the tasks at a time. A larger item gets its own block.
BLOCK_BYTES = 1 << 22

SHARD_BYTES = 1 << 22

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_ITEM_OVERHEAD_BYTES = 32


class _BenchmarkBlock:
    """A block of benchmark items, encoded as one sequence of word ids with per-item offsets."""

    def __init__(self, items: list[tuple[str | None, bytes]]):
        self.item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        words = split_words(
            pa.array([text for _, text in items], pa.binary()), _SEPARATORS
        )
        self.vocabulary, self.words = words.encoded()
        self.first_words = words.first_words


class _ShardMatcher:
    """Finds the longest match in a document shard for each suffix of a block's items."""

    def __init__(self, texts: pa.Array, block: _BenchmarkBlock):
        words = split_words(texts, _SEPARATORS)
        vocabulary, symbols = words.encoded()
        symbols = np.insert(
            symbols, words.first_words[1:], len(vocabulary) + np.arange(len(texts))
        )
        self.offsets = words.first_words + np.arange(len(texts) + 1)
        shard_word_ids = (
            pc.index_in(block.vocabulary, vocabulary).fill_null(-1).to_numpy()
        )
        self.search = SuffixArraySearch(
            symbols, np.insert(shard_word_ids[block.words], block.first_words[1:], -1)
        )
        self.item = get_segment_ids(block.first_words)
        self.item_length = np.diff(block.first_words)[self.item]
        self.starts = np.arange(len(self.item)) + self.item
        self.longest = self.search.longest(self.starts, self.item_length)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Split the benchmark into blocks. Always yields at least one, even for an empty benchmark."""
    items, size = [], 0
    for item_id, text in benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes("text")
    ).toLocalIterator():
        if items and size + len(text) > block_bytes:
            yield _BenchmarkBlock(items)
            items, size = [], 0
        items.append((item_id, bytes(text)))
        size += len(text) + _ITEM_OVERHEAD_BYTES
    yield _BenchmarkBlock(items)


def _find_hits(block: _BenchmarkBlock, window: int, texts: pa.Array) -> pa.StructArray:
    shard = _ShardMatcher(texts, block)
    min_lengths = np.minimum(shard.item_length, window)
    matched = np.flatnonzero(shard.longest.length >= min_lengths)
    # Search again for the first window of each qualifying match: it may occur in more positions than the full match.
    windows = np.stack(
        shard.search.longest(shard.starts[matched], min_lengths[matched])
    )
    (length, low, high), suffix_window_ids = np.unique(
        windows, axis=1, return_inverse=True
    )
    positions = shard.search.order[expand_ranges(low, high)]
    window_ids = np.repeat(np.arange(len(low)), high - low)
    hits = np.flatnonzero(
        ranges_to_mask(positions, positions + length[window_ids], shard.offsets[-1])
    )

    doc_windows = pa.table(
        {"window": window_ids, "document": get_segment_ids_at(shard.offsets, positions)}
    )
    item_windows = pa.table(
        {"window": suffix_window_ids.ravel(), "item": shard.item[matched]}
    )
    pairs = _drop_duplicates(doc_windows).join(
        _drop_duplicates(item_windows), "window", join_type="inner", use_threads=False
    )
    doc_idx, item_idx = (
        column.to_numpy()
        for column in _drop_duplicates(pairs.drop("window")).sort_by("document").columns
    )
    hit_offsets = np.searchsorted(hits, shard.offsets)
    return struct_array(
        n_words=np.diff(shard.offsets) - 1,
        hit_words=list_array(
            hit_offsets,
            (hits - shard.offsets[get_segment_ids(hit_offsets)]).astype(np.int32),
        ),
        items=list_array(
            np.searchsorted(doc_idx, np.arange(len(texts) + 1)),
            block.item_ids.take(item_idx),
        ),
    )


def _drop_duplicates(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def _with_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    hits_col: str,
    window: int,
    block_bytes: int,
) -> DataFrame:
    """Add a struct column of ``n_words``, ``hit_words`` and ``items``, merged across all benchmark blocks."""
    if window < 1:
        raise ValueError("window must be positive")
    schema = "n_words bigint, hit_words array<int>, items array<string>"
    block_col = unique_column_name(documents, "latest")
    blocks = _iter_benchmark_blocks(benchmark, block_bytes)
    hit_exprs = (
        map_texts(
            to_utf8_bytes("text"),
            partial(_find_hits, block, window),
            schema,
            SHARD_BYTES,
        )
        for block in blocks
    )
    documents = documents.withColumn(hits_col, next(hit_exprs))
    for hit_expr in hit_exprs:
        merged = [
            F.array_union(f"{hits_col}.{field}", f"{block_col}.{field}").alias(field)
            for field in ("hit_words", "items")
        ]
        hits_df = materialize(documents, "benchmark-hits").withColumn(
            block_col, hit_expr
        )
        documents = hits_df.withColumn(
            hits_col, F.struct(f"{hits_col}.n_words", *merged)
        ).drop(block_col)
    return documents


def _is_contaminated(hits: Column, words_per_hit: int) -> Column:
    n_hits = F.size(hits["hit_words"]).cast("long")
    return (n_hits > 0) & (n_hits * words_per_hit >= hits["n_words"])


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag the words in each ``text`` covered by an n-gram of ``window`` words shared with a benchmark item.

    A shorter, non-empty item counts as a single window. Adds ``n_words``, ``hit_words`` (zero-based positions of the
    flagged words), ``items`` (sorted, distinct ``item_id`` values of the matching items, as strings) and
    ``contaminated``.

    Null text in either table is treated as empty. Items with the same id are searched separately and listed once; an
    item with a null id produces hits but is not listed. Each document is evaluated in full and independently, so
    duplicate rows get identical results. An empty benchmark produces no hits, and an empty corpus returns no rows.
    """
    hits_col = unique_column_name(documents, "hits")
    hits = F.col(hits_col)
    result = F.struct(
        hits["n_words"].alias("n_words"),
        F.sort_array(hits["hit_words"]).alias("hit_words"),
        F.sort_array(F.array_distinct(F.array_compact(hits["items"]))).alias("items"),
        _is_contaminated(hits, words_per_hit).alias("contaminated"),
    )
    return with_struct_fields(
        _with_hits(documents, benchmark, hits_col, window, block_bytes), result
    ).drop(hits_col)


def without_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Drop the rows that :func:`with_contamination` flags as contaminated, leaving the rest unchanged."""
    hits_col = unique_column_name(documents, "hits")
    hits_df = _with_hits(documents, benchmark, hits_col, window, BLOCK_BYTES)
    return hits_df.where(~_is_contaminated(F.col(hits_col), words_per_hit)).drop(
        hits_col
    )


def _find_best_shard_matches(
    block: _BenchmarkBlock, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[part].sort_by("doc_id")
        for batch in batches
        for part in iter_slices(batch["text"], SHARD_BYTES)
    ):
        shard = _ShardMatcher(rows["text"], block)
        matched = np.flatnonzero(shard.longest.length)
        # Sort descending so that the gaps between ranges are empty and reduceat does no work on them.
        matched = matched[np.argsort(-shard.longest.low[matched])]
        length, low, high = (field[matched] for field in shard.longest)
        first_pos = np.minimum.reduceat(
            np.append(shard.search.order, 0), np.column_stack([low, high]).ravel()
        )[::2]
        doc_idx = get_segment_ids_at(shard.offsets, first_pos)
        item_idx = shard.item[matched]
        matches = {
            "item_id": block.item_ids.take(item_idx),
            "item_word": matched - block.first_words[item_idx],
            "n_words": length,
            "doc_id": rows["doc_id"].take(doc_idx),
            "doc_word": first_pos - shard.offsets[doc_idx],
        }
        yield pa.record_batch(matches)


def find_longest_matches(
    documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest exact match in the corpus starting at each word of each benchmark item.

    Returns ``item_id`` (as a string), ``item_word``, ``n_words``, and the first occurrence of the match as ``doc_id``
    and ``doc_word``. Word positions are zero-based. Words absent from the corpus produce no row. Items with the same
    id, including null, are deduplicated to the best match per ``item_word``.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    schema = "item_id string, item_word bigint, n_words bigint, doc_id bigint, doc_word bigint"
    blocks = _iter_benchmark_blocks(benchmark, block_bytes)
    matches = union_all(
        texts.mapInArrow(partial(_find_best_shard_matches, block), schema)
        for block in blocks
    )
    return first_per_key(
        matches,
        ["item_id", "item_word"],
        [F.desc("n_words"), F.asc_nulls_last("doc_id"), "doc_word"],
    )
