"""Near-duplicate text detection using SimHash fingerprints and Golay-code join keys.

Each fingerprint is split into three segments. If two fingerprints differ in at most two bits, one segment matches
exactly by the pigeonhole principle, and the next is close enough for the two to share a nearby Golay codeword. A key
combines one segment with one codeword index of the next, giving up to 18 keys of 33 or 34 bits per fingerprint.
Joining on these keys produces no false negatives, and the Hamming distance is verified within the join.
"""

from __future__ import annotations

import itertools
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.arrays import (
    expand_ranges,
    list_array,
    lengths_to_offsets,
    split_words,
)
from fieldbook.llm.frames import (
    Store,
    document_key,
    materialize,
    map_texts,
    unique_column_name,
    to_utf8_bytes,
    join_lookup,
    with_component_min,
    workspace,
)
from fieldbook.llm.golay import (
    INDEX_BITS,
    TOLERATED_ERRORS,
    WORD_BITS,
    find_nearby_codewords,
)
from fieldbook.operators.dedup import first_per_key
from fieldbook.operators.joins import lookup
from fieldbook.runtime import register_module_by_value

register_module_by_value(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Skew threshold: keys with more fingerprints than this are matched in linear time instead of by a self-join.
FINGERPRINTS_PER_KEY = 64

_SEED = 42
_WHITE_SPACE = b" \t\n\v\f\r"
_SLICE_BYTES = 1 << 20
_SHINGLES_PER_BATCH = 1 << 15

# (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _bitwise_majority(hashes: np.ndarray) -> bytes:
    """Return eight bytes in which each bit is set if it is set in more than half of the hashes."""
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    data, offsets, first_word_ids = split_words(texts, _WHITE_SPACE)
    n_words = np.diff(first_word_ids)
    shingle_sizes = np.clip(n_words, 1, shingle_words)
    n_shingles = n_words - shingle_sizes + 1
    starts = expand_ranges(first_word_ids[:-1], first_word_ids[:-1] + n_shingles)
    bounds = zip(
        offsets[starts].data,
        (offsets[starts + np.repeat(shingle_sizes, n_shingles)] - 1).data,
    )
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(data[a:b], _SEED) for a, b in bounds),
        np.uint64,
        len(starts),
    )
    simhashes = b"".join(
        _bitwise_majority(hashes[a:b])
        for a, b in itertools.pairwise(lengths_to_offsets(n_shingles).tolist())
    )
    return pa.array(np.frombuffer(simhashes, np.int64))


def fingerprint(column: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: the bitwise majority of its shingles' XXH64 hashes, including duplicates.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with too few words forms a single shingle.
    Null texts and texts without words have the fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return map_texts(
        to_utf8_bytes(column),
        partial(_compute_fingerprints, shingle_words),
        "bigint",
        _SLICE_BYTES,
    )


def golay_keys(fingerprints: pa.Array) -> pa.Array:
    """Return a list of join keys per fingerprint. Fingerprints within Hamming distance 2 share at least one key."""
    segments = [
        fingerprints.to_numpy() >> bit_offset & ((1 << width) - 1)
        for bit_offset, width in _SEGMENTS
    ]
    pairs = enumerate(zip(segments, segments[1:] + segments[:1]))
    parts = [
        (i << WORD_BITS | exact[:, None]) << INDEX_BITS | find_nearby_codewords(fuzzy)
        for i, (exact, fuzzy) in pairs
    ]
    keys = np.hstack(parts)
    return list_array(np.arange(len(keys) + 1) * keys.shape[1], keys.ravel())


def _is_within_distance(max_distance: int) -> Column:
    return F.expr("bit_count(fingerprint ^ other)") <= max_distance


def _link_hot_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build links that give the same connected components as all matching pairs, without pairwise comparison.

    Any two linked fingerprints are both within one bit of some ``centre``. It is enough to link all fingerprints around
    a centre to one representative, which is the centre itself if that is a fingerprint.
    """
    masks = F.expr(
        "array_append(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), 0L)"
    )
    probes = fingerprints.withColumn("flip", F.explode(masks)).selectExpr(
        "fingerprint", "fingerprint ^ flip AS centre"
    )
    representative = F.expr(
        "if(bool_or(fingerprint = centre), centre, min(fingerprint))"
    )
    centres = (
        probes.groupBy("centre")
        .agg(representative.alias("other"), F.count("*").alias("size"))
        .where("size > 1")
    )
    return (
        lookup(probes, centres, ["centre"], "inner")
        .where(_is_within_distance(max_distance))
        .select("fingerprint", "other")
    )


def find_fingerprint_links(
    fingerprints: DataFrame, max_distance: int, max_per_key: int, store: Store
) -> DataFrame:
    """Return links between distinct ``fingerprint`` values that connect all those within ``max_distance`` bits."""
    keys = F.arrow_udf(golay_keys, "array<bigint>").asNondeterministic()("fingerprint")
    with_keys = fingerprints.select("fingerprint", keys.alias("keys"))
    exploded = with_keys.select(
        "fingerprint", F.explode(F.array_distinct("keys")).alias("key")
    )
    candidates = store(
        lookup(
            exploded,
            exploded.groupBy("key").count().where("count > 1"),
            ["key"],
            "inner",
        )
    )
    is_hot = F.col("count") > max_per_key
    regular = candidates.where(~is_hot).drop("count")
    hot = candidates.where(is_hot).select("fingerprint").distinct()
    pairs = regular.join(regular.withColumnRenamed("fingerprint", "other"), "key")
    verified = pairs.where(
        F.expr("fingerprint < other") & _is_within_distance(max_distance)
    ).select("fingerprint", "other")
    return verified.unionByName(_link_hot_buckets(hot, max_distance)).distinct()


def _build_groups(
    documents: DataFrame, shingle_words: int, max_distance: int, max_per_key: int
) -> DataFrame:
    """Return each distinct document's ``key``, ``fingerprint`` and group representative (``leader``)."""
    if not 0 <= max_distance <= TOLERATED_ERRORS:
        raise ValueError(f"max_distance must lie between 0 and {TOLERATED_ERRORS}")
    hashed = documents.select(
        document_key(), "doc_id", fingerprint("text", shingle_words)
    )
    with workspace(documents.sparkSession, "simhash") as store:
        hashed = store(hashed.toDF("key", "doc_id", "fingerprint").distinct())
        sort_key = F.struct(F.isnull("doc_id").alias("is_nameless"), "doc_id", "key")
        distinct_fingerprints = store(
            hashed.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        links = store(
            find_fingerprint_links(
                distinct_fingerprints, max_distance, max_per_key, store
            )
        )
        leaders = with_component_min(
            distinct_fingerprints, "fingerprint", links, "first", "leader"
        )
        return materialize(
            lookup(hashed, leaders, ["fingerprint"]).select(
                "key", "fingerprint", "leader"
            ),
            "simhash-groups",
        )


def with_simhash_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    fingerprints_per_key: int = FINGERPRINTS_PER_KEY,
) -> DataFrame:
    """Add the :func:`fingerprint` of ``text`` and ``component_id``, the smallest ``doc_id`` in the connected component.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. Fingerprints are deduplicated
    before matching, so exact duplicates are cheap. Texts are hashed in full; null and empty texts are linked like any
    other. All input rows are preserved, including duplicates, and sharing an id does not link rows. ``component_id`` is
    null only if every id in the group is null. Empty input returns an empty result.
    """
    groups = _build_groups(documents, shingle_words, max_distance, fingerprints_per_key)
    components = groups.select(
        "key", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )
    return join_lookup(documents, document_key(), components)


def deduplicate_by_simhash(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per :func:`with_simhash_groups` group, even if the input has duplicate rows.

    The retained row has the smallest ``doc_id``, with nulls sorted last.
    """
    key_col = unique_column_name(documents, "key")
    groups = _build_groups(documents, shingle_words, max_distance, FINGERPRINTS_PER_KEY)
    leader_keys = groups.where("key = leader.key").select(F.col("key").alias(key_col))
    deduped = first_per_key(
        documents.withColumn(key_col, document_key()), [key_col], [key_col]
    )
    return deduped.join(leader_keys, key_col, "left_semi").drop(key_col)
