import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from fieldbook.llm.frames import workspace
from fieldbook.llm.golay import find_nearby_codewords
from fieldbook.llm.queries import simhash_duplicates
from fieldbook.llm.simhash import (
    find_fingerprint_links,
    golay_keys,
    with_simhash_groups,
    deduplicate_by_simhash,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_and_check_conflicting_columns,
    numbered,
    make_edge_case_rows,
    generate_text,
    compute_component_ids,
    add_conflicting_columns,
)
from tests.support import assert_same_rows


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    bits = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def find_similar_pairs(fingerprints, max_distance=2):
    pairs = itertools.combinations(enumerate(fingerprints), 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]


def brute_force(rows):
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    return list(
        zip(
            ids,
            fingerprints,
            compute_component_ids(ids, find_similar_pairs(fingerprints)),
        )
    )


def test_each_word_has_one_or_six_nearby_codewords():
    # Words below 2048 are their own syndromes, so they are representative of all words.
    codeword_counts = [
        len(set(row)) for row in find_nearby_codewords(np.arange(2048)).tolist()
    ]
    assert (codeword_counts.count(1), codeword_counts.count(6)) == (1 + 23 + 253, 1771)


def test_fingerprints_within_hamming_distance_two_share_a_key():
    rng = random.Random(0)
    for fingerprint in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]:
        neighbours = [
            fingerprint ^ (1 << a | 1 << b) for a in range(64) for b in range(a + 1)
        ]
        base_keys, *neighbour_keys = golay_keys(
            pa.array(np.array([fingerprint, *neighbours], np.uint64).view(np.int64))
        ).to_pylist()
        assert all(set(base_keys) & set(keys) for keys in neighbour_keys)


@pytest.mark.parametrize(("distance", "per_key"), [(2, 1000), (2, 4), (1, 1)])
def test_connected_components_match_all_pairs_comparison(spark, distance, per_key):
    rng = random.Random(per_key)
    centres = [rng.getrandbits(64) for _ in range(6)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(2, 6)))
        for _ in range(900)
    )
    fingerprints = list({(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks})
    with workspace(spark, "test") as store:
        fingerprints_df = spark.createDataFrame(
            [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
        )
        links = [
            map(fingerprints.index, link)
            for link in find_fingerprint_links(
                fingerprints_df, distance, per_key, store
            ).collect()
        ]
    expected = compute_component_ids(
        fingerprints, find_similar_pairs(fingerprints, distance)
    )
    assert len(centres) < len(set(expected)) < len(fingerprints)
    assert compute_component_ids(fingerprints, links) == expected


def test_sample_matches_brute_force(spark, sample_dir, sample_table, plans):
    expected = brute_force(sample_table("documents", "doc_id", "text"))
    assert_same_rows(
        simhash_duplicates(spark, sample_dir),
        [
            (doc_id, f"{fingerprint:016x}", component_id)
            for doc_id, fingerprint, component_id in expected
        ],
    )


def test_handles_near_duplicates_and_edge_case_rows(spark):
    base_text = generate_text("base", 2000)
    rows = (
        numbered(
            [
                base_text.upper(),
                *(f"{base_text} {generate_text(n, n)}" for n in range(30)),
            ]
        )
        + make_edge_case_rows()
    )
    documents_df = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    )
    expected = brute_force(rows)
    actual = collect_and_check_conflicting_columns(with_simhash_groups(documents_df))
    assert_same_rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual],
        expected,
    )

    component_ids = compute_component_ids(
        range(len(rows)),
        find_similar_pairs([fingerprint for _, fingerprint, _ in expected]),
    )
    deduplicated_rows = collect_and_check_conflicting_columns(
        deduplicate_by_simhash(documents_df)
    )
    assert sorted(
        component_ids[rows.index(row[:2])] for row in deduplicated_rows
    ) == sorted(set(component_ids))
    assert all(
        row.doc_id == expected[rows.index(row[:2])][2] for row in deduplicated_rows
    )


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        with_simhash_groups(spark.createDataFrame([], DOCUMENTS_SCHEMA), max_distance=3)
