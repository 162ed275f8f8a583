import hashlib
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldbook.llm import repeats
from fieldbook.llm.queries import repeated_passages
from fieldbook.llm.repeats import with_repeats_removed, remove_repeated_substrings
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_and_check_conflicting_columns,
    numbered,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows


def brute_force(rows, length):
    """Yield each row's ID, removed spans and remaining bytes by counting every sliding window."""
    encoded_texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        data[i : i + length]
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    for (doc_id, _), data in zip(rows, encoded_texts):
        spans = []
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                spans.append(
                    (spans.pop()[0] if spans and spans[-1][1] >= i else i, i + length)
                )
        bounds = itertools.batched([0, *itertools.chain(*spans), len(data)], 2)
        yield doc_id, tuple(spans), b"".join(data[start:end] for start, end in bounds)


def assert_matches_brute_force(spark, rows, length, **options):
    result_df = with_repeats_removed(
        add_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA)),
        length,
        **options,
    )
    actual = [
        (r.doc_id, tuple(map(tuple, r.removed_spans)), bytes(r.kept_bytes))
        for r in collect_and_check_conflicting_columns(result_df)
    ]
    assert_same_rows(actual, brute_force(rows, length))


def test_sample_matches_brute_force(spark, sample_dir, sample_table, plans):
    expected = []
    for doc_id, spans, kept_bytes in brute_force(
        sample_table("documents", "doc_id", "text"), 200
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert any(0 < n_removed < n_bytes for _, n_bytes, n_removed, _, _ in expected)
    assert_same_rows(repeated_passages(spark, sample_dir), expected)


def test_length_threshold_overlaps_document_boundaries_and_edge_cases(spark):
    exact, short, halved, inner = (
        generate_text(seed, 80)[:size] for seed, size in enumerate([200, 199, 300, 250])
    )
    texts = [
        f"1{exact}2",
        f"3{exact}",
        f"4{short}5",
        f"6{short}7",
        halved,
        halved[:150],
        halved[150:],
    ]
    texts += [
        f"{inner}#{inner}",
        "x" * 200,
        "y" * 201,
        "ab" * 101,
        "é" * 5000,
        generate_text("long", 60_000)[32_700:33_000],
    ]
    assert_matches_brute_force(spark, numbered(texts) + make_edge_case_rows(), 200)


@pytest.mark.parametrize("length", [1, 16])
def test_dense_repeats_with_every_anchor_length(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(300))) for _ in range(40)]
    assert_matches_brute_force(
        spark, numbered([*texts, "c"]), length, segments_per_anchor=2
    )


def test_line_shared_by_all_documents_does_not_skew_shards(spark, monkeypatch):
    max_segment_counts = []
    search_shards = repeats._search_shards

    def search_shards_spy(segments_df, *args):
        max_segment_counts.append(
            segments_df.groupBy("anchor").count().agg(F.max("count")).first()[0] or 0
        )
        return search_shards(segments_df, *args)

    monkeypatch.setattr(repeats, "_search_shards", search_shards_spy)
    rows = numbered(
        f"{generate_text(n, 40)} {generate_text('line', 40)[:195]} {generate_text(-n, 40)}"
        for n in range(1, 300)
    )
    assert_matches_brute_force(spark, rows, 200, segments_per_anchor=20)
    assert len(max_segment_counts) == 3 and max(max_segment_counts) <= 20


def test_removal_drops_partial_characters_and_documents_it_leaves_blank(spark):
    # é and è share their first UTF-8 byte, so that byte is part of the repeated span.
    rows = numbered(["A12345678é!", "B12345678è?", " 12345678 ", None, " "])
    cleaned_rows = collect_and_check_conflicting_columns(
        remove_repeated_substrings(
            add_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA)), 8
        )
    )
    assert {row.doc_id: row.text for row in cleaned_rows} == {
        0: "A!",
        1: "B?",
        3: None,
        4: " ",
    }
