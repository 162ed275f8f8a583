import hashlib
import re
from collections import defaultdict

import pytest

from fieldbook.llm.decontamination import (
    find_longest_matches,
    with_contamination,
    without_contaminated,
)
from fieldbook.llm.queries import benchmark_contamination
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_and_check_conflicting_columns,
    numbered,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(documents, benchmark):
    """Yield (doc id, word count, matched positions, matched items, contaminated) using a full n-gram index."""
    ngram_index = defaultdict(set)
    for item_id, text in benchmark:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[words[start : start + 13]].add(item_id)
    for doc_id, text in documents:
        words = tokenize_words(text)
        hit_positions = set()
        item_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    hit_positions.update(range(start, start + size))
                    item_ids |= ngram_index[words[start : start + size]]
        sorted_item_ids = tuple(sorted(map(str, item_ids - {None})))
        yield doc_id, len(words), tuple(sorted(hit_positions)), sorted_item_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def test_sample_matches_brute_force(spark, sample_dir, sample_table, plans):
    reference_rows = brute_force(
        sample_table("documents", "doc_id", "text"),
        sample_table("benchmark", "item_id", "text"),
    )
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, n_words, hit_positions, item_ids, is_contaminated in reference_rows
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_contamination(spark, sample_dir), expected)


@pytest.mark.parametrize("block_bytes", [400, 10**6])
def test_ngrams_short_items_and_edge_cases_match_brute_force(spark, block_bytes):
    item_words = generate_text("item", 30).split()
    ngram = " ".join(item_words[5:18])
    partial_ngram = " ".join(item_words[5:17])
    benchmark = [
        (10, " ".join(item_words)),
        (9, ngram),
        (9, ngram),
        (3, "two words"),
        (None, "ONE"),
        (4, None),
        (5, "?!"),
    ]
    benchmark += [(9, "école Straße"), (6, "ÉCOLE straße")]
    texts = [
        ngram.upper().replace(" ", ",\n_"),
        partial_ngram,
        item_words[17],
        f"{ngram} {ngram}",
        " ".join(item_words),
    ]
    texts += [f"{ngram} {generate_text(1, 247)}", f"{ngram} {generate_text(1, 248)}"]
    documents = numbered(texts) + make_edge_case_rows()
    input_dfs = add_conflicting_columns(
        spark.createDataFrame(documents, DOCUMENTS_SCHEMA)
    ), spark.createDataFrame(benchmark, BENCHMARK_SCHEMA)
    rows = collect_and_check_conflicting_columns(
        with_contamination(*input_dfs, block_bytes=block_bytes)
    )
    actual = [
        (
            row.doc_id,
            row.n_words,
            tuple(row.hit_words),
            tuple(row["items"]),
            row.contaminated,
        )
        for row in rows
    ]
    assert_same_rows(actual, brute_force(documents, benchmark))
    assert [row.contaminated for row in rows if row.doc_id in (5, 6)] in (
        [True, False],
        [False, True],
    )
    clean_rows = collect_and_check_conflicting_columns(without_contaminated(*input_dfs))
    assert_same_rows(
        [row[:2] for row in clean_rows],
        [row[:2] for row in rows if not row.contaminated],
    )


def test_handles_long_repetitive_text_in_documents_and_benchmark(spark):
    documents_df = spark.createDataFrame([(1, "la " * 100_000)], DOCUMENTS_SCHEMA)
    benchmark_df = spark.createDataFrame([(2, "la " * 20_000)], BENCHMARK_SCHEMA)
    assert with_contamination(documents_df, benchmark_df).selectExpr(
        "size(hit_words)", "items"
    ).first() == (100_000, ["2"])


def test_empty_benchmark_produces_no_matches(spark):
    result_df = with_contamination(
        spark.createDataFrame([(1, "a b")], DOCUMENTS_SCHEMA),
        spark.createDataFrame([], BENCHMARK_SCHEMA),
    )
    assert result_df.collect() == [(1, "a b", 2, [], [], False)]


def test_longest_matches_report_first_occurrence(spark):
    documents_df = spark.createDataFrame(
        [(8, "b c d"), (3, "x a b y a b"), (5, "z z b c d"), (1, None)],
        DOCUMENTS_SCHEMA,
    )
    benchmark_df = spark.createDataFrame([(1, "a b c d e"), (2, "Y")], BENCHMARK_SCHEMA)
    expected = [
        ("1", 0, 2, 3, 1),
        ("1", 1, 3, 5, 2),
        ("1", 2, 2, 5, 3),
        ("1", 3, 1, 5, 4),
        ("2", 0, 1, 3, 3),
    ]
    for partitioned_df in (documents_df.coalesce(1), documents_df.repartition(4)):
        assert_same_rows(
            find_longest_matches(partitioned_df, benchmark_df, block_bytes=10), expected
        )
