import itertools
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldbook.llm.crf import forward_backward
from fieldbook.llm.language import (
    fit_language_model,
    filter_by_language_score,
    with_language,
)
from fieldbook.llm.queries import document_languages
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_and_check_conflicting_columns,
    numbered,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"

# The alphabet of each synthetic language.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "абвгдежз"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 200, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(30)
    ]
    return fit_language_model(
        spark.createDataFrame(
            [*rows, (1, None, "aa"), (2, "abc", None)], LABELLED_SCHEMA
        )
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(5, 3))
    transitions = rng.normal(size=(3, 3))
    offsets = np.array([0, 2, 2, 7, 8, 12])
    word_ids = rng.integers(5, size=12)
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in itertools.pairwise(offsets):
        paths = [
            np.array(path, int)
            for path in itertools.product(range(3), repeat=end - start)
        ]
        path_scores = [
            scores[word_ids[start:end], path].sum()
            + transitions[path[:-1], path[1:]].sum()
            for path in paths
        ]
        weights = np.exp(path_scores)
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[np.arange(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(scores, word_ids, offsets, transitions)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_held_out_accuracy_and_no_label_leakage(
    spark, sample_dir, sample_table, tmp_path, plans
):
    true_labels = dict(sample_table("documents", "doc_id", "lang"))
    rows = document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )

    masked_lang = F.when(
        F.col("doc_id").isin([row.doc_id for row in rows if row.held_out]), "xx"
    ).otherwise(F.col("lang"))
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet").withColumn(
        "lang", masked_lang
    )
    documents_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(document_languages(spark, str(tmp_path)), rows)


def test_detects_code_switching_and_disambiguates_words_by_context(spark, model):
    text = f"{generate_text(1, 10, 'abcd')} efgh {generate_text(2, 9, 'abcd')} "
    text += f"{generate_text(3, 8, 'ijkl')} efgh {generate_text(4, 3, 'ijkl')}, АБВ ГДЕ"
    row = with_language(
        spark.createDataFrame([(1, text)], DOCUMENTS_SCHEMA), model
    ).first()
    assert row.lang_spans == [("aa", 0, 20), ("bb", 20, 12), ("cc", 32, 2)]
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(20 / 34, abs=0.03))


def test_handles_edge_case_rows(spark, model):
    rows = collect_and_check_conflicting_columns(
        with_language(
            add_conflicting_columns(
                spark.createDataFrame(make_edge_case_rows(), DOCUMENTS_SCHEMA)
            ),
            model,
        )
    )
    assert_same_rows([row[:2] for row in rows], make_edge_case_rows())
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ALPHABETS and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.lang_spans) == ("und", 0, [])


def test_filters_out_texts_without_letters_or_dominant_language(spark, model):
    mixed_text = " ".join(
        generate_text(0, 30, alphabet) for alphabet in ALPHABETS.values()
    )
    rows = [
        (*row, None)
        for row in numbered(
            [generate_text(1, 30, ALPHABETS["bb"]), mixed_text, "— 123 € 😀", None]
        )
    ]
    documents_df = spark.createDataFrame(rows, LABELLED_SCHEMA)
    assert filter_by_language_score(documents_df, model).select(
        "doc_id", "lang"
    ).collect() == [(0, "bb")]

    empty_model = fit_language_model(documents_df)
    assert {
        row.lang_pred for row in with_language(documents_df, empty_model).collect()
    } == {"und"}
    assert collect_by_key(
        filter_by_language_score(documents_df, empty_model), "doc_id"
    ).keys() == {0, 1}


def test_predicts_when_training_data_has_labels_but_no_words(spark):
    model = fit_language_model(
        spark.createDataFrame([(1, "", "bb"), (2, "12", "aa")], LABELLED_SCHEMA)
    )
    assert with_language(
        spark.createDataFrame([(1, "x")], DOCUMENTS_SCHEMA), model
    ).first()[2:4] == ("aa", 0.5)
