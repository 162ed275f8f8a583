import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from fieldbook.llm.queries import document_token_counts
from fieldbook.llm.token_counts import PIECE_MODEL, UnigramCounter, count_tokens
from fieldbook.llm.vocabularies import read_tokenizer_file
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_and_check_conflicting_columns,
    numbered,
    make_edge_case_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_proto=read_tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def library_count(processor):
    """Return a reference counter that encodes a full text with the `tokenizers` Unigram model and the same vocabulary."""
    vocab = [
        (processor.id_to_piece(piece_id), processor.get_score(piece_id))
        for piece_id in range(len(processor))
    ]
    tokenizer = Tokenizer(Unigram(vocab, unk_id=0, byte_fallback=True))
    return lambda text: len(tokenizer.encode(processor.normalize(text or "")))


@settings(deadline=None, max_examples=500)
@given(
    st.dictionaries(
        st.text("ab▁", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.text("ab▁é", max_size=25),
    st.booleans(),
)
def test_ties_and_unknown_characters_match_reference_tokenizer(
    scores, text, byte_fallback
):
    vocab = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
        *scores.items(),
    ]
    tokenizer = Tokenizer(Unigram(vocab, unk_id=0, byte_fallback=byte_fallback))
    assert UnigramCounter(scores, byte_fallback).count(text) == len(
        tokenizer.encode(text)
    )


def test_tie_break_prefers_longer_last_token_over_fewer_tokens():
    assert (
        UnigramCounter(
            {"a": -1, "b": -1, "cd": -1, "abc": -2, "d": -1}, byte_fallback=False
        ).count("abcd")
        == 3
    )


def test_tokens_do_not_cross_text_boundaries():
    counter = UnigramCounter({"a": -1, "b": -1, "ab": -1}, byte_fallback=True)
    assert counter.count_each(pa.array(["a", "b", "", "ab", None, "éab"])).tolist() == [
        1,
        1,
        0,
        1,
        0,
        3,
    ]


def test_sample_matches_reference_tokenizer(
    spark, sample_dir, sample_table, library_count, plans
):
    documents = sample_table("documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()), library_count(text)) for doc_id, text in documents
    ]
    assert_same_rows(document_token_counts(spark, sample_dir), expected)


def test_handles_edge_case_rows(spark, library_count):
    rows = (
        numbered(["a" + " " * 70 + "b  ", "▁ ▁x▁", "ab" * 50_000])
        + make_edge_case_rows()
    )
    token_counts_df = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    ).withColumn("n_tokens", count_tokens("text"))
    actual = [
        (row.doc_id, row.n_tokens)
        for row in collect_and_check_conflicting_columns(token_counts_df)
    ]
    assert_same_rows(actual, [(doc_id, library_count(text)) for doc_id, text in rows])
