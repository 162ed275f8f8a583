import pytest

import corpus_pipeline
from fieldbook.llm import queries
from fieldbook.llm.frames import materialize
from tests.llm.support import (
    collect_and_check_conflicting_columns,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def write_corpus(spark, corpus_dir, **tables):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"))


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    original = generate_text("original", 3000)
    passage = generate_text("passage", 60)
    benchmark_text = generate_text("item", 20)
    texts = {n: generate_text(n, 100) for n in range(20)}
    texts |= {
        20: original,
        21: original,
        22: f"{original} more",
        30: f"A {passage} B",
        31: f"C {passage} D",
    }
    texts |= {40: f"{generate_text('leaky', 100)} {benchmark_text}"}
    documents = [
        (doc_id, text, "en", None, len(text or ""))
        for doc_id, text in [*texts.items(), *make_edge_case_rows()]
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, documents=documents, benchmark=[(1, benchmark_text)]
    )
    documents_df = add_conflicting_columns(
        queries.read_corpus_table(spark, corpus_dir, "documents")
    )
    input_dtypes = documents_df.dtypes
    remaining_ids = {row[0] for row in documents}
    removed_ids = []
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_dtypes
        documents_df = materialize(stage(spark, documents_df, corpus_dir), name)
        stage_outputs.append(
            {
                row.doc_id: row
                for row in collect_and_check_conflicting_columns(documents_df)
            }
        )
        removed_ids.append(remaining_ids - stage_outputs[-1].keys())
        remaining_ids = set(stage_outputs[-1])
    assert removed_ids == [{5000, 5001, 5002, 5005}, {21, 22}, set(), {40}, set()]
    assert (stage_outputs[3][30].text, stage_outputs[3][31].n_chars) == ("AB", 2)
    assert all(
        stage_outputs[3][n].text == texts[n] for n in range(21)
    ) and stage_outputs[3][7000].text == generate_text("twice", 60)
    assert (stage_outputs[4][5004].n_tokens, stage_outputs[4][5004].decoded) == (
        2,
        "two</w> words</w>",
    )


def test_run_keeps_most_of_a_realistic_corpus(spark, small_dir, plans):
    documents_df = queries.read_corpus_table(spark, small_dir, "documents")
    rows = corpus_pipeline.run(spark, small_dir).collect()
    assert (
        0.75 * documents_df.count()
        < len(rows)
        <= documents_df.select("text").distinct().count()
    )
    assert all(4 * row.n_tokens == len(row.packed_ids) > 0 for row in rows)


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_pages,
        queries.repeated_passages,
        queries.document_shards,
        queries.embedding_duplicates,
        queries.benchmark_contamination,
        queries.document_token_counts,
        queries.simhash_duplicates,
        queries.document_languages,
        queries.page_texts,
        queries.document_tokens,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
