import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from fieldbook.llm.queries import document_shards
from fieldbook.llm.sharding import build_links_by_value, with_shards
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_and_check_conflicting_columns,
    numbered,
    make_edge_case_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows


def assert_evenly_sharded(rows, n_shards):
    assert sorted((row.slot, row.shard) for row in rows) == [
        divmod(position, n_shards) for position in range(len(rows))
    ]


def test_sample_is_balanced_colocates_duplicates_and_avoids_python_execution(
    spark, sample_dir, sample_table, plans
):
    texts = dict(sample_table("documents", "doc_id", "text"))
    rows = document_shards(spark, sample_dir).collect()
    expected_metadata = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected_metadata)
    assert_evenly_sharded(rows, 24)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert len(shards_by_text) < len(rows) and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )
    assert not [
        plan
        for plan in plans
        if "Python" in plan or "Arrow" in plan or "ExistingRDD" in plan
    ]


def test_swaps_reduce_cross_shard_links_when_all_shards_are_full(spark):
    rng = random.Random(0)
    links = [
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(400) for _ in range(4)
    ]
    documents_df = spark.range(400).toDF("doc_id")
    links_df = spark.createDataFrame(
        [*links, (1, None), (2, 999)], "a bigint, b bigint"
    )

    def count_cross_shard_links(rows):
        assert_evenly_sharded(rows, 4)
        shard_by_doc_id = {row.doc_id: row.shard for row in rows}
        return sum(shard_by_doc_id[a] != shard_by_doc_id[b] for a, b in links)

    before, after = (
        with_shards(documents_df, links_df, 4, max_rounds=rounds).collect()
        for rounds in (0, 8)
    )
    assert count_cross_shard_links(after) < 0.65 * count_cross_shard_links(before)


def test_result_is_independent_of_partitioning(spark):
    documents_df = spark.range(90).selectExpr("id AS doc_id", "id % 20 AS topic")
    links_df = build_links_by_value(documents_df, F.col("topic"))
    assert_same_rows(
        *(
            with_shards(df, links_df, 5, max_rounds=2)
            for df in (documents_df, documents_df.repartition(7))
        )
    )


def test_handles_group_larger_than_shard_and_edge_case_rows(spark):
    rows = numbered(["copy"] * 40) + make_edge_case_rows()
    documents_df = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    )
    sharded_rows = collect_and_check_conflicting_columns(
        with_shards(documents_df, build_links_by_value(documents_df, F.col("text")), 3)
    )
    assert_same_rows([row[:2] for row in sharded_rows], rows)
    assert_evenly_sharded(sharded_rows, 3)
    assert {"copy"} in [
        {row.text for row in sharded_rows if row.shard == shard} for shard in range(3)
    ]


def test_fewer_rows_than_shards_and_no_links(spark):
    documents_df = spark.createDataFrame(numbered("abc"), DOCUMENTS_SCHEMA)
    assert_evenly_sharded(
        with_shards(
            documents_df, build_links_by_value(documents_df, F.col("text"))
        ).collect(),
        24,
    )
