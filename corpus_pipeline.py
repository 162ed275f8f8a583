"""Preprocessing pipeline that converts raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage except the last
preserves its input columns, including any extra ones. Texts are never truncated, IDs may be null or duplicated, and
empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm import bpe
from fieldbook.llm.decontamination import without_contaminated
from fieldbook.llm.frames import materialize, with_struct_fields, workspace
from fieldbook.llm.language import fit_language_model, filter_by_language_score
from fieldbook.llm.queries import read_corpus_table
from fieldbook.llm.repeats import remove_repeated_substrings
from fieldbook.llm.simhash import deduplicate_by_simhash


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or have no dominant language. The model is trained on ``lang``."""
    return filter_by_language_score(docs, fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ID per cluster. Null and empty texts form one cluster."""
    return deduplicate_by_simhash(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and drop documents that become blank as a result."""
    return remove_repeated_substrings(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are retained."""
    return without_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``packed_ids``, the token count and the decoded text. Null text yields no tokens."""
    encoded_df = with_struct_fields(docs, bpe.round_trip("text")).drop("text")
    return encoded_df.withColumn("n_tokens", F.expr("length(packed_ids) DIV 4"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage's output to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (final_stage_name, final_stage) = STAGES
    with workspace(spark, "corpus") as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_stage_name)
