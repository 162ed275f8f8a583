"""Queries that run each operator on a full table, replacing large outputs with their hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm import bpe
from fieldbook.llm.capture_index import with_capture_history
from fieldbook.llm.decontamination import with_contamination
from fieldbook.llm.frames import digest, materialize, to_utf8_bytes, with_struct_fields
from fieldbook.llm.language import fit_language_model, with_language
from fieldbook.llm.repeats import with_repeats_removed
from fieldbook.llm.sharding import build_links_by_value, with_shards
from fieldbook.llm.simhash import with_simhash_groups
from fieldbook.llm.site_templates import with_main_text
from fieldbook.llm.token_counts import count_tokens
from fieldbook.llm.vector_dedup import with_vector_groups
from fieldbook.llm.warc import read_archives, write_archives
from fieldbook.runtime import new_scratch_path
from fieldbook.sources.schemas import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and add each record's position in the capture index."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return with_capture_history(
        read_archives(spark, archive_dir, payloads=False)
    ).select(
        *["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
        *["url_key", "position", "capture_number", "n_captures"],
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated-passage statistics and a hash of the bytes left after removal."""
    return with_repeats_removed(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.length("kept_bytes") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and trying to co-locate identical texts."""
    doc_metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(to_utf8_bytes("text")).cast("long") + 8).alias("size"),
        F.crc32(to_utf8_bytes("text")).alias("text_crc32"),
        digest(F.col("text")).alias("text_digest"),
    )
    doc_metadata = materialize(doc_metadata, "document-sizes")
    sharded = with_shards(
        doc_metadata, build_links_by_value(doc_metadata, F.col("text_digest"))
    )
    balance_strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_strategy, "shard", "slot", grown_shard
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and near-duplicate group."""
    groups = with_vector_groups(read_corpus_table(spark, data_dir, "embeddings"))
    return groups.select(
        "vec_id", "n_links", F.col("component_id").cast("long"), "kept"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark, plus a count and hash of the matched items."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count and unigram token count."""
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        F.length(to_utf8_bytes("text")).cast("long").alias("n_bytes"),
        count_tokens("text").alias("n_tokens"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = with_simhash_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = with_language(
        documents, fit_language_model(documents.where(~is_held_out))
    )
    n_spans = F.size("lang_spans").cast("long").alias("n_spans")
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_template_chars",
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and hashes of its token ids and decoded text."""
    return with_struct_fields(
        read_corpus_table(spark, data_dir, "documents"), bpe.round_trip("text")
    ).select(
        "doc_id",
        F.expr("length(packed_ids) DIV 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
