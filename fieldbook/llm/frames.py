"""DataFrame helpers shared by several operators."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.arrays import iter_slices
from fieldbook.operators.components import with_component
from fieldbook.operators.joins import lookup
from fieldbook.runtime import (
    configured,
    new_scratch_path,
    register_module_by_value,
    temporary_folder,
    write_and_read,
)

register_module_by_value(__name__)

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new directory and read it back. Spark cleans up the upstream shuffle files immediately."""
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return write_and_read(df, path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so the result survives executor loss."""
    return write_table(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def workspace(
    spark: SparkSession, label: str, max_files: int | None = None
) -> Iterator[Store]:
    """Yield a :func:`materialize`-like function whose tables have at most ``max_files`` files and are deleted on exit."""
    with temporary_folder(spark, label) as temp_dir:
        table_ids = itertools.count()
        yield lambda df: write_table(
            df.coalesce(max_files) if max_files else df, f"{temp_dir}/{next(table_ids)}"
        )


def map_texts(
    texts: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int,
) -> Column:
    """Compute one value per text with an Arrow UDF. ``func`` receives whole texts, about ``slice_bytes`` per call."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch, slice_bytes):
                yield func(batch[batch_slice])

    # Mark the UDF as nondeterministic so the optimizer does not evaluate it again inside a filter.
    return F.arrow_udf(map_batches, return_type).asNondeterministic()(texts)


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that is not a substring of any existing column name."""
    existing_names = " ".join(df.columns).lower()
    return next(
        name
        for suffix in itertools.count()
        if (name := f"{prefix}_{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, lookup_key: str = "key"
) -> DataFrame:
    """Left join the non-key columns of ``lookup_df``, which must have unique keys. Unmatched rows get nulls."""
    key_col = unique_column_name(df, "key")
    value_col = unique_column_name(df, "found")
    packed_df = lookup_df.select(
        F.col(lookup_key).alias(key_col),
        F.struct(*lookup_df.drop(lookup_key).columns).alias(value_col),
    )
    return with_struct_fields(
        lookup(df.withColumn(key_col, key), packed_df, [key_col]), F.col(value_col)
    ).drop(key_col, value_col)


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def digest(value: Column) -> Column:
    """Return a SHA-256 hash truncated to 16 bytes, to shuffle in place of a longer value."""
    return F.unhex(F.sha2(value, 256).substr(1, 32))


def document_key() -> Column:
    """Build a document key that tolerates null or duplicate ids. Including the id avoids skew from duplicate texts."""
    return digest(
        F.concat(
            F.concat_ws("", F.col("doc_id").cast("string"), F.lit(":")).cast("binary"),
            to_utf8_bytes("text"),
        )
    )


def draw(*columns: str | Column) -> Column:
    """Hash the column values to a deterministic pseudorandom number between 0 and 1."""
    return F.xxhash64(*columns) / float(2**64) + 0.5


def bounded_sample(df: DataFrame, sample_rank: Column, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` rows whose ``sample_rank`` is below ``max_rows``.

    ``sample_rank`` should be :func:`draw` times the row count, so that the tasks emit about ``max_rows`` rows in total.
    """
    return (
        df.where(sample_rank < max_rows).orderBy(sample_rank).limit(max_rows).toArrow()
    )


def with_component_min(
    nodes: DataFrame, node_col: str, edges: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the minimum of ``value_col`` in each node's connected component."""
    components_df = with_component(nodes, node_col, edges)
    min_df = components_df.groupBy("component").agg(F.min(value_col).alias(output_col))
    return lookup(components_df, min_df, ["component"]).drop("component")
