"""Helpers for applying a Python function, across Spark tasks, to rows that represent files."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldbook.runtime import register_module_by_value

register_module_by_value(__name__)

_ROWS_PER_BATCH = 4096
_CHARS_PER_BATCH = 4 << 20


def _iter_chunks(rows: Iterable[tuple], bulky: int | None) -> Iterator[list[tuple]]:
    chunk, n_chars = [], 0
    for row in rows:
        chunk.append(row)
        n_chars += 0 if bulky is None else len(row[bulky] or "")
        if len(chunk) == _ROWS_PER_BATCH or n_chars >= _CHARS_PER_BATCH:
            yield chunk
            chunk, n_chars = [], 0
    if chunk:
        yield chunk


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[dict]], Iterable[tuple]],
    schema: str,
    bulky: str | None = None,
) -> DataFrame:
    """Apply ``func`` to each partition and stream the tuples it yields back in small Arrow batches.

    Tuples shorter than the schema are padded with nulls. ``bulky`` names a column whose values may be
    large enough to require smaller batches.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_rows = func(row for batch in batches for row in batch.to_pylist())
        for chunk in _iter_chunks(
            output_rows, bulky and arrow_schema.get_field_index(bulky)
        ):
            columns = list(itertools.zip_longest(*chunk))
            null_columns = [
                pa.nulls(len(chunk), data_type)
                for data_type in arrow_schema.types[len(columns) :]
            ]
            yield pa.record_batch(columns + null_columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def flat_map(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    bulky: str | None = None,
) -> DataFrame:
    """Call ``func`` with each row's columns as keyword arguments and return the tuples it yields as rows."""
    return map_partitions(
        df,
        lambda partition: (out for row in partition for out in func(**row)),
        schema,
        bulky,
    )


def spread(df: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Repartition across all cores. Intended for rows that are small but expensive to process."""
    return df.repartition(
        max(at_least, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def force_evaluation(df: DataFrame) -> None:
    """Evaluate every row by writing to the ``noop`` sink, which discards the output."""
    df.write.format("noop").mode("append").save()
