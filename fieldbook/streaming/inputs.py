"""Streaming sources backed by Parquet tables."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

from fieldbook.sources.schemas import get_schema_ddl
from fieldbook.sources.tables import read_table
from fieldbook.sources.warehouse import Warehouse


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read Parquet files as they arrive in a folder, using the declared schema of table ``name``."""
    return (
        spark.readStream.schema(get_schema_ddl(name))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _count_files(df: DataFrame) -> int:
    """Count input files using the JVM's existing listing, without transferring the paths to Python."""
    return len(df._jdf.inputFiles())


def replay(
    warehouse: Warehouse, data_dir: str, name: str, n_batches: int = 3
) -> DataFrame:
    """Stream a stored table in about ``n_batches`` micro-batches, first splitting it if it has too few files.

    The source folder is recorded in the warehouse so that a resumed job reads the same files.
    """
    spark = warehouse.spark
    marker_key = f"replay of {name}"
    with warehouse.change() as txn:
        if marker_key not in txn.marks:
            df = read_table(spark, data_dir, name)
            folders = Warehouse(spark, data_dir).locations(name)[name]
            # A single-file table's path may be the file itself, but a streaming source requires a folder.
            if len(folders) == 1 and (n_files := _count_files(df)) >= max(n_batches, 2):
                txn.marks[marker_key] = folders[0], n_files
            else:
                folder = f"{warehouse.root}/streams/{name}-{uuid.uuid4().hex}"
                df.write.option(
                    "maxRecordsPerFile", math.ceil(df.count() / n_batches)
                ).parquet(folder)
                txn.marks[marker_key] = folder, _count_files(
                    spark.read.schema(df.schema).parquet(folder)
                )
    folder, n_files = txn.marks[marker_key]
    return read_table_stream(spark, folder, name, math.ceil(n_files / n_batches))
