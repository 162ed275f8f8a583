"""Read source tables. Any job that accepts a data folder also accepts a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldbook.runtime import create_empty_df
from fieldbook.sources.schemas import get_schema_ddl
from fieldbook.sources.warehouse import Warehouse


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read tables with their declared schemas to avoid schema inference from Parquet footers."""
    return [
        (
            spark.read.schema(get_schema_ddl(name)).parquet(*folders)
            if folders
            else create_empty_df(spark, get_schema_ddl(name))
        )
        for name, folders in Warehouse(spark, data_dir).locations(*names).items()
    ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_tables(spark, data_dir, name)[0]


def current_tables(warehouse: Warehouse, data_dir: str, *names: str) -> list[DataFrame]:
    """Read each table from the warehouse, falling back to the data folder if it is not there."""
    snapshot = warehouse.snapshot()
    return [
        (
            snapshot.table(name)
            if name in snapshot.names()
            else read_table(warehouse.spark, data_dir, name)
        )
        for name in names
    ]
