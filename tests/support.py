"""Test helpers for building small tables and comparing results."""

import itertools
import re
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldbook.sources.schemas import COLUMNS, table_path

at = datetime.fromisoformat

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and single-partition sorts.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort \[.*\n.*Exchange SinglePartition"
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(9,2)": pa.decimal128(9, 2),
}


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts, or from tuples in column order. Omitted columns are null."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[data_type]
            for column, data_type in COLUMNS[table_name].items()
        }
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(output_dir, rows_per_group=None, **tables):
    """Write every table as Parquet and return the directory path. Unspecified tables are empty."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name in COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_path(output_dir, name),
            row_group_size=rows_per_group,
        )
    return str(output_dir)


def read_table_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def copy_with_table_overrides(data_dir, output_dir, **overrides):
    """Copy a data directory, replacing the rows of the specified tables."""
    return write_tables(
        output_dir,
        **{name: read_table_rows(data_dir, name) for name in COLUMNS} | overrides,
    )


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in COLUMNS:
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{table_path(data_dir, name)}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def to_multiset(rows):
    """Return the rows as a multiset, with floats rounded to 12 significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}\nmissing: {missing[:3]}"


def assert_matches_sql(df, sql, data_dir):
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df, expected)


def collect_by_key(df, key):
    return {row[key]: row for row in df.collect()}


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopped_at_publish(warehouse, number, published=False):
    """Inject and expect a crash just before the block's nth publish, or just after it if `published` is true."""
    publish = warehouse._publish
    call_counter = itertools.count(1)

    def publish_with_crash(change):
        should_crash = next(call_counter) == number
        if published or not should_crash:
            publish(change)
        if should_crash:
            raise SimulatedCrash("stopped on purpose")

    with mock.patch.object(warehouse, "_publish", publish_with_crash), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
