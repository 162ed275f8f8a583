"""Schemas and record validation rules for an import's target tables.

A record is a ``cells`` array mapped to the target columns by position. Validations and casts are
Spark SQL expressions over that array, so they run in the JVM.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldbook.functions.text import quote_identifier, sql_string

VALIDATION_ERROR_TYPE = "struct<ordinal: int, column_name: string, reason: string>"

# Accepted formats for each type. Spark's casts alone would also accept "1e3", " 7 " or "2000-1".
_INTEGER_PATTERN = r"-?\d+"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    **dict.fromkeys(
        ("tinyint", "smallint", "int", "integer", "bigint", "long"), _INTEGER_PATTERN
    ),
    **dict.fromkeys(
        ("timestamp", "timestamp_ntz"), rf"{_DATE_PATTERN}( \d\d:\d\d:\d\d)?"
    ),
    "date": _DATE_PATTERN,
}


def _build_validation_error_sql(
    ordinal: int, column_name: str | None, reason: str
) -> str:
    name_sql = (
        "CAST(NULL AS string)" if column_name is None else sql_string(column_name)
    )
    return f"named_struct('ordinal', {ordinal}, 'column_name', {name_sql}, 'reason', '{reason}')"


# Validation error for a row with bytes that are invalid in its file's encoding.
ENCODING_ERROR_SQL = _build_validation_error_sql(0, None, "encoding")


@dataclass(frozen=True)
class TargetColumn:
    ordinal: int
    name: str
    data_type: str
    max_length: int | None = None
    is_nullable: bool = True
    default: str | None = None

    @property
    def _cell(self) -> str:
        return f"get(cells, {self.ordinal - 1})"

    @property
    def _spelling(self) -> str | None:
        if decimal_match := re.fullmatch(
            r"decimal\(\d+(?:, *(\d+))?\)", self.data_type.lower()
        ):
            scale = int(decimal_match[1] or 0)
            return (
                rf"{_INTEGER_PATTERN}(\.\d{{1,{scale}}})?"
                if scale
                else _INTEGER_PATTERN
            )
        return _TYPE_PATTERNS.get(self.data_type.lower())

    def value_sql(self) -> str:
        """The cell as a value of the column's type. An empty cell takes the default, else null."""
        default_sql = "NULL" if self.default is None else sql_string(self.default)
        return f"try_cast(if({self._cell} = '', {default_sql}, {self._cell}) AS {self.data_type}) AS {quote_identifier(self.name)}"

    def fault_sql(self) -> str:
        """Return SQL for the cell's validation error: ``required``, ``type``, ``length``, or null if it is valid."""
        checks = {}
        if self.data_type.lower() != "string":
            checks["type"] = f"try_cast({self._cell} AS {self.data_type}) IS NULL"
        if self._spelling:
            anchored_pattern = sql_string(rf"\A{self._spelling}\z")
            checks["type"] = (
                f"{self._cell} NOT RLIKE {anchored_pattern} OR {checks['type']}"
            )
        if self.max_length is not None:
            checks["length"] = f"length({self._cell}) > {self.max_length}"
        allows_empty = self.is_nullable or self.default is not None
        empty_case_sql = (
            "NULL"
            if allows_empty
            else _build_validation_error_sql(self.ordinal, self.name, "required")
        )
        branches = [
            f"WHEN {check} THEN {_build_validation_error_sql(self.ordinal, self.name, reason)}"
            for reason, check in checks.items()
        ]
        return f"CASE WHEN {self._cell} = '' THEN {empty_case_sql} {' '.join(branches)} END"


@dataclass(frozen=True)
class Target:
    name: str
    columns: tuple[TargetColumn, ...]

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(
            ", ".join(
                f"{quote_identifier(column.name)} {column.data_type}"
                for column in self.columns
            )
        )

    def values_sql(self) -> list[str]:
        return [column.value_sql() for column in self.columns]

    def names_sql(self) -> str:
        return f"array({', '.join(sql_string(column.name) for column in self.columns)})"

    def first_fault_sql(self) -> str:
        """Return SQL for the record's first validation error in column order, or null if the record is valid."""
        return self._faults("coalesce")

    def all_faults_sql(self) -> str:
        """Return SQL for an array of all validation errors. A column count mismatch yields only a ``width`` error."""
        return f"array_compact({self._faults('array')})"

    def _faults(self, sql_function: str) -> str:
        cell_errors_sql = ", ".join(column.fault_sql() for column in self.columns)
        return f"if(size(cells) = {len(self.columns)}, {sql_function}({cell_errors_sql}), {sql_function}({_build_validation_error_sql(0, None, 'width')}))"


def read_targets(target_columns_df: DataFrame) -> dict[str, Target]:
    """Return target definitions by name. Collecting is safe because schema metadata does not grow with table size."""
    columns_by_table = defaultdict(list)
    for row in sorted(
        target_columns_df.collect(), key=lambda row: (row.table_name, row.ordinal)
    ):
        constraints = (
            row.data_type,
            row.max_length,
            row.is_nullable,
            row.default_value,
        )
        columns_by_table[row.table_name].append(
            TargetColumn(
                len(columns_by_table[row.table_name]) + 1, row.column_name, *constraints
            )
        )
    return {
        name: Target(name, tuple(columns)) for name, columns in columns_by_table.items()
    }


def dispatch_by_target(
    targets: dict[str, Target], build_sql: Callable[[Target], str], data_type: str
) -> Column:
    """Evaluate the SQL expression built for each row's ``target_table``, returning null for unknown targets."""
    branches = [
        f"WHEN target_table = {sql_string(name)} THEN {build_sql(target)}"
        for name, target in targets.items()
    ]
    return F.expr(f"CASE {' '.join(branches)} END" if branches else "NULL").cast(
        data_type
    )
