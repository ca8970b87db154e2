"""Compare a DataFrame with the result of a DuckDB query over the same data directory."""

import math
import os
from datetime import datetime

import duckdb
from pyspark.sql import DataFrame

from feedlens.sources.dataset import TABLES, get_table_path

_DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name, fields in TABLES.items():
        path = get_table_path(data_dir, name)
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT {', '.join(fields)} FROM read_parquet('{files}')"
        )
    return connection


def _to_spark_type(kind) -> str:
    if kind.id == "list":
        return f"array<{_to_spark_type(kind.children[0][1])}>"
    if kind.id == "struct":
        return (
            "struct<"
            + ",".join(
                f"{name}:{_to_spark_type(child)}" for name, child in kind.children
            )
            + ">"
        )
    return _DUCKDB_TYPES.get(str(kind), str(kind).lower())


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value.isoformat() if isinstance(value, datetime) else value


def _sorted_rows(table) -> list[tuple]:
    rows = map(_normalize_value, table.to_pylist())
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _values_match(left, right) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return math.isclose(left, right, rel_tol=1e-9) if both_floats else left == right


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the SQL result, ignoring row order."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        assert df.dtypes == list(
            zip(relation.columns, map(_to_spark_type, relation.types))
        )
        expected = _sorted_rows(relation.to_arrow_table())
    actual = _sorted_rows(df.toArrow())
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(expected)
