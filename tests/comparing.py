"""Comparing results with expected rows and with DuckDB."""

import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from fareloom.sources.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables that a data folder has."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return pa.table(connection.sql(sql))


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Rows as tuples of plain values, in an order that rounding does not disturb."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return sorted(map(tuple, rows), key=_row_sort_key)


def assert_same_rows(actual: DataFrame, expected, tolerance: float = 1e-9) -> None:
    """Both have the same rows equally often. Float columns may differ in their last bit."""
    tolerances = [
        max(tolerance, 2e-7 if kind == "float" else 0) for _, kind in actual.dtypes
    ]
    found = to_sorted_tuples(actual)
    wanted = to_sorted_tuples(expected)
    assert len(found) == len(wanted)
    for row, other in zip(found, wanted, strict=True):
        cells = zip(row, other, tolerances, strict=True)
        assert all(
            _is_close(*cell) for cell in cells
        ), f"{actual.columns}\n{row}\n{other}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """The result has the columns, kinds of values and rows of the SQL statement."""
    expected = run_sql(data_dir, sql)
    assert actual.columns == expected.column_names
    assert _get_type_families(to_arrow_schema(actual.schema)) == _get_type_families(
        expected.schema
    )
    assert_same_rows(actual, expected)


def list_data_files(table_path: str) -> set[Path]:
    """The Parquet files in a table's folder; a period that is written again gets new ones."""
    return set(Path(table_path).rglob("*.parquet"))


def _get_type_families(schema: pa.Schema) -> dict[str, str]:
    """Each column's type without its width. DuckDB sums integers into decimals."""
    tests = {
        "whole": lambda kind: pa.types.is_integer(kind)
        or getattr(kind, "scale", None) == 0,
        "real": pa.types.is_floating,
        "instant": pa.types.is_timestamp,
        "list": pa.types.is_list,
    }
    return {
        field.name: next(
            (name for name, test in tests.items() if test(field.type)), str(field.type)
        )
        for field in schema
    }


def _row_sort_key(row: tuple) -> tuple:
    exact = [(value is not None, value) for value in map(_none_if_float, row)]
    rough = [
        float(f"{value:.5g}") if isinstance(value, float) else -math.inf
        for value in row
    ]
    return exact, rough


def _none_if_float(value):
    return None if isinstance(value, float) else value


def _is_close(value, other, tolerance: float) -> bool:
    if isinstance(value, float) and isinstance(other, float | int):
        return math.isclose(value, other, rel_tol=tolerance, abs_tol=tolerance / 1000)
    return value == other
