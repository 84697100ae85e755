"""Helpers for reading and writing input tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rimcast import statements
from rimcast.schemas import INPUT_SCHEMAS


def write_rows(path: Path, name: str, rows: Sequence[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[name])), path
    )


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name in INPUT_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


@cache
def rows_of(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_reference_sql(data_dir: str, job_name: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return pa.table(connection.sql(statements.load()[job_name]))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def make_dataframe(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)))


def evaluate_expression(
    spark: SparkSession, expr_fn: Callable[[Column], Column], values: list
) -> list:
    """Evaluate a column expression on each value and return the results."""
    df = make_dataframe(spark, [{"value": value} for value in values])
    return [row[0] for row in df.select(expr_fn(df.value)).collect()]


def _sort_key(row: Mapping) -> tuple:
    non_float_key = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_key, [
        round(value, 6) for value in row.values() if isinstance(value, float)
    ]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-8, abs_tol=1e-8)
    return found == expected and type(found) is type(expected)


def assert_same_rows(
    result: DataFrame | Iterable[Mapping], expected: Iterable[Mapping]
) -> None:
    """Assert that column names, column order and values match, ignoring row order."""
    actual = collect_records(result) if isinstance(result, DataFrame) else result
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)} instead of {list(expected_row)}"
        assert all(
            map(_values_match, row.values(), expected_row.values())
        ), f"{row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
