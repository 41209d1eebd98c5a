"""Helpers to run DuckDB statements and SQL functions, and to compare tables ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logweir.sources.data_folder import SCHEMAS


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            mismatches = {
                name: (left, right)
                for name, left, right in zip(
                    actual.column_names, actual_row, expected_row
                )
                if not _values_equal(left, right)
            }
            assert not mismatches, f"{mismatches} in {actual_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [value for value in row if not isinstance(value, float)]
        return repr(non_float_values), [
            value for value in row if isinstance(value, float)
        ]

    return sorted(zip(*table.to_pydict().values()), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or expressions (all columns by default) as sorted tuples."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def evaluate(
    spark: SparkSession, function: Callable[..., str], inputs: Iterable
) -> list:
    """Evaluate a SQL function on each string or tuple of strings, preserving input order."""
    input_rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    columns = {
        f"c{i}": pa.array(values, pa.string())
        for i, values in enumerate(zip(*input_rows))
    }
    result_df = spark.createDataFrame(pa.table(columns)).selectExpr(function(*columns))
    return result_df.toArrow().column(0).to_pylist()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def fail_on_nth_call(
    monkeypatch, target: object, method: str, call_number: int
) -> None:
    """Patch a method so its nth call (1-based) raises ``SimulatedJobFailure`` without running."""
    call_counter = count(1)
    original = getattr(target, method)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call_number:
            raise SimulatedJobFailure
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method, wrapper)


def with_batch_size_limit(map_func: Callable, limit: int = 4 << 20) -> Callable:
    """Wrap a ``mapInArrow`` function to fail on input batches larger than ``limit`` bytes."""

    def check_batch_size(batch: pa.RecordBatch) -> pa.RecordBatch:
        if batch.nbytes > limit:
            raise MemoryError(f"a batch of {batch.nbytes:,} bytes")
        return batch

    return lambda *args: map_func(*args[:-1], map(check_batch_size, args[-1]))
