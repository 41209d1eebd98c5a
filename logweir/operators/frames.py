"""Helpers for applying SQL expressions to DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from logweir.functions.syntax import literal


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns from ``name="SQL expression"`` pairs."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def summarise(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and return the aggregate columns in the order given."""
    return rows.groupBy(*keys).agg(*aliased_columns(**aggregates))


def extend(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Append new columns."""
    return rows.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in expressions.items())
    )


def pin(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Append expensive columns, evaluating each exactly once per row.

    Predicate pushdown inlines projected expressions into the filter, which would tokenize and
    classify a line again for every reference. Filters on a generator's output are not pushed down,
    while filters on other columns still reach the scan.
    """
    fields = ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())
    return rows.selectExpr("*", f"inline(array(struct({fields})))") if fields else rows


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a summary grouped by ``keys``, using null-safe equality.

    Unlike a plain join, this reshuffles the summary, which allows Spark to split a skewed key of
    ``rows`` across tasks. It also adds no not-null filters, so Spark can reuse the exchange when
    both sides derive from the same shuffle.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined = rows.join(
        summary.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    return joined.drop(*key_aliases.values())


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small, possibly empty DataFrame from SQL literals, without a Python worker."""
    structs = ", ".join(f"struct({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(
        f"SELECT inline(CAST(array({structs}) AS ARRAY<STRUCT<{schema}>>))"
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without a scan (the file size for a stored table)."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect rows to the driver, raising instead of truncating if they exceed ``limit``."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit:,} {description}, found more")
    return collected
