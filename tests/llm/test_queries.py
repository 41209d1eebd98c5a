"""Test corpus queries that have a SQL equivalent against DuckDB."""

from __future__ import annotations

import pytest

from logweir.llm import queries
from tests.llm.support import run_sql
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "name", sorted(file.stem for file in queries.SQL_DIR.glob("*.sql"))
)
def test_query_matches_reference_sql(spark, typical_dir, name):
    expected = run_sql(queries.SQL_DIR / f"{name}.sql", typical_dir)
    assert_same_rows(getattr(queries, name)(spark, typical_dir).toArrow(), expected)
