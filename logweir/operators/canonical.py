"""Convert parsed lines of any layout into typed canonical records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from operator import attrgetter

from pyspark.sql import DataFrame

from logweir.functions.syntax import literal
from logweir.functions.times import from_millis
from logweir.operators.formats import FormatRegistry
from logweir.operators.frames import extend, pin
from logweir.operators.mappers import Field, Mapper, Source
from logweir.operators.parse import parse_lines, with_mapped_columns
from logweir.schema import MAPPED_COLUMNS

# Spark codegen emits one Java method per step. With all columns in one step, that method is too
# large to JIT-compile, which halves the throughput of the whole load.
_COLUMNS_PER_STEP = 10


def with_request_time(parsed: DataFrame, formats: FormatRegistry) -> DataFrame:
    """Add ``request_time`` at millisecond precision, null if the line has no valid timestamp."""
    with_millis = with_mapped_columns(parsed, formats, {"_millis": attrgetter("time")})
    return pin(with_millis, request_time=from_millis("_millis")).drop("_millis")


def with_canonical_columns(
    timestamped: DataFrame,
    formats: FormatRegistry,
    columns: Sequence[str] = MAPPED_COLUMNS,
) -> DataFrame:
    """Add ``date_start`` and the given canonical columns."""
    records = timestamped
    for start in range(0, len(columns), _COLUMNS_PER_STEP):
        batch = columns[start : start + _COLUMNS_PER_STEP]
        selectors = {column: partial(_get_column_source, column) for column in batch}
        records = with_mapped_columns(records, formats, selectors, pinned=True)
    return extend(records, date_start="CAST(request_time AS DATE)")


def _get_column_source(column: str, mapper: Mapper) -> Source | Field:
    return mapper.columns.get(column)


def with_load_time(records: DataFrame, run_time: datetime) -> DataFrame:
    """Add ``date_insert``, the timestamp of the run that loads the records."""
    return extend(records, date_insert=literal(run_time))


def to_records(
    parsed: DataFrame, formats: FormatRegistry, columns: Sequence[str] = MAPPED_COLUMNS
) -> DataFrame:
    """Add canonical columns to parsed lines, dropping rows without a valid timestamp."""
    timestamped = with_request_time(parsed, formats).filter("request_time IS NOT NULL")
    return with_canonical_columns(timestamped, formats, columns)


def parse_canonical_records(
    lines: DataFrame, formats: FormatRegistry, columns: Sequence[str] = MAPPED_COLUMNS
) -> DataFrame:
    """Parse raw lines with a known layout and valid timestamp into records, for any service."""
    return to_records(parse_lines(lines, formats), formats, columns)
