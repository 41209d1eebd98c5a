"""Route each line to a warehouse table, or record why it cannot be loaded."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from logweir.functions.syntax import case_when, is_in, literal, lookup
from logweir.operators.canonical import with_canonical_columns, with_request_time
from logweir.operators.classify import (
    IS_NOMATCH,
    RuleSet,
    with_host_and_path,
    with_service,
)
from logweir.operators.formats import FormatRegistry
from logweir.operators.frames import extend, pin
from logweir.operators.mappers import Mapper, Source
from logweir.operators.parse import with_layout, with_mapped_columns, with_tokens

# Routing outcomes in order of precedence. Each line gets the first one that applies.
DISPOSITIONS = (
    "unknown_layout",
    "nomatch",
    "unrouted",
    "no_timestamp",
    "bad_time",
    "no_table",
    "loaded",
)
# Lines that have a destination table but could not be loaded into it.
FAILURE_DISPOSITIONS = ("bad_time", "no_table")

IS_LOADED = "disposition = 'loaded'"
IS_UNCLASSIFIED = "disposition = 'nomatch'"
IS_REJECTED_EXPR = "disposition NOT IN ('loaded', 'nomatch')"

# Columns required to write a routed line as a record.
RECORD_INPUT_COLUMNS = (
    "file_name",
    "layout",
    "layout_no",
    "destination",
    "request_time",
    "tokens",
)


@dataclass(frozen=True)
class Settings:
    """Routing configuration: log formats, service rules, and the group of each loaded service."""

    formats: FormatRegistry
    rules: RuleSet
    routes: Mapping[str, str]


def destination_expr(routes: Mapping[str, str]) -> str:
    """Build ``dataset.table`` from the row's ``layout`` and ``service``; null if unrouted."""
    suffixes = {
        service: f"_{group}_logs.{service.replace('-', '_')}"
        for service, group in routes.items()
    }
    return f"concat('it_', layout, {lookup('service', suffixes)})"


def route_parsed_lines(
    parsed: DataFrame, settings: Settings, tables: Collection[str]
) -> DataFrame:
    """Add ``service``, ``request_time``, ``time_text``, ``destination`` and ``disposition``.

    ``tables`` lists the existing destination tables. ``time_text`` is the raw timestamp string.
    """
    formats = settings.formats
    labelled = with_service(
        with_host_and_path(parsed, formats), settings.rules, "_label"
    )
    classified = extend(labelled, service="if(layout IS NULL, NULL, _label)")
    with_time = with_mapped_columns(
        with_request_time(classified, formats),
        formats,
        {"time_text": _time_text_source},
    )
    is_time_missing = formats.switch(
        lambda layout: is_in("time_text", formats.mapper(layout.name).no_time_texts),
        "boolean",
    )
    conditions = {
        "unknown_layout": "layout_no IS NULL",
        "nomatch": IS_NOMATCH,
        "unrouted": "destination IS NULL",
        "no_timestamp": f"request_time IS NULL AND {is_time_missing}",
        "bad_time": "request_time IS NULL",
        "no_table": f"NOT {is_in('destination', sorted(tables))}",
    }
    disposition = case_when(
        ((cond, literal(name)) for name, cond in conditions.items()), "'loaded'"
    )
    with_destination = extend(with_time, destination=destination_expr(settings.routes))
    return pin(with_destination, disposition=disposition).drop("_label")


def route_lines(
    lines: DataFrame, settings: Settings, tables: Collection[str]
) -> DataFrame:
    """Route raw lines in a single pass without a shuffle, returning one row per input line."""
    parsed = with_tokens(with_layout(lines, settings.formats), settings.formats)
    return route_parsed_lines(parsed, settings, tables)


def build_loadable_records(routed: DataFrame, formats: FormatRegistry) -> DataFrame:
    """Build canonical records for the routed lines whose disposition is ``loaded``."""
    return with_canonical_columns(routed.filter(IS_LOADED), formats)


def _time_text_source(mapper: Mapper) -> Source:
    return Source(_concat_fields_expr, *mapper.time.fields)


def _concat_fields_expr(*fields: str) -> str:
    concat_args = ", ' ', ".join(fields)
    return f"concat({concat_args})"
