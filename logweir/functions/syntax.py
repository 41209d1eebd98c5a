"""Helpers for building Spark SQL safely. Escape all data and settings values with ``literal``."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone

# A dollar sign would trigger Spark's ${variable} substitution, even inside quotes.
_NEEDS_ESCAPE = re.compile(r"[\x00-\x1f\\'$]")


def literal(value: object) -> str:
    """Render a value as a SQL literal. Sequences become arrays; datetimes, UTC TIMESTAMP_NTZ."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"{value!r}D"
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, (list, tuple)):
        return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"cannot write a {type(value).__name__} as a SQL constant")


def identifier(*parts: str) -> str:
    """Build a SQL identifier by escaping and backtick-quoting each part and joining with dots."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from ``(condition, value)`` branches, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def typed_array(elements: Iterable[str], sql_type: str) -> str:
    """Build an array with the given element type, even if it is empty or contains only nulls."""
    return f"CAST(array({', '.join(elements)}) AS ARRAY<{sql_type}>)"


def sum_aggregates(columns: Iterable[str]) -> dict[str, str]:
    """Map each column name to its ``sum`` expression, for combining partial aggregates."""
    return {column: f"sum({column})" for column in columns}


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR; false if there are none."""
    return f"({' OR '.join(conditions) or 'false'})"


def is_in(value: str, choices: Iterable[object]) -> str:
    """Build an IN predicate over literal values; false if there are none."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def lookup(key: str, mapping: Mapping[str, str]) -> str:
    """Look up a key in a small map literal, returning null if it is missing."""
    if not mapping:
        return "CAST(NULL AS STRING)"
    entries = ", ".join(
        f"{literal(name)}, {literal(text)}" for name, text in mapping.items()
    )
    return f"try_element_at(map({entries}), {key})"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches a Java regular expression."""
    anchored = rf"^(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"
