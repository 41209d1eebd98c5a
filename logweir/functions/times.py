"""Strict timestamp parsing and time arithmetic, independent of the session time zone.

All timestamps are ``timestamp_ntz`` in UTC. Spark's ``date_trunc``, ``timestampdiff`` and
``unix_millis`` convert these through the session time zone, which shifts them around daylight
saving transitions, so these helpers use interval arithmetic instead.
"""

from __future__ import annotations

from logweir.functions.syntax import matches
from logweir.functions.text import as_double

_MIN_TIMESTAMP = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MILLISECOND = "INTERVAL '0.001' SECOND"

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999

_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECOND = r":[0-5][0-9](?:\.[0-9]{1,9})?"


def to_millis(time: str) -> str:
    """Convert a timestamp to integer epoch milliseconds."""
    return f"(({time} - {_MIN_TIMESTAMP}) div {_MILLISECOND} + {_MIN_EPOCH_MILLIS})"


def from_millis(millis: str) -> str:
    """Convert epoch milliseconds to a timestamp; null outside the years 1 to 9999."""
    in_range = f"{millis} >= {_MIN_EPOCH_MILLIS} AND {millis} <= {_MAX_EPOCH_MILLIS}"
    return f"if({in_range}, {_EPOCH} + {_MILLISECOND} * {millis}, NULL)"


def time_bucket_index(time: str, bucket_seconds: int) -> str:
    """Return a timestamp's bucket index. Buckets that evenly divide a day align to midnight."""
    return f"(({time} - {_MIN_TIMESTAMP}) div INTERVAL '{bucket_seconds}' SECOND)"


def time_bucket_start(bucket_index: str, bucket_seconds: int) -> str:
    """Return the start timestamp of the given bucket."""
    return f"({_MIN_TIMESTAMP} + INTERVAL '{bucket_seconds}' SECOND * ({bucket_index}))"


def epoch_seconds_to_millis(text: str) -> str:
    """Parse fractional epoch seconds to milliseconds, truncating toward zero; null if malformed."""
    return f"try_cast({as_double(text)} * 1000 AS BIGINT)"


def epoch_millis(text: str) -> str:
    """Parse integer epoch milliseconds; null if malformed."""
    return f"try_cast({text} AS BIGINT)"


def date_and_time_to_millis(day: str, time: str) -> str:
    """Parse UTC ``yyyy-MM-dd`` and ``HH:mm[:ss[.F]]`` to epoch milliseconds; null if invalid."""
    well_formed = (
        f"{matches(day, _DAY)} AND {matches(time, f'{_MINUTE}(?:{_SECOND})?')}"
    )
    parsed = f"try_cast(concat({day}, ' ', {time}) AS TIMESTAMP_NTZ)"
    return f"if({well_formed}, {to_millis(parsed)}, NULL)"


def iso_instant_to_millis(text: str) -> str:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.F]`` with ``Z`` or a UTC offset; null if malformed."""
    well_formed = matches(text, f"{_DAY}T{_MINUTE}{_SECOND}(?:Z|[+-]{_MINUTE})")
    return f"if({well_formed}, unix_millis(try_cast({text} AS TIMESTAMP_LTZ)), NULL)"


def millis_between(start: str, end: str) -> str:
    """Return the elapsed milliseconds from ``start`` to ``end`` as a double."""
    return f"((({end} - {start}) div INTERVAL '0.000001' SECOND) / 1000)"
