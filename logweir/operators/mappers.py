"""Map each layout's fields to the request time, the rule inputs and the canonical columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from logweir.functions.syntax import matches
from logweir.functions.text import as_double, as_float, as_integer, is_present
from logweir.functions.times import (
    date_and_time_to_millis,
    epoch_seconds_to_millis,
    iso_instant_to_millis,
)
from logweir.functions.urls import url_host, url_path
from logweir.schema import MAPPED_COLUMNS

_TYPE_PARSERS = {
    "string": str,
    "int": as_integer,
    "float": as_float,
    "double": as_double,
}

# A field name or a tuple of aliases. The first alias that the layout declares is used.
Field = str | tuple[str, ...] | None


class Source:
    """A value derived from fields. ``convert`` takes a SQL expression per field and returns SQL."""

    def __init__(self, convert: Callable[..., str], *fields: Field):
        self.convert = convert
        self.fields = fields


def as_source(value: Source | Field, sql_type: str = "string") -> Source:
    """Coerce to a ``Source``. A bare field is parsed as ``sql_type``, and ``None`` yields null."""
    return (
        value if isinstance(value, Source) else Source(_TYPE_PARSERS[sql_type], value)
    )


@dataclass(frozen=True)
class Mapper:
    """Maps one layout's fields to the canonical schema.

    Attributes:
        time: the request time in epoch milliseconds, null if it is malformed.
        host, path: the inputs to the service rules.
        columns: the source of each canonical column; omitted columns are null.
        cache_result: the field that indicates a cache hit or miss.
        no_time_texts: the CDN's placeholders for a missing (rather than malformed) timestamp.
    """

    time: Source
    host: Source | str
    path: Source | str
    columns: Mapping[str, Source | Field]
    cache_result: str | None = None
    no_time_texts: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if unknown_columns := sorted(self.columns.keys() - set(MAPPED_COLUMNS)):
            raise ValueError(
                f"a mapper cannot fill these columns: {', '.join(unknown_columns)}"
            )


def first_text(preferred: str, fallback: str) -> str:
    """Return the first non-empty field; a dash counts as a value."""
    return f"CASE WHEN {preferred} <> '' THEN {preferred} WHEN {fallback} <> '' THEN {fallback} END"


def first_number(preferred: str, fallback: str) -> str:
    """Return the first field that parses as a number."""
    return f"coalesce({as_double(preferred)}, {as_double(fallback)})"


def host_else_url_host(host: str, url: str) -> str:
    """Return the logged host, falling back to the URL's host, or null if neither is present."""
    return f"if({is_present(host)}, {host}, {url_host(url)})"


def host_filled_from_url(host: str, url: str) -> str:
    """Return the logged host, replacing a blank or dash with the URL's host if it has one."""
    is_missing = matches(host, r"-|\p{javaWhitespace}*")
    return f"coalesce(if({is_missing}, {url_host(url)}, NULL), {host})"


# Vendor field names for each canonical column. Asterisks and hyphens are part of the names.
BUILT_IN_MAPPERS: Mapping[str, Mapper] = {
    "akamai": Mapper(
        time=Source(epoch_seconds_to_millis, ("request_time", "date_start")),
        host="request_host",
        path="request_path",
        cache_result="cache_status",
        columns={
            "stream_version": "stream_version",
            "cpcode": ("cpcode", "cp_code"),
            "request_id": "request_id",
            "client_ip": "client_ip",
            "http_status_code": "http_status_code",
            "request_host": "request_host",
            "request_path": "request_path",
            "response_content_type": ("response_content_type", "response_content-type"),
            "user_agent": ("user_agent", "user-agent_*"),
            "total_bytes": "total_bytes",
            "error_code": "error_code",
            "turnaround_time": ("turnaround_time", "turn_around_time"),
            "transfer_time": "transfer_time",
            "dns_lookup_time": "dns_lookup_time",
            "custom_field_unprocessed": "custom_field_*",
            "cache_status": "cache_status",
            "request_end_time": "request_end_time",
            "asnum": "asnum",
            "breadcrumbs": "breadcrumbs",
            "protocol_type": "protocol_type",
            "request_method": "request_method",
            "cookie": "cookie_*",
            "referer": "referer_*",
            "edge_ip": "edge_ip_*",
        },
    ),
    "akamai_old": Mapper(
        time=Source(epoch_seconds_to_millis, "request_time"),
        host="request_host",
        path="request_path",
        cache_result="cache_status",
        columns={column: column for column in MAPPED_COLUMNS},
    ),
    "cloudfront": Mapper(
        time=Source(date_and_time_to_millis, "date", "time"),
        host="xHostHeader",
        path="csUriStem",
        cache_result="xEdgeResultType",
        columns={
            "request_id": "xEdgeRequestId",
            "client_ip": "csIp",
            "http_status_code": "scStatus",
            "request_host": Source(first_text, "xHostHeader", "csHost"),
            "request_path": "csUriStem",
            "response_content_type": "scContentType",
            "user_agent": "csUserAgent",
            "total_bytes": Source(first_number, "scBytes", "csBytes"),
            "error_code": "xEdgeResultType",
            "turnaround_time": "timeTaken",
            "transfer_time": "timeToFirstByte",
            "protocol_type": Source(first_text, "csProtocol", "csProtocolVersion"),
            "request_method": "csMethod",
            "cookie": "csCookie",
            "referer": "csReferer",
            "edge_ip": "xEdgeLocation",
        },
    ),
    "cloudfront_legacy": Mapper(
        time=Source(date_and_time_to_millis, "date", "time"),
        host="xHostHeader",
        path="csUriStem",
        cache_result="cache_status",
        columns={
            "client_ip": "csIp",
            "http_status_code": "scStatus",
            "request_host": "xHostHeader",
            "request_path": "csUriStem",
            "user_agent": "csUserAgent",
            "total_bytes": "scBytes",
            "turnaround_time": "timeTaken",
            "custom_field_unprocessed": "smart_card",
            "request_method": "csMethod",
            "cookie": "csCookie",
            "referer": "csReferer",
            "edge_ip": "xEdgeLocation",
        },
    ),
    "raiway": Mapper(
        time=Source(iso_instant_to_millis, "datetime"),
        no_time_texts=("", "-"),
        host=Source(host_else_url_host, "requestedHost", "csUri"),
        path="csUri",
        cache_result="cache_status",
        columns={
            "client_ip": "csIp",
            "http_status_code": "scStatus",
            "request_host": Source(host_filled_from_url, "requestedHost", "csUri"),
            "request_path": Source(url_path, "csUri"),
            "user_agent": "csUserAgent",
            "total_bytes": Source(first_number, "responseSize", "csBytes"),
            "turnaround_time": "requestTime",
            "transfer_time": "ttfb",
            "protocol_type": "csProtocol",
            "request_method": "httpMethod",
            "referer": "csReferer",
            "edge_ip": "edge_ip",
            "xmt": "xmt",
            "cmcd": "cmcd",
            "phr": "phr",
        },
    ),
    "housecdn": Mapper(
        time=Source(iso_instant_to_millis, "datetime"),
        no_time_texts=("",),
        host=Source(host_else_url_host, "requestedHost", "csUri"),
        path="csUri",
        cache_result="crc",
        columns={
            "client_ip": "csIp",
            "http_status_code": "pssc",
            "request_host": "requestedHost",
            "request_path": Source(url_path, "csUri"),
            "response_content_type": "psct",
            "user_agent": "csUserAgent",
            "total_bytes": Source(first_number, "responseSize", "csBytes"),
            "turnaround_time": "requestTime",
            "transfer_time": "ttfb",
            "protocol_type": "csProtocol",
            "request_method": "httpMethod",
            "edge_ip": "hii",
            "xmt": "xmt",
            "cmcd": "cmcd",
            "crc": "crc",
            "phr": "phr",
        },
    ),
}
