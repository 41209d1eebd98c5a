"""The canonical request schema that every CDN's log lines are mapped to."""

from __future__ import annotations

from collections.abc import Mapping

CANONICAL_COLUMNS = {
    "stream_version": "int",
    "cpcode": "int",
    "request_id": "string",
    "date_start": "date",
    "request_time": "timestamp_ntz",
    "client_ip": "string",
    "http_status_code": "int",
    "request_host": "string",
    "request_path": "string",
    "response_content_type": "string",
    "user_agent": "string",
    "total_bytes": "double",
    "error_code": "string",
    "turnaround_time": "float",
    "transfer_time": "float",
    "dns_lookup_time": "string",
    "custom_field_unprocessed": "string",
    "cache_status": "int",
    "request_end_time": "float",
    "asnum": "int",
    "breadcrumbs": "string",
    "protocol_type": "string",
    "request_method": "string",
    "cookie": "string",
    "referer": "string",
    "edge_ip": "string",
    "xmt": "string",
    "cmcd": "string",
    "crc": "string",
    "phr": "string",
    "file_name": "string",
    "date_insert": "timestamp_ntz",
}

# Populated by the load job regardless of layout, and present in every warehouse table.
LOAD_COLUMNS = ("date_start", "request_time", "file_name", "date_insert")
# Populated by each layout's mapper from the fields of a log line.
MAPPED_COLUMNS = tuple(
    column for column in CANONICAL_COLUMNS if column not in LOAD_COLUMNS
)

# Schema of a stored request: its CDN and destination table, followed by the canonical columns.
STORED_COLUMNS = {
    "layout": "string",
    "dataset": "string",
    "table_name": "string",
    **CANONICAL_COLUMNS,
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
