"""Live metrics from the raw log stream: traffic, error alerts and edge server status.

Their state grows with time and with the number of services and edges, not with traffic volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from logweir.functions.requests import BYTES_SUM, IS_SERVER_ERROR, SERVER_ERROR_COUNT
from logweir.functions.text import is_present
from logweir.operators.canonical import parse_canonical_records, to_records
from logweir.operators.classify import RuleSet, classify_lines
from logweir.operators.formats import FormatRegistry
from logweir.operators.frames import extend, summarise
from logweir.sinks.versioned import VersionedTable
from logweir.streaming.batches import upsert_aggregates

TRAFFIC_COLUMNS = {
    "window_start": "timestamp_ntz",
    "layout": "string",
    "service": "string",
    "requests": "bigint",
    "bytes": "double",
    "server_errors": "bigint",
    "day": "date",
}
ALERT_COLUMNS = {
    "layout": "string",
    "window_start": "timestamp_ntz",
    "requests": "bigint",
    "server_errors": "bigint",
    "error_rate": "double",
    "day": "date",
}
EDGE_COLUMNS = {
    "layout": "string",
    "edge_ip": "string",
    "requests": "bigint",
    "last_seen": "timestamp_ntz",
    "last_status": "int",
    "last_error_at": "timestamp_ntz",
}

_COUNT_AGGREGATES = {"requests": "count(*)", "server_errors": SERVER_ERROR_COUNT}
_WINDOW_BOUNDS = {"window_start": "window.start", "day": "CAST(window.start AS DATE)"}


def traffic_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the output table of ``track_traffic``."""
    return VersionedTable(spark, path, TRAFFIC_COLUMNS, ["day"])


def alert_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the output table of ``raise_error_alerts``."""
    return VersionedTable(spark, path, ALERT_COLUMNS, ["day"])


def edge_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the output table of ``track_edges``."""
    return VersionedTable(spark, path, EDGE_COLUMNS, ["layout"])


def track_traffic(
    lines: DataFrame,
    formats: FormatRegistry,
    rules: RuleSet,
    table: VersionedTable,
    checkpoint: str,
) -> DataStreamWriter:
    """Maintain 5-minute metrics per CDN and service. Late lines update their event-time window."""
    classified = classify_lines(lines, formats, rules)
    records = to_records(classified, formats, ["total_bytes", "http_status_code"])
    windowed = records.withColumn("window", F.window("request_time", "5 minutes"))
    totals = summarise(
        windowed, ["window", "layout", "service"], **_COUNT_AGGREGATES, bytes=BYTES_SUM
    )
    windows = extend(totals, **_WINDOW_BOUNDS).drop("window")
    return upsert_aggregates(
        windows, table, ["window_start", "layout", "service"], checkpoint
    )


def raise_error_alerts(
    lines: DataFrame,
    formats: FormatRegistry,
    table: VersionedTable,
    checkpoint: str,
    min_errors: int = 5,
    min_percent: int = 10,
) -> DataStreamWriter:
    """Maintain one alert per CDN and sliding 15-minute window that meets both error thresholds.

    Late lines count too, so they may raise an alert or retract one.
    """
    records = parse_canonical_records(lines, formats, ["http_status_code"])
    windowed = records.withColumn(
        "window", F.window("request_time", "15 minutes", "5 minutes")
    )
    totals = summarise(windowed, ["window", "layout"], **_COUNT_AGGREGATES)
    windows = extend(
        totals, **_WINDOW_BOUNDS, error_rate="server_errors / requests"
    ).drop("window")
    is_alert = f"server_errors >= {min_errors} AND server_errors * 100 >= requests * {min_percent}"
    return upsert_aggregates(
        windows, table, ["layout", "window_start"], checkpoint, keep=is_alert
    )


def track_edges(
    lines: DataFrame, formats: FormatRegistry, table: VersionedTable, checkpoint: str
) -> DataStreamWriter:
    """Track each edge's latest request and server error, even if lines arrive out of order."""
    records = parse_canonical_records(lines, formats, ["edge_ip", "http_status_code"])
    edges = summarise(
        records.filter(is_present("edge_ip")),
        ["layout", "edge_ip"],
        requests="count(*)",
        last_seen="max(request_time)",
        last_status="max(struct(request_time, http_status_code)).http_status_code",
        last_error_at=f"max(if({IS_SERVER_ERROR}, request_time, NULL))",
    )
    return upsert_aggregates(edges, table, ["layout", "edge_ip"], checkpoint)


def flag_silent_edges(edges: DataFrame, hours: int = 2) -> DataFrame:
    """Flag edges as ``silent`` if last seen over ``hours`` before their CDN's latest request."""
    latest_per_cdn = summarise(edges, ["layout"], _newest="max(last_seen)")
    is_silent = f"last_seen < _newest - INTERVAL '{hours}' HOUR"
    return extend(edges.join(latest_per_cdn, "layout"), silent=is_silent).drop(
        "_newest"
    )
