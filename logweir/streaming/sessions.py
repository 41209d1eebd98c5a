"""Streaming sessionisation that handles late lines by extending or merging viewing sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from logweir.functions.requests import VOLUME_AGGREGATES
from logweir.functions.syntax import sum_aggregates
from logweir.functions.text import is_present
from logweir.functions.times import time_bucket_index
from logweir.operators.canonical import to_records
from logweir.operators.classify import IS_NOMATCH, RuleSet, classify_lines
from logweir.operators.formats import FormatRegistry
from logweir.operators.frames import collect_at_most, extend
from logweir.operators.sessions import (
    SESSION_GAP_INTERVAL,
    merge_spans,
    build_request_spans,
)
from logweir.session import cached
from logweir.sinks.versioned import (
    MAX_PARTITIONS,
    Folders,
    IdempotencyKey,
    VersionedTable,
)
from logweir.streaming.batches import foreach_batch

SESSION_COLUMNS = {
    "client_ip": "string",
    "service": "string",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
    "requests": "bigint",
    "bytes": "double",
    "first_day": "date",
    "last_hour": "bigint",
}

_VIEWER_KEYS = ["client_ip", "service"]
_PARTITION_EXPRS = {
    "first_day": "date(session_start)",
    "last_hour": time_bucket_index("session_end", 3600),
}


def session_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the session table.

    It is partitioned by start day and end hour so that finished sessions are not rewritten.
    """
    return VersionedTable(spark, path, SESSION_COLUMNS, list(_PARTITION_EXPRS))


def track_sessions(
    lines: DataFrame,
    formats: FormatRegistry,
    rules: RuleSet,
    table: VersionedTable,
    checkpoint: str,
) -> DataStreamWriter:
    """Merge each batch with the stored sessions, per client and service.

    Only partitions containing a session that the batch extends are rewritten.
    """

    def merge_batch(batch: DataFrame, idempotency_key: IdempotencyKey) -> None:
        classified = classify_lines(batch, formats, rules).filter(f"NOT {IS_NOMATCH}")
        requests = to_records(classified, formats, ["client_ip", "total_bytes"])
        spans = build_request_spans(
            requests.filter(is_present("client_ip")), _VIEWER_KEYS, **VOLUME_AGGREGATES
        )
        with cached(spans):
            affected_folders = _find_affected_folders(table, spans)
            all_spans = (
                table.read(affected_folders).drop(*_PARTITION_EXPRS).unionByName(spans)
            )
            sessions = merge_spans(
                all_spans, _VIEWER_KEYS, **sum_aggregates(VOLUME_AGGREGATES)
            )
            table.replace(
                affected_folders, extend(sessions, **_PARTITION_EXPRS), idempotency_key
            )

    return foreach_batch(lines, checkpoint, merge_batch)


def _find_affected_folders(table: VersionedTable, spans: DataFrame) -> Folders:
    padded_spans = spans.selectExpr(
        *_VIEWER_KEYS,
        f"session_start - {SESSION_GAP_INTERVAL} AS since",
        f"session_end + {SESSION_GAP_INTERVAL} AS until",
    )
    # Dates are compared as strings, so clamp those after year 9999, which would sort first.
    last_day = "string(least(date(until), DATE '9999-12-31'))"
    bounds_df = padded_spans.selectExpr(
        time_bucket_index("since", 3600), last_day
    ).distinct()
    bounds = collect_at_most(bounds_df, MAX_PARTITIONS, "hours")
    candidate_folders = table.folders(
        lambda partition: any(
            partition[0] <= day and hour <= int(partition[1]) for hour, day in bounds
        )
    )
    joined = table.read(candidate_folders).join(padded_spans, _VIEWER_KEYS)
    return table.folders_of(
        joined.filter("session_end >= since AND session_start <= until"),
        candidate_folders,
    )
