"""Sessionize viewer requests using an inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logweir.functions.times import time_bucket_index
from logweir.operators.frames import extend, summarise
from logweir.operators.ordered import PRECEDING_ROWS_FRAME, over

SESSION_GAP_SECONDS = 30 * 60
SESSION_GAP_INTERVAL = f"INTERVAL '{SESSION_GAP_SECONDS}' SECOND"


def build_request_spans(
    requests: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Pre-aggregate requests into spans from ``session_start`` to ``session_end``.

    Requests in a time bucket as long as the session gap always share a session. Buckets are
    aggregated before the shuffle, leaving at most 48 spans per viewer per day.
    """
    bucketed = extend(
        requests, _slot=time_bucket_index("request_time", SESSION_GAP_SECONDS)
    )
    bounds = {"session_start": "min(request_time)", "session_end": "max(request_time)"}
    return summarise(bucketed, [*keys, "_slot"], **bounds, **aggregates).drop("_slot")


def merge_spans(
    spans: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Merge spans or whole sessions that overlap or are at most the session gap apart."""
    latest_end = f"max(session_end) {over(keys, 'session_start', PRECEDING_ROWS_FRAME)}"
    flagged = extend(
        spans, _opens=f"session_start > {latest_end} + {SESSION_GAP_INTERVAL}"
    )
    sessionized = extend(
        flagged, _session=f"count_if(_opens) {over(keys, 'session_start')}"
    )
    bounds = {"session_start": "min(session_start)", "session_end": "max(session_end)"}
    return summarise(sessionized, [*keys, "_session"], **bounds, **aggregates).drop(
        "_session"
    )
