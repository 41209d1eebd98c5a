"""Viewer experience reports, based on each client's requests in time order.

A single gateway IP can account for a large share of all requests. To limit this skew, each report
first deduplicates or pre-aggregates rows, then partitions its windows by client and time block,
never by client alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.functions.requests import (
    HAS_CLIENT_AND_TIME,
    IS_ERROR,
    IS_SERVER_ERROR,
    IS_SUCCESS,
    SERVER_ERROR_COUNT,
    VOLUME_AGGREGATES,
)
from logweir.functions.syntax import sum_aggregates
from logweir.functions.text import is_present
from logweir.functions.times import millis_between
from logweir.operators.frames import extend, join_summary, summarise
from logweir.operators.ordered import (
    over,
    time_block,
    with_preceding_max,
    with_overlapping_blocks,
)
from logweir.operators.sessions import merge_spans, build_request_spans

_VIEWER_KEYS = ["client_ip", "table_name"]


def sessionize_requests(requests: DataFrame) -> DataFrame:
    """Sessionize requests per client and service across CDNs, splitting on gaps over 30 minutes."""
    aggregates = {**VOLUME_AGGREGATES, "server_errors": SERVER_ERROR_COUNT}
    spans = build_request_spans(
        requests.filter(HAS_CLIENT_AND_TIME), [*_VIEWER_KEYS, "layout"], **aggregates
    )
    return merge_spans(
        spans,
        _VIEWER_KEYS,
        **sum_aggregates(aggregates),
        cdns="int(count(DISTINCT layout))",
    )


def compute_peak_concurrency(
    viewing_sessions: DataFrame, grace_seconds: int = 60
) -> DataFrame:
    """Compute each service's daily peak of concurrent sessions.

    A session stays active for ``grace_seconds`` after its last request.
    """
    day_keys = ["table_name", "activity_date"]
    active_days = (
        "sequence(date(session_start), date(ceases_at - INTERVAL '0.000001' SECOND))"
    )
    clamped_start = "greatest(session_start, CAST(activity_date AS TIMESTAMP_NTZ))"
    events = (
        extend(
            viewing_sessions,
            ceases_at=f"session_end + INTERVAL '{grace_seconds}' SECOND",
        )
        .selectExpr("*", f"explode({active_days}) AS activity_date")
        .selectExpr(
            *day_keys, f"stack(2, {clamped_start}, 1, ceases_at, -1) AS (moment, step)"
        )
    )
    deltas = summarise(
        events, [*day_keys, "moment"], net="sum(step)", starts="count_if(step > 0)"
    )
    # Compute the running sum within each block, then offset it by the total of the earlier blocks.
    deltas_with_block = extend(deltas, block=time_block("moment"))
    block_stats = summarise(
        extend(
            deltas_with_block, level=f"sum(net) {over([*day_keys, 'block'], 'moment')}"
        ),
        [*day_keys, "block"],
        **sum_aggregates(["net", "starts"]),
        top="min(struct(-level, moment, level))",
    )
    return summarise(
        extend(
            block_stats, level=f"top.level + sum(net) {over(day_keys, 'block')} - net"
        ),
        day_keys,
        active_sessions="sum(starts)",
        peak_sessions="max(level)",
        peak_at="min_by(top.moment, struct(-level, block))",
    )


def count_cdn_switches(requests: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Count CDN switches between a viewer's consecutive requests, and those after server errors."""
    sort_columns = ["request_time", "layout", "http_status_code"]
    distinct_requests = (
        requests.filter(HAS_CLIENT_AND_TIME)
        .selectExpr(*_VIEWER_KEYS, *sort_columns)
        .distinct()
    )
    window = over([*_VIEWER_KEYS, "block"], ", ".join(sort_columns))
    transitions = extend(
        with_overlapping_blocks(distinct_requests, "request_time", within_seconds),
        to_layout="layout",
        from_layout=f"lag(layout) {window}",
        is_soon=f"request_time <= lag(request_time) {window} + INTERVAL '{within_seconds}' SECOND",
        follows_error=f"lag({IS_SERVER_ERROR}) {window}",
    )
    return summarise(
        transitions.filter("NOT is_copy AND is_soon AND from_layout <> to_layout"),
        ["table_name", "from_layout", "to_layout"],
        switches="count(*)",
        after_error="count_if(follows_error)",
        recovered=f"count_if(follows_error AND {IS_SUCCESS})",
        clients="count(DISTINCT client_ip)",
    )


def compute_retry_outcomes(requests: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Count failed and recovered requests per CDN and error status.

    A failure is recovered if the same client successfully fetches the same path from any CDN at
    most ``within_seconds`` later.
    """
    retry_keys = ["client_ip", "request_path"]
    valid_requests = requests.filter(
        f"{HAS_CLIENT_AND_TIME} AND {is_present('request_path')}"
    )
    failed_keys = valid_requests.filter(IS_ERROR).select(*retry_keys).distinct()
    attempts = summarise(
        join_summary(
            valid_requests.filter(f"{IS_SUCCESS} OR {IS_ERROR}"),
            failed_keys,
            retry_keys,
            "left_semi",
        ),
        [*retry_keys, "request_time", "layout", "http_status_code"],
        copies="count(*)",
    )
    lookahead_window = over([*retry_keys, "block"], "request_time DESC")
    next_success_time = f"min(if({IS_SUCCESS}, request_time, NULL)) {lookahead_window}"
    failures = extend(
        with_overlapping_blocks(attempts, "request_time", -within_seconds),
        wait_ms=millis_between("request_time", next_success_time),
    ).filter(f"NOT is_copy AND {IS_ERROR}")
    return summarise(
        extend(failures, cured=f"if(wait_ms <= {within_seconds * 1000}, copies, 0)"),
        ["layout", "http_status_code"],
        failures="sum(copies)",
        recovered="sum(cured)",
        mean_wait_ms="try_divide(sum(wait_ms * cured), sum(cured))",
    )


def detect_bursts(
    requests: DataFrame, window_seconds: int = 10, threshold: int = 20
) -> DataFrame:
    """Find client IPs that sent at least ``threshold`` requests within a sliding time window."""
    valid_requests = requests.filter(HAS_CLIENT_AND_TIME)
    request_counts = summarise(
        valid_requests, ["client_ip", "request_time"], copies="count(*)"
    )
    # Subtract two running sums for a constant cost per row; Spark would recompute a sliding frame.
    lagged_frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '{window_seconds}' SECOND PRECEDING"
    running_sum = f"sum(copies) {over(['client_ip', 'block'], 'request_time')}"
    lagged_sum = (
        f"sum(copies) {over(['client_ip', 'block'], 'request_time', lagged_frame)}"
    )
    rolling_counts = extend(
        with_overlapping_blocks(request_counts, "request_time", window_seconds),
        load=f"{running_sum} - coalesce({lagged_sum}, 0)",
    )
    return summarise(
        rolling_counts.filter("NOT is_copy"),
        ["client_ip"],
        peak_load="max(load)",
        peak_at="min_by(request_time, struct(-load, request_time))",
        burst_requests=f"sum(if(load >= {threshold}, copies, 0))",
        requests="sum(copies)",
    ).filter(f"peak_load >= {threshold}")


def infer_asns(requests: DataFrame, max_age_hours: int = 72) -> DataFrame:
    """Forward-fill missing ASNs from each IP's latest observation within ``max_age_hours``."""
    group_keys = ["client_ip", "request_time"]
    valid_requests = requests.filter(HAS_CLIENT_AND_TIME)
    observations = summarise(
        valid_requests,
        group_keys,
        requests="count_if(asnum IS NULL)",
        seen="min(asnum)",
    )
    observation_expr = (
        "if(seen IS NULL, NULL, struct(request_time AS seen_at, seen AS asnum))"
    )
    with_previous = with_preceding_max(
        observations,
        "earlier",
        observation_expr,
        ["client_ip"],
        "request_time",
        time_block("request_time"),
    )
    fallback_expr = f"if(earlier.seen_at >= request_time - INTERVAL '{max_age_hours}' HOUR, earlier, NULL)"
    filled = extend(
        with_previous.filter("requests > 0"),
        found=f"coalesce({observation_expr}, {fallback_expr})",
    )
    return filled.selectExpr(*group_keys, "requests", "found.asnum", "found.seen_at")
