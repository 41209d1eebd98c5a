"""Detect periods of elevated server errors and the attributes that the failing requests share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.functions.requests import (
    CLIENT_IP,
    IS_SERVER_ERROR,
    SERVER_ERROR_COUNT,
    extract_player,
)
from logweir.functions.syntax import typed_array, sum_aggregates
from logweir.functions.text import null_if_missing
from logweir.functions.times import time_bucket_index, time_bucket_start
from logweir.operators.frames import extend, summarise
from logweir.operators.joins import broadcast_if_small
from logweir.operators.ordered import top_n_per_group, over
from logweir.session import checkpointed

BUCKET_SECONDS = 600
MIN_ERRORS = 3
MIN_ERROR_PERCENT = 20

# Log-likelihood penalty per attribute value: about ln(150), the cost of selecting one value of 150.
PENALTY_PER_ATTRIBUTE = 5

_INCIDENT_KEYS = ["layout", "started_at", "ended_at"]
_COUNT_AGGREGATES = {"requests": "count(*)", "server_errors": SERVER_ERROR_COUNT}
_ATTRIBUTES = {
    "edge": "edge_ip",
    "host": "lower(request_host)",
    "network": "string(asnum)",
    "player": extract_player("user_agent"),
}


def get_incident_requests(requests: DataFrame) -> DataFrame:
    """Return requests in runs of consecutive high-error ten-minute buckets, with the run bounds."""
    timestamped = requests.filter("request_time IS NOT NULL")
    bucketed = extend(
        timestamped, slot=time_bucket_index("request_time", BUCKET_SECONDS)
    )
    error_buckets = summarise(bucketed, ["layout", "slot"], **_COUNT_AGGREGATES).filter(
        f"server_errors >= {MIN_ERRORS} AND server_errors * 100 >= requests * {MIN_ERROR_PERCENT}"
    )
    runs = extend(
        error_buckets.drop(*_COUNT_AGGREGATES),
        run=f"slot - row_number() {over(['layout'], 'slot')}",
    )
    incident_buckets = extend(
        runs,
        started_at=time_bucket_start(
            "min(slot) OVER (PARTITION BY layout, run)", BUCKET_SECONDS
        ),
        ended_at=time_bucket_start(
            "max(slot) OVER (PARTITION BY layout, run) + 1", BUCKET_SECONDS
        ),
    )
    return bucketed.join(broadcast_if_small(incident_buckets), ["layout", "slot"]).drop(
        "slot", "run"
    )


def detect_incidents(requests: DataFrame) -> DataFrame:
    """Return each CDN's incidents, with counts of affected clients and edges."""
    return summarise(
        get_incident_requests(requests),
        _INCIDENT_KEYS,
        **_COUNT_AGGREGATES,
        clients=f"count(DISTINCT if({IS_SERVER_ERROR}, {CLIENT_IP}, NULL))",
        edges=f"count(DISTINCT if({IS_SERVER_ERROR}, {null_if_missing('edge_ip')}, NULL))",
    )


def find_incident_explanations(requests: DataFrame, max_groups: int = 10) -> DataFrame:
    """Find the edge, host, network and player combinations that best explain each incident.

    All 16 grouping sets of these attributes are evaluated, each with up to ``max_groups`` groups
    ranked by excess errors. Candidates are scored by their log-likelihood gain against the rest of
    the incident, minus a penalty per attribute value, and the best-scoring groups are returned.
    Errors are never attributed to a missing value. ``*`` is a wildcard, so a row of four wildcards,
    which scores zero, means that the errors are spread across the whole CDN.
    """
    attributes = {
        name: f"coalesce({null_if_missing(sql)}, '-')"
        for name, sql in _ATTRIBUTES.items()
    }
    group_keys = [*_INCIDENT_KEYS, *attributes]
    counts = summarise(
        extend(get_incident_requests(requests), **attributes),
        group_keys,
        **_COUNT_AGGREGATES,
    )
    counts = checkpointed(counts)
    totals = summarise(
        counts, _INCIDENT_KEYS, total="sum(requests)", all_errors="sum(server_errors)"
    )
    for name in attributes:
        cube_values = f"if({name} = '-', array(NULL), array({name}, NULL))"
        counts = counts.selectExpr(
            f"* EXCEPT ({name})", f"explode({cube_values}) AS {name}"
        )
    grouping_flags = [f"int({name} IS NOT NULL)" for name in attributes]
    groups = extend(
        summarise(counts, group_keys, **sum_aggregates(_COUNT_AGGREGATES)).join(
            broadcast_if_small(totals), _INCIDENT_KEYS
        ),
        excess="server_errors - requests * all_errors / total",
        named=" + ".join(grouping_flags),
        grouped_by=typed_array(grouping_flags, "int"),
    )
    window_keys = [*_INCIDENT_KEYS, "grouped_by"]
    order_by = f"excess DESC, {', '.join(attributes)}"
    top_groups = top_n_per_group(
        groups.filter("excess > 0 OR named = 0"), window_keys, order_by, max_groups
    )
    running_sums = {
        name: f"sum({name}) {over(window_keys, 'place')}" for name in _COUNT_AGGREGATES
    }
    candidates = extend(
        top_groups, errors=running_sums["server_errors"], size=running_sums["requests"]
    )
    remainder_loglik = _log_likelihood_expr("(all_errors - errors)", "(total - size)")
    baseline_loglik = _log_likelihood_expr("all_errors", "total")
    penalty = f"{PENALTY_PER_ATTRIBUTE} * named * place"
    gain = f"{_log_likelihood_expr('errors', 'size')} + {remainder_loglik} - {baseline_loglik} - {penalty}"
    sort_key = f"struct(round({gain}, 6), -named * place, grouped_by, place)"
    scored = extend(
        candidates,
        best=f"max({sort_key}) OVER (PARTITION BY {', '.join(_INCIDENT_KEYS)})",
    )
    return scored.filter(
        "grouped_by = best.grouped_by AND place <= best.place"
    ).selectExpr(
        *_INCIDENT_KEYS,
        "place",
        *(f"coalesce({name}, '*') AS {name}" for name in attributes),
        *_COUNT_AGGREGATES,
        "server_errors / requests AS error_rate",
        "server_errors / all_errors AS error_share",
    )


def _log_likelihood_expr(errors: str, requests: str) -> str:
    """Build SQL for the Bernoulli log-likelihood of these counts at their observed error rate."""
    counts = (errors, f"({requests} - {errors})")
    return (
        f"({' + '.join(f'if({n} > 0, {n} * ln({n} / {requests}), 0)' for n in counts)})"
    )
