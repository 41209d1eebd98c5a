"""Distribution drift between a new load and the stored history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logweir.functions.syntax import literal
from logweir.functions.text import null_if_missing
from logweir.operators.frames import summarise
from logweir.operators.joins import broadcast_if_small
from logweir.session import checkpointed

MONITORED_COLUMNS = (
    "http_status_code",
    "request_host",
    "response_content_type",
    "user_agent",
    "error_code",
    "protocol_type",
    "request_method",
    "edge_ip",
)


def compute_drift(
    current: DataFrame, baseline: DataFrame, columns: Sequence[str] = MONITORED_COLUMNS
) -> DataFrame:
    """Compute drift and unseen-value counts per column for each CDN with rows in ``current``.

    ``distance`` is the total variation distance: the fraction of rows that must change for the
    distributions to match. It is near 1 for a scrambled column and null for a CDN with no baseline.
    """
    stack_args = (
        f"{literal(name)}, coalesce({null_if_missing(f'string({name})')}, '-')"
        for name in columns
    )
    unpivot_expr = (
        f"stack({len(columns)}, {', '.join(stack_args)}) AS (column_name, value)"
    )
    unpivoted = current.selectExpr("layout", "true AS is_new", unpivot_expr)
    unpivoted = unpivoted.union(baseline.selectExpr("layout", "false", unpivot_expr))
    group_keys = ["layout", "column_name"]
    count_aggs = {"new": "count_if(is_new)", "old": "count_if(NOT is_new)"}
    value_counts = checkpointed(
        summarise(unpivoted, [*group_keys, "value"], **count_aggs)
    )
    totals = summarise(
        value_counts, group_keys, old_rows="sum(old)", new_rows="sum(new)"
    )
    return summarise(
        value_counts.join(
            broadcast_if_small(totals.filter("new_rows > 0")), group_keys
        ),
        [*group_keys, "old_rows", "new_rows"],
        distance="sum(abs(try_divide(old, old_rows) - new / new_rows)) / 2",
        unseen_rows="sum(if(old = 0, new, 0))",
        unseen_values="count_if(old = 0)",
        top_unseen="(min((-new, value)) FILTER (WHERE old = 0)).value",
    )
