"""Find edge servers that are slow for their CDN, controlling for response size and evening load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.functions.requests import IS_EVENING, IS_SUCCESS, LATENCY_MS
from logweir.functions.syntax import literal
from logweir.functions.text import is_present
from logweir.operators.frames import extend, summarise
from logweir.session import checkpointed

_CROSS_PRODUCTS = ("xx", "xe", "ee", "xy", "ey")


def estimate_edge_slowdown(requests: DataFrame, l2_penalty: float = 1.0) -> DataFrame:
    """Estimate each edge's ``slowdown``, the ratio of its typical latency to the predicted one.

    Fits ``y = a + b * x + c * e`` per CDN by ridge regression, where y is log latency, x is log
    size and e is an evening indicator. A single pass aggregates sufficient statistics per edge,
    from which both the coefficients and each edge's mean residual are derived.
    """
    valid_requests = requests.filter(
        f"{IS_SUCCESS} AND request_time IS NOT NULL AND turnaround_time >= 0"
        f" AND total_bytes >= 0 AND {is_present('edge_ip')}"
    )
    observations = extend(
        valid_requests,
        y=f"log1p({LATENCY_MS})",
        x="log1p(total_bytes)",
        e=f"double({IS_EVENING})",
    )
    sum_exprs = {
        name: f"sum({' * '.join(name)})" for name in (*"xey", *_CROSS_PRODUCTS)
    }
    edge_stats = checkpointed(
        summarise(observations, ["layout", "edge_ip"], n="count(*)", **sum_exprs)
    )

    moments = summarise(
        edge_stats,
        ["layout"],
        **{f"mean_{name}": f"sum({name}) / sum(n)" for name in "xey"},
        **{
            u + v: f"sum({u}{v}) - sum({u}) * sum({v}) / sum(n)"
            for u, v in _CROSS_PRODUCTS
        },
    )
    xx = f"(xx + {literal(l2_penalty)})"
    ee = f"(ee + {literal(l2_penalty)})"
    coefficients = extend(
        moments,
        b=f"(xy * {ee} - ey * xe) / ({xx} * {ee} - xe * xe)",
        c=f"(ey * {xx} - xy * xe) / ({xx} * {ee} - xe * xe)",
    )
    return edge_stats.join(coefficients.drop(*_CROSS_PRODUCTS), "layout").selectExpr(
        "layout",
        "edge_ip",
        "n AS requests",
        "exp((y / n - mean_y) - b * (x / n - mean_x) - c * (e / n - mean_e)) AS slowdown",
        "exp(b) AS size_factor",
        "exp(c) AS evening_factor",
    )
