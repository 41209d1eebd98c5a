"""Edge latency and cache efficiency reports."""

from __future__ import annotations

from operator import attrgetter

from pyspark.sql import DataFrame

from logweir.functions.requests import IS_SUCCESS, KNOWN_BYTES, LATENCY_MS
from logweir.functions.syntax import case_when, literal
from logweir.functions.text import (
    as_integer,
    is_present,
    trim_whitespace,
    decode_percent_escapes,
)
from logweir.operators.canonical import to_records
from logweir.operators.formats import FormatRegistry
from logweir.operators.frames import extend, summarise
from logweir.operators.parse import with_mapped_columns
from logweir.operators.quantiles import exact_percentiles


def compute_latency_percentiles(requests: DataFrame) -> DataFrame:
    """Compute exact daily latency percentiles (ms) of successful requests for each edge."""
    group_keys = ["layout", "edge_ip", "date_start"]
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}
    successful = requests.filter(
        f"{IS_SUCCESS} AND {is_present('edge_ip')} AND turnaround_time >= 0"
    )
    stats = exact_percentiles(
        extend(successful, value=LATENCY_MS), group_keys, percentiles, {"ms": "value"}
    )
    return stats.selectExpr(
        *group_keys, "row_count AS requests", *percentiles, "ms / row_count AS mean_ms"
    )


def compute_cache_efficiency(
    classified: DataFrame, formats: FormatRegistry
) -> DataFrame:
    """Compute hit rates per CDN and service from raw cache results (not in canonical records)."""
    records = to_records(classified, formats, ["total_bytes"])
    results = with_mapped_columns(
        records, formats, {"cache_result": attrgetter("cache_result")}
    )
    hit_cases = [
        ("word = '1' OR contains(word, 'HIT')", "true"),
        ("word = '0' OR contains(word, 'MISS')", "false"),
    ]
    hit_bytes = f"sum(if(is_hit, {KNOWN_BYTES}, 0D))"
    hit_or_miss_bytes = f"sum(if(is_hit IS NULL, 0D, {KNOWN_BYTES}))"
    return summarise(
        extend(
            extend(results, word=f"upper({trim_whitespace('cache_result')})"),
            is_hit=case_when(hit_cases),
        ),
        ["layout", "service"],
        hits="count_if(is_hit)",
        misses="count_if(NOT is_hit)",
        undecided="count_if(is_hit IS NULL)",
        hit_rate="try_divide(count_if(is_hit), count(is_hit))",
        byte_hit_rate=f"try_divide({hit_bytes}, {hit_or_miss_bytes})",
    )


def compute_hop_latency(requests: DataFrame) -> DataFrame:
    """Compute latency per cache hierarchy hop from breadcrumbs like ``[a=IP,c=g,l=19]``."""
    hop_pattern = literal(r"\[([^\[\]]*)\]")
    hops_expr = f"regexp_extract_all({decode_percent_escapes('breadcrumbs', '[]')}, {hop_pattern})"
    with_breadcrumbs = requests.filter("breadcrumbs IS NOT NULL")
    hop_fields = extend(
        with_breadcrumbs.selectExpr(
            "date_start", f"posexplode({hops_expr}) AS (position, hop)"
        ),
        **{
            key: f"regexp_extract(hop, '(?:^|,){key}=([^,]*)')"
            for key in ("a", "c", "l")
        },
    )
    hops = extend(
        hop_fields,
        hop_no="position + 1",
        component="if(c = '', 'unknown', c)",
        millis=as_integer("l"),
    )
    return summarise(
        hops,
        ["date_start", "hop_no", "component"],
        hops="count(*)",
        addresses="count(DISTINCT nullif(a, ''))",
        timed_hops="count_if(millis >= 0)",
        mean_ms="avg(if(millis >= 0, millis, NULL))",
        max_ms="max(if(millis >= 0, millis, NULL))",
    )
