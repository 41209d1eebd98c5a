"""Low-cost approximate aggregates over the full history, using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.requests import LATENCY_MS
from logweir.functions.text import is_present
from logweir.operators.frames import extend, aliased_columns, summarise
from logweir.sinks.versioned import VersionedTable, partition_of

# 2^15 HyperLogLog registers: at most 32 KB per sketch, with a standard error of 0.6%.
HLL_LG_CONFIG_K = 15
# A KLL sketch of this size retains about 12,000 values, with a rank error within 0.1%.
KLL_SKETCH_SIZE = 4_000
# Sketches are merged in two stages: per group of this many scan partitions, then across groups.
PARTITIONS_PER_MERGE = 512

_MERGE_GROUP_EXPR = f"spark_partition_id() DIV {PARTITIONS_PER_MERGE}"
_QUANTILES = {
    f"p{p}_ms": f"kll_sketch_get_quantile_double(summary, 0.{p}D)" for p in (50, 90, 99)
}

AUDIENCE_COLUMNS = {
    "table_name": "string",
    "date_start": "date",
    "requests": "bigint",
    "clients": "binary",
}


def audience_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table that stores one HyperLogLog sketch of clients per service and day."""
    return VersionedTable(spark, path, AUDIENCE_COLUMNS, ["date_start"])


def write_audience_sketches(requests: DataFrame, table: VersionedTable) -> None:
    """Write sketches for complete days of requests, overwriting only those date partitions."""
    sketches = summarise(
        requests.filter(is_present("client_ip")),
        ["table_name", "date_start"],
        requests="count(*)",
        clients=f"hll_sketch_agg(client_ip, {HLL_LG_CONFIG_K})",
    )
    staged = table.stage(sketches)
    staged_partitions = set(map(partition_of, staged))
    table.commit(
        staged, table.folders(lambda partition: partition in staged_partitions)
    )


def estimate_rolling_audience(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling seven-day distinct clients per service from sketches alone."""
    windowed = extend(sketches, estimate="hll_sketch_estimate(clients)").selectExpr(
        "* EXCEPT (date_start)",
        "posexplode(sequence(date_start, date_add(date_start, 6))) AS (age, date_start)",
    )
    return summarise(
        windowed,
        ["table_name", "date_start"],
        requests="max(requests) FILTER (WHERE age = 0)",
        daily_clients="max(estimate) FILTER (WHERE age = 0)",
        weekly_clients="hll_sketch_estimate(hll_union_agg(clients))",
    ).filter("requests IS NOT NULL")


def estimate_latency_quantiles(requests: DataFrame) -> DataFrame:
    """Estimate latency quantiles per CDN and service, with CDN rollups (null ``table_name``)."""
    latencies = extend(
        requests.filter("turnaround_time >= 0"),
        latency=LATENCY_MS,
        merge=_MERGE_GROUP_EXPR,
    )
    sketches = summarise(
        latencies,
        ["layout", "table_name", "merge"],
        requests="count(*)",
        summary=f"kll_sketch_agg_double(latency, {KLL_SKETCH_SIZE})",
    )
    merge_expr = f"kll_merge_agg_double(summary, {KLL_SKETCH_SIZE})"
    groups = sketches.groupingSets(
        [["layout", "table_name"], ["layout"]], "layout", "table_name"
    )
    totals = groups.agg(*aliased_columns(requests="sum(requests)", summary=merge_expr))
    return extend(totals, **_QUANTILES).drop("summary")


def find_frequent_paths(requests: DataFrame, one_in_n: int = 500) -> DataFrame:
    """Find paths with at least ``1 / one_in_n`` of all requests, without shuffling other paths.

    Frequent-item sketches of the path hashes yield at most ``2 * one_in_n`` candidates and are
    sized so that no heavy hitter is missed. A second pass then counts only the candidate paths.
    """
    paths = requests.filter(is_present("request_path")).select("request_path")
    paths = extend(paths, hashed="xxhash64(request_path)")
    max_tracked = 8 * one_in_n
    sketch_expr = f"approx_top_k_accumulate(hashed, {max_tracked})"
    sketches = summarise(
        extend(paths, merge=_MERGE_GROUP_EXPR), ["merge"], summary=sketch_expr
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(summary, {max_tracked}), {2 * one_in_n})"
    top_k = summarise(extend(sketches, whole="0"), ["whole"], items=top_k_expr)
    candidates = F.broadcast(
        top_k.selectExpr("explode(items.item) AS hashed", "true AS is_common")
    )
    flagged = paths.join(candidates, "hashed", "left")
    counts = (
        flagged.selectExpr("if(is_common, request_path, NULL) AS path")
        .groupBy("path")
        .count()
    )
    return (
        summarise(
            counts,
            [],
            total_requests="sum(count)",
            counts="collect_list((path, count))",
        )
        .selectExpr(
            "inline(counts) AS (request_path, estimated_requests)", "total_requests"
        )
        .filter(
            f"request_path IS NOT NULL AND estimated_requests * {one_in_n} >= total_requests"
        )
    )
