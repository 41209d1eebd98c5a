"""Traffic reports over stored requests: volume, bandwidth, content, networks and players."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.functions.addresses import normal_address, get_subnet
from logweir.functions.requests import (
    BYTES_SUM,
    CLIENT_IP,
    IS_CLIENT_ERROR,
    IS_ERROR,
    IS_SUCCESS,
    SERVER_ERROR_COUNT,
    VOLUME_AGGREGATES,
    extract_asset,
    extract_player,
)
from logweir.functions.syntax import sum_aggregates
from logweir.functions.text import is_present
from logweir.functions.times import time_bucket_index, time_bucket_start
from logweir.operators.frames import extend, aliased_columns, summarise
from logweir.operators.ordered import top_n_per_group, over

BILLING_BUCKET_SECONDS = 300


def rollup(requests: DataFrame) -> DataFrame:
    """Roll up traffic by day, CDN and service. ``depth`` is the number of grouping columns."""
    dimensions = ["date_start", "layout", "table_name"]
    error_aggs = {
        "client_errors": f"count_if({IS_CLIENT_ERROR})",
        "server_errors": SERVER_ERROR_COUNT,
    }
    # Pre-aggregate by client, because the rollup duplicates its input for each grouping set.
    client_stats = summarise(
        extend(requests, client=CLIENT_IP),
        [*dimensions, "client"],
        **VOLUME_AGGREGATES,
        **error_aggs,
    )
    total_aggs = {
        **sum_aggregates(VOLUME_AGGREGATES),
        "clients": "count(DISTINCT client)",
        **sum_aggregates(error_aggs),
    }
    summary = client_stats.rollup(*dimensions).agg(
        *aliased_columns(depth="3 - bit_count(grouping_id())", **total_aggs)
    )
    return summary.selectExpr("depth", *dimensions, *total_aggs)


def compute_billing_percentile(requests: DataFrame) -> DataFrame:
    """Compute each CDN's monthly p95 and peak Mbps over five-minute buckets of its active days."""
    month_keys = ["layout", "month_start"]
    timestamped = requests.filter("request_time IS NOT NULL")
    bucketed = extend(
        timestamped, slot=time_bucket_index("request_time", BILLING_BUCKET_SECONDS)
    )
    bucket_rates = extend(
        summarise(bucketed, ["layout", "slot"], bytes=BYTES_SUM),
        start=time_bucket_start("slot", BILLING_BUCKET_SECONDS),
        mbps=f"bytes * 8 / {BILLING_BUCKET_SECONDS * 10**6}",
    )
    active_day_count = (
        "bigint(size(collect_set(date(start)) OVER (PARTITION BY layout, month_start)))"
    )
    # Rank in descending order, because empty buckets have the lowest rate but no row.
    ranked = extend(
        extend(bucket_rates, month_start="trunc(date(start), 'month')"),
        slots=f"{active_day_count} * {24 * 3600 // BILLING_BUCKET_SECONDS}",
        above=f"row_number() {over(month_keys, 'mbps DESC, start')} - 1",
    )
    return summarise(
        ranked,
        [*month_keys, "slots"],
        p95_mbps="max(if(slots - above = (slots * 95 + 99) div 100, mbps, 0D))",
        peak_mbps="max(mbps)",
        peak_slot="min_by(if(mbps > 0, start, CAST(date(start) AS TIMESTAMP_NTZ)), above)",
        bytes="sum(bytes)",
    )


def compute_cdn_shares(requests: DataFrame) -> DataFrame:
    """Compute each CDN's share of a service's daily traffic, and its share on the previous day."""
    same_day_window = over(["table_name"], "date_start", "RANGE CURRENT ROW")
    prev_day_frame = "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    prev_cdn_requests = (
        f"sum(requests) {over(['table_name', 'layout'], 'date_start', prev_day_frame)}"
    )
    prev_total_requests = (
        f"sum(requests) {over(['table_name'], 'date_start', prev_day_frame)}"
    )
    return extend(
        summarise(
            requests, ["table_name", "date_start", "layout"], **VOLUME_AGGREGATES
        ),
        request_share=f"requests / sum(requests) {same_day_window}",
        byte_share=f"try_divide(bytes, sum(bytes) {same_day_window})",
        previous_share=f"coalesce({prev_cdn_requests}, 0) / {prev_total_requests}",
    ).drop("bytes")


def get_top_content(requests: DataFrame, count: int = 10) -> DataFrame:
    """Return each service's most watched channels and titles per day, across all CDNs."""
    day_keys = ["table_name", "date_start"]
    successful_requests = requests.filter(
        f"{IS_SUCCESS} AND {is_present('request_path')}"
    )
    asset_stats = summarise(
        extend(successful_requests, asset=extract_asset("request_path")),
        [*day_keys, "asset"],
        clients=f"count(DISTINCT {CLIENT_IP})",
        **VOLUME_AGGREGATES,
    )
    top_assets = top_n_per_group(
        asset_stats, day_keys, "clients DESC, requests DESC, asset", count
    )
    return top_assets.selectExpr(
        *day_keys, "place", "asset", "clients", *VOLUME_AGGREGATES
    )


def aggregate_subnet_traffic(requests: DataFrame) -> DataFrame:
    """Aggregate traffic, server errors and distinct IP addresses per /24 or /48 subnet."""
    aggregates = {**VOLUME_AGGREGATES, "server_errors": SERVER_ERROR_COUNT}
    raw_ip_stats = summarise(requests, ["client_ip"], **aggregates)
    normalized = extend(raw_ip_stats, address=normal_address("client_ip"))
    return summarise(
        extend(normalized, subnet=get_subnet("address")),
        ["subnet"],
        **sum_aggregates(aggregates),
        addresses="count(DISTINCT address)",
    )


def aggregate_player_versions(requests: DataFrame) -> DataFrame:
    """Aggregate requests, distinct clients and error rate per player product and version."""
    user_agent_stats = summarise(
        requests.filter(is_present("user_agent")),
        ["user_agent", "client_ip"],
        uses="count(*)",
        errors=f"count_if({IS_ERROR})",
    )
    versions = extend(
        extend(user_agent_stats, player=extract_player("user_agent")),
        product="lower(substring_index(player, '/', 1))",
        product_version="regexp_extract(player, '(?s)/(.*)')",
    )
    return summarise(
        versions,
        ["product", "product_version"],
        requests="sum(uses)",
        clients=f"count(DISTINCT {CLIENT_IP})",
        error_rate="sum(errors) / sum(uses)",
    )
