"""Reports and models for traffic, edges, viewers and incidents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logweir.models import caching, clients, demand, latency
from logweir.operators.classify import classify_lines
from logweir.queries.workspace import Workspace
from logweir.reports import (
    cards,
    edges,
    estimates,
    incidents,
    lifetimes,
    playback,
    traffic,
    viewers,
)
from logweir.sources.data_folder import DataFolder


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily traffic by CDN and service, with subtotals and a grand total."""
    return traffic.rollup(DataFolder(spark, data_dir).requests)


def bandwidth_billing_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each CDN's monthly 95th-percentile and peak bandwidth for invoice reconciliation."""
    return traffic.compute_billing_percentile(DataFolder(spark, data_dir).requests)


def cdn_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each CDN's share of daily traffic per service."""
    return traffic.compute_cdn_shares(DataFolder(spark, data_dir).requests)


def top_content_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each service's ten most watched channels and titles per day."""
    return traffic.get_top_content(DataFolder(spark, data_dir).requests)


def client_subnet_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and errors by client subnet, for IPv4 and IPv6 in any notation."""
    return traffic.aggregate_subnet_traffic(DataFolder(spark, data_dir).requests)


def player_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare audience size and error rates across player versions."""
    return traffic.aggregate_player_versions(DataFolder(spark, data_dir).requests)


def cache_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cache hit rates by CDN and service from raw log lines."""
    data = DataFolder(spark, data_dir)
    classified = classify_lines(data.lines, data.formats, data.rules())
    return edges.compute_cache_efficiency(classified, data.formats)


def simulate_cache_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the origin traffic saved by longer cache TTLs or a shared cache."""
    return lifetimes.simulate_origin_traffic(DataFolder(spark, data_dir).requests)


def cache_hop_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down latency by hop in the cache hierarchy."""
    return edges.compute_hop_latency(DataFolder(spark, data_dir).requests)


def edge_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily latency percentiles per edge, with units normalised across CDNs."""
    return edges.compute_latency_percentiles(DataFolder(spark, data_dir).requests)


def viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group segment requests into viewing sessions, across CDNs and log files."""
    return viewers.sessionize_requests(DataFolder(spark, data_dir).requests)


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily peak concurrent sessions per service for capacity planning."""
    return viewers.compute_peak_concurrency(viewing_sessions(spark, data_dir))


def cdn_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count CDN switches during playback, and how many follow a server error."""
    return viewers.count_cdn_switches(DataFolder(spark, data_dir).requests)


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish failures that recovered on retry from persistent failures."""
    return viewers.compute_retry_outcomes(DataFolder(spark, data_dir).requests)


def request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect client IPs with request rates far above those of a normal player."""
    return viewers.detect_bursts(DataFolder(spark, data_dir).requests)


def backfill_network_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the ASN, which only one CDN logs, from the last known value for each client IP."""
    return viewers.infer_asns(DataFolder(spark, data_dir).requests)


def playback_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stalls, bitrate and quality drops per playback."""
    return playback.compute_playback_quality(DataFolder(spark, data_dir).requests)


def card_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of smart cards connected by shared IP addresses."""
    return cards.find_sharing_groups(DataFolder(spark, data_dir).requests)


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group periods of elevated server errors into incidents, with their duration and impact."""
    return incidents.detect_incidents(DataFolder(spark, data_dir).requests)


def explain_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the combinations of edge, host, network and player that best explain each incident."""
    return incidents.find_incident_explanations(DataFolder(spark, data_dir).requests)


def approx_rolling_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audience sketch per service and day, and estimate rolling weekly audiences."""
    workspace = Workspace(spark, data_dir)
    table = estimates.audience_table(spark, f"{workspace.root}/audiences")
    estimates.write_audience_sketches(workspace.data.requests, table)
    return estimates.estimate_rolling_audience(table.read())


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency quantiles per CDN and service over the full history."""
    return estimates.estimate_latency_quantiles(DataFolder(spark, data_dir).requests)


def approx_heavy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: paths that account for a large share of all requests."""
    return estimates.find_frequent_paths(DataFolder(spark, data_dir).requests)


def forecast_hourly_requests(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 28)
) -> DataFrame:
    """Forecast hourly requests per CDN for ``day`` from the preceding days."""
    return demand.forecast_day(DataFolder(spark, data_dir).requests, day)


def predict_cache_misses(
    spark: SparkSession, data_dir: str, test_start: date = date(2025, 3, 27)
) -> DataFrame:
    """Predict cache miss probabilities for paths from ``test_start`` on, training on prior days."""
    return caching.predict_miss_probabilities(
        DataFolder(spark, data_dir).requests, test_start
    )


def learn_slow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edges with latency above their CDN's baseline."""
    return latency.estimate_edge_slowdown(DataFolder(spark, data_dir).requests)


def cluster_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into five segments by viewing behaviour and errors encountered."""
    return clients.segment_clients(DataFolder(spark, data_dir).requests)
