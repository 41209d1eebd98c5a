"""Test report boundary conditions on small inputs against hand-computed results."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

import pytest

from logweir.queries.audits import delivery_gaps
from logweir.reports import deliveries, drift, lifetimes, traffic, viewers
from logweir.session import setting
from tests.samples import NOON, create_df, request, write_folder
from tests.support import rows

SECONDS_TO_MIDNIGHT = 12 * 3600


def timestamp_at(seconds):
    return NOON + timedelta(seconds=seconds)


@pytest.fixture
def stored(spark):
    return lambda *requests: create_df(spark, "loaded_requests", requests)


def test_session_continues_after_exact_thirty_minute_gap_across_midnight(stored):
    start = SECONDS_TO_MIDNIGHT - 900
    other_cdn_request = request(start + 1800, layout="raiway")
    requests_df = stored(request(start), other_cdn_request, request(start + 3600.001))
    actual = rows(
        viewers.sessionize_requests(requests_df),
        "session_start",
        "session_end",
        "requests",
        "cdns",
    )
    assert actual == [
        (timestamp_at(start), timestamp_at(start + 1800), 2, 2),
        (*[timestamp_at(start + 3600.001)] * 2, 1, 1),
    ]


def test_peak_concurrency_carries_sessions_past_midnight_with_exclusive_end(stored):
    starts = {
        "a": SECONDS_TO_MIDNIGHT - 90,
        "b": SECONDS_TO_MIDNIGHT - 30,
        "c": SECONDS_TO_MIDNIGHT + 29,
    }
    sessions_df = viewers.sessionize_requests(
        stored(*(request(start, client_ip=ip) for ip, start in starts.items()))
    )
    assert rows(viewers.compute_peak_concurrency(sessions_df).drop("table_name")) == [
        (date(2025, 3, 28), 2, 1, timestamp_at(starts["a"])),
        (date(2025, 3, 29), 2, 2, timestamp_at(starts["c"])),
    ]


def test_retry_window_is_zero_to_sixty_seconds_inclusive(stored):
    failures = (
        request(offset, http_status_code=503) for offset in (569.999, 570, 630, 630.001)
    )
    assert rows(
        viewers.compute_retry_outcomes(stored(*failures, request(630, layout="raiway")))
    ) == [("akamai", 503, 4, 2, 30_000.0)]


def test_cdn_switch_requires_gap_of_at_most_sixty_seconds(stored):
    requests_df = stored(
        request(570, http_status_code=500),
        request(630, layout="raiway"),
        request(690.001),
    )
    assert rows(viewers.count_cdn_switches(requests_df)) == [
        ("web_linear", "akamai", "raiway", 1, 1, 1, 1)
    ]


def test_burst_window_excludes_request_exactly_ten_seconds_earlier(stored):
    def make_client_requests(ip, first_offset):
        return [request(first_offset, client_ip=ip), *[request(605, client_ip=ip)] * 19]

    bursts_df = viewers.detect_bursts(
        stored(
            *make_client_requests("outside", 595),
            *make_client_requests("inside", 595.001),
        )
    )
    assert rows(bursts_df) == [("inside", 20, timestamp_at(605), 19, 20)]


def test_observed_asn_is_forward_filled_for_exactly_seventy_two_hours(stored):
    max_age_seconds = 72 * 3600
    requests_without_asn = map(
        request, (-0.001, 0, max_age_seconds, max_age_seconds + 0.001)
    )
    inferred_df = viewers.infer_asns(
        stored(request(asnum=9), request(asnum=7), *requests_without_asn)
    )
    assert [row[1] for row in rows(inferred_df, "request_time", "asnum")] == [
        None,
        7,
        7,
        None,
    ]


@pytest.mark.parametrize("busy_slots, p95_mbps", [(14, 0.0), (15, 1.0)])
def test_billing_percentile_includes_empty_slots(stored, busy_slots, p95_mbps):
    # The p95 is rank 274 of 288 daily slots (the 15th busiest); 37.5 MB per slot equals 1 Mbit/s.
    requests = [request(300 * slot, total_bytes=37.5e6) for slot in range(busy_slots)]
    billing_df = traffic.compute_billing_percentile(
        stored(*requests, request(599.999, total_bytes=37.5e6))
    )
    assert rows(billing_df, "slots", "p95_mbps", "peak_mbps", "peak_slot") == [
        (288, p95_mbps, 2.0, timestamp_at(300))
    ]


def test_cache_hits_do_not_extend_ttl_and_largest_tied_request_is_the_miss(stored):
    offsets_and_sizes = [
        (0, 1.0),
        (0, 5.0),
        (0, None),
        (9.999, 100.0),
        (10, -3.0),
        (19, 100.0),
        (20, 20.0),
    ]
    requests = [
        request(SECONDS_TO_MIDNIGHT - 5 + offset, total_bytes=size, edge_ip="a")
        for offset, size in offsets_and_sizes
    ]
    requests += [request(SECONDS_TO_MIDNIGHT, edge_ip="b"), request(edge_ip="-")]
    assert rows(
        lifetimes.simulate_origin_traffic(stored(*requests), [10]).drop(
            "layout", "lifetime_s"
        )
    ) == [
        ("edge", 8, 4, 0.5, 125.0),
        ("shared", 8, 3, 0.625, 25.0),
    ]


def test_cache_simulation_keeps_path_state_across_arrow_batches(spark, stored):
    offsets = sorted(Random(1).sample(range(20_000), 1500))
    miss_offsets = []
    for offset in offsets:
        if not miss_offsets or offset - miss_offsets[-1] >= 400:
            miss_offsets.append(offset)
    requests_df = stored(*(request(offset, edge_ip="a") for offset in offsets))
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 3):
        assert (
            rows(lifetimes.simulate_origin_traffic(requests_df, [400]), "misses")
            == [(len(miss_offsets),)] * 2
        )


def test_drift_reports_distribution_shift_and_new_values(stored):
    baseline_df = stored(*(request(edge_ip=edge) for edge in ("a", "a", "a", None)))
    current_df = stored(
        *(request(edge_ip=edge) for edge in ("a", "", "c", "b")),
        request(layout="raiway"),
    )
    assert rows(
        drift.compute_drift(current_df, baseline_df, ["edge_ip"]).drop("column_name")
    ) == [
        ("akamai", 4, 4, 0.5, 2, 2, "b"),
        ("raiway", 0, 1, None, 1, 1, "-"),
    ]


def test_delivery_gap_must_exceed_three_times_folder_median(spark):
    feeds = {
        "a/": (0, 10, 10.0004, 20, 30, 60, 90.001),
        "A/": (5, 900),
        "": (0, 1, 86_400),
    }
    objects = [
        (f"{feed}{offset}.gz", 1, timestamp_at(offset))
        for feed in feeds
        for offset in feeds[feed]
    ]
    assert rows(
        deliveries.find_delivery_gaps(create_df(spark, "log_objects", objects))
    ) == [
        ("", timestamp_at(1), timestamp_at(86_400), 86_399_000, 1000),
        ("a/", timestamp_at(60), timestamp_at(90.001), 30_001, 10_000),
    ]


def test_delivery_gaps_query_reads_object_listing_from_data_folder(spark, tmp_path):
    objects = [
        (f"feed/{offset}.gz", 0, timestamp_at(offset)) for offset in (0, 60, 120, 3600)
    ]
    gaps_df = delivery_gaps(spark, write_folder(tmp_path, log_objects=objects))
    assert gaps_df.columns == [
        "folder",
        "gap_start",
        "gap_end",
        "gap_ms",
        "usual_gap_ms",
    ]
    assert rows(gaps_df) == [
        ("feed/", timestamp_at(120), timestamp_at(3600), 3_480_000, 60_000)
    ]
