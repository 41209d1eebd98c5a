"""Test samples, sketches and reports that have no SQL equivalent against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from logweir.queries import analytics, audits, rulebook
from logweir.queries.statements import load_statements
from logweir.reports import estimates
from tests.samples import NOON, create_df, to_log_line_rows, request, write_folder
from tests.support import rows, run_sql


def test_rolling_audience_from_stored_daily_sketches(spark, tmp_path):
    clients_by_day = {
        0: range(9000),
        1: range(5000, 20_000),
        6: range(3),
        7: range(3),
        20: range(1),
    }
    table = estimates.audience_table(spark, str(tmp_path))
    for days in ([0, 1, 6], [6, 7, 20]):
        requests = [
            request(day * 86400, client_ip=client)
            for day in days
            for client in ["-", None, "0", *map(str, clients_by_day[day])]
        ]
        estimates.write_audience_sketches(
            create_df(spark, "loaded_requests", requests), table
        )
    result = {
        row.date_start: row
        for row in estimates.estimate_rolling_audience(table.read()).collect()
    }
    assert len(result) == len(clients_by_day)
    for day, clients in clients_by_day.items():
        row = result[NOON.date() + timedelta(days=day)]
        weekly_clients = set().union(
            *(clients_by_day.get(day - lag, ()) for lag in range(7))
        )
        assert row.requests == len(clients) + 1
        assert row.daily_clients == pytest.approx(len(clients), rel=0.03)
        assert row.weekly_clients == pytest.approx(len(weekly_clients), rel=0.03)


def test_latency_quantile_rank_error_is_within_half_a_percent(spark, larger_dir):
    groups = defaultdict(list)
    for row in pq.read_table(f"{larger_dir}/loaded_requests.parquet").to_pylist():
        if row["turnaround_time"] is not None and row["turnaround_time"] >= 0:
            millis_per_unit = 1 if row["layout"] in ("akamai", "housecdn") else 1000
            for table in (row["table_name"], None):
                groups[row["layout"], table].append(
                    row["turnaround_time"] * millis_per_unit
                )
    result = analytics.approx_latency_quantiles(spark, larger_dir).collect()
    assert {row[:2]: row.requests for row in result} == {
        k: len(v) for k, v in groups.items()
    }
    for row in result:
        latencies = sorted(groups[row[:2]])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = max(math.floor((quantile - 0.005) * len(latencies)), 1)
            max_rank = math.ceil((quantile + 0.005) * len(latencies))
            assert latencies[min_rank - 1] <= estimate <= latencies[max_rank - 1]


@pytest.mark.parametrize(
    "order", [sorted, reversed, lambda paths: Random(8).sample(paths, 50_000)]
)
def test_finds_frequent_paths_regardless_of_row_order(spark, order):
    paths = (
        ["/a"] * 100
        + ["/A"] * 99
        + ["/hot"] * 17_000
        + [f"/{i}" for i in range(32_801)]
    )
    requests = [{"request_path": path} for path in [*order(paths), "-", "", None]]
    frequent_paths_df = estimates.find_frequent_paths(
        create_df(spark, "loaded_requests", requests)
    )
    assert rows(frequent_paths_df) == [("/a", 100, 50_000), ("/hot", 17_000, 50_000)]


@pytest.mark.parametrize("folder", ["typical_dir", "awkward_dir"])
def test_player_versions(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for row in pq.read_table(f"{data_dir}/loaded_requests.parquet").to_pylist():
        if row["user_agent"] not in (None, "", "-"):
            user_agent = unquote(row["user_agent"]).strip("".join(map(chr, range(33))))
            product, _, version = user_agent.split(" ")[0].partition("/")
            groups[product.lower(), version].append(row)
    assert rows(analytics.player_versions(spark, data_dir)) == sorted(
        (
            *player,
            len(requests),
            len({row["client_ip"] for row in requests} - {None, "", "-"}),
            sum(400 <= (row["http_status_code"] or 0) < 600 for row in requests)
            / len(requests),
        )
        for player, requests in groups.items()
    )


def test_layout_audit_samples_lines_uniformly(spark, tmp_path):
    lines_by_uri = {f"{i}-MF.gz": ["a\tb  c", " ", "d"] for i in range(600)}
    object_rows = [
        (uri, 1, NOON) for uri in [*lines_by_uri, "empty-MF.gz", "other-mf.gz"]
    ]
    data_dir = write_folder(
        tmp_path, log_lines=to_log_line_rows(lines_by_uri), log_objects=object_rows
    )
    samples_by_uri = {
        row.uri: row for row in audits.audit_layout_sample(spark, data_dir).collect()
    }
    assert samples_by_uri.pop("empty-MF.gz")[1:] == (0, None, None, None)
    assert samples_by_uri.keys() == lines_by_uri.keys()
    sample_counts = Counter(row.line_no for row in samples_by_uri.values())
    assert all(160 < sample_counts[line_no] < 240 for line_no in (1, 2, 3))
    examples = {row.line_no: row for row in samples_by_uri.values()}
    assert examples[2][1:] == (3, 2, None, None)
    assert examples[1].tokens == ["a", "b", "c"] and len(examples[1].field_values) == 25
    assert examples[1].field_values[2:4] == [
        "request_id=c",
        "request_time=[OUT OF BOUNDS]",
    ]


def test_sample_covers_all_strata_and_depends_on_seed_not_row_order(
    spark, awkward_dir, tmp_path
):
    strata = defaultdict(set)
    for row in run_sql(load_statements()["classified_lines"], awkward_dir).to_pylist():
        if row["is_data"]:
            strata[row["layout"], row["service"]].add((row["uri"], row["line_no"]))
    lines = pq.read_table(f"{awkward_dir}/log_lines.parquet").to_pylist()
    lines_by_key = {(row["uri"], row["line_no"]): row["line"] for row in lines}

    sampled_rows = rows(rulebook.sample_lines_per_service(spark, awkward_dir))
    assert [row[:4] for row in sampled_rows] == sorted(
        (*stratum, rank, len(line_keys))
        for stratum, line_keys in strata.items()
        for rank in range(1, min(len(line_keys), 25) + 1)
    )
    assert len({row[4:6] for row in sampled_rows}) == len(sampled_rows)
    assert all(
        row[4:6] in strata[row[:2]] and lines_by_key[row[4:6]] == row[6]
        for row in sampled_rows
    )
    reordered_dir = write_folder(tmp_path, log_lines=lines[::-1])
    assert rows(rulebook.sample_lines_per_service(spark, reordered_dir)) == sampled_rows
    assert (
        rows(rulebook.sample_lines_per_service(spark, awkward_dir, seed=1))
        != sampled_rows
    )
