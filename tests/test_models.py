"""Test the ML models using held-out accuracy, reference fits and injected root causes."""

from __future__ import annotations

import json
from datetime import date
from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pytest

from logweir.models import caching, clients, demand, paths, services, vendors
from logweir.queries import analytics, rulebook
from logweir.reports import incidents
from logweir.sources.data_folder import DataFolder
from tests.samples import NOON, create_df, to_log_line_rows, request
from tests.support import rows


def create_loaded_requests_df(spark, requests):
    return create_df(spark, "loaded_requests", requests)


def test_service_suggestions_match_rules_on_unseen_lines(spark, larger_dir):
    result = rulebook.learn_service_suggestions(spark, larger_dir).toPandas()
    tables = set(pd.read_parquet(f"{larger_dir}/loaded_requests.parquet").table_name)
    comparable = result[result.service.isin(tables)]
    assert (comparable.service == comparable.suggested_table).mean() > 0.95
    assert (
        set(result.suggested_table) <= tables and result.confidence.between(0, 1).all()
    )
    assert not result.duplicated(["host", "path"]).any()


def test_service_suggestions_handle_minimal_or_empty_history(spark):
    requests_df = spark.createDataFrame([("", "")], ["host", "path"])
    history_df = create_loaded_requests_df(
        spark, [request(request_host=None, request_path=None)]
    )
    assert rows(services.suggest_services(history_df, requests_df)) == [
        ("", "", "web_linear", 1.0)
    ]
    assert rows(
        services.suggest_services(create_loaded_requests_df(spark, []), requests_df)
    ) == [("", "", None, None)]


def test_forecast_outperforms_baseline_on_held_out_day(spark, larger_dir):
    hourly = analytics.forecast_hourly_requests(spark, larger_dir).toPandas()
    errors = hourly[["forecast_requests", "baseline_requests"]].sub(
        hourly.actual_requests, axis=0
    )
    assert len(hourly) == 5 * 24 and (hourly.forecast_requests >= 0).all()
    assert (errors.forecast_requests**2).sum() < (errors.baseline_requests**2).sum()


def test_forecast_trains_only_on_prior_days(spark):
    history = [request(-86400)] * 7 + [request(-8 * 86400, layout="raiway")]
    held_out = [
        request(),
        request(86400),
        request(layout="housecdn"),
        request(request_time=None),
    ]
    forecast_df = demand.forecast_day(
        create_loaded_requests_df(spark, history + held_out), NOON.date()
    )
    assert rows(forecast_df.groupBy("layout").count()) == [
        ("akamai", 24),
        ("raiway", 24),
    ]
    nonzero_df = forecast_df.where(
        "actual_requests + baseline_requests + forecast_requests > 0"
    )
    assert rows(nonzero_df) == [("akamai", NOON, 1, 1.0, 1.0)]


def test_forecast_preserves_stable_hourly_profile_per_cdn(spark):
    offsets = {"akamai": 0, "raiway": 8 * 3600}
    requests = [
        request(offset - days_ago * 86400, layout=cdn)
        for cdn, offset in offsets.items()
        for days_ago in range(8)
    ]
    forecast_df = demand.forecast_day(
        create_loaded_requests_df(spark, requests), NOON.date()
    )
    assert forecast_df.where("forecast_requests <> actual_requests").isEmpty()


def test_cache_miss_model_meets_auc_threshold_without_label_leakage(spark, larger_dir):
    predictions_df = analytics.predict_cache_misses(spark, larger_dir)
    counts_by_score = (
        predictions_df.toPandas()
        .groupby("miss_probability")[["requests", "misses"]]
        .sum()
    )
    hits = counts_by_score.requests - counts_by_score.misses
    u_statistic = (counts_by_score.misses * (hits.cumsum() - hits / 2)).sum()
    assert u_statistic / counts_by_score.misses.sum() / hits.sum() > 0.7

    flipped_labels_df = DataFolder(spark, larger_dir).requests.selectExpr(
        "* EXCEPT (cache_status)",
        "if(date_start < '2025-03-27', cache_status, 1 - cache_status) AS cache_status",
    )
    refit_predictions_df = caching.predict_miss_probabilities(
        flipped_labels_df, date(2025, 3, 27)
    )
    columns = ("table_name", "request_path", "round(miss_probability, 9)")
    assert rows(refit_predictions_df, *columns) == rows(predictions_df, *columns)


@pytest.mark.parametrize("folder", ["larger_dir", "awkward_dir"])
def test_slow_edges_match_closed_form_ridge_regression(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    requests_pdf = pd.read_parquet(f"{data_dir}/loaded_requests.parquet")
    requests_pdf = requests_pdf.dropna(subset=["request_time", "edge_ip"]).query(
        "200 <= http_status_code < 300 and turnaround_time >= 0 and total_bytes >= 0"
        " and edge_ip not in ('', '-')"
    )
    expected = {}
    for layout, cdn_pdf in requests_pdf.groupby("layout"):
        ms_per_unit = 1 if layout in ("akamai", "housecdn") else 1000
        y = np.log1p(cdn_pdf.turnaround_time.astype(float) * ms_per_unit)
        is_evening = cdn_pdf.request_time.dt.hour.between(18, 21)
        x = np.column_stack(
            [np.ones(len(cdn_pdf)), np.log1p(cdn_pdf.total_bytes), is_evening]
        )
        coefficients = np.linalg.solve(x.T @ x + np.diag([0, 1, 1]), x.T @ y)
        for edge, residuals in (y - x @ coefficients).groupby(cdn_pdf.edge_ip):
            metrics = (len(residuals), *np.exp([residuals.mean(), *coefficients[1:]]))
            expected[layout, edge] = pytest.approx(metrics, rel=1e-9)
    edges = rows(analytics.learn_slow_edges(spark, data_dir))
    assert {row[:2]: row[2:] for row in edges} == expected


def test_client_segments_meet_explained_variance_threshold(spark, larger_dir):
    result = (
        analytics.cluster_clients(spark, larger_dir).toPandas().set_index("client_ip")
    )
    features = result.drop(columns="segment").assign(requests=np.log(result.requests))
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(result.segment).transform("mean")
    assert set(result.segment) == set(range(5))
    assert (residuals**2).sum().sum() < 0.6 * (features**2).sum().sum()


def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark):
    similar_requests = [request(client_ip=client) for client in ("a", "b", "-")]
    outlier_requests = [
        request(6 * 3600, client_ip="c", table_name="web_vod", http_status_code=404)
    ]
    outlier_requests += [request(client_ip="c", http_status_code=None)]
    assert rows(
        clients.segment_clients(create_loaded_requests_df(spark, similar_requests)),
        "segment",
    ) == [(0,), (0,)]
    a, b, c = rows(
        clients.segment_clients(
            create_loaded_requests_df(spark, similar_requests + outlier_requests)
        )
    )
    assert a[1:] == b[1:] and a[-1] != c[-1] and c[:-1] == ("c", 2, 0.5, 0.5, 0.5)


def test_incident_explanations_identify_injected_root_causes(spark):
    rng = Random(9)

    def simulate_outage(layout, should_fail):
        return [
            request(
                layout=layout,
                edge_ip=edge,
                request_host=host,
                user_agent=f"{player}/1%20(x)",
                asnum=rng.choice([1, 2, None]),
                http_status_code=503 if should_fail(edge, host, player) else 200,
            )
            for edge, host, player, _ in product("abcde", "fgh", "pq", range(10))
        ]

    requests = simulate_outage("akamai", lambda edge, *_: edge in "ab")
    requests += simulate_outage(
        "housecdn", lambda _, host, player: host in "fg" and player == "p"
    )
    requests += simulate_outage("raiway", lambda *_: rng.random() < 0.5)
    explanations_df = incidents.find_incident_explanations(
        create_loaded_requests_df(spark, requests)
    )
    columns = ("layout", "place", "edge", "host", "network", "player", "error_share")
    assert rows(explanations_df, *columns) == [
        ("akamai", 1, "a", "*", "*", "*", 0.5),
        ("akamai", 2, "b", "*", "*", "*", 0.5),
        ("housecdn", 1, "*", "f", "*", "p/1", 0.5),
        ("housecdn", 2, "*", "g", "*", "p/1", 0.5),
        ("raiway", 1, "*", "*", "*", "*", 1.0),
    ]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_small_noisy_cdn_wide_outage_has_no_spurious_root_cause(spark, seed):
    rng = Random(seed)
    requests = [
        request(
            edge_ip=rng.choice([*"abcdefghijkl", "-"]),
            request_host=rng.choice("mnopq"),
            asnum=rng.randrange(6),
            http_status_code=rng.choice([200, 503]),
        )
        for _ in range(40)
    ]
    requests += [request(edge_ip="-", http_status_code=503)] * 3
    explanations_df = incidents.find_incident_explanations(
        create_loaded_requests_df(spark, requests)
    )
    assert rows(explanations_df, "edge", "host", "network", "player") == [
        ("*", "*", "*", "*")
    ]


def test_path_templates_replace_only_variable_parts(spark):
    titles = ["".join(letters) for letters in product("xyz", repeat=4)]
    requests = [("vod", f"https://vod/v1/{title}/manifest.mpd?t=1") for title in titles]
    requests += [("vod", f"/v1/{title}/seg-{i}.m4s") for i, title in enumerate(titles)]
    requests += [("live", f"/016a/ch{i}/0f3a9c{i:06d}d1.mp4") for i in range(9)]
    requests += [("junk", f"/{title}") for title in titles] + [("", "")]
    templates_df = paths.infer_path_templates(
        spark.createDataFrame(requests, ["host", "path"])
    )
    assert rows(templates_df, "host", "template", "line_count", "host_share") == [
        ("", "/", 1, 1.0),
        ("junk", "/{*}", 81, 1.0),
        ("live", "/016a/ch{n}/{id}.mp4", 9, 1.0),
        ("vod", "/v1/{*}/manifest.mpd", 81, 0.5),
        ("vod", "/v1/{*}/seg-{n}.m4s", 81, 0.5),
    ]


def test_infers_field_mappings_for_unknown_feeds(spark, larger_dir):
    data = DataFolder(spark, larger_dir)
    columns = [
        "request_path",
        "total_bytes",
        "client_ip",
        "request_host",
        "http_status_code",
    ]
    held_out_df = data.requests.where("date_start = '2025-03-19'").dropna(
        subset=columns
    )
    string_rows = [
        [str(value).removesuffix(".0") for value in row]
        for row in rows(held_out_df, *columns)
    ]
    objects = {
        "piped-1.gz": ["|".join(values) for values in string_rows],
        "nested-1.gz": [
            json.dumps({"a": values[2], "b": {"c": values[4]}})
            for values in string_rows
        ],
    }
    lines_df = data.lines.union(
        create_df(spark, "log_lines", to_log_line_rows(objects))
    )
    history_df = data.requests.where("date_start > '2025-03-19'")
    mappings_df = vendors.infer_layouts(lines_df, data.formats, history_df)
    actual = set(
        rows(mappings_df, "feed", "delimiter", "position", "field", "canonical_column")
    )
    assert actual >= {
        *(
            ("piped-#.gz", "pipe", i, f"field_{i}", name)
            for i, name in enumerate(columns)
        ),
        ("nested-#.gz", "json", 0, "a", "client_ip"),
        ("nested-#.gz", "json", 1, "b.c", "http_status_code"),
        ("newvendor-#.json.gz", "json", 0, "at", "request_time"),
        ("newvendor-#.json.gz", "json", 2, "url", "request_path"),
    }


def test_trial_feed_mappings_distinguish_durations_ips_and_ports(spark, larger_dir):
    data = DataFolder(spark, larger_dir)
    rng = Random(11)

    def make_trial_line():
        time_to_first_byte = rng.uniform(0.002, 0.05)
        ip = f"10.0.{rng.randrange(250)}.{rng.randrange(1, 20)}"
        return f"{time_to_first_byte:.3f};{ip};{rng.randrange(10_000, 65_536)};{2 * time_to_first_byte:.3f}"

    lines = [*(make_trial_line() for _ in range(300)), f"shifted;{make_trial_line()}"]
    trial_df = create_df(
        spark, "trial_lines", to_log_line_rows({"x": lines})
    ).selectExpr("uri AS feed", "line")
    mappings_df = vendors.infer_feed_mappings(
        trial_df, data.lines, data.formats, data.requests
    )
    first_byte_col, ip_col, port_col, total_time_col = dict(
        rows(mappings_df, "position", "canonical_column")
    ).values()
    assert (first_byte_col, ip_col, total_time_col) == (
        "transfer_time",
        "client_ip",
        "turnaround_time",
    )
    assert port_col != "asnum"
