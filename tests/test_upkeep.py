"""Tests for jobs that rewrite stored requests, checking table contents after success or failure."""

from __future__ import annotations

import hmac
import runpy
import shutil

import pytest

from logweir.operators.frames import extend
from logweir.plans import incremental, masking, upkeep, upsert
from logweir.queries import loads
from logweir.sinks.warehouse import Warehouse
from tests.samples import (
    NOON,
    RUN_TIME,
    create_df,
    make_log_line,
    to_log_line_rows,
    request,
    uri,
    write_folder,
)
from tests.support import SimulatedJobFailure, physical_plan, rows, fail_on_nth_call

SECONDS_PER_DAY = 86400


def create_loaded_requests_df(spark, *requests):
    return create_df(spark, "loaded_requests", requests)


def test_deduplication_rewrites_only_partitions_with_duplicates(spark, outputs):
    store = outputs.warehouse.store
    duplicates = [request(date_insert=RUN_TIME), request(), request()]
    store.append(
        create_loaded_requests_df(
            spark, *duplicates, request(cookie=""), request(SECONDS_PER_DAY)
        )
    )
    duplicate_free_folders = store.folders_of(
        create_loaded_requests_df(spark, request(SECONDS_PER_DAY))
    )
    assert rows(upkeep.deduplicate_requests(store), "copies") == [(1,), (1,), (3,)]
    assert rows(store.read(), "date_insert") == [(NOON,)] * 3
    assert duplicate_free_folders < store.folders()
    folders_before = store.folders()
    upkeep.deduplicate_requests(store)
    assert store.folders() == folders_before


@pytest.fixture
def scattered(spark, outputs):
    for _ in range(3):
        outputs.warehouse.store.append(
            create_loaded_requests_df(
                spark, request(-SECONDS_PER_DAY), request(), request()
            )
        )
    return outputs.warehouse.store


def test_compaction_merges_retained_rows_into_one_file(scattered):
    retained_rows = rows(scattered.read().filter("date_start >= '2025-03-28'"))
    report_df = upkeep.compact_and_expire(scattered, NOON.date())
    columns = ("action", "rows_before", "rows_after", "bytes_after")
    assert rows(report_df, *columns) == [
        ("compacted", 6, 6, 600.0),
        ("expired", 3, 0, 0.0),
    ]
    assert rows(scattered.read()) == retained_rows
    assert len(scattered.read().inputFiles()) == 1
    folders_before = scattered.folders()
    upkeep.compact_and_expire(scattered, NOON.date())
    assert scattered.folders() == folders_before


def test_table_is_readable_without_unused_paths(spark, scattered, tmp_path):
    upkeep.compact_and_expire(scattered, NOON.date())
    unused_paths = {path.removeprefix("file:") for path in scattered.unused_paths()}
    assert sum("/data/" in path for path in unused_paths) == 6

    def ignore_unused(folder, names):
        return [name for name in names if f"{folder}/{name}" in unused_paths]

    shutil.copytree(scattered.path, tmp_path / "purged", ignore=ignore_unused)
    assert Warehouse(spark, f"{tmp_path}/purged").read().count() == 6


def test_failed_compaction_leaves_table_unchanged(scattered, monkeypatch):
    fail_on_nth_call(monkeypatch, scattered, "commit", 1)
    with pytest.raises(SimulatedJobFailure):
        upkeep.compact_and_expire(scattered, NOON.date())
    assert scattered.read().count() == 9


def test_rewrite_that_loses_rows_is_not_committed(scattered, monkeypatch):
    original_stage = scattered.stage
    monkeypatch.setattr(scattered, "stage", lambda df: original_stage(df.limit(1)))
    with pytest.raises(upkeep.RowCountMismatchError):
        upkeep.compact_and_expire(scattered, NOON.date())
    assert scattered.read().count() == 9


def test_reclassified_rows_move_and_conform_to_target_schema(spark, sample, outputs):
    warehouse = outputs.warehouse
    hosts = ["news.example", "shop.example", "web.example"]
    warehouse.store.append(
        create_loaded_requests_df(
            spark, *(request(request_host=h, user_agent="a") for h in hosts)
        )
    )
    upkeep.reclassify(warehouse, sample.rules("draft"), sample.routes)
    assert rows(
        warehouse.read(), "request_host", "table_name", "user_agent", "date_insert"
    ) == [
        ("news.example", "web_linear", "a", NOON),
        ("shop.example", "web_vod", None, NOON),
        ("web.example", "web_linear", "a", NOON),
    ]


def test_reload_idempotently_replaces_rows_of_redelivered_file(spark, sample, outputs):
    warehouse = outputs.warehouse
    file_name = "logs/akamai-1.gz"
    old_requests = [
        request(file_name=file_name),
        request(SECONDS_PER_DAY, file_name=file_name, table_name="web_vod"),
    ]
    warehouse.store.append(create_loaded_requests_df(spark, request(), *old_requests))
    lines_by_uri = {
        uri(): [make_log_line(size=7)] * 3,
        uri(name="new"): [make_log_line()],
    }
    for _ in range(2):
        lines_df = create_df(spark, "log_lines", to_log_line_rows(lines_by_uri))
        incremental.reload_redelivered(lines_df, sample.settings(), outputs, RUN_TIME)
        expected = [("logs/akamai-0.gz", 100.0), *[(file_name, 7.0)] * 3]
        assert rows(warehouse.read(), "file_name", "total_bytes") == expected


def test_reload_writes_quarantined_and_unclassified_lines(spark, sample, outputs):
    outputs.warehouse.store.append(
        create_loaded_requests_df(spark, request(file_name="logs/akamai-1.gz"))
    )
    lines = to_log_line_rows(
        {uri(): [make_log_line(host="news.example"), make_log_line(host="box.example")]}
    )
    lines = create_df(spark, "log_lines", lines)
    incremental.reload_redelivered(lines, sample.settings(), outputs, RUN_TIME)
    assert rows(outputs.contents(sample.formats), "sink") == [
        ("quarantine",),
        ("unclassified",),
    ]


def test_upsert_keeps_latest_version_and_is_idempotent(spark, tmp_path):
    def create_versions_df(*pairs):
        return create_loaded_requests_df(
            spark, *(request(request_id=key, total_bytes=size) for key, size in pairs)
        )

    table = upsert.latest_requests_table(spark, str(tmp_path))
    upsert.backfill_from_history(
        table, create_versions_df(("a", None), ("a", 1.0), ("b", 9.0), ("-", 1.0))
    )
    incoming_df = create_versions_df(("b", 2.0), ("b", 3.0), ("B", 4.0))
    incoming_df = extend(incoming_df, uri="'x'", line_no="bigint(total_bytes)")
    actions_df = upsert.upsert_requests(table, incoming_df)
    merged_df = table.read()
    upsert.upsert_requests(table, incoming_df)
    assert rows(actions_df, "request_id", "action") == [
        ("B", "inserted"),
        ("b", "updated"),
    ]
    assert rows(merged_df, "request_id", "total_bytes") == [
        ("B", 4.0),
        ("a", 1.0),
        ("b", 3.0),
    ]
    assert rows(table.read()) == rows(merged_df)


# The secrets, card and cookie below are synthetic test values.
@pytest.mark.parametrize("secret", ["open sesame", "very long " * 9])
def test_masked_table_contains_hmac_tokens_and_no_raw_pii(spark, tmp_path, secret):
    pii_fields = {"custom_field_unprocessed": "card-77", "cookie": "session=crumbs"}
    requests_df = create_loaded_requests_df(
        spark,
        request(layout="cloudfront_legacy", **pii_fields),
        request(client_ip="-", **pii_fields),
    )
    table = masking.masked_table(spark, str(tmp_path))
    masking.publish_masked(requests_df, secret, table)

    def compute_token(text):
        return hmac.digest(secret.encode(), text.encode(), "sha256").hex()

    assert rows(table.read(), "subnet", "client_token", "card_token") == [
        ("192.0.2.0/24", compute_token("192.0.2.1"), compute_token("card-77")),
        ("invalid", None, None),
    ]
    written_data = str(spark.read.parquet(f"{tmp_path}/data").collect())
    assert not any(
        text in written_data for text in (secret, "192.0.2.1", "card-77", "crumbs")
    )
    assert "0x" not in physical_plan(masking.mask_requests(requests_df, secret))


def test_default_masking_secret_is_random_per_module_load(spark, tmp_path):
    folder = write_folder(tmp_path, loaded_requests=[request()])
    tokens = [
        rows(loads.mask_client_data(spark, folder), "client_token") for _ in range(2)
    ]
    reloaded_df = runpy.run_path(loads.__file__)["mask_client_data"](spark, folder)
    assert tokens[0] == tokens[1] != rows(reloaded_df, "client_token")


def test_masking_rejects_empty_secret(spark):
    with pytest.raises(ValueError, match="secret"):
        masking.mask_requests(create_loaded_requests_df(spark), "")
