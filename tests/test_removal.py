"""Rollbacks and erasures. The cards and addresses are made up for the tests."""

from __future__ import annotations

from datetime import timedelta

import pytest

from logweir.plans import removal, upkeep
from logweir.sinks.warehouse import request_store
from tests.samples import NOON, RUN_TIME, create_df, request
from tests.support import SimulatedJobFailure, rows, fail_on_nth_call

SECONDS_PER_DAY = 86400


def test_rollback_is_idempotent_when_retried_after_failure(spark, outputs, monkeypatch):
    store = outputs.warehouse.store
    end_time = RUN_TIME + timedelta(hours=1)
    rollback_rows = [
        request(date_insert=RUN_TIME, file_name=name) for name in ("a", "a", "b")
    ]
    retained_rows = [
        request(date_insert=end_time, file_name="b", table_name="web_vod"),
        request(SECONDS_PER_DAY),
        request(),
    ]
    store.append(
        original_df := create_df(
            spark, "loaded_requests", rollback_rows + retained_rows
        )
    )
    unaffected_folders = store.folders_of(
        create_df(spark, "loaded_requests", retained_rows[:2])
    )
    backup_store = request_store(spark, f"{outputs.folder}/held")
    reload_table = removal.files_to_reload_table(spark, f"{outputs.folder}/to_reload")
    rollback_args = (store, backup_store, reload_table, RUN_TIME, end_time)

    fail_on_nth_call(monkeypatch, store, "commit", 1)
    with pytest.raises(SimulatedJobFailure):
        removal.roll_back(*rollback_args)
    assert store.read().count() == 6
    assert rows(removal.roll_back(*rollback_args).drop("destination")) == [
        ("a", 2, NOON.date(), NOON.date(), 0, True),
        ("b", 1, NOON.date(), NOON.date(), 0, False),
    ]
    assert removal.roll_back(*rollback_args).isEmpty()
    assert rows(backup_store.read().union(store.read())) == rows(original_df)
    assert (
        rows(reload_table.read()) == [("a",), ("b",)]
        and unaffected_folders < store.folders()
    )


def test_erasure_cascades_only_to_ips_exclusive_to_card(spark, outputs):
    def make_card_request(card_id, ip):
        return request(
            layout="cloudfront_legacy", custom_field_unprocessed=card_id, client_ip=ip
        )

    erased_rows = [
        make_card_request("gone", "own"),
        make_card_request("gone", "shared"),
        make_card_request("gone", "-"),
    ]
    erased_rows += [request(client_ip="own")] * 2
    retained_rows = [
        make_card_request("stays", "shared"),
        request(client_ip="shared"),
        request(client_ip="-"),
    ]
    retained_rows += [
        request(custom_field_unprocessed="gone"),
        request(SECONDS_PER_DAY, client_ip="own"),
    ]
    store = outputs.warehouse.store
    for batch in (erased_rows, retained_rows):
        store.append(create_df(spark, "loaded_requests", batch))
    upkeep.compact(store)
    cards_df = spark.createDataFrame([("gone",), ("gone",), (None,)], "card string")

    report_df, paths = removal.erase_subscribers(store, cards_df)
    assert rows(report_df.drop("destination")) == [(4, 3, 0, 1), (6, 0, 2, 4)]
    assert rows(store.read()) == rows(
        create_df(spark, "loaded_requests", retained_rows)
    )
    assert paths == store.unused_paths() and len(paths) == 6
    folders_before_rerun = store.folders()
    removal.erase_subscribers(store, cards_df)
    assert store.folders() == folders_before_rerun
