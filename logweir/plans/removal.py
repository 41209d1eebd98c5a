"""Delete warehouse rows to roll back a faulty release or erase subscriber data."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.requests import CLIENT_IP
from logweir.functions.syntax import literal, sum_aggregates
from logweir.functions.text import null_if_missing
from logweir.operators.frames import extend, summarise
from logweir.operators.joins import join_salted
from logweir.plans.upkeep import validate_and_commit
from logweir.session import checkpointed
from logweir.sinks.versioned import IdempotencyKey, VersionedTable, partition_of
from logweir.sinks.warehouse import DESTINATION_EXPR, PARTITION_COLUMNS

CARD_EXPR = f"if(layout = 'cloudfront_legacy', {null_if_missing('custom_field_unprocessed')}, NULL)"

_SALT = "xxhash64(request_time, request_path)"
_ERASURE_AGGREGATES = {
    "rows_before": "count(*)",
    "erased_by_card": "count_if(is_erased AND card IS NOT NULL)",
    "erased_by_address": "count_if(is_erased AND card IS NULL)",
}


class IncompleteErasureError(RuntimeError):
    """A card is still stored after its erasure, for example because of a concurrent load."""


class ErasureResult(NamedTuple):
    """Erased row counts per table, and the retired folders that may still contain those rows."""

    report: DataFrame
    paths_to_purge: list[str]


def files_to_reload_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of file names that had rows removed by a rollback."""
    return VersionedTable(spark, path, {"file_name": "string"}, [])


def roll_back(
    store: VersionedTable,
    backup: VersionedTable,
    files_to_reload: VersionedTable,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Move the rows loaded in the interval ``[start, end)`` to a backup table.

    Only the affected date partitions are rewritten, and only after the backup is committed. An
    interrupted rollback can be retried, and rerunning a completed one is a no-op. Returns removed
    and retained row counts per table and file, and whether the file is now absent from all tables.
    """
    in_range = f"(date_insert >= {literal(start)} AND date_insert < {literal(end)})"
    live_folders = store.folders()
    affected_folders = store.folders_of(
        store.read(live_folders).filter(in_range), among=live_folders
    )
    removed, retained = (
        store.read(affected_folders).filter(condition)
        for condition in (in_range, f"NOT {in_range}")
    )
    backup_folders = backup.stage(removed) if affected_folders else frozenset()
    if affected_folders:
        idempotency_key = IdempotencyKey.of(start, end, *sorted(affected_folders))
        backup.commit(backup_folders, step=idempotency_key)
        files_to_reload.append(
            backup.read(backup_folders).select("file_name").distinct(), idempotency_key
        )
        expected_count = (
            store.read(affected_folders).count() - backup.read(backup_folders).count()
        )
        validate_and_commit(
            store, store.stage(retained), affected_folders, expected_count
        )

    group_keys = ["destination", "file_name"]
    removed_stats = summarise(
        extend(backup.read(backup_folders), destination=DESTINATION_EXPR),
        group_keys,
        removed_rows="count(*)",
        first_day="min(date_start)",
        last_day="max(date_start)",
    )
    retained_stats = summarise(
        extend(store.read(), destination=DESTINATION_EXPR),
        group_keys,
        kept_rows="count(*)",
    )
    is_fully_removed = "count(kept_rows) OVER (PARTITION BY file_name) = 0"
    report = extend(
        removed_stats.join(retained_stats, group_keys, "full"),
        file_gone=is_fully_removed,
    )
    return report.filter("removed_rows > 0").fillna(0, ["kept_rows"])


def erase_subscribers(store: VersionedTable, cards: DataFrame) -> ErasureResult:
    """Delete the rows of each given ``card``, and of IP addresses on days when only it used them.

    Only the affected date partitions are rewritten, in one atomic commit across all tables. Old
    files remain until the returned paths are purged; these include earlier versions of those dates.
    """
    live_folders = store.folders()
    cards_to_erase = checkpointed(cards.select("card").distinct())
    requests = extend(store.read(live_folders), card=CARD_EXPR)
    identified_requests = requests.filter(
        f"card IS NOT NULL AND {CLIENT_IP} IS NOT NULL"
    )
    address_owners = summarise(
        identified_requests,
        ["client_ip", "date_start"],
        card="if(min(card) = max(card), min(card), NULL)",
    )
    # Any card seen at an exclusively used address is its owner, so one join key per row is enough.
    address_key = "concat('address ', date_start, ' ', client_ip)"
    erasure_keys = address_owners.join(cards_to_erase, "card", "left_semi").selectExpr(
        address_key
    )
    erasure_keys = erasure_keys.union(
        cards_to_erase.selectExpr("concat('card ', card)")
    ).toDF("subscriber")
    erasure_keys = checkpointed(extend(erasure_keys, listed="true"))

    def with_erasure_flag(df: DataFrame) -> DataFrame:
        subscriber_key = f"coalesce(concat('card ', card), {address_key})"
        keyed = extend(extend(df, card=CARD_EXPR), subscriber=subscriber_key)
        joined = join_salted(keyed, erasure_keys, "subscriber", _SALT, "left")
        return extend(joined, is_erased="listed IS NOT NULL")

    stats = checkpointed(
        summarise(
            with_erasure_flag(store.read(live_folders)),
            PARTITION_COLUMNS,
            **_ERASURE_AGGREGATES,
        )
    )
    affected_partitions = stats.filter("erased_by_card + erased_by_address > 0")
    affected_folders = store.folders_of(affected_partitions, among=live_folders)
    expected_count_row = affected_partitions.selectExpr(
        "sum(rows_before - erased_by_card - erased_by_address)"
    ).first()
    staged = store.stage(
        with_erasure_flag(store.read(affected_folders)).filter("NOT is_erased")
    )
    validate_and_commit(store, staged, affected_folders, expected_count_row[0] or 0)

    stats_after = summarise(
        extend(with_erasure_flag(store.read()), destination=DESTINATION_EXPR),
        ["destination"],
        rows_after="count(*)",
        still_listed=_ERASURE_AGGREGATES["erased_by_card"],
    )
    stats_after = checkpointed(stats_after)
    if not stats_after.filter("still_listed > 0").isEmpty():
        raise IncompleteErasureError(
            f"{store.path} still holds a listed card; run the erasure again"
        )
    stats_with_destination = extend(stats, destination=DESTINATION_EXPR)
    stats_before = summarise(
        stats_with_destination, ["destination"], **sum_aggregates(_ERASURE_AGGREGATES)
    )
    report = stats_before.join(
        stats_after.drop("still_listed"), "destination", "left"
    ).fillna(0)
    affected_dates = {partition_of(folder)[-1] for folder in affected_folders}
    superseded = (
        folder
        for folder in store.unused_folders()
        if partition_of(folder)[-1] in affected_dates
    )
    return ErasureResult(report, store.paths_of(frozenset(superseded)))
