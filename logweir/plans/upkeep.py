"""Maintenance jobs for stored requests. Each job validates its row count before committing."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from logweir.functions.requests import BYTES_SUM, HOST_AND_PATH
from logweir.functions.syntax import is_in, literal
from logweir.operators.classify import RuleSet, with_service
from logweir.operators.frames import extend, summarise
from logweir.operators.joins import broadcast_if_small
from logweir.operators.route import destination_expr
from logweir.session import checkpointed
from logweir.sinks.versioned import Folders, VersionedTable, partition_of
from logweir.sinks.warehouse import PARTITION_COLUMNS, Warehouse


class RowCountMismatchError(RuntimeError):
    """A rewrite produced an unexpected row count and was not committed."""


def deduplicate_requests(store: VersionedTable) -> DataFrame:
    """Deduplicate on all columns except ``date_insert``, keeping the earliest loaded row.

    Only partitions with duplicates are rewritten. Returns all remaining rows, with each row's
    original occurrence count in ``copies``.
    """
    active_folders = store.folders()
    dedup_columns = [column for column in store.columns if column != "date_insert"]

    def read_deduplicated(folders: Folders) -> DataFrame:
        aggs = {"date_insert": "min(date_insert)", "copies": "count(*)"}
        return summarise(store.read(folders), dedup_columns, **aggs).select(
            *store.columns, "copies"
        )

    # Shuffle one hash per row to prune duplicate-free partitions before comparing full rows.
    hashed = extend(
        store.read(active_folders), content=f"xxhash64({', '.join(dedup_columns)})"
    )
    duplicate_hashes = (
        hashed.groupBy(*PARTITION_COLUMNS, "content").count().filter("count > 1")
    )
    candidate_folders = store.folders_of(duplicate_hashes, among=active_folders)
    deduplicated = checkpointed(read_deduplicated(candidate_folders))
    affected_partitions = broadcast_if_small(
        deduplicated.filter("copies > 1").select(*PARTITION_COLUMNS).distinct()
    )
    replacement_rows = deduplicated.join(
        affected_partitions, list(PARTITION_COLUMNS), "left_semi"
    )
    affected_folders = store.folders_of(affected_partitions, among=candidate_folders)
    validate_and_commit(
        store, store.stage(replacement_rows), affected_folders, replacement_rows.count()
    )
    return deduplicated.union(
        extend(store.read(active_folders - candidate_folders), copies="1L")
    )


def compact(table: VersionedTable, expired: Folders = frozenset()) -> None:
    """Compact each partition of a table and remove the ``expired`` folders in the same commit.

    Partitions with a single write are already compact and are skipped.
    """
    retained = table.folders() - expired
    write_counts = Counter(map(partition_of, retained))
    fragmented = frozenset(
        folder for folder in retained if write_counts[partition_of(folder)] > 1
    )
    df = table.read(fragmented)
    validate_and_commit(table, table.stage(df), expired | fragmented, df.count())


def compact_and_expire(store: VersionedTable, retention_start: date) -> DataFrame:
    """Drop partitions dated before ``retention_start`` and compact the rest.

    Returns one row per table and day with its ``action`` and row counts before and after.
    """
    active_folders = store.folders()
    expired = frozenset(
        folder
        for folder in active_folders
        if partition_of(folder)[-1] < retention_start.isoformat()
    )
    compact(store, expired)

    before = summarise(
        store.read(active_folders), PARTITION_COLUMNS, rows_before="count(*)"
    )
    after = summarise(
        store.read(), PARTITION_COLUMNS, rows_after="count(*)", bytes_after=BYTES_SUM
    )
    return before.join(after, list(PARTITION_COLUMNS), "left").selectExpr(
        *PARTITION_COLUMNS,
        f"if(date_start < {literal(retention_start)}, 'expired', 'compacted') AS action",
        "rows_before",
        "coalesce(rows_after, 0) AS rows_after",
        "coalesce(bytes_after, 0) AS bytes_after",
    )


def reclassify(
    warehouse: Warehouse, rules: RuleSet, routes: Mapping[str, str]
) -> DataFrame:
    """Reclassify stored rows with updated rules and move them to their new destination tables.

    Rows that map to no existing table stay in place and are reported as unresolved. Only
    partitions that lose rows are rewritten. Returns row counts by old destination, new
    destination and outcome.
    """
    store = warehouse.store
    tables = sorted(warehouse.tables)

    def read_reclassified(folders: Folders) -> DataFrame:
        df = warehouse.read(folders).withColumnRenamed("destination", "old_destination")
        classified = with_service(extend(df, **HOST_AND_PATH), rules)
        routed = extend(classified, target=destination_expr(routes))
        target_exists = is_in("target", tables)
        outcome_expr = "if(target = old_destination, 'confirmed', 'moved')"
        return extend(
            routed,
            new_destination=f"if({target_exists}, target, old_destination)",
            outcome=f"if({target_exists}, {outcome_expr}, 'unresolved')",
        )

    active_folders = store.folders()
    move_columns = ["old_destination", "new_destination", "outcome"]
    move_counts = checkpointed(
        read_reclassified(active_folders)
        .groupBy(*PARTITION_COLUMNS, *move_columns)
        .count()
    )
    source_folders = store.folders_of(
        move_counts.filter("outcome = 'moved'"), among=active_folders
    )
    staged = warehouse.stage(
        read_reclassified(source_folders).withColumnRenamed(
            "new_destination", "destination"
        )
    )
    validate_and_commit(
        store, staged, source_folders, store.read(source_folders).count()
    )
    return summarise(move_counts, move_columns, row_count="sum(count)")


def validate_and_commit(
    store: VersionedTable, staged: Folders, to_remove: Folders, expected_rows: int
) -> None:
    """Commit a rewrite, or raise if the staged row count differs from ``expected_rows``."""
    actual_rows = store.read(staged).count()
    if actual_rows != expected_rows:
        raise RowCountMismatchError(
            f"{store.path}: wrote {actual_rows} rows instead of {expected_rows}"
        )
    if staged or to_remove:
        store.commit(staged, to_remove)
