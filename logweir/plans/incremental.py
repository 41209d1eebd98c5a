"""Incremental warehouse loads: new objects, redelivered objects and schema evolution."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.requests import BYTES_SUM
from logweir.functions.syntax import case_when, literal
from logweir.functions.text import is_present
from logweir.functions.urls import object_name
from logweir.operators.frames import create_literal_df, extend, join_summary, summarise
from logweir.operators.joins import broadcast_if_small, join_objects
from logweir.operators.route import Settings
from logweir.plans.ingest import Outputs, load_lines, staged_load
from logweir.schema import CANONICAL_COLUMNS
from logweir.session import checkpointed
from logweir.sinks.versioned import Folders, IdempotencyKey, VersionedTable


def processed_files_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of files that were processed incrementally but yielded no warehouse rows."""
    return VersionedTable(
        spark, path, {"file_name": "string", "load_date": "date"}, ["load_date"]
    )


def load_new_objects(
    lines: DataFrame,
    settings: Settings,
    outputs: Outputs,
    processed_files: VersionedTable,
    run_time: datetime,
    launch_id: str | None = None,
) -> DataFrame:
    """Load objects whose file names are not yet in the warehouse and report one row per object.

    ``action`` is already_loaded, same_name (a lower URI in the input has that name) or new. An
    object with no loadable lines produces no warehouse rows, so its name is recorded in
    ``processed_files``; otherwise every later run would export and quarantine its lines again.

    Retrying an interrupted run is idempotent with the same ``launch_id`` or, without one, with
    the same objects and an unchanged warehouse.
    """
    store = outputs.warehouse.store
    folders_before = store.folders()
    known_names = (
        store.read(folders_before)
        .select("file_name")
        .union(processed_files.read().select("file_name"))
    )
    action = case_when(
        [("is_known", "'already_loaded'"), ("uri = first_uri", "'new'")], "'same_name'"
    )
    uris = _get_distinct_objects(lines)
    objects = checkpointed(
        join_summary(
            uris, summarise(uris, ["file_name"], first_uri="min(uri)"), ["file_name"]
        )
        .join(extend(known_names.distinct(), is_known="true"), "file_name", "left")
        .selectExpr("uri", "file_name", f"{action} AS action")
    )
    new_uris = objects.filter("action = 'new'").select("uri")
    if new_uris.isEmpty():
        return extend(objects, appended_rows="0L")

    idempotency_key = (
        IdempotencyKey(launch_id)
        if launch_id
        else _build_idempotency_key(new_uris, folders_before)
    )
    load_lines(
        join_objects(lines, new_uris), settings, outputs, run_time, idempotency_key
    )
    appended_counts = (
        store.read(store.folders() - folders_before).groupBy("file_name").count()
    )
    appended_rows_expr = "if(action = 'new', coalesce(count, 0), 0) AS appended_rows"
    object_counts = objects.join(appended_counts, "file_name", "left")
    report = checkpointed(
        object_counts.selectExpr("uri", "file_name", "action", appended_rows_expr)
    )
    objects_without_rows = report.filter("action = 'new' AND appended_rows = 0")
    processed_files.append(
        extend(objects_without_rows, load_date=literal(run_time.date()))
    )
    return report


def reload_redelivered(
    lines: DataFrame, settings: Settings, outputs: Outputs, run_time: datetime
) -> DataFrame:
    """Replace the stored rows of every file name that reappears in ``lines``.

    If several objects share a name, the lowest URI is loaded. Only the affected date partitions
    are rewritten, in one atomic commit across all tables. Lines not routed to a table are exported
    or quarantined as in any load. Returns row and byte counts per table and file name, before and
    after the reload.
    """
    warehouse = outputs.warehouse
    store = outputs.warehouse.store
    folders_before = store.folders()
    stored_files = (
        store.read(folders_before).select("file_name", *store.partition_by).distinct()
    )
    delivered = summarise(_get_distinct_objects(lines), ["file_name"], uri="min(uri)")
    redelivered = checkpointed(delivered.join(stored_files, "file_name"))
    file_names = broadcast_if_small(redelivered.select("file_name").distinct())
    affected_folders = store.folders_of(redelivered, among=folders_before)

    retained_folders = store.stage(
        store.read(affected_folders).join(file_names, "file_name", "left_anti")
    )
    uris = redelivered.select("uri").distinct()
    new_lines = join_objects(lines, uris)
    idempotency_key = _build_idempotency_key(uris, affected_folders)
    with staged_load(new_lines, settings, outputs, run_time, idempotency_key) as (
        records_path,
        _,
    ):
        staged = retained_folders | store.stage_folder(records_path)
        store.commit(staged, affected_folders)

    group_keys = ["destination", "file_name"]
    old_stats = summarise(
        warehouse.read(affected_folders),
        group_keys,
        rows_before="count(*)",
        bytes_before=BYTES_SUM,
    )
    new_stats = summarise(
        warehouse.read(staged), group_keys, rows_after="count(*)", bytes_after=BYTES_SUM
    )
    report = (
        old_stats.join(new_stats, group_keys, "full")
        .join(file_names, "file_name")
        .fillna(0)
    )
    return report.select(
        *group_keys, "rows_before", "rows_after", "bytes_before", "bytes_after"
    )


def evolve_schema_and_load(
    lines: DataFrame, settings: Settings, outputs: Outputs, run_time: datetime
) -> DataFrame:
    """Add missing canonical columns to every table, load, and count the values in each new column."""
    warehouse = outputs.warehouse
    added_columns = [
        (destination, column)
        for destination, columns in warehouse.tables.items()
        for column in CANONICAL_COLUMNS
        if column not in columns
    ]
    warehouse.declare(
        {destination: list(CANONICAL_COLUMNS) for destination, _ in added_columns}
    )
    folders_before = warehouse.store.folders()
    load_lines(lines, settings, outputs, run_time)
    appended = warehouse.read(warehouse.store.folders() - folders_before)

    value_counts = {
        column: f"count_if({is_present(f'string({column})')})"
        for _, column in added_columns
    }
    old_stats = summarise(
        warehouse.read(folders_before), ["destination"], old_rows="count(*)"
    )
    new_stats = summarise(
        appended, ["destination"], new_rows="count(*)", **value_counts
    )
    schema_changes = create_literal_df(
        lines.sparkSession, added_columns, "destination string, column_name string"
    )
    report = (
        schema_changes.join(old_stats, "destination", "left")
        .join(new_stats, "destination", "left")
        .fillna(0)
    )
    value_count_expr = case_when(
        ((f"column_name = {literal(column)}", column) for column in value_counts), "0L"
    )
    return report.selectExpr(
        *schema_changes.columns,
        "old_rows",
        "new_rows",
        f"{value_count_expr} AS gained_values",
    )


def _build_idempotency_key(uris: DataFrame, folders: Folders) -> IdempotencyKey:
    """Build a deterministic key from the input URIs and the existing table folders."""
    fingerprint = uris.selectExpr("count(*)", "bit_xor(xxhash64(uri))").first()
    return IdempotencyKey.of(*fingerprint, *sorted(folders))


def _get_distinct_objects(lines: DataFrame) -> DataFrame:
    return extend(lines.select("uri").distinct(), file_name=object_name("uri"))
