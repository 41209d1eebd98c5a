"""Load and rewrite jobs, each run against an isolated copy of the warehouse."""

from __future__ import annotations

import logging
import secrets
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.requests import BYTES_SUM
from logweir.functions.syntax import is_in
from logweir.operators.canonical import with_load_time
from logweir.operators.classify import IS_NOMATCH, classify_lines
from logweir.operators.frames import summarise
from logweir.operators.parse import field_values
from logweir.operators.route import build_loadable_records
from logweir.plans import (
    incremental,
    ingest,
    masking,
    removal,
    replay,
    scheduled,
    upkeep,
    upsert,
)
from logweir.plans.archive import Archive
from logweir.queries.workspace import RUN_TIME, Workspace
from logweir.session import checkpointed
from logweir.sinks.quarantine import rejected_lines_table
from logweir.sinks.unclassified import UnclassifiedExport
from logweir.sinks.warehouse import request_store

log = logging.getLogger(__name__)

# Without a user-supplied secret, tokens are secure but only comparable within this process.
_FALLBACK_SECRET = secrets.token_hex(32)


def ingest_gzip_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw gzip objects from the landing zone and summarise loaded rows by table and file."""
    workspace = Workspace(spark, data_dir)
    outputs = workspace.new_outputs()
    ingest.load_objects(
        workspace.data.table("gzip_objects"),
        workspace.data.settings(),
        outputs,
        RUN_TIME,
    )
    return summarise(
        outputs.warehouse.read(),
        ["destination", "file_name"],
        stored_rows="count(*)",
        bytes=BYTES_SUM,
        first_request="min(request_time)",
        last_request="max(request_time)",
    )


def ingest_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute every scheduled run and report what it appended to each table."""
    workspace = Workspace(spark, data_dir)
    data = workspace.data
    warehouses = {
        name: workspace.new_warehouse(name)
        for name in scheduled.list_projects(data.runs)
    }
    return scheduled.run_launches(
        data.runs, data.objects, data.lines, data.settings(), warehouses
    )


def triage_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export unclassified lines and quarantine rejected lines for each scheduled run."""
    workspace = Workspace(spark, data_dir)
    data = workspace.data
    return scheduled.triage_launches(
        data.runs,
        data.objects,
        data.lines,
        data.settings(),
        data.target_tables,
        scheduled.launch_quarantine_table(spark, f"{workspace.root}/launch_quarantine"),
        workspace.export_prefix,
    )


def roll_back_loads(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 3, 24, 20),
    end: datetime = datetime(2025, 3, 25, 22),
) -> DataFrame:
    """Move rows loaded in the given time range to a backup table and list the files to reload."""
    workspace = Workspace(spark, data_dir)
    backup_table = request_store(spark, f"{workspace.root}/rolled_back")
    reload_table = removal.files_to_reload_table(
        spark, f"{workspace.root}/files_to_reload"
    )
    return removal.roll_back(
        workspace.new_warehouse(filled=True).store,
        backup_table,
        reload_table,
        start,
        end,
    )


def ingest_new_objects_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load new objects, then rerun the load to verify that it is idempotent."""
    workspace = Workspace(spark, data_dir)
    outputs = workspace.new_outputs(filled=True)
    processed_files = incremental.processed_files_table(
        spark, f"{workspace.root}/handled_names"
    )
    load_args = (
        workspace.data.lines,
        workspace.data.settings(),
        outputs,
        processed_files,
        RUN_TIME,
    )
    report = incremental.load_new_objects(*load_args)
    folders_after_first_run = outputs.warehouse.store.folders()
    incremental.load_new_objects(*load_args)
    if outputs.warehouse.store.folders() != folders_after_first_run:
        raise RuntimeError("a second run over the same objects has appended rows")
    return report


def reload_redelivered_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored rows of redelivered objects and return a before/after comparison."""
    workspace = Workspace(spark, data_dir)
    data = workspace.data
    outputs = workspace.new_outputs(filled=True)
    return incremental.reload_redelivered(
        data.lines, data.settings(), outputs, RUN_TIME
    )


def widen_target_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve older table schemas, run a load, and count the values in the added columns."""
    workspace = Workspace(spark, data_dir)
    outputs = workspace.new_outputs(filled=True)
    return incremental.evolve_schema_and_load(
        workspace.data.lines, workspace.data.settings(), outputs, RUN_TIME
    )


def upsert_requests_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming requests into the stored requests and return the latest version of each.

    The upsert runs twice before the table is read, to simulate a job retry.
    """
    workspace = Workspace(spark, data_dir)
    data = workspace.data
    merge_key = upsert.REQUEST_KEY
    table = upsert.latest_requests_table(spark, f"{workspace.root}/latest_requests")
    upsert.backfill_from_history(table, data.requests)
    routed = data.routed_lines().filter(is_in("layout", upsert.LAYOUTS_WITH_IDS))
    records = with_load_time(build_loadable_records(routed, data.formats), RUN_TIME)
    incoming = checkpointed(
        workspace.new_warehouse().conform(records, "uri", "line_no")
    )
    actions = upsert.upsert_requests(table, incoming)
    upsert.upsert_requests(table, incoming)
    merged = table.read().join(actions, merge_key, "left").fillna({"action": "kept"})
    return merged.selectExpr(
        *merge_key, "action", "total_bytes", "file_name", "date_insert"
    )


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that are neither loaded nor exported as unclassified, with the reason."""
    workspace = Workspace(spark, data_dir)
    table = rejected_lines_table(spark, f"{workspace.root}/rejected_lines")
    ingest.quarantine_lines(workspace.data.routed_lines(), table)
    return table.read()


def export_unclassified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that match no rule as gzipped text per layout, and read them back."""
    workspace = Workspace(spark, data_dir)
    formats = workspace.data.formats
    values_expr = f"{field_values(formats)} AS field_values"
    return (
        _write_unclassified_export(workspace)
        .read(formats)
        .selectExpr("layout", "folder", "file_name", values_expr)
    )


def replay_unclassified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the unclassified export with the draft rules and return the recovered rows."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.new_warehouse()
    unloaded_export = UnclassifiedExport(spark, f"{workspace.root}/still_unloaded")
    replay.replay_unclassified(
        _write_unclassified_export(workspace),
        workspace.data.settings("draft"),
        warehouse,
        unloaded_export,
        RUN_TIME,
    )
    return warehouse.read().selectExpr(
        "destination",
        "file_name",
        "request_time",
        "client_ip",
        "request_host",
        "request_path",
        "http_status_code",
        "total_bytes",
    )


def replay_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quarantined lines with the draft rules and count recovered rows by table and day."""
    workspace = Workspace(spark, data_dir)
    outputs = workspace.new_outputs()
    ingest.quarantine_lines(workspace.data.routed_lines(), outputs.rejected_lines)
    replay.replay_quarantined(workspace.data.settings("draft"), outputs, RUN_TIME)
    return summarise(
        outputs.warehouse.read(),
        ["destination", "date_start"],
        recovered_rows="count(*)",
        files="count(DISTINCT file_name)",
        bytes=BYTES_SUM,
    )


def reclassify_loaded_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the draft rules to the stored history, and count the rows that move between tables."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.new_warehouse(filled=True)
    return upkeep.reclassify(
        warehouse, workspace.data.rules("draft"), workspace.data.routes
    )


def dedupe_loaded_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored requests and return all remaining rows."""
    workspace = Workspace(spark, data_dir)
    store = request_store(spark, f"{workspace.root}/requests")
    store.append(workspace.data.requests)
    return upkeep.deduplicate_requests(store)


def mask_client_data(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Publish the stored requests with IP addresses and smart card IDs replaced by tokens."""
    secret = secret or spark.conf.get(masking.SECRET_CONFIG_KEY, None)
    if not secret:
        log.warning(
            "%s is not set; tokens will differ in the next session",
            masking.SECRET_CONFIG_KEY,
        )
    workspace = Workspace(spark, data_dir)
    table = masking.masked_table(spark, f"{workspace.root}/masked_requests")
    masking.publish_masked(workspace.data.requests, secret or _FALLBACK_SECRET, table)
    return table.read()


def archive_landed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw objects to a compressed archive and return its verified manifest."""
    workspace = Workspace(spark, data_dir)
    archive = Archive(spark, f"{workspace.root}/archive")
    archive.add(workspace.data.lines, workspace.data.objects, workspace.data.formats)
    return archive.manifest.read()


def _write_unclassified_export(workspace: Workspace) -> UnclassifiedExport:
    data = workspace.data
    export = UnclassifiedExport(workspace.spark, workspace.export_prefix)
    unclassified = classify_lines(data.lines, data.formats, data.rules()).filter(
        IS_NOMATCH
    )
    export.write(unclassified, data.formats, RUN_TIME)
    return export
