"""Run many scheduled launches at once, for example to backfill after a scheduler outage."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.syntax import any_of, case_when, is_in, literal
from logweir.functions.text import trim_whitespace
from logweir.functions.urls import object_name
from logweir.operators.canonical import with_canonical_columns
from logweir.operators.frames import collect_at_most, extend, pin, summarise
from logweir.operators.joins import join_objects
from logweir.operators.route import (
    IS_LOADED,
    IS_UNCLASSIFIED,
    RECORD_INPUT_COLUMNS,
    Settings,
    route_lines,
)
from logweir.schema import CANONICAL_COLUMNS
from logweir.session import checkpointed, get_shared_folder
from logweir.sinks.gzip_text import write_gzip_text
from logweir.sinks.quarantine import REJECTED_LINE_COLUMNS
from logweir.sinks.unclassified import record_text_expr
from logweir.sinks.versioned import IdempotencyKey, VersionedTable, write_partitioned
from logweir.sinks.warehouse import (
    DESTINATION_EXPR,
    PARTITION_COLUMNS,
    Warehouse,
    conform_to_table_schemas,
)
from logweir.sources.input_lists import find_failed_runs, get_object_reads
from logweir.sources.log_files import own_uri, read_log_files
from logweir.storage import Storage, bulk_listing, escape_glob

log = logging.getLogger(__name__)

MAX_PROJECTS = 1_000


def list_projects(runs: DataFrame) -> list[str]:
    """Return the distinct target projects of the launches, sorted by name."""
    projects = collect_at_most(
        runs.select("project").distinct(), MAX_PROJECTS, "projects"
    )
    return sorted(row.project for row in projects)


def run_launches(
    runs: DataFrame,
    objects: DataFrame,
    lines: DataFrame,
    settings: Settings,
    warehouses: Mapping[str, Warehouse],
) -> DataFrame:
    """Append each launch's objects to its project and report row counts per launch and table.

    A launch that references a missing path loads nothing; the others are unaffected. An object is
    loaded once for each time it is listed, but parsed only once. A single job writes all projects,
    so their warehouses must share a file system. Rerunning the same launches is idempotent.
    ``triage_launches`` handles the lines that are not loaded.
    """
    if unknown_projects := sorted(set(list_projects(runs)) - warehouses.keys()):
        raise LookupError(
            f"no warehouse was given for the projects {', '.join(unknown_projects)}"
        )
    tables = {project: warehouse.tables for project, warehouse in warehouses.items()}
    reads = _get_launch_reads(runs, objects, "project", "started_at AS date_insert")
    routed = _route_launch_lines(lines, reads, settings, set().union(*tables.values()))
    launch_lines = join_objects(
        routed.filter(IS_LOADED).select("uri", "line_no", *RECORD_INPUT_COLUMNS), reads
    )
    records = _conform_to_project_schemas(
        with_canonical_columns(launch_lines, settings.formats), tables
    )

    spark = runs.sparkSession
    partition_columns = ("project_no", *PARTITION_COLUMNS)
    staging_root = next(
        (warehouse.store.path for warehouse in warehouses.values()),
        get_shared_folder(spark),
    )
    with Storage(spark, staging_root).staging_folder(staging_root) as staging:
        write_partitioned(
            records.hint("rebalance", *partition_columns), partition_columns, staging
        )
        with bulk_listing(spark, sum(map(len, tables.values()))):
            staged_records = spark.read.schema(records.schema).parquet(
                escape_glob(staging)
            )
        appended_stats = summarise(
            extend(
                staged_records, table_spec=f"concat(project, ':', {DESTINATION_EXPR})"
            ),
            ["run_id", "table_spec", "date_insert"],
            appended_rows="count(*)",
            objects="count(DISTINCT uri)",
            first_request="min(request_time)",
            last_request="max(request_time)",
        )
        report = checkpointed(appended_stats)
        idempotency_key = _build_idempotency_key(runs)
        for project_no, warehouse in enumerate(warehouses.values()):
            warehouse.append_folder(
                f"{staging}/project_no={project_no}", idempotency_key
            )
    return report


def launch_quarantine_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of lines that launches could neither load nor export, partitioned by reason."""
    return VersionedTable(
        spark, path, {"run_id": "bigint", **REJECTED_LINE_COLUMNS}, ["reason"]
    )


def triage_launches(
    runs: DataFrame,
    objects: DataFrame,
    lines: DataFrame,
    settings: Settings,
    tables: Collection[str],
    quarantine: VersionedTable,
    export_root: str | None = None,
) -> DataFrame:
    """Export or quarantine each launch's unloaded lines, using a constant number of Spark jobs.

    Unclassified lines go to one file per launch and layout under ``PREFIX/LAYOUT/STAMP``, built
    from the launch's prefix and start time; the file name and records include its id. With
    ``export_root``, prefixes are resolved under that folder and cannot escape it. All other unloaded
    lines are quarantined, as are the unclassified lines of a launch without a prefix.

    Returns record and source file counts per launch, sink and target, read back from the output.
    Rerunning the same launches is idempotent.
    """
    prefix_expr = (
        f"if({trim_whitespace('txt_output_prefix')} <> '', txt_output_prefix, NULL)"
    )
    timestamp_expr = "translate(left(string(started_at), 19), ' -:', '-')"
    reads = _get_launch_reads(
        runs, objects, f"{prefix_expr} AS prefix", f"{timestamp_expr} AS stamp"
    )
    unloaded = _route_launch_lines(lines, reads, settings, tables).filter(
        f"NOT {IS_LOADED}"
    )
    text_expr = record_text_expr(settings.formats, _run_id="string(run_id)")
    launch_lines = extend(
        join_objects(unloaded, reads),
        reason="disposition",
        text=f"if({IS_UNCLASSIFIED} AND prefix IS NOT NULL, {text_expr}, NULL)",
        target="concat(prefix, if(endswith(prefix, '/'), '', '/'), layout, '/', stamp)",
        name="concat(layout, '_nomatch_', stamp, '_', run_id, '-0000-of-0001.txt.gz')",
    )
    triaged = checkpointed(
        launch_lines.select(*quarantine.columns, "text", "target", "name")
    )

    folder_expr = (
        _target_path_expr(runs.sparkSession, export_root) if export_root else "target"
    )
    records = extend(
        triaged.filter("text IS NOT NULL"), path=f"concat({folder_expr}, '/', name)"
    )
    files = write_gzip_text(records)
    staged = quarantine.stage(triaged.filter("text IS NULL"))
    quarantine.commit(staged, step=_build_idempotency_key(runs))

    targets = records.selectExpr(f"{own_uri('path')} AS uri", "target").distinct()
    record_expr = "from_json(line, '_run_id string, _file_name string')"
    exported = pin(
        join_objects(read_log_files(files), targets), record=record_expr
    ).selectExpr(
        "bigint(record._run_id)", "'unclassified'", "target", "record._file_name"
    )
    rejected = quarantine.read(staged)
    quarantined = rejected.selectExpr(
        "run_id", "'quarantine'", "reason", object_name("uri")
    )
    combined = exported.union(quarantined).toDF("run_id", "sink", "target", "file_name")
    count_exprs = {"row_count": "count(*)", "files": "count(DISTINCT file_name)"}
    return summarise(combined, ["run_id", "sink", "target"], **count_exprs)


def _build_idempotency_key(runs: DataFrame) -> IdempotencyKey:
    return IdempotencyKey.of(
        *runs.selectExpr("count(*)", "bit_xor(xxhash64(run_id))").first()
    )


def _get_launch_reads(
    runs: DataFrame, objects: DataFrame, *launch_exprs: str
) -> DataFrame:
    if failed_count := find_failed_runs(runs, objects).count():
        log.warning(
            "%d launches name a path that does not exist and read nothing", failed_count
        )
    launches = runs.selectExpr("run_id", *launch_exprs)
    return checkpointed(get_object_reads(runs, objects).join(launches, "run_id"))


def _route_launch_lines(
    lines: DataFrame, reads: DataFrame, settings: Settings, tables: Collection[str]
) -> DataFrame:
    return route_lines(
        join_objects(lines, reads.select("uri").distinct()), settings, tables
    )


def _conform_to_project_schemas(
    records: DataFrame, tables: Mapping[str, Mapping[str, Collection[str]]]
) -> DataFrame:
    """Keep records whose table exists in their project, and null the columns that the table lacks."""

    def table_has_column(column: str) -> str:
        return any_of(
            f"project = {literal(project)} AND "
            + is_in(
                "destination",
                (name for name, columns in schemas.items() if column in columns),
            )
            for project, schemas in tables.items()
        )

    table_exists = table_has_column("file_name")
    optional_columns = [
        column
        for column in CANONICAL_COLUMNS
        if table_has_column(column) != table_exists
    ]
    project_no_expr = case_when(
        (f"project = {literal(name)}", str(index)) for index, name in enumerate(tables)
    )
    loadable = records.filter(table_exists).selectExpr(
        *(column for column in records.columns if column not in optional_columns),
        *(
            f"if({table_has_column(column)}, {column}, NULL) AS {column}"
            for column in optional_columns
        ),
        f"int({project_no_expr}) AS project_no",
    )
    return conform_to_table_schemas(
        loadable, {}, "project", "project_no", "run_id", "uri"
    )


def _target_path_expr(spark: SparkSession, root: str) -> str:
    """Return SQL for the ``target`` path under ``root``, sanitized to avoid dot or overlong segments."""
    sanitized = "regexp_replace(regexp_replace(target, '[^A-Za-z0-9/=-]', '_'), '[^/]{200}', '$0/')"
    segments = f"array_remove(split({sanitized}, '/'), '')"
    return (
        f"concat_ws('/', {literal(Storage(spark, root).qualified(root))}, {segments})"
    )
