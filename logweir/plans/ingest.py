"""Ingest logs, routing each line to a warehouse table, the unclassified export or quarantine."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession

from logweir.functions.requests import KNOWN_BYTES
from logweir.functions.syntax import case_when, is_in, literal
from logweir.functions.urls import object_name
from logweir.operators.canonical import with_load_time, with_canonical_columns
from logweir.operators.formats import FormatRegistry
from logweir.operators.frames import estimate_size_bytes, extend, aliased_columns
from logweir.operators.route import (
    DISPOSITIONS,
    FAILURE_DISPOSITIONS,
    IS_LOADED,
    IS_UNCLASSIFIED,
    Settings,
    route_lines,
)
from logweir.sinks.catalog import CatalogTables
from logweir.sinks.quarantine import (
    rejected_lines,
    rejected_lines_table,
    unreadable_objects_table,
)
from logweir.sinks.unclassified import UnclassifiedExport, record_text_expr
from logweir.sinks.versioned import IdempotencyKey, VersionedTable, write_partitioned
from logweir.sinks.warehouse import (
    PARTITION_COLUMNS,
    Warehouse,
    conform_to_table_schemas,
    project_folder,
)
from logweir.sources.gzip_bytes import CORRUPTION_TYPES
from logweir.sources.log_files import (
    PathToUri,
    find_files,
    parse_input_list,
    own_uri,
    read_log_files,
    decompress_and_rebalance,
)
from logweir.storage import Storage, escape_glob

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outputs:
    """The sinks that a load writes to. Rows are staged in ``folder``, next to the warehouse."""

    warehouse: Warehouse | CatalogTables
    export: UnclassifiedExport
    rejected_lines: VersionedTable
    unreadable_objects: VersionedTable
    folder: str

    @classmethod
    def of_project(
        cls,
        spark: SparkSession,
        root: str,
        project: str,
        export_prefix: str,
        in_catalog: bool = False,
        shards: int = 1,
    ) -> Outputs:
        """Build the outputs under ``root``. With ``in_catalog``, ``project`` names a Spark catalog."""
        folder = project_folder(root, project)
        if in_catalog:
            warehouse = CatalogTables(spark, project)
        else:
            warehouse = Warehouse(spark, warehouse_path(root, project))
        return cls(
            warehouse,
            UnclassifiedExport(spark, export_prefix, shards),
            rejected_lines_table(spark, f"{folder}/rejected_lines"),
            unreadable_objects_table(spark, f"{folder}/unreadable_objects"),
            folder,
        )

    def contents(self, formats: FormatRegistry) -> DataFrame:
        """Return each line's ``sink``, ``target``, ``file_name`` and (warehouse only) ``bytes``."""
        warehouse_exprs = ["'warehouse'", "destination", "file_name", KNOWN_BYTES]
        export_exprs = ["'unclassified'", "layout", "file_name", "NULL"]
        quarantine_exprs = ["'quarantine'", "reason", object_name("uri"), "NULL"]
        return (
            self.warehouse.read()
            .selectExpr(*warehouse_exprs)
            .union(self.export.read(formats).selectExpr(*export_exprs))
            .union(self.rejected_lines.read().selectExpr(*quarantine_exprs))
            .toDF("sink", "target", "file_name", "bytes")
        )


@dataclass(frozen=True)
class LoadReport:
    """A launch's input entries and line counts by disposition."""

    input_files: list[str]
    lines: Counter[str]

    def counters(self) -> dict[str, int]:
        """Return the metrics monitored by the scheduler."""
        return {
            "input_files_count": len(self.input_files),
            "parsed_rows": self.lines.total() - self.lines["unknown_layout"],
            "failed_rows": sum(self.lines[reason] for reason in FAILURE_DISPOSITIONS),
            "nomatch_rows": self.lines["nomatch"],
            "loaded_rows": self.lines["loaded"],
        }


def warehouse_path(root: str, project: str) -> str:
    """Return the path of a project's warehouse."""
    return f"{project_folder(root, project)}/warehouse"


def now() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to milliseconds."""
    utc_now = datetime.now(timezone.utc)
    return utc_now.replace(microsecond=utc_now.microsecond // 1000 * 1000, tzinfo=None)


def ingest(
    spark: SparkSession,
    input_list: str,
    project: str,
    export_prefix: str,
    *,
    root: str,
    settings: Settings,
    run_time: datetime | None = None,
    launch_id: str | None = None,
    shards: int = 1,
    set_aside_damaged: bool = False,
    in_catalog: bool = False,
    path_to_uri: PathToUri = own_uri,
) -> LoadReport:
    """Load the gzip files matching a comma-separated list of paths and globs.

    A missing literal path fails the launch before anything is written, as does a corrupt file
    unless ``set_aside_damaged`` is set. Invalid lines never fail the launch.

    Launches may run concurrently. A retry with the same ``launch_id``, such as a scheduler's after
    an interruption, is idempotent and writes only the missing outputs.
    """
    if launch_id and in_catalog:
        raise ValueError("catalog tables cannot record a launch id")
    outputs = Outputs.of_project(
        spark, root, project, export_prefix, in_catalog, shards
    )
    entries = parse_input_list(input_list)
    log.info("input entries (%d): %s", len(entries), ",".join(entries))
    lines = read_log_files(
        find_files(spark, entries), path_to_uri, strict=not set_aside_damaged
    )
    idempotency_key = IdempotencyKey(launch_id) if launch_id else None
    counts = load_lines(lines, settings, outputs, run_time or now(), idempotency_key)
    report = LoadReport(entries, counts)
    log.info(
        "counters: %s; lines by disposition: %s", report.counters(), dict(report.lines)
    )
    return report


def load_lines(
    lines: DataFrame,
    settings: Settings,
    outputs: Outputs,
    run_time: datetime,
    idempotency_key: IdempotencyKey | None = None,
) -> Counter[str]:
    """Write raw lines to all outputs and return the counts by disposition.

    The warehouse is committed last. With an ``idempotency_key``, a retry writes only the missing
    outputs and creates no duplicates.
    """
    with staged_load(lines, settings, outputs, run_time, idempotency_key) as (
        records_path,
        counts,
    ):
        outputs.warehouse.append_folder(records_path, idempotency_key)
    return counts


@contextmanager
def staged_load(
    lines: DataFrame,
    settings: Settings,
    outputs: Outputs,
    run_time: datetime,
    idempotency_key: IdempotencyKey | None,
) -> Iterator[tuple[str, Counter[str]]]:
    """Write the side outputs, then yield the path of the staged warehouse rows and the line counts.

    A single job reads, routes, counts and writes all lines, partitioned by sink, without caching.
    Only the small non-warehouse share is read again. Rows that report a corrupt object in
    ``damage``, as produced by ``gzip_bytes.decompress_objects``, go to the unreadable objects table.
    """
    routed = _assign_sinks(lines, settings, outputs.warehouse.tables, run_time)
    partition_columns = ("sink", *PARTITION_COLUMNS)
    observation = Observation()
    count_exprs = {
        reason: f"count_if(reason = {literal(reason)})"
        for reason in (*DISPOSITIONS, *CORRUPTION_TYPES)
    }
    # Observe after the shuffle so that counts stay exact if a lost executor's tasks are recomputed.
    rebalanced = routed.hint("rebalance", *partition_columns).observe(
        observation, *aliased_columns(**count_exprs)
    )
    with Storage(lines.sparkSession, outputs.folder).staging_folder(
        outputs.folder
    ) as staging:
        write_partitioned(rebalanced, partition_columns, staging)
        counts = +Counter(observation.get)
        corrupt_count = sum(
            counts.pop(corruption_type, 0) for corruption_type in CORRUPTION_TYPES
        )

        def read_side_output(sink: str) -> DataFrame:
            reader = lines.sparkSession.read.schema(routed.drop("sink").schema)
            df = reader.parquet(escape_glob(f"{staging}/sink={sink}"))
            return df.select("layout", "reason", "text", "rejected.*")

        if counts["nomatch"]:
            outputs.export.write_records(
                read_side_output("export"), run_time, idempotency_key
            )
        if counts.keys() - {"loaded", "nomatch"}:
            outputs.rejected_lines.append(
                read_side_output("quarantine"), idempotency_key
            )
        if corrupt_count:
            log.warning("%d unreadable objects are set aside", corrupt_count)
            outputs.unreadable_objects.append(
                read_side_output("unreadable"), idempotency_key
            )
        yield f"{staging}/sink=warehouse", counts


def _assign_sinks(
    lines: DataFrame,
    settings: Settings,
    tables: Mapping[str, Sequence[str]],
    run_time: datetime,
) -> DataFrame:
    """Assign each line a ``sink`` and populate the columns which that sink stores."""
    if "damage" not in lines.columns:
        lines = extend(lines, damage="string(NULL)", stored_bytes="bigint(NULL)")
    conditions = {
        "unreadable": "damage IS NOT NULL",
        "warehouse": IS_LOADED,
        "export": IS_UNCLASSIFIED,
    }
    sink_expr = case_when(
        ((condition, literal(name)) for name, condition in conditions.items()),
        "'quarantine'",
    )
    rejected_struct = (
        "struct(uri, line_no, service, destination, time_text, line, stored_bytes)"
    )
    projected = extend(route_lines(lines, settings, tables), sink=sink_expr).selectExpr(
        *("sink", "file_name", "layout", "layout_no"),
        "coalesce(damage, disposition) AS reason",
        f"if(sink = 'export', {record_text_expr(settings.formats)}, NULL) AS text",
        f"if({is_in('sink', ('quarantine', 'unreadable'))}, {rejected_struct}, NULL) AS rejected",
        *(
            f"if(sink = 'warehouse', {name}, NULL) AS {name}"
            for name in ("destination", "request_time", "tokens")
        ),
    )
    records = with_load_time(
        with_canonical_columns(projected, settings.formats), run_time
    )
    return conform_to_table_schemas(
        records, tables, "sink", "reason", "text", "rejected"
    )


def load_objects(
    objects: DataFrame,
    settings: Settings,
    outputs: Outputs,
    run_time: datetime,
    idempotency_key: IdempotencyKey | None = None,
) -> Counter[str]:
    """Load objects from their raw bytes. A corrupt object is quarantined in full, with the reason."""
    lines = decompress_and_rebalance(
        objects, "length(content)", estimate_size_bytes(objects)
    )
    return load_lines(lines, settings, outputs, run_time, idempotency_key)


def quarantine_lines(routed: DataFrame, table: VersionedTable) -> Counter[str]:
    """Quarantine the rejected lines without running a load, and return the counts by reason."""
    staged = table.stage(rejected_lines(routed))
    table.commit(staged)
    counts = Counter(dict(table.read(staged).groupBy("reason").count().collect()))
    log.info("quarantined lines by reason: %s", dict(counts))
    return counts


def count_dispositions(routed: DataFrame) -> Counter[str]:
    """Count the lines with each of the seven dispositions."""
    return Counter(dict(routed.groupBy("disposition").count().collect()))
