"""Load, maintain and analyse CDN access logs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from logweir.operators import json_vendor
from logweir.operators.route import Settings
from logweir.plans import ingest, masking, replay, resumable, upkeep
from logweir.queries import analytics, audits, lines, loads, rulebook
from logweir.session import build_session
from logweir.sinks.unclassified import UnclassifiedExport
from logweir.sinks.warehouse import Warehouse
from logweir.sources.data_folder import DataFolder
from logweir.sources.layout_files import read_layout_files
from logweir.streaming.ingest import load_arriving_files

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, reusing the active Spark session if there is one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("logweir").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in queries that run on a data folder, keyed by name."""
    return {
        name: function
        for module in (lines, loads, audits, rulebook, analytics)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _create(spark: SparkSession, args: Arguments) -> None:
    """Create a project's warehouse with the empty tables defined in the settings folder."""
    tables = DataFolder(spark, args.settings).target_tables
    Warehouse.create(spark, ingest.warehouse_path(args.root, args.project), tables)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load gzip log files and print the counters."""
    report = ingest.ingest(
        spark,
        args.inputs,
        args.project,
        args.export_prefix,
        root=args.root,
        settings=_load_settings(spark, args),
        launch_id=args.launch_id,
        shards=args.shards,
        set_aside_damaged=args.set_aside_damaged,
        in_catalog=args.in_catalog,
    )
    print(json.dumps(report.counters()))


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Load a large set of files in batches; rerun to resume after an interruption."""
    settings = _load_settings(spark, args)
    outputs = _build_outputs(spark, args)
    report = resumable.ingest_in_batches(
        spark, args.inputs, args.plan_file, settings, outputs
    )
    print(json.dumps(report.counters()))


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Load log files as they arrive, recording and skipping corrupt files."""
    settings = _load_settings(spark, args)
    outputs = _build_outputs(spark, args)
    writer = load_arriving_files(args.arrivals, settings, outputs, args.checkpoint)
    trigger = {"availableNow": True} if args.once else {"processingTime": "1 minute"}
    writer.trigger(**trigger).start().awaitTermination()


def _replay(spark: SparkSession, args: Arguments) -> None:
    """Reprocess an unclassified export with updated rules and re-export unmatched lines."""
    settings = _load_settings(spark, args)
    outputs = _build_outputs(spark, args)
    source_export = UnclassifiedExport(spark, args.from_prefix)
    target_export = outputs.export
    counts = replay.replay_unclassified(
        source_export,
        settings,
        outputs.warehouse,
        target_export,
        ingest.now(),
        args.from_run,
    )
    print(json.dumps(counts))


def _release(spark: SparkSession, args: Arguments) -> None:
    """Reprocess quarantined lines."""
    counts = replay.replay_quarantined(
        _load_settings(spark, args), _build_outputs(spark, args), ingest.now()
    )
    print(json.dumps(counts))


def _reclassify(spark: SparkSession, args: Arguments) -> None:
    """Reclassify stored rows with a rule set and move them to their target tables."""
    settings = _load_settings(spark, args)
    moves_df = upkeep.reclassify(
        _open_warehouse(spark, args), settings.rules, settings.routes
    )
    print(json.dumps(dict(moves_df.groupBy("outcome").sum("row_count").collect())))


def _dedupe(spark: SparkSession, args: Arguments) -> None:
    """Remove duplicate rows from the warehouse."""
    deduplicated_df = upkeep.deduplicate_requests(_open_warehouse(spark, args).store)
    print(
        json.dumps(
            {
                "removed_rows": deduplicated_df.selectExpr("sum(copies - 1)").first()[0]
                or 0
            }
        )
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Expire old data, compact small appends, and print the paths that can now be purged."""
    store = _open_warehouse(spark, args).store
    upkeep.compact_and_expire(store, args.keep_from)
    for path in store.unused_paths():
        print(path)


def _mask(spark: SparkSession, args: Arguments) -> None:
    """Publish a masked copy using the secret in spark.logweir.masking.secret."""
    secret = spark.conf.get(masking.SECRET_CONFIG_KEY, "")
    table = masking.masked_table(spark, args.output)
    masking.publish_masked(_open_warehouse(spark, args).read(), secret, table)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in query on a data folder."""
    result_df = get_builtin_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _load_settings(spark: SparkSession, args: Arguments) -> Settings:
    folder = DataFolder(spark, args.settings)
    formats = (
        read_layout_files(spark, args.layout_files)
        if args.layout_files
        else folder.formats
    )
    if args.json_vendor:
        formats = json_vendor.register_vendor(formats)
    if args.rule_set not in folder.rule_sets:
        raise LookupError(
            f"no rule set {args.rule_set!r}; there are {sorted(folder.rule_sets)}"
        )
    return Settings(formats, folder.rules(args.rule_set), folder.routes)


def _build_outputs(spark: SparkSession, args: Arguments) -> ingest.Outputs:
    location_args = args.root, args.project, args.export_prefix
    return ingest.Outputs.of_project(spark, *location_args, shards=args.shards)


def _open_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, ingest.warehouse_path(args.root, args.project))


def _build_parser() -> argparse.ArgumentParser:
    project_parser = argparse.ArgumentParser(add_help=False)
    project_parser.add_argument(
        "--root", required=True, help="the folder that holds all projects"
    )
    project_parser.add_argument(
        "--project", required=True, help="the project to work on"
    )
    settings_parser = argparse.ArgumentParser(add_help=False, parents=[project_parser])
    settings_parser.add_argument(
        "--settings", required=True, help="the folder of settings tables"
    )
    rules_parser = argparse.ArgumentParser(add_help=False, parents=[settings_parser])
    rules_parser.add_argument("--rule-set", default="current", help="default: current")
    rules_parser.add_argument(
        "--layout-files", help="take layouts from this folder's JSON files"
    )
    rules_parser.add_argument(
        "--json-vendor", action="store_true", help="also read newvendor- objects"
    )
    load_parser = argparse.ArgumentParser(add_help=False, parents=[rules_parser])
    load_parser.add_argument(
        "--export-prefix", required=True, help="where unclassified lines go"
    )
    load_parser.add_argument(
        "--shards", type=int, default=1, help="export files per layout; default: 1"
    )
    files_parser = argparse.ArgumentParser(add_help=False, parents=[load_parser])
    files_parser.add_argument(
        "--inputs", required=True, help="comma-separated paths and globs"
    )

    parser = argparse.ArgumentParser(prog="logweir", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_command("create", _create, settings_parser)
    add_argument = add_command("ingest", _ingest, files_parser)
    add_argument(
        "--launch-id", help="repeating a stopped launch under its id doubles nothing"
    )
    add_argument(
        "--set-aside-damaged",
        action="store_true",
        help="list broken files instead of failing",
    )
    add_argument(
        "--in-catalog", action="store_true", help="the project is a Spark catalog"
    )
    add_argument = add_command("backfill", _backfill, files_parser)
    add_argument(
        "--plan-file", required=True, help="where this load keeps its list of slices"
    )
    add_argument = add_command("stream", _stream, load_parser)
    add_argument("--arrivals", required=True, help="the folder to watch")
    add_argument(
        "--checkpoint", required=True, help="where the stream keeps its progress"
    )
    add_argument(
        "--once", action="store_true", help="stop when all present files are loaded"
    )
    add_argument = add_command("replay", _replay, load_parser)
    add_argument("--from-prefix", required=True, help="the export to read")
    add_argument(
        "--from-run", type=datetime.fromisoformat, help="read only the run of this time"
    )
    add_command("release", _release, load_parser)
    add_command("reclassify", _reclassify, rules_parser)
    add_command("dedupe", _dedupe, project_parser)
    add_argument = add_command("compact", _compact, project_parser)
    add_argument(
        "--keep-from",
        required=True,
        type=date.fromisoformat,
        help="the oldest day to keep",
    )
    add_argument = add_command("mask", _mask, project_parser)
    add_argument("--output", required=True, help="the folder of the masked table")
    add_argument = add_command("query", _query)
    add_argument(
        "name", metavar="NAME", choices=get_builtin_queries(), help="one of %(choices)s"
    )
    add_argument("--data", required=True, help="the data folder")
    add_argument(
        "--output",
        help="write the whole result here as Parquet instead of showing its start",
    )
    return parser
