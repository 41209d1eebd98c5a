"""Load run audit reports: input coverage and line count reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.functions.requests import VOLUME_AGGREGATES
from logweir.functions.syntax import literal
from logweir.operators.canonical import with_canonical_columns
from logweir.operators.formats import FormatRegistry
from logweir.operators.frames import extend, summarise
from logweir.operators.parse import with_layout
from logweir.operators.route import DISPOSITIONS, FAILURE_DISPOSITIONS, IS_LOADED
from logweir.sources.input_lists import ENTRIES_EXPR, find_failed_runs, get_object_reads


def count_lines_per_object(routed: DataFrame) -> DataFrame:
    """Count lines per ``uri``, in total (``line_count``) and for each disposition."""
    count_aggs = {
        name: f"count_if(disposition = {literal(name)})" for name in DISPOSITIONS
    }
    return summarise(routed, ["uri"], line_count="count(*)", **count_aggs)


def reconcile_line_counts(
    objects: DataFrame, routed: DataFrame, formats: FormatRegistry
) -> DataFrame:
    """Return line counts by disposition for every object, including empty and unlisted ones."""
    joined = objects.selectExpr("uri", "true AS listed").join(
        count_lines_per_object(routed), "uri", "full"
    )
    reconciled = with_layout(joined.fillna(0).fillna(False), formats)
    return reconciled.selectExpr("uri", "listed", "layout", "line_count", *DISPOSITIONS)


def compute_run_counters(
    runs: DataFrame, objects: DataFrame, routed: DataFrame
) -> DataFrame:
    """Return each run's input list and counters. A run with a missing input path reads nothing."""
    counter_aggs = {
        "parsed_rows": "sum(line_count - unknown_layout)",
        "failed_rows": f"sum({' + '.join(FAILURE_DISPOSITIONS)})",
        "nomatch_rows": "sum(nomatch)",
        "loaded_rows": "sum(loaded)",
    }
    object_reads = get_object_reads(runs, objects).join(
        count_lines_per_object(routed), "uri"
    )
    return (
        extend(runs, entries=ENTRIES_EXPR)
        .join(
            extend(find_failed_runs(runs, objects), status="'failed'"), "run_id", "left"
        )
        .join(summarise(object_reads, ["run_id"], **counter_aggs), "run_id", "left")
        .selectExpr(
            "run_id",
            "coalesce(status, 'ok') AS status",
            "bigint(size(entries)) AS input_files_count",
            "array_join(entries, ',') AS input_files",
            *(f"coalesce({name}, 0) AS {name}" for name in counter_aggs),
        )
    )


def compute_run_coverage(runs: DataFrame, objects: DataFrame) -> DataFrame:
    """Count each landed object's reads by successful runs and the bytes wasted on rereads."""
    read_counts = summarise(
        get_object_reads(runs, objects).join(runs, "run_id"),
        ["uri"],
        times_read="count(*)",
        run_count="count(DISTINCT run_id)",
        first_run_id="min(struct(started_at, run_id)).run_id",
    )
    joined = objects.join(read_counts, "uri", "left").fillna(
        0, ["times_read", "run_count"]
    )
    return joined.selectExpr(
        "uri",
        "times_read",
        "run_count",
        "CASE times_read WHEN 0 THEN 'never' WHEN 1 THEN 'once' ELSE 'repeated' END AS coverage",
        "first_run_id",
        "size_bytes * greatest(times_read - 1, 0) AS wasted_bytes",
    )


def compute_unloaded_traffic(routed: DataFrame, formats: FormatRegistry) -> DataFrame:
    """Compute the share of each CDN's daily traffic not loaded, by service and disposition."""
    records = with_canonical_columns(
        routed.filter("request_time IS NOT NULL"), formats, ["total_bytes"]
    )
    daily_window = "OVER (PARTITION BY layout, date_start)"
    shares = extend(
        summarise(
            records,
            ["layout", "date_start", "service", "disposition"],
            **VOLUME_AGGREGATES,
        ),
        request_share=f"requests / sum(requests) {daily_window}",
        byte_share=f"try_divide(bytes, sum(bytes) {daily_window})",
    )
    return shares.filter(f"NOT {IS_LOADED}")
