"""Audit queries for ingestion runs, log layouts and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.urls import extract_directory
from logweir.models import vendors
from logweir.operators.canonical import with_load_time
from logweir.operators.frames import extend
from logweir.operators.route import build_loadable_records
from logweir.plans import catchup
from logweir.queries.workspace import RUN_TIME, Workspace
from logweir.reports import deliveries, drift, launches, layouts
from logweir.session import checkpointed
from logweir.sinks.warehouse import conform_to_table_schemas
from logweir.sources import input_lists
from logweir.sources.data_folder import DataFolder


def expand_input_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run's input paths and globs to the matching objects."""
    data = DataFolder(spark, data_dir)
    return input_lists.expand_entries(data.runs, data.objects)


def ingest_run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's inputs and its parsed, failed, unclassified and loaded rows."""
    data = DataFolder(spark, data_dir)
    return launches.compute_run_counters(data.runs, data.objects, data.routed_lines())


def object_run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which landed objects the scheduler missed or loaded more than once."""
    data = DataFolder(spark, data_dir)
    return launches.compute_run_coverage(data.runs, data.objects)


def plan_catchup_launches(
    spark: SparkSession, data_dir: str, budget_bytes: int = 50_000
) -> DataFrame:
    """Batch objects that were never loaded into size-limited catch-up runs, oldest first."""
    workspace = Workspace(spark, data_dir)
    runs = workspace.data.runs
    objects = workspace.data.objects
    missed_objects = objects.join(
        input_lists.get_object_reads(runs, objects), "uri", "left_anti"
    )
    lists_table = catchup.launch_lists_table(spark, f"{workspace.root}/launch_lists")
    return catchup.plan_launches(
        checkpointed(missed_objects), budget_bytes, lists_table
    )


def compare_load_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data drift between an incoming load and stored requests before publishing."""
    data = DataFolder(spark, data_dir)
    records = with_load_time(
        build_loadable_records(data.routed_lines(), data.formats), RUN_TIME
    )
    return drift.compute_drift(
        conform_to_table_schemas(records, data.target_tables), data.requests
    )


def reconcile_object_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line counts per object, and flag empty and unlisted objects."""
    data = DataFolder(spark, data_dir)
    return launches.reconcile_line_counts(
        data.objects, data.routed_lines(), data.formats
    )


def unloaded_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of each CDN's daily traffic that is not loaded into the warehouse."""
    data = DataFolder(spark, data_dir)
    return launches.compute_unloaded_traffic(data.routed_lines(), data.formats)


def audit_layout_sample(
    spark: SparkSession,
    data_dir: str,
    layout: str = "akamai",
    suffix: str = "MF.gz",
    seed: int = 0,
) -> DataFrame:
    """Sample one random line per matching object and align its tokens with the layout's fields."""
    data = DataFolder(spark, data_dir)
    layout_spec = data.all_formats.layout(layout)
    return layouts.spot_check_layout(
        data.objects, data.lines, layout_spec, suffix, seed
    )


def layout_width_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: objects whose field count no longer matches their layout."""
    data = DataFolder(spark, data_dir)
    return layouts.detect_width_drift(data.lines, data.formats)


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw field of every layout."""
    data = DataFolder(spark, data_dir)
    return layouts.profile_fields(data.lines, data.formats)


def conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed numeric values that are converted to null."""
    data = DataFolder(spark, data_dir)
    return layouts.count_conversion_losses(data.lines, data.formats)


def infer_layout_from_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each object's layout from its content to detect misleading file names."""
    data = DataFolder(spark, data_dir)
    return layouts.infer_layouts_by_content(data.lines, data.formats)


def infer_new_vendor_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the delimiter, field positions and canonical columns for objects of unknown layout."""
    data = DataFolder(spark, data_dir)
    return vendors.infer_layouts(data.lines, data.formats, data.requests)


def draft_trial_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a draft layout for each trial vendor, assuming one log directory per vendor."""
    data = DataFolder(spark, data_dir)
    trial_lines = extend(data.table("trial_lines"), feed=extract_directory("uri"))
    return vendors.infer_feed_mappings(
        trial_lines, data.lines, data.formats, data.requests
    )


def duplicate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate objects redelivered under a different name or bucket."""
    data = DataFolder(spark, data_dir)
    return deliveries.find_duplicate_objects(data.lines, data.objects)


def dedupe_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines within and across objects, keeping the first delivery of each."""
    data = DataFolder(spark, data_dir)
    return deliveries.get_first_deliveries(data.lines, data.objects, data.formats)


def redelivery_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group objects with overlapping lines so that each group can be reloaded as a unit."""
    return deliveries.group_overlapping_objects(DataFolder(spark, data_dir).lines)


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between request time and log delivery for each CDN."""
    data = DataFolder(spark, data_dir)
    return deliveries.compute_delivery_lag(data.lines, data.objects, data.formats)


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually long delivery gaps per feed, which suggest missing or late objects."""
    return deliveries.find_delivery_gaps(DataFolder(spark, data_dir).objects)
