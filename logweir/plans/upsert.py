"""Maintain a table of the latest version of each request, for CDNs that log a request ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.syntax import is_in
from logweir.functions.text import is_present
from logweir.operators.frames import extend, summarise
from logweir.operators.ordered import top_n_per_group
from logweir.schema import STORED_COLUMNS
from logweir.sinks.versioned import VersionedTable

REQUEST_KEY = ["layout", "request_id", "date_start"]
LAYOUTS_WITH_IDS = ("akamai", "cloudfront")

_HAS_KEY = f"{is_in('layout', LAYOUTS_WITH_IDS)} AND {is_present('request_id')}"


def latest_requests_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table, partitioned by part of the merge key so upserts touch few partitions."""
    return VersionedTable(spark, path, STORED_COLUMNS, ["layout", "date_start"])


def backfill_from_history(table: VersionedTable, history: DataFrame) -> None:
    """Rebuild the table from appended rows, keeping the last loaded version of each request."""
    order_by = "date_insert DESC, total_bytes DESC NULLS LAST, file_name DESC"
    table.replace(
        table.folders(),
        top_n_per_group(history.filter(_HAS_KEY), REQUEST_KEY, order_by, 1),
    )


def upsert_requests(table: VersionedTable, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming``, which must contain the stored columns, ``uri`` and ``line_no``.

    Incoming rows replace stored rows with the same key. Incoming duplicates are resolved by the
    highest ``uri``, then ``line_no``. Only partitions that receive rows are rewritten. Returns each
    incoming key with its ``action``, inserted or updated. ``incoming`` is read more than once.
    """
    updates = incoming.filter(_HAS_KEY).selectExpr(*STORED_COLUMNS, "uri", "line_no")
    affected_folders = table.folders_of(updates)
    versions = updates.union(
        extend(table.read(affected_folders), uri="NULL", line_no="NULL")
    )
    order_by = "uri DESC NULLS LAST, line_no DESC"
    table.replace(affected_folders, top_n_per_group(versions, REQUEST_KEY, order_by, 1))
    version_counts = summarise(
        versions, REQUEST_KEY, incoming="count(uri)", total="count(*)"
    )
    action_expr = "if(total > incoming, 'updated', 'inserted') AS action"
    return version_counts.filter("incoming > 0").selectExpr(*REQUEST_KEY, action_expr)
