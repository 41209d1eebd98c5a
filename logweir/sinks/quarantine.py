"""Quarantine tables for rejected lines and unreadable files, so nothing is silently dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.operators.route import IS_REJECTED_EXPR
from logweir.sinks.versioned import VersionedTable

REJECTED_LINE_COLUMNS = {
    "uri": "string",
    "line_no": "bigint",
    "reason": "string",
    "layout": "string",
    "service": "string",
    "destination": "string",
    "time_text": "string",
    "line": "string",
}
UNREADABLE_OBJECT_COLUMNS = {
    "uri": "string",
    "reason": "string",
    "stored_bytes": "bigint",
}


def rejected_lines_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of lines that were neither loaded nor exported, partitioned by reason."""
    return VersionedTable(spark, path, REJECTED_LINE_COLUMNS, ["reason"])


def unreadable_objects_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of files that are not valid gzip, partitioned by reason."""
    return VersionedTable(spark, path, UNREADABLE_OBJECT_COLUMNS, ["reason"])


def rejected_lines(routed: DataFrame) -> DataFrame:
    """Select the routed lines to quarantine, with their rejection reason."""
    rejected = routed.filter(IS_REJECTED_EXPR).withColumnRenamed(
        "disposition", "reason"
    )
    return rejected.selectExpr(*REJECTED_LINE_COLUMNS)
