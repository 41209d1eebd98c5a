"""Route late-arriving lines that are far behind their CDN's high watermark to a side table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from logweir.operators.canonical import parse_canonical_records
from logweir.operators.formats import FormatRegistry
from logweir.operators.frames import summarise
from logweir.operators.joins import broadcast_if_small
from logweir.operators.ordered import top_n_per_group, time_block, with_preceding_max
from logweir.session import cached
from logweir.sinks.versioned import IdempotencyKey, VersionedTable
from logweir.streaming.batches import foreach_batch

ARRIVAL_SCHEMA = "uri string, arrived_at timestamp_ntz, line_no bigint, line string"

LATE_LINE_COLUMNS = {
    "uri": "string",
    "line_no": "bigint",
    "layout": "string",
    "request_time": "timestamp_ntz",
    "high_mark": "timestamp_ntz",
}
PROGRESS_COLUMNS = {
    "layout": "string",
    "arrived_at": "timestamp_ntz",
    "request_time": "timestamp_ntz",
}


def late_lines_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the side table of late lines."""
    return VersionedTable(spark, path, LATE_LINE_COLUMNS, ["layout"])


def progress_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the high watermark state table.

    It has two rows per CDN: the maximum request time of its last arrival, and of all earlier ones.
    """
    return VersionedTable(spark, path, PROGRESS_COLUMNS, ["layout"])


def divert_late_lines(
    arrivals: DataFrame,
    formats: FormatRegistry,
    late_table: VersionedTable,
    progress: VersionedTable,
    checkpoint: str,
    hours: int = 2,
) -> DataStreamWriter:
    """Append the lines that are more than ``hours`` behind their object's high watermark.

    ``arrivals`` holds lines with their object's ``arrived_at`` and must be in that order across
    batches. The high watermark is the maximum request time in strictly earlier objects of the same
    CDN, so objects that arrive together do not affect each other, even in different batches.
    """

    def process_batch(batch: DataFrame, idempotency_key: IdempotencyKey) -> None:
        previous_folders = progress.folders()
        records = parse_canonical_records(batch, formats, columns=[])
        with cached(records.select("uri", "line_no", *PROGRESS_COLUMNS)) as lines:
            event_times = progress.read(previous_folders).union(
                lines.select(*PROGRESS_COLUMNS)
            )
            watermarks = broadcast_if_small(_compute_high_watermarks(event_times))
            joined = lines.join(
                watermarks.drop("request_time"), ["layout", "arrived_at"]
            )
            late_table.append(
                joined.filter(f"request_time < high_mark - INTERVAL '{hours}' HOUR"),
                idempotency_key,
            )
        progress.replace(
            previous_folders, _summarise_progress(watermarks), idempotency_key
        )

    return foreach_batch(arrivals, checkpoint, process_batch)


def _compute_high_watermarks(event_times: DataFrame) -> DataFrame:
    arrivals = summarise(
        event_times, ["layout", "arrived_at"], request_time="max(request_time)"
    )
    block = time_block("arrived_at")
    return with_preceding_max(
        arrivals, "high_mark", "request_time", ["layout"], "arrived_at", block
    )


def _summarise_progress(watermarks: DataFrame) -> DataFrame:
    return top_n_per_group(watermarks, ["layout"], "arrived_at DESC", 1).selectExpr(
        "layout",
        "stack(2, arrived_at, request_time, arrived_at - INTERVAL '0.000001' SECOND, high_mark)"
        " AS (arrived_at, request_time)",
    )
