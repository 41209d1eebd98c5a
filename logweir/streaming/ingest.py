"""Streaming versions of the load and line deduplication jobs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from logweir.functions.text import digest, is_data_line, trim_whitespace
from logweir.functions.times import time_bucket_index
from logweir.operators.canonical import parse_canonical_records
from logweir.operators.formats import FormatRegistry
from logweir.operators.frames import extend
from logweir.operators.route import Settings
from logweir.plans.ingest import Outputs, load_lines, now
from logweir.plans.ledger import FileLedger
from logweir.plans.resumable import FILES_PER_BATCH
from logweir.session import cached
from logweir.sinks.versioned import IdempotencyKey, VersionedTable
from logweir.sources.log_files import list_files_recursive, read_log_files
from logweir.streaming.batches import foreach_batch

DEDUPLICATED_LINE_COLUMNS = {
    "layout": "string",
    "request_time": "timestamp_ntz",
    "line": "string",
    "line_digest": "binary",
    "hour_no": "bigint",
}


def load_continuously(
    lines: DataFrame,
    settings: Settings,
    outputs: Outputs,
    checkpoint: str,
    clock: Callable[[], datetime] = now,
) -> DataStreamWriter:
    """Load lines as they arrive. Each is written to exactly one output, even across restarts."""
    return foreach_batch(
        lines,
        checkpoint,
        lambda batch, key: load_lines(batch, settings, outputs, clock(), key),
    )


def load_arriving_files(
    folder: str,
    settings: Settings,
    outputs: Outputs,
    checkpoint: str,
    clock: Callable[[], datetime] = now,
) -> DataStreamWriter:
    """Load every file that appears under a folder exactly once, regardless of its name or age.

    Spark's file source would skip some names and track all paths on the driver. Instead, each
    trigger lists the folder on executors and compares it with a ledger of known files. Invalid gzip
    files are quarantined, so files must be fully written before they appear in the folder.
    """
    store = outputs.warehouse.store
    ledger = FileLedger(f"{checkpoint}/files", store)

    def load_new_files(tick: DataFrame, batch_id: int) -> None:
        ledger.take_on(list_files_recursive(store.spark, folder), FILES_PER_BATCH)
        for files, idempotency_key in ledger.open_lots():
            load_lines(
                read_log_files(files, strict=False),
                settings,
                outputs,
                clock(),
                idempotency_key,
            )

    ticks = store.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return ticks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        load_new_files
    )


def deduplicated_lines_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of distinct log lines, partitioned by request hour."""
    return VersionedTable(spark, path, DEDUPLICATED_LINE_COLUMNS, ["hour_no"])


def deduplicate_stream(
    lines: DataFrame, formats: FormatRegistry, table: VersionedTable, checkpoint: str
) -> DataStreamWriter:
    """Append the first occurrence of each timestamped data line, deduplicating across objects.

    The output table serves as the deduplication state. Duplicates share a request time, so a batch
    is compared only with the stored digests in the hour partitions that it has lines for.
    """

    def append_new_lines(batch: DataFrame, idempotency_key: IdempotencyKey) -> None:
        records = parse_canonical_records(
            batch.filter(is_data_line()), formats, columns=[]
        )
        distinct_lines = records.selectExpr(
            "layout", "request_time", f"{trim_whitespace('line')} AS line"
        ).distinct()
        keyed_lines = extend(
            distinct_lines,
            line_digest=digest("line"),
            hour_no=time_bucket_index("request_time", 3600),
        )
        with cached(keyed_lines):
            existing = table.read(table.folders_of(keyed_lines))
            table.append(
                keyed_lines.join(existing, ["line_digest", "layout"], "left_anti"),
                idempotency_key,
            )

    return foreach_batch(lines, checkpoint, append_new_lines)
