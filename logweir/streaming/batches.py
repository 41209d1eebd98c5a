"""Shared streaming helpers: file sources and exactly-once micro-batch processing."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from logweir.session import cached
from logweir.sinks.versioned import IdempotencyKey, VersionedTable
from logweir.sources.data_folder import SCHEMAS
from logweir.storage import Storage

BYTES_PER_BATCH = 64 << 30

# By default Spark ignores files a week older than the newest, as moved or restored ones often are.
_MAX_FILE_AGE = "3650000d"


def read_line_stream(
    spark: SparkSession,
    folder: str,
    schema: str = SCHEMAS["log_lines"],
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream log lines from a growing Parquet table, regardless of file modification times."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.option("maxFileAge", _MAX_FILE_AGE).parquet(
        folder, recursiveFileLookup=True
    )


def foreach_batch(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, IdempotencyKey], object],
) -> DataStreamWriter:
    """Call ``handler`` with each micro-batch and an idempotency key that is stable on replay."""
    storage = Storage(stream.sparkSession, checkpoint)

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = json.loads(storage.read_text(f"{checkpoint}/metadata"))["id"]
        handler(batch, IdempotencyKey(query_id, batch_id))

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        handle_batch
    )


def upsert_aggregates(
    aggregates: DataFrame,
    table: VersionedTable,
    keys: Sequence[str],
    checkpoint: str,
    keep: str = "true",
) -> DataStreamWriter:
    """Upsert the rows of a streaming aggregation that satisfy the ``keep`` predicate into a table.

    The table's partition values must be determined by the keys. Only partitions with changes are
    rewritten, and a row that no longer satisfies ``keep`` is deleted.
    """

    def upsert(batch: DataFrame, idempotency_key: IdempotencyKey) -> None:
        with cached(batch) as updates:
            # Spark commits the aggregation's state only if every row of the batch is read.
            if updates.count():
                affected_folders = table.folders_of(updates)
                unchanged = table.read(affected_folders).join(
                    updates, list(keys), "left_anti"
                )
                table.replace(
                    affected_folders,
                    unchanged.unionByName(updates.filter(keep)),
                    idempotency_key,
                )

    return foreach_batch(aggregates, checkpoint, upsert).outputMode("update")
