"""Shared helpers for reading, normalising and partitioning corpus tables."""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.operators.frames import estimate_size_bytes, summarise

TEXT_EXPR = "coalesce(CAST(text AS STRING), '')"

# Spark tracks every map/reduce task pair in a shuffle, so groups share tasks above this limit.
MAX_TASKS = 50_000
BATCH_BYTES = 4 << 20

# Minimum amount of text that justifies the overhead of a separate task.
_MIN_TASK_BYTES = 256 << 10
_SMALL_TABLE_BYTES = 32 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def select_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and any ``extra_exprs``.

    Null text becomes an empty string, and malformed UTF-8 is replaced with U+FFFD.
    """
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"make_valid_utf8({TEXT_EXPR}) AS text",
        *extra_exprs,
    )


class TableSize(NamedTuple):
    """Row count, total text bytes and non-empty partition count of a text table."""

    rows: int
    bytes: int
    partitions: int

    @classmethod
    def of(cls, docs: DataFrame) -> TableSize:
        """Compute the table's size statistics in a single scan."""
        row_sizes = docs.selectExpr(
            "spark_partition_id() AS part", f"octet_length({TEXT_EXPR}) AS size"
        )
        partition_stats = summarise(
            row_sizes, ["part"], rows="count(*)", size="sum(size)"
        )
        totals = partition_stats.selectExpr(
            "sum(rows)", "sum(size)", "count(*)"
        ).first()
        return cls(*(total or 0 for total in totals))

    def tasks(self, spark: SparkSession, task_bytes: float = math.inf) -> int:
        """Return enough tasks to use all cores, size permitting, with up to ``task_bytes`` each."""
        parallelism = min(
            spark.sparkContext.defaultParallelism, self.bytes // _MIN_TASK_BYTES
        )
        return max(1, parallelism, math.ceil(self.bytes / task_bytes))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at ``BATCH_BYTES`` for the rest of the session.

    At Spark's default of 64 MB, each worker's JVM and Python buffers use hundreds of megabytes of
    off-heap memory, which idle workers do not release.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def repartition_if_small(texts: DataFrame) -> DataFrame:
    """Repartition a small table if it has so few partitions that most cores would be idle."""
    if estimate_size_bytes(texts) > _SMALL_TABLE_BYTES:
        return texts
    size = TableSize.of(texts)
    num_tasks = size.tasks(texts.sparkSession)
    return texts.repartition(num_tasks) if 2 * size.partitions <= num_tasks else texts


def coalesce_small_partitions(texts: DataFrame, task_bytes: int) -> DataFrame:
    """Coalesce small partitions, without a shuffle, for work whose cost amortises over a task."""
    return repartition_if_small(texts).coalesce(
        TableSize.of(texts).tasks(texts.sparkSession, task_bytes)
    )


def repartition_by_group(rows: DataFrame, number: str, count: int) -> DataFrame:
    """Repartition by the group id column ``number``, with one partition per group.

    If ``count`` exceeds ``MAX_TASKS``, the groups are spread evenly over ``MAX_TASKS`` partitions.
    """
    return rows.repartitionById(min(count, MAX_TASKS), number)


def constant_array(values: Iterable[int]) -> Column:
    """Build a bigint array that is sent to Spark in one call and then constant-folded."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
