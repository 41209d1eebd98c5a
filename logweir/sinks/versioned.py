"""Partitioned Parquet tables with atomic commits, using the write-audit-publish pattern.

Spark's append and overwrite modes expose partial data when a job fails. Here every write goes to
a new batch folder, and only becomes visible once a small commit marker references it::

    TABLE/data/batch=ID/PARTITION=VALUE/.../part-*.parquet
    TABLE/commits/NAME.json

Each marker has a unique name and lists only the folders that its commit adds and retires, so any
number of jobs can append concurrently. No data is overwritten or deleted, so a job can read and
rewrite a table in one query, and a failure at any point before the commit leaves it unchanged.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from logweir.operators.frames import collect_at_most, create_literal_df
from logweir.schema import to_ddl
from logweir.session import setting
from logweir.storage import Storage, bulk_listing, escape_glob

MAX_PARTITIONS = 1_000_000

# Data folders relative to TABLE/data, such as "batch=3f2a/day=2025-03-28".
Folders = frozenset[str]
Partition = tuple[str, ...]


class IdempotencyKey(NamedTuple):
    """A writer ID and sequence number identifying a write. A table commits each key at most once."""

    writer: str
    number: int = 0

    @classmethod
    def of(cls, *components: object) -> IdempotencyKey:
        """Derive a deterministic key by hashing the given components."""
        return cls(hashlib.sha256(repr(components).encode()).hexdigest()[:16])

    @property
    def name(self) -> str:
        """The key, encoded for use in a file name."""
        return f"{quote(self.writer, safe='')}.{self.number}"


class ConcurrentRewriteError(RuntimeError):
    """Another job is replacing, or has replaced, rows that this one was rewriting."""


def partition_of(folder: str) -> Partition:
    """Parse the partition values of a data folder as strings."""
    return tuple(
        unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:]
    )


def write_partitioned(
    rebalanced: DataFrame, partition_by: Sequence[str], folder: str
) -> None:
    """Write rebalanced rows as Parquet: one file for a small partition, many for a skewed one."""
    # Task cost is dominated by the number of files opened, so even small writes need every core.
    min_partition_size_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    with setting(rebalanced.sparkSession, min_partition_size_key, "16k"):
        rebalanced.write.partitionBy(*partition_by).parquet(folder)


class VersionedTable:
    """A versioned Parquet table at ``path``. It reads as empty until its first commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        partition_by: Sequence[str],
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.columns = dict(columns)
        self.partition_by = tuple(partition_by)
        self._storage = Storage(spark, self.path)

    def folders(
        self, partition_filter: Callable[[Partition], bool] = lambda partition: True
    ) -> Folders:
        """Return the active (committed and not retired) folders that match ``partition_filter``."""
        markers = self._storage.read_notes(f"{self.path}/commits").values()
        added = {folder for marker in markers for folder in marker["added"]}
        active = added.difference(*(marker["retired"] for marker in markers))
        return frozenset(
            folder for folder in active if partition_filter(partition_of(folder))
        )

    def folders_of(self, rows: DataFrame, among: Folders | None = None) -> Folders:
        """Filter ``among`` (default: all active folders) to the partitions present in ``rows``."""
        candidates = self.folders() if among is None else among
        if not candidates:
            return candidates
        partition_values = rows.selectExpr(
            *(f"string({column})" for column in self.partition_by)
        ).distinct()
        affected_partitions = set(
            map(tuple, collect_at_most(partition_values, MAX_PARTITIONS, "partitions"))
        )
        return frozenset(
            folder
            for folder in candidates
            if partition_of(folder) in affected_partitions
        )

    def has_taken(self, step: IdempotencyKey | None) -> bool:
        """Return whether a commit already exists for this idempotency key."""
        return step is not None and self._storage.exists(
            f"{self.path}/commits/{step.name}.json"
        )

    def read(self, folders: Folders | None = None) -> DataFrame:
        """Read a snapshot of ``folders`` (default: all active), unaffected by later commits."""
        folders = self.folders() if folders is None else folders
        if not folders:
            return create_literal_df(self.spark, [], to_ddl(self.columns))
        reader = self.spark.read.schema(to_ddl({**self.columns, "batch": "string"}))
        with bulk_listing(self.spark, len(folders)):
            rows = reader.option("basePath", f"{self.path}/data").parquet(
                *map(escape_glob, self.paths_of(folders))
            )
        return rows.selectExpr(*self.columns)

    def stage(self, rows: DataFrame, order: Sequence[str] = ()) -> Folders:
        """Write rows to a new uncommitted batch, sorting each file by ``order`` if given."""
        batch = _new_batch_folder_name()
        rebalanced = rows.selectExpr(*self.columns).hint(
            "rebalance", *self.partition_by
        )
        if order:
            rebalanced = rebalanced.sortWithinPartitions(*self.partition_by, *order)
        write_partitioned(rebalanced, self.partition_by, f"{self.path}/data/{batch}")
        return self._written(batch)

    def stage_folder(self, folder: str) -> Folders:
        """Move a folder with the table's partitioning, if it exists, into an uncommitted batch."""
        batch = _new_batch_folder_name()
        if self._storage.exists(folder):
            self._storage.move(folder, f"{self.path}/data/{batch}")
        return self._written(batch)

    def commit(
        self,
        staged: Folders = frozenset(),
        retired: Folders = frozenset(),
        step: IdempotencyKey | None = None,
    ) -> None:
        """Atomically add ``staged`` and remove ``retired``, unless ``step`` is already committed."""
        if self.has_taken(step):
            return
        commit_id = step.name if step else uuid.uuid4().hex
        marker = json.dumps(
            {"name": commit_id, "added": sorted(staged), "retired": sorted(retired)}
        )
        if not retired:
            self._storage.write_text(f"{self.path}/commits/{commit_id}.json", marker)
            return
        # Write the claim first, so at least one of two concurrent rewrites detects the conflict.
        with self._storage.temporary_note(f"{self.path}/claims", marker):
            for claim_file, claim in self._storage.read_notes(
                f"{self.path}/claims"
            ).items():
                if claim["name"] != commit_id and retired.intersection(
                    claim["retired"]
                ):
                    raise ConcurrentRewriteError(
                        f"another job has claimed the same rows in {claim_file}"
                    )
            if not retired <= self.folders():
                raise ConcurrentRewriteError(
                    f"{self.path} was rewritten meanwhile; run the job again"
                )
            self._storage.write_text(f"{self.path}/commits/{commit_id}.json", marker)

    def append(self, rows: DataFrame, step: IdempotencyKey | None = None) -> None:
        """Append rows in a single commit."""
        self.replace(frozenset(), rows, step)

    def replace(
        self, folders: Folders, rows: DataFrame, step: IdempotencyKey | None = None
    ) -> None:
        """Atomically replace the given folders with ``rows``, preserving concurrent appends."""
        if not self.has_taken(step):
            self.commit(self.stage(rows), folders, step)

    def unused_folders(self) -> Folders:
        """Return retired or uncommitted folders. Only purge them while no job is running."""
        return self._written("batch=*") - self.folders()

    def unused_paths(self) -> list[str]:
        """Return the full paths of ``unused_folders``."""
        return self.paths_of(self.unused_folders())

    def paths_of(self, folders: Folders) -> list[str]:
        """Return the sorted full paths of the given data folders."""
        return sorted(f"{self.path}/data/{folder}" for folder in folders)

    def _written(self, batch_glob: str) -> Folders:
        segments = [batch_glob, *(f"{column}=*" for column in self.partition_by)]
        paths = self._storage.glob(
            f"{escape_glob(self.path)}/data/{'/'.join(segments)}"
        )
        return frozenset("/".join(path.split("/")[-len(segments) :]) for path in paths)


def _new_batch_folder_name() -> str:
    return f"batch={uuid.uuid4().hex[:16]}"
