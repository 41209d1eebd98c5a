"""Export lines that match no rule as timestamped gzip text files per layout, for triage.

Each record is a JSON object keyed by field name, plus ``_model`` (the layout), ``_file_name`` and
``_service``. Files are ``PREFIX/LAYOUT/STAMP/LAYOUT_nomatch_STAMP-SSSS-of-NNNN.txt.gz``. When
needed to avoid collisions between launches, a launch ID follows the timestamp as ``_LAUNCH``.
"""

from __future__ import annotations

import gzip
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.syntax import literal
from logweir.operators.formats import FormatRegistry, Layout
from logweir.operators.frames import extend, pin
from logweir.operators.parse import field_names, field_values, with_layout_index
from logweir.sinks.gzip_text import write_gzip_text
from logweir.sinks.versioned import IdempotencyKey
from logweir.sources.log_files import find_files, read_log_files
from logweir.storage import Storage, escape_glob

STAMP_FORMAT = "%Y%m%d-%H%M%S"


def record_text_expr(formats: FormatRegistry, **extra_fields: str) -> str:
    """Build SQL that serializes a tokenized, classified line and any extra fields as JSON."""
    metadata = {
        "_model": "layout",
        "_file_name": "file_name",
        "_service": "service",
        **extra_fields,
    }
    names_expr = f"concat({field_names(formats)}, {literal(list(metadata))})"
    values_expr = (
        f"concat({field_values(formats)}, array({', '.join(metadata.values())}))"
    )
    return f"to_json(map_from_arrays({names_expr}, {values_expr}))"


def read_records(files: DataFrame, formats: FormatRegistry) -> DataFrame:
    """Read the listed export files as tokenized lines with their source ``folder``."""
    record_expr = "from_json(line, 'map<string, string>', map('mode', 'FAILFAST'))"
    records = pin(read_log_files(files), record=record_expr).selectExpr(
        "record",
        "record['_model'] AS layout",
        "record['_file_name'] AS file_name",
        "substring_index(substring_index(uri, '/', -3), '/', 2) AS folder",
    )
    names_expr = formats.constant(_get_field_names_by_position, "array<string>")
    # A key lookup scans the whole map, so try the field's expected position first.
    value_expr = (
        "if(get(map_keys(record), at) = name, map_values(record)[at], record[name])"
    )
    tokens_expr = f"transform({names_expr}, (name, at) -> coalesce({value_expr}, ''))"
    return pin(with_layout_index(records, formats), tokens=tokens_expr).drop("record")


class UnclassifiedExport:
    """An export of unclassified lines under a prefix, with ``shards`` files per layout and write."""

    def __init__(self, spark: SparkSession, prefix: str, shards: int = 1):
        if shards < 1:
            raise ValueError("an export needs at least one shard")
        self.spark = spark
        self.prefix = str(prefix).rstrip("/")
        self.shards = shards
        self._storage = Storage(spark, self.prefix)

    def write(
        self,
        classified: DataFrame,
        formats: FormatRegistry,
        run_time: datetime,
        step: IdempotencyKey | None = None,
    ) -> None:
        """Export tokenized, classified lines; see ``write_records``."""
        self.write_records(
            extend(classified, text=record_text_expr(formats)), run_time, step
        )

    def write_records(
        self, records: DataFrame, run_time: datetime, step: IdempotencyKey | None
    ) -> None:
        """Export rows of ``layout`` and ``text``. No folder is created for a layout without rows.

        Writes never overwrite each other's files. A retry with the same idempotency key reuses the
        first attempt's timestamp and adds only the missing files.
        """
        timestamp = self._stamp(run_time, step)
        launch_id = step.name if step else uuid.uuid4().hex[:12]
        with self._storage.staging_folder(self.prefix) as staging:
            root_expr = literal(self._storage.qualified(staging))
            path_expr = f"concat_ws('/', {root_expr}, layout, pmod(xxhash64(text), {self.shards}))"
            write_gzip_text(records.selectExpr(f"{path_expr} AS path", "text"))
            for folder in self._storage.glob(f"{escape_glob(staging)}/*"):
                self._publish(
                    folder, timestamp, launch_id, may_drop_launch=step is None
                )

    def files(self, run_time: datetime | None = None) -> DataFrame:
        """List each export file's ``path`` and ``size``, optionally filtered by ``run_time``."""
        timestamp_glob = run_time.strftime(STAMP_FORMAT) if run_time else "*"
        return find_files(self.spark, [f"{self.prefix}/*/{timestamp_glob}/*.txt.gz"])

    def read(
        self, formats: FormatRegistry, run_time: datetime | None = None
    ) -> DataFrame:
        """Read exported records, optionally filtered by ``run_time``; see ``read_records``."""
        return read_records(self.files(run_time), formats)

    def _stamp(self, run_time: datetime, step: IdempotencyKey | None) -> str:
        timestamp = run_time.strftime(STAMP_FORMAT)
        if step is None:
            return timestamp
        marker_path = f"{self.prefix}/_stamps/{step.name}"
        return (
            timestamp
            if self._storage.write_text(marker_path, timestamp)
            else self._storage.read_text(marker_path)
        )

    def _publish(
        self, staged_folder: str, timestamp: str, launch_id: str, may_drop_launch: bool
    ) -> None:
        layout = staged_folder.rpartition("/")[2]
        stem = f"{self.prefix}/{layout}/{timestamp}/{layout}_nomatch_{timestamp}"
        suffixes = [
            f"-{shard:04d}-of-{self.shards:04d}.txt.gz" for shard in range(self.shards)
        ]
        for shard, suffix in enumerate(suffixes):
            if not self._storage.exists(f"{staged_folder}/{shard}"):
                self._storage.write_bytes(
                    f"{staged_folder}/{shard}", gzip.compress(b"")
                )
            self._storage.move(
                f"{staged_folder}/{shard}", f"{stem}_{launch_id}{suffix}"
            )
        # Each launch publishes its files before checking for others, so at most one drops its ID.
        if (
            may_drop_launch
            and len(self._storage.glob(f"{escape_glob(stem)}*")) == self.shards
        ):
            for suffix in suffixes:
                self._storage.move(f"{stem}_{launch_id}{suffix}", f"{stem}{suffix}")


def _get_field_names_by_position(layout: Layout) -> list[str | None]:
    names_by_position = {position: name for name, position in layout.positions.items()}
    return [names_by_position.get(position) for position in range(layout.width)]
