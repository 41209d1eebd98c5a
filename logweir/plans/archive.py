"""Compact many small raw objects into a few compressed files from which each can be restored."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.syntax import is_in
from logweir.operators.formats import FormatRegistry
from logweir.operators.frames import extend, summarise
from logweir.operators.joins import join_objects
from logweir.operators.parse import with_layout
from logweir.session import checkpointed, setting
from logweir.sinks.versioned import VersionedTable

_PARTITION_EXPRS = {
    "cdn": "coalesce(layout, 'unknown')",
    "day": "coalesce(string(arrival_date), 'unlisted')",
}
_LINE_COLUMNS = {"uri": "string", "line_no": "bigint", "line": "string"}
_MANIFEST_AGGREGATES = {
    "line_count": "count(*)",
    "text_bytes": "sum(octet_length(line) + 1)",
    "checksum": r"sum(crc32(binary(concat(line_no, '\t', line))))",
}
_MANIFEST_ENTRY_COLUMNS = {"uri": "string", "layout": "string", "arrival_date": "date"}


class CorruptArchiveError(RuntimeError):
    """The staged lines do not match the source lines and were not committed."""


class Archive:
    """Raw lines partitioned by CDN and arrival date, with a manifest of per-object statistics."""

    def __init__(self, spark: SparkSession, path: str):
        partitions = dict.fromkeys(_PARTITION_EXPRS, "string")
        stats = dict.fromkeys(_MANIFEST_AGGREGATES, "bigint")
        self.lines = VersionedTable(
            spark, f"{path}/lines", _LINE_COLUMNS | partitions, list(partitions)
        )
        self.manifest = VersionedTable(
            spark, f"{path}/manifest", _MANIFEST_ENTRY_COLUMNS | stats, []
        )

    def add(
        self, lines: DataFrame, objects: DataFrame, formats: FormatRegistry
    ) -> None:
        """Archive the listed and unlisted objects that are not yet in the manifest.

        Source objects are left in place. Staged lines are read back and validated before the
        commit. A retry after an interruption completes the manifest without rewriting the lines.
        """
        source_stats = summarise(lines, ["uri"], **_MANIFEST_AGGREGATES)
        arrivals = objects.selectExpr("uri", "date(arrived_at) AS arrival_date")
        all_objects = with_layout(
            arrivals.join(source_stats, "uri", "full").fillna(0), formats
        )
        pending = checkpointed(
            extend(
                all_objects.join(self.manifest.read(), "uri", "left_anti"),
                **_PARTITION_EXPRS,
            )
        )
        existing_folders = self.lines.folders_of(pending)
        missing = pending.join(
            self.lines.read(existing_folders).select("uri").distinct(),
            "uri",
            "left_anti",
        )
        with setting(lines.sparkSession, "spark.sql.parquet.compression.codec", "zstd"):
            lines_to_archive = join_objects(
                lines, missing.select("uri", *_PARTITION_EXPRS)
            )
            staged = self.lines.stage(lines_to_archive, order=["uri", "line_no"])

        archived_stats = summarise(
            self.lines.read(staged | existing_folders), ["uri"], **_MANIFEST_AGGREGATES
        )
        entries = checkpointed(
            pending.select(*_MANIFEST_ENTRY_COLUMNS)
            .join(archived_stats, "uri", "left")
            .fillna(0)
        )
        if mismatch := entries.subtract(pending.select(*entries.columns)).first():
            raise CorruptArchiveError(
                f"the archived lines of {mismatch.uri} differ from the original"
            )
        self.lines.commit(staged)
        self.manifest.append(entries)

    def restore(self, uris: Collection[str]) -> DataFrame:
        """Return the lines of the given objects, scanning only their partitions (sorted by URI)."""
        uri_filter = is_in("uri", sorted(uris))
        partitions = extend(self.manifest.read().filter(uri_filter), **_PARTITION_EXPRS)
        return (
            self.lines.read(self.lines.folders_of(partitions))
            .filter(uri_filter)
            .select(*_LINE_COLUMNS)
        )
