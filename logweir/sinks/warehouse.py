"""A project's warehouse: one table per CDN and service, partitioned by day."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.syntax import is_in
from logweir.operators.frames import extend
from logweir.schema import CANONICAL_COLUMNS, LOAD_COLUMNS, STORED_COLUMNS
from logweir.sinks.versioned import (
    Folders,
    IdempotencyKey,
    VersionedTable,
    partition_of,
)
from logweir.storage import Storage

DESTINATION_EXPR = "concat(dataset, '.', table_name)"
PARTITION_COLUMNS = ("dataset", "table_name", "date_start")


class MissingTableError(LookupError):
    """The requested table or warehouse does not exist. Loads never create either."""


def request_store(spark: SparkSession, path: str) -> VersionedTable:
    """Return the store of all requests, partitioned by destination table and day."""
    return VersionedTable(spark, path, STORED_COLUMNS, PARTITION_COLUMNS)


def project_folder(root: str, project: str) -> str:
    """Return the folder for a project's warehouse and auxiliary tables.

    The project name is URL-encoded to prevent path traversal outside ``root``.
    """
    return f"{str(root).rstrip('/')}/project-{quote(project, safe='')}"


class Warehouse:
    """An existing warehouse.

    All tables share one store, so a single Spark job writes to any number of them and a single
    commit publishes a load atomically across all of them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.store = request_store(spark, path)
        self._storage = Storage(spark, path)
        if not self._storage.exists(f"{self.store.path}/tables/created.json"):
            raise MissingTableError(f"there is no warehouse at {path}")

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, tables: Mapping[str, Sequence[str]]
    ) -> Warehouse:
        """Create a warehouse of empty tables, given as ``{"dataset.table": canonical columns}``."""
        schemas_json = json.dumps(_merge_table_columns({}, tables))
        if not Storage(spark, path).write_text(
            f"{path}/tables/created.json", schemas_json
        ):
            raise FileExistsError(f"there is a warehouse at {path} already")
        return cls(spark, path)

    @property
    def tables(self) -> dict[str, list[str]]:
        """The columns of each table, keyed by ``dataset.table``."""
        return reduce(
            _merge_table_columns,
            self._storage.read_notes(f"{self.store.path}/tables").values(),
            {},
        )

    def declare(self, tables: Mapping[str, Sequence[str]]) -> None:
        """Add tables or columns without rewriting data. New columns are null for existing rows."""
        schema_path = f"{self.store.path}/tables/{uuid.uuid4().hex}.json"
        self._storage.write_text(
            schema_path, json.dumps(_merge_table_columns({}, tables))
        )

    def read(self, folders: Folders | None = None) -> DataFrame:
        """Read all tables with a ``destination`` column. Columns that a table lacks are null."""
        return extend(self.store.read(folders), destination=DESTINATION_EXPR)

    def table(self, destination: str) -> DataFrame:
        """Read one table, selecting only its declared columns."""
        tables = self.tables
        if destination not in tables:
            raise MissingTableError(f"there is no table {destination}")
        folders = self.store.folders(
            lambda partition: ".".join(partition[:2]) == destination
        )
        return self.store.read(folders).selectExpr(*tables[destination])

    def conform(self, records: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Conform records to their ``destination`` schema, nulling columns that it lacks."""
        return conform_to_table_schemas(records, self.tables, *passthrough_columns)

    def stage(self, records: DataFrame) -> Folders:
        """Write records to their destination tables without committing them."""
        staged = self.store.stage(self.conform(records))
        destinations = {".".join(partition_of(folder)[:2]) for folder in staged}
        if missing_tables := sorted(destinations - self.tables.keys()):
            raise MissingTableError(f"there are no tables {', '.join(missing_tables)}")
        return staged

    def append(self, records: DataFrame, step: IdempotencyKey | None = None) -> None:
        """Append records, which must have ``layout``, ``destination`` and the canonical columns."""
        if not self.store.has_taken(step):
            self.store.commit(self.stage(records), step=step)

    def append_folder(self, folder: str, step: IdempotencyKey | None = None) -> None:
        """Append a folder of conformed records that is already partitioned by table and day."""
        if not self.store.has_taken(step):
            self.store.commit(self.store.stage_folder(folder), step=step)


def conform_to_table_schemas(
    records: DataFrame, tables: Mapping[str, Sequence[str]], *passthrough_columns: str
) -> DataFrame:
    """Project records to the stored schema, nulling columns that their ``destination`` lacks."""

    def build_column_expr(column: str) -> str:
        tables_without_column = [
            name for name, columns in tables.items() if column not in columns
        ]
        return f"if({is_in('destination', tables_without_column)}, NULL, {column}) AS {column}"

    return records.selectExpr(
        "layout",
        "substring_index(destination, '.', 1) AS dataset",
        "substr(destination, instr(destination, '.') + 1) AS table_name",
        *map(build_column_expr, CANONICAL_COLUMNS),
        *passthrough_columns,
    )


def _merge_table_columns(
    tables: Mapping[str, Sequence[str]], additions: Mapping[str, Sequence[str]]
) -> dict[str, Sequence[str]]:
    merged = dict(tables)
    for name, columns in additions.items():
        merged_columns = {*LOAD_COLUMNS, *tables.get(name, ()), *columns}
        merged[name] = [
            column for column in CANONICAL_COLUMNS if column in merged_columns
        ]
    return merged
