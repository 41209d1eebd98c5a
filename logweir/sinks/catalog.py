"""Append loads to existing Spark catalog tables, regardless of table format."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession

from logweir.functions.syntax import identifier
from logweir.schema import CANONICAL_COLUMNS, to_ddl
from logweir.sinks.versioned import IdempotencyKey
from logweir.storage import Storage, escape_glob


class CatalogTables:
    """A sink for one-off loads into the tables of a catalog's ``it_*_logs`` schemas.

    Each table is appended to independently, so unlike with a ``Warehouse``, loads are not atomic
    across tables. Resumed and streaming loads are not supported.
    """

    def __init__(self, spark: SparkSession, catalog: str):
        self.spark = spark
        self._names = {}
        schemas = spark.sql(f"SHOW SCHEMAS IN {identifier(catalog)} LIKE 'it_*_logs'")
        for schema in schemas.collect():
            tables = spark.sql(
                f"SHOW TABLES IN {identifier(catalog, schema.namespace)}"
            )
            for table in tables.filter("NOT isTemporary").collect():
                name_parts = (schema.namespace, table.tableName)
                self._names[".".join(name_parts)] = identifier(catalog, *name_parts)
        self.tables = {
            key: spark.table(name).columns for key, name in self._names.items()
        }

    def append_folder(self, folder: str, step: IdempotencyKey | None = None) -> None:
        """Append records from a folder partitioned by table, dropping columns the target lacks."""
        if step is not None:
            raise ValueError(
                "catalog tables cannot record steps; load into a Warehouse instead"
            )
        table_paths = Storage(self.spark, folder).glob(
            f"{escape_glob(folder)}/dataset=*/table_name=*"
        )
        for table_path in table_paths:
            name_parts = (
                unquote(segment.partition("=")[2])
                for segment in table_path.split("/")[-2:]
            )
            self._insert(".".join(name_parts), table_path)

    def _insert(self, destination: str, folder: str) -> None:
        rows = self.spark.read.schema(to_ddl(CANONICAL_COLUMNS)).parquet(
            escape_glob(folder)
        )
        select_exprs = (
            name if name in rows.columns else "NULL"
            for name in self.tables[destination]
        )
        rows.selectExpr(*select_exprs).write.insertInto(self._names[destination])
