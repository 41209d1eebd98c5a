"""An isolated workspace for running jobs on a data directory without affecting production data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from logweir.plans.ingest import Outputs, warehouse_path
from logweir.session import new_work_folder
from logweir.sinks.warehouse import Warehouse
from logweir.sources.data_folder import DataFolder

# Fixed load timestamp, so that results are comparable across trial runs.
RUN_TIME = datetime(2025, 4, 2, 6)
PROJECT = "trial"


class Workspace:
    """An input data directory paired with a new output directory on shared storage."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data = DataFolder(spark, data_dir)
        self.root = new_work_folder(spark, "trial")
        self.export_prefix = f"{self.root}/unclassified"

    def new_warehouse(self, project: str = PROJECT, filled: bool = False) -> Warehouse:
        """Create a warehouse of the target tables, seeded with stored requests if ``filled``."""
        path = warehouse_path(self.root, project)
        warehouse = Warehouse.create(self.spark, path, self.data.target_tables)
        if filled:
            warehouse.store.append(self.data.requests)
        return warehouse

    def new_outputs(self, filled: bool = False) -> Outputs:
        """Create a warehouse and return it with the other output sinks for a load."""
        self.new_warehouse(filled=filled)
        return Outputs.of_project(self.spark, self.root, PROJECT, self.export_prefix)
