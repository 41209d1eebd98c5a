"""Read layouts, each stored as a JSON file of field positions."""

from __future__ import annotations

from pyspark.sql import SparkSession

from logweir.operators.formats import FormatRegistry, Layout
from logweir.operators.mappers import BUILT_IN_MAPPERS
from logweir.storage import Storage

# These layouts are tab-separated because their fields may contain spaces.
TAB_SEPARATED_LAYOUTS = ("cloudfront_legacy", "raiway")


def read_layout_files(spark: SparkSession, folder: str) -> FormatRegistry:
    """Load the built-in layouts that have a ``LAYOUT_model.json`` in the folder."""
    storage = Storage(spark, folder)
    layouts = []
    for name in BUILT_IN_MAPPERS:
        file = f"{folder.rstrip('/')}/{name}_model.json"
        if storage.exists(file):
            delimiter = "tab" if name in TAB_SEPARATED_LAYOUTS else "whitespace"
            layouts.append(Layout.from_json(name, delimiter, storage.read_text(file)))
    return FormatRegistry(tuple(layouts))
