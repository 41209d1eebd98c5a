"""List and read gzip log files of any name and size on executors. Listings are DataFrames."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from logweir.session import checkpointed, get_shuffle_partitions
from logweir.sources.gzip_bytes import decompress_objects
from logweir.storage import Storage
from logweir.task_files import TaskFileSystem

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_COLUMNS = {"path": "string", "size": "bigint"}

# Sizes are in compressed bytes; the decompressed text is about ten times as large.
SMALL_OBJECT_BYTES = 1 << 20
TASK_BYTES = 32 << 20
OPEN_COST_BYTES = 64 << 10

_TRIM_CHARS = "".join(map(chr, range(0x21)))
_ENTRIES_PER_TASK = 200
_FILES_SCHEMA = pa.schema({"path": pa.string(), "size": pa.int64()})

PathToUri = Callable[[str], str]
_FileListing = Iterator[tuple[str, int | None]]


def parse_input_list(input_list: str | None) -> list[str]:
    """Split a comma-separated list into trimmed, non-empty entries, keeping duplicates."""
    entries = (entry.strip(_TRIM_CHARS) for entry in (input_list or "").split(","))
    return [entry for entry in entries if entry]


def find_files(spark: SparkSession, entries: Sequence[str]) -> DataFrame:
    """Return the ``path`` and ``size`` of each matching file, once per entry that matches it.

    Only ``*`` and ``?`` are wildcards. A glob may match nothing, but a literal path must be a file.
    """
    files = checkpointed(
        _resolve_paths(_create_paths_df(spark, entries), _list_entry_files)
    )
    if missing_path := files.filter("size IS NULL").selectExpr("min(path)").first()[0]:
        raise FileNotFoundError(
            f"the input list names {missing_path}, which is no file"
        )
    return files


def list_files_recursive(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` and ``size`` of all files under a folder."""
    children = _resolve_paths(
        _create_paths_df(spark, [f"{folder.rstrip('/')}/*"]), _matches
    )
    return checkpointed(
        _resolve_paths(
            children.repartition(get_shuffle_partitions(spark), "path"), _walk_files
        )
    )


def own_uri(path: str) -> str:
    """Build the SQL for the URI of a file read in place: its path without any ``file:`` prefix."""
    return f"if(startswith({path}, 'file:'), substr({path}, 6), {path})"


def read_log_files(
    files: DataFrame, path_to_uri: PathToUri = own_uri, strict: bool = True
) -> DataFrame:
    """Read the listed files with ``gzip_bytes.decompress_objects``, regardless of their names.

    When the files are copies, ``path_to_uri`` maps the SQL expression for a file's path to the
    expression for its original URI.
    """
    file_count, total_bytes = files.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    tasks_by_size = math.ceil((total_bytes + file_count * OPEN_COST_BYTES) / TASK_BYTES)
    num_tasks = max(
        1,
        tasks_by_size,
        min(file_count, files.sparkSession.sparkContext.defaultParallelism),
    )
    objects = files.repartition(num_tasks, "path").selectExpr(
        f"{path_to_uri('path')} AS uri", "*"
    )
    return decompress_and_rebalance(objects, "size", total_bytes, strict)


def decompress_and_rebalance(
    objects: DataFrame, size: str, total_bytes: int, strict: bool = False
) -> DataFrame:
    """Apply ``gzip_bytes.decompress_objects`` and repartition only the lines of large objects.

    Gzip is not splittable, so a single task decompresses each object, but a shuffle parallelises
    the far more expensive parsing. An object is large if its ``size`` exceeds ``TASK_BYTES``, or
    half of one shuffle partition's share of ``total_bytes`` (at least ``SMALL_OBJECT_BYTES``).
    """
    num_partitions = get_shuffle_partitions(objects.sparkSession)
    threshold = min(
        max(total_bytes // (2 * num_partitions), SMALL_OBJECT_BYTES), TASK_BYTES
    )
    if total_bytes <= threshold:
        return decompress_objects(objects, strict)
    small = objects.filter(f"{size} <= {threshold}")
    large = objects.filter(f"{size} > {threshold}")
    return decompress_objects(small, strict).union(
        decompress_objects(large, strict).repartition(num_partitions)
    )


def _create_paths_df(spark: SparkSession, entries: Sequence[str]) -> DataFrame:
    qualify = Storage(spark, "/").qualified
    paths = [
        entry if ":/" in entry.partition("/")[0] + "/" else qualify(entry)
        for entry in entries
    ]
    paths = sorted(path.replace("file:///", "file:/", 1) for path in paths)
    table = pa.table([paths, [None] * len(paths)], schema=_FILES_SCHEMA)
    return spark.createDataFrame(table).repartition(len(paths) // _ENTRIES_PER_TASK + 1)


def _resolve_paths(
    paths: DataFrame, find: Callable[[TaskFileSystem, str, int | None], _FileListing]
) -> DataFrame:
    return paths.mapInArrow(
        partial(_resolve_path_batches, find=find), "path string, size bigint"
    )


def _resolve_path_batches(
    batches: Iterator[pa.RecordBatch], find: Callable
) -> Iterator[pa.RecordBatch]:
    filesystem = TaskFileSystem()
    rows = (row for batch in batches for row in batch.sort_by("path").to_pylist())
    matches = (
        match for row in rows for match in find(filesystem, row["path"], row["size"])
    )
    while chunk := list(islice(matches, 10_000)):
        yield pa.record_batch(list(zip(*chunk)), schema=_FILES_SCHEMA)


def _matches(files: TaskFileSystem, pattern: str, _: int | None = None) -> _FileListing:
    """Return the path and size of each glob match; the size is None for folders."""
    return ((path, info.size) for path, info in files.glob(pattern))


def _list_entry_files(files: TaskFileSystem, entry: str, _: int | None) -> _FileListing:
    """List the files matching an entry. A literal path that is not a file gets a size of None."""
    if "*" in entry or "?" in entry:
        return (
            (path, size) for path, size in _matches(files, entry) if size is not None
        )
    return iter([next(_matches(files, entry), (entry, None))])


def _walk_files(files: TaskFileSystem, path: str, size: int | None) -> _FileListing:
    if size is not None:
        return iter([(path, size)])
    return ((file, info.size) for file, info in files.walk(path))
