"""Write lines to gzip files at explicit paths, compressing in parallel even for a single file."""

from __future__ import annotations

import gzip
import sys
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from logweir.session import checkpointed, small_arrow_batches
from logweir.task_files import TaskFileSystem

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_gzip_text(lines: DataFrame) -> DataFrame:
    """Write each row's ``text`` to its ``path``, and return each file's ``path`` and ``size``.

    Each task compresses its own lines into gzip members. Only the compressed members are shuffled,
    so the task that writes a file just concatenates them.
    """
    encoded_lines = lines.selectExpr("path", r"binary(concat(text, '\n')) AS text")
    members = encoded_lines.mapInArrow(_pack, "path string, member binary")
    sorted_members = members.repartition("path").sortWithinPartitions("path")
    with small_arrow_batches(lines.sparkSession):
        return checkpointed(
            sorted_members.mapInArrow(_write, "path string, size bigint")
        )


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines_by_path = (
            pa.table(batch)
            .group_by("path", use_threads=False)
            .aggregate([("text", "list")])
        )
        payloads = pc.binary_join(
            lines_by_path["text_list"], pa.scalar(b"", batch["text"].type)
        )
        members = [
            gzip.compress(payload.as_buffer(), compresslevel=1) for payload in payloads
        ]
        yield pa.record_batch(
            {"path": lines_by_path["path"].combine_chunks(), "member": members}
        )


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    filesystem, sizes = TaskFileSystem(), {}
    rows = (row for batch in batches for row in batch.to_pylist())
    for path, members in groupby(rows, key=itemgetter("path")):
        sizes[path] = filesystem.write(path, map(itemgetter("member"), members))
    if sizes:
        yield pa.record_batch({"path": list(sizes), "size": list(sizes.values())})
