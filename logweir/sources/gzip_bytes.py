"""Validate and decompress gzip objects, given by ``uri`` and either their ``content`` or a ``path``.

Spark has no gzip function, so this runs in Python workers. Objects are decompressed in chunks and
split into lines by Arrow, and no task buffers more than ``MAX_BUFFER_BYTES`` of one object's text.
"""

from __future__ import annotations

import codecs
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from logweir.task_files import TaskFileSystem

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CORRUPTION_TYPES = ("not_gzip", "damaged")
MAX_BUFFER_BYTES = 64 << 20

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSED_CHUNK_BYTES = 16 << 10
_READ_BYTES = 1 << 20
_TEXT_BYTES_PER_BATCH = 4 << 20

_VERIFICATION_SCHEMA = pa.schema(
    {
        "uri": pa.string(),
        "status": pa.string(),
        "stored_bytes": pa.int64(),
        "text_bytes": pa.int64(),
        "valid_utf8": pa.bool_(),
    }
)
_LINES_SCHEMA = pa.schema(
    {
        "uri": pa.string(),
        "line_no": pa.int64(),
        "line": pa.string(),
        "damage": pa.string(),
        "stored_bytes": pa.int64(),
    }
)

_Opener = Callable[[], pa.NativeFile]


class _InvalidGzipError(Exception):
    """Raised when an object is not valid gzip; the argument is one of ``CORRUPTION_TYPES``."""


def verify_objects(objects: DataFrame) -> DataFrame:
    """Return each object's ``status`` (not_gzip, damaged, empty, ok), sizes and UTF-8 validity."""
    schema = "uri string, status string, stored_bytes bigint, text_bytes bigint, valid_utf8 boolean"
    return objects.mapInArrow(_verify_batches, schema)


def decompress_objects(
    objects: DataFrame, strict: bool = False, held_bytes: int = MAX_BUFFER_BYTES
) -> DataFrame:
    """Decompress every valid object into rows of ``uri``, ``line_no`` (1-based) and ``line``.

    An invalid object yields one row with its ``damage`` and ``stored_bytes`` and no lines, even if
    it is partially readable. If ``strict``, it fails the job unless it is a zero-byte object.
    Lines end at LF, CRLF or CR, and malformed UTF-8 is replaced with U+FFFD.
    """
    schema = (
        "uri string, line_no bigint, line string, damage string, stored_bytes bigint"
    )
    return objects.mapInArrow(
        partial(_decompress_batches, strict=strict, limit=held_bytes), schema
    )


def decompress_lines(objects: DataFrame) -> DataFrame:
    """Return the lines from ``decompress_objects``, dropping the rows for invalid objects."""
    return (
        decompress_objects(objects)
        .filter("damage IS NULL")
        .select("uri", "line_no", "line")
    )


def _iter_objects(
    batch: pa.RecordBatch, filesystem: TaskFileSystem
) -> Iterator[tuple[str, int, _Opener]]:
    uris = batch["uri"].to_pylist()
    if "content" in batch.schema.names:
        for uri, content in zip(uris, batch["content"]):
            yield uri, content.as_buffer().size, partial(
                pa.BufferReader, content.as_buffer()
            )
    else:
        for uri, size, path in zip(
            uris, batch["size"].to_pylist(), batch["path"].to_pylist()
        ):
            yield uri, size, partial(filesystem.open, path)


def _inflate(open_object: _Opener) -> Iterator[bytes]:
    """Decompress concatenated gzip members; unlike ``gzip``, reject any trailing padding."""
    decompressor = None
    with open_object() as stream:
        while block := stream.read(_READ_BYTES):
            if decompressor is None and not block.startswith(_GZIP_MAGIC):
                break
            for start in range(0, len(block), _COMPRESSED_CHUNK_BYTES):
                compressed = block[start : start + _COMPRESSED_CHUNK_BYTES]
                while compressed:
                    if decompressor is None or decompressor.eof:
                        decompressor = zlib.decompressobj(_GZIP_WBITS)
                    try:
                        yield decompressor.decompress(compressed)
                    except zlib.error as error:
                        raise _InvalidGzipError("damaged") from error
                    compressed = decompressor.unused_data
    if decompressor is None or not decompressor.eof:
        raise _InvalidGzipError("damaged" if decompressor else "not_gzip")


def _read_verified_chunks(open_object: _Opener, limit: int) -> Iterable[bytes]:
    """Validate an object, then return its text. Text over ``limit`` bytes is decompressed twice."""
    buffered_chunks, size = [], 0
    for chunk in _inflate(open_object):
        size += len(chunk)
        if size <= limit:
            buffered_chunks.append(chunk)
    return buffered_chunks if size <= limit else _inflate(open_object)


def _align_chunks_to_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Re-chunk the text on line boundaries, never splitting a CRLF pair."""
    buffer = bytearray()
    flush_threshold = _TEXT_BYTES_PER_BATCH
    for chunk in chunks:
        buffer += chunk
        if len(buffer) >= flush_threshold:
            if end := max(buffer.rfind(b"\n"), buffer.rfind(b"\r", 0, -1)) + 1:
                yield bytes(buffer[:end])
                del buffer[:end]
            flush_threshold = 2 * len(buffer) + _TEXT_BYTES_PER_BATCH
    if buffer:
        yield bytes(buffer)


def _iter_numbered_lines(uri: str, chunks: Iterable[bytes]) -> Iterator[pa.RecordBatch]:
    first_line_no = 1
    for chunk in _align_chunks_to_lines(chunks):
        text = chunk.replace(b"\r\n", b"\n").replace(b"\r", b"\n").removesuffix(b"\n")
        lines = pc.split_pattern(pa.array([text.decode(errors="replace")]), "\n").values
        count = len(lines)
        null_error_columns = pa.nulls(count, pa.string()), pa.nulls(count, pa.int64())
        key_columns = pa.repeat(uri, count), np.arange(
            first_line_no, first_line_no + count
        )
        yield pa.record_batch(
            [*key_columns, lines, *null_error_columns], schema=_LINES_SCHEMA
        )
        first_line_no += count


def _decompress_batches(
    batches: Iterator[pa.RecordBatch], strict: bool, limit: int
) -> Iterator[pa.RecordBatch]:
    def decompress_object(
        uri: str, size: int, opener: _Opener
    ) -> Iterator[pa.RecordBatch]:
        try:
            chunks = (
                _inflate(opener) if strict else _read_verified_chunks(opener, limit)
            )
            yield from _iter_numbered_lines(uri, chunks)
        except _InvalidGzipError as error:
            if strict and size:
                raise ValueError(f"cannot read {uri}: {error}") from error
            row = {"uri": uri, "damage": str(error), "stored_bytes": size}
            yield pa.RecordBatch.from_pylist([row], _LINES_SCHEMA)

    filesystem = TaskFileSystem()
    pending_batches = []
    pending_bytes = 0
    for gzip_object in (
        obj for batch in batches for obj in _iter_objects(batch, filesystem)
    ):
        for output_batch in decompress_object(*gzip_object):
            pending_batches.append(output_batch)
            if (
                pending_bytes := pending_bytes + output_batch.nbytes
            ) >= _TEXT_BYTES_PER_BATCH:
                yield pa.concat_batches(pending_batches)
                pending_batches, pending_bytes = [], 0
    if pending_batches:
        yield pa.concat_batches(pending_batches)


def _inspect_object(open_object: _Opener) -> dict[str, object]:
    decoder = codecs.getincrementaldecoder("utf-8")(errors="ignore")
    text_bytes = valid_bytes = 0
    try:
        for chunk in _inflate(open_object):
            text_bytes += len(chunk)
            valid_bytes += len(decoder.decode(chunk).encode())
    except _InvalidGzipError as error:
        return {"status": str(error)}
    status = "ok" if text_bytes else "empty"
    return {
        "status": status,
        "text_bytes": text_bytes,
        "valid_utf8": valid_bytes == text_bytes,
    }


def _verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    filesystem = TaskFileSystem()
    for batch in batches:
        results = [
            {"uri": uri, "stored_bytes": size, **_inspect_object(opener)}
            for uri, size, opener in _iter_objects(batch, filesystem)
        ]
        yield pa.RecordBatch.from_pylist(results, _VERIFICATION_SCHEMA)
