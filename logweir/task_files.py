"""Executor-side file access for cases that Spark's built-in readers and writers do not support.

They skip names that start with a dot or an underscore, infer the codec from the extension, and name
their own output. Arrow supports the same stores: local and network disks, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import os
import re
import sys
import uuid
from collections.abc import Iterable, Iterator

from pyarrow import NativeFile, fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STORE_AND_PATH_PATTERN = re.compile(
    r"(file:(?://(?=/))?|[a-z][a-z0-9+.-]*://[^/]*|)(.*)", re.DOTALL
)
# Hadoop writes a checksum file next to each local file and hides it from listings.
_CHECKSUM_FILE_PATTERN = re.compile(r"\..+\.crc", re.DOTALL)
_ANY_NAME_PATTERN = re.compile(".*", re.DOTALL)


class TaskFileSystem:
    """Lists, reads and writes files by their full paths, connecting to each store once."""

    def __init__(self):
        self._stores: dict[str, tuple[fs.FileSystem, str]] = {}
        self._last_listing: tuple[str | None, list[fs.FileInfo]] = None, []

    def glob(self, pattern: str) -> Iterator[tuple[str, fs.FileInfo]]:
        """Yield matching files and folders. Only ``*`` and ``?`` are wildcards, within a segment."""
        if not (wildcard := re.search("[*?]", pattern)):
            filesystem, fs_path = self._locate(pattern)
            if (info := filesystem.get_file_info(fs_path)).type != fs.FileType.NotFound:
                yield pattern, info
            return
        folder = pattern[: wildcard.start()].rpartition("/")[0]
        yield from self._matches(folder, pattern[len(folder) + 1 :].split("/"))

    def walk(self, folder: str) -> Iterator[tuple[str, fs.FileInfo]]:
        """Recursively yield the files under a folder."""
        for entry in self._listing(folder):
            path = f"{folder}/{entry.base_name}"
            yield from [(path, entry)] if entry.is_file else self.walk(path)

    def open(self, path: str) -> NativeFile:
        """Open a stream of the file's raw bytes, without decompressing them."""
        filesystem, fs_path = self._locate(path)
        return filesystem.open_input_stream(fs_path, compression=None)

    def write(self, path: str, chunks: Iterable[bytes]) -> int:
        """Write a file atomically, even if its task runs twice, and return its size."""
        filesystem, fs_path = self._locate(path)
        folder = fs_path.rpartition("/")[0]
        temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            size = sum(map(stream.write, chunks))
        filesystem.move(temp_path, fs_path)
        return size

    def _matches(
        self, folder: str, segments: list[str]
    ) -> Iterator[tuple[str, fs.FileInfo]]:
        name_pattern = re.escape(segments[0]).replace(r"\*", ".*").replace(r"\?", ".")
        for entry in self._listing(folder, re.compile(name_pattern, re.DOTALL)):
            path = f"{folder}/{entry.base_name}"
            yield from (
                self._matches(path, segments[1:]) if segments[1:] else [(path, entry)]
            )

    def _listing(
        self, folder: str, name_pattern: re.Pattern = _ANY_NAME_PATTERN
    ) -> Iterator[fs.FileInfo]:
        """List matching entries. Local scans are lazy; Arrow only lists remote folders in full."""
        filesystem, fs_path = self._locate(folder)
        fs_path = fs_path or "/"
        if isinstance(filesystem, fs.LocalFileSystem):
            return _scan_local_entries(filesystem, fs_path, name_pattern)
        if self._last_listing[0] != folder:
            entries = (
                filesystem.get_file_info(fs.FileSelector(fs_path))
                if _is_folder(filesystem, fs_path)
                else []
            )
            self._last_listing = folder, entries
        return (
            entry
            for entry in self._last_listing[1]
            if name_pattern.fullmatch(entry.base_name)
        )

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        store, store_path = _STORE_AND_PATH_PATTERN.fullmatch(path).groups()
        if store not in self._stores:
            uri = re.sub("^s3[an]:", "s3:", store) if "://" in store else "file://"
            self._stores[store] = fs.FileSystem.from_uri(f"{uri}/")
        filesystem, base_path = self._stores[store]
        return filesystem, base_path.rstrip("/") + store_path


def _is_folder(filesystem: fs.FileSystem, path: str) -> bool:
    return filesystem.get_file_info(path).type == fs.FileType.Directory


def _scan_local_entries(
    filesystem: fs.FileSystem, folder: str, name_pattern: re.Pattern
) -> Iterator[fs.FileInfo]:
    if not _is_folder(filesystem, folder):
        return
    with os.scandir(folder) as entries:
        for entry in entries:
            if name_pattern.fullmatch(
                entry.name
            ) and not _CHECKSUM_FILE_PATTERN.fullmatch(entry.name):
                info = filesystem.get_file_info(entry.path)
                if info.type != fs.FileType.NotFound:
                    yield info
