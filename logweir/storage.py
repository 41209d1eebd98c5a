"""File operations through Hadoop, so that they work on every store that Spark can read."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from logweir.session import setting

_PATHS_PER_TASK = 50


def escape_glob(path: str, keep: str = "") -> str:
    """Escape the glob metacharacters in a path, except for the wildcards in ``keep``."""
    metachars = set("\\*?[]{}") - set(keep)
    return "".join(f"\\{char}" if char in metachars else char for char in path)


def bulk_listing(spark: SparkSession, num_paths: int) -> AbstractContextManager[None]:
    """Temporarily set the listing parallelism so each task lists a few dozen paths, not one."""
    num_tasks = num_paths // _PATHS_PER_TASK + 1
    return setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", num_tasks
    )


class Storage:
    """Wrapper around the Hadoop file system for a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(path).getFileSystem(hadoop_conf)
        self._notes: dict[str, dict] = {}

    def qualified(self, path: str) -> str:
        """Return the absolute path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether the file or folder exists."""
        return self._files.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted full paths of the files and folders that match a Hadoop glob."""
        statuses = self._files.globStatus(self._path(pattern))
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Concatenate in the JVM to fetch all paths in a single Py4J call.
        joined = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(joined.split("\0"))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._files.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def read_notes(self, folder: str) -> dict[str, dict]:
        """Return a folder's parsed JSON files by path. They are immutable, so reads are cached."""
        files = self.glob(f"{escape_glob(folder)}/*.json")
        for file in set(files) - self._notes.keys():
            try:
                self._notes[file] = json.loads(self.read_text(file))
            except Py4JJavaError:
                # A temporary file may be deleted between the listing and the read.
                if self.exists(file):
                    raise
        return {file: self._notes[file] for file in files if file in self._notes}

    def write_text(self, path: str, text: str) -> bool:
        """Encode the text as UTF-8 and write it with ``write_bytes``."""
        return self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> bool:
        """Create a file atomically; return False if it already exists."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        with closing(self._files.create(self._path(temp_path), False)) as stream:
            stream.write(content)
        if self.move(temp_path, path):
            return True
        self._files.delete(self._path(temp_path), False)
        return False

    def move(self, source: str, target: str) -> bool:
        """Rename a file or folder without overwriting; return False if the target exists."""
        destination = self._path(target)
        if self._files.exists(destination):
            return False
        self._files.mkdirs(destination.getParent())
        if self._files.rename(self._path(source), destination):
            return True
        if self._files.exists(destination):
            return False
        raise OSError(f"could not move {source} to {target}")

    @contextmanager
    def temporary_note(self, folder: str, text: str) -> Iterator[None]:
        """Create a temporary JSON file in a folder and delete it on exit."""
        file = f"{folder}/{uuid.uuid4().hex}.json"
        self.write_text(file, text)
        try:
            yield
        finally:
            self._files.delete(self._path(file), False)

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique staging path that Spark's readers ignore, and delete it on exit."""
        folder = f"{parent}/_staging-{uuid.uuid4().hex}"
        try:
            yield folder
        finally:
            self._files.delete(self._path(folder), True)
