"""Track the input files of a long-running or recurring job for exactly-once processing."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame

from logweir.operators.frames import extend
from logweir.operators.ordered import with_running_totals
from logweir.session import checkpointed
from logweir.sinks.versioned import IdempotencyKey, VersionedTable, partition_of
from logweir.sources.log_files import FILE_COLUMNS

# Finished batches are compacted into one when there are more than this many.
MAX_FINISHED_LOTS = 100

_FINISHED_BATCH = "finished"


class FileLedger:
    """A table of input files, partitioned into batches by the ``lot`` column.

    A batch is finished once ``target`` has committed its idempotency key. Files are registered
    before they are read, and a batch's rows and key are committed atomically, so a restarted job
    sees the same batches. Only one job may use a ledger at a time.
    """

    def __init__(self, path: str, target: VersionedTable):
        self.table = VersionedTable(
            target.spark, path, {**FILE_COLUMNS, "lot": "string"}, ["lot"]
        )
        self._target = target

    def take_on(
        self,
        files: DataFrame,
        files_per_lot: float = math.inf,
        step: IdempotencyKey | None = None,
    ) -> None:
        """Register the files whose paths are not yet in the ledger."""
        new_files = checkpointed(files.join(self.table.read(), "path", "left_anti"))
        if (count := new_files.count()) > files_per_lot:
            numbered = with_running_totals(new_files, ["path"], earlier="1")
            new_files = extend(numbered, number=f"earlier DIV {files_per_lot}")
        else:
            new_files = extend(new_files, number="0")
        if count or step:
            batch_id_expr = f"format_string('{uuid.uuid4().hex[:12]}-%06d', number)"
            self.table.append(extend(new_files, lot=batch_id_expr), step)

    def open_lots(self) -> Iterator[tuple[DataFrame, IdempotencyKey]]:
        """Yield the files and idempotency key of each pending batch."""
        finished = set()
        for folder in sorted(self.table.folders(), key=partition_of):
            idempotency_key = IdempotencyKey(*partition_of(folder))
            if idempotency_key.writer == _FINISHED_BATCH or self._target.has_taken(
                idempotency_key
            ):
                finished.add(folder)
            else:
                yield self.table.read(frozenset([folder])).drop("lot"), idempotency_key
        if len(finished) > MAX_FINISHED_LOTS:
            compacted = extend(
                self.table.read(frozenset(finished)).drop("lot"),
                lot=f"'{_FINISHED_BATCH}'",
            )
            self.table.replace(frozenset(finished), compacted)
