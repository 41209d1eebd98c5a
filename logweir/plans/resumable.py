"""Run a long load in batches so that it can resume after an interruption at any point."""

from __future__ import annotations

import json
import logging
from collections import Counter
from datetime import datetime

from pyspark.sql import SparkSession

from logweir.operators.route import Settings
from logweir.plans.ingest import LoadReport, Outputs, load_lines, now
from logweir.plans.ledger import FileLedger
from logweir.sinks.versioned import IdempotencyKey
from logweir.sources.log_files import (
    PathToUri,
    find_files,
    parse_input_list,
    own_uri,
    read_log_files,
)
from logweir.storage import Storage

log = logging.getLogger(__name__)

FILES_PER_BATCH = 20_000


def ingest_in_batches(
    spark: SparkSession,
    input_list: str,
    plan_file: str,
    settings: Settings,
    outputs: Outputs,
    *,
    run_time: datetime | None = None,
    files_per_slice: int = FILES_PER_BATCH,
    path_to_uri: PathToUri = own_uri,
) -> LoadReport:
    """Load an input list in batches and report the lines read by this attempt.

    The first attempt persists the run time in ``plan_file`` and the batches in a ledger next to it.
    A batch is marked finished in the same commit that publishes its rows, so a restart with the
    same plan file skips finished batches and never sees a partially loaded one in the tables.
    """
    entries = parse_input_list(input_list)
    storage = Storage(spark, plan_file)
    plan = {"entries": entries, "run_time": (run_time or now()).isoformat()}
    if not storage.write_text(plan_file, json.dumps(plan)):
        plan = json.loads(storage.read_text(plan_file))
    if plan["entries"] != entries:
        raise ValueError(f"{plan_file} belongs to a load of another input list")

    ledger = FileLedger(f"{plan_file}.slices", outputs.warehouse.store)
    plan_key = IdempotencyKey("plan")
    if not ledger.table.has_taken(plan_key):
        ledger.take_on(find_files(spark, entries), files_per_slice, plan_key)
    run_time = datetime.fromisoformat(plan["run_time"])
    counts: Counter[str] = Counter()
    for files, idempotency_key in ledger.open_lots():
        counts += load_lines(
            read_log_files(files, path_to_uri),
            settings,
            outputs,
            run_time,
            idempotency_key,
        )
        log.info("finished slice %s", idempotency_key.writer)
    return LoadReport(entries, counts)
