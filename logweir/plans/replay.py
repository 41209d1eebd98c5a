"""Replay unclassified and quarantined lines after a settings change, without the source objects."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from datetime import datetime

from logweir.operators.canonical import with_load_time
from logweir.operators.route import (
    IS_LOADED,
    Settings,
    build_loadable_records,
    route_parsed_lines,
)
from logweir.plans.ingest import Outputs, count_dispositions, load_lines
from logweir.plans.ledger import FileLedger
from logweir.session import cached
from logweir.sinks.unclassified import UnclassifiedExport, read_records
from logweir.sinks.versioned import IdempotencyKey
from logweir.sinks.warehouse import Warehouse
from logweir.storage import Storage


def replay_unclassified(
    export: UnclassifiedExport,
    settings: Settings,
    warehouse: Warehouse,
    unmatched_export: UnclassifiedExport,
    run_time: datetime,
    from_run: datetime | None = None,
) -> Counter[str]:
    """Reroute the records of an export, or of one of its runs, and count them by disposition.

    Records that now match a table are appended under their original file name. The rest are
    written to ``unmatched_export``, to be replayed after the next change. Replayed files are
    tracked in a ledger in the warehouse, so later replays and retries skip them.
    """
    formats, counts = settings.formats, Counter()
    ledger = FileLedger(f"{warehouse.store.path}/replayed", warehouse.store)
    ledger.take_on(export.files(from_run))
    for files, idempotency_key in ledger.open_lots():
        routed = route_parsed_lines(
            read_records(files, formats), settings, warehouse.tables
        )
        with cached(routed.drop("host", "path", "time_text", "folder")) as routed:
            counts += count_dispositions(routed)
            if counts["unknown_layout"]:
                raise LookupError(
                    "the export holds records of a layout that is no longer declared"
                )
            unmatched_export.write(
                routed.filter(f"NOT {IS_LOADED}"), formats, run_time, idempotency_key
            )
            warehouse.append(
                with_load_time(build_loadable_records(routed, formats), run_time),
                idempotency_key,
            )
    return counts


def replay_quarantined(
    settings: Settings, outputs: Outputs, run_time: datetime
) -> Counter[str]:
    """Reprocess the quarantined lines, for example after adding a route, table or vendor.

    Lines that are still rejected return to quarantine with their current reason. The input folders
    are recorded in a manifest before any data is written, so the next call can resume an
    interrupted replay.
    """
    quarantine = outputs.rejected_lines
    storage = Storage(quarantine.spark, quarantine.path)
    manifest_folder = f"{quarantine.path}/releases"
    manifests = storage.read_notes(manifest_folder).values()
    manifest = next(
        (
            entry
            for entry in manifests
            if not quarantine.has_taken(IdempotencyKey(entry["id"], 1))
        ),
        None,
    )
    if manifest is None:
        manifest = {
            "id": uuid.uuid4().hex[:12],
            "folders": sorted(quarantine.folders()),
        }
        storage.write_text(
            f"{manifest_folder}/{manifest['id']}.json", json.dumps(manifest)
        )
    input_folders = frozenset(manifest["folders"])
    lines = quarantine.read(input_folders).select("uri", "line_no", "line")
    counts = load_lines(
        lines, settings, outputs, run_time, IdempotencyKey(manifest["id"], 0)
    )
    quarantine.commit(retired=input_folders, step=IdempotencyKey(manifest["id"], 1))
    return counts
