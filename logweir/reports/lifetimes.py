"""Simulate origin traffic by replaying stored requests under different cache TTLs."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from logweir.functions.requests import IS_SUCCESS, KNOWN_BYTES
from logweir.functions.syntax import sum_aggregates
from logweir.functions.text import digest, is_present
from logweir.functions.times import to_millis
from logweir.operators.frames import extend, summarise

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CACHE_TTLS_SECONDS = (10, 60, 3600, 86400)

_CACHE_ENTRY_KEYS = ["layout", "scope", "entry"]
_SCENARIO_KEYS = ["layout", "scope", "lifetime_s"]
_METRIC_COLUMNS = ["requests", "misses", "origin_bytes"]


def simulate_origin_traffic(
    requests: DataFrame, lifetimes_s: Sequence[int] = CACHE_TTLS_SECONDS
) -> DataFrame:
    """Simulate hit rate and origin bytes per CDN, TTL and cache scope (``edge`` or ``shared``).

    A miss caches a path for one TTL, which hits do not refresh. Each miss therefore depends on the
    previous one, so a cache entry must be processed in time order by a single task. To keep that
    task small, requests are pre-aggregated in parallel to one row per entry and minute, whose size
    is bounded regardless of traffic. The task then streams those rows.
    """
    has_cache_key = f"{is_present('edge_ip')} AND {is_present('request_path')}"
    successful = requests.filter(
        f"request_time IS NOT NULL AND {IS_SUCCESS} AND {has_cache_key}"
    )
    edge_key = digest("concat(length(edge_ip), ' ', edge_ip, request_path)")
    lookups = successful.selectExpr(
        "layout",
        f"stack(2, 'edge', {edge_key}, 'shared', {digest('request_path')}) AS (scope, entry)",
        f"{to_millis('request_time')} AS millis",
        f"{KNOWN_BYTES} AS size",
    )
    # Among requests with the same timestamp, only the first can miss; assume it is the largest.
    per_timestamp = summarise(
        lookups, [*_CACHE_ENTRY_KEYS, "millis"], requests="count(*)", size="max(size)"
    )
    per_minute = summarise(
        extend(per_timestamp, minute="floor(millis / 60000)"),
        [*_CACHE_ENTRY_KEYS, "minute"],
        requests="sum(requests)",
        moments="sort_array(collect_list((millis, size)))",
    )
    ordered = per_minute.repartition(*_CACHE_ENTRY_KEYS).sortWithinPartitions(
        *_CACHE_ENTRY_KEYS, "minute"
    )
    miss_counts = ordered.mapInArrow(
        partial(_count_misses, lifetimes_s=sorted(set(lifetimes_s))),
        "layout string, scope string, lifetime_s int, "
        "requests bigint, misses bigint, origin_bytes double",
    )
    totals = summarise(miss_counts, _SCENARIO_KEYS, **sum_aggregates(_METRIC_COLUMNS))
    hit_rate = "(requests - misses) / requests AS hit_rate"
    return totals.selectExpr(
        *_SCENARIO_KEYS, "requests", "misses", hit_rate, "origin_bytes"
    )


def _count_misses(
    batches: Iterator[pa.RecordBatch], lifetimes_s: list[int]
) -> Iterator[pa.RecordBatch]:
    last_entry, last_fetch_ms = None, dict.fromkeys(lifetimes_s, 0)
    for batch in batches:
        entries = list(zip(*batch.select(_CACHE_ENTRY_KEYS).to_pydict().values()))
        is_new_entry = np.array(
            [prev != curr for prev, curr in zip([last_entry, *entries], entries)]
        )
        last_entry, events = entries[-1], batch["moments"]
        row_offsets = events.offsets.to_numpy()[:-1] - events.offsets[0].as_py()
        timestamps_ms, sizes = (
            column.to_numpy() for column in events.flatten().flatten()
        )
        for ttl_s in lifetimes_s:
            # Entries share one timeline, so advance it a full TTL at each new entry to force a miss.
            deltas_ms = np.diff(timestamps_ms, prepend=last_fetch_ms[ttl_s])
            deltas_ms[row_offsets[is_new_entry]] = 1000 * ttl_s
            is_miss = _compute_miss_mask(deltas_ms, 1000 * ttl_s)
            if is_miss.any():
                last_fetch_ms[ttl_s] = timestamps_ms[is_miss][-1]
            totals = [
                np.add.reduceat(values, row_offsets)
                for values in (1 * is_miss, sizes * is_miss)
            ]
            ttl_column = np.full(len(batch), ttl_s, np.int32)
            columns = [
                batch["layout"],
                batch["scope"],
                ttl_column,
                batch["requests"],
                *totals,
            ]
            yield pa.record_batch(columns, [*_SCENARIO_KEYS, *_METRIC_COLUMNS])


def _compute_miss_mask(deltas_ms: np.ndarray, ttl_ms: int) -> np.ndarray:
    """Return a boolean mask of cache misses, given inter-arrival times starting from a fetch.

    Any request after a gap of at least one TTL is a miss. Starting from all of these, a vectorised
    search repeatedly finds the next miss.
    """
    elapsed_ms = np.cumsum(np.append(0, deltas_ms))
    is_miss = np.concatenate([[True], deltas_ms >= ttl_ms, [True]])
    frontier = np.flatnonzero(is_miss[:-1])
    while len(frontier):
        frontier = np.searchsorted(elapsed_ms, elapsed_ms[frontier] + ttl_ms)
        frontier = frontier[~is_miss[frontier]]
        is_miss[frontier] = True
    return is_miss[1:-1]
