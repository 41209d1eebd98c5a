"""CDN log delivery reports: duplicate objects, redelivered lines, delivery lag and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.functions.text import digest, is_data_line, trim_whitespace
from logweir.functions.times import from_millis, to_millis
from logweir.functions.urls import extract_directory
from logweir.operators.canonical import parse_canonical_records
from logweir.operators.formats import FormatRegistry
from logweir.operators.frames import extend, join_summary, summarise
from logweir.operators.joins import join_groups, join_objects
from logweir.operators.ordered import (
    BLOCK_SECONDS,
    LINE_BLOCK,
    with_preceding_count,
    with_preceding_max,
)
from logweir.operators.overlap import find_overlap_groups
from logweir.operators.parse import with_layout
from logweir.operators.quantiles import exact_percentiles
from logweir.session import checkpointed

LATE_AFTER_MS = 60 * 60 * 1000

# Order deliveries by arrival time, with objects that are not yet listed sorted last.
_DELIVERY_ORDER = "arrived_at IS NULL, arrived_at, uri"

# XOR 180 bits of each line's hex hash (``mark``) per object, so aggregation order is irrelevant.
_FINGERPRINT_AGGREGATES = {
    f"bits_{start}": f"bit_xor(bigint(conv(substr(mark, {start}, 15), 16, 10)))"
    for start in (1, 16, 31)
}


def find_duplicate_objects(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Return objects with exactly the same lines, in the same order, as an earlier delivery."""
    # Prefilter with an order-independent checksum to exclude most objects without shuffling lines.
    checksum_aggs = {
        "line_count": "count(*)",
        "checksum": "sum(xxhash64(line) & 16777215)",
    }
    checksums = checkpointed(summarise(lines, ["uri"], **checksum_aggs))
    duplicate_checksums = checkpointed(
        checksums.groupBy(*checksum_aggs).count().filter("count > 1")
    )
    candidates = join_groups(
        checksums, duplicate_checksums, list(checksum_aggs), "count"
    )
    candidate_lines = join_objects(lines, candidates.select("uri"))

    line_hashes = candidate_lines.selectExpr(
        "uri", "line_no", "sha2(line, 256) AS text"
    )
    numbered = with_preceding_count(
        line_hashes, "place", ["uri"], "line_no", LINE_BLOCK
    )
    position_hashes = extend(numbered, mark="sha2(concat(text, place), 256)")
    fingerprints = summarise(
        position_hashes, ["uri"], line_count="count(*)", **_FINGERPRINT_AGGREGATES
    )
    deliveries = checkpointed(fingerprints.join(objects, "uri", "left"))

    content_keys = ["line_count", *_FINGERPRINT_AGGREGATES]
    first_uri_expr = f"min(struct({_DELIVERY_ORDER})).uri"
    groups = summarise(
        deliveries, content_keys, original_uri=first_uri_expr, group_size="count(*)"
    )
    grouped = join_groups(deliveries, checkpointed(groups), content_keys, "group_size")
    duplicates = grouped.filter("uri <> original_uri")
    return duplicates.select("uri", "original_uri", "line_count", "group_size")


def get_first_deliveries(
    lines: DataFrame, objects: DataFrame, formats: FormatRegistry
) -> DataFrame:
    """Return the first delivery of each distinct data line, with occurrence and object counts."""
    data_lines = with_layout(lines.filter(is_data_line()), formats).filter(
        "layout IS NOT NULL"
    )
    per_object = summarise(
        extend(data_lines, text=digest(trim_whitespace("line"))),
        ["uri", "layout", "text"],
        line_no="min(line_no)",
        copies="count(*)",
    )
    return summarise(
        join_objects(per_object, objects.select("uri", "arrived_at"), "left"),
        ["text", "layout"],
        first=f"min(struct({_DELIVERY_ORDER}, line_no))",
        copies="sum(copies)",
        objects="count(*)",
    ).selectExpr("first.uri", "first.line_no", "layout", "copies", "objects")


def compute_delivery_lag(
    lines: DataFrame, objects: DataFrame, formats: FormatRegistry
) -> DataFrame:
    """Compute the lag from request time to log arrival, per CDN and day."""
    group_keys = ["layout", "date_start"]
    records = parse_canonical_records(lines, formats, columns=[])
    delivered = join_objects(records, objects.select("uri", "arrived_at"))
    lags = extend(
        delivered, value=f"{to_millis('arrived_at')} - {to_millis('request_time')}"
    )
    percentiles = {"median_lag_ms": 50, "p95_lag_ms": 95, "max_lag_ms": 100}
    stats = exact_percentiles(
        lags, group_keys, percentiles, {"late_lines": f"int(value > {LATE_AFTER_MS})"}
    )
    return stats.selectExpr(
        *group_keys, "row_count AS line_count", *percentiles, "late_lines"
    )


def find_delivery_gaps(objects: DataFrame, factor: int = 3) -> DataFrame:
    """Find gaps between a folder's arrivals that exceed ``factor`` times its median gap."""
    arrivals = objects.selectExpr(
        f"{extract_directory('uri')} AS folder", f"{to_millis('arrived_at')} AS millis"
    ).distinct()
    block_expr = f"millis div {BLOCK_SECONDS * 1000}"
    lagged = with_preceding_max(
        arrivals, "previous", "millis", ["folder"], "millis", block_expr
    )
    gaps = checkpointed(
        extend(lagged.filter("previous IS NOT NULL"), value="millis - previous")
    )
    median_gaps = exact_percentiles(gaps, ["folder"], {"usual_gap_ms": 50})
    return (
        join_summary(gaps, median_gaps, ["folder"])
        .filter(f"value > {factor} * usual_gap_ms")
        .selectExpr(
            "folder",
            f"{from_millis('previous')} AS gap_start",
            f"{from_millis('millis')} AS gap_end",
            "value AS gap_ms",
            "usual_gap_ms",
        )
    )


def group_overlapping_objects(lines: DataFrame) -> DataFrame:
    """Group objects that share at least three distinct data lines, directly or transitively."""
    line_hashes = extend(
        lines.filter(is_data_line()), item=digest(trim_whitespace("line"))
    )
    line_aggs = {"line_no": "min(line_no)", "copies": "count(*)"}
    object_lines = checkpointed(summarise(line_hashes, ["uri", "item"], **line_aggs))
    groups = find_overlap_groups(object_lines.selectExpr("uri AS holder", "item"))
    members = checkpointed(groups.toDF("uri", "group_uri"))
    group_sizes = summarise(members, ["group_uri"], group_size="count(*)")
    line_counts = summarise(
        join_objects(object_lines, members),
        ["group_uri"],
        group_lines="sum(copies)",
        distinct_lines="count(DISTINCT item)",
    )
    totals = checkpointed(group_sizes.join(line_counts, "group_uri"))
    return join_groups(members, totals, "group_uri", "group_size").select(
        "uri", "group_uri", "group_size", "group_lines", "distinct_lines"
    )
