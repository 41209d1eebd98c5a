"""Standalone queries for each pipeline stage, from raw object to routed canonical record."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.syntax import literal
from logweir.functions.text import as_integer, is_data_line
from logweir.functions.urls import object_name
from logweir.operators import json_vendor
from logweir.operators.canonical import (
    parse_canonical_records,
    to_records,
    with_load_time,
)
from logweir.operators.classify import (
    classify,
    make_marker_predicate,
    with_host_and_path,
)
from logweir.operators.formats import FormatRegistry, Layout
from logweir.operators.frames import extend
from logweir.operators.headers import read_by_headers
from logweir.operators.parse import (
    field_values,
    parse_as,
    parse_lines,
    parse_mixed_versions,
    with_layout,
)
from logweir.queries.workspace import RUN_TIME
from logweir.schema import CANONICAL_COLUMNS, MAPPED_COLUMNS
from logweir.sources import gzip_bytes
from logweir.sources.data_folder import DataFolder


def verify_gzip_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every stored log file for corruption before loading."""
    return gzip_bytes.verify_objects(DataFolder(spark, data_dir).table("gzip_objects"))


def read_gzip_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompress valid gzip files into numbered lines with their source object name."""
    lines = gzip_bytes.decompress_lines(
        DataFolder(spark, data_dir).table("gzip_objects")
    )
    return lines.selectExpr(
        "uri", "line_no", f"{object_name('uri')} AS file_name", "line"
    )


def detect_object_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed object's name without the bucket, and the layout detected from it."""
    data = DataFolder(spark, data_dir)
    return with_layout(data.objects, data.formats).select("uri", "file_name", "layout")


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line using its object's layout and return the declared fields as strings."""
    data = DataFolder(spark, data_dir)
    parsed = extend(
        parse_lines(data.lines, data.formats), field_values=field_values(data.formats)
    )
    return parsed.selectExpr(
        "uri", "line_no", "layout", "file_name", "token_count", "field_values"
    )


def parse_with_supplied_layout(
    spark: SparkSession,
    data_dir: str,
    layout: str = "akamai_old",
    uri_substring: str = "akamai",
) -> DataFrame:
    """Parse and classify data lines using ``layout``, for objects matching ``uri_substring``."""
    data = DataFolder(spark, data_dir)
    formats = data.all_formats.only(layout)
    lines = data.lines.filter(
        f"contains(lower(uri), {literal(uri_substring)}) AND {is_data_line()}"
    )
    classified = classify(
        parse_as(lines, formats, layout, unquote=True), formats, data.rules()
    )
    values_expr = field_values(formats)
    return classified.selectExpr(
        "uri", "line_no", "service", f"{values_expr} AS field_values"
    )


def parse_by_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CloudFront logs using their ``#Fields:`` headers to handle changes in field order."""
    data = DataFolder(spark, data_dir)
    lines = with_layout(data.lines, data.formats).filter("layout = 'cloudfront'")
    fields = {
        "request_host": "xHostHeader",
        "request_path": "csUriStem",
        "status": "scStatus",
    }
    requests = read_by_headers(lines, data.formats.layout("cloudfront"), fields)
    return extend(requests, http_status_code=as_integer("status")).drop("status")


def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each line by streaming service and include the markers it matched."""
    data = DataFolder(spark, data_dir)
    rules = data.rules()
    requests = with_host_and_path(parse_lines(data.lines, data.formats), data.formats)
    with_markers = requests.selectExpr(
        "uri",
        "line_no",
        "layout",
        "host",
        "path",
        f"{rules.holding_markers()} AS markers",
    )
    return extend(with_markers, service=rules.service(make_marker_predicate("markers")))


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's destination table, or the reason it is not routed."""
    routed = DataFolder(spark, data_dir).routed_lines()
    return routed.selectExpr(
        "uri", "line_no", "layout", "service", "destination", "disposition"
    )


def canonical_akamai(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse Akamai lines into typed records."""
    return _build_layout_records(DataFolder(spark, data_dir), "akamai")


def canonical_cloudfront(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CloudFront lines into typed records, with fallbacks for host, bytes and protocol."""
    return _build_layout_records(DataFolder(spark, data_dir), "cloudfront")


def canonical_cloudfront_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse legacy CloudFront lines into typed records, preserving the smart card ID."""
    return _build_layout_records(DataFolder(spark, data_dir), "cloudfront_legacy")


def canonical_raiway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse Raiway lines into typed records, leaving content type and cache result null."""
    return _build_layout_records(
        DataFolder(spark, data_dir), "raiway", "response_content_type", "crc"
    )


def canonical_housecdn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse in-house CDN lines into typed records."""
    return _build_layout_records(DataFolder(spark, data_dir), "housecdn")


def canonical_all_layouts(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Parse lines of all layouts into the canonical schema, adding source file and load time."""
    data = DataFolder(spark, data_dir)
    records = with_load_time(
        parse_canonical_records(data.lines, data.formats), run_time
    )
    return records.selectExpr("uri", "line_no", *CANONICAL_COLUMNS)


def canonical_akamai_mixed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse current and legacy Akamai objects into one schema, detecting version by field count."""
    data = DataFolder(spark, data_dir)
    formats = data.formats.only("akamai", "akamai_old")
    parsed = parse_mixed_versions(data.lines, formats, "akamai", "akamai_old")
    return _select_canonical_records(
        parsed, formats, formats.mapper("akamai").columns, "layout AS layout_version"
    )


def canonical_akamai_aliases(
    spark: SparkSession, data_dir: str, layout_spec: Layout | None = None
) -> DataFrame:
    """Parse all Akamai objects using ``layout_spec``, defaulting to the legacy field names."""
    data = DataFolder(spark, data_dir)
    layout_spec = layout_spec or data.all_formats.layout("akamai_old")
    formats = FormatRegistry((replace(layout_spec, name="akamai"),))
    return _select_canonical_records(
        parse_lines(data.lines, formats), formats, formats.mapper("akamai").columns
    )


def canonical_custom_mapper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse an additional vendor's JSON lines into typed records by registering a custom mapper."""
    formats = json_vendor.register_vendor(FormatRegistry(layouts=()))
    vendor_filter = f"contains(uri, {literal(json_vendor.NAME_HINT)})"
    lines = DataFolder(spark, data_dir).lines.filter(vendor_filter)
    parsed = parse_as(lines, formats, json_vendor.LAYOUT.name)
    return _select_canonical_records(
        parsed, formats, [*json_vendor.MAPPER.columns, "file_name"]
    )


def _build_layout_records(
    data: DataFolder, layout: str, *null_columns: str
) -> DataFrame:
    formats = data.formats.only(layout)
    columns = [*formats.mapper(layout).columns, *null_columns]
    return _select_canonical_records(parse_lines(data.lines, formats), formats, columns)


def _select_canonical_records(
    parsed: DataFrame,
    formats: FormatRegistry,
    columns: Collection[str],
    *leading_exprs: str,
) -> DataFrame:
    """Select the line key, ``leading_exprs``, then time and given columns in canonical order."""
    requested = {"date_start", "request_time", *columns}
    records = to_records(
        parsed, formats, [name for name in MAPPED_COLUMNS if name in requested]
    )
    output_columns = [name for name in CANONICAL_COLUMNS if name in requested]
    return records.selectExpr("uri", "line_no", *leading_exprs, *output_columns)
