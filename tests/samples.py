"""Builders of small tables. All hosts, addresses, cards and rules are made up for the tests."""

from __future__ import annotations

import gzip
import json
import os
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from logweir.schema import CANONICAL_COLUMNS
from logweir.sources.data_folder import SCHEMAS

NOON = datetime(2025, 3, 28, 12)
RUN_TIME = datetime(2025, 4, 2, 6)

OBJECT_NAMES = {
    "akamai": "akamai-{}.gz",
    "cloudfront": "E2ABC.{}.gz",
    "cloudfront_legacy": "awscdn-{}.gz",
    "raiway": "raiway-{}.gz",
    "housecdn": "sn-{}.gz",
}

MARKERS = [
    ("web", "host", "web"),
    ("web", "path", "/now/"),
    ("box", "host", "box"),
    ("live", "host", "lin"),
    ("live", "path", "lin"),
    ("live", "path", "/live/"),
    ("vod", "path", "vod"),
    ("ivod", "path", "ivod"),
    ("odd", "path", "it's ${a} 100%_\\"),
]
RULES = [
    ("web", "live", "web_linear"),
    ("web", "ivod", "web_ivod"),
    ("web", "vod", "web_vod"),
    ("odd", "unknown_marker", "never"),
]
SETTINGS = {
    "service_markers": [
        *(
            (rule_set, *marker)
            for rule_set in ("current", "draft", "draft")
            for marker in MARKERS
        ),
        ("draft", "shop", "host", "shop"),
    ],
    "service_rules": [
        *((1 + index, "current", *rule) for index, rule in enumerate(RULES)),
        (9, "current", "box", None, "vod_box"),
        *((101 + index, "draft", *rule) for index, rule in enumerate(reversed(RULES))),
        (109, "draft", "box", None, "vod-box"),
        (110, "draft", "shop", None, "web_vod"),
        (111, "draft", "odd", None, "odd"),
    ],
    "service_routes": [
        ("web_linear", "ott"),
        ("web_vod", "ott"),
        ("web_ivod", "ott"),
        ("vod-box", "legacy"),
    ],
    "target_tables": [
        (
            f"it_{layout}_{table}",
            [column for column in CANONICAL_COLUMNS if column not in excluded],
        )
        for layout in OBJECT_NAMES
        for table, excluded in [
            ("ott_logs.web_linear", ()),
            ("ott_logs.web_vod", ("user_agent", "asnum")),
            ("legacy_logs.vod_box", ("cookie",)),
        ]
    ],
}


def get_test_data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
        )
    return Path(os.environ["TEST_DATA_DIR"])


def _get_test_table_path(name: str) -> Path:
    return get_test_data_dir() / "sf0.001" / f"{name}.parquet"


@cache
def layouts() -> dict[str, tuple[str, dict[str, int]]]:
    rows = pq.read_table(_get_test_table_path("layouts")).to_pylist()
    return {
        row["layout"]: (row["split_on"], json.loads(row["fields_json"])) for row in rows
    }


def make_log_line(
    layout: str = "akamai",
    time: datetime = NOON,
    host: str = "web.example",
    path: str = "/live/a.m4s",
    client: str = "192.0.2.1",
    status: object = 200,
    size: object = 100,
    edge: str = "edge-1",
    fields: dict[str, str] | None = None,
) -> str:
    """Build a log line in the given layout. ``fields`` overrides values by raw field name."""
    split_on, positions = layouts()[layout]
    timestamp = time.isoformat(timespec="milliseconds")
    values_by_aliases = {
        ("request_time",): f"{time.replace(tzinfo=timezone.utc).timestamp():.3f}",
        ("date",): timestamp[:10],
        ("time",): timestamp[11:],
        ("datetime",): f"{timestamp}Z",
        ("request_host", "xHostHeader", "requestedHost"): host,
        ("request_path", "csUriStem"): path,
        ("csUri",): f"https://{host}{path}",
        ("client_ip", "csIp"): client,
        ("http_status_code", "scStatus", "pssc"): status,
        ("total_bytes", "scBytes", "responseSize"): size,
        ("edge_ip_*", "edge_ip", "xEdgeLocation", "hii"): edge,
    }
    values = {
        name: str(value)
        for aliases, value in values_by_aliases.items()
        for name in aliases
    }
    tokens = ["-"] * (max(positions.values()) + 1)
    for name, value in {**values, **(fields or {})}.items():
        if name in positions:
            tokens[positions[name]] = value
    return ("\t" if split_on == "tab" else " ").join(tokens)


def uri(layout: str = "akamai", name: object = 1) -> str:
    return f"gs://bucket/logs/{OBJECT_NAMES[layout].format(name)}"


def to_log_line_rows(
    lines_by_uri: dict[str, Iterable[str]],
) -> list[tuple[str, int, str]]:
    """Convert ``{uri: lines}`` to rows of the ``log_lines`` table."""
    return [
        (uri, line_no, line)
        for uri, lines in lines_by_uri.items()
        for line_no, line in enumerate(lines, 1)
    ]


def request(seconds: float = 0, **columns: object) -> dict[str, object]:
    """Build a loaded request record with a timestamp ``seconds`` after ``NOON``."""
    request_time = NOON + timedelta(seconds=seconds)
    return {
        "layout": "akamai",
        "dataset": f"it_{columns.get('layout', 'akamai')}_ott_logs",
        "table_name": "web_linear",
        "date_start": request_time.date(),
        "request_time": request_time,
        "client_ip": "192.0.2.1",
        "http_status_code": 200,
        "request_host": "web.example",
        "request_path": "/live/a.m4s",
        "total_bytes": 100.0,
        "file_name": "logs/akamai-0.gz",
        "date_insert": NOON,
        **columns,
    }


def create_arrow_table(name: str, rows: Iterable[tuple | dict]) -> pa.Table:
    schema = pq.read_schema(_get_test_table_path(name)).remove_metadata()
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession, name: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame with the schema of the named data folder table."""
    return spark.createDataFrame(create_arrow_table(name, rows), SCHEMAS[name])


def write_folder(folder: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write a data folder with the sample settings and the given tables; all others are empty."""
    layout_rows = [
        (name, split_on, json.dumps(fields))
        for name, (split_on, fields) in layouts().items()
    ]
    rows_by_table = {"layouts": layout_rows, **SETTINGS, **tables}
    for name in SCHEMAS:
        table = create_arrow_table(name, rows_by_table.get(name, []))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def packed(lines: Iterable[str]) -> bytes:
    return gzip.compress("".join(f"{line}\n" for line in lines).encode())


def write_gzip(file: Path, lines: Iterable[str]) -> str:
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(packed(lines))
    return str(file)
