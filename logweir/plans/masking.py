"""Publish a masked copy of the warehouse for analysts, without IP addresses, smart cards or cookies."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logweir.functions.addresses import normal_address, get_subnet
from logweir.functions.text import null_if_missing
from logweir.operators.frames import extend
from logweir.sinks.versioned import VersionedTable
from logweir.sinks.warehouse import PARTITION_COLUMNS

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONFIG_KEY = "spark.logweir.masking.secret"

MASKED_COLUMNS = {
    "dataset": "string",
    "table_name": "string",
    "date_start": "date",
    "request_time": "timestamp_ntz",
    "request_path": "string",
    "http_status_code": "int",
    "total_bytes": "double",
    "subnet": "string",
    "client_token": "string",
    "card_token": "string",
}

_SHA256_BLOCK_BYTES = 64


def masked_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of masked requests, partitioned by source table and date."""
    return VersionedTable(spark, path, MASKED_COLUMNS, PARTITION_COLUMNS)


def publish_masked(requests: DataFrame, secret: str, table: VersionedTable) -> None:
    """Mask the requests and overwrite ``table`` with the result."""
    table.replace(table.folders(), mask_requests(requests, secret))


def mask_requests(requests: DataFrame, secret: str) -> DataFrame:
    """Tokenize IP addresses and smart cards with HMAC-SHA256 keyed by ``secret``; keep the subnet."""
    card_expr = f"if(layout = 'cloudfront_legacy', {null_if_missing('custom_field_unprocessed')}, NULL)"
    with_pads = extend(
        _with_key_pads(requests, secret), _address=normal_address("client_ip")
    )
    masked = extend(
        with_pads,
        subnet=get_subnet("_address"),
        client_token=_hmac_expr(null_if_missing("client_ip")),
        card_token=_hmac_expr(card_expr),
    )
    return masked.selectExpr(*MASKED_COLUMNS)


def _with_key_pads(df: DataFrame, secret: str) -> DataFrame:
    """Add the RFC 2104 inner and outer padded keys, passed as data to keep them out of query plans."""
    if not secret:
        raise ValueError("masking needs a secret")
    key = secret.encode()
    if len(key) > _SHA256_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_SHA256_BLOCK_BYTES, b"\0")
    pads = {
        "_inner": [bytes(b ^ 0x36 for b in key)],
        "_outer": [bytes(b ^ 0x5C for b in key)],
    }
    pads_df = df.sparkSession.createDataFrame(pa.table(pads))
    return df.withColumns({name: pads_df.select(name).scalar() for name in pads})


def _hmac_expr(text: str) -> str:
    return (
        f"sha2(concat(_outer, unhex(sha2(concat(_inner, binary({text})), 256))), 256)"
    )
