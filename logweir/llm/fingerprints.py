"""Locality-sensitive text fingerprints: similar texts produce similar digests.

Based on Oliver et al., "TLSH: A Locality Sensitive Hash" (CTC 2013), with a custom hash function
and digest layout. Byte triplets from a sliding window are counted in 256 buckets, and the digest
stores only the quartile of each bucket's count.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.arrays import make_hash_multipliers

BUCKETS = 256
MAX_DIFFERENCE = 512

# Byte offsets of every triplet that starts at the first byte of a five-byte window.
_TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 1, 4), (0, 2, 3), (0, 2, 4), (0, 3, 4))
_MASKS = np.array(
    [[sum(0xFF << 8 * offset for offset in triplet)] for triplet in _TRIPLETS],
    np.uint64,
)
_MULTIPLIERS = make_hash_multipliers("triplets", len(_TRIPLETS))[:, None]
_CHUNK_SIZE = 1 << 13
_LENGTH_STEP = 1.3
_HEADER_DIGITS = 6
_LOW_BITS = 0x55555555


def fingerprint(text: Column) -> Column:
    """Compute a text's digest as 134 hexadecimal digits.

    The digest holds a checksum (2 digits), the log length (2), the ratios of the first and second
    quartiles to the third (1 each), and two bits per bucket. The full UTF-8 text is hashed without
    truncation. There is no minimum length, and null is treated as an empty string.
    """
    data = F.coalesce(text.cast("string"), F.lit("")).cast("binary")
    return F.arrow_udf(_compute_digests, "string")(data)


def add_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, replacing any existing one.

    All rows are preserved, including duplicates. Empty input produces empty output.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))


def difference(left: Column, right: Column) -> Column:
    """Return the distance between two digests, from 0 (equal) to ``MAX_DIFFERENCE``.

    Each bucket adds the distance between its quartiles, or 6 if they are at opposite extremes.
    Lengths and quartile ratios add 1 for the first step of difference and 12 for each further
    step. The result is null if either digest is null.
    """

    def field_distance(start: int, digits: int) -> Column:
        return F.abs(
            _parse_hex_field(left, start, digits)
            - _parse_hex_field(right, start, digits)
        )

    def add_bucket_distance(acc: Column, start: Column) -> Column:
        return acc + _bucket_distance(
            _parse_hex_field(left, start, 8), _parse_hex_field(right, start, 8)
        )

    field_diffs = [field_distance(3, 2), field_distance(5, 1), field_distance(6, 1)]
    header_distance = F.least(field_distance(1, 2), F.lit(1)) + sum(
        F.greatest(n, 12 * n - 11) for n in field_diffs
    )
    starts = F.lit(list(range(_HEADER_DIGITS + 1, _HEADER_DIGITS + BUCKETS // 2, 8)))
    distance = F.least(
        F.aggregate(starts, header_distance, add_bucket_distance), F.lit(MAX_DIFFERENCE)
    )
    return F.when(left.isNotNull() & right.isNotNull(), distance)


def likeness(left: Column, right: Column) -> Column:
    """Convert ``difference`` to a similarity score from 0 (maximally different) to 1 (equal)."""
    return 1 - difference(left, right) / MAX_DIFFERENCE


def _parse_hex_field(digest: Column, start: Column | int, digits: int) -> Column:
    return F.conv(F.substring(digest, start, digits), 16, 10).cast("bigint")


def _bucket_distance(left: Column, right: Column) -> Column:
    """Sum the distances between the sixteen two-bit quartile codes packed into each integer."""

    def packed_distance(x: Column, y: Column) -> Column:
        diff = x.bitwiseXOR(y)
        low = diff.bitwiseAND(_LOW_BITS)
        high = F.shiftright(diff, 1).bitwiseAND(_LOW_BITS)
        is_outer = F.bitwise_not(x.bitwiseXOR(F.shiftright(x, 1)))
        two_apart = high.bitwiseAND(F.bitwise_not(low))
        three_apart = high.bitwiseAND(low).bitwiseAND(is_outer)
        return (
            F.bit_count(low) + 2 * F.bit_count(two_apart) + 5 * F.bit_count(three_apart)
        )

    return F.zip_with(F.array(left), F.array(right), packed_distance)[0]


def _compute_digests(texts: pa.Array) -> pa.Array:
    return pa.array([_compute_digest(text.as_py()) for text in texts], pa.string())


def _compute_digest(data: bytes) -> str:
    windows = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(data), _CHUNK_SIZE):
        buckets = (
            windows[start : start + _CHUNK_SIZE].copy() & _MASKS
        ) * _MULTIPLIERS >> 56
        counts += np.bincount(buckets.view(np.int64).ravel(), minlength=BUCKETS)
    quartiles = np.sort(counts)[BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    body = np.searchsorted(quartiles, counts).reshape(-1, 4) @ (64, 16, 4, 1)
    q1, q2, q3 = quartiles.tolist()
    ratios = 15 * q1 // max(q3, 1) << 4 | 15 * q2 // max(q3, 1)
    header = bytes(
        [zlib.crc32(data) & 0xFF, int(math.log(len(data) + 1, _LENGTH_STEP)), ratios]
    )
    return (header + body.astype(np.uint8).tobytes()).hex()
