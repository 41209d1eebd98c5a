"""Playback quality metrics from the Common Media Client Data (CMCD, CTA-5004) sent by players."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.functions.syntax import literal, matches, sum_aggregates
from logweir.functions.text import as_integer, decode_percent_escapes
from logweir.operators.frames import extend, pin, summarise
from logweir.operators.ordered import PRECEDING_ROWS_FRAME, over, time_block

_PAIRED_QUOTES = r'(?:[^"]++|"[^"]*+")*+'
_UP_TO_UNQUOTED_COMMA = r'(?:[^,"]++|"[^"]*+")*+'


def parse_player_data(requests: DataFrame) -> DataFrame:
    """Extract ``sid``, time, ``is_stall`` and video ``bitrate`` from requests with valid CMCD."""
    with_cmcd = requests.filter("cmcd IS NOT NULL AND request_time IS NOT NULL")
    well_formed = pin(with_cmcd, data=decode_percent_escapes("cmcd", '=,"')).filter(
        matches("data", _PAIRED_QUOTES)
    )
    items = pin(
        well_formed,
        **{f"{key}_item": _first_item_expr(key) for key in ("sid", "bs", "ot", "br")},
    )
    return items.filter(matches("sid_item", 'sid="[^"]+"')).selectExpr(
        "substr(sid_item, 6, length(sid_item) - 6) AS sid",
        "request_time",
        "bs_item = 'bs' AS is_stall",
        f"if(ot_item = 'ot=v', {as_integer('substr(br_item, 4)')}, NULL) AS bitrate",
    )


def compute_playback_quality(requests: DataFrame) -> DataFrame:
    """Compute stalls, mean video bitrate and bitrate downshifts per playback session.

    Requests are aggregated by timestamp, then time block, then session, counting downshifts between
    adjacent rows at each level. This avoids skew when many players share a session ID.
    """
    per_timestamp = summarise(
        parse_player_data(requests).withColumnRenamed("request_time", "started_at"),
        ["sid", "started_at"],
        requests="count(*)",
        stalls="count_if(is_stall)",
        video_requests="count(bitrate)",
        bitrate_sum="sum(bitrate)",
        downshifts="0L",
        first_bitrate="min(bitrate)",
        last_bitrate="max(bitrate)",
    )
    per_block = _merge_consecutive_spans(
        extend(per_timestamp, block=time_block("started_at")), ["sid", "block"]
    )
    sessions = _merge_consecutive_spans(per_block, ["sid"])
    mean_expr = "try_divide(bitrate_sum, video_requests) AS mean_bitrate"
    return sessions.selectExpr(
        "sid", "requests", "started_at", "stalls", mean_expr, "downshifts"
    )


def _first_item_expr(key: str) -> str:
    """Build SQL to extract the first ``key=value`` or bare ``key`` in ``data``; empty if absent."""
    other_items = f"(?:(?!{key}[=,]){_UP_TO_UNQUOTED_COMMA},)*+"
    pattern = rf"^{other_items}({key}(?:={_UP_TO_UNQUOTED_COMMA})?)(?:,|\z)"
    return f"regexp_extract(data, {literal(pattern)})"


def _merge_consecutive_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each group's consecutive time spans into one row, counting downshifts between them."""
    prev_bitrate = f"last(last_bitrate) IGNORE NULLS {over(keys, 'started_at', PRECEDING_ROWS_FRAME)}"
    video_time = "if(video_requests > 0, started_at, NULL)"
    return summarise(
        extend(spans, dropped=f"first_bitrate < {prev_bitrate}"),
        keys,
        **sum_aggregates(["requests", "stalls", "video_requests", "bitrate_sum"]),
        downshifts="sum(downshifts) + count_if(dropped)",
        first_bitrate=f"min_by(first_bitrate, {video_time})",
        last_bitrate=f"max_by(last_bitrate, {video_time})",
        started_at="min(started_at)",
    )
