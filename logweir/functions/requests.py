"""SQL expressions over the canonical request columns, shared across reports."""

from __future__ import annotations

from logweir.functions.text import (
    null_if_missing,
    is_present,
    percent_decoded,
    trim_whitespace,
)

IS_SUCCESS = "(http_status_code BETWEEN 200 AND 299)"
IS_CLIENT_ERROR = "(http_status_code BETWEEN 400 AND 499)"
IS_SERVER_ERROR = "(http_status_code BETWEEN 500 AND 599)"
IS_ERROR = "(http_status_code BETWEEN 400 AND 599)"
IS_EVENING = "(hour(request_time) BETWEEN 18 AND 21)"

CLIENT_IP = null_if_missing("client_ip")
HAS_CLIENT_AND_TIME = f"(request_time IS NOT NULL AND {is_present('client_ip')})"

# Host and path of a stored request, normalised for matching against service rules.
HOST_AND_PATH = {
    "host": "lower(coalesce(request_host, ''))",
    "path": "lower(coalesce(request_path, ''))",
}

# Null or negative sizes are unknown and count as zero in sums.
KNOWN_BYTES = "if(total_bytes > 0, total_bytes, 0D)"

BYTES_SUM = f"sum({KNOWN_BYTES})"
SERVER_ERROR_COUNT = f"count_if({IS_SERVER_ERROR})"
VOLUME_AGGREGATES = {"requests": "count(*)", "bytes": BYTES_SUM}

# akamai and housecdn log turnaround times in milliseconds, the other CDNs in seconds.
LATENCY_MS = (
    "if(turnaround_time >= 0, "
    "double(turnaround_time) * if(layout IN ('akamai', 'housecdn'), 1, 1000), NULL)"
)


def extract_asset(path: str) -> str:
    """Extract the channel or title: the lower-cased path before the manifest or track segment."""
    return f"split(lower({path}), '/(?:manifest|audio-|video-)', 2)[0]"


def extract_player(user_agent: str) -> str:
    """Extract the leading ``product/version`` from a user agent, which may be percent-encoded."""
    return f"substring_index({trim_whitespace(percent_decoded(user_agent))}, ' ', 1)"
