"""Predict cache misses so that content can be prefetched."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from logweir.functions.requests import extract_asset
from logweir.functions.syntax import literal
from logweir.functions.text import is_present
from logweir.operators.frames import extend, join_summary, summarise
from logweir.session import checkpointed

# Smoothing strength: at this many requests, the observed rate and the prior have equal weight.
PRIOR_REQUESTS = 20

_COUNT_AGGREGATES = {"requests": "count(*)", "misses": "count_if(cache_status = 0)"}
_FEATURES = {
    "asset": extract_asset("request_path"),
    "is_manifest": "contains(lower(request_path), '/manifest')",
}
_KIND_KEYS = ["table_name", "is_manifest"]
_PATH_KEYS = ["table_name", "request_path"]


def predict_miss_probabilities(requests: DataFrame, test_from: date) -> DataFrame:
    """Train on the days before ``test_from`` and predict per-path miss probability for the rest.

    Individual paths rarely recur, so the model uses shared features: a base miss rate per service
    and content type (manifest or segment), plus a residual per asset (channel or title). Both are
    shrunk toward the more general rate when based on few requests.
    """
    valid_requests = requests.filter(
        f"layout = 'akamai' AND cache_status IN (0, 1) AND {is_present('request_path')}"
    )
    training = extend(
        valid_requests.filter(f"date_start < {literal(test_from)}"), **_FEATURES
    )
    counts = checkpointed(
        summarise(training, [*_KIND_KEYS, "asset"], **_COUNT_AGGREGATES)
    )

    global_rate = (
        summarise(counts, [], rate="(sum(misses) + 1) / (sum(requests) + 2)").first()[0]
        or 0.5
    )
    smoothed_count = f"(sum(requests) + {PRIOR_REQUESTS})"
    prior_misses = literal(PRIOR_REQUESTS * global_rate)
    base_rates = summarise(
        counts, _KIND_KEYS, rate=f"(sum(misses) + {prior_misses}) / {smoothed_count}"
    )
    residual = f"sum(misses - requests * rate) / {smoothed_count}"
    asset_residuals = summarise(
        join_summary(counts, base_rates, _KIND_KEYS), ["asset"], departure=residual
    )

    test_paths = summarise(
        valid_requests.filter(f"date_start >= {literal(test_from)}"),
        _PATH_KEYS,
        **_COUNT_AGGREGATES,
    )
    path_rates = join_summary(
        extend(test_paths, **_FEATURES), base_rates, _KIND_KEYS, "left"
    )
    probability = f"coalesce(rate, {literal(global_rate)}) + coalesce(departure, 0)"
    return join_summary(path_rates, asset_residuals, ["asset"], "left").selectExpr(
        *_PATH_KEYS,
        *_COUNT_AGGREGATES,
        f"least(greatest({probability}, 0D), 1D) AS miss_probability",
    )
