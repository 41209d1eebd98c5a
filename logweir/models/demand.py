"""Forecast hourly requests per CDN for capacity planning."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame

from logweir.functions.syntax import literal
from logweir.operators.frames import extend, summarise

HISTORY_DAYS = 7
# Maximum shrinkage of a CDN's hourly profile toward the pooled profile of all CDNs.
MAX_POOLING = 0.5


def forecast_day(requests: DataFrame, day: date) -> DataFrame:
    """Return actual, baseline and forecast request counts per CDN for each hour of ``day``.

    The baseline is the mean of the same hour over the previous week. All CDNs serve the same
    audience, so their pooled profile is a more stable estimate of daily seasonality. The forecast
    shrinks each baseline toward it, but only as far as day-to-day variance explains the difference
    between the two. Only earlier days are used for training.
    """
    hour_window = "OVER (PARTITION BY hour)"
    cdn_window = "OVER (PARTITION BY layout)"
    pooled_share = (
        f"coalesce(try_divide(sum(own) {hour_window}, sum(volume) {hour_window}), 0)"
    )
    hourly_stats = extend(
        _compute_hourly_stats(requests, day), gap=f"volume * {pooled_share} - own"
    )
    shrinkage = (
        f"least({literal(MAX_POOLING)}, try_divide(noise, sum(gap * gap) {cdn_window}))"
    )
    return hourly_stats.selectExpr(
        "layout",
        f"{literal(datetime.combine(day, time()))} + INTERVAL '1' HOUR * hour AS hour_start",
        "actual AS actual_requests",
        "own AS baseline_requests",
        f"own + {shrinkage} * gap AS forecast_requests",
    )


def _compute_hourly_stats(requests: DataFrame, day: date) -> DataFrame:
    """Return 24 hourly rows for each CDN that has requests before ``day``.

    Each row has the hour's ``actual`` count and historical mean (``own``), plus the CDN's totals
    over all hours of these means (``volume``) and of their variances (``noise``).
    """
    timestamped = extend(
        requests.filter("request_time IS NOT NULL"),
        hour="hour(request_time)",
        age=f"datediff({literal(day)}, date(request_time))",
    )
    lookback_count = f"if(age BETWEEN 1 AND {HISTORY_DAYS}, double(count), 0)"
    hourly_stats = summarise(
        timestamped.groupBy("layout", "hour", "age").count(),
        ["layout", "hour"],
        actual="sum(if(age = 0, count, 0))",
        mean=f"sum({lookback_count}) / {HISTORY_DAYS}",
        mean_square=f"sum(pow({lookback_count}, 2)) / {HISTORY_DAYS}",
        oldest="max(age)",
    )
    cdn_stats = summarise(
        hourly_stats,
        ["layout"],
        has_history="max(oldest) > 0",
        volume="sum(mean)",
        noise=f"greatest(sum(mean_square - mean * mean), 0) / {HISTORY_DAYS - 1}",
        by_hour="map_from_entries(collect_list((hour, (actual, mean))))",
    )
    return extend(
        cdn_stats.filter("has_history").selectExpr(
            "*", "explode(sequence(0, 23)) AS hour"
        ),
        actual="coalesce(by_hour[hour].actual, 0)",
        own="coalesce(by_hour[hour].mean, 0)",
    )
