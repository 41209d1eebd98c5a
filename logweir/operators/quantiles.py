"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from logweir.functions.syntax import any_of
from logweir.operators.frames import extend, join_summary, summarise
from logweir.operators.ordered import over

# Monotonic log-scale bucket index. Values in one bucket are within about 1.6% of each other.
_LOG_BUCKET = "floor(signum(value) * log1p(abs(double(value))) * 64)"


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, int],
    sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute nearest-rank percentiles of the finite, non-null ``value`` column for each group.

    Returns the keys, ``row_count``, one column per entry of ``percentiles``, and one per entry of
    ``sums``, which sums an expression of ``value`` over the group's rows.

    To avoid sorting a whole group in one task, values are counted in narrow histogram buckets.
    Cumulative counts locate the bucket containing each target rank, and only those are sorted.
    """
    sums = sums or {}
    bucket_keys = [*keys, "band"]
    value_counts = extend(
        summarise(df, [*keys, "value"], copies="count(*)"), band=_LOG_BUCKET
    )
    bucket_sums = {name: f"sum(({sql}) * copies)" for name, sql in sums.items()}
    histogram = summarise(
        value_counts, bucket_keys, band_rows="sum(copies)", **bucket_sums
    )
    group_window = f"OVER (PARTITION BY {', '.join(keys)})"
    cumulative = histogram.selectExpr(
        *bucket_keys,
        "band_rows",
        f"sum(band_rows) {over(keys, 'band')} - band_rows AS rows_below",
        f"sum(band_rows) {group_window} AS row_count",
        *(f"sum({name}) {group_window} AS {name}" for name in sums),
    )
    ranks = {
        name: f"(row_count * {percent} + 99) div 100"
        for name, percent in percentiles.items()
    }
    target_buckets = cumulative.filter(
        any_of(
            f"{rank} - rows_below BETWEEN 1 AND band_rows" for rank in ranks.values()
        )
    )
    ranked = extend(
        join_summary(value_counts, target_buckets, bucket_keys),
        last_rank=f"rows_below + sum(copies) {over(bucket_keys, 'value')}",
    )
    return summarise(
        ranked,
        keys,
        **{name: f"max({name})" for name in ["row_count", *sums]},
        **{
            name: f"min(if(last_rank >= {rank}, value, NULL))"
            for name, rank in ranks.items()
        },
    )
