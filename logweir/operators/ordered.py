"""Order-dependent window calculations that stay parallel under key skew.

A window partitioned by client or object sends all of a gateway's requests, or all lines of a
backfill file, to one task. These helpers split each key's rows into ordered blocks, so that
windows are partitioned by key and block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logweir.functions.times import time_bucket_index
from logweir.operators.frames import extend, summarise
from logweir.session import checkpointed

BLOCK_SECONDS = 600
LINE_BLOCK = "shiftright(line_no, 14)"

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def time_block(time_expr: str) -> str:
    """Return the index of the ten-minute block that contains the timestamp."""
    return time_bucket_index(time_expr, BLOCK_SECONDS)


def over(keys: Sequence[str], order_by: str, frame: str = "") -> str:
    """Build a SQL ``OVER`` clause."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by} {frame})"


def with_preceding_max(
    df: DataFrame, name: str, value: str, keys: Sequence[str], order_by: str, block: str
) -> DataFrame:
    """Add the maximum ``value`` over the key's preceding rows, or null.

    Keys must be non-null, ``order_by`` must be unique within a key, and ``block`` must be
    non-decreasing in that order. With a struct whose first field is the sort key, this
    forward-fills the latest value.
    """
    return _with_preceding_aggregate(
        df, name, f"max({value})", "max", "greatest({}, {})", keys, order_by, block
    )


def with_preceding_count(
    df: DataFrame, name: str, keys: Sequence[str], order_by: str, block: str
) -> DataFrame:
    """Add the count of the key's preceding rows; see ``with_preceding_max`` for the arguments."""
    return _with_preceding_aggregate(
        df, name, "count(*)", "sum", "coalesce({}, 0) + {}", keys, order_by, block
    )


def _with_preceding_aggregate(
    df: DataFrame,
    name: str,
    agg_expr: str,
    merge_function: str,
    combine_template: str,
    keys: Sequence[str],
    order_by: str,
    block: str,
) -> DataFrame:
    with_block = extend(df, _block=f"coalesce({block}, 0)")
    block_keys = [*keys, "_block"]
    block_totals = summarise(with_block, block_keys, _total=agg_expr)
    preceding_expr = (
        f"{merge_function}(_total) {over(keys, '_block', PRECEDING_ROWS_FRAME)}"
    )
    preceding_totals = block_totals.selectExpr(
        *block_keys, f"{preceding_expr} AS _carried"
    )
    result = combine_template.format(
        "_carried", f"{agg_expr} {over(block_keys, order_by, PRECEDING_ROWS_FRAME)}"
    )
    joined = with_block.join(preceding_totals, block_keys)
    return extend(joined, **{name: result}).drop("_block", "_carried")


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], /, **amounts: str
) -> DataFrame:
    """Add a global running total for each amount, excluding the current row.

    Rows are range-partitioned by ``order_by``, and only the partition totals go to a single task.
    """
    partitioned = checkpointed(
        extend(df.repartitionByRange(*order_by), _range="spark_partition_id()")
    )
    totals = summarise(
        partitioned,
        ["_range"],
        **{name: f"sum({sql})" for name, sql in amounts.items()},
    )
    global_window = f"OVER (ORDER BY _range {PRECEDING_ROWS_FRAME})"
    offsets = totals.selectExpr(
        "_range", *(f"sum({name}) {global_window} AS _{name}" for name in amounts)
    )
    partition_window = over(["_range"], ", ".join(order_by), PRECEDING_ROWS_FRAME)
    sum_exprs = {
        name: f"coalesce(_{name}, 0) + coalesce(sum({sql}) {partition_window}, 0)"
        for name, sql in amounts.items()
    }
    return extend(partitioned.join(offsets, "_range"), **sum_exprs).select(
        *df.columns, *sum_exprs
    )


def with_overlapping_blocks(
    df: DataFrame, time_expr: str, overlap_seconds: int
) -> DataFrame:
    """Assign rows to a time ``block``, copying those near a boundary into the adjacent block.

    Use a positive ``overlap_seconds`` for lookback windows and a negative one for lookahead
    windows. ``is_copy`` flags the copies, which only provide context and must not be counted.
    """
    if abs(overlap_seconds) > BLOCK_SECONDS:
        raise ValueError(f"the reach must be at most {BLOCK_SECONDS} seconds")
    shifted_block = time_block(f"({time_expr} + INTERVAL '{overlap_seconds}' SECOND)")
    blocks = "if(_home = _reached, array(_home), array(_home, _reached))"
    return (
        extend(df, _home=time_block(time_expr), _reached=shifted_block)
        .selectExpr("*", f"explode({blocks}) AS block")
        .selectExpr("*", "block <> _home AS is_copy")
        .drop("_home", "_reached")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a one-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, so skewed groups add no extra cost.
    """
    return extend(df, place=f"row_number() {over(keys, order_by)}").filter(
        f"place <= {n}"
    )
