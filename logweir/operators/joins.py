"""Joins that handle skewed keys and inputs too large to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.operators.frames import extend
from logweir.operators.ordered import LINE_BLOCK
from logweir.session import checkpointed

MAX_BROADCAST_BYTES = 64 << 20
MAX_HOT_GROUPS = 50_000
MIN_HOT_ROWS = 64
NUM_SALT_BUCKETS = 64


def broadcast_if_small(df: DataFrame, limit: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Materialize one side of a join and broadcast it if it measures at most ``limit`` bytes.

    By default, Spark learns the size of a derived side only after it has started shuffling the
    other one. Above the limit, the join falls back to a regular shuffle join.
    """
    materialized = checkpointed(df)
    return F.broadcast(materialized) if _size(materialized) <= limit else materialized


def join_objects(
    lines: DataFrame,
    objects: DataFrame,
    how: str = "inner",
    limit: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join lines to object metadata on ``uri`` without shuffling a whole object to one task.

    If ``objects`` is too large to broadcast, each row is replicated for every block of the
    object's lines, and the join key becomes uri and block.
    """
    objects = checkpointed(objects)
    if _size(objects) <= limit:
        return lines.join(F.broadcast(objects), "uri", how)
    with_block = extend(lines, _block=f"coalesce({LINE_BLOCK}, 0)")
    replicated = with_block.select("uri", "_block").distinct().join(objects, "uri")
    return with_block.join(replicated, ["uri", "_block"], how).drop("_block")


def join_salted(
    df: DataFrame,
    small_df: DataFrame,
    key: str,
    salt_expr: str,
    how: str = "inner",
    limit: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join to a much smaller DataFrame without shuffling all rows of a key to one task.

    If ``small_df`` is too large to broadcast, it is replicated across salt buckets, and the
    numeric ``salt_expr`` assigns each row of ``df`` to a bucket.
    """
    small_df = checkpointed(small_df)
    if _size(small_df) <= limit:
        return df.join(F.broadcast(small_df), key, how)
    replicated = extend(
        small_df, _salt=f"explode(sequence(0L, {NUM_SALT_BUCKETS - 1}))"
    )
    salted = extend(df, _salt=f"pmod({salt_expr}, {NUM_SALT_BUCKETS})")
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def join_groups(
    df: DataFrame,
    groups: DataFrame,
    key: str | list[str],
    count_col: str,
    hot_groups: int = MAX_HOT_GROUPS,
) -> DataFrame:
    """Inner-join to ``groups``, one narrow row per ``key`` with its row count in ``count_col``.

    A hot group has at least ``1 / hot_groups`` of all rows, so at most ``hot_groups`` exist. They
    are broadcast to avoid shuffling their rows; only the smaller groups are shuffled. Both inputs
    are read more than once and should be materialized.
    """
    total_rows = groups.agg(F.sum(count_col)).first()[0] or 0
    is_hot = F.col(count_col) >= max(total_rows / hot_groups, MIN_HOT_ROWS)
    hot_df = groups.filter(is_hot)
    remaining_df = df.join(F.broadcast(hot_df.select(key)), key, "left_anti")
    return df.join(F.broadcast(hot_df), key).unionByName(
        remaining_df.join(groups.filter(~is_hot), key)
    )


def _size(df: DataFrame) -> int:
    return df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
