"""Assign rows to shards using a Maglev consistent hashing lookup table.

See Eisenbud et al., "Maglev" (NSDI 2016). Shards fill the table round-robin, each taking the first
free slot in its own permutation of the slots. Slot counts therefore differ by at most one, and
adding or removing a shard reassigns few rows beyond the necessary minimum.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.syntax import identifier
from logweir.llm.corpus import constant_array
from logweir.operators.frames import summarise

# The lookup table is broadcast. Its size is configured and does not depend on data volume.
MAX_SLOTS = 1 << 21


def build_lookup_table(shards: int | Iterable[int], slots: int = 65_537) -> list[int]:
    """Return the shard id for each slot. ``shards`` is a shard count or the active shard ids.

    ``slots`` must be prime, should be at least 100 times the number of shards, and must stay the
    same when shards are added or removed.
    """
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not 1 <= len(shard_ids) <= slots <= MAX_SLOTS:
        raise ValueError(f"expected 1 <= shards <= slots <= {MAX_SLOTS:,}")
    if slots < 2 or any(
        slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"the number of slots must be prime, and {slots} is not")
    slot_to_shard: dict[int, int] = {}
    round_robin = cycle(
        [(shard, _slot_permutation(shard, slots)) for shard in shard_ids]
    )
    for shard, permutation in islice(round_robin, slots):
        slot_to_shard[
            next(slot for slot in permutation if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(slots)]


def assign_shards(
    df: DataFrame, shards: int | Iterable[int], key: str = "doc_id", slots: int = 65_537
) -> DataFrame:
    """Add the ``slot`` and ``shard`` for each row's key, without a shuffle or a Python UDF.

    Keys are hashed as strings, so the assignment does not depend on the key's type. Rows with equal
    keys share a shard, as do all rows with a null key. All rows are preserved, and empty input
    gives empty output. Existing ``slot`` and ``shard`` columns are replaced.
    """
    slot_to_shard = constant_array(build_lookup_table(shards, slots)).cast("array<int>")
    lookup_df = df.sparkSession.range(1).select(
        F.posexplode(slot_to_shard).alias("slot", "shard")
    )
    slot = F.expr(f"int(pmod(xxhash64(string({identifier(key)})), {slots}))")
    slotted_df = df.withColumn("slot", slot).drop("shard")
    sharded_df = slotted_df.join(F.broadcast(lookup_df), "slot")
    return sharded_df.select(*map(identifier, slotted_df.columns), "shard")


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a new directory and return row counts per file.

    A shard that is too large for one task, for example due to key skew, is split across several.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
    files_df = written_df.select(
        "shard", written_df.metadataColumn("_metadata").file_path.alias("file")
    )
    return summarise(files_df, ["shard", "file"], n_rows="count(*)")


def _slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Return the shard's slot permutation. ``slots`` is prime, so any stride visits every slot."""
    seed = int.from_bytes(hashlib.sha256(str(shard).encode()).digest(), "big")
    start = seed % slots
    stride = seed // slots % (slots - 1) + 1
    return ((start + step * stride) % slots for step in range(slots))
