"""Exact set membership using a Bloom filter cascade, built and queried with Spark expressions.

See Larisch et al., "CRLite" (IEEE S&P 2017). The first level stores the member keys, the second
stores the first level's false positives, the third stores the members that are false positives of
the second, and so on until a level has none. This takes a few bytes per member, regardless of key
length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.corpus import constant_array
from logweir.session import checkpointed

MAX_FILTER_BYTES = 16 << 20

_LATER_LEVEL_FPP = 1 / 16


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit words, in which each key sets ``hashes`` bits."""

    words: tuple[int, ...]
    hashes: int
    salt: int

    @classmethod
    def of(
        cls, keys_df: DataFrame, num_keys: int, fpp: float, salt: int
    ) -> BloomFilter:
        """Build a size-capped filter. At the cap, the false positive rate may exceed ``fpp``."""
        optimal_words = math.ceil(num_keys * -math.log(fpp) / math.log(2) ** 2 / 64)
        num_words = min(optimal_words, MAX_FILTER_BYTES // 8)
        num_hashes = min(
            math.ceil(-math.log2(fpp)), round(64 * num_words / num_keys * math.log(2))
        )
        if num_hashes < 1:
            raise ValueError(
                f"{num_keys:,} keys do not fit a filter of {MAX_FILTER_BYTES:,} bytes"
            )
        probes_df = keys_df.select(
            "key", F.explode(_probe_indices(num_hashes)).alias("probe")
        )
        word_index, bit_index = _bit_position(
            F.col("key"), F.col("probe"), salt, num_words
        )
        mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        words_by_index = dict(
            probes_df.groupBy(word_index).agg(F.bit_or(mask)).collect()
        )
        return cls(
            tuple(words_by_index.get(i, 0) for i in range(num_words)), num_hashes, salt
        )

    def might_contain(self, key: Column) -> Column:
        """Test membership, with possible false positives but no false negatives."""

        def is_bit_set(probe: Column) -> Column:
            word_index, bit_index = _bit_position(
                key, probe, self.salt, len(self.words)
            )
            return (
                F.getbit(F.get(constant_array(self.words), word_index), bit_index) == 1
            )

        return F.forall(_probe_indices(self.hashes), is_bit_set)


@dataclass(frozen=True)
class BloomFilterCascade:
    """An exact membership test for keys in the universe it was built from."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(cls, members_df: DataFrame, universe_df: DataFrame) -> BloomFilterCascade:
        """Build a cascade from two DataFrames with a string ``key`` column; duplicates are allowed.

        The universe is scanned twice, but only keys that pass the first level are shuffled.
        """
        included_df = checkpointed(members_df.select("key").distinct())
        if not (num_keys := included_df.count()):
            return cls(())
        universe_size = universe_df.selectExpr("approx_count_distinct(key)").first()[0]
        levels = [
            BloomFilter.of(
                included_df,
                num_keys,
                min(num_keys / (universe_size + 1), _LATER_LEVEL_FPP),
                0,
            )
        ]
        matched_df = universe_df.select("key").filter(
            levels[0].might_contain(F.col("key"))
        )
        false_positives_df = checkpointed(matched_df.distinct().exceptAll(included_df))
        while num_keys := false_positives_df.count():
            levels.append(
                BloomFilter.of(
                    false_positives_df, num_keys, _LATER_LEVEL_FPP, len(levels)
                )
            )
            matched_df = included_df.filter(levels[-1].might_contain(F.col("key")))
            included_df = false_positives_df
            false_positives_df = checkpointed(matched_df)
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test membership. Keys outside the universe may produce false positives."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member


def _probe_indices(num_hashes: int) -> Column:
    return F.sequence(F.lit(1), F.lit(num_hashes))


def _bit_position(
    key: Column, probe: Column, salt: int, num_words: int
) -> tuple[Column, Column]:
    key_hash = F.xxhash64(F.lit(salt), probe, key)
    return F.pmod(key_hash, F.lit(num_words)).cast("int"), F.shiftrightunsigned(
        key_hash, 58
    ).cast("int")
