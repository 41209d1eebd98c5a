"""Test lookup table balance and stability, shard assignment and sharded writes."""

from __future__ import annotations

from collections import Counter

import pytest
import xxhash

from logweir.llm.queries import NUM_SHARDS, sharded_documents
from logweir.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    create_documents_df,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import physical_plan, rows


@pytest.mark.parametrize("shards", [1, 7, 256])
def test_slot_counts_differ_by_at_most_one(shards):
    slot_counts = Counter(build_lookup_table(shards))
    assert sorted(slot_counts) == list(range(shards))
    assert max(slot_counts.values()) - min(slot_counts.values()) <= 1


@pytest.mark.parametrize("changed", [range(101), set(range(100)) - {40}])
def test_adding_or_removing_a_shard_reassigns_few_slots(changed):
    before = build_lookup_table(100)
    after = build_lookup_table(changed)
    assert sum(old != new for old, new in zip(before, after)) < 0.02 * len(before)


@pytest.mark.parametrize(
    "shards, slots", [(0, 7), (8, 7), (2, 9), (1, 1), (2, 2**31 - 1)]
)
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_stored_documents_are_sharded_without_a_shuffle(spark, larger_dir):
    sharded_df = sharded_documents(spark, larger_dir)
    lookup_table = build_lookup_table(NUM_SHARDS)

    def get_expected_shard(doc_id: int) -> int:
        digest = xxhash.xxh64(str(doc_id).encode(), seed=42).digest()
        return lookup_table[
            int.from_bytes(digest, "big", signed=True) % len(lookup_table)
        ]

    expected = [
        (doc_id, text, get_expected_shard(doc_id))
        for doc_id, text in sorted(read_document_texts(larger_dir).items())
    ]
    assert rows(sharded_df, "doc_id", "text", "shard") == expected
    assert "BroadcastHashJoin" in physical_plan(sharded_df)
    assert "partitioning" not in physical_plan(sharded_df)
    assert_no_python_udfs(sharded_df)


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_TEXTS, "x", "y" * 2_000_000], [None, None, -1, 3, 4, 5, 3, 6]
    )
    sharded_df = assign_shards(with_conflicting_columns(docs_df, "shard", "slot"), 3)
    manifest_df = write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(written_df, "doc_id", "text") == rows(docs_df)
    assert written_df.select("doc_id", "shard").distinct().count() == 6
    assert rows(manifest_df, "shard", "n_rows") == rows(
        sharded_df.groupBy("shard").count()
    )


def test_empty_table(spark, tmp_path):
    assert (
        rows(
            write_shards(
                assign_shards(create_documents_df(spark, []), 3), str(tmp_path / "none")
            )
        )
        == []
    )
