"""Exact substring deduplication across documents using a distributed suffix array.

Documents are hash-partitioned into blocks. The suffix array is sharded by the closing trigger of
each suffix's phrase (see ``prefix_free``), since equal strings share that trigger. Blocks and
shards then exchange two rounds of messages:

1. Blocks send a four-byte tag per distinct trigger, and shards report which tags also occur
   elsewhere. A phrase whose trigger occurs once cannot be part of a duplicate, so this filters out
   most unique text.
2. Blocks send the remaining phrases, deduplicated, each with its earliest document id. Shards sort
   their suffixes and respond with the span of each phrase that occurs in an even earlier document.

Blocks deduplicate their messages, so even a passage in every document does not create a hot key.
Responses omit positions because a block can recompute the messages it sent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.llm.arrays import (
    to_binary_array,
    to_list_array,
    factorise_rows,
    flatten_lists,
    lengths_to_offsets,
    release_memory,
    find_run_offsets,
    to_byte_buffer,
)
from logweir.llm.corpus import TEXT_EXPR, TableSize, repartition_by_group
from logweir.llm.prefix_free import PrefixFreeParser

_PHRASES_PER_BATCH = 1 << 18
_CONTEXTS_PER_SORT = 1 << 13
_MAX_DOC_ID = 2**63 - 1
_RESULT_SCHEMA = (
    "n_bytes bigint, removed array<struct<start: bigint, length: bigint>>, kept binary"
)


def find_repeats(
    docs: DataFrame,
    length: int = 50,
    whole_characters: bool = False,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Replace ``text`` with ``n_bytes``, the ``removed`` byte spans, and the ``kept`` bytes.

    A byte is removed if it is in a substring of ``length`` UTF-8 bytes that also occurs in a
    document with a smaller ``doc_id``. The result is exact: hashes only determine where bytes are
    compared. Spans have a zero-based ``start`` and a ``length``, and are never adjacent or
    overlapping. With ``whole_characters``, a character is removed only if all its bytes are, so
    ``kept`` is valid UTF-8.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and each gets its own result; null ids sort last. Other columns are preserved unless their
    names collide with the output columns. Each task holds about ``block_bytes`` of text, or a
    single text if that is longer.
    """
    repeats_df = _search_repeats(docs, length, whole_characters, block_bytes)
    result_columns = StructType.fromDDL(_RESULT_SCHEMA).names
    result_df = repeats_df.withColumn(
        "row", F.col("row").dropFields("text", *result_columns)
    )
    return result_df.select("row.*", *result_columns)


def remove_repeats(
    docs: DataFrame, length: int = 50, block_bytes: int = 8 << 20
) -> DataFrame:
    """Remove the whole characters that ``find_repeats`` flags from ``text``, keeping all columns.

    A document is dropped if removal leaves it empty or whitespace-only. Null text becomes empty.
    """
    repeats_df = _search_repeats(docs, length, True, block_bytes).withColumn(
        "kept", F.expr("string(kept)")
    )
    filtered_df = repeats_df.filter(
        (F.size("removed") == 0) | F.col("kept").rlike(r"\S")
    )
    return filtered_df.select(
        F.col("row").withField("text", F.col("kept")).alias("row")
    ).select("row.*")


def _search_repeats(
    docs: DataFrame, length: int, whole_characters: bool, block_bytes: int
) -> DataFrame:
    spark = docs.sparkSession
    table_size = TableSize.of(docs)
    num_blocks = table_size.tasks(spark, block_bytes)
    num_shards = table_size.tasks(spark, 2 * block_bytes)
    search = _RepeatSearch(PrefixFreeParser(length), num_shards, whole_characters)
    keyed_df = docs.select(
        F.struct("*").withField("text", F.lit("")).alias("row"),
        F.expr(f"coalesce(bigint(doc_id), {_MAX_DOC_ID}) AS owner"),
        F.expr(f"binary({TEXT_EXPR}) AS text"),
        F.expr(f"int(pmod(xxhash64(doc_id, {TEXT_EXPR}), {num_blocks})) AS block"),
    )
    texts_df = repartition_by_group(keyed_df, "block", num_blocks)

    def apply_per_block(
        responses: DataFrame, func: Callable, schema: StructType | str
    ) -> DataFrame:
        grouped = repartition_by_group(responses, "block", num_blocks).groupBy("block")
        cogrouped = texts_df.groupBy("block").cogroup(grouped)
        return cogrouped.applyInArrow(
            lambda block, block_responses: func(block, block_responses), schema
        )

    def apply_per_shard(
        messages: DataFrame, func: Callable, response_ddl: str
    ) -> DataFrame:
        grouped = repartition_by_group(messages, "shard", num_shards).groupBy("shard")
        return grouped.applyInArrow(
            lambda table: func(table), f"block int, shard int, {response_ddl}"
        )

    tags_df = texts_df.groupBy("block").applyInArrow(
        lambda block: search.send_triggers(block),
        "block int, shard int, tags array<int>",
    )
    recurring_df = apply_per_shard(
        tags_df, search.count_triggers, "recurs array<boolean>"
    )
    phrases_df = apply_per_block(
        recurring_df,
        search.send_phrases,
        "block int, shard int, count bigint, packed binary",
    )
    covered_df = apply_per_shard(phrases_df, search.sort_phrases, "covered binary")
    schema = StructType([texts_df.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)])
    return apply_per_block(
        recurring_df.unionByName(covered_df, allowMissingColumns=True),
        search.cut,
        schema,
    )


class _TextBlock:
    """One block's texts and phrases, in a deterministic layout that is the same on every read."""

    def __init__(self, rows: pa.Table, parser: PrefixFreeParser, shards: int):
        release_memory()
        self.rows = rows.sort_by([("owner", "ascending"), ("text", "ascending")])
        self.parsing = parser
        data, offsets = to_byte_buffer(self.rows["text"])
        self.data = np.pad(data, parser.depth)
        self.offsets = offsets + parser.depth
        self.phrases = parser.phrases(self.data, self.offsets)
        hashes = parser.trigger_hashes(self.data, self.phrases.trigger)
        # Each key has the trigger's shard id in the high 32 bits and its tag in the low 32 bits.
        self.keys = ((hashes >> 32) % shards << 32 | hashes & 0xFFFFFFFF).view(np.int64)

    def dictionary(self, responses: pa.Table) -> tuple[np.ndarray, ...]:
        """Deduplicate the contexts of phrases with a recurring trigger, ordered by shard.

        Returns the contexts, their shards, and each phrase's trigger position and context id.
        """
        _, inverse, counts = np.unique(
            self.keys, return_inverse=True, return_counts=True
        )
        is_recurring = flatten_lists(_sort_responses(responses, "recurs")) | (
            counts > 1
        )
        phrase_idx = np.flatnonzero(is_recurring[inverse])
        phrase_idx = phrase_idx[np.argsort(inverse[phrase_idx], kind="stable")]
        contexts, shards, context_ids = [], [], []
        for batch in np.array_split(
            phrase_idx, len(phrase_idx) // _PHRASES_PER_BATCH + 1
        ):
            rows = self.parsing.contexts(self.data, self.phrases.take(batch))
            unique_idx, local_ids = factorise_rows(rows)
            context_ids.append(local_ids + sum(map(len, contexts)))
            contexts.append(rows[unique_idx])
            shards.append(self.keys[batch[unique_idx]] >> 32)
        contexts, shards, context_ids = map(
            np.concatenate, (contexts, shards, context_ids)
        )
        return contexts, shards, self.phrases.trigger[phrase_idx], context_ids

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the row whose text contains each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def messages(self, shards: np.ndarray, **payload: object) -> pa.Table:
        """Build one message row per destination shard."""
        block_ids = np.full(len(shards), self.rows["block"][0].as_py(), np.int32)
        return pa.table(
            {"block": block_ids, "shard": shards.astype(np.int32), **payload}
        )


@dataclass(frozen=True)
class _RepeatSearch:
    """Per-block and per-shard stages of the duplicate search, in execution order."""

    parsing: PrefixFreeParser
    shards: int
    whole_characters: bool

    def send_triggers(self, rows: pa.Table) -> pa.Table:
        block = _TextBlock(rows, self.parsing, self.shards)
        keys = np.sort(block.keys)
        keys = keys[find_run_offsets(keys)[:-1]]
        offsets = find_run_offsets(keys >> 32)
        return block.messages(
            keys[offsets[:-1]] >> 32, tags=to_list_array(keys.astype(np.int32), offsets)
        )

    def count_triggers(self, messages: pa.Table) -> pa.Table:
        tags = flatten_lists(messages["tags"])
        _, inverse, counts = np.unique(tags, return_inverse=True, return_counts=True)
        offsets = lengths_to_offsets(pc.list_value_length(messages["tags"]).to_numpy())
        return _build_responses(
            messages, recurs=to_list_array((counts > 1)[inverse], offsets)
        )

    def send_phrases(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _TextBlock(rows, self.parsing, self.shards)
        contexts, shards, triggers, context_ids = block.dictionary(responses)
        doc_ids = block.rows["owner"].to_numpy()[block.text_at(triggers)]
        records = np.hstack(
            [
                contexts,
                _min_owner_per_context(doc_ids, context_ids)[:, None].view(np.uint8),
            ]
        )
        offsets = find_run_offsets(shards)
        codec = pa.Codec("zstd")
        compressed = [
            codec.compress(records[start:end].ravel(), True)
            for start, end in zip(offsets, offsets[1:])
        ]
        return block.messages(
            shards[offsets[:-1]],
            count=np.diff(offsets),
            packed=pa.array(compressed, pa.binary()),
        )

    def sort_phrases(self, messages: pa.Table) -> pa.Table:
        offsets = lengths_to_offsets(messages["count"].to_numpy())
        codec = pa.Codec("zstd")
        records = np.empty((offsets[-1], self.parsing.context_width + 8), np.uint8)
        for start, end, compressed in zip(offsets, offsets[1:], messages["packed"]):
            target = records[start:end].ravel()
            target[:] = np.frombuffer(
                codec.decompress(compressed.as_buffer(), len(target)), np.uint8
            )
        # Bucket by trigger hash and sort the suffixes one bucket at a time to bound memory usage.
        triggers = np.arange(self.parsing.gap, records.size, records.shape[1])
        hashes = self.parsing.trigger_hashes(records.ravel(), triggers)
        bucket_ids = hashes.astype(np.uint32) % (len(records) // _CONTEXTS_PER_SORT + 1)
        order = np.argsort(bucket_ids)
        covered = np.empty((len(records), 2), np.uint8)
        for bucket in np.split(order, find_run_offsets(bucket_ids[order])[1:-1]):
            doc_ids = records[bucket, -8:].view(np.int64).ravel()
            unique_idx, context_ids = factorise_rows(records[bucket, :-8])
            contexts = records[bucket[unique_idx], :-8]
            duplicate_ranges = self._covered_earlier(
                contexts, _min_owner_per_context(doc_ids, context_ids)
            )
            covered[bucket] = self._for_each_holder(
                duplicate_ranges, contexts, doc_ids, context_ids
            )
        return _build_responses(
            messages, covered=to_binary_array(covered.ravel(), 2 * offsets)
        )

    def cut(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _TextBlock(rows, self.parsing, self.shards)
        contexts, _, triggers, context_ids = block.dictionary(responses)
        doc_ids = block.rows["owner"].to_numpy()[block.text_at(triggers)]
        duplicate_ranges = np.frombuffer(
            b"".join(_sort_responses(responses, "covered").to_pylist()), np.uint8
        )
        leads = self._for_each_holder(
            duplicate_ranges.reshape(-1, 2), contexts, doc_ids, context_ids
        )
        triggers = triggers[leads[:, 0] > 0]
        leads = leads[leads[:, 0] > 0]
        starts = triggers - leads[:, 0]
        ends = triggers - leads[:, 1] + self.parsing.depth
        starts, ends = self._spans(block, np.sort(starts), np.sort(ends))
        text_idx = block.text_at(starts)
        span_offsets = np.searchsorted(text_idx, np.arange(len(block.offsets)))
        spans = [starts - block.offsets[text_idx], ends - starts]
        boundaries = [
            block.offsets[:1],
            np.column_stack([starts, ends]).ravel(),
            block.offsets[-1:],
        ]
        keep_mask = np.repeat(
            np.arange(2 * len(starts) + 1) % 2 == 0, np.diff(np.concatenate(boundaries))
        )
        kept_bytes = block.data[block.offsets[0] : block.offsets[-1]][keep_mask]
        cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
        result = {
            "row": block.rows["row"],
            "n_bytes": np.diff(block.offsets),
            "removed": to_list_array(
                pa.StructArray.from_arrays(spans, ["start", "length"]), span_offsets
            ),
            "kept": to_binary_array(
                kept_bytes, block.offsets - block.offsets[0] - cumulative_removed
            ),
        }
        return pa.table(result)

    def _covered_earlier(self, contexts: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return the max and min lead of each context's suffixes that occur in an earlier document.

        Both are 0 if there are none. These suffixes all include the trigger, so they form a single
        contiguous span.
        """
        suffixes = self.parsing.suffix_array(contexts)
        suffix_doc_ids = doc_ids[suffixes.context]
        min_doc_ids = np.minimum.reduceat(
            suffix_doc_ids, np.flatnonzero(suffixes.differs)
        )
        is_duplicate = suffix_doc_ids > min_doc_ids[np.cumsum(suffixes.differs) - 1]
        context_ids = suffixes.context[is_duplicate]
        leads = suffixes.lead[is_duplicate]
        max_leads = np.zeros(len(contexts), np.int64)
        np.maximum.at(max_leads, context_ids, leads)
        min_leads = max_leads.copy()
        np.minimum.at(min_leads, context_ids, leads)
        return np.column_stack([max_leads, min_leads]).astype(np.uint8)

    def _for_each_holder(
        self,
        duplicate_ranges: np.ndarray,
        contexts: np.ndarray,
        doc_ids: np.ndarray,
        context_ids: np.ndarray,
    ) -> np.ndarray:
        """Return the range of suffix leads to remove for each occurrence of a context.

        The earliest document uses ``duplicate_ranges``; later documents use the full range.
        """
        full_ranges = np.column_stack(
            [contexts[:, -1], self.parsing.gap - contexts[:, -2]]
        )
        is_later = doc_ids > _min_owner_per_context(doc_ids, context_ids)[context_ids]
        return np.where(
            is_later[:, None], full_ranges[context_ids], duplicate_ranges[context_ids]
        )

    def _spans(
        self, block: _TextBlock, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Merge sorted spans that overlap or are adjacent within the same text."""
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (
            np.diff(block.text_at(starts)) > 0
        )
        starts = starts[is_boundary[:-1]]
        ends = ends[is_boundary[1:]]
        # A UTF-8 character has up to three continuation bytes, each starting with the bits 10.
        for _ in range(3 * self.whole_characters):
            starts += block.data[starts] >> 6 == 0b10
            ends -= block.data[ends] >> 6 == 0b10
        return starts, ends


def _min_owner_per_context(doc_ids: np.ndarray, context_ids: np.ndarray) -> np.ndarray:
    """Return the minimum document id for each context."""
    min_doc_ids = np.full(context_ids.max(initial=-1) + 1, _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, context_ids, doc_ids)
    return min_doc_ids


def _build_responses(messages: pa.Table, **payload: pa.Array) -> pa.Table:
    return pa.table({"block": messages["block"], "shard": messages["shard"], **payload})


def _sort_responses(responses: pa.Table, column: str) -> pa.ChunkedArray:
    """Return the non-null values of ``column`` in shard order, matching the block's send order."""
    return responses.sort_by("shard")[column].drop_null()
