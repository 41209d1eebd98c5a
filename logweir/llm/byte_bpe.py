"""Byte-level BPE encoding and decoding, using Spark's higher-order functions to apply merges.

Encoding runs three steps in one task, without a shuffle. Python pre-tokenises the texts and indexes
their distinct words. Spark applies the ranked merges to each new word's bytes with ``aggregate``,
looking up pairs in a constant rank map. Python then concatenates the token ids of each text's words.
"""

from __future__ import annotations

import base64
import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.arrays import (
    to_binary_array,
    to_list_array,
    slice_batches,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffer,
)
from logweir.llm.corpus import (
    coalesce_small_partitions,
    select_texts,
    limit_arrow_batch_size,
)
from logweir.llm.word_cache import (
    CACHE_BYTES,
    ID_LIST_TYPE,
    TASK_BYTES,
    WordIndexer,
    expand_to_token_ids,
)

# Matches contractions; runs of letters, digits or symbols with an optional leading space; whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Merging with aggregate() is quadratic in word length, so longer words use a heap instead.
MAX_FOLDED_BYTES = 128

# During merging, a word is an array of bit-packed cells: a sentinel, then one per token. From high
# to low bits, a cell stores the rank of merging with the next token, its index, and its token id.
# The minimum cell is therefore the next merge, with ties broken by leftmost position.
_RANK_BITS = 20
_NO_RANK = (1 << _RANK_BITS) - 1
_NO_MERGE = _NO_RANK << 2 * _RANK_BITS

_INDEXED_WORDS_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "texts": pa.list_(ID_LIST_TYPE),
        "known": pa.int32(),
        "words": pa.list_(pa.list_(pa.int64())),
    }
)


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to BPE ranks, plus the pre-tokenisation regex."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("every single byte needs a rank")
        if max(self.ranks.values()) >= _NO_RANK:
            raise ValueError(f"ranks must be below {_NO_RANK:,}")

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a vocabulary file with one Base64-encoded token and its rank per line."""
        fields = Path(path).read_bytes().split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))),
            pattern,
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, cache_bytes: int = CACHE_BYTES
) -> DataFrame:
    """Tokenise documents into ``doc_id``, ``ids`` and ``packed`` (little-endian 32-bit ids).

    A word in the vocabulary becomes a single token. Otherwise, the lowest-ranked adjacent pair is
    merged, leftmost first, until no ranked pair remains. There are no special tokens.

    Null or empty text produces no ids. Every row is encoded in full, even if its id is null or
    duplicated. Other columns are ignored, and empty input returns no rows.

    Each task uses two Python workers, so this calls ``limit_arrow_batch_size`` on the session.
    """
    limit_arrow_batch_size(docs.sparkSession)
    indexed_df = coalesce_small_partitions(select_texts(docs), TASK_BYTES).mapInArrow(
        partial(_index_words, vocabulary=vocabulary, cache_bytes=cache_bytes),
        "doc_ids array<bigint>, texts array<array<int>>, known int, words array<array<bigint>>",
    )
    # Each row covers about 1 MB of text. Attaching the rank map as a column puts it in the query
    # plan once instead of once per reference.
    with_ranks_df = indexed_df.withColumn(
        "ranks", F.explode(F.array(_build_rank_map(vocabulary.ranks)))
    )
    merged_df = with_ranks_df.withColumn(
        "words", F.expr(f"transform(words, word -> {_apply_merges('word')})")
    )
    return merged_df.drop("ranks").mapInArrow(
        partial(_assemble_token_ids, vocabulary=vocabulary),
        "doc_id bigint, ids array<int>, packed binary",
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null input returns null; unknown ids become U+FFFD."""
    tokens = {
        rank: base64.b64encode(token).decode()
        for token, rank in vocabulary.ranks.items()
    }
    tokens_json = json.dumps([tokens.get(rank) for rank in range(max(tokens) + 1)])
    # Casts between binary and string preserve the bytes, even if they are not valid UTF-8.
    token_lookup = F.from_json(F.lit(tokens_json), "array<binary>").cast(
        "array<string>"
    )
    decoded_tokens = F.transform(ids, lambda rank: F.get(token_lookup, rank))
    return F.array_join(decoded_tokens, "", "\N{REPLACEMENT CHARACTER}").cast("binary")


def _build_rank_map(ranks: dict[bytes, int]) -> Column:
    """Build the token pair rank lookup, bucketed because Spark map lookups are linear scans."""
    buckets: list[dict[int, int]] = [{} for _ in range(len(ranks) // 2 | 1)]
    for token, rank in ranks.items():
        for split_at in range(1, len(token)):
            if token[:split_at] in ranks and token[split_at:] in ranks:
                pair_key = (
                    ranks[token[:split_at]] << _RANK_BITS | ranks[token[split_at:]]
                )
                buckets[pair_key % len(buckets)][pair_key] = rank << 2 * _RANK_BITS
    parsed = F.from_json(F.lit(json.dumps(buckets)), "array<map<string, bigint>>")
    return parsed.cast("array<map<bigint, bigint>>")


def _apply_merges(word: str) -> str:
    """Build SQL applying all merges to a word's cells. Each merge looks up only two new pairs."""

    def lookup_rank(left: str, right: str) -> str:
        pair_key = f"(shiftleft({left}, {_RANK_BITS}) | {right})"
        return f"coalesce(get(ranks, int({pair_key} % size(ranks)))[{pair_key}], {_NO_MERGE}L)"

    def bind_variable(name: str, value: str, body: str) -> str:
        return f"get(transform(array({value}), {name} -> {body}), 0)"

    token = f"shiftright(best, {2 * _RANK_BITS})"
    prev_cell = "get(cells, i - 1)"
    left = f"({prev_cell} & {_NO_RANK}L)"
    right = f"(get(cells, i + 2) & {_NO_RANK}L)"
    merged = f"""concat(
        slice(cells, 1, i - 1),
        array({lookup_rank(left, token)} | ({prev_cell} & {(1 << 2 * _RANK_BITS) - 1}L),
              {lookup_rank(token, right)} | (best & {_NO_RANK << _RANK_BITS}L) | {token}),
        transform(slice(cells, i + 3, {MAX_FOLDED_BYTES}), cell -> cell - {1 << _RANK_BITS}L))"""
    best_merge = bind_variable(
        "i", f"int(shiftright(best, {_RANK_BITS}) & {_NO_RANK}L)", merged
    )
    step = bind_variable(
        "best", "array_min(cells)", f"if(best < {_NO_MERGE}L, {best_merge}, cells)"
    )
    return f"aggregate(slice({word}, 3, {MAX_FOLDED_BYTES}), {word}, (cells, turn) -> {step})"


def _index_words(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, cache_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per batch slice with its word indices and the cells of uncached words."""
    ranks = vocabulary.ranks
    split_words = regex.compile(vocabulary.pattern).findall
    byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)])
    pair_ranks = np.array(
        [ranks.get(pair.to_bytes(2, "big"), _NO_RANK) for pair in range(1 << 16)]
    )
    indexer = None
    for batch in slice_batches(batches, 1 << 20):
        if indexer is None or indexer.size_bytes > cache_bytes:
            indexer = WordIndexer(ranks)
        num_cached = len(indexer)
        word_indices, new_words = indexer.number(
            map(split_words, batch["text"].to_pylist())
        )
        words = _build_initial_cells(new_words, ranks, byte_ranks, pair_ranks)
        doc_ids, word_indices, words = (
            to_list_array(x, [0, len(x)])
            for x in (batch["doc_id"], word_indices, words)
        )
        yield pa.record_batch(
            [doc_ids, word_indices, [num_cached], words], schema=_INDEXED_WORDS_SCHEMA
        )


def _build_initial_cells(
    words: pa.Array,
    ranks: dict[bytes, int],
    byte_ranks: np.ndarray,
    pair_ranks: np.ndarray,
) -> pa.ListArray:
    """Build one cell per byte of each word. Words over ``MAX_FOLDED_BYTES`` are pre-merged."""
    data, offsets = to_byte_buffer(words)
    data = data.astype(np.int64)
    lengths = np.diff(offsets)
    merge_ranks = pair_ranks[data << 8 | np.roll(data, -1)]
    merge_ranks[offsets[1:][lengths > 0] - 1] = _NO_RANK
    cells = (
        merge_ranks << 2 * _RANK_BITS
        | concat_ranges(1, lengths) << _RANK_BITS
        | byte_ranks[data]
    )
    word_cells = to_list_array(
        np.insert(cells, offsets[:-1], _NO_MERGE | _NO_RANK),
        lengths_to_offsets(lengths + 1),
    )
    long_word_indices = np.flatnonzero(lengths > MAX_FOLDED_BYTES)
    merged_tokens = (
        _merge_by_heap(word, ranks)
        for word in words.take(long_word_indices).to_pylist()
    )
    merged_cells = [
        _NO_MERGE | np.array([_NO_RANK, *tokens]) for tokens in merged_tokens
    ]
    order = np.arange(len(words))
    order[long_word_indices] = len(words) + np.arange(len(long_word_indices))
    return pa.concat_arrays([word_cells, pa.array(merged_cells, word_cells.type)]).take(
        order
    )


def _merge_by_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    size = len(word)
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap: list[tuple[int, int, int]] = []

    def push_candidate(start: int) -> None:
        if start >= 0 and ends[start] < size:
            end = ends[ends[start]]
            if (rank := ranks.get(word[start:end])) is not None:
                heapq.heappush(heap, (rank, start, end))

    for start in range(size):
        push_candidate(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        if (middle := ends[start]) and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            push_candidate(prev_starts[start])
            push_candidate(start)
    return [ranks[word[start:end]] for start, end in enumerate(ends[:size]) if end]


def _assemble_token_ids(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    ranks = np.fromiter(vocabulary.ranks.values(), np.int32)
    token_cache = to_list_array(ranks, np.arange(len(ranks) + 1))
    for batch in batches:
        for doc_ids, word_indices, num_cached, words in zip(*batch.columns):
            if num_cached.as_py() not in (len(ranks), len(token_cache)):
                raise RuntimeError(
                    "slices of a task must arrive in the order they were numbered"
                )
            tokens = (words.values.flatten().to_numpy() & _NO_RANK).astype(np.int32)
            lengths = words.values.value_lengths().to_numpy() - 1
            new_entries = to_list_array(
                tokens[tokens != _NO_RANK], lengths_to_offsets(lengths)
            )
            token_cache = pa.concat_arrays(
                [token_cache[: num_cached.as_py()], new_entries]
            )
            ids = expand_to_token_ids(word_indices.values, token_cache)
            data = ids.values.to_numpy().astype("<u4").view(np.uint8)
            packed = to_binary_array(data, 4 * ids.offsets.to_numpy().astype(np.int64))
            yield pa.record_batch(
                {"doc_id": doc_ids.values, "ids": ids, "packed": packed}
            )
