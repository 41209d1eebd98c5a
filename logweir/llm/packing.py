"""Pack documents into fixed-length training sequences, splitting only those that are too long.

See Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024). Packing uses best-fit
decreasing: pieces are placed longest first, each into the fullest open sequence that can hold it.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from logweir.llm.arrays import (
    to_binary_array,
    slice_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    release_memory,
)
from logweir.llm.corpus import (
    repartition_by_group,
    coalesce_small_partitions,
    select_texts,
)
from logweir.llm.word_cache import (
    CACHE_BYTES,
    ID_LIST_TYPE,
    TASK_BYTES,
    WordIndexer,
    expand_to_token_ids,
)
from logweir.operators.frames import summarise
from logweir.session import checkpointed

_PIECE_SCHEMA = {
    "doc_id": "bigint",
    "piece": "int",
    "start": "bigint",
    "length": "bigint",
    "ids": "binary",
}
_PLACEMENT_COLUMNS = ("sequence_id", "offset")
_WORDS_PER_CALL = 256
_PLAIN_WORD = re.compile("([A-Za-z]+)([,.]?)")
_SPACING_PROBE = " Two  words,\tthen\r\n\n3 more\x0bof\x0cthem. "


def tokenise_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 4096,
    cache_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and split the ids into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers). ``tokenizer_path`` points to a
    ``tokenizers`` library file, which is read only on the driver.

    A null or empty text yields one piece containing only ``eos_id``. Each row is treated as a
    separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenise = partial(_tokenise, definition=definition, cache_bytes=cache_bytes)
    return coalesce_small_partitions(select_texts(docs), TASK_BYTES).mapInArrow(
        lambda batches: (
            _chunk_tokens(*tokenised, eos_id, capacity)
            for tokenised in tokenise(batches)
        ),
        ", ".join(f"{name} {dtype}" for name, dtype in _PIECE_SCHEMA.items()),
    )


def pack(
    pieces: DataFrame, capacity: int = 4096, shard_pieces: int = 32_768
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` using best-fit decreasing bin packing.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length fails
    the job. Pieces are hash-partitioned into shards of about ``shard_pieces`` rows, so all shards
    have a similar length distribution. Each shard is packed independently and leaves about one
    sequence partially filled.

    Ties on length are broken by document and piece, and duplicate rows are placed separately.
    Other columns are preserved unless their names collide with the output columns.
    """
    pieces = checkpointed(pieces.drop(*_PLACEMENT_COLUMNS))
    num_shards = max(1, math.ceil(pieces.count() / shard_pieces))
    # Row position in the checkpoint distinguishes duplicate rows and is stable across task retries.
    shard = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(num_shards)).cast(
        "int"
    )
    sharded_df = pieces.select(F.struct("*").alias("row"), shard.alias("shard"))
    sorted_df = repartition_by_group(
        sharded_df, "shard", num_shards
    ).sortWithinPartitions("shard", F.desc("row.length"), "row.doc_id", "row.piece")
    schema = StructType(
        [
            sharded_df.schema["row"],
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    )
    return sorted_df.mapInArrow(
        partial(_pack_batches, capacity=capacity), schema
    ).select("row.*", *_PLACEMENT_COLUMNS)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces_expr = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    return summarise(
        packed_df, ["sequence_id"], length="sum(length)", pieces=pieces_expr
    ).selectExpr(
        "sequence_id",
        "length",
        "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


class BestFitPacker:
    """Best-fit bin packer that indexes open sequences by free space in a max segment tree."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int | None) -> tuple[int, int]:
        """Place a piece in the best-fitting sequence and return the sequence index and offset."""
        if length is None or not 1 <= length <= self.capacity:
            raise ValueError(
                f"a piece of length {length} fits no sequence of {self.capacity}"
            )
        if self._most_room[1] >= length:
            free_space = self._least_room(length)
            sequence = self._with_room[free_space].pop()
            self._update(free_space)
        else:
            free_space = self.capacity
            sequence = self.sequences
            self.sequences += 1
        if free_space > length:
            self._with_room[free_space - length].append(sequence)
            self._update(free_space - length)
        return sequence, self.capacity - free_space

    def _least_room(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._with_room[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def _pack_batches(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    release_memory()
    current_shard = None
    for batch in batches:
        lengths = batch["row"].field("length").to_pylist()
        placements = np.empty((2, len(batch)), np.int64)
        for row_idx, shard in enumerate(batch["shard"].to_pylist()):
            if shard != current_shard:
                current_shard = shard
                packer = BestFitPacker(capacity)
            sequence, offset = packer.place(lengths[row_idx])
            placements[:, row_idx] = shard << 32 | sequence, offset
        yield pa.record_batch([batch["row"], *placements], ["row", *_PLACEMENT_COLUMNS])


class _WordTokenizer:
    """Tokenises individual words, probing the tokenizer to decide which fast paths to enable."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        per_word_ids = chain.from_iterable(self._encode(_SPACING_PROBE.split()))
        self._drops_spacing = [list(per_word_ids)] == self._encode([_SPACING_PROBE])
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe_words = [
            *(string.ascii_letters + suffix for suffix in ("", ",", ".")),
            *added_tokens,
        ]
        probe_words = [word for word in probe_words if _PLAIN_WORD.fullmatch(word)]
        self._only_lowers = list(map(self._merge_plain, probe_words)) == self._encode(
            probe_words
        )

    def split(self, text: bytes) -> list[bytes]:
        """Split into words if whitespace does not affect token ids, else return the whole text."""
        return text.split() if self._drops_spacing else [text]

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Plain words use the BPE model directly (3x as fast)."""
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        fast_path_ids = [
            self._only_lowers and self._merge_plain(text) for text in texts
        ]
        fallback_ids = iter(
            self._encode([text for text, ids in zip(texts, fast_path_ids) if not ids])
        )
        return pa.array(
            [ids or next(fallback_ids) for ids in fast_path_ids], ID_LIST_TYPE
        )

    def _merge_plain(self, word: str) -> list[int] | None:
        if not (match := _PLAIN_WORD.fullmatch(word)):
            return None
        return [
            token.id
            for part in match.groups()
            if part
            for token in self._merge(part.lower())
        ]

    def _encode(self, words: list[str]) -> list[list[int]]:
        ids: list[list[int]] = [[] for _ in words]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            for word_idx, token_id in zip(encoded.word_ids, encoded.ids):
                ids[start + word_idx].append(token_id)
        return ids


def _tokenise(
    batches: Iterator[pa.RecordBatch], definition: str, cache_bytes: int
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Yield document ids and token ids per batch, caching the tokens of each distinct word."""
    tokenizer = _WordTokenizer(definition)
    indexer = None
    for batch in slice_batches(batches, 2 << 20):
        if indexer is None or indexer.size_bytes > cache_bytes:
            indexer = WordIndexer()
            token_cache = pa.array([], ID_LIST_TYPE)
        texts = batch["text"].cast(pa.binary()).to_pylist()
        word_indices, new_words = indexer.number(map(tokenizer.split, texts))
        token_cache = pa.concat_arrays([token_cache, tokenizer.ids_of(new_words)])
        yield batch["doc_id"], expand_to_token_ids(word_indices, token_cache)


def _chunk_tokens(
    doc_ids: pa.Array, tokens: pa.ListArray, eos_id: int, capacity: int
) -> pa.RecordBatch:
    ids = np.insert(tokens.values.to_numpy(), tokens.offsets.to_numpy()[1:], eos_id)
    doc_lengths = tokens.value_lengths().to_numpy().astype(np.int64) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = offsets_to_parent_indices(lengths_to_offsets(piece_counts))
    piece_idx = concat_ranges(0, piece_counts)
    lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
    packed_ids = to_binary_array(
        ids.astype("<u4").view(np.uint8), 4 * lengths_to_offsets(lengths)
    )
    columns = [
        doc_ids.take(doc_idx),
        piece_idx.astype(np.int32),
        piece_idx * capacity,
        lengths,
        packed_ids,
    ]
    return pa.record_batch(columns, list(_PIECE_SCHEMA))
