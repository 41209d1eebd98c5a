"""Test chunking against the reference tokenizer and the segment tree against a linear scan."""

from __future__ import annotations

import random
import zlib
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from logweir.llm import corpus
from logweir.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    tokenise_and_chunk,
    pack,
)
from logweir.llm.queries import PACKING_TOKENIZER, packed_pieces, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import rows


def expected_pieces(texts: dict, tokenizer_name: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    chunks = []
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return sorted(chunks)


def get_validated_sequence_lengths(packed_df, capacity: int) -> list[int]:
    """Return each sequence's length, asserting that it is contiguous and within capacity."""
    sequence_lengths = []
    for _, chunks in groupby(
        rows(packed_df, "sequence_id", "offset", "length"), lambda row: row[0]
    ):
        end = 0
        for _, offset, length in chunks:
            assert offset == end
            end += length
        sequence_lengths.append(end)
    assert max(sequence_lengths) <= capacity
    return sequence_lengths


def test_sample_corpus_is_chunked_correctly_and_packed_efficiently(spark, larger_dir):
    packed_df = packed_pieces(spark, larger_dir)
    expected = expected_pieces(read_document_texts(larger_dir), PACKING_TOKENIZER, 4096)
    actual = rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
    assert actual == [
        (*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in expected
    ]
    sequence_lengths = get_validated_sequence_lengths(packed_df, 4096)
    assert len(sequence_lengths) <= sum(sequence_lengths) / 4096 + 2


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_packer_selects_best_fit_sequence(capacity):
    rng, packer, remaining = random.Random(capacity), BestFitPacker(capacity), []
    for length in (rng.randint(1, capacity) for _ in range(1000)):
        best_fit_space = min(
            (space for space in remaining if space >= length), default=capacity
        )
        sequence_id, offset = packer.place(length)
        remaining += [capacity] * (best_fit_space == capacity)
        assert remaining[sequence_id] == best_fit_space == capacity - offset
        remaining[sequence_id] -= length


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(length):
    with pytest.raises(ValueError, match="fits no sequence"):
        BestFitPacker(10).place(length)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_chunks_edge_case_and_long_texts_with_cache_overflow(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(1, 2000)} " * 190,
        "a " * 499,
        "a " * 500,
        generate_text(1, 50),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "ids", "piece"
    )
    chunks_df = tokenise_and_chunk(
        docs_df, resolve_tokenizer_path(name), 1, capacity=500, cache_bytes=0
    )
    assert rows(chunks_df) == expected_pieces(dict(enumerate(texts)), name, 500)


def test_sharded_packing_preserves_duplicate_and_null_id_chunks(spark, monkeypatch):
    monkeypatch.setattr(corpus, "MAX_TASKS", 4)
    chunks_df = spark.range(6000).selectExpr(
        "nullif(id % 5, 0) AS doc_id", "0 AS piece", "id * id % 60 + 1 AS length"
    )
    packed_df = pack(
        with_conflicting_columns(chunks_df, "offset", "shard", "row"),
        100,
        shard_pieces=1000,
    )
    assert rows(packed_df, "doc_id", "length", "shard") == rows(
        chunks_df, "doc_id", "length", "'mine'"
    )
    sequence_lengths = get_validated_sequence_lengths(packed_df, 100)
    assert len(sequence_lengths) <= 1.02 * sum(sequence_lengths) / 100


def test_sequences_concatenate_chunk_token_ids_in_order(spark):
    chunks = [(1, 0, 1, b"aaaa"), (2, 0, 2, b"bbbbcccc"), (3, 0, 3, b"d" * 12)]
    chunks_df = spark.createDataFrame(
        chunks, "doc_id long, piece int, length long, ids binary"
    )
    assert rows(assemble_sequences(pack(chunks_df, 3))) == [
        (0, 3, b"d" * 12, [3], [0]),
        (1, 3, b"bbbbccccaaaa", [2, 1], [0, 2]),
    ]


def test_empty_table(spark):
    chunks_df = tokenise_and_chunk(
        create_documents_df(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER), 1
    )
    assert rows(pack(chunks_df)) == []
