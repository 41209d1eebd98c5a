"""Test byte-level BPE against tiktoken and verify encode/decode round trips."""

from __future__ import annotations

import hashlib
import random
from itertools import product

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from logweir.llm.byte_bpe import Vocabulary, decode, encode
from logweir.llm.queries import (
    BPE_RANKS_FILE,
    token_round_trips,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import rows


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(resolve_tokenizer_path(BPE_RANKS_FILE))


def build_tiktoken_encoder(vocabulary: Vocabulary):
    options = {"pat_str": vocabulary.pattern, "mergeable_ranks": vocabulary.ranks}
    return tiktoken.Encoding("test", special_tokens={}, **options).encode_ordinary


def assert_round_trip(docs_df, vocabulary: Vocabulary, **options) -> None:
    tiktoken_encode = build_tiktoken_encoder(vocabulary)
    encoded_df = encode(docs_df, vocabulary, **options)
    actual_df = encoded_df.select(
        "doc_id", "ids", decode(F.col("ids"), vocabulary).cast("string")
    )
    expected = [
        (doc_id, tiktoken_encode(text or ""), text or "")
        for doc_id, text in rows(docs_df, "doc_id", "text")
    ]
    assert sorted(rows(actual_df), key=repr) == sorted(expected, key=repr)


def test_sample_corpus_matches_tiktoken(spark, larger_dir, vocabulary):
    tiktoken_encode = build_tiktoken_encoder(vocabulary)
    expected = []
    for doc_id, text in sorted(read_document_texts(larger_dir).items()):
        token_ids = np.array(tiktoken_encode(text), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (token_ids.tobytes(), text.encode())
        ]
        expected.append((doc_id, len(token_ids), *digests))
    assert rows(token_round_trips(spark, larger_dir)) == expected


def test_round_trips_edge_cases_and_long_words_with_cache_overflow(spark, vocabulary):
    rng = random.Random(1)
    unicode_text = "".join(chr(rng.randrange(0x500)) for _ in range(5000))
    long_words = [
        *("a" * size for size in (127, 128, 129, 30_000)),
        generate_text(2, 3000).replace(" ", ""),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        unicode_text,
        *long_words,
        " " * 999,
        *[f"{generate_text(1, 2000)}\n" * 50] * 20,
    ]
    docs_df = create_documents_df(spark, texts, [None, 1, 1, *range(3, len(texts))])
    assert_round_trip(
        with_conflicting_columns(docs_df, "ids", "ranks", "words"),
        vocabulary,
        cache_bytes=0,
    )


def test_round_trips_with_random_merge_ranks_and_tied_pairs(spark):
    rng = random.Random(2)
    merged_tokens = [
        bytes(token) for size in range(2, 7) for token in product(b"ab", repeat=size)
    ]
    tokens = [*(bytes([byte]) for byte in range(256)), *rng.sample(merged_tokens, 90)]
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 200))) for _ in range(300)]
    assert_round_trip(
        create_documents_df(spark, texts),
        Vocabulary(dict(zip(tokens, range(0, 999, 2)))),
    )


def test_decodes_unknown_ids_and_partial_utf8_sequences(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    ids_df = spark.createDataFrame(
        [([lead_byte_id],), ([-1, None, 10**6],), (None,)], "ids array<int>"
    )
    decoded = [
        row[0] for row in ids_df.select(decode(F.col("ids"), vocabulary)).collect()
    ]
    assert decoded == [b"\xc3", "\ufffd".encode() * 3, None]


def test_empty_table(spark, vocabulary):
    assert rows(encode(create_documents_df(spark, []), vocabulary)) == []


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary({b"a": 0})
