"""Test prefix-free parsing against sorted suffixes, and substring deduplication against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from logweir.llm import corpus
from logweir.llm.arrays import to_byte_buffer
from logweir.llm.prefix_free import PrefixFreeParser
from logweir.llm.queries import repeated_passages
from logweir.llm.repeats import find_repeats, remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import rows


def get_byte_ngrams(text: bytes, length: int) -> list[bytes]:
    return [text[i : i + length] for i in range(len(text) - length + 1)]


def deduplicate_brute_force(docs: list[tuple], length: int = 50) -> list[tuple]:
    """Return each document's ID, size in bytes, removed spans and remaining bytes."""
    seen_ngrams, results = set(), []
    for doc_id, group in groupby(
        sorted(docs, key=lambda doc: doc[0]), key=lambda doc: doc[0]
    ):
        texts = [(text or "").encode() for _, text in group]
        ngrams_per_text = [get_byte_ngrams(text, length) for text in texts]
        for text, ngrams in zip(texts, ngrams_per_text):
            mask = bytearray(len(text))
            for offset in (i for i, ngram in enumerate(ngrams) if ngram in seen_ngrams):
                mask[offset : offset + length] = b"x" * length
            spans = [
                (match.start(), len(match[0])) for match in re.finditer(b"x+", mask)
            ]
            results.append(
                (
                    doc_id,
                    len(text),
                    spans,
                    bytes(b for b, m in zip(text, mask) if not m),
                )
            )
        seen_ngrams.update(*ngrams_per_text)
    return sorted(results)


def deduplicate_with_spark(docs_df, **options) -> list[tuple]:
    results = rows(
        find_repeats(docs_df, **options), "doc_id", "n_bytes", "removed", "kept"
    )
    return [
        (doc_id, size, list(map(tuple, spans)), bytes(remaining))
        for doc_id, size, spans, remaining in results
    ]


def generate_overlapping_texts(seed: int, alphabet: str, count: int = 60) -> list[str]:
    """Generate texts with shared substrings of varying length, runs and short repeating patterns."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        parts = []
        for _ in range(rng.randint(0, 6)):
            random_text = "".join(rng.choices(alphabet, k=rng.randint(1, 90)))
            source = rng.choice(
                [random_text, random_text[: rng.randint(1, 3)] * 70, *texts[-4:]]
            )
            start = rng.randint(0, len(source))
            parts.append(source[start : start + rng.randint(40, 110)])
        texts.append("".join(parts))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("depth", [16, 17, 50, 51, 200])
@pytest.mark.parametrize("alphabet", ["a\0", "abcdefghij é漢"])
def test_prefix_free_suffix_array_matches_sorted_suffixes(depth, alphabet):
    texts = generate_overlapping_texts(depth, alphabet)
    parser = PrefixFreeParser(depth)
    data, offsets = to_byte_buffer(pa.array(texts))
    data = np.pad(data, depth)
    phrases = parser.phrases(data, offsets + depth)
    suffixes = parser.suffix_array(parser.contexts(data, phrases))
    starts = phrases.trigger[suffixes.context] - suffixes.lead
    ngrams = [data[start : start + depth].tobytes() for start in starts]
    assert ngrams == sorted(
        ngram for text in texts for ngram in get_byte_ngrams(text.encode(), depth)
    )
    assert suffixes.differs.tolist() == [
        a != b for a, b in zip([None, *ngrams], ngrams)
    ]


def test_stored_documents_match_brute_force(spark, larger_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in deduplicate_brute_force(
            list(read_document_texts(larger_dir).items())
        )
    ]
    assert rows(repeated_passages(spark, larger_dir)) == expected


@pytest.mark.parametrize(
    "alphabet, length", [("a\0", 50), ("abcdefgh é漢", 50), ("abc", 21)]
)
def test_many_blocks_and_shards_match_brute_force(spark, monkeypatch, alphabet, length):
    monkeypatch.setattr(corpus, "MAX_TASKS", 3)
    texts = generate_overlapping_texts(length, alphabet, 300)
    actual = deduplicate_with_spark(
        create_documents_df(spark, texts), length=length, block_bytes=4000
    )
    assert actual == deduplicate_brute_force(list(enumerate(texts)), length)


def test_matches_respect_min_length_and_document_boundaries(spark):
    text = generate_text(1, 60)
    texts = [
        text[:100],
        text[100:200],
        f"[{text[:49]}]",
        f"<{text[:50]}>",
        text[70:130],
    ]
    actual = deduplicate_with_spark(
        create_documents_df(spark, [*texts, text[200:260] * 2])
    )
    assert [spans for _, _, spans, _ in actual] == [[], [], [], [(1, 50)], [], []]


def test_handles_edge_case_long_and_duplicate_rows(spark):
    long_text = generate_text(1, 100_000)
    short_text = generate_text(2, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 1, 300),
        "=" * 400_000,
        "=" * 60,
        short_text,
        short_text,
    ]
    ids = [*range(-5, len(texts) - 7), 2**62, 2**62]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, ids), "kept", "row", "block", "owner"
    )
    assert deduplicate_with_spark(docs_df) == deduplicate_brute_force(
        list(zip(ids, texts))
    )


def test_null_id_sorts_last(spark):
    text = generate_text(1, 30)
    actual = deduplicate_with_spark(create_documents_df(spark, [text, text], [None, 9]))
    assert [(doc_id, remaining) for doc_id, _, _, remaining in actual] == [
        (9, text.encode()),
        (None, b""),
    ]


def test_removal_preserves_multibyte_characters_and_other_columns(spark):
    # In UTF-8, é and è share their first byte; é and © share their last.
    text = generate_text(1, 30)
    docs_df = create_documents_df(
        spark, [f"é{text}é", f"one ©{text}è two", f"{text}\n", None]
    )
    docs_df = with_conflicting_columns(docs_df, "kept", "row")
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text", "kept") == [
        (0, f"é{text}é", "mine"),
        (1, "one ©è two", "mine"),
        (3, "", "mine"),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input(spark, texts):
    assert deduplicate_with_spark(
        create_documents_df(spark, texts)
    ) == deduplicate_brute_force(list(enumerate(texts)))
