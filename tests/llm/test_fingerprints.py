"""Test digests and distances against reference implementations and check sensitivity to edits."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from logweir.llm.arrays import make_hash_multipliers
from logweir.llm.fingerprints import (
    MAX_DIFFERENCE,
    add_fingerprints,
    difference,
    likeness,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows


def digests(spark, texts) -> list[str]:
    docs_df = with_conflicting_columns(create_documents_df(spark, texts), "fingerprint")
    return [
        digest for _, digest in rows(add_fingerprints(docs_df), "doc_id", "fingerprint")
    ]


def evaluate_pairs(spark, metric, pairs) -> list:
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    return [row[0] for row in pairs_df.select(metric(F.col("a"), F.col("b"))).collect()]


def decode_quartile_codes(digest: str) -> list[int]:
    return [code for digit in digest[6:] for code in divmod(int(digit, 16), 4)]


def test_digest_body_encodes_bucket_quartiles(spark):
    text = generate_text(1, 3000)
    data, counts = text.encode() + bytes(4), [0] * 256
    for (second, third), multiplier in zip(
        combinations(range(1, 5), 2), make_hash_multipliers("triplets", 6)
    ):
        for start in range(len(text)):
            triplet = sum(
                data[start + offset] << 8 * offset for offset in (0, second, third)
            )
            counts[triplet * int(multiplier) % 2**64 >> 56] += 1
    quartiles = [sorted(counts)[index] for index in (63, 127, 191)]
    expected = [sum(count > quartile for quartile in quartiles) for count in counts]
    assert decode_quartile_codes(digests(spark, [text])[0]) == expected


def test_distance_matches_reference_implementation(spark):
    def compute_reference_distance(a: str, b: str) -> int:
        deltas = [
            abs(int(a[i:j], 16) - int(b[i:j], 16)) for i, j in ((2, 4), (4, 5), (5, 6))
        ]
        header_distance = (a[:2] != b[:2]) + sum(
            delta and 1 + 12 * (delta - 1) for delta in deltas
        )
        body_distance = sum(
            (0, 1, 2, 6)[abs(x - y)]
            for x, y in zip(decode_quartile_codes(a), decode_quartile_codes(b))
        )
        return min(header_distance + body_distance, MAX_DIFFERENCE)

    rng, pairs = random.Random(1), []
    for mutation_level in range(200):
        a, other = rng.randbytes(67).hex(), rng.randbytes(67).hex()
        mutated = (
            y if 200 * rng.random() < mutation_level else x for x, y in zip(a, other)
        )
        pairs.append((a, "".join(mutated)))
    expected = [compute_reference_distance(*pair) for pair in pairs]
    assert evaluate_pairs(spark, difference, [*pairs, (pairs[0][0], None)]) == [
        *expected,
        None,
    ]
    assert min(expected) == 0 and max(expected) == MAX_DIFFERENCE


def test_similarity_decreases_with_more_edits(spark):
    text = generate_text(1, 600)
    other = generate_text(2, 600)
    variants = [
        text,
        replace_random_words(text, 1, 2),
        text[:-800] + other[:800],
        other,
        "0123456789" * 9,
    ]
    fingerprints = digests(spark, variants)
    similarities = evaluate_pairs(
        spark, likeness, [(fingerprints[0], digest) for digest in fingerprints]
    )
    assert similarities[0] == 1 and similarities[-1] == 0
    assert all(
        previous > current for previous, current in zip(similarities, similarities[1:])
    )


def test_digest_has_fixed_length_and_covers_entire_text(spark):
    long_text = generate_text(1, 300_000)
    fingerprints = digests(
        spark, [*EDGE_CASE_TEXTS, long_text, f"{long_text}!", long_text]
    )
    assert {len(digest) for digest in fingerprints} == {134}
    assert fingerprints[0] == fingerprints[1] and fingerprints[-1] == fingerprints[-3]
    assert len(set(fingerprints)) == len(fingerprints) - 2


def test_empty_table(spark):
    assert digests(spark, []) == []
