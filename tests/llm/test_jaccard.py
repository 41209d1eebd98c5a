"""Test the n-gram Jaccard join against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations

import pytest

from logweir.llm import jaccard
from logweir.llm.jaccard import (
    SimilarityConfig,
    TilingConfig,
    drop_near_duplicates,
    jaccard_join,
)
from logweir.llm.queries import near_duplicate_classes
from logweir.llm.shingles import LshBanding
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import rows

SMALL_TILES = TilingConfig(few_texts=8, most_texts=16)


def brute_force_clusters(
    texts: dict, words: int = 5, threshold: float = 0.8
) -> list[tuple]:
    def extract_shingles(text: str | None) -> set:
        tokens = (text or "").lower().split()
        return {
            tuple(tokens[i : i + words]) for i in range(max(len(tokens) - words, 0) + 1)
        }

    shingles = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    degrees = dict.fromkeys(texts, 0)
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        if min(len(left), len(right)) < threshold * max(len(left), len(right)) - 1:
            continue
        overlap = len(left & right)
        if overlap / (len(left) + len(right) - overlap) >= threshold:
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return sorted((doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in texts)


@pytest.fixture(scope="module")
def tangled() -> list:
    """Return variants around the threshold, a transitive chain, duplicates and unrelated texts."""
    variants = [
        replace_random_words(generate_text(1, 200), seed, seed % 6)
        for seed in range(120)
    ]
    chain = [generate_text(2, 100)]
    for seed in range(12):
        chain.append(replace_random_words(chain[-1], seed, 2))
    return [
        *chain[::-1],
        *variants,
        *variants[7:9],
        *(generate_text(seed, 60) for seed in range(3, 20)),
    ]


def test_sample_corpus_matches_brute_force(spark, larger_dir):
    assert rows(near_duplicate_classes(spark, larger_dir)) == brute_force_clusters(
        read_document_texts(larger_dir)
    )


@pytest.mark.parametrize("tiling", [TilingConfig(), SMALL_TILES])
def test_counts_each_similar_pair_once_regardless_of_tiling(spark, tangled, tiling):
    actual_df = jaccard_join(create_documents_df(spark, tangled), tiling=tiling)
    assert rows(actual_df) == brute_force_clusters(dict(enumerate(tangled)))


def test_deduplication_keeps_lowest_id_per_cluster(spark, tangled):
    docs_df = create_documents_df(
        spark, [*tangled, tangled[0], "no id"], [*range(len(tangled)), 0, None]
    )
    docs_df = with_conflicting_columns(docs_df, "class_id", "id", "version")
    deduped_df = drop_near_duplicates(docs_df, tiling=SMALL_TILES)
    cluster_ids = sorted(
        {
            cluster_id
            for _, cluster_id, _ in brute_force_clusters(dict(enumerate(tangled)))
        }
    )
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df, "doc_id", "class_id") == [
        (doc_id, "mine") for doc_id in (*cluster_ids, None)
    ]


def test_dense_cluster_skips_tile_comparisons(spark, monkeypatch):
    comparison_counts = []
    original_tiles = jaccard._tiles

    def tiles_spy(*args):
        comparison_counts.append(
            (tiles_df := original_tiles(*args)).selectExpr("sum(meets)").first()[0] or 0
        )
        return tiles_df

    monkeypatch.setattr(jaccard, "_tiles", tiles_spy)
    texts = [f"{generate_text(1, 300)} page{i}" for i in range(2000)]
    actual_df = jaccard_join(create_documents_df(spark, texts))
    assert rows(actual_df) == [(doc_id, 0, 1999) for doc_id in range(2000)]
    assert comparison_counts == [0]


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    nine_words = "a b c d e f g h i"
    long_text = generate_text(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "X ",
        nine_words,
        nine_words[:-2],
        nine_words[:-4].upper(),
        long_text,
        replace_random_words(long_text, 1, 50),
    ]
    ids = [2**62 - i for i in range(len(texts))]
    docs_df = create_documents_df(
        spark, [*texts, nine_words, nine_words], [*ids, ids[7], None]
    )
    actual = rows(
        jaccard_join(with_conflicting_columns(docs_df, "n_links", "bands", "anchor"))
    )
    assert actual == brute_force_clusters(dict(zip(ids, texts)))
    assert (ids[7], ids[8], 1) in actual


def test_custom_shingle_size_and_threshold(spark, tangled):
    actual_df = jaccard_join(
        create_documents_df(spark, tangled), SimilarityConfig(words=3, threshold=0.6)
    )
    assert rows(actual_df) == brute_force_clusters(dict(enumerate(tangled)), 3, 0.6)


def test_empty_table(spark):
    assert rows(jaccard_join(create_documents_df(spark, []))) == []


def test_chooses_most_selective_banding_for_target_recall():
    banding = LshBanding.for_recall(0.8, 0.9999)
    assert banding == LshBanding(bands=31, rows=6)
    assert LshBanding(30, 6).recall(0.8) < 0.9999 <= banding.recall(0.8)
    with pytest.raises(ValueError, match="cannot reach"):
        LshBanding.for_recall(0.01, 0.9999)
