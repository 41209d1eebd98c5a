"""Test LSH forest nearest-neighbour search against brute force."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from logweir.llm.neighbours import (
    LshForest,
    SearchParams,
    compute_recall,
    find_nearest_neighbours,
)
from logweir.llm.queries import nearest_embeddings
from tests.llm.support import read_table_as_dict, with_conflicting_columns
from tests.support import rows


def table(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    embeddings = pa.array(list(vectors), pa.list_(pa.float64()))
    return spark.createDataFrame(
        pa.table({"vec_id": pa.array(ids, pa.int64()), "embedding": embeddings})
    )


def exact_neighbours(vectors: np.ndarray, query_ids, k: int = 10) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        neighbours += [
            (query_id, rank, vec_id) for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    return neighbours


def recall(actual, expected) -> float:
    return len({row[::2] for row in expected} & {row[:3:2] for row in actual}) / len(
        expected
    )


def test_sample_embeddings_meet_target_recall_with_exact_distances(spark, larger_dir):
    embeddings_by_id = read_table_as_dict(
        larger_dir, "embeddings", "vec_id", "embedding"
    )
    vectors = np.array(
        [embeddings_by_id[vec_id] for vec_id in range(len(embeddings_by_id))]
    )
    actual = rows(nearest_embeddings(spark, larger_dir))
    expected = exact_neighbours(vectors, range(0, len(vectors), 100))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12
        )


def test_uncentred_vectors_meet_target_recall_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = 500 + rng.normal(size=(6000, 16)) * rng.uniform(0.1, 5, (6000, 1))
    vectors_df = table(spark, vectors)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    expected = exact_neighbours(vectors, range(0, 6000, 50))
    approx_df = find_nearest_neighbours(
        vectors_df, queries_df, recall=0.95, shard_rows=1000, block_rows=50
    )
    exact_df = find_nearest_neighbours(vectors_df, queries_df, recall=1)
    assert rows(exact_df.drop("score")) == expected
    assert compute_recall(approx_df, exact_df) == pytest.approx(
        recall(rows(approx_df), expected)
    )
    assert recall(rows(approx_df), expected) >= 0.95


def test_search_on_clustered_data_scores_few_candidates():
    rng = np.random.default_rng(2)
    centres = np.repeat(rng.normal(size=(200, 32)), 50, axis=0)
    vectors = centres + 0.1 * rng.normal(size=centres.shape)
    forest = LshForest(np.arange(len(vectors)), vectors, trees=32)
    [labels] = forest.labels_of(vectors[:1])
    ids, _, num_scored = forest.search(
        0, vectors[0], labels, SearchParams(10, 10, 0.99)
    )
    assert ids.tolist() == [vec_id for *_, vec_id in exact_neighbours(vectors, [0])]
    assert num_scored < len(vectors) / 50


def test_required_neighbours_per_shard_decrease_with_shard_count():
    assert [
        SearchParams.of_one_shard(10, 0.9, num_shards).sure
        for num_shards in (1, 4, 40, 400)
    ] == [10, 6, 2, 1]
    assert SearchParams.of_one_shard(10, 1, 400) == (10, 10, 1)


def test_breaks_ties_by_lowest_id(spark):
    duplicates_df = table(spark, [[1.0, 2.0]] * 300)
    actual_df = find_nearest_neighbours(
        duplicates_df, duplicates_df.filter("vec_id = 1"), k=3
    )
    assert rows(actual_df) == [(1, 1, 0, 0.0), (1, 2, 2, 0.0), (1, 3, 3, 0.0)]


def test_ignores_invalid_vectors_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 1, 1],
    ]
    vectors_df = table(
        spark,
        [[1, 1], [4, 5], [4, 5], [1, 2], *invalid_vectors],
        [0, 1, 1, None, *range(2, 9)],
    )
    vectors_df = with_conflicting_columns(vectors_df, "score", "rank", "shard")
    assert rows(find_nearest_neighbours(vectors_df, vectors_df)) == [
        (0, 1, 1, 5.0),
        (1, 1, 0, 5.0),
    ]


def test_empty_tables_return_no_rows(spark):
    non_empty_df = table(spark, [[1.0]])
    empty_df = table(spark, [])
    assert (
        rows(find_nearest_neighbours(non_empty_df, empty_df))
        == rows(find_nearest_neighbours(empty_df, non_empty_df))
        == []
    )
