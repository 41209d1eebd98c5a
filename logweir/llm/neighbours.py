"""Approximate nearest neighbour search using an LSH forest.

See Bawa et al., "LSH Forest" (WWW 2005). Each tree labels a vector with a long random-hyperplane
hash and is stored as a sorted array of labels, so a prefix lookup is a range scan. A query descends
to its longest matching prefix, then ascends all trees in lockstep. The stopping criterion is from
Aumüller et al., "PUFFINN" (ESA 2019): stop once a vector as close as the current k-th best
would have been found with the target probability. Recall therefore needs no data-specific tuning.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logweir.llm.arrays import flatten_lists, concat_ranges
from logweir.llm.corpus import MAX_TASKS
from logweir.operators.frames import extend, summarise

LABEL_BITS = 48
MIN_SHARDS = 4

_IS_VALID_VECTOR = """vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.9,
    trees: int = 128,
    shard_rows: int = 32_768,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's ``k`` nearest vectors as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact
    Euclidean distance, with ties broken by lowest id. Each true neighbour is found with probability
    at least ``recall``; a recall of 1 makes the search exhaustive.

    Vectors are hash-partitioned by id into shards of about ``shard_rows``, each with its own
    forest. Queries are replicated to every shard in blocks of about ``block_rows``. Task size is
    therefore not skewed by clusters of similar vectors.

    A query never matches its own id or vectors of a different dimension. Rows with a null id are
    excluded, as are vectors that are null, empty, all zero or have a null or non-finite component.
    Duplicate ids resolve to the lexicographically smallest vector. If either input is empty, the
    result is empty.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    num_shards = max(MIN_SHARDS, math.ceil(vectors.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    tiled_vectors = _assign_buckets(
        vectors, shard=_hash_bucket(num_shards), block=_explode_buckets(num_blocks)
    )
    tiled_queries = _assign_buckets(
        queries, shard=_explode_buckets(num_shards), block=_hash_bucket(num_blocks)
    )
    keys = ["shard", "block", "width"]
    num_tasks = min(num_shards * num_blocks, MAX_TASKS)
    left, right = (
        df.repartition(num_tasks, *keys).groupBy(*keys)
        for df in (tiled_vectors, tiled_queries)
    )
    params = SearchParams.of_one_shard(k, recall, num_shards)
    candidates = left.cogroup(right).applyInArrow(
        lambda shard, block: _search_shard(shard, block, params, trees),
        "query_id bigint, vec_id bigint, score double",
    )
    ranked = extend(
        candidates,
        rank="row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)",
    )
    return ranked.filter(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``approximate``, or 1 if there are none."""
    hits = approximate.selectExpr("query_id", "vec_id", "1 AS hit")
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    return joined.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return df.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        _IS_VALID_VECTOR
    )


def _hash_bucket(num_buckets: int) -> str:
    return f"int(pmod(xxhash64(vec_id), {num_buckets}))"


def _explode_buckets(num_buckets: int) -> str:
    return f"explode(sequence(0, {num_buckets - 1}))"


def _assign_buckets(df: DataFrame, **bucket_exprs: str) -> DataFrame:
    deduplicated = summarise(df, ["vec_id"], embedding="min(embedding)")
    return extend(deduplicated, width="size(embedding)", **bucket_exprs)


class SearchParams(NamedTuple):
    """Result size and stopping criterion for a search.

    The search keeps the top ``k`` results and continues until each of the top ``sure`` neighbours
    has been found with probability ``chance``.
    """

    k: int
    sure: int
    chance: float

    @classmethod
    def of_one_shard(cls, k: int, recall: float, num_shards: int) -> SearchParams:
        """Derive per-shard search parameters from the overall recall target.

        Neighbours are distributed randomly across shards, so each shard needs a recall guarantee
        only for its top few. The probability that a shard holds more than that consumes up to a
        quarter of the allowed miss rate.
        """

        def overflow_prob(top_n: int) -> float:
            terms = (
                math.comb(k - 1, n) * (num_shards - 1) ** (k - 1 - n)
                for n in range(top_n, k)
            )
            return sum(terms) / num_shards ** (k - 1)

        top_n = next((n for n in range(1, k) if overflow_prob(n) < (1 - recall) / 4), k)
        return cls(k, top_n, recall + overflow_prob(top_n))


class LshForest:
    """LSH index for one shard, with the sorted labels of all trees concatenated in one array."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int):
        self.ids, self.vectors = ids, vectors
        self._centre = vectors.mean(axis=0)
        norms = np.linalg.norm(vectors - self._centre, axis=1)
        self._norms = norms.min(), norms.max()
        self._planes = np.random.default_rng(0).normal(
            size=(trees, vectors.shape[1], LABEL_BITS)
        )
        labels = self.labels_of(vectors).ravel()
        order = np.argsort(labels)
        self._labels = labels[order]
        self._rows = order // trees

    def labels_of(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each vector's hash label per tree, with the tree index in the high bits."""
        centred = vectors - self._centre
        weights = 2.0 ** np.arange(LABEL_BITS)
        bits = np.stack(
            [(centred @ planes > 0) @ weights for planes in self._planes], axis=1
        )
        return bits.astype(np.int64) | (np.arange(len(self._planes)) << LABEL_BITS)

    def search(
        self, query_id: int, query: np.ndarray, labels: np.ndarray, params: SearchParams
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the nearest ids, their distances and the number of vectors visited."""
        shifts = np.arange(LABEL_BITS + 1)[:, None]
        lows = np.searchsorted(self._labels, labels >> shifts << shifts)
        highs = np.searchsorted(self._labels, ((labels >> shifts) + 1) << shifts)
        deepest_level = int(np.argmax((highs > lows).any(axis=1)))
        query_norm = float(np.linalg.norm(query - self._centre))
        seen = self.ids == query_id
        ids, distances = self.ids[:0], np.empty(0)
        low = high = lows[deepest_level]
        for level in range(deepest_level, LABEL_BITS + 1):
            new_counts = np.concatenate([low - lows[level], highs[level] - high])
            if new_counts.any():
                rows = self._rows[
                    concat_ranges(np.concatenate([lows[level], high]), new_counts)
                ]
                rows = np.unique(rows[~seen[rows]])
                seen[rows] = True
                ids = np.concatenate([ids, self.ids[rows]])
                distances = np.append(
                    distances, np.linalg.norm(self.vectors[rows] - query, axis=1)
                )
                top_k = np.lexsort((ids, distances))[: params.k]
                ids = ids[top_k]
                distances = distances[top_k]
                low = lows[level]
                high = highs[level]
            if len(ids) == params.k:
                collision_prob = self._agreement(
                    query_norm, distances[params.sure - 1]
                ) ** (LABEL_BITS - level)
                if (1 - collision_prob) ** len(labels) < 1 - params.chance:
                    break
        return ids, distances, int(seen.sum())

    def _agreement(self, query_norm: float, distance: float) -> float:
        """Return the minimum per-bit collision probability within ``distance`` of the query."""
        other_norm = np.clip(
            math.sqrt(max(query_norm**2 - distance**2, 0)), *self._norms
        )
        if query_norm * other_norm == 0:
            return 0.0
        cosine = (query_norm**2 + other_norm**2 - distance**2) / (
            2 * query_norm * other_norm
        )
        return 1 - math.acos(min(max(cosine, -1), 1)) / math.pi


def _search_shard(
    shard: pa.Table, block: pa.Table, params: SearchParams, trees: int
) -> pa.Table:
    if not shard.num_rows or not block.num_rows:
        return _NEIGHBOUR_SCHEMA.empty_table()
    forest = LshForest(*_extract_ids_and_vectors(shard.sort_by("vec_id")), trees)
    query_ids, queries = _extract_ids_and_vectors(block)
    labelled_queries = zip(query_ids, queries, forest.labels_of(queries))
    ids, distances, _ = zip(
        *(forest.search(*query, params) for query in labelled_queries)
    )
    repeated_query_ids = np.repeat(
        query_ids, [len(neighbour_ids) for neighbour_ids in ids]
    )
    return pa.table(
        [repeated_query_ids, np.concatenate(ids), np.concatenate(distances)],
        schema=_NEIGHBOUR_SCHEMA,
    )


def _extract_ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = (
        flatten_lists(table["embedding"]).astype(np.float64).reshape(table.num_rows, -1)
    )
    return table["vec_id"].to_numpy(), vectors
