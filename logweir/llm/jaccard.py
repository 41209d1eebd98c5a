"""Jaccard similarity self-join on word n-grams, using MinHash LSH and exact verification.

1. Exact duplicates are collapsed into one text, weighted by the duplicate count.
2. Texts are shuffled by band hash. The lowest id in a bucket is its anchor, and buckets with the
   same anchor form a neighbourhood, so near-duplicates are grouped once rather than once per band.
3. In a large neighbourhood, the texts close to the anchor form a core. Jaccard distance satisfies
   the triangle inequality, so they all match each other and need no pairwise comparison.
4. The remaining candidates are verified on their full n-gram sets, in tiles of bounded size. Each
   pair is verified only in the neighbourhood of its first shared band, and tiles return counts
   rather than pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from logweir.llm.arrays import (
    to_list_array,
    flatten_lists,
    slice_batches,
    combine_chunks,
)
from logweir.llm.corpus import repartition_by_group, repartition_if_small, select_texts
from logweir.llm.shingles import LshBanding, JaccardScorer, Shingles
from logweir.operators.components import connected_components
from logweir.operators.frames import extend, summarise
from logweir.operators.joins import broadcast_if_small, join_groups
from logweir.session import checkpointed, get_shuffle_partitions

_MIN_TASK_BYTES = 128 << 10


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose ``words``-gram Jaccard similarity reaches ``threshold``.

    ``recall`` is the probability of finding a pair exactly at the threshold. More similar pairs
    are found with higher probability.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999


@dataclass(frozen=True)
class TilingConfig:
    """Settings for splitting neighbourhoods into blocks. They affect the plan, not the results.

    A neighbourhood larger than ``few_texts`` is split across tasks. Each text is replicated once
    per block, so blocks grow with the neighbourhood, up to about ``most_texts`` and ``most_bytes``.
    """

    few_texts: int = 256
    most_texts: int = 2048
    most_bytes: int = 4 << 20

    def blocks(self, texts: str, size: str) -> str:
        """Return a SQL expression for the block count, given a text count and a size in bytes."""
        return f"""int(least({texts}, greatest(least(ceil(({texts}) / {self.few_texts}), 8),
            ceil(({texts}) / {self.most_texts}), ceil(({size}) / {self.most_bytes}))))"""


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``class_id`` and ``n_links`` per document.

    ``n_links`` counts the other documents that meet the threshold, including exact duplicates.
    ``class_id`` is the lowest id in the connected component. There are no false positives, and
    the number of links is not capped.

    Text is split on whitespace and lower-cased. A text with too few words forms a single n-gram,
    so null, empty and blank texts are duplicates of each other. Rows with the same id are one
    document, represented by the text with the lowest hash. Rows with a null id are excluded, other
    columns are ignored, and empty input produces no rows.
    """
    return _assign_classes(docs, similarity, tiling, count_links=True).drop("n_rows")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Deduplicate to one row per ``jaccard_join`` class, keeping the lowest id.

    The schema is unchanged, and rows with a null id are preserved.
    """
    classes = _assign_classes(docs, similarity, tiling, count_links=False)
    duplicates = checkpointed(classes.filter("doc_id <> class_id OR n_rows > 1"))
    repeated_ids = broadcast_if_small(
        duplicates.filter("doc_id = class_id").select("doc_id")
    )
    deduplicated = docs.join(repeated_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )
    unique_docs = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    return docs.limit(0).unionByName(unique_docs).unionByName(deduplicated)


def _assign_classes(
    docs: DataFrame,
    similarity: SimilarityConfig,
    tiling: TilingConfig,
    count_links: bool,
) -> DataFrame:
    """Assign each document to a near-duplicate class.

    If ``count_links`` is false, cores use a looser threshold and ``n_links`` is not meaningful.
    """
    texts = extend(
        select_texts(docs).filter("doc_id IS NOT NULL"), version="xxhash64(text)"
    )
    signatures = _compute_signatures(texts, similarity)
    distinct_signatures = checkpointed(
        summarise(
            signatures,
            ["digest"],
            id="min(doc_id)",
            copies="count(*)",
            bytes="max(bytes)",
            bands="first(bands)",
        )
    )
    members = _build_neighbourhoods(distinct_signatures)
    candidates = _join_candidate_texts(members, distinct_signatures, texts)
    # A link to the anchor is enough to share its class, but guaranteeing pairwise links requires
    # being within half that distance.
    core_threshold = (
        (1 + similarity.threshold) / 2 if count_links else similarity.threshold
    )
    cores = _assign_cores(members, candidates, similarity.words, core_threshold, tiling)
    tiles = _tiles(
        checkpointed(members.join(cores.drop("copies"), "id", "left")), tiling
    )
    verified = checkpointed(
        _group_by_tile(tiles, candidates, tiling).applyInArrow(
            lambda tile: _verify_tile_pairs(tile, similarity),
            "id bigint, root bigint, links bigint",
        )
    )
    roots = connected_components(
        verified.select("id", "root").union(cores.select("id", "core"))
    )
    with_roots = distinct_signatures.join(roots.toDF("id", "root"), "id", "left")
    results = with_roots.join(_count_links(verified, cores), "id", "left").selectExpr(
        "digest",
        "copies",
        "coalesce(root, id) AS class_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    documents = join_groups(signatures, checkpointed(results), "digest", "copies")
    return documents.select("doc_id", "class_id", "n_links", "n_rows")


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    banding = LshBanding.for_recall(similarity.threshold, similarity.recall)
    signatures = repartition_if_small(texts).mapInArrow(
        partial(_minhash_batches, words=similarity.words, banding=banding),
        "doc_id bigint, version bigint, digest binary, bytes bigint, bands array<bigint>",
    )
    canonical_expr = "min_by(struct(digest, bytes, bands), version)"
    deduplicated = summarise(
        signatures, ["doc_id"], n_rows="count(*)", text=canonical_expr
    )
    return checkpointed(deduplicated.select("doc_id", "n_rows", "text.*"))


def _build_neighbourhoods(signatures: DataFrame) -> DataFrame:
    """Return one row per text and anchor, with the bands that have that anchor as ``own_bands``."""
    bands = signatures.selectExpr("id", "bytes", "posexplode(bands) AS (band, bucket)")
    buckets = summarise(bands, ["bucket"], anchor="min(id)", texts="count(*)").filter(
        "texts > 1"
    )
    with_anchors = join_groups(bands, checkpointed(buckets), "bucket", "texts")
    return checkpointed(
        summarise(
            with_anchors, ["id", "anchor", "bytes"], own_bands="collect_list(band)"
        )
    )


def _join_candidate_texts(
    members: DataFrame, signatures: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the text, duplicate count and band hashes of each document that shares a bucket."""
    candidate_ids = broadcast_if_small(members.select("id").distinct())
    candidate_texts = texts.withColumnRenamed("doc_id", "id").join(
        candidate_ids, "id", "left_semi"
    )
    deduplicated = summarise(candidate_texts, ["id"], text="min_by(text, version)")
    return checkpointed(
        deduplicated.join(signatures.select("id", "copies", "bands"), "id")
    )


def _assign_cores(
    members: DataFrame,
    candidates: DataFrame,
    words: int,
    threshold: float,
    tiling: TilingConfig,
) -> DataFrame:
    """Return texts close to their largest neighbourhood's anchor, with that anchor as ``core``."""
    sizes = summarise(members, ["anchor"], texts="count(*)", size="sum(bytes)")
    large_neighbourhoods = extend(sizes, blocks=tiling.blocks("texts", "size")).filter(
        "blocks > 1"
    )
    eligible_members = join_groups(
        members, checkpointed(large_neighbourhoods), "anchor", "texts"
    )
    largest = summarise(
        eligible_members, ["id"], best="max(struct(texts, anchor, blocks))"
    )
    assignments = largest.selectExpr(
        "best.anchor", "pmod(xxhash64(id), best.blocks) AS block", "id"
    )
    anchors = (
        assignments.drop("id")
        .distinct()
        .selectExpr("*", "anchor AS id", "false AS is_member")
    )
    block_rows = (
        extend(assignments, is_member="true")
        .unionByName(anchors)
        .join(candidates, "id")
    )
    return checkpointed(
        block_rows.groupBy("anchor", "block").applyInArrow(
            lambda block: _filter_close_to_anchor(block, words, threshold),
            "id bigint, core bigint, copies bigint",
        )
    )


def _tiles(members: DataFrame, tiling: TilingConfig) -> DataFrame:
    """Assign each member a ``block`` and the number of blocks, from 0, to compare it against.

    The blocks of a neighbourhood's largest core are numbered last and not compared with each other.
    """
    core_sizes = summarise(
        members, ["anchor", "core"], texts="count(*)", size="sum(bytes)"
    )
    sizes = summarise(
        core_sizes,
        ["anchor"],
        texts="sum(texts)",
        size="sum(size)",
        main="max(struct(texts, size, core)) FILTER (WHERE core IS NOT NULL)",
    )
    main_core_stats = "coalesce(main.texts, 0)", "coalesce(main.size, 0)"
    block_counts = sizes.selectExpr(
        "anchor",
        "texts",
        "main.core AS main_core",
        f"{tiling.blocks(*main_core_stats)} AS settled",
        f"{tiling.blocks(f'texts - {main_core_stats[0]}', f'size - {main_core_stats[1]}')} AS open",
    )
    with_block_counts = join_groups(
        members, checkpointed(block_counts.filter("open > 0")), "anchor", "texts"
    )
    tiles = with_block_counts.selectExpr(
        *members.columns,
        """int(if(core <=> main_core AND settled > 0,
            open + pmod(xxhash64(id), settled), pmod(xxhash64(id), open))) AS block""",
        "if(core <=> main_core, open, open + settled) AS meets",
    )
    return checkpointed(tiles)


def _group_by_tile(
    tiles: DataFrame, candidates: DataFrame, tiling: TilingConfig
) -> GroupedData:
    """Join members to their texts and group them by each tile (block pair) they belong to."""
    replicated = extend(
        tiles.join(candidates, "id"), other="explode(sequence(0, meets - 1))"
    )
    keyed = extend(replicated, low="least(block, other)", high="greatest(block, other)")
    # Near-duplicates compress so well that Spark would pick too few tasks based on shuffle size.
    total_bytes = tiles.selectExpr("sum(bytes * meets)").first()[0] or 0
    parallelism = min(
        get_shuffle_partitions(tiles.sparkSession), total_bytes // _MIN_TASK_BYTES
    )
    num_tasks = max(total_bytes // tiling.most_bytes + 1, parallelism)
    # Assign a neighbourhood's tiles to consecutive tasks to avoid skew from hash collisions.
    tile_index = "abs(xxhash64(anchor) DIV 2) + bigint(high) * (high + 1) DIV 2 + low"
    partitioned = repartition_by_group(
        extend(keyed, task=f"int(({tile_index}) % {num_tasks})"), "task", num_tasks
    )
    return partitioned.groupBy("task", "anchor", "low", "high")


def _count_links(verified: DataFrame, cores: DataFrame) -> DataFrame:
    """Count the documents linked to each text, excluding its exact duplicates."""
    totals = checkpointed(
        summarise(cores, ["core"], texts="count(*)", total="sum(copies)")
    )
    core_links = join_groups(cores, totals, "core", "texts").selectExpr(
        "id", "total - copies AS links"
    )
    return summarise(
        core_links.unionByName(verified.drop("root")), ["id"], links="sum(links)"
    )


def _minhash_batches(
    batches: Iterator[pa.RecordBatch], words: int, banding: LshBanding
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 512 << 10):
        shingles = Shingles(batch["text"], words)
        bands = shingles.band_hashes(banding)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "version": batch["version"],
                "digest": shingles.digests(),
                "bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "bands": to_list_array(
                    bands.ravel(), np.arange(len(bands) + 1) * banding.bands
                ),
            }
        )


def _filter_close_to_anchor(block: pa.Table, words: int, threshold: float) -> pa.Table:
    block = block.sort_by("is_member")
    members = np.arange(1, block.num_rows)
    similarities = JaccardScorer(Shingles(block["text"], words)).similarities(
        0, members
    )
    core_members = block.select(["id", "anchor", "copies"]).take(
        members[similarities >= threshold]
    )
    return core_members.rename_columns(["id", "core", "copies"])


def _verify_tile_pairs(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return each matched text's weighted link count and its component root within the tile."""
    tile = tile.sort_by([("block", "ascending"), ("id", "ascending")])
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    links = np.zeros(len(ids), np.int64)
    roots = ids.copy()
    scorer = None
    for row, candidates in _iter_candidate_pairs(tile):
        scorer = scorer or JaccardScorer(Shingles(tile["text"], similarity.words))
        matches = candidates[
            scorer.similarities(row, candidates) >= similarity.threshold
        ]
        links[row] += copies[matches].sum()
        links[matches] += copies[row]
        roots_to_merge = np.append(roots[matches], roots[row])
        if roots_to_merge.min() < roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"id": ids, "root": roots, "links": links}).filter(links > 0)


def _iter_candidate_pairs(tile: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each low-block row index with the high-block row indices to verify in this tile."""
    bands = flatten_lists(tile["bands"]).reshape(tile.num_rows, -1)
    is_own_band = np.zeros(bands.shape, bool)
    own_bands = combine_chunks(tile["own_bands"])
    is_own_band[
        own_bands.value_parent_indices().to_numpy(), flatten_lists(own_bands)
    ] = True
    has_core = tile["core"].is_valid().to_numpy()
    cores = tile["core"].fill_null(0).to_numpy()
    blocks = tile["block"].to_numpy()
    high_start = np.searchsorted(blocks, tile["high"][0].as_py())
    for row in np.flatnonzero(blocks == tile["low"][0].as_py()):
        start = max(row + 1, high_start)
        band_matches = bands[start:] == bands[row]
        first_band = band_matches.argmax(axis=1)
        is_candidate = (
            band_matches[np.arange(len(first_band)), first_band]
            & is_own_band[row, first_band]
        )
        if has_core[row]:
            is_candidate &= ~has_core[start:] | (cores[start:] != cores[row])
        if is_candidate.any():
            yield row, start + np.flatnonzero(is_candidate)
