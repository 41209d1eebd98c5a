"""Score documents by the fraction of their text that is in high-quality lines.

A linear-chain conditional random field (CRF) labels each line good or bad using its own features
and those of its neighbours. A document's score is the mean of its lines' forward-backward
marginals, weighted by line length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.arrays import (
    to_list_array,
    flatten_lists,
    slice_batches,
    lengths_to_offsets,
    combine_chunks,
)
from logweir.llm.corpus import TEXT_EXPR, select_texts
from logweir.llm.crf import ChainCrf
from logweir.llm.line_features import (
    FEATURES,
    extract_line_features,
    add_context_features,
)
from logweir.operators.frames import extend, summarise
from logweir.session import checkpointed

THRESHOLD = 0.3

# Training step time depends on the longest chain, so long documents are split into several chains.
_CHAIN_LINES = 128


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 150_000,
) -> ChainCrf:
    """Train on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Each line inherits its document's label. Each document's longest line is also a standalone
    training example, so the model can score lines that have no neighbours. Training uses a
    hash-based sample of whole documents, capped by ``max_documents`` and ``max_lines``; only the
    sample's features are collected to the driver.

    Null labels are ignored and conflicting labels resolve to 0. Duplicate ids use the minimum
    text. With no labelled documents, the model scores every non-blank text 0.5.
    """
    texts_df = select_texts(docs)
    valid_labels_df = labels.filter("quality IN (0, 1)").selectExpr(
        "bigint(doc_id) AS doc_id", "quality"
    )
    doc_labels_df = summarise(
        valid_labels_df, ["doc_id"], label="int(min(quality))", draw="xxhash64(doc_id)"
    )
    matched_df = doc_labels_df.join(texts_df.select("doc_id").distinct(), "doc_id")
    sampled_df = texts_df.join(
        F.broadcast(matched_df.orderBy("draw").limit(max_documents)), "doc_id"
    )
    features_df = checkpointed(
        summarise(sampled_df, ["draw", "label"], text="min(text)").mapInArrow(
            _extract_features,
            "draw bigint, label int, longest bigint, features array<float>",
        )
    )
    line_counts_df = features_df.selectExpr(
        "draw", f"size(features) DIV {len(FEATURES)} AS lines"
    )
    cumulative_df = extend(
        line_counts_df.filter(f"lines <= {max_lines}"),
        so_far="sum(lines) OVER (ORDER BY draw)",
    )
    train_df = features_df.join(
        F.broadcast(cumulative_df.filter(f"so_far <= {max_lines}")), "draw"
    )
    return _fit_crf(train_df.toArrow().sort_by("draw"))


def quality_score(model: ChainCrf) -> Column:
    """Score the ``text`` column from 0 to 1. Null, empty and blank texts score 0."""
    score_udf = F.arrow_udf(lambda texts: _score_texts(texts, model), "double")
    return score_udf(F.expr(f"make_valid_utf8({TEXT_EXPR})"))


def score_quality(
    docs: DataFrame, model: ChainCrf, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least ``threshold``, otherwise 0).

    Scoring uses the full text and no other column. All rows are preserved, and empty input gives
    empty output. Existing ``score`` and ``predicted`` columns are replaced.
    """
    scored_df = docs.withColumn("score", quality_score(model))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: ChainCrf, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to rows that score at least ``threshold``, leaving the columns unchanged."""
    return docs.filter(quality_score(model) >= threshold)


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 2 << 20):
        features, lengths, offsets = extract_line_features(batch["text"])
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "label": batch["label"],
                "longest": [
                    line_lengths.argmax()
                    for line_lengths in np.split(lengths, offsets[1:-1])
                ],
                "features": to_list_array(features.ravel(), offsets * len(FEATURES)),
            }
        )


def _fit_crf(sample: pa.Table) -> ChainCrf:
    line_counts = combine_chunks(sample["features"]).value_lengths().to_numpy() // len(
        FEATURES
    )
    features = flatten_lists(sample["features"]).reshape(-1, len(FEATURES))
    longest_line_features = features[
        lengths_to_offsets(line_counts)[:-1] + sample["longest"].to_numpy()
    ]
    line_counts = np.append(line_counts, np.ones_like(line_counts))
    offsets = lengths_to_offsets(line_counts)
    chain_starts = [
        range(start, end, _CHAIN_LINES) for start, end in zip(offsets, offsets[1:])
    ]
    chain_offsets = np.array(
        [*(start for starts in chain_starts for start in starts), offsets[-1]]
    )
    labels = np.repeat(np.tile(sample["label"].to_numpy(), 2), line_counts)
    return ChainCrf.fit(
        add_context_features(np.vstack([features, longest_line_features]), offsets),
        labels,
        chain_offsets,
    )


def _score_texts(texts: pa.Array, model: ChainCrf) -> pa.Array:
    scores = [np.empty(0)]
    for batch in slice_batches([pa.record_batch({"text": texts})], 2 << 20):
        features, lengths, offsets = extract_line_features(batch["text"])
        weighted_probs = (
            model.marginals(add_context_features(features, offsets), offsets) * lengths
        )
        doc_lengths = np.maximum(np.add.reduceat(lengths, offsets[:-1]), 1)
        scores.append(
            np.minimum(np.add.reduceat(weighted_probs, offsets[:-1]) / doc_lengths, 1)
        )
    return pa.array(np.concatenate(scores))
