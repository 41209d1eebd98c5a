"""Test the CRF against brute-force enumeration and the quality classifier on held-out labels."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from logweir.llm.crf import ChainCrf
from logweir.llm.quality import drop_low_quality, fit_quality_model, score_quality
from logweir.llm.queries import train_quality_model, quality_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_table_as_dict,
    with_conflicting_columns,
)
from tests.support import rows

LABEL_SCHEMA = "doc_id long, quality int"


def generate_high_quality_text(seed: int, num_lines: int = 4) -> str:
    return "\n".join(
        f"{generate_text(100 * seed + line_no, 25).capitalize()}."
        for line_no in range(num_lines)
    )


def generate_spam_text(seed: int) -> str:
    """Generate synthetic spam by inserting dollar signs between words."""
    return generate_high_quality_text(seed).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        generate_high_quality_text(doc_id) if doc_id % 2 else generate_spam_text(doc_id)
        for doc_id in range(80)
    ]
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(80)),
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "quality", "label", "draw"
    )
    return docs_df.union(docs_df), spark.createDataFrame(labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_model(*training)


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(12, 3))
    offsets = np.array([0, 1, 8, 12])
    expected = []
    for emission_scores in np.split(features @ crf.weights, offsets[1:-1]):
        label_sequences = np.array(list(product([0, 1], repeat=len(emission_scores))))
        transition_scores = crf.transitions[
            label_sequences[:, :-1], label_sequences[:, 1:]
        ].sum(axis=1)
        weights = np.exp(label_sequences @ emission_scores + transition_scores)
        expected += list(weights @ label_sequences / weights.sum())
    assert crf.marginals(features, offsets) == pytest.approx(expected)


def test_crf_learns_correlation_between_adjacent_labels():
    rng = np.random.default_rng(2)
    labels = np.cumsum(rng.random(4000) < 0.05) % 2
    features = (2 * labels - 1 + 1.5 * rng.normal(size=4000))[:, None]
    offsets = np.arange(0, 4001, 50)
    predictions = (
        ChainCrf.fit(features, labels, offsets).marginals(features, offsets) > 0.5
    )
    assert (
        np.mean((features[:, 0] > 0) == labels)
        < 0.8
        < 0.9
        < np.mean(predictions == labels)
    )


def test_held_out_accuracy_on_sample_corpus(spark, larger_dir):
    labels = read_table_as_dict(larger_dir, "labels", "doc_id", "quality")
    scored_rows = rows(quality_scores(spark, larger_dir))
    assert all(
        0 <= score <= 1 and prediction == (score >= 0.3)
        for *_, score, prediction in scored_rows
    )
    for label in (0, 1):
        predictions = [
            prediction
            for doc_id, is_held_out, _, prediction in scored_rows
            if is_held_out and labels.get(doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_held_out_labels_do_not_leak_into_training(spark, typical_dir, tmp_path):
    labels_df = spark.read.parquet(f"{typical_dir}/labels.parquet")
    flipped_label_expr = (
        "if(crc32(binary(string(doc_id))) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{typical_dir}/documents.parquet")
    weights = [
        train_quality_model(spark, data_dir).weights
        for data_dir in (typical_dir, str(tmp_path))
    ]
    assert weights[0] == pytest.approx(weights[1])


def test_score_is_fraction_of_characters_in_high_quality_lines(spark, model):
    clean_text = generate_high_quality_text(200, 30)
    spam_text = "\n".join(generate_spam_text(seed) for seed in (201, 202, 203))
    [(score,)] = rows(
        score_quality(
            create_documents_df(spark, [f"{clean_text}\n{spam_text}"]), model
        ),
        "score",
    )
    assert score == pytest.approx(
        len(clean_text) / len(clean_text + spam_text), abs=0.05
    )


def test_scores_edge_case_and_long_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_high_quality_text(300, 10_000),
        generate_spam_text(1).replace("\n", " ") * 2000,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, [*range(len(texts) - 1), None]), "score"
    )
    scores = [
        score for _, score in rows(score_quality(docs_df, model), "doc_id", "score")
    ]
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert scores[-2] > 0.9 and scores[-1] < 0.1


def test_filtering_preserves_columns_and_duplicate_rows(spark, model):
    docs_df = create_documents_df(
        spark,
        [
            generate_high_quality_text(400),
            generate_high_quality_text(400),
            generate_spam_text(401),
        ],
        [1, 1, 2],
    )
    filtered_df = drop_low_quality(with_conflicting_columns(docs_df, "score"), model)
    assert rows(filtered_df, "doc_id", "score") == [(1, "mine"), (1, "mine")]


def test_training_sample_respects_size_limits(training, monkeypatch):
    monkeypatch.setattr(
        ChainCrf, "fit", lambda features, labels, offsets: len(features)
    )
    assert fit_quality_model(*training) == 80 * (4 + 1)
    assert fit_quality_model(*training, max_documents=10) == 10 * (4 + 1)
    assert fit_quality_model(*training, max_lines=22) == 5 * (4 + 1)


def test_empty_tables(spark, model):
    untrained_model = fit_quality_model(
        create_documents_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert rows(
        score_quality(create_documents_df(spark, ["Text."]), untrained_model), "score"
    ) == [(0.5,)]
    assert rows(score_quality(create_documents_df(spark, []), model)) == []
