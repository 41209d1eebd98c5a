"""Test each stage on synthetic cases and the full pipeline end to end."""

from __future__ import annotations

import pytest

import corpus_pipeline
from logweir.llm.corpus import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows


def paragraphs(seed: int) -> str:
    return "\n".join(
        f"{generate_text(10 * seed + line_no, 80).capitalize()}."
        for line_no in range(4)
    )


def collect_stage_results(spark, docs_df, data_dir, output_dir) -> list:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(str(output_dir / name))
        results.append(docs_df := spark.read.parquet(str(output_dir / name)))
    return results


def test_each_stage_removes_only_targeted_content(spark, larger_dir, tmp_path):
    # Synthetic documents: two clean, spam, a duplicate, a near-duplicate and one quoting the first.
    first, second, third = map(paragraphs, (1, 2, 3))
    spam, text_with_quote = paragraphs(4).replace(" ", "### "), f"{third}{first[:500]}"
    docs_df = create_documents_df(
        spark,
        [
            first,
            second,
            spam,
            second,
            replace_random_words(second, 1, 2),
            text_with_quote,
        ],
    )
    docs_df = with_conflicting_columns(docs_df, "score", "class_id", "kept").selectExpr(
        "*", "0L AS n_chars"
    )
    filtered_df, deduped_df, substring_deduped_df, packed_df = collect_stage_results(
        spark, docs_df, larger_dir, tmp_path
    )
    assert (
        filtered_df.dtypes
        == deduped_df.dtypes
        == substring_deduped_df.dtypes
        == docs_df.dtypes
    )
    assert rows(filtered_df, "doc_id") == [(0,), (1,), (3,), (4,), (5,)]
    assert rows(deduped_df, "doc_id") == [(0,), (1,), (5,)]
    assert rows(substring_deduped_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text))
        for doc_id, text in ((0, first), (1, second), (5, third))
    ]
    assert rows(packed_df, "doc_id", "piece", "sequence_id") == [
        (0, 0, 0),
        (1, 0, 0),
        (5, 0, 0),
    ]


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_classifier", [4, 4]),
        ("ngram_jaccard_join", [1, 4]),
        ("suffix_array_dedup", [1, 2, 3, 4, 4]),
        ("best_fit_packing", [1, 2, 3, 4, 4]),
    ],
)
def test_each_stage_handles_blank_duplicate_and_long_documents(
    spark, typical_dir, name, kept
):
    texts = [*EDGE_CASE_TEXTS[:3], paragraphs(1), paragraphs(1), paragraphs(2) * 500]
    docs_df = create_documents_df(spark, texts, [1, 2, 3, 4, 4, None])
    actual_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, typical_dir)
    assert [doc_id for (doc_id,) in rows(actual_df, "doc_id")][: len(kept) + 1] == [
        *kept,
        None,
    ]


def test_empty_corpus_produces_empty_outputs(spark, typical_dir, tmp_path):
    empty_df = read_table(spark, typical_dir, "documents").limit(0)
    assert all(
        stage_df.isEmpty()
        for stage_df in collect_stage_results(spark, empty_df, typical_dir, tmp_path)
    )


def test_full_pipeline_packs_most_sample_documents(spark, typical_dir):
    packed_df = corpus_pipeline.run(spark, typical_dir)
    num_docs = read_table(spark, typical_dir, "documents").count()
    assert 0.7 * num_docs < packed_df.filter("piece = 0").count() < num_docs
    assert packed_df.filter(
        "length(ids) <> 4 * length OR offset + length > 4096"
    ).isEmpty()
