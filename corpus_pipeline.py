"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input schema. Intermediate results are written as Parquet under
``spark.checkpoint.dir``, so losing an executor only requires recomputing part of one stage. The
first stage lowers the session's Arrow batch size limit, which also applies to later stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm import jaccard, packing, quality, repeats
from logweir.llm.corpus import read_table, repartition_if_small, limit_arrow_batch_size
from logweir.llm.queries import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    train_quality_model,
    resolve_tokenizer_path,
)
from logweir.session import new_work_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a model trained on the labels in ``sf_dir``."""
    limit_arrow_batch_size(spark)
    return quality.drop_low_quality(
        repartition_if_small(docs), train_quality_model(spark, sf_dir)
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ bytes found in an earlier document and recompute ``n_chars``."""
    return repeats.remove_repeats(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and return each chunk's ids and position in a 4,096-token sequence."""
    chunks_df = packing.tokenise_and_chunk(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return packing.pack(chunks_df).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    work_dir = new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
