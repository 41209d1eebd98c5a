"""(spark, data_dir) jobs that run the operators on a corpus directory with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm import (
    byte_bpe,
    jaccard,
    neighbours,
    packing,
    quality,
    repeats,
    sharding,
    urls,
)
from logweir.llm.corpus import read_table, repartition_if_small
from logweir.llm.crf import ChainCrf
from logweir.operators.frames import create_literal_df

# Equivalent DuckDB SQL for some of the queries, under the same names.
SQL_DIR = Path(__file__).parent / "sql"

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
NUM_SHARDS = 256

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# Hold out 20% of the documents from training for model evaluation.
IS_HELD_OUT = "crc32(binary(string(doc_id))) % 5 = 0"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, falling back to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def train_quality_model(spark: SparkSession, data_dir: str) -> ChainCrf:
    """Train the quality model on a corpus directory, excluding held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")
    return quality.fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 100 = 0")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its count of similar documents."""
    return jaccard.jaccard_join(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, and hash the remaining bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.find_repeats(docs).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.apply_url_rules(pages, rules).drop("url")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack 4,096-token sequences and return each piece's placement and a checksum of its ids."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.tokenise_and_chunk(docs, tokenizer_path, END_OF_DOCUMENT_ID)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a shard using consistent hashing."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS)


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text with byte-level BPE, and return digests of both results."""
    vocabulary = byte_bpe.Vocabulary.load(
        resolve_tokenizer_path(BPE_RANKS_FILE, tokenizer_dir)
    )
    return byte_bpe.encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents held out from training."""
    docs = repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    scored_df = quality.score_quality(docs, train_quality_model(spark, data_dir))
    return scored_df.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted"
    )
