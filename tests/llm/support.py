"""Test helpers for building small synthetic corpora and checking results."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import physical_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\n ",
    "x",
    "naïve 漢字 👩‍🔬 e\u0301 \u00a0\u2028 İß ΟΔΟΣ \x00\x1c\x85",
    "it's  they'll\r\n\r\n  12345 <|endoftext|> ...   ",
]


def create_documents_df(
    spark: SparkSession, texts: Iterable, ids: Iterable | None = None
) -> DataFrame:
    texts = list(texts)
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add constant string columns with the given names, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "odd.name")})


def generate_text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    word_chars = (
        rng.choices("etaoinshrdlu", k=rng.randint(2, 8)) for _ in range(words)
    )
    return " ".join(map("".join, word_chars))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with a word unique to the seed."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def read_table_as_dict(data_dir: str, table: str, key_col: str, value_col: str) -> dict:
    columns = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=[key_col, value_col]
    ).to_pydict()
    return dict(zip(*columns.values()))


def read_document_texts(data_dir: str) -> dict[int, str]:
    return {
        doc_id: text or ""
        for doc_id, text in read_table_as_dict(
            data_dir, "documents", "doc_id", "text"
        ).items()
    }


def run_sql(sql_path: Path, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in ("documents", "pages", "conversations"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return pa.table(conn.sql(sql_path.read_text()))


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = physical_plan(df)
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
