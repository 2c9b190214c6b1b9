"""Synthetic corpora and helpers for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from earshot.operators.frames import from_rows
from earshot.reference_sql import load_reference_sql
from tests.support import to_multiset

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key rank count digest fingerprint text_hash score label term tail cuts piece offset"
    " sequence_id held_out unwanted capture payload _word _bits"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "Two words",
    "É é ß İ ΟΔΟΣ é 中文 \U0001f600 no break   wide \x85 \x1c end",
    "nul\x00byte and a_b-c",
    "it's  they'll \n\n we'd 's 12 345 6.7  ",
    "a  <|endoftext|> b<|endoftext|><|startoftext|>  c <|ENDOFTEXT|>",
    "...!!! ???",
    "x" * 3000,
]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def generate_prose(
    seed: int, words: int, vocabulary: int = 2000, prefix: str = ""
) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)

    def generate_word() -> str:
        word_id = int(vocabulary ** rng.random())
        return prefix + "".join(
            "ka to mi ru ne so la vi de pu".split()[int(digit)]
            for digit in str(word_id)
        )

    return " ".join(
        generate_word() + ("." if rng.random() < 0.12 else "") for _ in range(words)
    )


def make_edge_case_documents() -> list[Document]:
    """Return documents covering unusual and very long texts, duplicate rows, and reused, null and extreme IDs."""
    duplicate_text = generate_prose(1, 60)
    return [
        *enumerate(EDGE_CASE_TEXTS, start=9000),
        (9100, generate_prose(2, 60_000)),
        (9101, duplicate_text),
        (9101, duplicate_text),
        (9101, generate_prose(3, 60)),
        (None, duplicate_text),
        (None, generate_prose(4, 60)),
        (None, None),
        (-(2**63), generate_prose(5, 40)),
        (2**63 - 1, generate_prose(5, 40)),
    ]


def make_corpus_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    ddl: str = "doc_id bigint, text string",
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns that collide with the operators' internal names."""
    return (
        from_rows(spark, rows, ddl)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )


def read_sample_documents(dataset_dir: str) -> list[Document]:
    table = pq.read_table(f"{dataset_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def assert_matches_reference_sql(
    df: DataFrame, dataset_dir: str, query_name: str
) -> None:
    with duckdb.connect() as conn:
        for table_path in Path(dataset_dir).glob("*.parquet"):
            conn.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        expected = conn.sql(load_reference_sql("llm", query_name))
        assert df.columns == list(expected.columns)
        assert to_multiset(df) == to_multiset(expected.fetchall())
