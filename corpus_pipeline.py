"""Pipeline that turns raw documents into packed training sequences using the `earshot.llm` operators.

Each stage takes the Spark session, the output of the previous stage, and the table directory.
Every stage except the last filters the documents and leaves their columns unchanged, regardless of column names.
Null texts are treated as empty, and long texts are evaluated without truncation. Rows with a null id are
identified by their text. Duplicate rows are kept or dropped together until exact deduplication reduces them
to one. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.llm import decontamination, exact_dedup, packing, quality, queries, simhash
from earshot.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if there are no negative examples."""
    labels = queries.read_training_labels(
        spark, sf_dir, "quality", queries.QUALITY_HOLDOUT
    )
    return quality.drop_low_quality(docs, labels)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose overlap with the benchmark is 5 percent or more."""
    return decontamination.drop_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ids and the document chunks it contains."""
    chunks = packing.split_into_pieces(docs, queries.PACKING_TOKENIZER)
    return packing.assemble_sequences(packing.pack_pieces(chunks))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_text),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
