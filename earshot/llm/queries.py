"""Report queries that run each corpus operator on a folder of tables and summarise the results per row.

The folder contains `documents`, `benchmark`, `labels`, `pages` and `embeddings`, each as `<name>.parquet`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    crc32,
    expr,
    get,
    length,
    lit,
    lower,
    lpad,
    posexplode,
    regexp_replace,
    sha2,
    size,
    struct,
    trim,
)

from earshot.llm import (
    byte_pairs,
    captures,
    decontamination,
    exact_dedup,
    language_model,
    packing,
    periodic_runs,
    quality,
    sentence_spans,
    simhash,
    token_counts,
    toxicity,
    warc,
    whitening,
)
from earshot.operators.joins import lookup
from earshot.session import materialize, new_scratch_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
REPORTED_COMPONENTS = 8


@dataclass(frozen=True)
class Holdout:
    """Hash-based holdout split: documents where the CRC-32 of the string ID modulo `folds` equals `remainder`."""

    folds: int
    remainder: int

    def column(self) -> Column:
        fold = crc32(col("doc_id").cast("string")) % self.folds
        return fold.eqNullSafe(self.remainder).alias("held_out")


QUALITY_HOLDOUT = Holdout(folds=4, remainder=2)
LANGUAGE_HOLDOUT = Holdout(folds=5, remainder=1)
TOXICITY_HOLDOUT = Holdout(folds=3, remainder=1)


def read_corpus_table(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def read_training_labels(
    spark: SparkSession, folder: str, label_col: str, holdout: Holdout
) -> DataFrame:
    """Read `label_col` from the `labels` table as `label`, excluding held-out documents."""
    labels_df = read_corpus_table(spark, folder, "labels")
    return labels_df.where(~holdout.column()).select(
        "doc_id", col(label_col).alias("label")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items they match."""
    contamination_df = decontamination.find_contamination(
        read_corpus_table(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups_df = simhash.find_near_duplicates(read_corpus_table(spark, folder))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is high quality, holding out a quarter of the labels."""
    labels_df = read_training_labels(spark, folder, "quality", QUALITY_HOLDOUT)
    scores_df = quality.score_quality(read_corpus_table(spark, folder), labels_df)
    return _select_predictions(scores_df, QUALITY_HOLDOUT, quality.QUALITY_THRESHOLD)


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove spans seen earlier in the corpus from each document, and report how much was removed."""
    return sentence_spans.remove_repeated_spans(read_corpus_table(spark, folder))


def document_token_counts(
    spark: SparkSession,
    folder: str,
    tokenizer_path: str = COUNTING_TOKENIZER,
    limit: int = 512,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `limit` tokens."""
    counts_df = token_counts.count_tokens(
        read_corpus_table(spark, folder), tokenizer_path
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def packing_plan(
    spark: SparkSession, folder: str, tokenizer_path: str = PACKING_TOKENIZER
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return plan_sequences(read_corpus_table(spark, folder), tokenizer_path)


def plan_sequences(
    docs: DataFrame, tokenizer_path: str = PACKING_TOKENIZER
) -> DataFrame:
    """Pack documents, replacing each piece's token IDs with a checksum before the shuffle."""
    pieces_df = packing.split_into_pieces(docs, tokenizer_path)
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical copy retained by exact deduplication."""
    groups_df = exact_dedup.find_exact_duplicates(read_corpus_table(spark, folder))
    return groups_df.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability, holding out a fifth of the documents from training."""
    return language_model.score_documents(
        read_corpus_table(spark, folder), LANGUAGE_HOLDOUT.column()
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is toxic, holding out a third of the labels."""
    labels_df = read_training_labels(spark, folder, "toxic", TOXICITY_HOLDOUT)
    scores_df = toxicity.score_toxicity(read_corpus_table(spark, folder), labels_df)
    return _select_predictions(scores_df, TOXICITY_HOLDOUT, toxicity.TOXICITY_THRESHOLD)


def archived_pages(
    spark: SparkSession, folder: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and summarise the stored record for each page.

    `archive_dir` must not already exist. If omitted, the archives are written to a scratch directory.
    """
    archive_dir = archive_dir or new_scratch_folder(spark, "archives")
    warc.write_archives(read_corpus_table(spark, folder, "pages"), archive_dir)
    records_df = warc.read_records(spark, archive_dir).select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        F.filter("fields", lambda field: field["name"] == "page-id").alias("fields"),
        length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    payload_record = coalesce("original", "response")
    pages_df = materialize(
        captures.assemble_captures(records_df).select(
            "capture_id",
            captures.field(col("metadata"), "page-id").cast("bigint").alias("page_id"),
            payload_record["payload_bytes"].alias("payload_bytes"),
            payload_record["payload_digest"].alias("payload_digest"),
            "response.record_type",
            col("original.record_id").alias("original_id"),
        )
    )
    originals_df = pages_df.select(
        col("capture_id").alias("original_id"), col("page_id").alias("refers_to")
    )
    revisits_df = lookup(
        pages_df.where("original_id IS NOT NULL"), originals_df, "original_id"
    )
    result_df = pages_df.where("original_id IS NULL").unionByName(
        revisits_df, allowMissingColumns=True
    )
    return result_df.drop("capture_id", "original_id")


def repeating_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of periodic runs in each document and its longest run."""
    return summarize_runs(read_corpus_table(spark, folder))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, its longest run (the first if tied, nulls if none) and two digests.

    `runs_sha256` hashes one `start,length,period` line per run. `collapsed_sha256` hashes the words
    remaining after the runs are collapsed, joined by single spaces.
    """
    runs_df = periodic_runs.collapse_runs(docs)
    run_lengths = col("runs.length")
    longest_run = get(
        "runs", (array_position(run_lengths, array_max(run_lengths)) - 1).cast("int")
    )
    run_lines = expr(
        "transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n'))"
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return runs_df.withColumn("longest", longest_run).select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length div longest.period AS exponent_milli"),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        sha2(normalized_text, 256).alias("collapsed_sha256"),
    )


def whitened_embeddings(
    spark: SparkSession, folder: str, components: int = REPORTED_COMPONENTS
) -> DataFrame:
    """Return each embedding's leading whitened components and their explained variance."""
    embeddings_df = read_corpus_table(spark, folder, "embeddings").select(
        "vec_id", "embedding"
    )
    return list_components(
        embeddings_df, whitening.fit_whitening(embeddings_df, components=components)
    )


def list_components(
    embeddings_df: DataFrame, model: whitening.WhiteningModel
) -> DataFrame:
    """Explode each valid `embedding` into one row per `component` (1-based), keeping the other columns.

    Each row has the component's `whitened` value and `explained` variance. `identity_error` is computed over
    all whitened vectors as the maximum absolute difference between their covariance and the identity matrix.
    """
    passthrough_cols = [name for name in embeddings_df.columns if name != "embedding"]
    rows_df = embeddings_df.select(struct(*passthrough_cols).alias("row"), "embedding")
    whitened_df = materialize(model.apply(rows_df).drop("embedding"))
    covariance = whitening.compute_moments(whitened_df, "whitened").covariance
    identity_error = np.abs(covariance - np.eye(len(covariance))).max(initial=0)
    output_cols = {
        "component": col("pos") + 1,
        "whitened": col("col"),
        "explained": get(lit(model.explained.tolist()).cast("array<double>"), "pos"),
        "identity_error": lit(float(identity_error)),
    }
    return whitened_df.select("row", posexplode("whitened")).select(
        *(
            col("row")[name].alias(name)
            for name in passthrough_cols
            if name not in output_cols
        ),
        *(column.alias(name) for name, column in output_cols.items()),
    )


def byte_pair_round_trip(
    spark: SparkSession, folder: str, ranks_path: str = BPE_RANKS_FILE
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded bytes."""
    codec = byte_pairs.load_codec(spark, ranks_path)
    return byte_pairs.encode_texts(
        read_corpus_table(spark, folder), codec, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _select_predictions(
    scores_df: DataFrame, holdout: Holdout, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores_df.select(
        "doc_id", holdout.column(), "score", predicted.alias("predicted")
    )
