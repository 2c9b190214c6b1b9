"""Shared corpus helpers for processing texts in bounded batches and joining results back to documents.

Null text is treated as empty. Documents are keyed by id and text together, so rows with a null or
reused id remain distinct, while rows that match on both are one document and get the same result.

No operator truncates long texts. An oversized text is processed in a batch of its own, and its task
needs memory proportional to its length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.llm.arrays import slice_by_size
from earshot.llm.bloom import BloomFilter
from earshot.operators.joins import lookup
from earshot.session import materialize

Columns = Mapping[str, Any]

MAX_BATCH_BYTES = 4 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id`, `text` and `extra_columns`. Other columns are dropped, avoiding name collisions."""
    return docs.select(doc_id(), text(), *extra_columns)


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python to fit `MAX_BATCH_BYTES`, unless the session already sets a limit.

    Spark's default is 64 MB, and the executor and its Python workers each hold several copies of a batch.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, MAX_BATCH_BYTES * 15 // 16)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size_column: str = "text",
) -> DataFrame:
    """Apply `func` to batches of at most `MAX_BATCH_BYTES` in `size_column`; an oversized row runs alone."""
    limit_arrow_batch_bytes(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                pc.binary_length(batch[size_column]).to_numpy(), MAX_BATCH_BYTES
            ):
                yield pa.record_batch(dict(func(batch[chunk])), schema=arrow_schema)
            # Python workers are reused across tasks, so release memory the allocators would otherwise retain.
            for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                pool.release_unused()

    return df.mapInArrow(process_partition, output_schema)


def join_annotations(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left-join annotation columns to documents, with each document nested in a `row` struct.

    `annotations` must have at most one row per (`doc_id`, `text_hash`). A Bloom filter on that key lets
    unannotated documents bypass the join, so their texts are not shuffled.
    """
    annotations = materialize(annotations)
    annotations = annotations.withColumn("key", struct("doc_id", "text_hash")).drop(
        "doc_id", "text_hash"
    )
    keyed_docs = docs.select(
        struct("*").alias("row"), struct(doc_id(), text_hash()).alias("key")
    )
    unannotated, candidates = BloomFilter.of_keys(annotations, "key").split(
        keyed_docs, "key"
    )
    return unannotated.unionByName(
        lookup(candidates, annotations, "key"), allowMissingColumns=True
    ).drop("key")


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique `row` id column. The result is materialized so task retries cannot change the ids."""
    return materialize(df.withColumn("row", monotonically_increasing_id()))


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Remove documents whose (`doc_id`, `text_hash`) appears in `exclusions`, keeping all columns."""
    annotations = exclusions.select(
        "doc_id", "text_hash", lit(True).alias("unwanted")
    ).distinct()
    return (
        join_annotations(docs, annotations)
        .where(col("unwanted").isNull())
        .select("row.*")
    )
