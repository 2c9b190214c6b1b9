"""Group WARC records into captures (transactions) using the `WARC-Concurrent-To` header.

The records of one capture may be in different files, and crawlers differ in which record references
the other. Links are therefore joined across all archives, in both directions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    sort_array,
    struct,
    try_element_at,
    when,
)

from earshot.operators.joins import lookup, matching, unmatched
from earshot.session import materialize

_RESPONSE_TYPES = ("response", "revisit", "resource")


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one nested row per capture: `capture_id`, `response`, `requests`, `metadata`, `original`.

    `records` requires `record_id`, `record_type`, `concurrent_to` and `refers_to`. All its columns are
    nested, so drop unneeded ones to avoid shuffling them. `response` is the capture's response, revisit
    or resource record, and `original` is the response a revisit refers to, if present in the archives.

    A request or metadata record belongs to every response that it references or is referenced by. Metadata
    linked only to a request joins that request's capture. Unmatched records form captures with a null
    `response`. Records are deduplicated by id; those with a null id or any other type are dropped.
    Empty input returns no rows.
    """
    record_type = col("record_type")
    eligible = records.where(
        record_type.isin(*_RESPONSE_TYPES, "request", "metadata")
        & col("record_id").isNotNull()
    )
    eligible = materialize(
        eligible.select("record_id", "record_type", struct("*").alias("record"))
    )

    children = lookup(
        eligible.where(~record_type.isin(*_RESPONSE_TYPES)),
        _map_records_to_captures(eligible),
        "record_id",
    )
    children_by_capture = children.groupBy(
        coalesce("capture_id", "record_id").alias("capture_id")
    ).agg(
        _collect_records("request").alias("requests"),
        _collect_records("metadata").alias("metadata"),
    )
    responses = eligible.where(record_type.isin(*_RESPONSE_TYPES)).select(
        col("record_id").alias("capture_id"), col("record").alias("response")
    )
    responses = _join_original_responses(responses).dropDuplicates(["capture_id"])
    captures = responses.join(children_by_capture, "capture_id", "full")
    array_columns = (
        coalesce(name, array()).alias(name) for name in ("requests", "metadata")
    )
    return captures.select("capture_id", "response", *array_columns, "original")


def field(records: Column, name: str) -> Column:
    """Return the first value of a field (case-insensitive) in an array of nested records, or null."""
    matches = F.filter(
        flatten(records["fields"]), lambda entry: lower(entry["name"]) == name.lower()
    )
    return try_element_at(matches, lit(1))["value"]


def _map_records_to_captures(records: DataFrame) -> DataFrame:
    """Return (record_id, capture_id) for request and metadata records. The joins carry no payloads."""
    rank = when(col("record_type") == "metadata", 2).when(
        col("record_type") == "request", 1
    )
    node = struct(rank.otherwise(0).alias("rank"), col("record_id").alias("id"))
    references = records.select(
        node.alias("one"), explode("record.concurrent_to").alias("record_id")
    )
    pairs = lookup(
        references,
        records.select("record_id", node.alias("other")).distinct(),
        "record_id",
        "inner",
    )

    # Orient each link as metadata -> request -> response, regardless of which record declared it.
    child = greatest("one", "other")
    parent = least("one", "other")
    links = materialize(
        pairs.where(child["rank"] > parent["rank"])
        .select(
            child["id"].alias("record_id"),
            parent["id"].alias("parent"),
            parent["rank"].alias("rank"),
        )
        .distinct()
    )
    direct = links.where("rank = 0").select(
        "record_id", col("parent").alias("capture_id")
    )
    via_request = unmatched(links.where("rank = 1"), direct, "record_id")
    indirect = lookup(
        via_request, direct.withColumnRenamed("record_id", "parent"), "parent"
    )
    return direct.union(indirect.select("record_id", coalesce("capture_id", "parent")))


def _join_original_responses(responses: DataFrame) -> DataFrame:
    """Add each revisit's `original` response. Only revisits and the responses they refer to are joined."""
    is_revisit = col("response.refers_to").isNotNull()
    revisits = responses.where(is_revisit).withColumn(
        "original_id", col("response.refers_to")
    )
    originals = responses.where(~is_revisit).toDF("original_id", "original")
    referenced = matching(originals, revisits, "original_id")
    resolved = lookup(
        revisits, referenced.dropDuplicates(["original_id"]), "original_id"
    ).drop("original_id")
    return responses.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _collect_records(record_type: str) -> Column:
    """Collect a capture's records of one type, sorted and deduplicated by id."""
    entry_of_type = when(
        col("record_type") == record_type, struct("record_id", "record")
    )
    entries = sort_array(collect_set(entry_of_type))

    def is_first_occurrence(entry: Column, index: Column) -> Column:
        return ~entry["record_id"].eqNullSafe(get(entries, index - 1)["record_id"])

    return F.filter(entries, is_first_occurrence)["record"]
