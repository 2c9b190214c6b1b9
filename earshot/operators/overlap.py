"""Exact top-N item-to-item similarity based on shared owners.

Overlaps are counted from each owner's basket, but only narrow baskets are exploded into pairs, which
bounds the number of pairs per input row. Wide baskets are handled by *signature* (the `kind` column):
items with the same set of wide owners share a signature, so the overlap those owners contribute to a
pair of items depends only on the two signatures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    isnull,
    lit,
    zeroifnull,
)

from earshot.operators.frames import spread, top_n_per_group
from earshot.operators.joins import lookup, tiled_join
from earshot.session import materialize

WIDE_BASKET_THRESHOLD = 256


def find_top_overlaps(
    owner_items: DataFrame,
    top_n: int,
    min_shared: int,
    wide_basket_threshold: int = WIDE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return (item, rank, other, shared, similarity) for each item's `top_n` most similar items.

    `owner_items` must contain distinct, non-null (owner, item) rows. Similarity is the Jaccard index
    of the two owner sets. Ties are broken by ascending `other`.
    """
    owner_items = materialize(owner_items.toDF("owner", "item"))
    wide_owners = (
        owner_items.groupBy("owner").count().where(col("count") > wide_basket_threshold)
    )
    owner_items = lookup(
        owner_items, wide_owners.select("owner", lit(True).alias("wide")), "owner"
    )
    # Hash the set of wide owners, since the set itself can be too large for one row.
    signature = expr("bit_xor(IF(wide, xxhash64(owner), NULL)) AS kind")
    items = materialize(
        owner_items.groupBy("item").agg(count("*").alias("owners"), signature)
    )
    other_items = items.toDF("other", "other_owners", "other_kind")

    pairs = _count_narrow_overlaps(owner_items.where(isnull("wide")))
    if items.dropna(subset="kind").isEmpty():
        pairs = (
            pairs.where(col("shared") >= min_shared)
            .join(items, "item")
            .join(other_items, "other")
        )
    else:
        signature_overlaps = materialize(
            _count_signature_overlaps(owner_items.where("wide"), items)
        )
        pairs = (
            pairs.union(
                _get_signature_candidates(items, signature_overlaps, top_n, min_shared)
            )
            .groupBy("item", "other")
            .agg(F.sum("shared").alias("shared"))
            .join(items, "item")
            .join(other_items, "other")
            .join(signature_overlaps, ["kind", "other_kind"], "left")
            .withColumn("shared", col("shared") + zeroifnull("wide_shared"))
            .where(col("shared") >= min_shared)
        )
    return _rank_by_similarity(pairs, top_n).select(
        "item", "rank", "other", "shared", "similarity"
    )


def _count_narrow_overlaps(owner_items: DataFrame) -> DataFrame:
    """Count co-occurrences in baskets of bounded size, returning (item, other, shared) in both directions."""
    baskets = (
        spread(owner_items, "owner")
        .groupBy("owner")
        .agg(collect_list("item").alias("basket"))
    )
    return (
        baskets.selectExpr("explode(basket) AS item", "basket")
        .selectExpr("item", "explode(basket) AS other")
        .where("item < other")
        .groupBy("item", "other")
        .count()
        .selectExpr(
            "stack(2, item, other, other, item) AS (item, other)", "count AS shared"
        )
    )


def _count_signature_overlaps(owner_items: DataFrame, items: DataFrame) -> DataFrame:
    """Count the wide owners shared by each pair of signatures, returning (kind, other_kind, wide_shared)."""
    owner_signatures = (
        owner_items.join(items, "item").select("owner", "kind").distinct()
    )
    signature_pairs = tiled_join(
        owner_signatures, owner_signatures.toDF("owner", "other_kind"), "owner"
    )
    return signature_pairs.groupBy("kind", "other_kind").agg(
        count("*").alias("wide_shared")
    )


def _get_signature_candidates(
    items: DataFrame, signature_overlaps: DataFrame, top_n: int, min_shared: int
) -> DataFrame:
    """Return the candidate pairs that could reach the top N through wide owners alone.

    Within a signature, fewer owners means higher similarity, so only the `top_n` items with the fewest
    owners qualify, plus one in case the item itself is among them. Narrow owners can only increase
    similarity, so these candidates are further pruned to each item's `top_n` best.
    """
    smallest_items = top_n_per_group(
        items.dropna(subset="kind"), ["kind"], ["owners", "item"], top_n + 1
    )
    candidates = signature_overlaps.where(col("wide_shared") >= min_shared).join(
        smallest_items.drop("rank").toDF("other", "other_owners", "other_kind"),
        "other_kind",
    )
    pairs = items.join(
        candidates.withColumnRenamed("wide_shared", "shared"), "kind"
    ).where("item != other")
    return _rank_by_similarity(pairs, top_n).selectExpr("item", "other", "0L")


def _rank_by_similarity(pairs: DataFrame, top_n: int) -> DataFrame:
    scored = pairs.withColumn(
        "similarity", expr("shared / (owners + other_owners - shared)")
    )
    return top_n_per_group(scored, ["item"], [desc("similarity"), "other"], top_n)
