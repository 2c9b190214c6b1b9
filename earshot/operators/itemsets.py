"""Level-wise frequent itemset mining up to a maximum size, with exact support counts.

MLlib's FP-growth has no size limit, so a few owners sharing the same hundred items would make it
enumerate every subset. Here each owner's candidates are generated Apriori-style, by joining two of its
frequent itemsets that differ only in their last item (Agrawal and Srikant, 1994), so items that are
in no frequent pair are pruned early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    sort_array,
    struct,
    when,
)

from earshot.operators.frames import spread, union_all
from earshot.operators.joins import lookup
from earshot.session import materialize

WIDE_BASKET_THRESHOLD = 64
_MASK_BITS = 63


def find_frequent_itemsets(
    owner_items: DataFrame,
    min_support: int,
    max_size: int,
    wide_basket_threshold: int = WIDE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return (items, owners) for each itemset of size 2 to `max_size` with at least `min_support` owners.

    `owner_items` must contain distinct, non-null bigint (owner, item) rows. Baskets are filtered to
    frequent items, so their size is bounded by the row count divided by `min_support`.

    The widest baskets are excluded from candidate generation. Fewer than `min_support` are excluded,
    so every frequent itemset still occurs in another basket. Each item carries a bitmask of its
    excluded owners, and the bits set for all items of an itemset are added to its support count.
    """
    owner_items = owner_items.toDF("owner", "item")
    wide_owners = (
        owner_items.groupBy("owner").count().where(col("count") > wide_basket_threshold)
    )
    widest_owners = wide_owners.orderBy(desc("count"), "owner").take(
        min(min_support - 1, _MASK_BITS)
    )
    owner_bits = [
        when(col("owner") == row.owner, 1 << bit)
        for bit, row in enumerate(widest_owners)
    ]
    owner_items = owner_items.withColumn(
        "bit", coalesce(*owner_bits, lit(0)).cast("bigint")
    )

    item_stats = owner_items.groupBy("item").agg(
        count("*").alias("n"), bit_or("bit").alias("mask")
    )
    frequent_items = lookup(
        owner_items.where("bit = 0"),
        item_stats.where(col("n") >= min_support),
        "item",
        "inner",
    )
    itemsets = frequent_items.selectExpr("owner", "mask", "item AS item_1")
    item_cols, results = ["item_1"], []
    for size in range(2, max_size + 1):
        itemsets = _extend_itemsets(itemsets, item_cols, f"item_{size}")
        item_cols.append(f"item_{size}")
        support_counts = itemsets.groupBy(*item_cols).agg(
            (count("*") + bit_count(F.max("mask"))).alias("owners")
        )
        frequent_itemsets = materialize(
            support_counts.where(col("owners") >= min_support)
        )
        results.append(
            frequent_itemsets.select(array(*item_cols).alias("items"), "owners")
        )
        itemsets = lookup(itemsets, frequent_itemsets, item_cols, "left_semi")
    return union_all(results)


def _extend_itemsets(
    itemsets: DataFrame, item_cols: list[str], new_col: str
) -> DataFrame:
    """Generate each owner's candidates of the next size, keeping only the owner, mask and item columns."""
    *prefix_cols, last_col = item_cols
    suffixes = sort_array(
        collect_list(struct(col(last_col).alias("item"), "mask"))
    ).alias("endings")
    prefix_groups = (
        spread(itemsets, "owner", *prefix_cols)
        .groupBy("owner", *prefix_cols)
        .agg(suffixes)
    )
    return (
        materialize(prefix_groups.where("size(endings) > 1"))
        .selectExpr("*", "explode(sequence(0, size(endings) - 2)) AS one")
        .selectExpr("*", "explode(sequence(one + 1, size(endings) - 1)) AS other")
        .selectExpr(
            "owner",
            "endings[one].mask & endings[other].mask AS mask",
            *prefix_cols,
            f"endings[one].item AS {last_col}",
            f"endings[other].item AS {new_col}",
        )
    )
