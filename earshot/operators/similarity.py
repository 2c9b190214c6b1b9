"""Jaccard similarity self-join on word sets that avoids comparing all sets with a word in common.

The result is exact. Candidates come from two joins and are then verified. Both joins are tiled so that
near-duplicates generated from one template are spread across tasks:

* Short sets can differ by at most one word each. They are joined on the words that remain after dropping
  it, which produces no false positives.
* Long sets use prefix filtering on their rarest words (Xiao et al., "Efficient similarity joins", 2008).
  This also matches many unrelated sets, so each set carries a bitmap sketch of its words, which the join
  uses to prune them before any further shuffle.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, expr

from earshot.operators.joins import lookup, tiled_join
from earshot.session import materialize

_SKETCH_COLUMNS = [f"sketch{index}" for index in range(8)]
# Use large tiles: comparing two sketches is much cheaper than replicating one to another tile.
_sketch_join = partial(tiled_join, tile_rows=8192)


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (label_a, label_b, similarity) for pairs at or above `threshold`, with label_a < label_b.

    Each row of `sets` must have a unique label and a non-empty array of distinct words.
    """
    if not Fraction(1, 2) <= threshold < 1:
        raise ValueError("the threshold must be at least 0.5 and below 1")
    sets = materialize(
        sets.toDF("label", "words").selectExpr(
            "monotonically_increasing_id() AS id",
            "label",
            "sort_array(words) AS words",
            "size(words) AS size",
        )
    )
    min_long_size = math.ceil(2 / (1 - threshold))
    short_sets = sets.where(col("size") < min_long_size)
    prefix_filter_sets = sets.where(col("size") >= math.ceil(min_long_size * threshold))
    candidates = _find_one_word_diff_pairs(short_sets, threshold).union(
        _sharing_a_rare_word(prefix_filter_sets, threshold)
    )
    pairs = candidates.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return (
        pairs.distinct()
        .join(sets.toDF("a", "label_a", "words_a", "size_a"), "a")
        .join(sets.toDF("b", "label_b", "words_b", "size_b"), "b")
        .withColumn(
            "shared", F.size(array_intersect("words_a", "words_b")).cast("bigint")
        )
        .withColumn("either", expr("size_a + size_b - shared"))
        .where(f"shared * {threshold.denominator} >= either * {threshold.numerator}")
        .selectExpr(
            "least(label_a, label_b) AS label_a",
            "greatest(label_a, label_b) AS label_b",
            "shared / either AS similarity",
        )
    )


def _floor_fraction_sql(size: str, fraction: Fraction) -> str:
    """Return SQL for floor(size * fraction), using integer arithmetic to avoid floating-point error."""
    return f"CAST(({size}) * {fraction.numerator}L div {fraction.denominator} AS int)"


def _find_one_word_diff_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair sets that are equal after dropping at most one word from each.

    The join key includes the number of words that the other set may drop.
    """
    full_sets = sets.selectExpr(
        "id", "xxhash64(words) AS core", "size AS core_size", "0 AS dropped"
    )
    deletion_variants = (
        sets.where(f"{_floor_fraction_sql('size', 1 - threshold)} > 0")
        .selectExpr("*", "explode(words) AS word")
        .selectExpr("id", "xxhash64(array_remove(words, word))", "size - 1", "1")
    )
    variants = materialize(full_sets.union(deletion_variants))
    remaining_drops = (
        f"{_floor_fraction_sql('core_size', (1 - threshold) / threshold)} - dropped"
    )
    probes = variants.selectExpr(
        "id",
        "core",
        f"explode(sequence(0, least(dropped, {remaining_drops}))) AS dropped",
    )
    join_key = "xxhash64(core, dropped) AS key"
    return tiled_join(
        probes.selectExpr("id AS a", join_key),
        variants.selectExpr("id AS b", join_key),
        "key",
    ).drop("key")


def _sharing_a_rare_word(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs by prefix filtering, with words sorted by ascending frequency.

    Each prefix is one word longer than the maximum number of words that can be missing from the other set.

    Each word toggles one bit of its set's sketch. Shared words cancel out, so the Hamming distance between
    two sketches is a lower bound on the number of differing words (Sandes et al., "Bitmap filter", 2020).
    """
    sketch_exprs = (
        f"bit_xor(IF(pmod(hash(word) >> 6, {len(_SKETCH_COLUMNS)}) = {index}, 1L << (hash(word) & 63), 0)) AS {name}"
        for index, name in enumerate(_SKETCH_COLUMNS)
    )
    words = sets.selectExpr("id", "size", "explode(words) AS word")
    frequency_sorted_sets = materialize(
        lookup(words, words.groupBy("word").count(), "word", "inner")
        .groupBy("id", "size")
        .agg(
            expr("sort_array(collect_list(struct(count, word))).word AS words"),
            *map(expr, sketch_exprs),
        )
    )

    def explode_prefix(side: str, max_diff_fraction: Fraction) -> DataFrame:
        prefix_expr = f"explode(slice(words, 1, {_floor_fraction_sql('size', max_diff_fraction)} + 1)) AS word"
        aliased_cols = (
            f"{name} AS {name}_{side}" for name in ["size", *_SKETCH_COLUMNS]
        )
        return frequency_sorted_sets.selectExpr(
            f"id AS {side}", *aliased_cols, prefix_expr
        )

    larger = explode_prefix("a", 1 - threshold)
    smaller = explode_prefix("b", (1 - threshold) / (1 + threshold))
    length_filter = f"size_a >= size_b AND size_b * {threshold.denominator}L >= size_a * {threshold.numerator}L"
    hamming_distance = " + ".join(
        f"bit_count({name}_a ^ {name}_b)" for name in _SKETCH_COLUMNS
    )
    bitmap_filter = f"{hamming_distance} <= {_floor_fraction_sql('size_a + size_b', (1 - threshold) / (1 + threshold))}"
    return (
        _sketch_join(larger, smaller, "word")
        .where(f"{length_filter} AND {bitmap_filter}")
        .select("a", "b")
    )
