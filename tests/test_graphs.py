"""Check connected components, PageRank, overlaps, itemsets and text similarity against brute-force results."""

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from earshot.analytics.conversation import similar_command_texts
from earshot.analytics.skills import skill_handoff_rank
from earshot.operators import components, similarity
from earshot.operators.components import connected_components
from earshot.operators.frames import from_rows
from earshot.operators.itemsets import find_frequent_itemsets
from earshot.operators.joins import tiled_join
from earshot.operators.overlap import find_top_overlaps
from earshot.operators.pagerank import pagerank
from earshot.operators.similarity import find_similar_sets
from tests.support import to_multiset, run_sql, collect_tuples, write_delivery

PAIR_SCHEMA = "a bigint, b bigint"


@pytest.fixture(scope="module")
def holdings():
    """Return (owner, item) pairs for 60 small baskets and 4 wide ones that contain most of the 24 items."""
    rng = random.Random(5)
    sizes = [24, 24, 18, 15] + [rng.randint(1, 6) for _ in range(60)]
    return [
        (owner, item)
        for owner, size in enumerate(sizes)
        for item in rng.sample(range(24), size)
    ]


def group_owners_by_item(holdings):
    owners_by_item = defaultdict(set)
    for owner, item in holdings:
        owners_by_item[item].add(owner)
    return owners_by_item


def test_connected_components_on_chain_star_and_edge_cases(scattered, monkeypatch):
    monkeypatch.setattr(components, "EDGES_AT_ONCE", 100)
    chain = random.Random(1).sample(range(1000, 1400), 400)
    star = [(-(2**63), leaf) for leaf in range(200)]
    edge_cases = [(500, 500), (2**63 - 1, 600), (600, 2**63 - 1)]
    edges_df = from_rows(
        scattered, [*itertools.pairwise(chain), *star, *edge_cases], PAIR_SCHEMA
    )
    groups = [chain, [-(2**63), *range(200)], [600, 2**63 - 1]]
    expected = [
        (vertex, min(group), len(group)) for group in groups for vertex in group
    ]
    assert to_multiset(connected_components(edges_df)) == to_multiset(expected)


def solve_pagerank(vertices, edges):
    index = {vertex: i for i, vertex in enumerate(vertices)}
    adjacency = np.zeros((len(index), len(index)))
    for source, target, weight in edges:
        adjacency[index[target], index[source]] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    system = np.eye(len(index)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            index,
            np.linalg.solve(system, np.full(len(index), 0.15 / len(index))),
            strict=True,
        )
    )


def test_pagerank_handles_cycles_dangling_and_isolated_vertices(spark):
    edges = [
        (0, 1, 1),
        (1, 0, 1),
        (2, 0, 3),
        (2, 3, 1),
        (2, 4, 2),
        (4, 5, 1),
        (5, 6, 1),
        (6, 4, 1),
    ]
    scores_df = pagerank(
        spark.range(8), from_rows(spark, edges, f"{PAIR_SCHEMA}, weight bigint")
    )
    assert dict(collect_tuples(scores_df)) == pytest.approx(
        solve_pagerank(range(8), edges), rel=1e-6
    )


def test_skill_handoff_rank_matches_reference(scattered, awkward):
    _, skills = run_sql(awkward, "SELECT skill_id FROM skills")
    _, visits = run_sql(
        awkward,
        "SELECT DISTINCT user_id, interaction_date, interaction_id, skill_id"
        " FROM interactions JOIN skills USING (skill_id)",
    )
    transitions = itertools.pairwise(
        sorted(visit for visit in visits if None not in visit)
    )
    edges = [(a[3], b[3], 1) for a, b in transitions if a[:2] == b[:2] and a[3] != b[3]]
    ranked = collect_tuples(skill_handoff_rank(scattered, awkward))

    expected = solve_pagerank([skill for (skill,) in skills], edges)
    assert {row[0]: row[1] for row in ranked} == pytest.approx(expected, rel=1e-6)
    assert Counter({row[0]: row[2] for row in ranked}) == Counter(
        edge[1] for edge in edges
    )
    assert Counter({row[0]: row[3] for row in ranked}) == Counter(
        edge[0] for edge in edges
    )


@pytest.mark.parametrize("wide_basket", [0, 4, 10, 100])
def test_top_overlaps_are_exact_for_any_wide_basket_threshold(
    spark, holdings, wide_basket
):
    owners_by_item = group_owners_by_item(holdings)
    expected = []
    for item, owners in owners_by_item.items():
        scored = sorted(
            (
                -len(owners & other_owners) / len(owners | other_owners),
                other_item,
                len(owners & other_owners),
            )
            for other_item, other_owners in owners_by_item.items()
            if other_item != item and len(owners & other_owners) >= 2
        )
        expected += [
            (item, rank, other, n, -score)
            for rank, (score, other, n) in enumerate(scored[:3], 1)
        ]
    actual_df = find_top_overlaps(
        from_rows(spark, holdings, PAIR_SCHEMA), 3, 2, wide_basket
    )
    assert to_multiset(actual_df) == to_multiset(expected)


@pytest.mark.parametrize(("min_owners", "wide_basket"), [(5, 100), (5, 10), (4, 0)])
def test_frequent_itemsets_are_exact_for_any_wide_basket_threshold(
    spark, holdings, min_owners, wide_basket
):
    owners_by_item = group_owners_by_item(holdings)
    itemsets = (
        items
        for size in (2, 3, 4)
        for items in itertools.combinations(sorted(owners_by_item), size)
    )
    support_counts = (
        (items, len(set.intersection(*map(owners_by_item.get, items))))
        for items in itemsets
    )
    actual_df = find_frequent_itemsets(
        from_rows(spark, holdings, PAIR_SCHEMA), min_owners, 4, wide_basket
    )
    assert to_multiset(actual_df) == to_multiset(
        row for row in support_counts if row[1] >= min_owners
    )


def test_tiled_join_matches_inner_join(spark, holdings):
    left = from_rows(spark, holdings, PAIR_SCHEMA)
    right = left.toDF("a", "c")
    assert to_multiset(tiled_join(left, right, "a", tile_rows=5)) == to_multiset(
        left.join(right, "a")
    )


def brute_force_similar_pairs(sets, threshold):
    pairs = itertools.combinations(sorted(sets), 2)
    scored = (
        (a, b, Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        for a, b in pairs
    )
    return {(a, b, float(score)) for a, b, score in scored if score >= threshold}


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(2, 3)])
def test_similar_sets_match_brute_force_across_set_sizes(spark, threshold):
    rng, sets = random.Random(7), {}
    for size in [*range(1, 16), 30, 90]:
        base_set = set(rng.sample(range(200), size))
        for variant in range(12):
            subset = base_set - set(
                rng.sample(sorted(base_set), rng.randint(0, size // 5))
            )
            sets[f"{size}.{variant}"] = subset | set(
                rng.sample(range(200), rng.randint(0, 2))
            )
    rows = [(label, list(map(str, words))) for label, words in sets.items()]
    df = from_rows(spark, rows, "label string, words array<string>")
    assert to_multiset(find_similar_sets(df, threshold)) == to_multiset(
        brute_force_similar_pairs(sets, threshold)
    )


def test_similarity_join_spreads_templated_texts_across_partitions(
    scattered, monkeypatch
):
    joined_dfs = []
    monkeypatch.setattr(
        similarity,
        "tiled_join",
        lambda *args: joined_dfs.append(tiled_join(*args, 16)) or joined_dfs[-1],
    )
    rows = [(str(i), [*"abcdefgh", str(i)]) for i in range(400)]
    pairs_df = find_similar_sets(
        from_rows(scattered, rows, "label string, words array<string>"), Fraction(4, 5)
    )
    assert pairs_df.count() == 400 * 399 // 2
    partition_sizes = [
        count
        for _, count in collect_tuples(
            joined_dfs[0].groupBy(spark_partition_id()).count()
        )
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_similar_texts_normalize_only_whitespace_and_ascii_case(spark, tmp_path):
    # Synthetic utterances.
    texts = [
        "Dim the hall lamps",
        " dim  THE hall lamps please",
        "lamps the hall dim",
        "Éa",
        "éa",
    ]
    commands = [
        {"command_id": n, "command_text": t}
        for n, t in enumerate([*texts, "", " ", None])
    ]
    actual_df = similar_command_texts(
        spark, write_delivery(tmp_path, {"voice_commands": commands})
    )
    assert sorted(collect_tuples(actual_df)) == [
        ("dim the hall lamps", "dim the hall lamps please", 0.8),
        ("dim the hall lamps", "lamps the hall dim", 1.0),
        ("dim the hall lamps please", "lamps the hall dim", 0.8),
    ]


def test_candidate_join_prunes_large_sets_that_only_share_a_rare_word(
    spark, monkeypatch
):
    candidates = []
    original = similarity._sharing_a_rare_word
    monkeypatch.setattr(
        similarity,
        "_sharing_a_rare_word",
        lambda *args: candidates.append(original(*args)) or candidates[-1],
    )
    rng = random.Random(3)
    sets = {str(i): set(map(str, rng.sample(range(500), 45))) for i in range(300)}
    sets["just enough"] = {*sorted(sets["0"])[5:], *"abcde"}
    rows = [(label, sorted(words)) for label, words in sets.items()]
    pairs_df = find_similar_sets(
        from_rows(spark, rows, "label string, words array<string>"), Fraction(4, 5)
    )
    assert collect_tuples(pairs_df) == [("0", "just enough", 0.8)]
    assert candidates[0].where("a < b").count() == 1
