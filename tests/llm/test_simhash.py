"""Test SimHash fingerprints and anchor-point linking against brute-force reference implementations."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from earshot.llm import queries
from earshot.llm.anchors import assign_anchors, find_spanning_edges
from earshot.llm.simhash import drop_near_duplicates, find_near_duplicates
from earshot.operators.frames import from_rows
from tests.llm.corpora import (
    make_corpus_df,
    ascii_lower,
    make_edge_case_documents,
    generate_prose,
    read_sample_documents,
)
from tests.support import to_multiset, collect_tuples

ROWS = [
    *make_edge_case_documents(),
    *((doc_id, generate_prose(7, 900) + f" ending{doc_id}") for doc_id in range(20)),
    *((doc_id, generate_prose(doc_id, 50)) for doc_id in range(20, 60)),
]


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(1, len(words) - 3) if words else 0)
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def classes(vertices, edges):
    """Map each vertex to the set of vertices in its connected component."""
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def cluster_near_duplicates(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return classes(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance],
    )


def brute_force_clusters(rows):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    clusters = cluster_near_duplicates([fp for _, fp in doc_fingerprints], 4)

    def get_min_doc_id(fp):
        return min(
            (
                doc_id
                for doc_id, other_fp in doc_fingerprints
                if other_fp in clusters[fp] and doc_id is not None
            ),
            default=None,
        )

    return [(doc_id, fp, get_min_doc_id(fp)) for doc_id, fp in doc_fingerprints]


def make_fingerprints_df(spark, values):
    signed_values = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    return signed_values, from_rows(
        spark, [[value] for value in signed_values], "fingerprint bigint"
    )


def test_clusters_match_brute_force_on_edge_cases(scattered):
    clusters = find_near_duplicates(make_corpus_df(scattered, ROWS)).collect()
    assert to_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in clusters
    ) == to_multiset(brute_force_clusters(ROWS))


def test_report_matches_brute_force(spark, sample):
    expected = [
        (doc_id, f"{fp:016x}", min_doc_id)
        for doc_id, fp, min_doc_id in brute_force_clusters(
            read_sample_documents(sample)
        )
    ]
    assert to_multiset(queries.near_duplicate_groups(spark, sample)) == to_multiset(
        expected
    )


def test_keeps_lowest_doc_id_per_cluster(spark):
    docs_df = make_corpus_df(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = [
        row
        for row, (doc_id, _, min_doc_id) in zip(
            ROWS, brute_force_clusters(ROWS), strict=True
        )
        if doc_id == min_doc_id
    ]
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected
    )
    assert len(expected) < len(ROWS) - 15


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 5])
def test_anchors_link_only_within_hamming_distance_threshold(spark, distance):
    rng, values = random.Random(distance), set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for num_flips in (distance, distance + 1, distance, 1):
            values.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))
            )
    signed_values, df = make_fingerprints_df(spark, values)
    assert classes(
        signed_values, collect_tuples(find_spanning_edges(df, distance))
    ) == cluster_near_duplicates(signed_values, distance)


def test_dense_cluster_is_tiled_without_emitting_all_pairs(scattered):
    rng = random.Random(0)
    values = {
        0xABCD << 40 | rng.getrandbits(8) << 32 | rng.getrandbits(2)
        for _ in range(1500)
    }
    values |= {rng.getrandbits(32) << 32 for _ in range(200)}
    signed_values, df = make_fingerprints_df(scattered, values)
    edges = collect_tuples(find_spanning_edges(df, 4, tile_rows=256))
    assert classes(signed_values, edges) == cluster_near_duplicates(signed_values, 4)
    assert len(edges) < 20 * len(values)


def test_fingerprint_has_one_home_anchor_per_half(spark):
    signed_values, df = make_fingerprints_df(spark, [0, 2**64 - 1, 0x123456789ABCDEF])
    assignments = assign_anchors(df, 4).collect()
    assert Counter(row.fingerprint for row in assignments if row.home) == dict.fromkeys(
        signed_values, 2
    )
    assert set(Counter(row.fingerprint for row in assignments).values()) <= {157, 172}


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_corpus_df(spark, [])).collect() == []
