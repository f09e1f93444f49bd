import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from mindgauge.llm import queries
from mindgauge.llm.bk_trees import Forest, hamming_distance
from mindgauge.llm.components import connected_components
from mindgauge.llm.simhash import SimHash
from tests.builders import make_df
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, documents, generate_text


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42) for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def find_near_duplicate_pairs(hashes):
    pairs = combinations(hashes, 2)
    return [
        (a, b) for a, b in pairs if ((hashes[a] ^ hashes[b]) % 2**64).bit_count() <= 3
    ]


def generate_clustered_hashes(count):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(3)]
    bit_flips = (rng.sample(range(64), rng.randint(2, 5)) for _ in range(count))
    hashes = {rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    return np.array(sorted(hashes), np.uint64).view(np.int64)


def test_near_duplicate_groups_match_brute_force(spark, texts, tmp_path):
    base = generate_text(1, 600)
    corpus = [
        *texts[:60],
        *EDGE_CASE_TEXTS,
        *(f"{base} {generate_text(n, n % 12)}" for n in range(80)),
    ]
    documents(spark, corpus).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = dict(enumerate(map(plain_fingerprint, corpus)))
    roots = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert len(set(roots.values())) < len(set(fingerprints.values()))
    actual = sorted(map(tuple, queries.near_duplicates(spark, str(tmp_path)).collect()))
    assert actual == [(n, f"{fingerprints[n]:016x}", roots[n]) for n in fingerprints]


def test_salting_hot_fingerprint_preserves_groups(spark, no_broadcasts):
    base = generate_text(1, 600)
    corpus = [
        *(f"{base} {generate_text(n, n % 12)}" for n in range(40, 0, -1)),
        *[base] * 30,
        "alone",
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, corpus)))
    actual = (
        SimHash()
        .group(documents(spark, corpus))
        .select("doc_id", "component_id")
        .collect()
    )
    assert sorted(map(tuple, actual)) == list(
        find_connected_components(
            fingerprints, find_near_duplicate_pairs(fingerprints)
        ).items()
    )


@pytest.mark.parametrize("trees_are_broadcast", [True, False])
def test_sharded_buckets_preserve_connected_components(
    spark, request, trees_are_broadcast
):
    if not trees_are_broadcast:
        request.getfixturevalue("no_broadcasts")
    hashes = generate_clustered_hashes(500).tolist()
    fingerprints_df = make_df(
        spark, [(value,) for value in hashes], "fingerprint bigint"
    )
    edges = SimHash(shard_size=16).links(fingerprints_df).collect()
    expected = find_connected_components(
        hashes, find_near_duplicate_pairs(dict(zip(hashes, hashes)))
    )
    assert 10 < len(set(expected.values())) < 400
    assert find_connected_components(hashes, edges) == expected


@pytest.mark.parametrize("n_fingerprints", [1, 10**8, 10**11])
def test_any_three_bits_are_excluded_by_at_least_one_mask(n_fingerprints):
    masks = SimHash()._masks(n_fingerprints)
    rng = random.Random(0)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_bk_tree_node_has_one_child_per_distance():
    hashes = generate_clustered_hashes(300)
    parents = Forest.grow(hashes, np.zeros(len(hashes), np.int64)).parents
    edges = set(zip(parents[1:], hamming_distance(hashes[1:], hashes[parents[1:]])))
    assert len(edges) == len(hashes) - 1


def test_connected_components_merge_across_tasks(spark, no_broadcasts):
    nodes = random.Random(2).sample(range(-50, 50), 60)
    edges = [*zip(nodes[:19], nodes[1:20]), *((nodes[20], node) for node in nodes[20:])]
    edges_df = make_df(spark, edges, "node bigint, root bigint")
    expected = {
        n: root
        for n, root in find_connected_components(nodes, edges).items()
        if n != root
    }
    assert (
        dict(connected_components(edges_df, edges_per_block=12).collect()) == expected
    )


def test_deduplicate_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 50)
    rows = [
        (7, text, "a"),
        (3, text.upper(), "b"),
        (3, text.upper(), "b"),
        (None, text, "c"),
    ]
    rows += [(9, None, "d"), (8, " ", "e"), (5, generate_text(2, 50), "f")]
    deduped_df = SimHash().deduplicate(
        make_df(spark, rows, f"{DOCUMENTS_SCHEMA}, component_id string")
    )
    assert sorted(row["component_id"] for row in deduped_df.collect()) == [
        "b",
        "c",
        "e",
        "f",
    ]
