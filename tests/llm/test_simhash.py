import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cardledger.llm import bktree, hamming
from cardledger.llm.simhash import drop_near_duplicates, find_near_duplicates, simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_records,
    generate_prose,
)
from tests.support import bag, make_dataframe, get_physical_plan, rows

UINT64_MASK = 2**64 - 1


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_near_pairs(fingerprints, radius):
    return {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if 0 < ((a ^ b) & UINT64_MASK).bit_count() <= radius
    }


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def make_clustered_fingerprints():
    """Generate a dense cluster, a long chain with steps just within the Hamming radius, and random outliers."""
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    cluster = [
        centre ^ sum(1 << bit for bit in rng.sample(range(40, 64), rng.randint(0, 7)))
        for _ in range(400)
    ]
    for _ in range(100):
        chain.append(chain[-1] ^ sum(1 << bit for bit in rng.sample(range(64), 3)))
    unsigned = {
        0,
        7,
        UINT64_MASK,
        *cluster,
        *chain,
        *(rng.getrandbits(64) for _ in range(200)),
    }
    return np.array(sorted(unsigned), np.uint64).view(np.int64)


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, "a b c d", "ha ho " * 40_000],
    ids=lambda text: repr(text)[:20],
)
def test_simhash_matches_reference_implementation(text):
    assert simhash(text and text.encode()) & UINT64_MASK == reference_simhash(text)


@pytest.mark.parametrize("radius", [0, 3, 7])
def test_bktree_search_matches_brute_force(radius):
    nodes = make_clustered_fingerprints()
    pairs = bktree.search_tree(nodes, bktree.build_tree(nodes), nodes, radius)
    assert set(zip(*pairs.tolist())) == brute_force_near_pairs(nodes.tolist(), radius)


def test_bktree_search_prunes_most_nodes(monkeypatch):
    nodes = np.random.default_rng(0).integers(-(2**63), 2**63, 1_000)
    parents = bktree.build_tree(nodes)
    original_distance = bktree._distance
    comparison_counts = []
    monkeypatch.setattr(
        bktree,
        "_distance",
        lambda a, b: comparison_counts.append(len(a)) or original_distance(a, b),
    )
    bktree.search_tree(nodes, parents, nodes, 3)
    assert sum(comparison_counts) < len(nodes) ** 2 / 4


@pytest.mark.parametrize("broadcast", [True, False])
def test_splitting_oversized_buckets_and_sharding_trees_preserves_components(
    spark, request, monkeypatch, broadcast
):
    if not broadcast:
        request.getfixturevalue("as_if_large")
    for name, size in {
        "MAX_BUCKET_SIZE": 60,
        "MAX_TREE_SIZE": 16,
        "MEAN_CELL_SIZE": 30,
    }.items():
        monkeypatch.setattr(hamming, name, size)
    nodes = make_clustered_fingerprints().tolist()
    edges = hamming.link_near_fingerprints(
        make_dataframe(spark, "fingerprint bigint", zip(nodes)), 3
    )
    assert ("Broadcast" in get_physical_plan(edges)) == broadcast
    assert reference_components(nodes, rows(edges)) == reference_components(
        nodes, brute_force_near_pairs(nodes, 3)
    )


def test_components_match_brute_force_on_edge_cases_and_edited_documents(spark):
    edited = [
        (
            200 + edits,
            generate_prose(9, 600)
            + " more" * (edits % 2)
            + generate_prose(edits, edits),
        )
        for edits in range(40)
    ]
    records = [*make_edge_case_records(), *edited]
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in records]
    distinct = {fp for _, fp in fingerprints}
    components = reference_components(distinct, brute_force_near_pairs(distinct, 3))
    assert max(map(len, components.values())) > 3

    def get_component_id(fp):
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in components[fp] and doc_id is not None
            ),
            default=None,
        )

    actual = rows(
        find_near_duplicates(documents(spark, records)),
        "doc_id fingerprint component_id",
    )
    assert Counter(
        (doc_id, fp & UINT64_MASK, component_id) for doc_id, fp, component_id in actual
    ) == Counter((doc_id, fp, get_component_id(fp)) for doc_id, fp in fingerprints)


def test_deduplication_keeps_one_full_row_per_component_on_skewed_input(
    spark, as_if_large
):
    unique = [(doc_id, generate_prose(doc_id, 20)) for doc_id in range(100, 200)]
    duplicates = [
        (doc_id, generate_prose(0).upper()) for doc_id in (None, *range(5, 55))
    ]
    expected = [*unique, (4, generate_prose(0)), (60, None), (None, generate_prose(1))]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*duplicates, *expected, *expected[-3:], (61, " ")])
    )
    plan_above_scan = get_physical_plan(deduplicated_df).partition("Scan")[0]
    assert (
        "WindowGroupLimit" in plan_above_scan and plan_above_scan.count("Exchange") == 1
    )
    assert bag(deduplicated_df) == bag(documents(spark, expected))


def test_deduplication_handles_empty_input(spark):
    assert rows(drop_near_duplicates(documents(spark, []))) == []
