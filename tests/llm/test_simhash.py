"""Check SimHash fingerprints, BK-trees and connected components against brute-force implementations."""

import random
import re

import numpy as np
import pytest
import xxhash

from quarterlake.llm import jobs, simhash
from quarterlake.llm.batches import lengths_to_offsets
from quarterlake.llm.bk_tree import BKForest
from quarterlake.llm.components import connected_components
from quarterlake.operators.rows import create_literal_dataframe
from tests.llm.support import (
    make_edge_case_documents,
    make_edge_case_rows,
    documents,
    read_texts,
)
from tests.support import in_order, get_physical_plan, collect_sorted_rows


def reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def to_signed_int64(number):
    return number - (number >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def brute_force_components(fingerprints, radius=4):
    """Map each distinct fingerprint to its connected component."""
    components = {value: {value} for value in fingerprints}
    for left in components:
        for right in components:
            if (
                distance(left, right) <= radius
                and components[left] is not components[right]
            ):
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_dedup(rows):
    fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    components = brute_force_components([value for _, value in fingerprints])

    def get_min_doc_id(members):
        return min(
            (
                doc_id
                for doc_id, value in fingerprints
                if value in members and doc_id is not None
            ),
            default=None,
        )

    return [
        (doc_id, value, get_min_doc_id(components[value]))
        for doc_id, value in fingerprints
    ]


def make_clustered_fingerprints(seed, clusters, members, flips):
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(clusters)]
    noise = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, flips)))
        for _ in range(clusters * members)
    )
    return sorted({to_signed_int64(rng.choice(centres) ^ bits) for bits in noise})


def test_job_matches_brute_force_dedup(spark, sample_dir):
    reference_rows = brute_force_dedup(read_texts(sample_dir).items())
    expected = [
        (doc_id, f"{value:016x}", canonical_id)
        for doc_id, value, canonical_id in reference_rows
    ]
    assert collect_sorted_rows(jobs.simhash_near_dedup(spark, sample_dir)) == expected
    assert len({canonical_id for *_, canonical_id in expected}) < len(
        {value for _, value, _ in expected}
    )


def test_marks_edge_case_rows_and_keeps_one_row_per_component(spark):
    docs = make_edge_case_documents(spark)
    expected = brute_force_dedup(make_edge_case_rows())
    expected_marked = in_order(
        (doc_id, to_signed_int64(value), canonical_id)
        for doc_id, value, canonical_id in expected
    )
    assert collect_sorted_rows(simhash.mark_near_duplicates(docs)) == expected_marked

    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes and set(
        collect_sorted_rows(deduplicated)
    ) <= set(collect_sorted_rows(docs))
    actual = [
        (row.doc_id, reference_simhash(row.text)) for row in deduplicated.collect()
    ]
    assert in_order(actual) == in_order(
        {(canonical_id, value) for _, value, canonical_id in expected}
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.mark_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("radius", [0, 4, 9, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    trees = [
        [7],
        [0, -1, 1, -(2**63)],
        make_clustered_fingerprints(1, 4, 40, 6),
        [1 << bit for bit in range(63)],
    ]
    probes = [[7, 8], [-1, 0], [*trees[2], 5], []]
    forest = BKForest.build(
        np.concatenate(trees), lengths_to_offsets(list(map(len, trees)))
    )
    matches = forest.search(
        np.array(sum(probes, [])), lengths_to_offsets(list(map(len, probes))), radius
    )
    pairs = [
        (probe, node)
        for tree_probes, tree in zip(probes, trees)
        for probe in tree_probes
        for node in tree
    ]
    assert sorted(zip(*matches)) == sorted(
        pair for pair in pairs if distance(*pair) <= radius
    )


@pytest.mark.parametrize("broadcast_nodes", [0, 10**6])
def test_splitting_oversized_shards_preserves_connectivity(spark, broadcast_nodes):
    values = make_clustered_fingerprints(2, clusters=3, members=150, flips=7)
    fingerprints = create_literal_dataframe(spark, zip(values), "fingerprint bigint")
    edges = simhash.find_near_duplicate_edges(
        fingerprints, radius=4, shard_size=40, broadcast_nodes=broadcast_nodes
    )
    expected = [
        (value, min(members))
        for value, members in brute_force_components(values).items()
    ]
    assert ("BroadcastExchange" in get_physical_plan(edges)) == bool(broadcast_nodes)
    assert collect_sorted_rows(connected_components(edges)) == [
        (value, root) for value, root in expected if value != root
    ]


def test_shards_do_not_exceed_size_limit(spark):
    fingerprints = create_literal_dataframe(
        spark,
        zip(make_clustered_fingerprints(3, clusters=1, members=400, flips=5)),
        "fingerprint bigint",
    )
    assert (
        simhash._shard_fingerprints(fingerprints, radius=4, shard_size=64)
        .selectExpr("max(size(members))")
        .first()[0]
        <= 64
    )


def test_connected_components_resolves_chains_and_hubs_across_partitions(unbroadcast):
    unbroadcast.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = random.Random(0).sample(range(60), 60)
    pairs = [*zip(chain, chain[1:]), *((999, spoke) for spoke in range(100, 400))]
    edges = create_literal_dataframe(
        unbroadcast,
        [(max(pair), min(pair)) for pair in pairs * 2],
        "node bigint, root bigint",
    )
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 400), 999]
    ]
    assert collect_sorted_rows(connected_components(edges)) == expected
