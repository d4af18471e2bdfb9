import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from orderlens.llm import queries, simhash
from orderlens.llm.components import connected_components
from tests.llm import corpora
from tests.support import get_sample_data_dir


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[pos : pos + 3] for pos in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, has_edge):
    components = {node: {node} for node in nodes}
    for u, v in combinations(nodes, 2):
        if components[u] is not components[v] and has_edge(u, v):
            components[u] |= components[v]
            components.update(dict.fromkeys(components[v], components[u]))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_covering_masks_guarantee_collision_within_hamming_distance(distance):
    masks = simhash.covering_masks(distance)
    assert len(masks) == 2 ** (distance + 1) - 1
    for bits in combinations(range(64), distance):
        diff_mask = sum(1 << bit for bit in bits)
        assert any(mask & diff_mask == 0 for mask in masks)


@pytest.mark.parametrize("distance, bucket_rows", [(2, 1000), (2, 4), (3, 16)])
def test_oversized_buckets_preserve_connectivity(spark, distance, bucket_rows):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(1, 5)))
        for _ in range(700)
    )
    fingerprints = sorted({(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks})
    input_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    components_df = connected_components(
        simhash.link_fingerprints(input_df, distance, bucket_rows)
    )
    expected = reference_connected_components(
        fingerprints, lambda a, b: ((a ^ b) % 2**64).bit_count() <= distance
    )
    assert sorted(components_df.collect()) == [
        pair for pair in expected.items() if pair[0] != pair[1]
    ]


def test_connected_components_resolves_roots_for_long_chains_and_hubs(spark):
    chain = random.Random(0).sample(range(3000), 3000)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(9000, spoke) for spoke in range(5000, 6000)] + [(10_001, 10_000)] * 2
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges)), names=["node", "parent"])
    )
    counts_by_root = Counter(
        row.parent for row in connected_components(edges_df).collect()
    )
    assert counts_by_root == {0: 2999, 5000: 1000, 10_000: 1}


def test_handles_edge_case_rows(spark):
    long_text = corpora.generate_text(1, 150_000)
    short_text = corpora.generate_text(2, 50)
    rows = [
        (5, None),
        (6, " \t\n"),
        (7, "Two Words"),
        (8, "two\x0bwords"),
        (9, "É"),
        (10, "é"),
    ]
    rows += [
        (12, long_text),
        (11, long_text + " end"),
        (None, long_text),
        (13, short_text),
        (13, short_text),
        (None, "lone"),
    ]
    input_df = corpora.with_conflicting_columns(
        corpora.documents(spark, rows), "fingerprint"
    )

    groups = simhash.near_duplicate_groups(input_df).collect()
    expected = [5, 5, 7, 7, 9, 10, 11, 11, 11, 13, 13, None]
    assert Counter((row.doc_id, row.component_id) for row in groups) == Counter(
        (doc_id, component) for (doc_id, _), component in zip(rows, expected)
    )
    fingerprints = {row.doc_id: row.fingerprint % 2**64 for row in groups}
    assert all(
        fingerprints[doc_id] == reference_simhash(text) for doc_id, text in rows[:6]
    )

    deduplicated = corpora.collect_records(
        simhash.drop_near_duplicates(input_df).orderBy("doc_id")
    )
    assert [row["doc_id"] for row in deduplicated] == [None, 5, 7, 9, 10, 11, 13]
    assert list(
        deduplicated[0]
    ) == input_df.columns and corpora.preserves_conflicting_columns(deduplicated)


def test_handles_empty_input(spark):
    assert simhash.near_duplicate_groups(corpora.documents(spark, [])).collect() == []


def test_simhash_groups_query_matches_brute_force(spark):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in corpora.read_sample_rows("documents")
    }
    component_ids = reference_connected_components(
        list(fingerprints),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2,
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        sorted(queries.simhash_groups(spark, get_sample_data_dir("sf0.001")).collect())
        == expected
    )
