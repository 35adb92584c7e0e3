import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from synthledger.llm import jobs, simhash
from synthledger.llm.components import LINKS_SCHEMA, components
from tests.llm.support import documents, generate_text
from tests.support import (
    create_df,
    read_input_records,
    get_physical_plan,
    collect_dicts,
    settings,
    collect_multiset,
)


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64(" ".join(words[start : start + 4]).encode(), 42).intdigest()
        for start in shingle_starts
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def reference_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@given(st.text("aB É\t\n\x0b\x1c\xa0🙂", max_size=40))
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text.encode(), 4) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("radius", "cell_limit"), [(4, 3_000_000), (3, 3_000_000), (4, 20_000)]
)
def test_hamming_edges_give_same_components_as_brute_force(spark, radius, cell_limit):
    rng, fingerprints = random.Random(radius), set()
    small_clusters = [(rng.getrandbits(64), 5) for _ in range(80)]
    for centre, size in [(0, 300), (2**64 - 1, 30), *small_clusters]:
        for _ in range(size):
            value = centre ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randrange(6))
            )
            fingerprints.add(value - (value >> 63 << 64))
    fingerprints_df = create_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    similar_pairs = (
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= radius
    )
    edges = collect_multiset(
        simhash.find_hamming_edges(fingerprints_df, radius, cell_limit)
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, similar_pairs)


def test_cell_spanning_arrow_batches_loses_no_edges(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MIN_BUNDLE_VARIANTS", 3000)
    rng = random.Random(0)
    centres = [rng.getrandbits(63) for _ in range(200)]
    pairs = [
        (centre, centre ^ sum(1 << bit for bit in rng.sample(range(63), 4)))
        for centre in centres
    ]
    fingerprints = [value for pair in pairs for value in pair]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        edges = collect_multiset(
            simhash.find_hamming_edges(
                create_df(spark, "fingerprint long", zip(fingerprints)), 4
            )
        )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, pairs)


def test_doubling_corpus_size_adds_one_prefix_bit():
    initial_lengths = [
        next(simhash.iter_prefix_lengths(700 * 2**power, 1000)) for power in range(30)
    ]
    assert initial_lengths == [
        max(power, simhash.MIN_PREFIX_BITS) for power in range(30)
    ]
    assert list(simhash.iter_prefix_lengths(0, 1000)) == [
        8,
        10,
        14,
        22,
        30,
        38,
        46,
        54,
        62,
        64,
    ]


def test_connected_components_of_path_and_star_graphs(spark, as_if_large):
    path_nodes = random.Random(0).sample(range(1000, 1150), 150)
    star_edges = [(500, leaf) for leaf in range(300)]
    edges = [*pairwise(path_nodes), *star_edges, (-5, -7), (-7, -5), (900, 900)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = collect_multiset(components(create_df(spark, LINKS_SCHEMA, edges)))
    assert actual == Counter(
        (node, root) for node, root in expected.items() if node != root
    )


def test_keeps_one_document_per_component_and_shuffles_texts_once(spark, as_if_large):
    text = generate_text(1, 3000)
    docs = documents(
        spark,
        [generate_text(2, 50), text + " end", text, text.upper(), generate_text(3, 50)],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert collect_multiset(deduplicated_df) == collect_multiset(
        docs.filter("doc_id IN (0, 1, 4)")
    )
    assert get_physical_plan(deduplicated_df.select("*")).count("Exchange") == 2


def test_handles_edge_case_rows(odd_docs, no_docs):
    actual = collect_multiset(
        simhash.find_near_duplicates(odd_docs).select("doc_id", "component_id")
    )
    singleton_ids = (4, 5, 6, 7, 7, 8, 8, None, -(2**63))
    assert actual == Counter(
        [(1, 1), (2, 1), (3, 1), *zip(singleton_ids, singleton_ids)]
    )
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_multiset(deduplicated_df) == Counter(
        row for row in set(collect_multiset(odd_docs)) if row[0] not in (2, 3)
    )
    assert not collect_dicts(simhash.find_near_duplicates(no_docs))


def test_near_duplicates_job_matches_reference(spark, small_dir):
    docs = read_input_records(small_dir, "documents")
    fingerprints = {doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in docs}
    similar_pairs = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 4
    )
    roots = reference_connected_components(fingerprints, similar_pairs)
    assert len(set(roots.values())) < len(roots)
    expected = Counter(
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in fingerprints
    )
    assert collect_multiset(jobs.near_duplicates(spark, small_dir)) == expected
