import math
from dataclasses import replace

import numpy as np
import pytest

from synthledger.llm import jobs, neighbours
from tests.llm.support import with_conflicting_columns
from tests.support import create_df, read_input_records, collect_dicts, collect_multiset

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def make_valid_vectors(spark, rows):
    return neighbours.filter_valid_vectors(
        with_conflicting_columns(create_df(spark, VECTOR_SCHEMA, rows))
    )


def brute_force_knn(vectors, query_ids, k=10):
    """Map (query id, rank, neighbour id) to distance for each query's k nearest neighbours."""

    def find_nearest(query_id):
        candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
        return sorted(
            (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in candidate_ids
        )[:k]

    return {
        (query_id, rank, neighbour_id): distance
        for query_id in query_ids
        for rank, (distance, neighbour_id) in enumerate(find_nearest(query_id), 1)
    }


def scores(rows):
    return {
        (row["query_id"], row["rank"], row["vec_id"]): row["score"]
        for row in collect_dicts(rows)
    }


@pytest.fixture(scope="module")
def clustered():
    """Generate vectors in 60 clusters, with a third of all vectors identical."""
    rng = np.random.default_rng(0)
    centres = 5 * rng.normal(size=(60, 24))
    points = centres[rng.integers(60, size=3000)] + rng.normal(size=(3000, 24))
    points[::3] = points[0]
    return dict(enumerate(points.astype(np.float32).tolist()))


def test_multi_probe_starts_with_query_buckets_and_improves_recall():
    rng = np.random.default_rng(1)
    lsh_params = neighbours.LshParams.draw(16, 4, 8, 200, seed=0)
    query = rng.normal(size=16)
    keys = lsh_params.keys(query + rng.normal(size=(500, 16)) / 12)
    probes = lsh_params.probe_keys(query)
    assert set(probes[:4]) == set(lsh_params.keys(query[None])[0])
    base_recall, early_recall, late_recall, total_recall = (
        np.isin(keys, probe_subset).any(axis=1).mean()
        for probe_subset in (probes[:4], probes[4:54], probes[-50:], probes)
    )
    assert total_recall > 2 * base_recall and early_recall > 2 * late_recall


def test_exact_search_across_blocks_matches_brute_force(spark, clustered, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 20_000)
    subset = {vec_id: clustered[vec_id] for vec_id in range(400)}
    vectors = make_valid_vectors(spark, subset.items())
    result_df = neighbours.exact_search(vectors, vectors.filter("vec_id % 5 = 0"))
    assert scores(result_df) == pytest.approx(brute_force_knn(subset, range(0, 400, 5)))


def test_recall_is_high_with_few_candidates(spark, clustered):
    vectors = make_valid_vectors(spark, clustered.items())
    queries = vectors.filter("vec_id % 20 = 0")
    lsh_params = neighbours.tune(vectors)
    result_df = neighbours.search(vectors, queries, lsh_params)
    assert (
        neighbours.compute_recall(result_df, neighbours.exact_search(vectors, queries))
        >= 0.9
    )
    assert [
        vec_id for query_id, _, vec_id in sorted(scores(result_df)) if query_id == 0
    ] == list(range(3, 33, 3))
    points = np.array(list(clustered.values()))
    assert (
        np.isin(lsh_params.keys(points), lsh_params.probe_keys(points[1]))
        .any(axis=1)
        .mean()
        < 0.05
    )


def test_split_buckets_match_brute_force_on_probed_candidates(
    spark, clustered, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 2_000)
    subset = {vec_id: clustered[vec_id] for vec_id in range(900)}
    vectors = make_valid_vectors(spark, subset.items())
    points = np.array(list(subset.values()))
    lsh_params = replace(neighbours.LshParams.draw(24, 2, 4, 6, seed=0), width=40)
    expected = {}
    for query_id in range(0, 900, 100):
        is_candidate = np.isin(
            lsh_params.keys(points), lsh_params.probe_keys(points[query_id])
        ).any(axis=1)
        expected |= brute_force_knn(
            {vec_id: subset[vec_id] for vec_id in np.flatnonzero(is_candidate)},
            [query_id],
            k=5,
        )
    result_df = neighbours.search(
        vectors, vectors.filter("vec_id % 100 = 0"), lsh_params, k=5
    )
    assert scores(result_df) == pytest.approx(expected)


def test_shuffle_size_scales_linearly_on_clustered_data(spark, monkeypatch):
    def count_shuffled_rows(size):
        rng = np.random.default_rng(size)
        points = np.repeat(5 * rng.normal(size=(size // 50, 24)), 50, 0) + rng.random(
            (size, 24)
        )
        vectors = make_valid_vectors(spark, enumerate(points.tolist()))
        queries = vectors.filter("vec_id % 100 = 0")
        return neighbours.assign_bucket_cells(vectors, queries, lsh_params, 10).count()

    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 50_000)
    lsh_params = replace(neighbours.LshParams.draw(24, 4, 12, 256, seed=0), width=6)
    assert count_shuffled_rows(4000) == pytest.approx(
        4 * count_shuffled_rows(1000), rel=0.25
    )


def test_handles_edge_case_rows(spark):
    valid_embeddings = {
        0: [1.0, 0.0],
        1: [0.0, 1.0],
        2: [0.0, -1.0],
        -100: [2.0**100, 5.0],
    }
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        *valid_embeddings.items(),
        (1, [0.0, 1.0]),
        (None, [1.0, 0.1]),
        *enumerate(invalid_embeddings, 100),
    ]
    vectors = make_valid_vectors(spark, rows)
    single_probe_params = neighbours.LshParams.draw(2, 1, 12, 1, seed=0)
    result_df = neighbours.search(
        vectors, vectors.filter("vec_id % 100 = 0"), single_probe_params
    )
    assert scores(result_df) == pytest.approx(
        brute_force_knn(valid_embeddings, [0, -100])
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    vectors = make_valid_vectors(spark, rows)
    assert not collect_multiset(
        neighbours.search(vectors, vectors, neighbours.tune(vectors))
    )


def test_job_returns_exact_distances_with_high_recall(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_input_records(data_dir, "embeddings")
    }
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    actual = scores(jobs.nearest_neighbours(spark, data_dir))
    assert len(actual) == len(expected)
    for (query_id, _, neighbour_id), score in actual.items():
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[neighbour_id]), rel=1e-12
        )
    assert len(
        {hit[::2] for hit in actual} & {hit[::2] for hit in expected}
    ) >= 0.9 * len(expected)
