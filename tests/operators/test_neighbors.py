import math

import numpy as np
import pytest

from downrange.operators.neighbors import nearest_neighbors, neighbors_by_distance
from downrange.operators.regions import (
    Points,
    clearest_axis,
    nearest_in_block,
    widest_axis,
)
from downrange.runtime import create_local_df
from tests.support.compare import assert_same_rows


def generate_edge_case_points(n: int, n_dims: int, seed: int) -> np.ndarray:
    """Generate points: a third duplicates, a third on a grid (tied distances), a few outliers."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(n, n_dims))
    points[0::3] = 0.5
    points[1::3] = points[1::3].round()
    points[2::50] *= 1e4
    return points


def brute_force_neighbors(
    queries, candidates, k, p, is_allowed=lambda i, j: True, max_distance=math.inf
):
    pairs = []
    for i, query in enumerate(queries):
        distances = np.linalg.norm(candidates - query, ord=p, axis=1)
        order = np.argsort(distances.round(9), kind="stable").tolist()
        nearest = [
            j for j in order if is_allowed(i, j) and distances[j] <= max_distance
        ][:k]
        pairs += [
            (i, rank, j, float(distances[j])) for rank, j in enumerate(nearest, start=1)
        ]
    return pairs


def make_points_df(spark, points, ids=None):
    rows = zip(ids or range(len(points)), np.asarray(points, dtype=float).tolist())
    return create_local_df(spark, rows, "id bigint, point array<double>")


@pytest.fixture
def join(spark):
    def run_knn_join(queries, candidates, *args, **options):
        schema = "id bigint, point array<double>, group int"
        input_dfs = (
            create_local_df(
                spark,
                [(i, point, i % 4) for i, point in enumerate(points.tolist())],
                schema,
            )
            for points in (queries, candidates)
        )
        pairs_df = nearest_neighbors(*input_dfs, *args, **{"cell_rows": 40, **options})
        return pairs_df.select("id", "rank", "neighbor.id", "distance").collect()

    return run_knn_join


@pytest.mark.parametrize(
    ("width", "k", "p"), [(2, 1, 2), (3, 10, 1), (16, 5, 2), (1, 500, 1)]
)
def test_block_search_matches_brute_force(width, k, p):
    queries = generate_edge_case_points(450, width, 1)
    candidates = generate_edge_case_points(1500, width, 2)
    actual = nearest_in_block(
        Points(queries), Points(candidates), np.full(450, np.inf), k, p
    )
    actual = actual.only(np.argsort(actual.query, kind="stable"))
    query_ids, _, candidate_ids, distances = zip(
        *brute_force_neighbors(queries, candidates, k, p)
    )
    assert np.array_equal(actual.query, query_ids) and np.array_equal(
        actual.candidate, candidate_ids
    )
    assert np.allclose(actual.distance, distances)


@pytest.mark.parametrize(
    ("width", "k", "p", "block_rows"), [(2, 1, 2, None), (5, 7, 1, 15)]
)
def test_join_across_cells_and_split_blocks_matches_brute_force(
    join, width, k, p, block_rows
):
    queries = generate_edge_case_points(150, width, 3)
    candidates = generate_edge_case_points(600, width, 4)
    actual = join(queries, candidates, k, p, block_rows=block_rows)
    assert_same_rows(actual, brute_force_neighbors(queries, candidates, k, p))


def test_excludes_candidates_in_same_fold(join):
    points = generate_edge_case_points(400, 3, 5)
    expected = brute_force_neighbors(points, points, 4, 2, lambda i, j: i % 4 != j % 4)
    assert_same_rows(join(points, points, 4, different="group"), expected)


def test_filters_candidates_by_group_and_max_distance(join):
    queries = generate_edge_case_points(100, 2, 6)
    candidates = generate_edge_case_points(300, 2, 7)
    expected = brute_force_neighbors(
        queries, candidates, 3, 2, lambda i, j: i % 4 == j % 4, max_distance=1
    )
    assert_same_rows(
        join(queries, candidates, 3, max_distance=1, same=["group"]), expected
    )


@pytest.mark.parametrize(("n_queries", "n_candidates"), [(0, 5), (5, 0), (5, 2)])
def test_handles_empty_inputs_and_fewer_than_k_candidates(
    join, n_queries, n_candidates
):
    queries = generate_edge_case_points(n_queries, 2, 8)
    candidates = generate_edge_case_points(n_candidates, 2, 9)
    assert_same_rows(
        join(queries, candidates, 3), brute_force_neighbors(queries, candidates, 3, 2)
    )


def test_slack_bounds_approximate_search_error(join):
    queries = generate_edge_case_points(200, 4, 10)
    candidates = generate_edge_case_points(2000, 4, 11)
    kth_distances = {
        i: d
        for i, rank, _, d in brute_force_neighbors(queries, candidates, 10, 2)
        if rank == 10
    }
    actual = join(queries, candidates, 10, slack=1.5)
    assert_same_rows(join(queries, candidates, 10, slack=1.5), actual)
    assert len(actual) == 10 * len(queries)
    assert all(
        distance <= 1.5 * kth_distances[i] + 1e-8 for i, _, _, distance in actual
    )
    assert (
        np.mean([distance <= kth_distances[i] + 1e-8 for i, _, _, distance in actual])
        > 0.9
    )


@pytest.mark.parametrize("block_rows", [None, 30])
def test_multi_metric_search_matches_brute_force(spark, block_rows):
    queries = generate_edge_case_points(150, 4, 12)
    candidates = generate_edge_case_points(600, 4, 13)
    input_dfs = make_points_df(spark, queries), make_points_df(spark, candidates)
    neighbors_df = neighbors_by_distance(
        *input_dfs, 5, [1, 2], cell_rows=40, block_rows=block_rows
    )
    expected = [
        (p, *pair)
        for p in (1, 2)
        for pair in brute_force_neighbors(queries, candidates, 5, p)
    ]
    actual = neighbors_df.select(
        "_p", "id", "rank", "neighbor.id", "distance"
    ).collect()
    assert_same_rows(actual, expected)


def test_split_prefers_axis_with_gap_over_wider_dense_axis():
    points = np.column_stack(
        [np.linspace(0, 4, 400), np.arange(400) % 2, np.zeros(400)]
    )
    assert (widest_axis(points), clearest_axis(points)) == (0, 1)


def test_matches_resolved_within_a_cell_are_not_shuffled(spark, shuffled_rows):
    n, k = 4000, 10
    points_df = make_points_df(spark, np.random.default_rng(14).normal(size=(n, 2)))

    def run_search():
        neighbors_df = neighbors_by_distance(
            points_df, points_df, k, [1, 2], cell_rows=2000
        )
        assert len(neighbors_df.collect()) == 2 * n * k

    assert sum(shuffled_rows(run_search)) < n * k


@pytest.mark.parametrize("shared_id", [7, None])
def test_duplicate_query_ids_are_ranked_together_across_cells(spark, shared_id):
    queries_df = make_points_df(spark, [[10.25], [190.125]], [shared_id, shared_id])
    neighbors_df = nearest_neighbors(
        queries_df, make_points_df(spark, np.arange(200)[:, None]), 2, cell_rows=40
    )
    expected = [(shared_id, 1, 190), (shared_id, 2, 10)]
    assert_same_rows(
        neighbors_df.select("id", "rank", "neighbor.id").collect(), expected
    )


def test_null_candidate_id_ranks_first_among_ties(spark):
    neighbors_df = nearest_neighbors(
        make_points_df(spark, [[0]]), make_points_df(spark, [[1], [-1]], [3, None]), 2
    )
    assert_same_rows(
        neighbors_df.select("rank", "neighbor.id").collect(), [(1, None), (2, 3)]
    )
