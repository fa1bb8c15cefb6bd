from collections import defaultdict

import numpy as np
import pytest

from downrange.operators.components import connected_components
from downrange.plans.sites import positions, sql, surroundings
from downrange.runtime import create_local_df
from tests.support import handmade
from tests.support.compare import assert_matches_sql


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    """Write sites and features clustered at the antimeridian, both poles and one dense hotspot."""
    rng = np.random.default_rng(1)

    def generate_coordinates(n: int) -> list[list[float]]:
        centers = np.array([(10, 180), (90, 0), (-90, 0), (45, 45)])[np.arange(n) % 4]
        std_devs = np.array([(0.1, 0.1), (0.1, 180), (5, 180), (0.002, 0.002)])[
            np.arange(n) % 4
        ]
        lat, lon = rng.normal(centers, std_devs).T
        reflected_lat = np.where(abs(lat) > 90, np.sign(lat) * 180 - lat, lat)
        return np.column_stack([reflected_lat, (lon + 180) % 360 - 180]).tolist()

    kinds = rng.choice(
        surroundings.FEATURE_KINDS, 12_000, p=[0.05, 0.4, 0.5497, 0.0003]
    ).tolist()
    data_dir = tmp_path_factory.mktemp("crowded")
    sites = [
        (i, f"site {i}", *coords, i % 2)
        for i, coords in enumerate(generate_coordinates(600))
    ]
    handmade.write_table(data_dir, "site_launches", sites)
    features = [
        (i, kinds[i], None, *coords)
        for i, coords in enumerate(generate_coordinates(len(kinds)))
    ]
    handmade.write_table(data_dir, "map_features", features)
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "all_pairs"),
    [
        pytest.param(surroundings.nearest_features, sql.NEAREST_FEATURES, id="nearest"),
        pytest.param(
            surroundings.candidate_site_search, sql.CANDIDATE_SITES, id="flags"
        ),
        pytest.param(positions.site_complexes, sql.SITE_COMPLEXES, id="links"),
    ],
)
def test_spatial_joins_match_all_pairs_sql_on_dense_clusters(
    spark, crowded_dir, job, all_pairs
):
    assert_matches_sql(job(spark, crowded_dir), crowded_dir, all_pairs)


@pytest.mark.parametrize("task_edges", [10, 10_000])
def test_connected_components_of_chain_star_and_pair(spark, task_edges):
    chain = np.random.default_rng(2).permutation(120).tolist()
    star = [(200, leaf) for leaf in range(200, 260)]
    edges = [*zip(chain, chain[1:]), *star, (301, 300), (300, 301)]
    components_df = connected_components(
        create_local_df(spark, edges, "a int, b int"), task_edges
    )
    nodes_by_component = defaultdict(list)
    for node, component in components_df.select("id", "component").collect():
        nodes_by_component[component].append(node)
    expected = [list(range(120)), list(range(200, 260)), [300, 301]]
    assert sorted(map(sorted, nodes_by_component.values())) == expected
