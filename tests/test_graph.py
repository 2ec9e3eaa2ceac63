"""Test graph operators and queries against brute-force reference implementations."""

import itertools
import random
import time
from collections import Counter

import pytest

from pedalpost.operators.graph.communities import communities
from pedalpost.operators.graph.components import connected_components
from pedalpost.operators.graph.local_moves import optimize_block
from pedalpost.operators.graph.pagerank import pagerank
from pedalpost.operators.graph.paths import shortest_paths
from pedalpost.plans.cooccurrence import tag_communities
from pedalpost.queries import network, tags
from pedalpost.queries.shared_sql import LANDMARKS_SQL
from tests import brute_force
from tests.support import run_sql, create_dataframe, sort_rows, collect_sorted_rows

WEIGHTED_EDGES_SCHEMA = "src bigint, dst bigint, weight bigint"
TRIPS_WITH_TERMINALS_SQL = (
    "FROM trips WHERE start_terminal IS NOT NULL AND end_terminal IS NOT NULL"
)


def test_connected_components_with_chain_star_self_loop_and_null_endpoint(cluster):
    chain = list(itertools.pairwise(random.Random(3).sample(range(100, 300), 200)))
    star = [(50, leaf) for leaf in range(40)]
    edges = create_dataframe(
        cluster, "src bigint, dst bigint", chain + star * 2 + [(60, 60), (61, None)]
    )
    assert collect_sorted_rows(connected_components(edges)) == sort_rows(
        brute_force.components(chain + star).items()
    )


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([(1, 1, 3)], id="one loop"),
        pytest.param([(1, 2, 1), (2, 3, 1)], id="dead end"),
        pytest.param([(0, 1, 1), (1, 2, 1), (2, 1, 1)], id="trap"),
        pytest.param([(99, 0, 1), *((n, (n + 1) % 5, 2) for n in range(5))], id="ring"),
    ],
)
def test_pagerank_of_degenerate_graphs(spark, edges):
    scores = dict(
        pagerank(create_dataframe(spark, WEIGHTED_EDGES_SCHEMA, edges)).collect()
    )
    assert scores == pytest.approx(brute_force.pagerank(edges), rel=1e-8)


def test_pagerank_rejects_damping_factor_of_one(spark):
    with pytest.raises(ValueError, match="damping"):
        pagerank(create_dataframe(spark, WEIGHTED_EDGES_SCHEMA, []), damping=1)


def test_pagerank_raises_when_not_converged(spark):
    chain = create_dataframe(
        spark, WEIGHTED_EDGES_SCHEMA, [(node, node + 1, 1) for node in range(40)]
    )
    with pytest.raises(RuntimeError, match="did not converge"):
        pagerank(chain, max_cycles=1)


def test_station_pagerank(spark, data_dir):
    edges = run_sql(
        data_dir, f"SELECT start_terminal, end_terminal, 1 {TRIPS_WITH_TERMINALS_SQL}"
    )
    scores = dict(network.station_pagerank(spark, data_dir).collect())
    assert scores == pytest.approx(brute_force.pagerank(edges), rel=1e-8)


def test_shortest_paths_minimize_cost_and_break_ties_by_lowest_origin(cluster):
    edges = [(node, node + 1, 1) for node in range(10, 24)]
    edges += [(10, 24, 15), (5, 20, 10), (24, 10, 1), (30, 10, 1), (31, 31, 1)]
    paths_df = shortest_paths(
        create_dataframe(cluster, "src bigint, dst bigint, cost bigint", edges),
        create_dataframe(cluster, "node bigint", [(10,), (5,)]),
    )
    assert collect_sorted_rows(paths_df) == sort_rows(
        brute_force.cheapest_paths(edges, [10, 5])
    )


def test_quickest_times_from_hubs(spark, data_dir):
    trips_sql = f"({TRIPS_WITH_TERMINALS_SQL} AND duration > 0)"
    routes_sql = f"SELECT start_terminal, end_terminal, sum(duration) // count(*) FROM {trips_sql}"
    hubs_sql = f"""
        SELECT DISTINCT ON (landmark) start_terminal
        FROM {trips_sql} JOIN ({LANDMARKS_SQL}) ON station_id = start_terminal
        GROUP BY landmark, start_terminal ORDER BY count(*) DESC, start_terminal"""
    expected = brute_force.cheapest_paths(
        run_sql(data_dir, f"{routes_sql} GROUP BY ALL"),
        [hub for (hub,) in run_sql(data_dir, hubs_sql)],
    )
    assert collect_sorted_rows(
        network.quickest_times_from_hubs(spark, data_dir)
    ) == sort_rows(expected)


@pytest.mark.parametrize(("cliques", "size"), [(2, 3), (6, 5)])
def test_detects_one_community_per_clique_in_chain(spark, cliques, size):
    groups = [range(start, start + size) for start in range(0, cliques * size, size)]
    edges = [(a, b, 1) for group in groups for a, b in itertools.combinations(group, 2)]
    edges += [(a[-1], b[0], 1) for a, b in itertools.pairwise(groups)]
    communities_df = communities(create_dataframe(spark, WEIGHTED_EDGES_SCHEMA, edges))
    assert collect_sorted_rows(communities_df) == [
        (node, group[0]) for group in groups for node in group
    ]


def test_tag_communities_are_connected_with_high_modularity(spark, sample_dir):
    edges = [pair[:3] for pair in run_sql(sample_dir, tags.TAG_PAIRS_SQL)]
    actual = collect_sorted_rows(tags.tag_communities(spark, sample_dir))
    membership = {tag: community for tag, community, _ in actual}
    assert brute_force.modularity(edges, membership) > 0.45

    internal_edges = [(a, b) for a, b, _ in edges if membership[a] == membership[b]]
    components = brute_force.components(
        internal_edges + [(tag, tag) for edge in edges for tag in edge[:2]]
    )
    sizes = Counter(components.values())
    assert actual == sort_rows(
        (tag, component, sizes[component]) for tag, component in components.items()
    )


def generate_community_edges(seed):
    rng = random.Random(seed)
    pairs = itertools.combinations(range(120), 2)
    return [
        (a, b, 1) for a, b in pairs if rng.random() < (0.3 if a % 3 == b % 3 else 0.058)
    ]


@pytest.mark.parametrize(
    ("edges", "block_links"),
    [
        pytest.param(
            [(node, (node + 1) % 10, 1) for node in range(10)], 10**6, id="ring"
        ),
        *(
            pytest.param(generate_community_edges(seed), 10**6, id=f"planted {seed}")
            for seed in range(3)
        ),
        pytest.param(generate_community_edges(3), 700, id="planted, in three blocks"),
    ],
)
def test_weakly_separated_communities_are_detected_and_connected(
    spark, edges, block_links
):
    membership = dict(
        collect_sorted_rows(
            communities(
                create_dataframe(spark, WEIGHTED_EDGES_SCHEMA, edges),
                block_links=block_links,
            )
        )
    )
    assert brute_force.modularity(edges, membership) >= 0.35
    internal_edges = [(a, b) for a, b, _ in edges if membership[a] == membership[b]]
    assert (
        brute_force.components(internal_edges + [(node, node) for node in membership])
        == membership
    )


def test_sweep_schedule_is_independent_of_block_size(monkeypatch):
    def record_sweeps(num_edges):
        perturbations = []

        def fake_sweep(_, perturbation):
            perturbations.append(perturbation)
            return 0.0

        monkeypatch.setattr(
            "pedalpost.operators.graph.local_moves._Search.sweep", fake_sweep
        )
        edges = [{"community": 1, "volume": num_edges, "crowd": None}] * num_edges
        optimize_block(
            [{"node": 0, "community": 0, "volume": num_edges, "ties": edges}],
            num_edges,
            True,
            0,
        )
        return perturbations

    assert any(record_sweeps(250_000))
    assert record_sweeps(250_000) == record_sweeps(10)


def test_optimizes_large_block_within_time_limit():
    rng, weights = random.Random(1), Counter()
    for _ in range(60_000):
        a = rng.randrange(3000)
        b = (
            rng.randrange(a % 10, 3000, 10)
            if rng.random() < 0.7
            else rng.randrange(3000)
        )
        weights[min(a, b), max(a, b)] += a != b
    edges = [(a, b, weight) for (a, b), weight in weights.items() if weight]
    directed_edges = edges + [(b, a, weight) for a, b, weight in edges]
    degrees = Counter()
    for a, _, weight in directed_edges:
        degrees[a] += weight
    nodes = {
        n: dict(node=n, community=n, degree=d, volume=d, ties=[])
        for n, d in degrees.items()
    }
    for a, b, weight in directed_edges:
        edge = dict(
            neighbour=b, community=b, volume=degrees[b], weight=weight, crowd=None
        )
        nodes[a]["ties"].append(edge)

    start_time = time.thread_time()
    membership = optimize_block(list(nodes.values()), degrees.total(), True, 0)
    assert time.thread_time() - start_time < 15
    planted_modularity = brute_force.modularity(
        edges, {node: node % 10 for node in nodes}
    )
    assert brute_force.modularity(edges, membership) >= planted_modularity - 1e-9


def test_large_tag_sets_are_connected_without_pairwise_expansion(spark):
    rows = [
        (post_id, f"<{post_id}-{number:03d}>")
        for post_id in (1, 2, 3)
        for number in range(300)
    ]
    rows += [(4, "<1-007><2-007>"), (5, "<3-000><extra>"), (6, "<alone>")]
    communities_df = tag_communities(
        create_dataframe(spark, "post_id bigint, tags string", rows)
    )
    sizes = collect_sorted_rows(
        communities_df.select("community", "community_size").distinct()
    )
    assert sizes == [("1-000", 300), ("2-000", 300), ("3-000", 301)]
