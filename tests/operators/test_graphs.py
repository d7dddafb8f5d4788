"""Test graph operators against a reference breadth-first search."""

import os
import random

import pytest

from telemetry_marts.frames import materialize
from telemetry_marts.operators import graphs
from tests.comparing import sort_rows, collect_sorted_rows
from tests.effort import measured
from tests.sessions import session_conf


def build_test_edges():
    """Build a sparse random graph, a chain, cycles, and a hub whose degree exceeds one bitset block."""
    rng = random.Random(0)
    edges = {(f"t{rng.randrange(40)}", f"t{rng.randrange(40)}") for _ in range(40)}
    chain = [f"c{index}" for index in rng.sample(range(9), 9)]
    edges |= {*zip(chain, chain[1:]), ("x", "y"), ("y", "z"), ("z", "x"), ("y", "x")}
    edges |= {
        ("p", "q"),
        ("q", "p"),
        ("q", "between two cycles"),
        ("between two cycles", "x"),
    }
    edges |= {("hub", f"leaf{index}") for index in range(150)} | {
        ("z", "hub"),
        ("leaf7", "é"),
    }
    return sorted((source, target) for source, target in edges if source != target)


def shortest_path_lengths(edges, start):
    distances, frontier = {start: 0}, {start}
    while frontier:
        hops = max(distances.values()) + 1
        frontier = {
            target for source, target in edges if source in frontier
        } - distances.keys()
        distances |= dict.fromkeys(frontier, hops)
    return distances


EDGES = build_test_edges()


@pytest.fixture
def edges(spark):
    return materialize(spark.createDataFrame(EDGES, "source string, target string"))


@pytest.mark.parametrize("broadcast_limit", ["10MB", "4KB"])
def test_reach_counts(spark, edges, broadcast_limit):
    expected = []
    for node in {source for source, _ in EDGES}:
        hops = list(shortest_path_lengths(EDGES, node).values())
        expected.append((node, hops.count(1), len(hops) - 1, max(hops)))
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert collect_sorted_rows(graphs.reach_counts(edges)) == sort_rows(expected)


def test_shortest_cycles(edges):
    cycle_lengths = {}
    for source, target in EDGES:
        if return_hops := shortest_path_lengths(EDGES, target).get(source):
            cycle_lengths.setdefault(source, []).append(return_hops + 1)
    expected = [(node, min(lengths)) for node, lengths in cycle_lengths.items()]
    assert collect_sorted_rows(graphs.shortest_cycles(edges)) == sort_rows(expected)


def test_nearest_origins(spark, edges):
    origins = ["t1", "t2", "t3", "t20", "c4", "x", "not in the graph"]
    candidates = {}
    for origin in origins:
        for node, hops in shortest_path_lengths(EDGES, origin).items():
            candidates.setdefault(node, []).append((hops, origin))
    expected = [
        (node, *min(candidates[node])) for node in candidates if node not in origins
    ]

    nearest_df = graphs.nearest_origins(
        edges, spark.createDataFrame(zip(origins), "node string")
    )
    assert collect_sorted_rows(
        nearest_df.select("node", "hops", "origin")
    ) == sort_rows(expected)


def test_connected_components(edges):
    undirected_edges = EDGES + [(target, source) for source, target in EDGES]
    expected = {
        (node, min(shortest_path_lengths(undirected_edges, node)))
        for node, _ in undirected_edges
    }
    assert collect_sorted_rows(graphs.connected_components(edges)) == sort_rows(
        expected
    )


def test_connected_components_cleans_up_intermediate_checkpoints(spark, edges):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(checkpoint_dir))
    assert graphs.connected_components(edges).count() > edges.count() / 2
    assert (
        before < set(os.listdir(checkpoint_dir))
        and len(os.listdir(checkpoint_dir)) == len(before) + 1
    )


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(0).sample(range(1_000), 1_000)
    chain_df = materialize(
        spark.createDataFrame(zip(nodes, nodes[1:]), "source int, target int")
    )
    assert collect_sorted_rows(graphs.connected_components(chain_df)) == [
        (node, 0) for node in range(1_000)
    ]


def test_strong_components_on_dense_graph(spark):
    rng = random.Random(1)
    pairs = {(rng.randrange(60), rng.randrange(60)) for _ in range(75)}
    edge_list = [
        *EDGES,
        *((f"d{source}", f"d{target}") for source, target in pairs if source != target),
    ]
    reachable = {
        node: shortest_path_lengths(edge_list, node).keys()
        for edge in edge_list
        for node in edge
    }
    components = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    expected = [
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    ]
    edges_df = materialize(
        spark.createDataFrame(edge_list, "source string, target string")
    )
    assert collect_sorted_rows(graphs.strong_components(edges_df)) == sort_rows(
        expected
    )


def test_shortest_cycles_on_long_cycle_with_chord(spark):
    edge_list = [(node, (node + 1) % 20) for node in range(20)] + [(4, 0)]
    edges_df = materialize(spark.createDataFrame(edge_list, "source int, target int"))
    assert collect_sorted_rows(graphs.shortest_cycles(edges_df)) == [
        (n, 5 if n < 5 else 20) for n in range(20)
    ]


def test_deep_traversal_does_not_reshuffle_hub_edges(spark, tmp_path):
    """Nodes 0 to 20 form a chain; node -1 is a separate hub with 100,000 dependents."""
    targets_df = spark.range(1, 100_021).toDF("target")
    edges_df = materialize(
        targets_df.selectExpr("if(target <= 20, target - 1, -1) AS source", "target")
    )
    origins_df = spark.range(-1, 1).toDF("node")
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "8KB"}):
        counts = collect_sorted_rows(graphs.reach_counts(edges_df))
        with measured(spark, tmp_path / "events") as metrics:
            assert graphs.nearest_origins(edges_df, origins_df).count() == 100_020
    assert counts == [
        (-1, 100_000, 100_000, 1),
        *((n, 1, 20 - n, 20 - n) for n in range(20)),
    ]
    assert metrics["shuffled"] < 500_000
