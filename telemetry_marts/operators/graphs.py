"""Traversals of a directed graph given as distinct ``(source, target)`` edges without self-loops.

Every traversal runs to convergence, regardless of graph depth, and handles cycles. Each iteration
is written to the shared scratch directory, so query plans stay small and executor loss costs at
most one iteration. Pass edges that are already materialized, since every iteration reads them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_marts.frames import (
    can_broadcast,
    frees_its_steps,
    materialize,
    materialize_and_count,
    new_scratch_path,
    union_by_name,
    write_and_count,
)
from telemetry_marts.operators.bloom import bloom_prefilter
from telemetry_marts.operators.joins import lookup_join

# Number of BFS levels after which the visited set is compacted into a single table.
LEVELS_PER_COMPACTION = 8


def nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``origin`` and the distance in ``hops``.

    Ties are broken by the smallest origin. The origins, given as distinct values of the ``node``
    column, are excluded from the result.
    """
    out_edges = edges.withColumnRenamed("source", "node")

    def expand(frontier: DataFrame, visited: DataFrame) -> DataFrame:
        neighbours = _join_frontier_edges(out_edges, frontier, "target").selectExpr(
            "target AS node", "origin"
        )
        reached = neighbours.groupBy("node").agg(F.min("origin").alias("origin"))
        return reached.join(
            _prefilter_by_level(neighbours, visited, ["node"]), "node", "left_anti"
        )

    return _breadth_first_search(
        origins.selectExpr("node", "node AS origin"), expand
    ).filter("hops > 0")


@frees_its_steps
def reach_counts(edges: DataFrame) -> DataFrame:
    """Compute ``direct`` and ``reachable`` counts and ``max_hops`` per ``node`` with out-edges.

    Runs a multi-source BFS over the reversed edges, storing node sets as bitsets (Then et al.,
    "The More the Merrier", VLDB 2014). Each row records which nodes of a 64-node *block* a node
    first reaches at a given distance. Node pairs are never enumerated, and the bitset of a
    high-degree node is split into one row per block.
    """
    # Each node is seeded with its own bit, so a node on a cycle never counts itself.
    return (
        _breadth_first_search(
            _assign_node_bits(edges),
            partial(_propagate_bits, edges),
            _merge_active_blocks,
        )
        .filter("hops > 0")
        .groupBy("node")
        .agg(
            F.expr("sum(if(hops = 1, bit_count(bits), 0)) AS direct"),
            F.expr("sum(bit_count(bits)) AS reachable"),
            F.expr("max(hops) AS max_hops"),
        )
    )


@frees_its_steps
def shortest_cycles(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle with the length of its shortest cycle in ``hops``.

    Every cycle lies within one strongly connected component, and a component with as many edges
    as nodes is a simple cycle. Other components use the BFS from :func:`reach_counts` to detect
    when a node receives its own bit.
    """
    components = strong_components(edges)
    internal_edges = materialize(
        _join_edge_components(edges, components).filter("source_unit = target_unit")
    )
    component_sizes = internal_edges.groupBy("source_unit").agg(
        F.expr("int(count(*)) AS hops"),
        F.expr("count(*) = count(DISTINCT source) AS is_loop"),
    )
    edges_with_size = materialize(
        lookup_join(
            internal_edges, component_sizes, ["source_unit"], spread_by="source"
        )
    )
    multi_cycle_edges = edges_with_size.filter("NOT is_loop").select("source", "target")
    node_bits = materialize(_assign_node_bits(multi_cycle_edges))
    one_hop = _propagate_bits(multi_cycle_edges, node_bits, visited=node_bits.limit(0))
    return (
        _breadth_first_search(
            one_hop, partial(_propagate_bits, multi_cycle_edges), _merge_active_blocks
        )
        .join(node_bits.withColumnRenamed("bits", "own_bit"), ["node", "block"])
        .filter("bits & own_bit != 0")
        .selectExpr("node", "hops + 1 AS hops")
        .union(edges_with_size.filter("is_loop").select("source", "hops"))
    )


@frees_its_steps
def strong_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on a cycle with its strongly connected component (SCC) as ``unit``.

    An SCC is identified by its smallest node. Each iteration trims edges that cannot be on a
    cycle, then labels every node with its minimum ancestor and descendant in hash order. All nodes
    of an SCC share both labels, so edges between differently labelled nodes are dropped. An SCC is
    resolved once its two labels are equal.
    """
    resolved = [edges.limit(0).selectExpr("source AS node", "source AS leader")]
    while True:
        edges, edge_count = _trim_edges(edges)
        if edge_count == 0:
            break
        labels = materialize(_min_reachable_labels(edges))
        resolved.append(
            labels.filter("ahead = behind").selectExpr("node", "ahead AS leader")
        )
        unresolved = labels.filter("ahead != behind").selectExpr(
            "node", "struct(ahead, behind) unit"
        )
        edges = _join_edge_components(edges, unresolved).filter(
            "source_unit = target_unit"
        )
    components = union_by_name(resolved)
    component_ids = components.groupBy("leader").agg(F.min("node").alias("unit"))
    return lookup_join(components, component_ids, ["leader"], spread_by="node").select(
        "node", "unit"
    )


@frees_its_steps
def longest_paths(edges: DataFrame, costs: DataFrame) -> DataFrame:
    """Return each ``node``, its ``unit``, and the maximum ``hops`` and ``cost`` of paths to it.

    A unit is a strongly connected component, or a single node that is not on a cycle. Paths run
    over the condensed graph of units, and a path's cost is the sum over all nodes in its units.

    Args:
        costs: Materialized DataFrame with one row per ``node`` and a non-negative ``cost``.
    """
    components = strong_components(edges)
    nodes = costs.join(components, "node", "left").withColumn(
        "unit", F.coalesce("unit", "node")
    )
    component_costs = nodes.groupBy(F.col("unit").alias("target")).agg(
        F.sum("cost").alias("own_cost")
    )
    dag_edges = _join_edge_components(edges, components, "left").selectExpr(
        "coalesce(source_unit, source) AS node",
        "coalesce(target_unit, target) AS target",
    )
    dag_edges = dag_edges.filter("node != target").distinct()
    dag_edges = materialize(
        lookup_join(dag_edges, component_costs, ["target"], spread_by="node")
    )

    def expand(frontier: DataFrame, _: DataFrame) -> DataFrame:
        reached = _join_frontier_edges(dag_edges, frontier, "target").groupBy(
            F.col("target").alias("node")
        )
        return reached.agg(F.expr("max(cost + own_cost) AS cost"))

    roots = component_costs.join(
        dag_edges.select("target").distinct(), "target", "anti"
    ).toDF("node", "cost")
    paths = _breadth_first_search(
        roots, expand, fold=lambda visited, _: visited.limit(0)
    )
    longest = paths.groupBy(F.col("node").alias("unit")).agg(
        F.max("hops").alias("hops"), F.max("cost").alias("cost")
    )
    return lookup_join(nodes.drop("cost"), longest, ["unit"], spread_by="node")


def _trim_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Iteratively drop edges lacking a predecessor or successor; return the rest and its count."""
    previous_count = None
    while True:
        has_incoming = edges.selectExpr("target AS source").distinct()
        has_outgoing = edges.selectExpr("source AS target").distinct()
        with_predecessor = lookup_join(
            edges, has_incoming, ["source"], spread_by="target"
        )
        trimmed = lookup_join(
            with_predecessor, has_outgoing, ["target"], spread_by="source"
        )
        edges, edge_count = materialize_and_count(trimmed.select("source", "target"))
        if edge_count in (0, previous_count):
            return edges, edge_count
        previous_count = edge_count


def _join_edge_components(
    edges: DataFrame, components: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``source_unit`` and the ``target_unit`` of each edge."""
    for endpoint, opposite in (("source", "target"), ("target", "source")):
        edges = lookup_join(
            edges,
            components.toDF(endpoint, f"{endpoint}_unit"),
            [endpoint],
            opposite,
            how,
        )
    return edges


def _min_reachable_labels(edges: DataFrame) -> DataFrame:
    """Find the lowest-hash descendant (``ahead``) and ancestor (``behind``) of each ``node``."""
    bidirectional_edges = edges.selectExpr(
        """stack(2, struct(source AS name, true AS down), struct(target AS name, true AS down),
                    struct(target AS name, false AS down), struct(source AS name, false AS down))
           AS (node, target)"""
    )

    def get_min_labels(labels: DataFrame) -> DataFrame:
        return labels.groupBy("node").agg(F.min("label").alias("label"))

    def expand(frontier: DataFrame, visited: DataFrame) -> DataFrame:
        messages = _join_frontier_edges(
            bidirectional_edges, frontier, "target"
        ).selectExpr("target AS node", "label AS offer")
        combined = union_by_name(
            [messages, _prefilter_by_level(messages, visited, ["node"])]
        )
        min_labels = combined.groupBy("node").agg(
            *(F.min(name).alias(name) for name in ("offer", "label"))
        )
        return min_labels.filter("offer < label").selectExpr("node", "offer AS label")

    initial_labels = bidirectional_edges.selectExpr(
        "node", "struct(xxhash64(node.name) AS rank, node.name) AS label"
    )
    labels = _breadth_first_search(
        initial_labels.distinct(), expand, lambda visited, _: get_min_labels(visited)
    )
    return labels.groupBy(F.col("node.name").alias("node")).agg(
        F.expr("min(label) FILTER (WHERE NOT node.down)")["name"].alias("ahead"),
        F.expr("min(label) FILTER (WHERE node.down)")["name"].alias("behind"),
    )


def _assign_node_bits(edges: DataFrame) -> DataFrame:
    """Assign a ``block`` and a single-bit mask (``bits``) to each ``node`` with an incoming edge.

    Sorting by name co-locates tables of the same schema, which tend to be reached together.
    """
    targets = edges.select("target").distinct().orderBy("target")
    return targets.withColumn("number", F.monotonically_increasing_id()).selectExpr(
        "target AS node",
        "number div 64 AS block",
        "shiftleft(1L, int(number % 64)) AS bits",
    )


def _propagate_bits(
    edges: DataFrame, frontier: DataFrame, visited: DataFrame
) -> DataFrame:
    """Propagate the frontier's bits one hop backwards, keeping only each node's newly set bits."""
    frontier_edges = _join_frontier_edges(
        edges.withColumnRenamed("target", "node"), frontier, "source"
    )
    messages = frontier_edges.selectExpr(
        "source AS node", "block", "bits AS offered", "0L AS known"
    )
    filtered_visited = _prefilter_by_level(messages, visited, ["node", "block"])
    visited_bits = filtered_visited.selectExpr(
        "node", "block", "0L AS offered", "bits AS known"
    )
    new_bits = F.expr("bit_or(offered) & ~bit_or(known) AS bits")
    return (
        messages.unionByName(visited_bits)
        .groupBy("node", "block")
        .agg(new_bits)
        .filter("bits != 0")
    )


def _merge_active_blocks(visited: DataFrame, frontier: DataFrame) -> DataFrame:
    """Merge visited bitsets per node and block, dropping blocks that are not in the frontier."""
    active_blocks = lookup_join(
        visited, frontier.select("block").distinct(), ["block"], "node"
    )
    return active_blocks.groupBy("node", "block").agg(F.bit_or("bits").alias("bits"))


def _join_frontier_edges(
    edges: DataFrame, frontier: DataFrame, neighbour_col: str
) -> DataFrame:
    """Join the frontier to its incident edges on ``node``."""
    if not can_broadcast(frontier):
        edges = _prefilter_by_level(frontier, edges, ["node"])
    return lookup_join(edges, frontier, ["node"], spread_by=neighbour_col)


def _prefilter_by_level(
    level_df: DataFrame, df: DataFrame, keys: list[str]
) -> DataFrame:
    """Bloom-filter a large table by a BFS level's keys, keeping the shuffle near the level size."""
    return df if can_broadcast(df) else bloom_prefilter(df, level_df, keys)


def _breadth_first_search(
    initial_frontier: DataFrame,
    expand: Callable[[DataFrame, DataFrame], DataFrame],
    fold: Callable[[DataFrame, DataFrame], DataFrame] = lambda visited, _: visited,
) -> DataFrame:
    """Return all frontiers with their ``hops``. ``expand(frontier, visited)`` computes the next.

    Every few levels, ``fold(visited, frontier)`` compacts the visited set to the rows still needed,
    so each level reads only a few directories and has the same query plan at any depth.
    """
    spark = initial_frontier.sparkSession
    base_path = new_scratch_path(spark)
    schema_ddl = initial_frontier.schema.toNullable().toDDL()
    read_parquet = spark.read.schema(schema_ddl).parquet
    frontier, visited_paths = initial_frontier, []
    for hops in count():
        level_path = f"{base_path}/hops={hops}"
        if write_and_count(frontier, level_path) == 0:
            break
        visited_paths.append(level_path)
        if len(visited_paths) > LEVELS_PER_COMPACTION:
            compacted = fold(read_parquet(*visited_paths), read_parquet(level_path))
            visited_paths = [new_scratch_path(spark)]
            compacted.write.parquet(*visited_paths)
        frontier = expand(read_parquet(level_path), read_parquet(*visited_paths))
    return spark.read.schema(f"{schema_ddl}, hops int").parquet(base_path)


@frees_its_steps
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node of its weakly connected ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (SoCC 2014). The number of iterations grows with the logarithm of a
    component's size rather than with its diameter, and the number of edges never grows.
    """
    undirected_edges = edges.selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    while True:
        undirected_edges = materialize(
            _small_star(materialize(_large_star(undirected_edges)))
        )
        if _is_star_forest(undirected_edges):
            break
    roots = undirected_edges.selectExpr("low AS node", "low AS component").distinct()
    return undirected_edges.selectExpr("high AS node", "low AS component").union(roots)


def _min_lower_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key)).agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _min_lower_neighbours(edges, "low"), ["low"], "high", "left"
    )
    return joined.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined = lookup_join(edges, _min_lower_neighbours(edges, "high"), ["high"], "low")
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_status = endpoints.groupBy("node").agg(
        F.expr("any(is_high) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
