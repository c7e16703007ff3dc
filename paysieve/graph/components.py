"""Weakly connected components and strongly connected components (circuits) of the payment graph."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.graph.edges import (
    ENDPOINT_COLUMNS,
    join_node_attribute,
    add_reverse_edges,
    is_self_loop,
    canonical_endpoints,
    undirected_edges,
    payments,
    relabel_endpoints,
)
from paysieve.graph.iteration import distinct_nodes, propagate_minimum
from paysieve.graph.numbering import Graph
from paysieve.operators.activity import is_denied
from paysieve.operators.stats import with_blacklist_flag
from paysieve.plans.joins import skew_join
from paysieve.plans.scratch import Scratch, materialize, materialize_summary

MIN_PRIORITY = -(2**63)


def payment_components(tx: DataFrame, stats: DataFrame) -> DataFrame:
    """Return each party's component, identified by its smallest party id, with its size and blacklisted member count."""
    graph = Graph.of(undirected_edges(tx))
    members = group_members(graph, connected_components(graph.edges), stats)
    components = summarize_groups(members).withColumnRenamed(
        "smallest_id", "component_id"
    )
    return skew_join(members.select("party_id", "group"), components, ["group"]).drop(
        "group"
    )


def payment_circuits(tx: DataFrame) -> DataFrame:
    """Return the circuit of each party on a payment cycle. A circuit is `closed` if it has no outgoing edges."""
    graph = Graph.of(
        payments(tx).filter(~is_denied()).select(*ENDPOINT_COLUMNS).distinct()
    )
    groups = strongly_connected_components(graph.edges)
    closed_flags = (
        join_node_attribute(graph.edges, groups, "group")
        .groupBy(F.col("src_group").alias("group"))
        .agg(
            F.bool_and(F.col("src_group").eqNullSafe(F.col("dst_group"))).alias(
                "closed"
            )
        )
    )
    members = graph.identify(groups)
    sizes = members.groupBy("group").agg(
        F.min("party_id").alias("circuit_id"), F.count("*").alias("members")
    )
    circuits = materialize_summary(
        sizes.filter(F.col("members") > 1).join(closed_flags, "group")
    )
    return skew_join(members, circuits, ["group"], "inner").drop("group")


def group_members(graph: Graph, groups: DataFrame, stats: DataFrame) -> DataFrame:
    """Return each `party_id` with its node's `group` and its `blacklisted` flag."""
    return materialize(with_blacklist_flag(graph.identify(groups), stats))


def summarize_groups(members: DataFrame) -> DataFrame:
    """Compute each group's `smallest_id` and its counts of `members` and `blacklisted_members`."""
    summary = members.groupBy("group").agg(
        F.min("party_id").alias("smallest_id"),
        F.count("*").alias("members"),
        F.count_if("blacklisted").alias("blacklisted_members"),
    )
    return materialize_summary(summary)


def flatten_group_hierarchy(levels: Sequence[DataFrame]) -> DataFrame:
    """Map each first-level `node` to its final `group`. Each level's nodes are the previous level's groups."""

    def merge_levels(parent: DataFrame, child: DataFrame) -> DataFrame:
        joined = skew_join(
            child, parent.selectExpr("group AS outer_group", "node AS group"), ["group"]
        )
        return joined.select("node", F.coalesce("outer_group", "group").alias("group"))

    return materialize(reduce(merge_levels, reversed(levels)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with a `group` that identifies its weakly connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the minimum-priority node
    among itself and its neighbours, until no edges remain. The graph shrinks geometrically, even if it is a long path.
    """
    with Scratch(edges.sparkSession) as edge_scratch, Scratch(
        edges.sparkSession
    ) as level_scratch:
        levels = []
        edges = edges.select(*ENDPOINT_COLUMNS)
        while not levels or not edges.isEmpty():
            src_priority, dst_priority = (
                _random_priority(F.col(endpoint), len(levels))
                for endpoint in ENDPOINT_COLUMNS
            )
            representative = F.min_by(
                F.when(src_priority < dst_priority, F.col("src")).otherwise(
                    F.col("dst")
                ),
                F.least(src_priority, dst_priority),
            )
            levels.append(
                level_scratch.keep(
                    add_reverse_edges(edges)
                    .groupBy(F.col("src").alias("node"))
                    .agg(representative.alias("group"))
                )
            )
            inter_group_edges = relabel_endpoints(edges, levels[-1]).filter(
                ~is_self_loop()
            )
            edges = edge_scratch.advance(
                inter_group_edges.select(*canonical_endpoints()).distinct()
            )
        return flatten_group_hierarchy(levels)


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its strongly connected component as `group`. Nodes not on a cycle may be omitted.

    Each iteration assigns random priorities and finds the minimum priority upstream and downstream of every node. If
    the two are equal, the node is in the same component as the node with that priority. Among the remaining nodes, an
    edge can lie on a cycle only if its endpoints have the same pair of minima, so all other edges are pruned before the
    next iteration.
    """
    is_assigned = F.col("upstream") == F.col("downstream")
    with Scratch(edges.sparkSession) as edge_scratch:
        assignments = []
        while not assignments or not edges.isEmpty():
            iteration = len(assignments)
            labels = _propagate_min_priorities(edges, iteration).withColumn(
                "group", F.array(F.lit(iteration), "upstream", "downstream")
            )
            assignments.append(labels.filter(is_assigned).select("node", "group"))
            same_label_edges = join_node_attribute(
                edges, labels.filter(~is_assigned), "group"
            ).filter(F.col("src_group") == F.col("dst_group"))
            edges = edge_scratch.advance(same_label_edges.select(*ENDPOINT_COLUMNS))
        return reduce(DataFrame.unionByName, assignments)


def _propagate_min_priorities(edges: DataFrame, seed: int) -> DataFrame:
    """Compute the minimum priority `upstream` and `downstream` of each `node`, including its own.

    The best-connected node is the pivot and gets the global minimum priority. It most likely lies near the centre of
    the largest component, so that component converges in a few supersteps and its edges can be pruned.
    """
    symmetric_edges = add_reverse_edges(edges)
    is_forward = F.col("forward")
    degrees = symmetric_edges.groupBy("src").agg(
        F.least(F.count_if(is_forward), F.count_if(~is_forward)).alias("through")
    )
    pivot_node = F.lit(degrees.agg(F.max_by("src", "through")).first()[0]).cast(
        "bigint"
    )
    priority = (
        _random_priority(F.col("node"), seed)
        .bitwiseXOR(_random_priority(pivot_node, seed))
        .bitwiseXOR(MIN_PRIORITY)
    )
    return propagate_minimum(
        symmetric_edges,
        distinct_nodes(edges).withColumns(
            {"upstream": priority, "downstream": priority}
        ),
        can_improve=F.when(is_forward, F.col("upstream")).otherwise(F.col("downstream"))
        > MIN_PRIORITY,
        upstream=F.min(F.when(is_self_loop() | is_forward, F.col("upstream"))),
        downstream=F.min(F.when(is_self_loop() | ~is_forward, F.col("downstream"))),
    )


def _random_priority(node: Column, seed: int) -> Column:
    """Return a node's pseudorandom priority. Priorities are unique because this hash permutes the 64-bit integers."""
    return F.xxhash64(F.lit(seed), node)
