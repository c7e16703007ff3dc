"""Community detection on the payment graph, using a parallel version of the Louvain method (Blondel et al., 2008)."""

import logging
import math
from collections.abc import Iterator
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.graph.blocks import BLOCK, EdgeBlocks
from paysieve.graph.components import (
    summarize_groups,
    group_members,
    flatten_group_hierarchy,
)
from paysieve.graph.edges import (
    add_reverse_edges,
    is_self_loop,
    canonical_endpoints,
    undirected_edges,
    relabel_endpoints,
)
from paysieve.graph.numbering import Graph
from paysieve.plans.joins import skew_join
from paysieve.plans.ordered import with_row_number
from paysieve.plans.scratch import Scratch

log = logging.getLogger(__name__)

# Minimum expected modularity gain required to run another iteration.
TOLERANCE = 5e-4
# If every node moved in every iteration, neighbours would oscillate between each other's groups.
MOVE_PROBABILITY = 0.7
# Gains closer than this are tied. Ties favour the node's current group and are otherwise broken at random.
TIE_TOLERANCE = 1e-9


def payment_communities(
    tx: DataFrame, stats: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each party's community, identified by its smallest party id, with its size and blacklisted member count.

    `risk_rank` ranks communities from 1 by descending `blacklisted_share`, then by descending size, then by id.
    """
    graph = Graph.of(undirected_edges(tx))
    members = group_members(graph, louvain_communities(graph.edges, tolerance), stats)
    communities = (
        summarize_groups(members)
        .withColumnRenamed("smallest_id", "community_id")
        .withColumn(
            "blacklisted_share", F.col("blacklisted_members") / F.col("members")
        )
        .withColumn(
            "order",
            F.struct(-F.col("blacklisted_share"), -F.col("members"), "community_id"),
        )
    )
    ranked = with_row_number(communities, [], ["order"], "risk_rank").drop("order")
    return skew_join(members.select("party_id", "group"), ranked, ["group"]).drop(
        "group"
    )


def louvain_communities(edges: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Assign each `node` of a weighted graph to a `group`, ignoring edge direction.

    At each level, nodes move to the neighbouring group with the highest modularity gain, and the groups become the
    nodes of the next level. Modularity discounts the edges expected by chance between high-degree nodes, so the graph
    doesn't collapse into one community around a hub. A level ends when another iteration would gain less than
    `tolerance`, and levels are added until no nodes merge.
    """
    total_strength = 2 * (edges.agg(F.sum("weight")).first()[0] or 1)
    levels, iteration_counter = [], count()
    with Scratch(edges.sparkSession) as edge_scratch, Scratch(
        edges.sparkSession
    ) as level_scratch:
        while True:
            levels.append(
                _move_nodes(
                    edges, total_strength, tolerance, iteration_counter, level_scratch
                )
            )
            node_count, group_count = (
                levels[-1].agg(F.count("*"), F.count_distinct("group")).first()
            )
            log.info(
                "level %d: %d nodes form %d groups",
                len(levels),
                node_count,
                group_count,
            )
            if group_count == node_count:
                return flatten_group_hierarchy(levels)
            contracted_edges = (
                relabel_endpoints(edges, levels[-1])
                .groupBy(*canonical_endpoints())
                .agg(F.sum("weight").alias("weight"))
            )
            edges = edge_scratch.advance(contracted_edges)


def _move_nodes(
    edges: DataFrame,
    total_strength: int,
    tolerance: float,
    iteration_counter: Iterator[int],
    level_scratch: Scratch,
) -> DataFrame:
    """Run the local moving phase for one level. Self-loops in `edges` hold the previous level's intra-group weight.

    A node's `strength` is its weighted degree, and a group's `volume` is the total strength of its nodes. Simultaneous
    moves can conflict, so the move probability is halved whenever an iteration fails to beat the best modularity so far.
    """
    symmetric_edges = add_reverse_edges(edges).drop("forward")
    degree_aggs = F.sum("weight").cast("double").alias("strength"), F.count_if(
        ~is_self_loop()
    ).alias("degree")
    nodes = level_scratch.keep(
        symmetric_edges.groupBy(F.col("src").alias("node"))
        .agg(*degree_aggs)
        .filter(F.col("degree") > 0)
    )
    neighbour_edges = skew_join(
        symmetric_edges.filter(~is_self_loop()),
        nodes.selectExpr("node AS dst", "strength"),
        ["dst"],
    )
    # Zero-weight self-loops ensure that each node also receives a message with its own group.
    self_loops = nodes.selectExpr(
        "node AS src", "node AS dst", "0 AS weight", "strength"
    )
    move_probability = MOVE_PROBABILITY
    best_fit = -math.inf
    with EdgeBlocks(
        neighbour_edges.unionByName(self_loops), nodes
    ) as edge_blocks, Scratch(edges.sparkSession) as scratch:
        state = nodes.withColumns({"group": F.col("node"), "volume": F.col("strength")})
        while True:
            iteration = F.lit(next(iteration_counter))
            message_batches = edge_blocks.send(state.select("node", "group", "volume"))
            batch_gains = (
                _compute_modularity_gains(batch, total_strength, iteration)
                for batch in message_batches
            )
            candidate_moves = scratch.advance(
                reduce(DataFrame.unionByName, batch_gains)
            )
            fit, gain = candidate_moves.agg(
                F.zeroifnull(F.sum("fit")), F.zeroifnull(F.sum("gain"))
            ).first()
            move_probability, best_fit = (
                move_probability if fit > best_fit else move_probability / 2
            ), max(fit, best_fit)
            if move_probability * 2 * gain / total_strength < tolerance:
                return level_scratch.keep(candidate_moves.select("node", "group"))
            next_group = F.when(
                _deterministic_random(iteration, "node") < move_probability,
                F.col("best"),
            ).otherwise(F.col("group"))
            assignments = candidate_moves.select(
                "node", "strength", next_group.alias("group")
            )
            state = skew_join(
                assignments,
                assignments.groupBy("group").agg(F.sum("strength").alias("volume")),
                ["group"],
            )


def _compute_modularity_gains(
    messages: DataFrame, total_strength: int, iteration: Column
) -> DataFrame:
    """Compute each node's `fit` in its `group`, and the `gain` if it alone moved to the `best` neighbouring group.

    Up to an additive constant, the `fit` values sum to modularity times the total strength.
    """
    candidate_groups = messages.groupBy(BLOCK, F.col("dst").alias("node"), "group").agg(
        F.sum("weight").alias("weight"),
        F.max("volume").alias("volume"),
        F.max("strength").alias("strength"),
        F.bool_or(is_self_loop()).alias("is_own"),
    )
    volume_excluding_node = F.col("volume") - F.when(
        F.col("is_own"), F.col("strength")
    ).otherwise(0)
    fit = F.col("weight") - F.col("strength") * volume_excluding_node / total_strength
    tiebreaker = F.when(F.col("is_own"), 1).otherwise(
        _deterministic_random(iteration, "group")
    )
    return candidate_groups.groupBy(BLOCK, "node").agg(
        F.max("strength").alias("strength"),
        F.max_by("group", "is_own").alias("group"),
        F.max_by(fit, "is_own").alias("fit"),
        F.max_by("group", fit + TIE_TOLERANCE * tiebreaker).alias("best"),
        (F.max(fit) - F.max_by(fit, "is_own")).alias("gain"),
    )


def _deterministic_random(*cols: Column | str) -> Column:
    """Hash the columns to a pseudorandom number between 0 and 1 that is stable across task retries."""
    return F.xxhash64(*cols) / 2.0**64 + 0.5
