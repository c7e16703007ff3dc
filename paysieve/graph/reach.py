"""Blacklist distance, reachability and exposure in the payment graph."""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.times import DAY, timestamp_literal
from paysieve.graph.edges import (
    ENDPOINT_COLUMNS,
    join_node_attribute,
    add_reverse_edges,
    undirected_edges,
    transfers,
)
from paysieve.graph.iteration import (
    Adjacency,
    group_by_receiver,
    own_state_value,
    propagate_minimum,
)
from paysieve.graph.numbering import Graph
from paysieve.operators.stats import with_blacklist_flag
from paysieve.plans.scratch import Scratch, materialize_summary

compute_blacklist_distance = 5


def blacklist_distance(tx: DataFrame, stats: DataFrame) -> DataFrame:
    """Return each party's minimum `hops` to a blacklisted party and the smallest such `nearest_id`; null if unreachable."""
    graph = Graph.of(undirected_edges(tx))
    blacklisted_parties = graph.parties.join(
        stats.filter("blacklisted"), "party_id", "left_semi"
    )
    # Multi-source BFS: the first blacklisted parties to reach a node are the nearest ones.
    distances = propagate_minimum(
        add_reverse_edges(graph.edges).select(*ENDPOINT_COLUMNS),
        blacklisted_parties.selectExpr("node", "0 AS hops", "node AS nearest"),
        can_improve=F.isnull("hops"),
        hops=F.coalesce(own_state_value("hops"), F.min("hops") + 1),
        nearest=F.coalesce(own_state_value("nearest"), F.min("nearest")),
    )
    all_parties = graph.parties.join(
        graph.identify(distances, "nearest", "nearest_id"), "node", "left"
    )
    return all_parties.select("party_id", "hops", "nearest_id")


def trace_onward_payments(tx: DataFrame, stats: DataFrame) -> DataFrame:
    """Whom money from blacklisted senders could have reached, forward in time: when first, and through whom."""
    graph = Graph.of(transfers(tx))
    blacklisted_senders = graph.parties.join(
        stats.filter((F.col("role") == "from") & F.col("blacklisted")),
        "party_id",
        "left_semi",
    )
    before_all_payments = timestamp_literal(datetime.min) - F.lit(DAY)
    paid_at = F.col("tx_dt")
    reached_at = F.col("reached_at")
    arrival_times = propagate_minimum(
        graph.edges,
        blacklisted_senders.select("node", before_all_payments.alias("reached_at")),
        can_improve=reached_at.isNull() | (paid_at < reached_at),
        reached_at=F.least(
            own_state_value("reached_at"), F.min(F.when(paid_at > reached_at, paid_at))
        ),
    )
    predecessors = (
        join_node_attribute(graph.edges, arrival_times, "reached_at")
        .filter(
            (paid_at > F.col("src_reached_at")) & (paid_at == F.col("dst_reached_at"))
        )
        .groupBy(F.col("dst").alias("node"), paid_at.alias("reached_at"))
        .agg(F.min("src").alias("via"))
    )
    return graph.identify(
        graph.identify(materialize_summary(predecessors), "via", "via_party_id")
    )


def compute_blacklist_exposure(
    tx: DataFrame, stats: DataFrame, decay: float = 0.5, tolerance: float = 1e-4
) -> DataFrame:
    """Compute each party's `exposure` and the `direct_share` of its payments that have a blacklisted counterparty.

    `exposure` is 1 for a blacklisted party. Otherwise it is `decay` times the mean exposure of the counterparties,
    weighted by payment count. Each superstep scales the error by `decay`, so the number of steps is known in advance.
    """
    num_steps = max(1, math.ceil(math.log(tolerance, decay)) - 1)
    mean_exposure = F.sum(F.col("exposure") * F.col("weight")) / F.sum("weight")
    state_aggs = (
        own_state_value("blacklisted").alias("blacklisted"),
        F.coalesce(own_state_value("direct_share"), mean_exposure).alias(
            "direct_share"
        ),
        F.when(own_state_value("blacklisted"), 1.0)
        .otherwise(decay * mean_exposure)
        .alias("exposure"),
    )
    graph = Graph.of(undirected_edges(tx))
    state = with_blacklist_flag(graph.parties, stats).selectExpr(
        "node",
        "blacklisted",
        "CAST(NULL AS double) AS direct_share",
        "CAST(blacklisted AS double) AS exposure",
    )
    scratch = Scratch(tx.sparkSession)
    with Adjacency(add_reverse_edges(graph.edges).drop("forward")) as adjacency:
        for steps_left in reversed(range(num_steps)):
            state = group_by_receiver(adjacency.send(state)).agg(*state_aggs)
            if steps_left % compute_blacklist_distance == 0:
                state = scratch.advance(state)
    return graph.identify(state)
