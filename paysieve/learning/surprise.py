"""Score payments by the surprisal of the receiver given the sender.

P(receiver | sender) is modelled as a mixture of five components:

- habit: a party the sender has paid before, weighted by payment count;
- payback: a party that has paid the sender;
- circle: a counterparty of one of the sender's counterparties;
- popularity: any party, weighted by the number of payments it receives;
- chance: any known party, or a new one, with uniform probability.

The mixture weights are fitted by expectation maximisation (EM), based on how well the earlier part of the history
predicts the later part.
"""

import logging
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.times import timestamp_literal
from paysieve.graph.edges import (
    ENDPOINT_COLUMNS,
    add_reverse_edges,
    directed_edges,
    canonical_endpoints,
)
from paysieve.graph.neighbours import compute_link_features
from paysieve.graph.numbering import Graph
from paysieve.operators.activity import has_distinct_parties
from paysieve.operators.parsing import parse_valid_payments
from paysieve.plans.joins import skew_join, skew_join_all
from paysieve.plans.literals import values_to_df
from paysieve.plans.scratch import Scratch, materialize, materialize_summary
from paysieve.sources.tables import TX, Table
from paysieve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MIXTURE_COMPONENTS = ("habit", "payback", "circle", "popularity", "chance")
HISTORY_FRACTION = 0.8
# EM converges when every weight changes by less than this in one iteration.
TOLERANCE = 1e-4

SURPRISE_MODEL = Table("surprise_model", "way string, weight double")


def train(warehouse: Warehouse, graph: Graph | None = None) -> dict[str, float]:
    """Fit the mixture weights on the stored payments, then save and return them.

    If `build_history_graph` has already been run on those payments, pass its result to avoid rebuilding the graph.
    """
    with warehouse.transaction() as txn:
        weights = fit_weights(graph or txn.read(TX))
        rows = (
            F.struct(F.lit(component).alias("way"), F.lit(weight).alias("weight"))
            for component, weight in weights.items()
        )
        txn.replace(
            SURPRISE_MODEL, values_to_df(txn.spark, "row", rows).select("row.*")
        )
    log.info("surprise model: %s", weights)
    return weights


def train_and_score(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Train on the stored payments, and score each valid message against them."""
    incoming = parse_valid_payments(messages).select(
        "msg_id", "from_party_id", "to_party_id"
    )
    graph = build_history_graph(warehouse.read(TX))
    return score_payments(incoming, graph, train(warehouse, graph))


def build_history_graph(tx: DataFrame) -> Graph:
    """Build a directed graph with each edge's payment count as `weight`, split by time into `earlier` and `later`.

    The graph is used for both training and scoring, and can replace the payments as any `history` argument.
    """
    payments = tx.filter(has_distinct_parties()).selectExpr(
        "from_party_id AS src", "to_party_id AS dst", "tx_dt"
    )
    cutoff = payments.agg(F.percentile_approx("tx_dt", HISTORY_FRACTION)).first()[0]
    is_held_out = F.col("tx_dt") > timestamp_literal(cutoff or datetime.max)
    count_aggs = (
        F.count("*").alias("weight"),
        F.count_if(~is_held_out).alias("earlier"),
        F.count_if(is_held_out).alias("later"),
    )
    return Graph.of(payments.groupBy(*ENDPOINT_COLUMNS).agg(*count_aggs))


def fit_weights(
    history: DataFrame | Graph, tolerance: float = TOLERANCE
) -> dict[str, float]:
    """Fit the mixture weights with EM, iterating until every weight changes by less than `tolerance`."""
    weights, likelihoods = dict.fromkeys(
        MIXTURE_COMPONENTS, 1 / len(MIXTURE_COMPONENTS)
    ), held_out_likelihoods(history)
    while True:
        prev_weights, weights = weights, run_em_step(weights, likelihoods)
        if (
            max(
                abs(weights[component] - prev_weights[component])
                for component in MIXTURE_COMPONENTS
            )
            < tolerance
        ):
            return weights


def held_out_likelihoods(history: DataFrame | Graph) -> DataFrame:
    """Return the held-out payment `count` per sender and receiver, with component likelihoods from earlier payments."""
    graph = history if isinstance(history, Graph) else build_history_graph(history)
    held_out_edges = graph.edges.filter(F.col("later") > 0).selectExpr(
        *ENDPOINT_COLUMNS, "later AS count"
    )
    train_edges = graph.edges.filter(F.col("earlier") > 0).selectExpr(
        *ENDPOINT_COLUMNS, "earlier AS weight"
    )
    return compute_likelihoods(held_out_edges, replace(graph, edges=train_edges))


def run_em_step(
    weights: Mapping[str, float], likelihoods: DataFrame
) -> dict[str, float]:
    """Run one EM iteration, with add-one smoothing so that no component gets zero weight."""
    weighted = likelihoods.withColumns(_weighted_likelihoods(weights)).withColumn(
        "scale", F.col("count") / sum(map(F.col, MIXTURE_COMPONENTS))
    )
    expected_counts = weighted.selectExpr(
        *(f"sum({component} * scale)" for component in MIXTURE_COMPONENTS)
    ).first()
    smoothed_counts = [1 + (expected_count or 0) for expected_count in expected_counts]
    return {
        component: count / sum(smoothed_counts)
        for component, count in zip(MIXTURE_COMPONENTS, smoothed_counts, strict=True)
    }


def score_payments(
    payments: DataFrame, history: DataFrame | Graph, weights: Mapping[str, float]
) -> DataFrame:
    """Add P(receiver | sender) as `probability`, its `surprise` in bits, and the top component as `explained_by`.

    Components for which a sender has no history are excluded from its mixture.
    """
    contributions = _weighted_likelihoods(weights)
    active_weight = sum(
        F.when(F.isnotnull(component), weights[component]).otherwise(0.0)
        for component in MIXTURE_COMPONENTS
    )
    probability = sum(contributions.values()) / active_weight
    top_component = F.greatest(
        *(
            F.struct(value.alias("part"), F.lit(component).alias("way"))
            for component, value in contributions.items()
        )
    )
    graph = history if isinstance(history, Graph) else Graph.of(directed_edges(history))
    with Scratch(payments.sparkSession) as scratch:
        likelihoods = compute_likelihoods(
            scratch.keep(graph.locate(materialize_summary(payments))), graph
        )
    return likelihoods.select(
        *payments.columns,
        probability.alias("probability"),
        F.log2(1 / probability).alias("surprise"),
        top_component["way"].alias("explained_by"),
    )


def compute_likelihoods(pairs: DataFrame, graph: Graph) -> DataFrame:
    """Replace `src` and `dst` with the receiver's probability under each component (null if it has no history)."""
    with Scratch(pairs.sparkSession) as scratch:
        pair_counts = scratch.keep(_aggregate_pair_counts(graph.edges))
        forward_count, reverse_count = _directional_counts(F.col("src") < F.col("dst"))
        symmetric_edges = add_reverse_edges(pair_counts).withColumn(
            "weight", F.col("up") + F.col("down")
        )
        totals = scratch.keep(
            symmetric_edges.groupBy("src").agg(
                F.sum(forward_count).alias("sent"),
                F.sum(reverse_count).alias("received"),
            )
        )
        num_parties, num_payments = totals.agg(F.count("*"), F.sum("sent")).first()
        weighted_degree = F.col("sent") + F.col("received")
        # A two-hop random walk from s via k to r has probability w(s,k) / W(s) * w(k,r) / W(k). Apart from W(s), this
        # is symmetric in s and r.
        link_features = compute_link_features(
            pairs,
            graph,
            symmetric_edges,
            totals.select(
                F.col("src").alias("node"), weighted_degree.alias("strength")
            ),
        )
        endpoint_renames = {"src": "low", "dst": "high"}
        pair_features = skew_join_all(
            pairs.withColumns(
                {
                    "low": F.least(*ENDPOINT_COLUMNS),
                    "high": F.greatest(*ENDPOINT_COLUMNS),
                }
            ),
            (totals, ["src"]),
            (totals.selectExpr("src AS dst", "received AS receiver_total"), ["dst"]),
            (pair_counts.withColumnsRenamed(endpoint_renames), ["low", "high"]),
            (
                link_features.filter(F.col("src") < F.col("dst")).withColumnsRenamed(
                    endpoint_renames
                ),
                ["low", "high"],
            ),
        ).fillna(0, ["up", "down", "shared_weight", "receiver_total"])
        likelihoods = pair_features.select(
            *pairs.drop(*ENDPOINT_COLUMNS).columns,
            F.try_divide(forward_count, "sent").alias("habit"),
            F.try_divide(reverse_count, "received").alias("payback"),
            (F.col("shared_weight") / weighted_degree).alias("circle"),
            (F.col("receiver_total") / F.lit(num_payments).cast("double")).alias(
                "popularity"
            ),
            F.lit(1 / (num_parties + 1)).alias("chance"),
        )
        return materialize(likelihoods)


def _aggregate_pair_counts(edges: DataFrame) -> DataFrame:
    """Return one row per undirected edge, lower node first, with payment counts `up` (low to high) and `down`."""
    is_ascending = F.col("src") < F.col("dst")
    up, down = (
        F.when(condition, F.col("weight")).otherwise(0)
        for condition in (is_ascending, ~is_ascending)
    )
    canonical_edges = edges.select(
        *canonical_endpoints(), up.alias("up"), down.alias("down")
    )
    return canonical_edges.groupBy(*ENDPOINT_COLUMNS).agg(
        F.sum("up").alias("up"), F.sum("down").alias("down")
    )


def _directional_counts(is_ascending: Column) -> tuple[Column, Column]:
    """Return a node pair's forward and reverse payment counts for the given direction."""
    up, down = F.col("up"), F.col("down")
    return F.when(is_ascending, up).otherwise(down), F.when(
        is_ascending, down
    ).otherwise(up)


def _weighted_likelihoods(weights: Mapping[str, float]) -> dict[str, Column]:
    return {
        component: F.coalesce(component, F.lit(0.0)) * weights[component]
        for component in MIXTURE_COMPONENTS
    }
