"""Direct links and common neighbours between the parties of an incoming payment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.graph.edges import (
    ENDPOINT_COLUMNS,
    add_reverse_edges,
    is_self_loop,
    undirected_edges,
)
from paysieve.graph.numbering import Graph
from paysieve.operators.parsing import parse_valid_payments
from paysieve.plans.joins import fan_out_join, skew_join, clustered_join
from paysieve.plans.scratch import Scratch, materialize, materialize_summary


def compute_link_features(
    pairs: DataFrame, graph: Graph, edges: DataFrame, strengths: DataFrame | None = None
) -> DataFrame:
    """Compute link features for pairs of distinct nodes, given a weighted edge from each node to each neighbour.

    `direct` is whether `src` and `dst` are adjacent, and `shared_cnt` counts their common neighbours. `shared_weight`
    sums the product of the two edge weights leading to each common neighbour. If `strengths` is given, each product is
    divided by that `node`'s `strength`. The result has each pair in both directions, and omits pairs with neither a
    direct edge nor a common neighbour.

    Each distinct pair is evaluated once, by looking up the neighbours of its lower-degree node among the edges of the
    other. The cost of a pair that includes a hub therefore depends only on the smaller degree.
    """
    minor_edges, major_edges = (
        edges.selectExpr(
            f"src AS {endpoint}", "dst AS neighbour", f"weight AS {endpoint}_weight"
        )
        for endpoint in ("minor", "major")
    )
    if strengths is not None:
        major_edges = skew_join(
            major_edges,
            strengths.selectExpr("node AS neighbour", "strength"),
            ["neighbour"],
        )
        major_edges = major_edges.selectExpr(
            "major", "neighbour", "major_weight / strength AS major_weight"
        )
    degrees = graph.parties.select("node", "degree")
    is_direct = F.col("neighbour") == F.col("major")
    with Scratch(pairs.sparkSession) as scratch:
        min_degree = F.least("src_degree", "dst_degree").alias("load")
        distinct_pairs = scratch.keep(
            graph.by_degree(
                pairs.select(*ENDPOINT_COLUMNS).filter(~is_self_loop()), min_degree
            )
            .drop(*ENDPOINT_COLUMNS)
            .distinct()
        )
        candidates = fan_out_join(
            minor_edges, distinct_pairs.drop("load"), ["minor"], sizes=degrees
        )
        features = (
            clustered_join(
                candidates,
                major_edges,
                "major",
                "neighbour",
                distinct_pairs.select("major", "load").union(degrees),
            )
            .filter(is_direct | F.col("major_weight").isNotNull())
            .groupBy(F.col("minor").alias("src"), F.col("major").alias("dst"))
            .agg(
                F.bool_or(is_direct).alias("direct"),
                F.count("major_weight").alias("shared_cnt"),
                F.sum(
                    F.col("minor_weight").cast("double") * F.col("major_weight")
                ).alias("shared_weight"),
            )
        )
        return add_reverse_edges(materialize(features)).drop("forward")


def classify_party_relations(messages: DataFrame, tx: DataFrame) -> DataFrame:
    """Return each valid message's `relation` (self, direct, mutual or stranger) and its shared counterparty count."""
    graph = Graph.of(undirected_edges(tx))
    payments = materialize_summary(
        parse_valid_payments(messages).select("msg_id", "from_party_id", "to_party_id")
    )
    is_self_payment = (F.col("from_party_id") == F.col("to_party_id")).alias("to_self")
    pairs = materialize(
        graph.locate(payments).select("msg_id", *ENDPOINT_COLUMNS, is_self_payment)
    )
    relation = (
        F.when(F.col("to_self"), "self")
        .when(F.col("direct"), "direct")
        .when(F.col("shared_cnt") > 0, "mutual")
        .otherwise("stranger")
    )
    enriched = skew_join(
        pairs,
        compute_link_features(pairs, graph, add_reverse_edges(graph.edges)),
        ENDPOINT_COLUMNS,
    ).fillna({"shared_cnt": 0})
    return enriched.select("msg_id", relation.alias("relation"), "shared_cnt")
