"""PageRank over the payment graph.

The mass of dangling nodes (parties that never send) is redistributed uniformly, like the teleport term, so it only
scales the solution. The iteration therefore solves `mass = 1 + damping * received mass`, which needs no global sum
between supersteps, and normalizes at the end.

Supersteps run in batches. The error remaining after a batch is that batch's delta, propagated through all later
batches. The solution is the first batch's delta, `base`, propagated in the same way. So if no node's delta exceeds some
fraction of its base, no node's relative error exceeds that fraction.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.graph.edges import ENDPOINT_COLUMNS, directed_edges
from paysieve.graph.iteration import Adjacency, group_by_receiver
from paysieve.graph.numbering import Graph
from paysieve.plans.joins import skew_join
from paysieve.plans.scratch import Scratch

# Each batch runs enough supersteps to reduce the error to this fraction. Below 0.5, over-relaxation can't diverge.
DECAY_PER_RUN = 0.4


def payment_rank(
    tx: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each party's PageRank `score`, weighted by payment count, to a relative error of at most `tolerance`."""
    steps_per_batch = math.ceil(math.log(DECAY_PER_RUN, damping))
    decay = damping**steps_per_batch
    delta = F.col("mass") - F.col("start")
    next_mass = (
        1 + F.coalesce(F.sum(F.col("mass") * F.col("share")), F.lit(0.0))
    ).alias("mass")
    # Over-relaxation: starting each batch slightly beyond the previous result saves about a third of the batches.
    next_start = F.col("mass") + delta * decay / (2 - decay)

    graph = Graph.of(directed_edges(tx))
    state = graph.parties.selectExpr(
        "node", "0D AS start", "CAST(NULL AS double) AS base"
    )
    scratch = Scratch(tx.sparkSession)
    with Adjacency(_shares(graph.edges, damping)) as adjacency:
        while True:
            masses = state.selectExpr("node", "start AS mass")
            for _ in range(steps_per_batch):
                masses = group_by_receiver(adjacency.send(masses)).agg(next_mass)
            state = scratch.advance(
                state.join(masses, "node").withColumn(
                    "base", F.coalesce("base", "mass")
                )
            )
            total_mass, total_delta, mass_error = state.agg(
                F.sum("mass"), F.sum(F.abs(delta)), F.max(F.abs(delta) / F.col("base"))
            ).first()
            if (
                total_mass is None
                or (1 + mass_error)
                * (1 + total_delta / total_mass * decay / (1 - decay))
                <= 1 + tolerance
            ):
                return graph.identify(
                    state.select("node", (F.col("mass") / total_mass).alias("score"))
                )
            state = state.select("node", next_start.alias("start"), "base")


def _shares(edges: DataFrame, damping: float) -> DataFrame:
    """Compute each edge's `share` of its sender's mass: its transition probability times `damping`."""
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("sent"))
    return skew_join(edges, out_weights, ["src"]).select(
        *ENDPOINT_COLUMNS, (damping * F.col("weight") / F.col("sent")).alias("share")
    )
