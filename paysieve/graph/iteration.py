"""Pregel-style message passing that propagates values along edges until convergence.

A superstep joins node state to the edges and aggregates by receiving node. Each node also has a self-loop that carries
its own state forward, so a superstep reads the previous state only once and several supersteps form one linear plan.
The state is checkpointed before each convergence check to truncate its lineage.
"""

import operator
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from paysieve.graph.edges import ENDPOINT_COLUMNS, is_self_loop
from paysieve.plans.joins import skew_join
from paysieve.plans.scratch import Scratch, materialize
from paysieve.plans.sizing import broadcast_threshold, input_bytes, shuffle_partitions
from paysieve.plans.skew import SALT_COLUMN, HotKeys

STEPS_PER_CHECK = 4

# Edges are rebroadcast for every convergence check, and a broadcast takes several times their on-disk size.
BROADCAST_COST = 8


class Adjacency:
    """Context manager that prepares edges from `src` to `dst` for repeated joins.

    The edges must come from a materialized table, so that partitions can be recomputed after an executor is lost.
    Unless they are small enough to broadcast, they are partitioned, sorted and cached, with hot keys salted across
    several tasks. A superstep then shuffles only the state and the pre-aggregated messages.
    """

    def __init__(self, edges: DataFrame):
        spark = edges.sparkSession
        edges_with_loops = edges.unionByName(
            distinct_nodes(edges).selectExpr("node AS src", "node AS dst"),
            allowMissingColumns=True,
        )
        self._scratch = Scratch(spark)
        self.is_broadcast = BROADCAST_COST * input_bytes(edges) <= broadcast_threshold(
            spark
        )
        if self.is_broadcast:
            self._routes = self._scratch.keep(edges_with_loops.hint("rebalance"))
        else:
            self._hot = HotKeys.find(edges, ["src"])
            join_keys = self._hot.salted("src")
            partitioned = self._hot.scatter(
                edges_with_loops, F.xxhash64(*edges.columns)
            ).repartition(shuffle_partitions(spark), *join_keys)
            self._routes = partitioned.sortWithinPartitions(*join_keys).persist()
            self._routes.count()

    def send(self, state: DataFrame) -> DataFrame:
        """Join each `node` in `state` to its outgoing edges, including its self-loop, giving one message per edge."""
        senders = state.withColumnRenamed("node", "src")
        if self.is_broadcast:
            return senders.join(F.broadcast(self._routes), "src")
        return (
            self._hot.replicate(senders)
            .join(self._routes, self._hot.salted("src"))
            .drop(SALT_COLUMN)
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._routes.unpersist()
        self._scratch.__exit__(*exc_info)


def distinct_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as a `node` column."""
    return edges.select(F.explode(F.array(*ENDPOINT_COLUMNS)).alias("node")).distinct()


def group_by_receiver(messages: DataFrame) -> GroupedData:
    """Group messages by the `node` that receives them."""
    return messages.groupBy(F.col("dst").alias("node"))


def own_state_value(name: str) -> Column:
    """Return an aggregate that reads a node's own value of a state column from its self-loop message."""
    return F.max(F.when(is_self_loop(), F.col(name)))


def propagate_minimum(
    edges: DataFrame, seeds: DataFrame, can_improve: Column, **update_exprs: Column
) -> DataFrame:
    """Propagate the seed values along the edges until convergence, and return each reached node's final values.

    `seeds` has a `node` column and one column per name in `update_exprs`. These expressions aggregate a node's messages:
    its own state and that of each neighbour that changed in the last superstep. Updates must be monotonic: a value may
    only decrease or replace a null.

    `can_improve` is a predicate on an edge's columns and its receiver's values, true if the edge could still change
    them. On a large graph, the other edges are pruned at each convergence check, so following a long path doesn't
    require many full scans.
    """
    has_changed = reduce(
        operator.or_,
        (
            ~expr.eqNullSafe(own_state_value(name))
            for name, expr in update_exprs.items()
        ),
    )
    state_aggs = [
        expr.alias(name)
        for name, expr in (update_exprs | {"changed": has_changed}).items()
    ]
    state = seeds.withColumn("changed", F.lit(True))
    with Scratch(edges.sparkSession) as state_scratch, Scratch(
        edges.sparkSession
    ) as edge_scratch:
        snapshots = [state]
        while True:
            with Adjacency(edges) as adjacency:
                state, converged = _run_supersteps(
                    adjacency, state, state_aggs, state_scratch
                )
                while adjacency.is_broadcast and not converged:
                    state, converged = _run_supersteps(
                        adjacency, state, state_aggs, state_scratch
                    )
            snapshots.append(state)
            if converged:
                states_by_node = reduce(DataFrame.unionByName, snapshots).groupBy(
                    "node"
                )
                return materialize(
                    states_by_node.agg(
                        *(F.min(name).alias(name) for name in update_exprs)
                    )
                )
            edges_with_state = skew_join(
                edges, state.withColumnRenamed("node", "dst"), ["dst"]
            )
            edges = edge_scratch.advance(
                edges_with_state.filter(can_improve).select(*edges.columns)
            )


def _run_supersteps(
    adjacency: Adjacency, state: DataFrame, state_aggs: list[Column], scratch: Scratch
) -> tuple[DataFrame, bool]:
    """Run `STEPS_PER_CHECK` supersteps, and return the checkpointed state and whether it has converged."""
    for _ in range(STEPS_PER_CHECK):
        state = group_by_receiver(
            adjacency.send(state).filter(F.col("changed") | is_self_loop())
        ).agg(*state_aggs)
    state = scratch.keep(state)
    return state, state.filter("changed").isEmpty()
