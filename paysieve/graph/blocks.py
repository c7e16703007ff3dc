"""Edges partitioned by destination, for iterations in which a node compares the messages from all its neighbours.

These messages can't be combined map-side, so sending them through an `Adjacency` would shuffle every edge in every
iteration. Instead, nodes are hash-partitioned into blocks that hold their incoming edges, and only node state is
shuffled: once to each block that contains a neighbour.
"""

import math
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = "block"
# A task can aggregate this many edges in a few hundred megabytes of memory.
EDGES_PER_BLOCK = 1_000_000
# A node is high-degree (a hub) if its incoming edges exceed this fraction of the average block size.
HIGH_DEGREE_FRACTION = 0.25


class EdgeBlocks:
    """Edges from `src` to `dst`, partitioned by destination and cached. Use as a context manager.

    `degrees` holds each `node` and its in-degree, `degree`. Edges into high-degree nodes are partitioned by source
    instead. The edges must come from materialized tables so that partitions can be recomputed if an executor is lost.
    """

    def __init__(self, edges: DataFrame, degrees: DataFrame):
        num_edges = degrees.agg(F.zeroifnull(F.sum("degree"))).first()[0]
        self._count = max(
            edges.sparkSession.sparkContext.defaultParallelism,
            math.ceil(num_edges / EDGES_PER_BLOCK),
        )
        self._cached: list[DataFrame] = []
        # Safe to collect: there can be only a few high-degree nodes per block.
        hubs = (
            degrees.filter(
                F.col("degree") > HIGH_DEGREE_FRACTION * num_edges / self._count
            )
            .select("node")
            .collect()
        )
        dst_is_hub = F.col("dst").isin([row.node for row in hubs])
        bucketed = edges.filter(~dst_is_hub).withColumn(
            BLOCK, F.pmod(F.xxhash64("dst"), F.lit(self._count)).cast("int")
        )
        self._edges = self._cache(
            bucketed.repartitionById(self._count, BLOCK), "src", BLOCK
        )
        self._routes = self._cache(
            self._edges.select("src", BLOCK).distinct().repartition(self._count, "src"),
            "src",
        )
        self._busy_edges = (
            self._cache(edges.filter(dst_is_hub).repartition(self._count, "src"), "src")
            if hubs
            else None
        )

    def send(self, state: DataFrame) -> list[DataFrame]:
        """Return each edge with its `block` and its source `node`'s state, as DataFrames with disjoint destinations.

        All rows for a destination have the same block. Grouping by block and destination shuffles only the rows of
        high-degree nodes.
        """
        src_state = state.withColumnRenamed("node", "src").hint("merge")
        routed_state = self._routes.join(src_state, "src").repartitionById(
            self._count, BLOCK
        )
        message_dfs = [self._edges.join(routed_state.hint("merge"), ["src", BLOCK])]
        if self._busy_edges is not None:
            message_dfs.append(
                self._busy_edges.join(src_state, "src").withColumn(
                    BLOCK, F.lit(self._count)
                )
            )
        return message_dfs

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        while self._cached:
            self._cached.pop().unpersist()

    def _cache(self, df: DataFrame, *sort_cols: str) -> DataFrame:
        """Sort within partitions and cache eagerly, so that the planner knows the partitioning and sort order."""
        self._cached.append(df.sortWithinPartitions(*sort_cols).persist())
        self._cached[-1].count()
        return self._cached[-1]
