"""Mapping between party ids and integer node ids.

The analyses join and aggregate the same edges many times. Integers produce less shuffle data than strings, and Spark
computes their minimum with a hash aggregate, whereas strings need a sort aggregate.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.graph.edges import (
    ENDPOINT_COLUMNS,
    join_node_attribute,
    relabel_endpoints,
)
from paysieve.plans.joins import skew_join
from paysieve.plans.scratch import Scratch, materialize


@dataclass(frozen=True)
class Graph:
    """A graph with `edges` between integer nodes. `parties` maps each `node` to its `party_id` and `degree`.

    Node ids preserve the sort order of party ids, so the smallest node in a set has the smallest party id.
    """

    parties: DataFrame
    edges: DataFrame

    @classmethod
    def of(cls, edges: DataFrame) -> Self:
        """Assign node ids and materialize a graph from edges whose `src` and `dst` are party ids."""
        with Scratch(edges.sparkSession) as scratch:
            edges = scratch.keep(edges)
            endpoints = edges.select(
                F.explode(F.array(*ENDPOINT_COLUMNS)).alias("party_id")
            )
            sorted_parties = (
                endpoints.groupBy("party_id")
                .agg(F.count("*").alias("degree"))
                .orderBy("party_id")
            )
            parties = materialize(
                sorted_parties.withColumn("node", F.monotonically_increasing_id())
            )
            return cls(
                parties,
                materialize(
                    relabel_endpoints(edges, parties.select("party_id", "node"))
                ),
            )

    def locate(self, payments: DataFrame) -> DataFrame:
        """Add each payment's sender and receiver node ids as `src` and `dst`; null for parties not in the graph."""
        with_endpoints = payments.withColumns(
            {"src": F.col("from_party_id"), "dst": F.col("to_party_id")}
        )
        return relabel_endpoints(
            with_endpoints, self.parties.select("party_id", "node")
        )

    def identify(
        self, df: DataFrame, node_col: str = "node", party_id_col: str = "party_id"
    ) -> DataFrame:
        """Replace a column of node ids with the corresponding party ids."""
        joined = skew_join(
            df,
            self.parties.selectExpr(
                f"node AS {node_col}", f"party_id AS {party_id_col}"
            ),
            [node_col],
        )
        return joined.select(
            *(party_id_col if name == node_col else name for name in df.columns)
        )

    def by_degree(self, pairs: DataFrame, *extra_cols: Column) -> DataFrame:
        """Add each pair's lower-degree node as `minor` and the other as `major`, breaking ties by node id.

        `extra_cols` may reference `src_degree` and `dst_degree`.
        """
        src, dst = (
            F.struct(
                F.col(f"{endpoint}_degree").alias("degree"),
                F.col(endpoint).alias("node"),
            )
            for endpoint in ENDPOINT_COLUMNS
        )
        ordered_endpoints = F.least(src, dst)["node"].alias("minor"), F.greatest(
            src, dst
        )["node"].alias("major")
        return join_node_attribute(pairs, self.parties, "degree").select(
            *pairs.columns, *ordered_endpoints, *extra_cols
        )
