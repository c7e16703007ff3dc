"""Edge lists of the payment graph, used by the graph analyses. All of them exclude self-payments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.operators.activity import has_distinct_parties, is_denied, time_span
from paysieve.plans.joins import skew_join_all
from paysieve.sources.tables import TX, Table
from paysieve.sources.warehouse import Warehouse

ENDPOINT_COLUMNS = ["src", "dst"]

PAYMENT_EDGES = Table(
    "payment_edges",
    "from_party_id string, to_party_id string, tx_cnt bigint, denied_cnt bigint, "
    "first_tx_dt timestamp_ntz, last_tx_dt timestamp_ntz, reverse_cnt bigint",
)


def payments(tx: DataFrame) -> DataFrame:
    """Return each payment between two different parties as an edge from `src` to `dst`."""
    return tx.filter(has_distinct_parties()).selectExpr(
        "from_party_id AS src", "to_party_id AS dst", "tx_dt", "denied"
    )


def transfers(tx: DataFrame) -> DataFrame:
    """Return the distinct (`src`, `dst`, `tx_dt`) rows of payments that have a timestamp and weren't denied."""
    return (
        payments(tx)
        .filter(~is_denied() & F.col("tx_dt").isNotNull())
        .select(*ENDPOINT_COLUMNS, "tx_dt")
        .distinct()
    )


def directed_edges(tx: DataFrame) -> DataFrame:
    """Return one edge per sender and receiver, with the payment count as its `weight`."""
    return payments(tx).groupBy(*ENDPOINT_COLUMNS).agg(F.count("*").alias("weight"))


def undirected_edges(tx: DataFrame) -> DataFrame:
    """Return one edge per party pair, smaller id first, with the payment count in both directions as its `weight`."""
    return (
        payments(tx).groupBy(*canonical_endpoints()).agg(F.count("*").alias("weight"))
    )


def canonical_endpoints() -> tuple[Column, Column]:
    """Return an edge's smaller endpoint as `src` and its larger one as `dst`."""
    return F.least(*ENDPOINT_COLUMNS).alias("src"), F.greatest(*ENDPOINT_COLUMNS).alias(
        "dst"
    )


def is_self_loop() -> Column:
    """Return whether an edge connects a node to itself."""
    return F.col("src") == F.col("dst")


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge and its reverse in a single scan, flagging the original as `forward`."""
    directions = (
        F.struct(
            F.col(src_col).alias("src"),
            F.col(dst_col).alias("dst"),
            F.lit(src_col == "src").alias("forward"),
        )
        for src_col, dst_col in (ENDPOINT_COLUMNS, reversed(ENDPOINT_COLUMNS))
    )
    return edges.select(
        F.inline(F.array(*directions)), *edges.drop(*ENDPOINT_COLUMNS).columns
    )


def join_node_attribute(edges: DataFrame, nodes: DataFrame, name: str) -> DataFrame:
    """Add `src_<name>` and `dst_<name>` from a table with one row per `node`; null for unmatched endpoints."""
    lookups = (
        (
            nodes.selectExpr(f"node AS {endpoint}", f"{name} AS {endpoint}_{name}"),
            [endpoint],
        )
        for endpoint in ENDPOINT_COLUMNS
    )
    return skew_join_all(edges, *lookups)


def relabel_endpoints(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel both endpoints using an (old label, new label) mapping table. Unmatched endpoints become null."""
    labelled = join_node_attribute(edges, mapping.toDF("node", "label"), "label")
    return labelled.withColumns(
        {endpoint: F.col(f"{endpoint}_label") for endpoint in ENDPOINT_COLUMNS}
    ).select(*edges.columns)


def build_edge_table(tx: DataFrame) -> DataFrame:
    """Compute each edge's payment counts, time range and reverse count. Both directions share one aggregation."""
    min_id = F.least(*ENDPOINT_COLUMNS)
    max_id = F.greatest(*ENDPOINT_COLUMNS)
    is_canonical = F.col("src") < F.col("dst")
    directions = (
        F.struct(
            sender.alias("from_party_id"),
            receiver.alias("to_party_id"),
            F.count_if(matches_direction).alias("tx_cnt"),
            F.count_if(matches_direction & F.col("denied")).alias("denied_cnt"),
            *time_span(F.when(matches_direction, F.col("tx_dt"))),
            F.count_if(~matches_direction).alias("reverse_cnt"),
        )
        for sender, receiver, matches_direction in (
            (min_id, max_id, is_canonical),
            (max_id, min_id, ~is_canonical),
        )
    )
    pairs = (
        payments(tx)
        .groupBy(min_id, max_id)
        .agg(F.array(*directions).alias("directions"))
    )
    return pairs.select(F.inline("directions")).filter(F.col("tx_cnt") > 0)


def refresh_edges(warehouse: Warehouse) -> DataFrame:
    """Rebuild the edge table and return it."""
    with warehouse.transaction() as txn:
        return txn.replace(PAYMENT_EDGES, build_edge_table(txn.read(TX)))
