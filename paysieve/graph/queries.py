"""Entry points that run each graph analysis on the tables at a given location."""

from pyspark.sql import DataFrame, SparkSession

from paysieve.graph import (
    communities,
    components,
    edges,
    neighbours,
    rank,
    reach,
    rings,
)
from paysieve.sources.tables import TX, TX_MESSAGES
from paysieve.sources.warehouse import Warehouse, open_tables


def payment_graph_edges(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the edge table in a working copy and return it, with payment counts in both directions."""
    return edges.refresh_edges(Warehouse.working_copy(open_tables(spark, location), TX))


def payment_components(spark: SparkSession, location: str) -> DataFrame:
    """Find the connected components of the payment graph and count the blacklisted parties in each."""
    tables = open_tables(spark, location)
    return components.payment_components(tables.read(TX), tables.stats())


def payment_circuits(spark: SparkSession, location: str) -> DataFrame:
    """Find the strongly connected components, within which money can return to its sender."""
    return components.payment_circuits(open_tables(spark, location).read(TX))


def payment_communities(spark: SparkSession, location: str) -> DataFrame:
    """Detect communities of parties and rank them by their share of blacklisted members."""
    tables = open_tables(spark, location)
    return communities.payment_communities(tables.read(TX), tables.stats())


def payment_rank(spark: SparkSession, location: str) -> DataFrame:
    """Compute each party's PageRank in the payment graph."""
    return rank.payment_rank(open_tables(spark, location).read(TX))


def payment_rings(spark: SparkSession, location: str) -> DataFrame:
    """Find three-party payment cycles that complete within a day."""
    return rings.payment_rings(open_tables(spark, location).read(TX))


def blacklist_distance(spark: SparkSession, location: str) -> DataFrame:
    """Compute the number of hops from each party to the nearest blacklisted party."""
    tables = open_tables(spark, location)
    return reach.blacklist_distance(tables.read(TX), tables.stats())


def blacklist_exposure(spark: SparkSession, location: str) -> DataFrame:
    """Compute each party's direct and indirect exposure to blacklisted parties."""
    tables = open_tables(spark, location)
    return reach.compute_blacklist_exposure(tables.read(TX), tables.stats())


def trace_onward_payments(spark: SparkSession, location: str) -> DataFrame:
    """Where money from blacklisted senders could have gone."""
    tables = open_tables(spark, location)
    return reach.trace_onward_payments(tables.read(TX), tables.stats())


def screen_by_acquaintance(spark: SparkSession, location: str) -> DataFrame:
    """Classify each incoming payment by whether its parties have transacted before, share a counterparty or neither."""
    tables = open_tables(spark, location)
    return neighbours.classify_party_relations(
        tables.read(TX_MESSAGES), tables.read(TX)
    )
