"""Entry points that build each sketch from the tables at a location and then query it."""

from pyspark.sql import DataFrame, SparkSession

from paysieve.operators.activity import explode_by_role
from paysieve.operators.parsing import parse_valid_payments
from paysieve.sketches import distinct, membership, quantiles
from paysieve.sources.tables import STATS, TX, TX_MESSAGES
from paysieve.sources.warehouse import Warehouse, open_tables


def approx_active_parties(spark: SparkSession, location: str) -> DataFrame:
    """Estimate daily senders, receivers and parties, plus trailing-week and total parties, from stored sketches."""
    warehouse = Warehouse.working_copy(open_tables(spark, location), TX)
    return distinct.active_parties(distinct.refresh_daily_sketches(warehouse))


def approx_counterparties(spark: SparkSession, location: str) -> DataFrame:
    """Estimate each party's number of distinct counterparties, as sender and as receiver."""
    return distinct.counterparty_counts(open_tables(spark, location).read(TX))


def approx_volume_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Return the daily median and tail quantiles of per-party payment volume."""
    return quantiles.volume_quantiles(open_tables(spark, location).read(TX))


def approx_party_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Check whether each party in the messages may be known and may be blacklisted, using a stored Bloom filter."""
    source = open_tables(spark, location)
    party_filter = membership.refresh_filter(
        Warehouse.working_copy(source, *STATS.values())
    )
    return membership.probe_filter(
        explode_by_role(parse_valid_payments(source.read(TX_MESSAGES))).distinct(),
        party_filter,
    )
