"""Entry points that train and apply each model, using a working copy of the tables at a given location."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from paysieve.learning import abuse, segments, surprise, trips, volumes
from paysieve.sources.tables import PARTY_REVIEWS, TX, TX_MESSAGES
from paysieve.sources.warehouse import Warehouse, open_tables

# Reviews and payments on or after these cutoffs are held out from training for evaluation.
REVIEWS_HELD_OUT_FROM = datetime(2023, 4, 24)
PAYMENTS_HELD_OUT_FROM = date(2023, 3, 29)


def learn_abuse_score(spark: SparkSession, location: str) -> DataFrame:
    """Return each party's abuse risk score, review label and held-out flag."""
    warehouse = Warehouse.working_copy(open_tables(spark, location), TX, PARTY_REVIEWS)
    abuse.train(warehouse, REVIEWS_HELD_OUT_FROM)
    return warehouse.read(abuse.ABUSE_SCORES)


def stream_model_scoring(spark: SparkSession, location: str) -> DataFrame:
    """Return each streamed payment with its sender's risk score, from a model trained before the stream starts."""
    tables = open_tables(spark, location)
    warehouse = Warehouse.working_copy(tables, TX, PARTY_REVIEWS)
    abuse.train(warehouse, REVIEWS_HELD_OUT_FROM)
    return abuse.RiskScoring(warehouse).replay(tables.read(TX_MESSAGES)).results()


def learn_trip_risk(spark: SparkSession, location: str) -> DataFrame:
    """Return each party's predicted risk of a rule violation in the held-out week, with the actual outcome."""
    warehouse = Warehouse.working_copy(open_tables(spark, location), TX)
    trips.forecast(warehouse, PAYMENTS_HELD_OUT_FROM)
    return warehouse.read(trips.TRIP_RISKS)


def learn_party_limits(spark: SparkSession, location: str) -> DataFrame:
    """Return a proposed daily limit per party and the number of held-out days that exceed it."""
    return volumes.propose_limits(
        Warehouse.working_copy(open_tables(spark, location), TX), PAYMENTS_HELD_OUT_FROM
    )


def learn_volume_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Return the days on which a party's payment count is much higher than expected."""
    return volumes.volume_anomalies(open_tables(spark, location).read(TX))


def learn_party_segments(spark: SparkSession, location: str) -> DataFrame:
    """Assign each party to one of five activity segments."""
    return segments.segment_parties(
        Warehouse.working_copy(open_tables(spark, location), TX)
    )


def learn_payment_surprise(spark: SparkSession, location: str) -> DataFrame:
    """Score each valid message with P(receiver | sender) and the corresponding surprisal in bits."""
    tables = open_tables(spark, location)
    return surprise.train_and_score(
        Warehouse.working_copy(tables, TX), tables.read(TX_MESSAGES)
    )
