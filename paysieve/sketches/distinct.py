"""Approximate distinct counts from HyperLogLog sketches, whose size doesn't grow with the number of parties."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.times import day_of
from paysieve.operators.activity import (
    COUNTERPARTY_COLUMNS,
    PARTY_KEY,
    has_distinct_parties,
    explode_by_role,
)
from paysieve.sources.tables import TX, Table
from paysieve.sources.warehouse import Warehouse

# A sketch has 2 ** bits one-byte registers and a standard error of 1.04 / sqrt(registers): 0.8% and 1.1% respectively.
DAILY_SKETCH_BITS = 14
PARTY_SKETCH_BITS = 13

DAILY_PARTY_SKETCHES = Table(
    "daily_party_sketches", "day date, tx_cnt bigint, senders binary, receivers binary"
)


def daily_sketches(tx: DataFrame) -> DataFrame:
    """Return the payment count and sender and receiver sketches for each active day. The sketches ignore empty ids."""
    by_day = tx.filter(F.col("tx_dt").isNotNull()).groupBy(day_of("tx_dt").alias("day"))
    return by_day.agg(
        F.count("*").alias("tx_cnt"),
        F.hll_sketch_agg("from_party_id", DAILY_SKETCH_BITS).alias("senders"),
        F.hll_sketch_agg("to_party_id", DAILY_SKETCH_BITS).alias("receivers"),
    )


def refresh_daily_sketches(warehouse: Warehouse) -> DataFrame:
    """Rebuild the daily sketches table and return its rows."""
    with warehouse.transaction() as txn:
        return txn.replace(DAILY_PARTY_SKETCHES, daily_sketches(txn.read(TX)))


def active_parties(sketches: DataFrame) -> DataFrame:
    """Estimate distinct senders, receivers and parties per day, plus trailing 7-day and cumulative party counts."""
    # An unpartitioned window is fine here: there is only one row per calendar day.
    day_window = Window.orderBy(F.unix_date("day"))
    party_sketch = F.hll_union("senders", "receivers")
    return sketches.select(
        "day",
        "tx_cnt",
        _estimate_distinct(F.col("senders")).alias("senders"),
        _estimate_distinct(F.col("receivers")).alias("receivers"),
        _estimate_distinct(party_sketch).alias("parties"),
        _estimate_distinct(
            F.hll_union_agg(party_sketch).over(day_window.rangeBetween(-6, 0))
        ).alias("week_parties"),
        _estimate_distinct(F.hll_union_agg(party_sketch).over(day_window)).alias(
            "total_parties"
        ),
    )


def parties_between(sketches: DataFrame, start_date: date, end_date: date) -> int:
    """Estimate distinct parties from `start_date` to `end_date` inclusive, using only the daily sketches."""
    in_range = sketches.filter(F.col("day").between(start_date, end_date))
    return in_range.agg(
        _estimate_distinct(F.hll_union_agg(F.hll_union("senders", "receivers")))
    ).first()[0]


def counterparty_counts(tx: DataFrame) -> DataFrame:
    """Count payments and estimate distinct counterparties per role and party, excluding self-payments."""
    by_party = explode_by_role(
        tx.filter(has_distinct_parties()), counterparty=COUNTERPARTY_COLUMNS
    ).groupBy(*PARTY_KEY)
    estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg("counterparty", PARTY_SKETCH_BITS)
    )
    return by_party.agg(
        F.count("*").alias("tx_cnt"),
        F.least(estimate, F.count("*")).alias("counterparties"),
    )


def _estimate_distinct(sketch: Column) -> Column:
    """Estimate cardinality, first merging the sketch with itself so the result doesn't depend on update order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
