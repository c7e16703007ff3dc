"""Retention and deduplication of stored transactions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.text import is_non_empty
from paysieve.functions.times import SECOND, timestamp_literal
from paysieve.operators.activity import is_denied

PAYMENT_KEY = ["tx_dt", "from_party_id", "to_party_id"]


def expires_at() -> Column:
    """Return a transaction's expiry timestamp, or null if it has no positive TTL."""
    return F.when(
        F.col("ttl_seconds") > 0,
        F.col("written_at") + F.col("ttl_seconds") * F.lit(SECOND),
    )


def is_expired(now: datetime) -> Column:
    """Return whether a transaction expired at or before `now`. May be null if its TTL is null."""
    # The first two predicates are pushed down to Parquet, which uses its statistics to skip files of non-expiring rows.
    return (
        (F.col("ttl_seconds") > 0)
        & (F.col("written_at") < timestamp_literal(now))
        & (expires_at() <= timestamp_literal(now))
    )


def deduplicate_payments(tx: DataFrame) -> DataFrame:
    """Keep each payment's earliest written row, adding `copies` (row count) and `conflicting` (decisions differ).

    Rows are duplicates if their timestamp, sender and receiver match. Rows missing any of these are kept.
    """
    has_complete_key = (
        F.col("tx_dt").isNotNull()
        & is_non_empty("from_party_id")
        & is_non_empty("to_party_id")
    )
    order_cols = ["written_at", "tx_id"]
    other_cols = [name for name in tx.columns if name not in PAYMENT_KEY + order_cols]
    payments = tx.groupBy(*PAYMENT_KEY, F.when(~has_complete_key, F.col("tx_id"))).agg(
        F.min(F.struct(*order_cols, *other_cols)).alias("first"),
        F.count("*").alias("copies"),
        (F.bool_or(is_denied()) & ~F.bool_and(is_denied())).alias("conflicting"),
    )
    return payments.select(*PAYMENT_KEY, "first.*", "copies", "conflicting")
