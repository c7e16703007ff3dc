"""Activity metrics per party and role.

Counts always use a plain aggregation, which Spark partially computes before the shuffle, so high-volume parties don't
cause skew. Window functions are applied only afterwards, when each party has at most one row per role and calendar day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paysieve.functions.text import is_non_empty
from paysieve.functions.times import day_of, start_of
from paysieve.sources.tables import ROLES

PARTY_KEY = ["role", "party_id"]
COUNTERPARTY_COLUMNS = ("to_party_id", "from_party_id")
PARTY_NAME_COLUMNS = ("from_party_name", "to_party_name")


def explode_by_role(
    payments: DataFrame,
    *shared_cols: Column | str,
    **role_cols: tuple[Column | str, Column | str],
) -> DataFrame:
    """Explode each payment into a sender row and a receiver row in one scan, dropping null or empty party ids.

    The output has `role`, `party_id`, the `shared_cols`, and one column per pair in `role_cols`, which takes the first
    value for the sender and the second for the receiver.
    """
    role_cols = {"party_id": ("from_party_id", "to_party_id"), **role_cols}

    def role_struct(index: int) -> Column:
        fields = (
            item
            for name, pair in role_cols.items()
            for item in (F.lit(name), pair[index])
        )
        return F.named_struct(F.lit("role"), F.lit(ROLES[index]), *fields)

    return payments.select(
        F.inline(F.array(role_struct(0), role_struct(1))), *shared_cols
    ).filter(is_non_empty("party_id"))


def has_distinct_parties() -> Column:
    """Return whether a payment's sender and receiver ids are both non-empty and different."""
    return (
        is_non_empty("from_party_id")
        & is_non_empty("to_party_id")
        & (F.col("from_party_id") != F.col("to_party_id"))
    )


def is_denied() -> Column:
    """Return the stored `denied` flag, treating null as approved."""
    return F.col("denied").eqNullSafe(True)


def is_after_midnight() -> Column:
    """Return whether a daily batch includes a payment. Both batch bounds are exclusive, so midnight is in no batch."""
    return F.col("tx_dt") > start_of(day_of("tx_dt"))


def time_span(time_col: Column | str = "tx_dt") -> tuple[Column, Column]:
    """Return the min and max aggregates of `time_col`, aliased `first_tx_dt` and `last_tx_dt`."""
    return F.min(time_col).alias("first_tx_dt"), F.max(time_col).alias("last_tx_dt")


def daily_counts(tx: DataFrame) -> DataFrame:
    """Count payments as `cnt` per role, party and calendar `day`, ignoring null timestamps."""
    party_tx = explode_by_role(
        tx.filter(F.col("tx_dt").isNotNull()), day_of("tx_dt").alias("day")
    )
    return party_tx.groupBy(*PARTY_KEY, "day").agg(F.count("*").alias("cnt"))


def batch_counts(tx: DataFrame) -> DataFrame:
    """Compute `daily_counts` excluding payments made exactly at midnight, to match the daily batches."""
    return daily_counts(tx.filter(is_after_midnight()))


def party_day_window() -> WindowSpec:
    """Return a window partitioned by role and party, and ordered by day."""
    return Window.partitionBy(*PARTY_KEY).orderBy("day")


def with_previous_day(counts: DataFrame) -> DataFrame:
    """Add `prev_day` and `prev_cnt` from the party's previous active day, regardless of the gap."""
    return counts.withColumns(
        {
            f"prev_{name}": F.lag(name).over(party_day_window())
            for name in ("day", "cnt")
        }
    )
