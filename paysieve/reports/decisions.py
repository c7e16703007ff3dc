"""Reports on screening decisions and their impact on parties."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.reasons import is_blacklisted_in_reason
from paysieve.functions.times import day_of
from paysieve.operators.activity import (
    COUNTERPARTY_COLUMNS,
    PARTY_KEY,
    has_distinct_parties,
    explode_by_role,
    time_span,
)

# Indexed by Spark's grouping id for the cube over day and reason.
ROLLUP_LEVELS = ["day_reason", "day", "reason", "total"]


def decision_rollup(tx: DataFrame) -> DataFrame:
    """Aggregate decisions by day and reason, with subtotals for each and a grand total.

    `level` distinguishes subtotal and total rows from groups with a null key.
    """
    base_counts = tx.groupBy(day_of("tx_dt").alias("day"), "reason").agg(
        F.count("*").alias("tx_cnt"), F.count_if("denied").alias("denied_cnt")
    )
    cube_counts = base_counts.cube("day", "reason").agg(
        F.lit(ROLLUP_LEVELS)[F.grouping_id()].alias("level"),
        F.sum("tx_cnt").alias("tx_cnt"),
        F.sum("denied_cnt").alias("denied_cnt"),
    )
    return cube_counts.select(
        *("level", "day", "reason", "tx_cnt"),
        (F.col("tx_cnt") - F.col("denied_cnt")).alias("approved_cnt"),
        "denied_cnt",
        (F.col("denied_cnt") / F.col("tx_cnt")).alias("denial_rate"),
    )


def denial_impact(tx: DataFrame, stats: DataFrame) -> DataFrame:
    """Return the denial count, counterparty count and current blacklist status of each party that caused denials."""
    counterparty_ids = tuple(
        F.when(has_distinct_parties(), F.col(name)) for name in COUNTERPARTY_COLUMNS
    )
    impact = (
        explode_by_role(
            tx.filter("denied"),
            "tx_dt",
            counterparty=counterparty_ids,
            blamed=(is_blacklisted_in_reason("from"), is_blacklisted_in_reason("to")),
        )
        .filter("blamed")
        .groupBy(*PARTY_KEY)
        .agg(
            F.count("*").alias("denied_cnt"),
            F.count_distinct("counterparty").alias("counterparties"),
            *time_span(),
        )
    )
    blacklisted = stats.filter("blacklisted").select(
        *PARTY_KEY, F.lit(True).alias("still_blacklisted")
    )
    return impact.join(blacklisted, PARTY_KEY, "left").fillna(
        {"still_blacklisted": False}
    )
