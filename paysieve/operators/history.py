"""Reconstruct each party's blacklist status per active day, as if daily batches had run in order from empty stats.

When all parties use the default limits, the daily verdicts have a closed form. The full history can therefore be
computed with one aggregation and one window instead of one batch per day.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.rules import (
    Reentry,
    Rules,
    violates_acceleration_rule,
    violates_volume_rule,
)
from paysieve.operators.activity import party_day_window, with_previous_day


def with_rule_checks(counts: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add the previous active day and the flags `over_limit`, `accelerated` and `trips` (either) to daily counts."""
    checks = {
        "over_limit": violates_volume_rule(F.col("cnt"), rules.max_limit),
        "accelerated": violates_acceleration_rule(
            F.col("cnt"), F.col("prev_cnt"), rules.chg_limit
        ),
    }
    return (
        with_previous_day(counts)
        .withColumns(checks)
        .withColumn("trips", F.col("over_limit") | F.col("accelerated"))
    )


def blacklisted_after(reentry: Reentry) -> Column:
    """Return the party's blacklist flag after each day. Expects `with_rule_checks` output with a `day_number`."""
    if reentry == Reentry.STICKY:
        return F.bool_or("trips").over(party_day_window())
    if reentry == Reentry.SEQUENTIAL:
        return F.col("over_limit")
    # A day over the limit, or without acceleration, determines the flag regardless of prior state. Any other day
    # toggles it: a non-blacklisted party is blacklisted, and a blacklisted party is treated as new.
    is_anchor_day = F.col("over_limit") | ~F.col("accelerated")
    anchor = F.last(
        F.when(is_anchor_day, F.struct("day_number", "over_limit")), ignorenulls=True
    ).over(party_day_window())
    return anchor["over_limit"] != (
        (F.col("day_number") - anchor["day_number"]) % 2 == 1
    )


def daily_verdicts(counts: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add the rule checks, the party's `day_number` and the end-of-day `blacklisted` flag to daily counts."""
    checked_df = with_rule_checks(
        counts.withColumn("day_number", F.row_number().over(party_day_window())), rules
    )
    return checked_df.withColumn("blacklisted", blacklisted_after(rules.reentry))
