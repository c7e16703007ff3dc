"""Reports on limit breaches that a daily batch check misses or detects late."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.rules import Rules
from paysieve.functions.times import (
    DAY,
    day_of,
    interval_to_seconds,
    start_of,
    time_of_day,
    floor_divide_interval,
)
from paysieve.operators.activity import (
    PARTY_KEY,
    explode_by_role,
    daily_counts,
    is_denied,
)
from paysieve.operators.stats import get_limit_overrides
from paysieve.plans.joins import skew_join
from paysieve.plans.literals import values_to_df
from paysieve.plans.ordered import with_row_number, running_sum
from paysieve.plans.scratch import materialize_summary
from paysieve.sources.tables import ROLES

_PARTY_DAY = [*PARTY_KEY, "day"]
_MINUTE = timedelta(minutes=1)


def leaked_payments(
    tx: DataFrame, stats: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Return payments that weren't denied even though a party had already reached its own daily limit."""
    # Each party has at most one row per day here, so this join needs no skew handling.
    party_days = (
        daily_counts(tx)
        .join(get_limit_overrides(stats, rules), PARTY_KEY, "left")
        .fillna({"max_limit": rules.max_limit})
    )
    over_limit = _payments_over_limit(tx, party_days)
    return over_limit.filter(~is_denied()).select(
        "tx_id", *PARTY_KEY, "tx_dt", "ordinal", "max_limit"
    )


def batch_frequency_sweep(
    tx: DataFrame,
    interval_minutes: Sequence[int] = (5, 60, 360, 1440),
    rules: Rules = Rules(),
) -> DataFrame:
    """Report breaches, over-limit payments before detection and mean detection delay per role and batch interval.

    A breach is detected by the first batch run after it. Runs are scheduled at multiples of the interval from midnight.
    """
    over_limit = _payments_over_limit(
        tx, daily_counts(tx).withColumn("max_limit", F.lit(rules.max_limit))
    )
    # Bucket by the GCD of the intervals. No run falls inside a bucket, so its payments can be pre-aggregated.
    time_bucket = floor_divide_interval(
        time_of_day("tx_dt"), math.gcd(*interval_minutes) * _MINUTE
    )
    bucket_counts = (
        over_limit.groupBy(*_PARTY_DAY, time_bucket)
        .agg(F.count("*").alias("cnt"), F.min("tx_dt").alias("first_tx_dt"))
        .withColumn(
            "breached_at", F.min("first_tx_dt").over(Window.partitionBy(*_PARTY_DAY))
        )
        .unionByName(
            values_to_df(tx.sparkSession, "role", ROLES), allowMissingColumns=True
        )
        .withColumn("interval_minutes", F.explode(F.lit(list(interval_minutes))))
    )
    interval = F.col("interval_minutes") * F.lit(_MINUTE)
    detected_at = (
        start_of("day")
        + (floor_divide_interval(time_of_day("breached_at"), interval) + 1) * interval
    )
    delay = F.when(
        F.col("first_tx_dt") == F.col("breached_at"),
        interval_to_seconds(detected_at - F.col("breached_at")),
    )
    return bucket_counts.groupBy("role", "interval_minutes").agg(
        F.count(delay).alias("breaches"),
        F.sum(
            F.when(F.col("first_tx_dt") < detected_at, F.col("cnt")).otherwise(0)
        ).alias("leaked_cnt"),
        F.avg(delay).alias("mean_delay_seconds"),
    )


def rolling_day_breaches(tx: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return parties that exceed the limit in any rolling 24-hour window.

    `evaded` is true if the party never exceeded the limit on a calendar day. The rolling count is a running sum of
    deltas: +1 at each payment's timestamp and -1 a day later.
    """
    aggregations = F.max("cnt").alias("max_day_cnt"), F.sum("cnt").alias("cnt")
    party_totals = materialize_summary(
        daily_counts(tx).groupBy(*PARTY_KEY).agg(*aggregations)
    )
    # A 24-hour window spans at most two calendar days, so nearly all parties can be pruned before sorting.
    candidates = materialize_summary(
        party_totals.filter(2 * F.col("max_day_cnt") > rules.max_limit)
    )
    payments_by_role = explode_by_role(tx.filter(F.col("tx_dt").isNotNull()), "tx_dt")
    payments = skew_join(
        payments_by_role,
        candidates,
        PARTY_KEY,
        "inner",
        keys_from=party_totals,
        weight=F.col("cnt"),
    )
    increment = F.struct(F.col("tx_dt").alias("at"), F.lit(1).alias("change"))
    decrement = F.struct(
        (F.col("tx_dt") + F.lit(DAY)).alias("at"), F.lit(-1).alias("change")
    )
    deltas = materialize_summary(
        payments.select(*candidates.columns, F.inline(F.array(increment, decrement)))
        .groupBy(*candidates.columns, "at")
        .agg(F.sum("change").alias("change"))
    )
    peaks = (
        running_sum(deltas, PARTY_KEY, ["at"], F.col("change"), "rolling")
        .groupBy(*PARTY_KEY)
        .agg(
            F.max("rolling").alias("peak_cnt"),
            F.min_by("at", F.struct(-F.col("rolling"), "at")).alias("peak_at"),
            F.max("max_day_cnt").alias("max_day_cnt"),
        )
    )
    evaded = F.col("max_day_cnt") <= rules.max_limit
    return peaks.filter(F.col("peak_cnt") > rules.max_limit).withColumn(
        "evaded", evaded
    )


def _payments_over_limit(tx: DataFrame, party_days: DataFrame) -> DataFrame:
    """Return payments whose `ordinal` within a party's day exceeds `max_limit`. Only days with a breach are sorted."""
    party_days = materialize_summary(party_days)
    breach_days = materialize_summary(
        party_days.filter(F.col("cnt") > F.col("max_limit")).select(
            *_PARTY_DAY, "max_limit"
        )
    )
    payments_by_role = explode_by_role(
        tx, "tx_id", "tx_dt", "denied", day_of("tx_dt").alias("day")
    )
    breach_day_payments = skew_join(
        payments_by_role,
        breach_days,
        _PARTY_DAY,
        "inner",
        keys_from=party_days,
        weight=F.col("cnt"),
    )
    numbered = with_row_number(
        materialize_summary(breach_day_payments),
        _PARTY_DAY,
        ["tx_dt", "tx_id"],
        "ordinal",
    )
    return numbered.filter(F.col("ordinal") > F.col("max_limit"))
