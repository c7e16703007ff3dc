"""Models of daily payment volume per party."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.rules import Rules
from paysieve.operators.activity import PARTY_KEY, daily_counts
from paysieve.plans.joins import skew_join
from paysieve.plans.scratch import Scratch
from paysieve.sources.tables import TX, Table
from paysieve.sources.warehouse import Warehouse

# Weight of the prior, in days. Estimates are shrunk towards a typical party so that short histories get sensible limits.
PRIOR_DAYS = 8
MIN_VARIANCE = 0.01

PROPOSED_LIMITS = Table(
    "proposed_limits",
    "role string, party_id string, max_limit bigint, later_days bigint, exceeded_days bigint",
)


def propose_limits(
    warehouse: Warehouse, cutoff: date, quantile: float = 0.95
) -> DataFrame:
    """Save and return a daily limit per party: the `quantile` of its counts, estimated from the days before `cutoff`.

    The limit is the party's mean plus z standard deviations, where z is the `quantile` of the standardised counts
    pooled over all parties. Days on or after the cutoff are used only to count how often the limit is exceeded.
    The stats tables are not modified.
    """
    train_cnt = F.when(F.col("day") < cutoff, F.col("cnt"))
    with warehouse.transaction() as txn, Scratch(warehouse.spark) as scratch:
        # The collected arrays are bounded: at most one count per calendar day.
        party_stats = (
            daily_counts(txn.read(TX))
            .groupBy(*PARTY_KEY)
            .agg(
                F.collect_list(train_cnt).alias("earlier"),
                F.collect_list(F.when(F.col("day") >= cutoff, F.col("cnt"))).alias(
                    "later"
                ),
                F.avg(train_cnt).alias("mean"),
                F.var_pop(train_cnt).alias("variance"),
            )
        )
        parties = scratch.keep(party_stats.filter(F.size("earlier") > 0))
        prior_mean = parties.agg(F.exp(F.avg(F.log("mean")))).first()[0] or 1.0
        party_weight = F.size("earlier") / (F.size("earlier") + PRIOR_DAYS)
        mean = party_weight * F.col("mean") + (1 - party_weight) * prior_mean
        # An active day has at least one payment, so the prior treats count - 1 as Poisson distributed.
        stddev = F.sqrt(
            party_weight * F.col("variance")
            + (1 - party_weight) * (mean - 1)
            + MIN_VARIANCE
        )
        train_days = parties.withColumn("cnt", F.explode("earlier"))
        z_score = (
            train_days.agg(
                F.percentile_approx((F.col("cnt") - mean) / stddev, quantile)
            ).first()[0]
            or 0.0
        )
        limits = parties.withColumn(
            "max_limit", F.greatest(F.rint(mean + z_score * stddev), F.lit(1.0))
        )
        counts_over_limit = F.filter("later", lambda cnt: cnt > F.col("max_limit"))
        evaluated_limits = limits.withColumns(
            {"later_days": F.size("later"), "exceeded_days": F.size(counts_over_limit)}
        )
        return txn.replace(
            PROPOSED_LIMITS, evaluated_limits.select(*PROPOSED_LIMITS.columns)
        )


def volume_anomalies(
    tx: DataFrame, min_count: int = 5, threshold: float = 4.0, rules: Rules = Rules()
) -> DataFrame:
    """Return days on which a party's count is much higher than expected from its baseline and that day's total volume.

    Counts are modelled as Poisson, with a mean equal to a party factor times a day factor. The maximum-likelihood
    estimate is the party's total times the day's share of all payments, so fitting requires only sums.
    """
    counts = daily_counts(tx)
    day_totals = counts.groupBy("role", "day").agg(F.sum("cnt").alias("total"))
    day_share = F.col("total") / F.sum("total").over(Window.partitionBy("role"))
    with_totals = counts.withColumn(
        "party_total", F.sum("cnt").over(Window.partitionBy(*PARTY_KEY))
    )
    candidates = skew_join(
        with_totals.filter(F.col("cnt") >= min_count),
        day_totals.withColumn("day_share", day_share),
        ["role", "day"],
    )
    expected = F.col("party_total") * F.col("day_share")
    return candidates.select(
        *counts.columns,
        expected.alias("expected"),
        ((F.col("cnt") - expected) / F.sqrt(expected)).alias("residual"),
        (F.col("cnt") <= rules.max_limit).alias("under_limit"),
    ).filter(F.col("residual") > threshold)
