"""Reports on rule verdicts: for the next batch, over the full history, and under alternative settings."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.reasons import parse_audit_values, audit_event_type
from paysieve.functions.rules import (
    Reentry,
    Rules,
    violates_acceleration_rule,
    violates_volume_rule,
    violated_rule_name,
)
from paysieve.functions.times import day_of, end_of_day
from paysieve.operators.activity import (
    PARTY_KEY,
    batch_counts,
    is_denied,
    party_day_window,
    with_previous_day,
)
from paysieve.operators.history import (
    blacklisted_after,
    daily_verdicts,
    with_rule_checks,
)
from paysieve.operators.stats import apply_rules
from paysieve.operators.windows import Windows
from paysieve.plans.joins import skew_join
from paysieve.plans.literals import values_to_df
from paysieve.plans.scratch import materialize_summary
from paysieve.sources.tables import ROLES, select_role


def audit_trail(
    stats: DataFrame, tx: DataFrame, window: Windows, rules: Rules = Rules()
) -> DataFrame:
    """Return the rule inputs and verdicts for each party active in the window."""
    evaluated = apply_rules(stats, tx, window, rules).filter(
        F.col("window_start").isNotNull()
    )
    return evaluated.select(
        *PARTY_KEY,
        audit_event_type().alias("kind"),
        F.col("last_cnt").alias("cnt"),
        *(
            "old_last_cnt",
            "old_max_cnt",
            "chg_limit",
            "max_limit",
            "volume",
            "acceleration",
            "blacklisted",
        ),
    )


def pending_changes(
    stats: DataFrame, tx: DataFrame, window: Windows, rules: Rules = Rules()
) -> DataFrame:
    """Return the parties whose blacklist flag would change, or whose custom limits would be reset, in this window.

    For a party about to be released, `stored_reason` shows whether the release ends an operator's manual hold.
    """
    stored_stats = stats.selectExpr(
        *PARTY_KEY,
        "blacklisted AS was_blacklisted",
        "chg_limit AS own_chg_limit",
        "max_limit AS own_max_limit",
        "reason AS stored_reason",
    )
    limits_differ = (F.col("own_chg_limit") != F.col("chg_limit")) | (
        F.col("own_max_limit") != F.col("max_limit")
    )
    return (
        audit_trail(stats, tx, window, rules)
        .join(stored_stats, PARTY_KEY, "left")
        .withColumn("loses_limits", limits_differ)
        .fillna(False, ["was_blacklisted", "loses_limits"])
        .filter(
            (F.col("blacklisted") != F.col("was_blacklisted")) | F.col("loses_limits")
        )
        .select(
            *PARTY_KEY,
            "cnt",
            "was_blacklisted",
            "blacklisted",
            "loses_limits",
            "stored_reason",
        )
    )


def explain_reasons(stats: DataFrame) -> DataFrame:
    """Parse the values in each blacklisted party's audit text and derive the violated `rule`."""
    audit_values = parse_audit_values(F.col("reason"))
    volume = violates_volume_rule(F.greatest("cnt", "old_max_cnt"), F.col("max_limit"))
    acceleration = F.try_divide("cnt", "old_last_cnt") > F.col("chg_limit")
    rule = F.when(F.col("cnt").isNull(), "unreadable").otherwise(
        violated_rule_name(volume, acceleration)
    )
    parsed = stats.filter("blacklisted").withColumns(audit_values)
    return parsed.select(
        *PARTY_KEY, F.coalesce(rule, F.lit("neither")).alias("rule"), *audit_values
    )


def rule_history(tx: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return each party's count per active day, with its previous active day, running maximum and both rule checks."""
    days = with_rule_checks(batch_counts(tx), rules).withColumn(
        "running_max", F.max("cnt").over(party_day_window())
    )
    return days.select(
        *(*PARTY_KEY, "day", "cnt", "prev_day", "prev_cnt", "running_max"),
        violates_volume_rule(F.col("running_max"), rules.max_limit).alias("volume"),
        F.col("accelerated").alias("acceleration"),
    )


def compare_reentry_modes(tx: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return the parties whose final blacklist flag differs between reentry modes."""
    modes = (Reentry.STICKY, Reentry.RESET, Reentry.SEQUENTIAL)
    flags = {mode.value: blacklisted_after(mode) for mode in modes}
    days = daily_verdicts(batch_counts(tx), rules).withColumns(flags)
    final_flags = days.groupBy(*PARTY_KEY).agg(
        *(F.max_by(name, "day").alias(name) for name in flags),
        F.count_if("trips").alias("trip_days"),
        F.max_by("cnt", "day").alias("last_cnt"),
    )
    return final_flags.filter(F.least(*flags) != F.greatest(*flags))


def blacklist_spells(tx: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return each party's blacklist intervals. A verdict takes effect at midnight at the end of its day."""
    days = daily_verdicts(batch_counts(tx), rules).withColumns(
        {
            "next_day": F.lead("day").over(party_day_window()),
            "clear_days": F.count_if(~F.col("blacklisted")).over(party_day_window()),
        }
    )
    intervals = days.filter("blacklisted").groupBy(*PARTY_KEY, "clear_days")
    return intervals.agg(
        end_of_day(F.min("day")).alias("valid_from"),
        end_of_day(F.max_by("next_day", "day")).alias("valid_to"),
        F.count("*").alias("active_days"),
        F.max("cnt").alias("peak_cnt"),
    ).drop("clear_days")


def point_in_time_decisions(tx: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Screen each dated payment against the blacklist as of its timestamp, assuming daily batches ran on schedule.

    Payments are joined to one row per party, which lists its first verdict and its few later flag changes.
    """
    flag_changed = ~F.col("blacklisted").eqNullSafe(
        F.lag("blacklisted").over(party_day_window())
    )
    flag_changes = materialize_summary(
        daily_verdicts(batch_counts(tx), rules)
        .withColumn("turn", F.when(flag_changed, F.struct("day", "blacklisted")))
        .groupBy(*PARTY_KEY)
        .agg(F.collect_list("turn").alias("turns"), F.sum("cnt").alias("cnt"))
    )
    dated_tx = tx.filter(F.col("tx_dt").isNotNull())
    flagged = dated_tx.select(
        "tx_id", day_of("tx_dt").alias("day"), "from_party_id", "to_party_id", "denied"
    )
    as_of_flag = F.array_max(
        F.filter("turns", lambda change: change["day"] < F.col("day"))
    )["blacklisted"]
    for role in ROLES:
        parties = select_role(flag_changes, role)
        joined = skew_join(
            flagged,
            parties,
            [f"{role}_party_id"],
            keys_from=parties,
            weight=F.col("cnt"),
        )
        flagged = joined.withColumn(role, as_of_flag).drop("turns", "cnt")
    from_blacklisted, to_blacklisted = (F.col(role).eqNullSafe(True) for role in ROLES)
    return flagged.select(
        "tx_id",
        from_blacklisted.alias("from_blacklisted"),
        to_blacklisted.alias("to_blacklisted"),
        (F.col("from").isNull() | F.col("to").isNull()).alias("unknown"),
        (from_blacklisted | to_blacklisted).alias("denied"),
        ((from_blacklisted | to_blacklisted) != is_denied()).alias("changed"),
    )


def rule_precision(
    tx: DataFrame, reviews: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Evaluate each rule, per role, against manual reviews. A party is abusive if any review labels it so.

    `precision` is the abusive fraction of the reviewed parties that ever violated the rule. `recall` is the fraction
    of the role's abusive parties that violated it.
    """
    rule_columns = {
        "volume": "over_limit",
        "acceleration": "accelerated",
        "either": "trips",
    }
    by_party = with_rule_checks(batch_counts(tx), rules).groupBy(*PARTY_KEY)
    labels = reviews.groupBy("party_id").agg(F.bool_or("abusive").alias("abusive"))
    flagged = F.col("caught")
    abusive = F.col("abusive")
    reviewed_count = F.count_if(flagged & abusive.isNotNull())
    true_positives = F.count_if(flagged & abusive)
    return (
        by_party.agg(
            *(F.bool_or(column).alias(rule) for rule, column in rule_columns.items())
        )
        .join(labels, "party_id", "left")
        .unpivot(["role", "abusive"], list(rule_columns), "rule", "caught")
        .groupBy("role", "rule")
        .agg(
            F.count_if(flagged).alias("caught_parties"),
            reviewed_count.alias("reviewed_parties"),
            true_positives.alias("abusive_parties"),
            F.try_divide(true_positives, reviewed_count).alias("precision"),
            F.try_divide(true_positives, F.count_if(abusive)).alias("recall"),
        )
    )


def limit_sweep(
    tx: DataFrame,
    max_limits: Sequence[int] = (10, 20, 30, 50, 100),
    chg_limits: Sequence[float] = (2, 3, 5, 10),
) -> DataFrame:
    """For each pair of limits, count the parties a permanent blacklist would flag and their payments on later days.

    Each limit is evaluated once rather than once per pair: a pair flags a party on the first day either limit is
    violated, which is the violation with the most subsequent payments.
    """
    full_history = party_day_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    later_count = F.sum("cnt").over(full_history) - F.sum("cnt").over(
        party_day_window()
    )
    days = with_previous_day(batch_counts(tx)).withColumn("later", later_count)
    volume_checks = (violates_volume_rule(F.col("cnt"), limit) for limit in max_limits)
    acceleration_checks = (
        violates_acceleration_rule(F.col("cnt"), F.col("prev_cnt"), limit)
        for limit in chg_limits
    )
    parties = days.groupBy(*PARTY_KEY).agg(
        F.array(
            *(F.max(F.when(violated, F.col("later"))) for violated in volume_checks)
        ).alias("after_volume"),
        F.array(
            *(
                F.max(F.when(violated, F.col("later")))
                for violated in acceleration_checks
            )
        ).alias("after_growth"),
    )
    outcomes = []
    for (i, max_limit), (j, chg_limit) in product(
        enumerate(max_limits), enumerate(chg_limits)
    ):
        count_after_violation = F.greatest(
            F.col("after_volume")[i], F.col("after_growth")[j]
        )
        outcomes.append(
            F.struct(
                F.lit(max_limit).alias("max_limit"),
                F.lit(chg_limit).alias("chg_limit"),
                F.count("party_id").alias("parties"),
                F.count(count_after_violation).alias("caught_parties"),
                F.coalesce(F.sum(count_after_violation), F.lit(0)).alias(
                    "later_payments"
                ),
            )
        )
    by_role = parties.unionByName(
        values_to_df(tx.sparkSession, "role", ROLES), allowMissingColumns=True
    ).groupBy("role")
    return by_role.agg(F.array(*outcomes).alias("outcomes")).select(
        "role", F.inline("outcomes")
    )
