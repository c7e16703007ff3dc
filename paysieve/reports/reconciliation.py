"""Data quality checks and cross-table reconciliation for the stored tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.reasons import PASSTHRU, is_blacklisted_in_reason
from paysieve.functions.rules import Rules
from paysieve.functions.text import is_non_empty
from paysieve.functions.times import day_of, timestamp_literal
from paysieve.operators.activity import (
    PARTY_NAME_COLUMNS,
    PARTY_KEY,
    batch_counts,
    explode_by_role,
    is_denied,
)
from paysieve.operators.cleaning import PAYMENT_KEY
from paysieve.plans.joins import skew_join, skew_join_all
from paysieve.plans.literals import values_to_df
from paysieve.sources.tables import ROLES

_WINDOW_BOUNDS = ["batch_start_dt", "batch_end_dt"]


def quality_checks(tx: DataFrame, registry: DataFrame) -> DataFrame:
    """Count the transactions that fail each data quality check, in a single pass."""
    lookups = (
        (
            registry.select(
                F.col("party_id").alias(f"{role}_party_id"), F.lit(True).alias(role)
            ),
            [f"{role}_party_id"],
        )
        for role in ROLES
    )
    sender_unregistered, receiver_unregistered = (
        is_non_empty(f"{role}_party_id") & F.isnull(role) for role in ROLES
    )
    checks = {
        "undated": F.isnull("tx_dt"),
        "missing_party": ~(is_non_empty("from_party_id") & is_non_empty("to_party_id")),
        "self_payment": is_non_empty("from_party_id")
        & (F.col("from_party_id") == F.col("to_party_id")),
        "unregistered_party": sender_unregistered | receiver_unregistered,
        "missing_decision": F.isnull("denied") | F.isnull("reason"),
        "decision_mismatch": F.col("denied")
        != (is_blacklisted_in_reason("from") | is_blacklisted_in_reason("to")),
        "line_break_in_name": F.col("broken_name"),
    }
    # Check names first so that the name columns can be pruned before the joins.
    joined = skew_join_all(
        tx.withColumn(
            "broken_name", F.concat_ws("", *PARTY_NAME_COLUMNS).rlike(r"[\r\n]")
        ),
        *lookups,
    )
    failure_counts = (
        F.count_if(condition).alias(name) for name, condition in checks.items()
    )
    summary = joined.agg(F.count("*").alias("total_rows"), *failure_counts)
    by_check = summary.unpivot("total_rows", list(checks), "check_name", "failed_rows")
    return by_check.select("check_name", "failed_rows", "total_rows")


def rows_missed_by_batches(tx: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Return the payments that no completed run processed and no future run will cover, with the `cause`."""
    runs = _completed_runs(batch_log)
    watermark = runs.agg(F.max("batch_end_dt")).first()[0]
    at_or_before_watermark = (
        F.col("tx_dt") <= timestamp_literal(watermark) if watermark else F.lit(False)
    )
    runs_by_day = (
        _explode_by_day(runs)
        .groupBy("day")
        .agg(F.collect_list(F.struct(*_WINDOW_BOUNDS, "read_at")).alias("runs"))
    )
    payments = tx.filter(F.isnull("tx_dt") | at_or_before_watermark).select(
        "tx_id", "tx_dt", "written_at", day_of("tx_dt").alias("day")
    )
    was_processed = F.exists(
        "runs",
        lambda run: _is_strictly_inside(run) & (F.col("written_at") <= run["read_at"]),
    )
    cause = (
        F.when(F.isnull("tx_dt"), "undated")
        .when(F.exists("runs", _is_strictly_inside), "late")
        .when(
            F.exists(
                "runs",
                lambda run: F.col("tx_dt").isin(
                    *(run[bound] for bound in _WINDOW_BOUNDS)
                ),
            ),
            "boundary",
        )
        .otherwise("uncovered")
    )
    missed = skew_join(payments, runs_by_day, ["day"]).filter(
        ~was_processed.eqNullSafe(True)
    )
    return missed.select("tx_id", "tx_dt", "written_at", cause.alias("cause"))


def late_row_corrections(
    tx: DataFrame, batch_log: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Return corrected counts for completed windows with late-arriving rows, flagging missed limit breaches."""
    payments = tx.select(*PAYMENT_KEY, "written_at", day_of("tx_dt").alias("day"))
    with_windows = skew_join(
        payments, _explode_by_day(_completed_runs(batch_log)), ["day"], "inner"
    )
    was_processed = (F.col("written_at") <= F.col("read_at")).alias("seen")
    counts = (
        explode_by_role(
            with_windows.filter(_is_strictly_inside(F.struct(*_WINDOW_BOUNDS))),
            *_WINDOW_BOUNDS,
            was_processed,
        )
        .groupBy(*_WINDOW_BOUNDS, *PARTY_KEY)
        .agg(F.count_if("seen").alias("seen_cnt"), F.count("*").alias("full_cnt"))
    )
    missed_breach = (F.col("full_cnt") > rules.max_limit) & (
        F.col("seen_cnt") <= rules.max_limit
    )
    return counts.filter(F.col("seen_cnt") != F.col("full_cnt")).withColumn(
        "missed_breach", missed_breach
    )


def reconcile_stats(tx: DataFrame, stats: DataFrame, watermark: datetime) -> DataFrame:
    """Return the parties whose stored `last_cnt` does not match a recount of the payments before `watermark`."""
    recounts = (
        batch_counts(tx.filter(F.col("tx_dt") < timestamp_literal(watermark)))
        .groupBy(*PARTY_KEY)
        .agg(F.max("day").alias("last_day"), F.max_by("cnt", "day").alias("recount"))
    )
    stored_counts = stats.select(
        *PARTY_KEY, F.col("last_cnt").alias("stored_cnt"), F.lit(True).alias("stored")
    )
    finding = (
        F.when(F.isnull("stored"), "missing_row")
        .when(F.isnull("recount"), "no_history")
        .when(~F.col("recount").eqNullSafe(F.col("stored_cnt")), "count_differs")
    )
    mismatches = (
        recounts.join(stored_counts, PARTY_KEY, "full")
        .withColumn("finding", finding)
        .dropna(subset="finding")
    )
    return mismatches.select(*PARTY_KEY, "finding", "last_day", "recount", "stored_cnt")


def reconcile_counters(tx: DataFrame, counters: DataFrame) -> DataFrame:
    """Compare the approved and denied counters with the counts of stored screened rows and report the `drift`."""
    decision = F.when(is_denied(), "denied").otherwise("approved")
    stored_counts = (
        tx.filter(~F.col("reason").eqNullSafe(PASSTHRU))
        .groupBy(decision.alias("id"), *PAYMENT_KEY)
        .count()
        .groupBy("id")
        .agg(
            F.sum("count").alias("stored_rows"), F.count("*").alias("distinct_payments")
        )
    )
    return (
        values_to_df(tx.sparkSession, "id", ("approved", "denied"))
        .join(counters.withColumnRenamed("cnt", "counter"), "id", "left")
        .join(stored_counts, "id", "left")
        .fillna(0)
        .withColumn("drift", F.col("counter") - F.col("stored_rows"))
    )


def _completed_runs(batch_log: DataFrame) -> DataFrame:
    """Return each window with a completed run, using the latest such run's start time as `read_at`.

    A run is completed if all four of its timestamps are non-null.
    """
    completed = batch_log.dropna(
        subset=[*_WINDOW_BOUNDS, "process_start_dt", "process_end_dt"]
    )
    return completed.groupBy(*_WINDOW_BOUNDS).agg(
        F.max("process_start_dt").alias("read_at")
    )


def _explode_by_day(windows: DataFrame) -> DataFrame:
    """Explode each window into one row per calendar day, turning the range join with payments into an equi-join."""
    return windows.withColumn(
        "day", F.explode(F.sequence(*map(day_of, _WINDOW_BOUNDS)))
    )


def _is_strictly_inside(window: Column) -> Column:
    return (F.col("tx_dt") > window["batch_start_dt"]) & (
        F.col("tx_dt") < window["batch_end_dt"]
    )
