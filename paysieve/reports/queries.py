"""Entry points that run each report with default parameters on the tables at a given location."""

from pyspark.sql import DataFrame, SparkSession

from paysieve.operators.windows import next_window
from paysieve.reports import (
    breaches,
    dashboard,
    decisions,
    parties,
    reconciliation,
    verdicts,
)
from paysieve.sources.tables import (
    OPS_BATCH,
    OPS_TX_CNT,
    PARTY,
    PARTY_REVIEWS,
    STATS,
    TX,
    TX_MESSAGES,
)
from paysieve.sources.warehouse import Warehouse, open_tables


def blacklist_report(spark: SparkSession, location: str) -> DataFrame:
    """The first ten blacklisted senders and receivers, with their stored reasons."""
    return dashboard.blacklist_report(open_tables(spark, location).stats())


def decision_counts_report(spark: SparkSession, location: str) -> DataFrame:
    """Return the approved, denied and unknown totals as a single row."""
    return dashboard.decision_counts(open_tables(spark, location).read(OPS_TX_CNT))


def batch_log_monitor(spark: SparkSession, location: str) -> DataFrame:
    """Summarize batch runs and completions per window, including the next window."""
    batch_log = open_tables(spark, location).read(OPS_BATCH)
    return dashboard.batch_progress(batch_log, next_window(batch_log))


def dashboard_counter_series(spark: SparkSession, location: str) -> DataFrame:
    """Return the three cumulative counters at each of the dashboard's last eleven polls."""
    tables = open_tables(spark, location)
    return dashboard.counter_series(
        tables.read(TX_MESSAGES), tables.stats(), tables.read(OPS_TX_CNT)
    )


def source_health(spark: SparkSession, location: str) -> DataFrame:
    """Summarize message volume, parse errors and delivery latency for each source publishing to the topic."""
    return dashboard.source_health(open_tables(spark, location).read(TX_MESSAGES))


def rule_audit_trail(spark: SparkSession, location: str) -> DataFrame:
    """Return the inputs and outcome of each rule for every party in the next batch."""
    tables = open_tables(spark, location)
    return verdicts.audit_trail(
        tables.stats(), tables.read(TX), next_window(tables.read(OPS_BATCH))
    )


def pending_blacklist_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return the parties that the next batch will blacklist, remove from the blacklist or reset to default limits."""
    tables = open_tables(spark, location)
    return verdicts.pending_changes(
        tables.stats(), tables.read(TX), next_window(tables.read(OPS_BATCH))
    )


def explain_stored_reasons(spark: SparkSession, location: str) -> DataFrame:
    """Parse each blacklisted party's stored reason into counts, limits and the triggering rule."""
    return verdicts.explain_reasons(open_tables(spark, location).stats())


def rule_history(spark: SparkSession, location: str) -> DataFrame:
    """Evaluate the volume and acceleration rules for every party and active day."""
    return verdicts.rule_history(open_tables(spark, location).read(TX))


def reentry_mode_comparison(spark: SparkSession, location: str) -> DataFrame:
    """Return the parties whose blacklist status differs across the three re-entry modes."""
    return verdicts.compare_reentry_modes(open_tables(spark, location).read(TX))


def blacklist_spells(spark: SparkSession, location: str) -> DataFrame:
    """Return the intervals during which each party is blacklisted, assuming consecutive daily batches."""
    return verdicts.blacklist_spells(open_tables(spark, location).read(TX))


def point_in_time_decisions(spark: SparkSession, location: str) -> DataFrame:
    """Re-screen every stored payment against the blacklist as of its payment date."""
    return verdicts.point_in_time_decisions(open_tables(spark, location).read(TX))


def rule_precision(spark: SparkSession, location: str) -> DataFrame:
    """Compute each rule's precision and recall, using manual reviews as ground truth."""
    tables = open_tables(spark, location)
    return verdicts.rule_precision(tables.read(TX), tables.read(PARTY_REVIEWS))


def limit_sweep(spark: SparkSession, location: str) -> DataFrame:
    """Count the parties that would be flagged under twenty combinations of volume and acceleration limits."""
    return verdicts.limit_sweep(open_tables(spark, location).read(TX))


def batch_frequency_sweep(spark: SparkSession, location: str) -> DataFrame:
    """Count the over-limit payments that batch intervals of 5 minutes, 1 hour, 6 hours and 1 day would allow."""
    return breaches.batch_frequency_sweep(open_tables(spark, location).read(TX))


def leaked_payments(spark: SparkSession, location: str) -> DataFrame:
    """Return the payments that exceeded a party's daily limit but were not denied."""
    tables = open_tables(spark, location)
    return breaches.leaked_payments(tables.read(TX), tables.stats())


def rolling_day_breaches(spark: SparkSession, location: str) -> DataFrame:
    """Return the parties with more than 30 payments in any rolling 24-hour window."""
    return breaches.rolling_day_breaches(open_tables(spark, location).read(TX))


def tx_quality_checks(spark: SparkSession, location: str) -> DataFrame:
    """Count the stored transactions that fail each of the seven data quality checks."""
    tables = open_tables(spark, location)
    return reconciliation.quality_checks(tables.read(TX), tables.read(PARTY))


def rows_missed_by_batches(spark: SparkSession, location: str) -> DataFrame:
    """Return the stored payments that are not counted by any past or future batch."""
    tables = open_tables(spark, location)
    return reconciliation.rows_missed_by_batches(
        tables.read(TX), tables.read(OPS_BATCH)
    )


def late_row_corrections(spark: SparkSession, location: str) -> DataFrame:
    """Return corrected counts for completed windows affected by late-arriving rows."""
    tables = open_tables(spark, location)
    return reconciliation.late_row_corrections(tables.read(TX), tables.read(OPS_BATCH))


def stats_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Return mismatches between the stored stats and a recount of the windows processed so far."""
    tables = open_tables(spark, location)
    return reconciliation.reconcile_stats(
        tables.read(TX), tables.stats(), next_window(tables.read(OPS_BATCH)).start
    )


def counter_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Compute the drift between the running counters and the stored decisions."""
    tables = open_tables(spark, location)
    return reconciliation.reconcile_counters(tables.read(TX), tables.read(OPS_TX_CNT))


def party_profile(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the profile table in a working copy and return each party's name, activity and blacklist flags."""
    return parties.refresh_profiles(
        Warehouse.working_copy(open_tables(spark, location), TX, PARTY, *STATS.values())
    )


def party_name_history(spark: SparkSession, location: str) -> DataFrame:
    """Return every name that each party has used."""
    return parties.name_history(open_tables(spark, location).read(TX))


def daily_volume_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Compute the distribution of payment counts per party and day."""
    return parties.volume_distribution(open_tables(spark, location).read(TX))


def top_parties_per_day(spark: SparkSession, location: str) -> DataFrame:
    """Return each day's top ten senders and top ten receivers by payment count."""
    tables = open_tables(spark, location)
    return parties.top_parties_per_day(tables.read(TX), tables.read(PARTY))


def daily_decision_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate stored decisions by day and reason, with subtotals and denial rates."""
    return decisions.decision_rollup(open_tables(spark, location).read(TX))


def denial_impact(spark: SparkSession, location: str) -> DataFrame:
    """Count the denied payments and affected counterparties for each party whose blacklisting caused denials."""
    tables = open_tables(spark, location)
    return decisions.denial_impact(tables.read(TX), tables.stats())
