"""Party profiles and payment volume reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.text import is_non_empty
from paysieve.functions.times import day_of
from paysieve.graph.edges import add_reverse_edges, undirected_edges
from paysieve.operators.activity import explode_by_role, daily_counts, time_span
from paysieve.operators.registry import extract_party_names
from paysieve.plans.joins import skew_join
from paysieve.plans.scratch import materialize_summary
from paysieve.sources.tables import PARTY, ROLES, TX, Table
from paysieve.sources.warehouse import Warehouse

PARTY_PROFILE = Table(
    "party_profile",
    "party_id string, party_name string, sent_cnt bigint, received_cnt bigint, counterparties bigint, "
    "active_days bigint, first_tx_dt timestamp_ntz, last_tx_dt timestamp_ntz, "
    "from_blacklisted boolean, to_blacklisted boolean",
)
ACTIVITY_COUNTS = ["sent_cnt", "received_cnt", "counterparties", "active_days"]


def party_activity(tx: DataFrame) -> DataFrame:
    """Compute each party's `ACTIVITY_COUNTS` and first and last payment timestamps across both roles."""
    by_party_day = explode_by_role(tx, "tx_dt").groupBy(
        "party_id", day_of("tx_dt").alias("day")
    )
    activity = (
        by_party_day.agg(
            *(F.count_if(F.col("role") == role).alias(role) for role in ROLES),
            *time_span(),
        )
        .groupBy("party_id")
        .agg(
            F.sum("from").alias("sent_cnt"),
            F.sum("to").alias("received_cnt"),
            F.count("day").alias("active_days"),
            F.min("first_tx_dt").alias("first_tx_dt"),
            F.max("last_tx_dt").alias("last_tx_dt"),
        )
    )
    degrees = (
        add_reverse_edges(undirected_edges(tx))
        .groupBy(F.col("src").alias("party_id"))
        .agg(F.count("*").alias("counterparties"))
    )
    return activity.join(degrees, "party_id", "left").fillna({"counterparties": 0})


def party_profiles(tx: DataFrame, registry: DataFrame, stats: DataFrame) -> DataFrame:
    """Build one row per party found in any input table, with its name, activity and blacklist flag per role."""
    flags = stats.groupBy("party_id").agg(
        *(
            F.max(F.when(F.col("role") == role, F.col("blacklisted"))).alias(
                f"{role}_blacklisted"
            )
            for role in ROLES
        )
    )
    all_parties = (
        party_activity(tx)
        .join(registry, "party_id", "full")
        .join(flags, "party_id", "full")
    )
    return (
        all_parties.filter(is_non_empty("party_id"))
        .fillna(0, ACTIVITY_COUNTS)
        .select(*PARTY_PROFILE.columns)
    )


def refresh_profiles(warehouse: Warehouse) -> DataFrame:
    """Rebuild the profile table and return it."""
    with warehouse.transaction() as txn:
        return txn.replace(
            PARTY_PROFILE, party_profiles(txn.read(TX), txn.read(PARTY), txn.stats())
        )


def name_history(tx: DataFrame) -> DataFrame:
    """Return each party's names with occurrence counts and time spans, flagging the most recent as `is_latest`.

    Payments without a timestamp are ignored.
    """
    occurrences = extract_party_names(tx.filter(F.col("tx_dt").isNotNull())).filter(
        is_non_empty("party_name")
    )
    names = materialize_summary(
        occurrences.groupBy("party_id", "party_name").agg(
            F.count("*").alias("sightings"), *time_span()
        )
    )
    latest_names = names.groupBy("party_id").agg(
        F.max(F.struct("last_tx_dt", "party_name"))["party_name"].alias("latest")
    )
    is_latest = (F.col("party_name") == F.col("latest")).alias("is_latest")
    return skew_join(names, latest_names, ["party_id"]).select(
        *names.columns, is_latest
    )


def volume_distribution(tx: DataFrame) -> DataFrame:
    """Compute the histogram and cumulative distribution of payments per party and active day, for each role."""
    by_role_count = daily_counts(tx).groupBy("role", "cnt")
    histogram = by_role_count.agg(
        F.count("*").alias("party_days"), F.count_distinct("party_id").alias("parties")
    )
    # Window partitions stay small: for N payments the distinct counts sum to at most N, so there are O(sqrt(N)) rows.
    role_window = Window.partitionBy("role")
    share = F.sum("party_days").over(role_window.orderBy("cnt")) / F.sum(
        "party_days"
    ).over(role_window)
    return histogram.withColumn("cumulative_share", share)


def top_parties_per_day(tx: DataFrame, registry: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` parties by payment count per role and day, with their names and share of the daily total."""
    counts = daily_counts(tx)
    # Spark also applies the rank filter within each task, so only each task's top-n rows per group are shuffled.
    rank_window = Window.partitionBy("role", "day").orderBy(F.desc("cnt"), "party_id")
    top_parties = counts.withColumn(
        "position", F.row_number().over(rank_window)
    ).filter(F.col("position") <= n)
    totals = counts.groupBy("role", "day").agg(F.sum("cnt").alias("total"))
    with_names = skew_join(
        materialize_summary(top_parties.join(totals, ["role", "day"])),
        registry,
        ["party_id"],
    )
    share = (F.col("cnt") / F.col("total")).alias("share")
    return with_names.select(
        "role", "day", "position", "party_id", "party_name", "cnt", share
    )
