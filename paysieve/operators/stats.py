"""Per-party rule state. `stats` is always the union of both stats tables, keyed by `role` and `party_id`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.reasons import format_audit_text
from paysieve.functions.rules import Rules, judge, state_from_stats
from paysieve.operators.activity import PARTY_KEY, explode_by_role
from paysieve.operators.windows import Windows
from paysieve.plans.joins import skew_join
from paysieve.plans.scratch import materialize_summary
from paysieve.sources.tables import ROLES, select_role, union_roles

RULE_STATE_COLUMNS = ["last_cnt", "max_cnt", "chg_limit", "max_limit", "blacklisted"]
EDITABLE_COLUMNS = ("blacklisted", "chg_limit", "max_limit")


def window_counts(tx: DataFrame, windows: Windows) -> DataFrame:
    """Count payments per role, party and `window` as `cnt`, including denied and duplicate payments."""
    return (
        explode_by_role(windows.assign(tx), "window")
        .groupBy(*PARTY_KEY, "window")
        .agg(F.count("*").alias("cnt"))
    )


def apply_rules(
    stats: DataFrame, tx: DataFrame, windows: Windows, rules: Rules = Rules()
) -> DataFrame:
    """Evaluate the rules for each window in order and return the updated stats.

    Parties with no payments in the windows are unchanged. Payments and stats are read once regardless of the number of
    windows: each party's counts, at most one per window, are folded into its state.

    Evaluated rows also include details of their last evaluation: `window_start`, `continued` (whether the state was
    carried over rather than reset), `old_last_cnt`, `old_max_cnt`, `volume` and `acceleration`.
    """
    all_counts = materialize_summary(window_counts(tx, windows))

    def join_counts(role: str) -> DataFrame:
        join_key = f"{role}_party_id"
        counts = select_role(all_counts, role)
        if windows.count != 1:
            counts = counts.groupBy(join_key).agg(
                F.sort_array(F.collect_list(F.struct("window", "cnt"))).alias("counts")
            )
        return select_role(stats, role).join(counts, join_key, "full")

    initial_state = state_from_stats()
    if windows.count == 1:
        final_state = F.when(
            F.col("cnt").isNotNull(),
            judge(initial_state, F.col("window"), F.col("cnt"), rules),
        )
    else:
        final_state = F.aggregate(
            "counts",
            initial_state,
            lambda acc, x: judge(acc, x["window"], x["cnt"], rules),
        )
    updated_stats = (
        union_roles(join_counts)
        .select(
            *PARTY_KEY,
            "reason",
            F.inline(F.array(F.coalesce(final_state, initial_state))),
        )
        .withColumn(
            "reason",
            F.when(F.col("window").isNotNull(), format_audit_text()).otherwise(
                F.col("reason")
            ),
        )
    )
    return updated_stats.withColumn(
        "window_start", windows.start_of(F.col("window"))
    ).drop("window")


def is_valid_edit() -> Column:
    """Check that an operator's edit has a valid role and sets at least one editable column."""
    has_value = F.coalesce(
        *(F.col(name).cast("string") for name in EDITABLE_COLUMNS)
    ).isNotNull()
    return F.col("party_role").isin(*ROLES) & has_value


def merge_edits(
    stats: DataFrame, edits: DataFrame, merged_edits: DataFrame
) -> DataFrame:
    """Upsert the latest edit for each column into the stats, and add each row's upsert `action`.

    If that edit is already in `merged_edits`, the stored value is kept, since a batch may have updated it after the
    merge. Late or duplicate edits therefore never overwrite newer values.
    """
    recency = F.struct("edited_at", "edit_id", "merged")
    latest_values = [
        F.max_by(
            F.when(~F.col("merged"), F.col(name)),
            F.when(F.col(name).isNotNull(), recency),
        ).alias(name)
        for name in EDITABLE_COLUMNS
    ]
    all_edits = edits.withColumn("merged", F.lit(False)).unionByName(
        merged_edits.withColumn("merged", F.lit(True))
    )
    valid_edits = all_edits.filter(is_valid_edit()).withColumnRenamed(
        "party_role", "role"
    )

    def join_edits(role: str) -> DataFrame:
        join_key = f"{role}_party_id"
        edit = F.when(~F.bool_and("merged"), F.struct(*latest_values))
        party_edits = (
            select_role(valid_edits, role).groupBy(join_key).agg(edit.alias("edit"))
        )
        return (
            select_role(stats, role)
            .withColumn("stored", F.lit(True))
            .join(party_edits, join_key, "full")
        )

    updated_stats = union_roles(join_edits).withColumns(
        {name: F.coalesce(f"edit.{name}", name) for name in EDITABLE_COLUMNS}
    )
    return updated_stats.select(
        *stats.columns, upsert_action("stored", "edit").alias("action")
    )


def unsuperseded_flag_edits(
    pending_edits: DataFrame, merged_edits: DataFrame
) -> DataFrame:
    """Return the pending holds and releases that are newer than the last one merged for the same party."""
    recency = F.struct("edited_at", "edit_id")
    pending_edits, merged_edits = (
        edits.filter(F.col("blacklisted").isNotNull()).withColumnRenamed(
            "party_role", "role"
        )
        for edits in (pending_edits, merged_edits)
    )
    joined = skew_join(
        pending_edits,
        merged_edits.groupBy(*PARTY_KEY).agg(F.max(recency).alias("last_merged")),
        PARTY_KEY,
    )
    return joined.filter(~(recency <= F.col("last_merged")).eqNullSafe(True)).drop(
        "last_merged"
    )


def upsert_action(target_col: str, source_col: str) -> Column:
    """Classify a full-join row as 'inserted', 'updated' or 'kept'. Each column is null when its side has no match."""
    return (
        F.when(F.col(target_col).isNull(), "inserted")
        .when(F.col(source_col).isNull(), "kept")
        .otherwise("updated")
    )


def blacklisted_parties(stats: DataFrame) -> DataFrame:
    """Return one row per blacklisted `party_id`, with `as_sender` and `as_receiver` flags."""
    as_sender, as_receiver = (F.bool_or(F.col("role") == role) for role in ROLES)
    by_party = stats.filter("blacklisted").groupBy("party_id")
    return by_party.agg(as_sender.alias("as_sender"), as_receiver.alias("as_receiver"))


def with_blacklist_flag(parties: DataFrame, stats: DataFrame) -> DataFrame:
    """Add `blacklisted`, which is true if the party is blacklisted in either role. Expects one row per `party_id`."""
    blacklist = blacklisted_parties(stats).select(
        "party_id", F.lit(True).alias("blacklisted")
    )
    return parties.join(blacklist, "party_id", "left").fillna({"blacklisted": False})


def get_limit_overrides(stats: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return the small set of parties whose `max_limit` differs from the default."""
    return stats.filter(F.col("max_limit") != rules.max_limit).select(
        *PARTY_KEY, "max_limit"
    )


def with_max_limit(
    df: DataFrame, stats: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Add each party's `max_limit`, falling back to the default if it has no override."""
    return skew_join(df, get_limit_overrides(stats, rules), PARTY_KEY).fillna(
        {"max_limit": rules.max_limit}
    )
