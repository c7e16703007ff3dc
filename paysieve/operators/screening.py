"""Screen payments against the blacklist.

Each `screen` function adds four columns: `denied`, `reason`, `first_seen` (either party has no stats for its role) and
`overruled` (the decision differs from the baseline per-role lookup).
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.reasons import PASSTHRU, decision_reason
from paysieve.operators.activity import PARTY_KEY, explode_by_role
from paysieve.plans.joins import skew_join, skew_join_all
from paysieve.plans.ordered import as_of_join
from paysieve.sources.tables import ROLES, select_role

COUNTERS = ("approved", "denied", "unknown")


class PartyLists(NamedTuple):
    """Screening lookup tables derived from the stats: all `known` (`role`, `party_id`) keys and the small `blacklist`."""

    known: DataFrame
    blacklist: DataFrame


def pass_through(payments: DataFrame) -> DataFrame:
    """Approve payments without screening them."""
    return payments.withColumns({"denied": F.lit(False), "reason": F.lit(PASSTHRU)})


def screen(payments: DataFrame, stats: DataFrame) -> DataFrame:
    """Run the baseline lookup: check senders against the sender stats and receivers against the receiver stats."""
    is_blacklisted = F.col("blacklisted").eqNullSafe(True)

    def build_lookup(role: str) -> tuple[DataFrame, list[str]]:
        join_key = f"{role}_party_id"
        return select_role(stats, role).select(
            join_key, _known_flag(role), is_blacklisted.alias(f"{role}_stored")
        ), [join_key]

    return _decide(
        skew_join_all(payments, *map(build_lookup, ROLES)),
        _is_blacklisted("from"),
        _is_blacklisted("to"),
        payments.columns,
    )


def screen_by_role(payments: DataFrame, party_lists: PartyLists) -> DataFrame:
    """Run the baseline lookup against the small blacklist instead of the full stats."""
    return _decide(
        _with_flags(payments, party_lists),
        _is_blacklisted("from"),
        _is_blacklisted("to"),
        payments.columns,
    )


def screen_any_role(payments: DataFrame, party_lists: PartyLists) -> DataFrame:
    """Deny payments whose sender or receiver is blacklisted in either role."""
    sender_blocked, receiver_blocked = (
        F.col(f"{role}_stored").isNotNull() for role in ROLES
    )
    return _decide(
        _with_flags(payments, party_lists),
        sender_blocked,
        receiver_blocked,
        payments.columns,
    )


def screen_with_edits(
    payments: DataFrame, party_lists: PartyLists, flag_edits: DataFrame
) -> DataFrame:
    """Screen payments, overriding each party's stored flag with its latest hold or release as of message arrival."""
    changes = flag_edits.select(*PARTY_KEY, "edited_at", "edit_id", "blacklisted")
    edited_parties = changes.select(*PARTY_KEY).distinct()
    affected = skew_join(
        explode_by_role(payments, "msg_id", "arrived_at"),
        edited_parties,
        PARTY_KEY,
        "left_semi",
    )
    edited_flags = (
        as_of_join(affected, changes, PARTY_KEY, F.col("arrived_at"), "edit")
        .groupBy("msg_id")
        .agg(
            *(
                F.max(F.when(F.col("role") == role, F.col("edit.blacklisted"))).alias(
                    f"{role}_edit"
                )
                for role in ROLES
            )
        )
    )
    flagged = _with_flags(payments, party_lists).join(edited_flags, "msg_id", "left")
    sender_blocked, receiver_blocked = (
        F.coalesce(f"{role}_edit", _is_blacklisted(role)) for role in ROLES
    )
    return _decide(flagged, sender_blocked, receiver_blocked, payments.columns)


def counter_conditions() -> dict[str, Column]:
    """Map each counter to the predicate for the payments it counts. `unknown` overlaps the other two."""
    return dict(
        zip(
            COUNTERS,
            (~F.col("denied"), F.col("denied"), F.col("first_seen")),
            strict=True,
        )
    )


def add_to_counters(counters: DataFrame, decisions: DataFrame) -> DataFrame:
    """Add the decision counts to the counter table. The result always includes all three decision counters."""
    totals = decisions.agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in counter_conditions().items()
        )
    )
    increments = totals.unpivot([], list(COUNTERS), "id", "cnt")
    return counters.unionByName(increments).groupBy("id").agg(F.sum("cnt").alias("cnt"))


def _with_flags(payments: DataFrame, party_lists: PartyLists) -> DataFrame:
    """Add `{role}_known` and `{role}_stored` flags. The stored flag is null unless the party is on the blacklist."""
    lookups = []
    for role, flag_col in zip(ROLES, ("as_sender", "as_receiver"), strict=True):
        join_key = f"{role}_party_id"
        lookups.append(
            (
                select_role(party_lists.known, role).select(
                    join_key, _known_flag(role)
                ),
                [join_key],
            )
        )
        lookups.append(
            (
                party_lists.blacklist.selectExpr(
                    f"party_id AS {join_key}", f"{flag_col} AS {role}_stored"
                ),
                [join_key],
            )
        )
    return skew_join_all(payments, *lookups)


def _known_flag(role: str) -> Column:
    return F.lit(True).alias(f"{role}_known")


def _is_blacklisted(role: str) -> Column:
    return F.col(f"{role}_stored").eqNullSafe(True)


def _decide(
    flagged: DataFrame,
    sender_blocked: Column,
    receiver_blocked: Column,
    payment_columns: list[str],
) -> DataFrame:
    return flagged.select(
        *payment_columns,
        (sender_blocked | receiver_blocked).alias("denied"),
        decision_reason(sender_blocked, receiver_blocked).alias("reason"),
        (F.col("from_known").isNull() | F.col("to_known").isNull()).alias("first_seen"),
        (
            (sender_blocked | receiver_blocked)
            != (_is_blacklisted("from") | _is_blacklisted("to"))
        ).alias("overruled"),
    )
