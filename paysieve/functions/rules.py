"""The blacklisting rules.

A party is evaluated per role, once for every window in which it is active. It violates the volume rule if its payment
count exceeds its `max_limit`, and the acceleration rule if the count exceeds `chg_limit` times the count of its
previous active window.
"""

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F


class Reentry(StrEnum):
    """How the batch job handles a blacklisted party that becomes active again."""

    RESET = "reset"
    """Reset the party's state and limits. It stays blacklisted only if it violates the volume rule again."""

    STICKY = "sticky"
    """Leave the party's row unchanged, so only an operator can release it."""

    SEQUENTIAL = "sequential"
    """Like RESET, but also reset a party immediately after a violation, within the same window."""


@dataclass(frozen=True)
class Rules:
    """Default limits for new parties and the re-entry policy for blacklisted ones."""

    max_limit: int = 30
    chg_limit: float = 3.0
    reentry: Reentry = Reentry.RESET


def violates_volume_rule(cnt: Column, max_limit: Column | int) -> Column:
    """Check whether `cnt` exceeds `max_limit`. Return false if either is null."""
    return F.coalesce(cnt > max_limit, F.lit(False))


def violates_acceleration_rule(
    cnt: Column, previous_cnt: Column, chg_limit: Column | float
) -> Column:
    """Check whether `cnt / previous_cnt` exceeds `chg_limit`.

    The limit is cast to float to match its stored precision. Null inputs and zero divisors yield false.
    """
    return F.coalesce(
        F.try_divide(cnt, previous_cnt) > F.lit(chg_limit).cast("float"), F.lit(False)
    )


def violated_rule_name(volume: Column, acceleration: Column) -> Column:
    """Return which rules were violated: 'both', 'volume', 'acceleration' or null."""
    return (
        F.when(volume & acceleration, "both")
        .when(volume, "volume")
        .when(acceleration, "acceleration")
    )


def state_from_stats() -> Column:
    """Build the initial state for `judge` from the columns of a stats row, which may all be null."""
    null_count = F.lit(None).cast("bigint")
    null_flag = F.lit(None).cast("boolean")
    return F.struct(
        *("last_cnt", "max_cnt", "chg_limit", "max_limit", "blacklisted"),
        *(null_count.alias(name) for name in ("window", "old_last_cnt", "old_max_cnt")),
        *(null_flag.alias(name) for name in ("continued", "volume", "acceleration")),
    )


def judge(state: Column, window: Column, cnt: Column, rules: Rules) -> Column:
    """Return a party's state after a window with `cnt` payments, including the values used to evaluate the rules."""
    updated = _apply_rules(
        state, state["blacklisted"].eqNullSafe(False), window, cnt, rules
    )
    if rules.reentry == Reentry.STICKY:
        return F.when(state["blacklisted"], state).otherwise(updated)
    if rules.reentry == Reentry.SEQUENTIAL:
        return F.when(
            updated["blacklisted"],
            _apply_rules(state, F.lit(False), window, cnt, rules),
        ).otherwise(updated)
    return updated


def _apply_rules(
    state: Column, use_prior_state: Column, window: Column, cnt: Column, rules: Rules
) -> Column:
    """Apply both rules. Where `use_prior_state` is false, ignore previous counts and use the default limits."""
    old_last_cnt = F.when(use_prior_state, state["last_cnt"])
    old_max_cnt = F.when(use_prior_state, state["max_cnt"])
    chg_limit = F.when(use_prior_state, state["chg_limit"]).otherwise(
        F.lit(rules.chg_limit).cast("float")
    )
    max_limit = F.when(use_prior_state, state["max_limit"]).otherwise(rules.max_limit)
    max_cnt = F.greatest(old_max_cnt, cnt)
    volume_violated = violates_volume_rule(max_cnt, max_limit)
    acceleration_violated = violates_acceleration_rule(cnt, old_last_cnt, chg_limit)
    return F.struct(
        cnt.alias("last_cnt"),
        max_cnt.alias("max_cnt"),
        chg_limit.alias("chg_limit"),
        max_limit.alias("max_limit"),
        (volume_violated | acceleration_violated).alias("blacklisted"),
        window.alias("window"),
        old_last_cnt.alias("old_last_cnt"),
        old_max_cnt.alias("old_max_cnt"),
        use_prior_state.alias("continued"),
        volume_violated.alias("volume"),
        acceleration_violated.alias("acceleration"),
    )
