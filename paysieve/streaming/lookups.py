"""Party lookup tables, cached once per committed version so that micro-batches avoid rereading or shuffling them."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from paysieve.functions.rules import Rules
from paysieve.jobs.parties import MERGED_EDITS, current_blacklist
from paysieve.operators.activity import PARTY_KEY
from paysieve.operators.stats import get_limit_overrides, unsuperseded_flag_edits
from paysieve.plans.scratch import materialize
from paysieve.plans.sizing import (
    broadcast_threshold,
    fits_broadcast,
    input_bytes,
    is_small,
    never_broadcast,
    shuffle_partitions,
)
from paysieve.sources.tables import PARTY, PARTY_BLACKLISTED, STATS, STATS_EDITS, Table
from paysieve.sources.warehouse import Snapshot

# A batch's matched rows are used only once, so broadcasting them pays off only up to this fraction of the threshold.
BROADCAST_FRACTION = 1 / 16


@dataclass(frozen=True)
class LookupSource:
    """Definition of a lookup table: `derive` builds rows with a `party_id` join key from the `sources` tables."""

    name: str
    sources: tuple[Table, ...]
    derive: Callable[[Snapshot], DataFrame]


_STATS = tuple(STATS.values())

BLACKLIST = LookupSource("blacklist", (PARTY_BLACKLISTED, *_STATS), current_blacklist)
PARTIES_WITH_STATS = LookupSource(
    "parties with stats", _STATS, lambda snapshot: snapshot.stats().select(*PARTY_KEY)
)
REGISTERED_PARTIES = LookupSource(
    "registered parties",
    (PARTY,),
    lambda snapshot: snapshot.read(PARTY).select("party_id"),
)
FLAG_EDITS = LookupSource(
    "flag edits",
    (STATS_EDITS, MERGED_EDITS),
    lambda snapshot: unsuperseded_flag_edits(
        snapshot.read(STATS_EDITS), snapshot.read(MERGED_EDITS)
    ),
)


def limits_lookup(rules: Rules) -> LookupSource:
    """Return a lookup of the parties whose limit overrides the default in `rules`."""
    return LookupSource(
        f"limits other than {rules.max_limit}",
        _STATS,
        lambda snapshot: get_limit_overrides(snapshot.stats(), rules),
    )


class _CachedLookup(NamedTuple):
    version: list[list[str]]
    rows: DataFrame
    is_short: bool


class LookupCache:
    """Per-job cache of lookup tables. Lost partitions are recomputed from the files of the same version."""

    def __init__(self) -> None:
        self._prepared: dict[str, _CachedLookup] = {}

    def rows_for(
        self, lookup: LookupSource, snapshot: Snapshot, parties: DataFrame
    ) -> DataFrame:
        """Return the lookup rows as of `snapshot`, covering at least the `party_id`s in `parties`.

        A lookup small enough to broadcast is returned in full. A larger one stays cached, partitioned and sorted by
        party, and is semi-joined with the batch's distinct party IDs. These keys grow with the batch, so they are
        shuffled rather than collected for a broadcast. The matched rows are also shuffled, unless there are very few.
        """
        version = [snapshot.paths(table) for table in lookup.sources]
        cached = self._prepared.get(lookup.name)
        if cached is None or cached.version != version:
            if cached:
                cached.rows.unpersist()
            cached = self._prepared[lookup.name] = _cache_lookup(
                version, lookup.derive(snapshot)
            )
        if cached.is_short:
            return cached.rows
        keys_df = _repartition_by_party(
            parties.select("party_id").distinct(), cached.rows
        )
        matched_df = materialize(
            cached.rows.join(never_broadcast(keys_df), "party_id", "left_semi")
        )
        can_broadcast = input_bytes(
            matched_df
        ) <= BROADCAST_FRACTION * broadcast_threshold(matched_df.sparkSession)
        return matched_df if can_broadcast else never_broadcast(matched_df)

    def release(self) -> None:
        """Unpersist all cached lookups."""
        while self._prepared:
            self._prepared.popitem()[1].rows.unpersist()


def _cache_lookup(version: list[list[str]], df: DataFrame) -> _CachedLookup:
    if is_small(df):
        return _CachedLookup(version, df.coalesce(1).persist(), is_short=True)
    partitioned_df = _cache_eagerly(
        _repartition_by_party(df, df).sortWithinPartitions("party_id")
    )
    if not fits_broadcast(partitioned_df.select("*")):
        return _CachedLookup(version, partitioned_df, is_short=False)
    coalesced_df = _cache_eagerly(partitioned_df.coalesce(1))
    partitioned_df.unpersist()
    return _CachedLookup(version, coalesced_df, is_short=True)


def _repartition_by_party(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Repartition by `party_id` using the lookup session's partition count, as a micro-batch has its own session."""
    return df.repartition(shuffle_partitions(lookup_df.sparkSession), "party_id")


def _cache_eagerly(df: DataFrame) -> DataFrame:
    """Persist and materialize `df` so that the planner has accurate size statistics."""
    df.persist().count()
    return df
