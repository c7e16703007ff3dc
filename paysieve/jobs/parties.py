"""Maintenance jobs for the party stats and blacklist tables."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from paysieve.operators.stats import blacklisted_parties, is_valid_edit, merge_edits
from paysieve.plans.parallel import run_in_parallel
from paysieve.sources.tables import (
    PARTY,
    PARTY_BLACKLISTED,
    ROLES,
    STATS,
    STATS_EDITS,
    Table,
    select_role,
    union_roles,
)
from paysieve.sources.warehouse import Segment, Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)

MERGED_EDITS = Table("merged_edits", STATS_EDITS.schema)

# Key of the mark that lists the stats segments the materialized blacklist was built from.
BLACKLIST_BASIS = "blacklist_basis"


class EditReport(NamedTuple):
    """The merged stats with each row's `action`, and the count of ignored edits (unknown role or no values set)."""

    stats: DataFrame
    ignored: int


def replace_stats(txn: Transaction, stats: DataFrame) -> DataFrame:
    """Split `stats` by role, overwrite both stats tables, and return the union of the written rows."""
    written = run_in_parallel(
        txn.spark,
        *(partial(txn.replace, STATS[role], select_role(stats, role)) for role in ROLES)
    )
    return union_roles(lambda role: written[ROLES.index(role)])


def sync_blacklist(txn: Transaction, stats: DataFrame, registry: DataFrame) -> None:
    """Rebuild the materialized blacklist, if it exists, from the stats written in this transaction."""
    if txn.segments(PARTY_BLACKLISTED):
        segments = [
            segment for segment, table in txn.written.items() if table in STATS.values()
        ]
        _replace_blacklist(txn, stats, registry, segments)


def submit_edits(warehouse: Warehouse, edits: DataFrame) -> None:
    """Append manual holds, releases and limit overrides to the pending edits."""
    with warehouse.transaction() as txn:
        txn.append(STATS_EDITS, edits)


def apply_edits(warehouse: Warehouse) -> EditReport:
    """Merge the pending edits into both stats tables and archive them in `merged_edits`."""
    with warehouse.transaction() as txn:
        pending = txn.read(STATS_EDITS)
        txn.discard(STATS_EDITS)
        stats, ignored_count, _ = run_in_parallel(
            txn.spark,
            partial(
                replace_stats,
                txn,
                merge_edits(txn.stats(), pending, txn.read(MERGED_EDITS)),
            ),
            pending.filter(~is_valid_edit()).count,
            partial(txn.append, MERGED_EDITS, pending),
        )
        sync_blacklist(txn, stats, txn.read(PARTY))
    log.info("merged the edits and ignored %d", ignored_count)
    return EditReport(stats, ignored_count)


def refresh_blacklist(warehouse: Warehouse) -> DataFrame:
    """Materialize and return the table of parties blacklisted in either role, including their names.

    Once the table exists, every batch run and edit merge keeps it up to date, and screening reads from it.
    """
    with warehouse.transaction() as txn:
        return _replace_blacklist(
            txn, txn.stats(), txn.read(PARTY), _stats_segments(txn)
        )


def current_blacklist(tables: Snapshot) -> DataFrame:
    """Return the blacklist without party names, recomputing it from the stats if the table is missing or stale."""
    if tables.marks.get(BLACKLIST_BASIS) == _segment_paths(_stats_segments(tables)):
        return tables.read(PARTY_BLACKLISTED).drop("party_name")
    return blacklisted_parties(tables.stats())


def _replace_blacklist(
    txn: Transaction, stats: DataFrame, registry: DataFrame, segments: list[Segment]
) -> DataFrame:
    txn.mark(BLACKLIST_BASIS, _segment_paths(segments))
    return txn.replace(
        PARTY_BLACKLISTED, blacklisted_parties(stats).join(registry, "party_id", "left")
    )


def _stats_segments(tables: Snapshot) -> list[Segment]:
    return [segment for table in STATS.values() for segment in tables.segments(table)]


def _segment_paths(segments: list[Segment]) -> list[str]:
    return sorted(segment.path for segment in segments)
