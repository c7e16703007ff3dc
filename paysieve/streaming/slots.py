"""Helpers for history stored by time slot, so that a micro-batch reads only the slots near its own payments."""

from collections.abc import Collection
from datetime import date, timedelta
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame

from paysieve.functions.times import DAY
from paysieve.sources.tables import Table
from paysieve.sources.warehouse import Snapshot

# Parquet page skipping uses range predicates, not sets. Beyond this many ranges, compile time outweighs the savings.
MAX_RANGES = 32


def get_neighboring_slots(df: DataFrame, radius: int) -> set[int]:
    """Return the slots within `radius` of any row's `slot`. The result size is bounded by the date range."""
    return {
        slot + offset
        for (slot,) in df.select("slot").distinct().collect()
        for offset in range(-radius, radius + 1)
    }


def slots_to_days(
    slots: Collection[int], slot_length: timedelta, earlier_days: int = 0
) -> set[date]:
    """Return the days that `slots` overlap, plus the `earlier_days` days before each."""
    day_ranges = {
        (
            slot * slot_length // DAY,
            ((slot + 1) * slot_length - timedelta.resolution) // DAY,
        )
        for slot in slots
    }
    day_offsets = {
        offset
        for first, last in day_ranges
        for offset in range(first - earlier_days, last + 1)
    }
    return {
        date.min + offset * DAY
        for offset in day_offsets
        if 0 <= offset < date.max.toordinal()
    }


def read_slots(
    snapshot: Snapshot, table: Table, slots: Collection[int], slot_length: timedelta
) -> DataFrame:
    """Read the rows in `slots`, pruning other days and using Parquet page skipping within each day."""
    sorted_slots = sorted(slots)
    gaps = nlargest(
        MAX_RANGES - 1,
        (gap for gap in pairwise(sorted_slots) if _gap_width(gap) > 1),
        key=_gap_width,
    )
    bounds = sorted(
        [sorted_slots[0], *(bound for gap in gaps for bound in gap), sorted_slots[-1]]
    )
    predicates = (
        f"slot BETWEEN {first} AND {last}"
        for first, last in zip(bounds[::2], bounds[1::2], strict=True)
    )
    df = snapshot.read_days(table, slots_to_days(slots, slot_length))
    return df.filter(
        f"({' OR '.join(predicates)}) AND slot IN ({', '.join(map(str, sorted_slots))})"
    )


def _gap_width(gap: tuple[int, int]) -> int:
    return gap[1] - gap[0]
