"""Runs screening alongside the rule batch: each batch reads the stored decisions, and its results drive later ones.

A window must not be evaluated until the stream has passed it, since payments stored afterwards are never counted. The
maximum event time is not a safe watermark, because one message with a wrong date would close every earlier window.
"""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.rules import Rules
from paysieve.jobs.daily import catch_up
from paysieve.operators.parsing import parse_valid_payments
from paysieve.operators.windows import Windowing, Windows, next_window
from paysieve.plans.ordered import with_row_number
from paysieve.plans.scratch import Scratch, scratch_folder
from paysieve.sources.tables import OPS_BATCH, TX
from paysieve.sources.topic import FolderTopic
from paysieve.sources.warehouse import Warehouse
from paysieve.streaming.arrivals import ARRIVAL_ORDER
from paysieve.streaming.intake import Screening

# Fraction of a typical window's payment count that must fall in the next window for it to count as reached.
QUORUM_FRACTION = 0.01
# After a long gap, the quorum is capped at this many payments if a typical window has fewer.
QUORUM = 100


def reached_windows(counts: Mapping[int, int]) -> dict[int, int]:
    """Map each later window that the stream has reached to its quorum, the number of payments required to reach it.

    `counts` maps window index to payment count, with 0 as the first pending window. The quorum grows with the distance
    from the last window reached, up to a typical window's count or `QUORUM`, whichever is larger.
    """
    quorums = {}
    last_reached = 0
    baseline = max(counts.get(-1, 0), counts.get(0, 0))
    for window in sorted(index for index in counts if index > 0):
        quorum = math.ceil(
            min(
                (window - last_reached) * max(1, QUORUM_FRACTION * baseline),
                max(QUORUM, baseline),
            )
        )
        if counts[window] >= quorum:
            quorums[window], last_reached, baseline = (
                quorum,
                window,
                max(counts.get(last_reached, 0), counts[window]),
            )
    return quorums


def judge_passed_windows(
    warehouse: Warehouse, rules: Rules = Rules(), windowing: Windowing = Windowing()
) -> Windows:
    """Evaluate and return the pending windows that precede the latest window the stream has reached."""
    pending = next_window(warehouse.read(OPS_BATCH), windowing)
    closed = replace(
        pending,
        count=max(reached_windows(_stored_counts(warehouse, pending)), default=0),
    )
    return (
        catch_up(warehouse, rules, windowing, until=closed.end)
        if closed.count
        else closed
    )


def replay_service(
    screening: Screening, archive: DataFrame, rules: Rules = Rules()
) -> None:
    """Replay archived messages through screening and on-time rule batches, with results independent of timing.

    Screening pauses shortly after reaching a new day, the batch evaluates the completed days, and screening then
    resumes against the updated blacklist.
    """
    warehouse = screening.warehouse
    topic = FolderTopic(warehouse.spark, scratch_folder(warehouse.spark, "topic"))
    pending = Windows(judge_passed_windows(warehouse, rules).end)
    for _ in topic.replay(archive, _batch_times(warehouse, archive, pending)):
        screening.drain(topic.stream())
        judge_passed_windows(warehouse, rules)


def _batch_times(
    warehouse: Warehouse, archive: DataFrame, pending: Windows
) -> list[datetime]:
    """Return the batch trigger times: just after the arrival that completes each later window's quorum."""
    with Scratch(archive.sparkSession) as scratch:
        arrivals_df = scratch.keep(
            _with_window_index(parse_valid_payments(archive), pending).select(
                "window", *ARRIVAL_ORDER
            )
        )
        quorums = reached_windows(
            _stored_counts(warehouse, pending) + _counts(arrivals_df)
        )
        if not quorums:
            return []
        quorum_map = F.map_from_arrays(
            F.lit(list(quorums)).cast("array<bigint>"), F.lit(list(quorums.values()))
        )
        ranked_df = with_row_number(arrivals_df, ["window"], ARRIVAL_ORDER, "rank")
        trigger_rows = ranked_df.filter(
            F.col("rank") == quorum_map[F.col("window")]
        ).collect()
    return sorted({row.arrived_at + timedelta.resolution for row in trigger_rows})


def _stored_counts(warehouse: Warehouse, pending: Windows) -> Counter[int]:
    return _counts(
        _with_window_index(
            warehouse.snapshot().read(TX, since=pending.start - pending.length), pending
        )
    )


def _counts(payments: DataFrame) -> Counter[int]:
    return Counter(dict(payments.groupBy("window").count().collect()))


def _with_window_index(payments: DataFrame, pending: Windows) -> DataFrame:
    """Return payments from the last evaluated window onward, with a `window` index that is -1 for that window."""
    windows = Windows(
        pending.start - pending.length, Windowing(pending.length, include_start=True)
    )
    return (
        windows.ending_by(datetime.max)
        .assign(payments)
        .withColumn("window", F.col("window") - 1)
    )
