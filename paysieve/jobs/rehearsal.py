"""Simulate live traffic by replaying historical payments to the topic in event-time order at a configurable speed."""

import logging
import time
from bisect import bisect_right
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.text import SEPARATOR, parse_time, build_message_payload
from paysieve.functions.times import (
    SECOND,
    timestamp_literal,
    utc_now,
    floor_divide_interval,
)
from paysieve.plans.ordered import with_row_number
from paysieve.plans.scratch import Scratch
from paysieve.sources.payment_files import read_payment_files
from paysieve.sources.topic import Topic

log = logging.getLogger(__name__)

DEFAULT_SPEED = 200


def build_replay_schedule(
    lines: DataFrame, speed: float, scratch: Scratch
) -> DataFrame:
    """Return each `line` with its 1-based `position` and `wait`, the delay from the replay start in whole seconds.

    Lines are ordered by payment time, then by text. Lines with an unparseable timestamp sort first.
    """
    if speed <= 0:
        raise ValueError(f"the speed must be positive, not {speed}")
    payment_time = parse_time(F.substring_index("line", SEPARATOR, 1)).alias("tx_dt")
    # The unique ID breaks ties so that a heavily duplicated line can be split across tasks, avoiding skew.
    timestamped = scratch.keep(
        lines.select(
            "line", payment_time, F.monotonically_increasing_id().alias("copy")
        )
    )
    min_tx_dt = timestamped.agg(F.min("tx_dt")).first()[0] or datetime.min
    delay = F.zeroifnull(
        F.floor(
            floor_divide_interval(F.col("tx_dt") - timestamp_literal(min_tx_dt), SECOND)
            / speed
        )
    )
    numbered = with_row_number(timestamped, [], ["tx_dt", "line", "copy"], "position")
    return scratch.keep(numbered.select("position", delay.alias("wait"), "line"))


def replay_paced(
    topic: Topic,
    source: str,
    paths: Sequence[str],
    speed: float = DEFAULT_SPEED,
    start: datetime | None = None,
) -> int:
    """Publish each line of the payment files at its scheduled time and return the message count.

    `start` defaults to the time sorting finishes. Each message is published with its `position` and `due_at`.
    The executors publish all due messages in one batch, reading only that range of the schedule.
    """
    payload = build_message_payload("line", source).alias("payload")
    sent_count = 0
    with Scratch(topic.spark) as scratch:
        schedule = build_replay_schedule(
            read_payment_files(topic.spark, paths), speed, scratch
        )
        # This collects at most one value per second of replay time.
        delays = sorted(
            delay for (delay,) in schedule.select("wait").distinct().collect()
        )
        start = start or utc_now().replace(microsecond=0)
        due_at = (timestamp_literal(start) + F.col("wait") * F.lit(SECOND)).alias(
            "due_at"
        )
        while delays:
            time.sleep(max(0, delays[0] - (utc_now() - start) / SECOND))
            if due_count := bisect_right(delays, (utc_now() - start) / SECOND):
                due_lines = schedule.filter(
                    F.col("wait").between(delays[0], delays[due_count - 1])
                )
                sent_count += topic.publish(
                    due_lines.orderBy("position").select(payload, "position", due_at)
                )
                del delays[:due_count]
    log.info("sent %d messages", sent_count)
    return sent_count
