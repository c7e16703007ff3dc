"""Shared CLI options and the objects built from them."""

import signal
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import cached_property
from threading import Thread
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.rules import Reentry, Rules
from paysieve.functions.times import HOUR
from paysieve.jobs.ingest import DEFAULT_SOURCE
from paysieve.operators.windows import Windowing
from paysieve.session import build_session
from paysieve.sources.compaction import GRACE
from paysieve.sources.tables import TableSource
from paysieve.sources.topic import Topic, open_topic
from paysieve.sources.warehouse import Warehouse, open_tables
from paysieve.streaming.job import BATCH_INTERVAL, StreamJob
from paysieve.streaming.upkeep import run_with_maintenance


class Option:
    """An argument's name and its `argparse` settings. Its help text shows any default."""

    def __init__(self, name: str, help_text: str, **settings: Any):
        self.name = name
        self.settings = {
            "help": help_text
            + (" (default: %(default)s)" if settings.get("default") else ""),
            **settings,
        }


def key_and_value(text: str) -> tuple[str, str]:
    """Parse a KEY=VALUE argument."""
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime. Input without an offset is assumed to be UTC."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def summary(func: Callable) -> str:
    """Return the first line of a function's docstring."""
    return func.__doc__.partition("\n")[0]


WAREHOUSE = Option(
    "--warehouse", "the folder that holds the service's tables", required=True
)
TABLES = Option(
    "--tables", "a warehouse, or a folder of <table>.parquet files", required=True
)
TOPIC = Option("--topic", "kafka://host:port/name, or a folder", required=True)
READ_OPTIONS = Option(
    "--option",
    "KEY=VALUE for the data source",
    type=key_and_value,
    action="append",
    default=[],
)
FILES = Option("files", "payment files, or folders of them", nargs="+")
SOURCE = Option(
    "--source", "the symbol that marks these messages", default=DEFAULT_SOURCE
)
RULES = (
    Option(
        "--max-limit",
        "payments that a party may make per window",
        type=int,
        default=Rules.max_limit,
    ),
    Option(
        "--chg-limit",
        "the factor by which its payments may grow",
        type=float,
        default=Rules.chg_limit,
    ),
    Option(
        "--reentry",
        "the treatment of listed parties",
        type=Reentry,
        choices=list(Reentry),
        default=Rules.reentry,
    ),
)
WINDOWING = (
    Option(
        "--window-hours",
        "the length of a batch window",
        type=float,
        default=Windowing.length / HOUR,
    ),
    Option(
        "--include-start",
        "count payments made exactly at a window's start",
        action="store_true",
    ),
    Option(
        "--origin",
        "when the first window starts, if none has been completed yet",
        type=utc_time,
    ),
)
GRACE_HOURS = Option(
    "--grace-hours",
    "the longest that any other job runs",
    type=float,
    default=GRACE / HOUR,
)
STREAM = (
    WAREHOUSE,
    TOPIC,
    READ_OPTIONS,
    Option(
        "--interval",
        "seconds between micro-batches",
        type=float,
        default=BATCH_INTERVAL.total_seconds(),
    ),
    Option(
        "--drain",
        "stop after the messages that have arrived so far",
        action="store_true",
    ),
    Option(
        "--accept-new-position",
        "go on although the job's checkpoint has been lost",
        action="store_true",
    ),
    GRACE_HOURS,
)
OUTPUT = (
    Option("--output", "write the whole result as Parquet to this new folder"),
    Option("--show", "how many rows to print otherwise", type=int, default=50),
)


@dataclass(frozen=True)
class Call:
    """Context for a single command invocation. The Spark session is created lazily on first use."""

    args: Namespace

    @cached_property
    def spark(self) -> SparkSession:
        """The Spark session."""
        return build_session()

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse specified by the `WAREHOUSE` option."""
        return Warehouse(self.spark, self.args.warehouse)

    @property
    def tables(self) -> TableSource:
        """The table source specified by the `TABLES` option."""
        return open_tables(self.spark, self.args.tables)

    @property
    def topic(self) -> Topic:
        """The topic specified by the `TOPIC` option."""
        return open_topic(self.spark, self.args.topic)

    @property
    def rules(self) -> Rules:
        """The rule configuration built from the `RULES` options."""
        return Rules(self.args.max_limit, self.args.chg_limit, self.args.reentry)

    @property
    def windowing(self) -> Windowing:
        """The window configuration built from the `WINDOWING` options."""
        return Windowing(
            self.args.window_hours * HOUR, self.args.include_start, self.args.origin
        )

    @property
    def grace(self) -> timedelta:
        """The grace period specified by the `GRACE_HOURS` option."""
        return self.args.grace_hours * HOUR

    def run_stream(self, job: StreamJob, *tasks: Callable[[], object]) -> None:
        """Run a streaming job with the `STREAM` options, alongside `tasks` and the job's own maintenance.

        Ctrl-C and SIGTERM trigger a graceful shutdown.
        """
        if self.args.accept_new_position:
            job.accept_new_position()
        trigger_interval = (
            None if self.args.drain else timedelta(seconds=self.args.interval)
        )
        query = job.start(self.topic.stream(**dict(self.args.option)), trigger_interval)

        def handle_signal(*_args: object) -> None:
            # Stop from another thread: the signal interrupts a JVM call, so this thread can't make a second one.
            Thread(target=query.stop).start()

        old_handlers = {
            signum: signal.signal(signum, handle_signal)
            for signum in (signal.SIGINT, signal.SIGTERM)
        }
        try:
            run_with_maintenance(query, *tasks, job.upkeep(self.grace))
        finally:
            for signum, handler in old_handlers.items():
                signal.signal(signum, handler)
            query.stop()

    def deliver(self, df: DataFrame) -> None:
        """Write a result as Parquet or print it, according to the `OUTPUT` options."""
        if self.args.output:
            df.write.parquet(self.args.output)
        else:
            df.show(self.args.show, truncate=False)
