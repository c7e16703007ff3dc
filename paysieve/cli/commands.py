"""CLI subcommands. Each one passes its options to a library job."""

import json
from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial

from paysieve.catalog import QUERIES
from paysieve.cli import options
from paysieve.cli.options import (
    OUTPUT,
    RULES,
    STREAM,
    TABLES,
    TOPIC,
    WAREHOUSE,
    WINDOWING,
    Call,
    Option,
)
from paysieve.graph.edges import refresh_edges
from paysieve.jobs import (
    daily,
    delivery,
    ingest,
    parties,
    rehearsal,
    startup,
    transactions,
)
from paysieve.learning import abuse, segments, surprise, trips, volumes
from paysieve.reports import dashboard
from paysieve.reports.parties import refresh_profiles
from paysieve.sketches.distinct import refresh_daily_sketches
from paysieve.sketches.membership import refresh_filter
from paysieve.sources import compaction
from paysieve.sources.external import open_destination, read_external
from paysieve.sources.startup_files import read_startup_files
from paysieve.sources.tables import INPUT_TABLES, OPS_BATCH, OPS_TX_CNT, STATS_EDITS
from paysieve.streaming import arrivals, bursts, forwarding, intake, monitors, velocity
from paysieve.streaming.service import judge_passed_windows

Command = Callable[[Call], None]

COMMANDS: dict[Command, tuple[Option, ...]] = {}

STREAMING_JOBS = {
    job.name: job
    for job in (
        intake.Quarantine,
        monitors.ThroughputMonitor,
        monitors.FirstSeenPartyMonitor,
        monitors.HeavyHitterMonitor,
        velocity.DailyVelocity,
        velocity.SlidingVelocity,
        velocity.GrowthAlerts,
        arrivals.InlineLimit,
        arrivals.PaymentDeduplicator,
        arrivals.LateMessageDetector,
        bursts.BurstDetector,
        forwarding.QuickForwardingDetector,
        abuse.RiskScoring,
    )
}
DERIVED_TABLES = {
    "party": daily.update_registry,
    "party_blacklisted": parties.refresh_blacklist,
    "party_profile": refresh_profiles,
    "payment_edges": refresh_edges,
    "daily_party_sketches": refresh_daily_sketches,
    "party_filter": refresh_filter,
}

_TABLE_NAMES = Option("names", "the tables to take", nargs="+", choices=INPUT_TABLES)
_FORMAT = Option("--format", "Spark's name for the data source", required=True)
_STREAMING_JOB = Option("job", "the streaming job", choices=STREAMING_JOBS)
_CUTOFF = Option(
    "--cut",
    "learn only from what precedes this time",
    type=options.utc_time,
    required=True,
)


def command(*command_options: Option) -> Callable[[Command], Command]:
    """Return a decorator that registers a function as a subcommand with the given options."""

    def register(func: Command) -> Command:
        COMMANDS[func] = command_options
        return func

    return register


@command(WAREHOUSE, TABLES, _TABLE_NAMES)
def attach(call: Call) -> None:
    """Initialize tables from existing Parquet files, without copying them."""
    call.warehouse.attach(
        call.tables, *(INPUT_TABLES[name] for name in call.args.names)
    )


@command(WAREHOUSE, _FORMAT, options.READ_OPTIONS, _TABLE_NAMES)
def import_tables(call: Call) -> None:
    """Import tables from an external system. In an option, {table} is replaced with each table's name."""
    tables = (INPUT_TABLES[name] for name in call.args.names)
    dfs = {
        table: read_external(
            call.spark, table, call.args.format, dict(call.args.option)
        )
        for table in tables
    }
    ingest.import_tables(call.warehouse, dfs)


@command(
    WAREHOUSE,
    Option(
        "--kind",
        "folder, with the option path, or a Spark connector that upserts by key",
        required=True,
    ),
    options.READ_OPTIONS,
    Option(
        "names", "the tables to send", nargs="+", choices=delivery.DELIVERABLE_TABLES
    ),
)
def sync(call: Call) -> None:
    """Sync new and changed rows to an external store. In an option, {table} is replaced with each table's name."""
    destination = open_destination(call.spark, call.args.kind, dict(call.args.option))
    tables = [
        delivery.DELIVERABLE_TABLES[name] for name in dict.fromkeys(call.args.names)
    ]
    print(json.dumps(delivery.synchronize(call.warehouse, destination, tables)))


@command(
    WAREHOUSE,
    Option("--batch-log", "the start-up file of the batch log", required=True),
    Option("--counters", "the start-up file of the counters", required=True),
    Option(
        "--include-stats",
        "also empty the registry and both stats tables",
        action="store_true",
    ),
)
def reset(call: Call) -> None:
    """Truncate the transactions, reload the batch log and counters, and print the rejected start-up lines."""
    lines = read_startup_files(
        call.spark, {OPS_BATCH: call.args.batch_log, OPS_TX_CNT: call.args.counters}
    )
    startup.reset(call.warehouse, lines, call.args.include_stats).show(truncate=False)


@command(TOPIC, options.SOURCE, options.FILES)
def publish(call: Call) -> None:
    """Publish each line of the payment files to the topic."""
    ingest.publish_files(call.topic, call.args.source, call.args.files)


@command(
    TOPIC,
    options.SOURCE,
    Option(
        "--speed",
        "how many times faster than real time",
        type=float,
        default=rehearsal.DEFAULT_SPEED,
    ),
    Option(
        "--start",
        "when the earliest payment is due, instead of now",
        type=options.utc_time,
    ),
    options.FILES,
)
def rehearse(call: Call) -> None:
    """Replay the payment files to the topic in event-time order, paced by their timestamps."""
    rehearsal.replay_paced(
        call.topic, call.args.source, call.args.files, call.args.speed, call.args.start
    )


@command(WAREHOUSE, options.FILES)
def bulk_load(call: Call) -> None:
    """Load payment files as unscreened transactions, bypassing the topic."""
    ingest.bulk_load(call.warehouse, call.args.files)


@command(WAREHOUSE, TOPIC, options.SOURCE, *RULES, *OUTPUT, options.FILES)
def cold_start(call: Call) -> None:
    """Publish, load and evaluate payment files, and report the initial blacklist."""
    call.deliver(
        startup.cold_start(
            call.warehouse, call.topic, call.args.files, call.args.source, call.rules
        )
    )


@command(*STREAM)
def initial_load(call: Call) -> None:
    """Ingest payments from the topic without screening, until stopped."""
    call.run_stream(intake.InitialLoad(call.warehouse))


@command(
    *STREAM,
    Option(
        "--policy",
        "which flags decide",
        type=intake.ScreeningPolicy,
        choices=list(intake.ScreeningPolicy),
        default="by-role",
    ),
    Option(
        "--lifetime",
        "seconds to keep a payment; 0 for ever",
        type=int,
        default=intake.SCREENED_LIFETIME_SECONDS,
    ),
    Option(
        "--clock",
        "by which time payments expire",
        choices=list(intake.Clock),
        default="machine",
    ),
    Option(
        "--with-batches",
        "also judge each window as soon as the stream has passed it",
        action="store_true",
    ),
    *RULES,
    *WINDOWING,
)
def screen(call: Call) -> None:
    """Screen, store and count payments from the topic, and delete them when they expire, until stopped."""
    job = intake.Screening(
        call.warehouse,
        call.args.policy,
        call.args.lifetime,
        intake.Clock(call.args.clock),
    )
    evaluate_windows = partial(
        judge_passed_windows, call.warehouse, call.rules, call.windowing
    )
    call.run_stream(job, *([evaluate_windows] if call.args.with_batches else []))


@command(_STREAMING_JOB, *STREAM, *RULES)
def watch(call: Call) -> None:
    """Run a monitoring or alerting job over the topic, until stopped."""
    job = STREAMING_JOBS[call.args.job](call.warehouse)
    if hasattr(job, "rules"):
        job = replace(job, rules=call.rules)
    call.run_stream(job)


@command(_STREAMING_JOB, WAREHOUSE, *OUTPUT)
def findings(call: Call) -> None:
    """Report the current results of a monitoring or alerting job."""
    call.deliver(STREAMING_JOBS[call.args.job](call.warehouse).results())


@command(WAREHOUSE, *RULES, *WINDOWING)
def batch(call: Call) -> None:
    """Evaluate the rules for the next window, and update the registry, stats and batch log."""
    daily.run_next_window(call.warehouse, call.rules, call.windowing)


@command(
    WAREHOUSE,
    *RULES,
    *WINDOWING,
    Option("--most-windows", "stop after this many windows", type=int),
)
def catch_up(call: Call) -> None:
    """Evaluate the pending windows, up to the first one that the stream hasn't advanced past."""
    daily.catch_up(call.warehouse, call.rules, call.windowing, call.args.most_windows)


@command(
    WAREHOUSE,
    *RULES,
    *WINDOWING,
    Option("--register", "also fill the registry", action="store_true"),
)
def backfill(call: Call) -> None:
    """Rebuild both stats tables from all stored payments."""
    daily.backfill(call.warehouse, call.rules, call.windowing, call.args.register)


@command(WAREHOUSE, *WINDOWING, *OUTPUT)
def ready_windows(call: Call) -> None:
    """Record and report the pending windows that the stream has advanced past."""
    call.deliver(daily.record_ready_windows(call.warehouse, call.windowing))


@command(
    WAREHOUSE,
    Option("edits", "a Parquet file or folder with the columns of stats_edits"),
)
def submit_edits(call: Call) -> None:
    """Add operators' holds, releases and limits to the pending edits."""
    parties.submit_edits(
        call.warehouse,
        call.spark.read.schema(STATS_EDITS.schema).parquet(call.args.edits),
    )


@command(WAREHOUSE)
def merge_edits(call: Call) -> None:
    """Merge the pending edits into both stats tables."""
    parties.apply_edits(call.warehouse)


@command(
    WAREHOUSE,
    Option(
        "--now", "the time to purge at, instead of the clock's", type=options.utc_time
    ),
)
def expire(call: Call) -> None:
    """Delete transactions whose TTL has expired."""
    transactions.delete_expired(call.warehouse, call.args.now)


@command(
    WAREHOUSE,
    Option(
        "--first-day",
        "the first day to clean",
        type=date.fromisoformat,
        default=date.min,
    ),
    Option(
        "--last-day", "the last day to clean", type=date.fromisoformat, default=date.max
    ),
)
def deduplicate(call: Call) -> None:
    """Deduplicate stored payments, keeping the first write of each."""
    transactions.deduplicate(call.warehouse, call.args.first_day, call.args.last_day)


@command(WAREHOUSE)
def split(call: Call) -> None:
    """Write approved and denied transactions to separate sorted tables."""
    transactions.split_by_decision(call.warehouse)


@command(Option("table", "the table to refresh", choices=DERIVED_TABLES), WAREHOUSE)
def refresh(call: Call) -> None:
    """Refresh a derived table."""
    DERIVED_TABLES[call.args.table](call.warehouse)


@command(WAREHOUSE, options.GRACE_HOURS)
def unused_folders(call: Call) -> None:
    """List unused warehouse folders. They are safe to delete, in the listed order, while jobs are running."""
    for folder in compaction.unused_folders(call.warehouse, call.grace):
        print(folder)


@command(WAREHOUSE, _CUTOFF)
def train_abuse(call: Call) -> None:
    """Train the per-party abuse risk model on review verdicts, for use by the risk_scoring job."""
    abuse.train(call.warehouse, call.args.cut)


@command(
    WAREHOUSE,
    _CUTOFF,
    *RULES,
    *OUTPUT,
    Option("--weeks", "learn from only this many weeks, not all", type=int),
)
def forecast_trips(call: Call) -> None:
    """Predict which parties will violate a rule in the week starting at the cutoff."""
    trips.forecast(call.warehouse, call.args.cut.date(), call.rules, call.args.weeks)
    call.deliver(call.warehouse.read(trips.TRIP_RISKS))


@command(WAREHOUSE, _CUTOFF, *OUTPUT)
def propose_limits(call: Call) -> None:
    """Estimate a daily limit for each party, without modifying the stats."""
    call.deliver(volumes.propose_limits(call.warehouse, call.args.cut.date()))


@command(WAREHOUSE, *OUTPUT)
def segment_parties(call: Call) -> None:
    """Cluster the parties into five segments by activity."""
    call.deliver(segments.segment_parties(call.warehouse))


@command(WAREHOUSE, TOPIC, *OUTPUT)
def score_surprise(call: Call) -> None:
    """Train a sender-receiver affinity model, and compute an anomaly score for each payment in the topic."""
    call.deliver(surprise.train_and_score(call.warehouse, call.topic.read()))


@command(
    TABLES,
    Option("-n", "parties per role", type=int, default=dashboard.REPORTED_PARTIES),
)
def blacklist(call: Call) -> None:
    """Print the first blacklisted senders and receivers, with their reasons."""
    dashboard.blacklist_report(call.tables.stats(), call.args.n).show(
        2 * call.args.n, truncate=False
    )


@command(TABLES)
def counters(call: Call) -> None:
    """Print the approved, denied and unknown totals as JSON."""
    print(dashboard.decision_counts_json(call.tables.read(OPS_TX_CNT)))


@command()
def queries(_call: Call) -> None:
    """List the named queries."""
    for name, func in QUERIES.items():
        print(f"{name}: {options.summary(func)}")


@command(
    Option(
        "name", "a name that the queries command lists", choices=QUERIES, metavar="NAME"
    ),
    TABLES,
    *OUTPUT,
)
def query(call: Call) -> None:
    """Run a report or an analysis, or dry-run a job on a working copy. The source tables are not modified."""
    call.deliver(QUERIES[call.args.name](call.spark, call.args.tables))
