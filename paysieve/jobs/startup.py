"""Initialize the service from its startup files, or bootstrap it from payment files alone."""

import hashlib
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.rules import Rules
from paysieve.functions.times import day_of
from paysieve.jobs.daily import evaluate_history
from paysieve.jobs.ingest import DEFAULT_SOURCE, LOADED_FILES, publish_files
from paysieve.operators.activity import PARTY_KEY
from paysieve.plans.parallel import run_in_parallel
from paysieve.sources.startup_files import (
    STARTUP_TABLES,
    rejected_lines,
    parse_startup_rows,
)
from paysieve.sources.tables import JUDGED_UNTIL, OPS_DATA, PARTY, STATS, TX, Table
from paysieve.sources.topic import Topic
from paysieve.sources.warehouse import Transaction, Warehouse
from paysieve.streaming.intake import InitialLoad

log = logging.getLogger(__name__)

FIRST_BLACKLIST = Table(
    "first_blacklist",
    "role string, party_id string, last_day date, last_cnt bigint, rule string",
)

# Key of the mark that counts resets. Each reset invalidates the cold start's stage checkpoints.
RESETS = "resets"


def reset(
    warehouse: Warehouse, startup_lines: DataFrame, include_stats: bool = False
) -> DataFrame:
    """Truncate the transactions, reload the batch log and counters from `startup_lines`, and return rejected lines.

    Metadata on loaded files and ready windows is cleared along with the transactions it describes. Unless
    `include_stats` is set, the registry and stats are preserved, so blacklisted parties remain blacklisted.
    """
    rejected = rejected_lines(startup_lines)
    with warehouse.transaction() as txn:
        txn.mark(RESETS, txn.marks.get(RESETS, 0) + 1)
        for table in (TX, LOADED_FILES, OPS_DATA):
            txn.truncate(table)
        if include_stats:
            for table in (PARTY, *STATS.values()):
                txn.truncate(table)
            txn.mark(JUDGED_UNTIL, None)
        rejected_count, *_ = run_in_parallel(
            warehouse.spark,
            rejected.count,
            *(
                partial(txn.replace, table, parse_startup_rows(startup_lines, table))
                for table in STARTUP_TABLES
            ),
        )
    log.info("reset the service and rejected %d start-up lines", rejected_count)
    return rejected


def cold_start(
    warehouse: Warehouse,
    topic: Topic,
    paths: Sequence[str],
    source: str = DEFAULT_SOURCE,
    rules: Rules = Rules(),
) -> DataFrame:
    """Publish the files, load the messages unscreened, evaluate the full history, and return the blacklisted parties.

    Each completed stage is checkpointed in the warehouse, so a retry with the same paths skips those stages.
    """
    digest = hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]
    run_id = f"cold-start-{warehouse.snapshot().marks.get(RESETS, 0)}-{digest}"
    stages = {
        "published": lambda _: publish_files(topic, source, paths, delivery=run_id),
        "loaded": lambda _: InitialLoad(warehouse).drain(topic.stream()),
        "judged": lambda txn: _evaluate_and_report(txn, rules),
    }
    for stage, run_stage in stages.items():
        with warehouse.transaction() as txn:
            if not txn.marks.get(f"{run_id}.{stage}"):
                run_stage(txn)
                txn.mark(f"{run_id}.{stage}", True)
    return warehouse.read(FIRST_BLACKLIST)


def _evaluate_and_report(txn: Transaction, rules: Rules) -> None:
    blacklisted = evaluate_history(txn, rules).standings.filter("blacklisted")
    rule = F.when(F.col("volume"), "volume").otherwise("acceleration")
    report = blacklisted.select(
        *PARTY_KEY,
        day_of("window_start").alias("last_day"),
        "last_cnt",
        rule.alias("rule"),
    )
    txn.replace(FIRST_BLACKLIST, report)
