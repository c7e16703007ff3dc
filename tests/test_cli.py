"""End-to-end tests for the CLI workflows described in the README."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from paysieve import Warehouse
from paysieve.catalog import QUERIES
from paysieve.cli import main
from paysieve.functions.times import DAY, HOUR
from paysieve.jobs import sql
from paysieve.sources.tables import PARTY, PARTY_BLACKLISTED, STATS_EDITS, TX, TX_DENIED
from tests.builders import MACHINE_TIME, line, write_tables
from tests.comparison import assert_matches_sql, run_sql

START = datetime(2023, 3, 1)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command, replacing @ with tmp_path, and returns its stdout."""

    def run_command(command):
        main([arg.replace("@", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_reset_to_denied_transaction(spark, run, tmp_path):
    files = {
        "log.csv": ["seed,,2023-03-01 00:00:00.000+0000,,2023-03-01 00:00:00.000+0000"],
        "counters.csv": ["approved,0", "denied,0", "unknown,0"],
        "first.txt": [line("busy", f"shop{index}", START + HOUR) for index in range(3)],
        "second.txt": [
            line("busy", "shop0", START + DAY + HOUR),
            line("calm", "shop0", START + 2 * DAY),
        ],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    warehouse = Warehouse(spark, f"{tmp_path}/service")

    run("reset --warehouse @/service --batch-log @/log.csv --counters @/counters.csv")
    run("publish --topic @/topic @/first.txt")
    run("initial-load --warehouse @/service --topic @/topic --drain")
    run("batch --warehouse @/service --max-limit 2")
    run("rehearse --topic @/topic --source web --speed 1e6 @/second.txt")
    run(
        "screen --warehouse @/service --topic @/topic --drain --with-batches --reentry sticky"
    )
    assert "[true,volume,3,2,new_from_party]" in run(
        "blacklist --tables @/service -n 1"
    )
    assert json.loads(run("counters --tables @/service")) == {
        "results": {"approved": 1, "denied": 1, "unknown": 1}
    }
    run("query batch_log_monitor --tables @/service --output @/progress")
    assert (
        spark.read.parquet(f"{tmp_path}/progress")
        .filter("is_next")
        .first()
        .batch_start_dt
        == START + 2 * DAY
    )

    run("watch daily_velocity --warehouse @/service --topic @/topic --drain")
    assert "busy" in run("findings daily_velocity --warehouse @/service")
    run("split --warehouse @/service")
    run("expire --warehouse @/service --now 9000-01-01T00:00+02:00")
    assert (warehouse.read(TX_DENIED).count(), warehouse.read(TX).count()) == (1, 3)


def test_imports_tables_and_merges_edits(spark, run, tmp_path):
    write_tables(
        tmp_path,
        {PARTY: [("a", "Ann")], STATS_EDITS: [(1, MACHINE_TIME, "to", "a", True)]},
    )
    run(
        "import-tables --warehouse @/service --format parquet --option path=@/{table}.parquet party"
    )
    run("submit-edits --warehouse @/service @/stats_edits.parquet")
    run("merge-edits --warehouse @/service")
    run("refresh party_blacklisted --warehouse @/service")
    assert Warehouse(spark, f"{tmp_path}/service").read(
        PARTY_BLACKLISTED
    ).collect() == [("a", "Ann", False, True)]
    assert "/stats_edits/part=" in run(
        "unused-folders --warehouse @/service --grace-hours 0"
    )
    sync_output = run(
        "sync --warehouse @/service --kind folder --option path=@/store party to_party_stats"
    )
    assert json.loads(sync_output) == {"party": 1, "to_party_stats": 1}


def test_batch_and_maintenance_commands_on_attached_tables(
    spark, run, tmp_path, awkward_dir
):
    warehouse = Warehouse(spark, f"{tmp_path}/service")
    run(
        f"attach --warehouse @/service --tables {awkward_dir} tx ops_batch from_party_stats to_party_stats"
    )
    assert "|true |" in run("ready-windows --warehouse @/service")
    for command, reference_sql in (
        ("catch-up", sql.STATS_AFTER_CATCH_UP),
        ("backfill", sql.REBUILT_STATS),
    ):
        run(f"{command} --warehouse @/service")
        assert_matches_sql(warehouse.stats().drop("reason"), reference_sql, awkward_dir)

    (tmp_path / "twice.txt").write_text(
        "\n".join([line("newcomer", "shop", START)] * 2)
    )
    run("bulk-load --warehouse @/service @/twice.txt")
    run("deduplicate --warehouse @/service")
    assert warehouse.read(TX).count() == len(run_sql(sql.FIRST_WRITES, awkward_dir)) + 1


def test_trains_and_applies_models(run, tmp_path, awkward_dir):
    (tmp_path / "day.txt").write_text(line("climber", "sink", START))
    run(f"attach --warehouse @/service --tables {awkward_dir} tx party_reviews")
    run("publish --topic @/topic @/day.txt")
    run("train-abuse --warehouse @/service --cut 2023-04-24")
    run("watch risk_scoring --warehouse @/service --topic @/topic --drain")
    for command in (
        "findings risk_scoring",
        "score-surprise --topic @/topic",
        "forecast-trips --cut 2023-03-29 --weeks 2",
        "propose-limits --cut 2023-03-29",
        "segment-parties",
    ):
        assert "climber" in run(f"{command} --warehouse @/service --show 200")


def test_every_query_is_listed_and_documented(run):
    descriptions = dict(entry.split(": ", 1) for entry in run("queries").splitlines())
    assert descriptions.keys() == QUERIES.keys() and all(
        description.endswith(".") for description in descriptions.values()
    )
    documentation = (Path(__file__).parents[1] / "QUERIES.md").read_text()
    assert [
        name
        for name, description in descriptions.items()
        if f"| `{name}` | {description} |" not in documentation
    ] == []


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("batch --warehouse @/service --window-hours 0", "positive length"),
        ("attach --warehouse @/service --tables @ tx", "no table at"),
        (
            "initial-load --warehouse @/service --topic @/topic --option oops",
            "KEY=VALUE",
        ),
    ],
)
def test_invalid_input_exits_with_error_message(run, capsys, command, complaint):
    with pytest.raises(SystemExit):
        run(command)
    assert complaint in capsys.readouterr().err
