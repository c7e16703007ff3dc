"""Test batch job outputs against reference SQL."""

from datetime import datetime

import pytest

from paysieve.functions.text import TIME_FORMAT
from paysieve.functions.times import utc_now
from paysieve.jobs import queries, sql
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql

SQL_BY_QUERY = {
    queries.bulk_load_files: sql.LOADED_AND_REJECTED_LINES,
    queries.files_to_blacklist: sql.FIRST_BLACKLIST,
    queries.batch_stats_sticky: sql.STATS_AFTER_STICKY_BATCH,
    queries.batch_stats_sequential: sql.STATS_AFTER_SEQUENTIAL_BATCH,
    queries.batch_stats_with_midnight: sql.STATS_AFTER_BATCH_WITH_MIDNIGHT,
    queries.batch_catch_up: sql.STATS_AFTER_CATCH_UP,
    queries.batch_party_registry: sql.REGISTRY_AFTER_NEXT_BATCH,
    queries.window_readiness: sql.PENDING_WINDOWS,
    queries.backfill_stats: sql.REBUILT_STATS,
    queries.backfill_stats_sticky: sql.REBUILT_STICKY_STATS,
    queries.merge_stats_edits: sql.EDITED_STATS,
    queries.party_blacklisted_table: sql.BLACKLISTED_PARTIES,
    queries.split_and_sort_tx: sql.APPROVED_AND_DENIED_IN_ORDER,
    queries.expire_tx: sql.UNEXPIRED_TRANSACTIONS,
    queries.dedup_stored_tx: sql.FIRST_WRITES,
    queries.reset_and_reload: sql.TABLES_AFTER_RESET,
    queries.sync_external_store: sql.DELIVERED_ROWS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_job_matches_sql(result_of, data_dir, query):
    assert_matches_sql(result_of(query), SQL_BY_QUERY[query], data_dir)


def test_daily_batch_matches_sql(result_of, data_dir):
    assert_matches_sql(
        result_of(queries.batch_daily_stats).drop("reason"),
        sql.STATS_AFTER_NEXT_BATCH,
        data_dir,
    )


def test_published_messages_match_source_lines(spark, data_dir):
    started_at = utc_now().replace(microsecond=0)
    messages = queries.replay_files_to_topic(spark, data_dir).collect()
    assert_same_rows(
        [[message.line] for message in messages],
        run_sql("SELECT line FROM tx_lines", data_dir),
    )
    for message in messages:
        assert message.payload == f"1;{message.sent_dt};{message.line}"
        assert (
            started_at <= datetime.strptime(message.sent_dt, TIME_FORMAT) <= utc_now()
        )


def test_paced_replay_preserves_order_and_schedule(result_of, data_dir):
    messages = result_of(queries.replay_history_paced)
    assert_matches_sql(messages.drop("sent_dt", "payload"), sql.PACED_LINES, data_dir)
    for message in messages.collect():
        assert message.payload == f"1;{message.sent_dt};{message.line}"
        assert (
            message.due_at
            <= datetime.strptime(message.sent_dt, TIME_FORMAT)
            <= utc_now()
        )
