"""Tests that compare sketch estimates with exact SQL results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from paysieve.sketches import distinct, membership, queries, sql
from paysieve.sources.tables import STATS
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql


def pair_with_exact_rows(result_df, statement, data_dir, num_key_columns):
    """Return (approximate, exact) row pairs, asserting that their leading key columns match."""
    pairs = list(
        zip(
            sorted(result_df.collect()),
            sorted(run_sql(statement, data_dir)),
            strict=True,
        )
    )
    assert all(
        approx[:num_key_columns] == exact[:num_key_columns] for approx, exact in pairs
    )
    return pairs


def test_active_parties(result_of, data_dir):
    for approx, exact in pair_with_exact_rows(
        result_of(queries.approx_active_parties), sql.EXACT_ACTIVE_PARTIES, data_dir, 2
    ):
        assert approx[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_counterparties(result_of, data_dir):
    for approx, exact in pair_with_exact_rows(
        result_of(queries.approx_counterparties), sql.EXACT_COUNTERPARTIES, data_dir, 3
    ):
        assert 1 <= approx.counterparties <= approx.tx_cnt
        assert approx.counterparties == pytest.approx(
            exact.counterparties, rel=0.05, abs=1
        )


def test_volume_quantiles(result_of, data_dir):
    assert_matches_sql(
        result_of(queries.approx_volume_quantiles), sql.VOLUME_QUANTILES, data_dir
    )


def test_party_lookup(result_of, data_dir):
    pairs = pair_with_exact_rows(
        result_of(queries.approx_party_lookup), sql.EXACT_PARTY_LOOKUP, data_dir, 2
    )
    assert all(approx.maybe_known for approx, _ in pairs if approx.maybe_blacklisted)
    for flag in ("known", "blacklisted"):
        assert all(approx[f"maybe_{flag}"] for approx, exact in pairs if exact[flag])
        false_positive_flags = [
            approx[f"maybe_{flag}"] for approx, exact in pairs if not exact[flag]
        ]
        assert sum(false_positive_flags) <= max(5, 0.02 * len(false_positive_flags))


def test_daily_sketches_support_date_ranges_and_ignore_duplicates(spark):
    tx = spark.range(0, 60_000, numPartitions=1).selectExpr(
        "make_timestamp_ntz(2023, 3, 1 + id div 20000, 0, 0, 0) AS tx_dt",
        "string(id) AS from_party_id",
        "string(id + 10000) AS to_party_id",
    )
    sketches = distinct.daily_sketches(tx)
    sketches_with_duplicates = distinct.daily_sketches(tx.union(tx).repartition(3))
    assert distinct.parties_between(
        sketches, date(2023, 3, 2), date(2023, 3, 9)
    ) == pytest.approx(50_000, rel=0.03)
    expected_df = distinct.active_parties(sketches).withColumn(
        "tx_cnt", 2 * F.col("tx_cnt")
    )
    assert_same_rows(
        distinct.active_parties(sketches_with_duplicates).collect(),
        expected_df.collect(),
    )


@pytest.mark.parametrize("rows", [0, 3, 40_000])
def test_filter_size_and_false_positive_rate_are_bounded_when_all_parties_are_blacklisted(
    spark, warehouse, rows
):
    with warehouse.transaction() as txn:
        txn.append(
            STATS["to"],
            spark.range(rows).selectExpr(
                "string(id) AS to_party_id", "true AS blacklisted"
            ),
        )
    party_filter = membership.refresh_filter(warehouse)
    (segment,) = warehouse.snapshot().segments(membership.PARTY_FILTER)
    assert segment.size <= 4 * rows + 4096

    parties = spark.range(rows + 20_000).selectExpr(
        "'to' AS role", "string(id) AS party_id", f"id < {rows} AS stored"
    )
    result_df = membership.probe_filter(parties, party_filter)
    assert result_df.filter(F.col("stored") & ~F.col("maybe_blacklisted")).isEmpty()
    assert (
        result_df.filter(~F.col("stored") & F.col("maybe_known")).count()
        <= 0.02 * 20_000
    )
