"""Test the models' exact computations against SQL and evaluate model quality on held-out data."""

import random
from datetime import date, datetime
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from paysieve import DataFolder, Warehouse
from paysieve.functions.times import day_of
from paysieve.learning import abuse, queries, segments, sql, surprise, trips
from paysieve.learning.logistic import LogisticModel, area_under_roc
from paysieve.operators.sql import PARSED_MESSAGES
from paysieve.sources.tables import PARTY_REVIEWS, TX, TX_MESSAGES
from tests.builders import (
    create_dataframe,
    build_message_rows,
    payload,
    payments,
    store,
)
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.work import counting_rows

NOON = datetime(2023, 3, 1, 12)
VALID_MESSAGES = (
    f"WITH {PARSED_MESSAGES} SELECT msg_id, from_party_id, to_party_id FROM payments"
)


def pairwise_auc(positive_scores, negative_scores):
    return (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2


def auc(rows, label_col):
    return pairwise_auc(
        *(
            [row.score for row in rows if row[label_col] is outcome]
            for outcome in (True, False)
        )
    )


@pytest.mark.usefixtures("large_plans")
def test_area_under_roc_counts_ties_as_half(spark):
    rng = random.Random(1)
    scored = spark.createDataFrame(
        [(rng.randrange(9) / 8, rng.choice([True, False, None])) for _ in range(200)],
        "score double, label boolean",
    )
    assert area_under_roc(scored, "label") == pytest.approx(
        auc(scored.collect(), "label")
    )
    assert area_under_roc(scored.where("label"), "label") is None


def test_abuse_scores_cover_every_party(result_of, data_dir):
    scores = result_of(queries.learn_abuse_score)
    assert_matches_sql(scores.drop("score"), sql.PARTY_LABELS, data_dir)
    assert all(0 <= row.score <= 1 for row in scores.collect())


def test_abuse_model_ranks_held_out_parties_and_reloads(spark, sample_dir):
    warehouse = Warehouse.working_copy(DataFolder(spark, sample_dir), TX, PARTY_REVIEWS)
    reported_auc = abuse.train(warehouse, queries.REVIEWS_HELD_OUT_FROM)
    scores = warehouse.read(abuse.ABUSE_SCORES)
    assert reported_auc == pytest.approx(
        auc(scores.where("held_out").collect(), "label")
    )
    assert reported_auc >= 0.75

    reloaded = LogisticModel.from_rows(warehouse.read(abuse.ABUSE_MODEL))
    rescored = abuse.behaviour_features(warehouse.read(TX)).select(
        "party_id", reloaded.score()
    )
    assert_same_rows(rescored.collect(), scores.select("party_id", "score").collect())


def test_single_class_training_data_gives_constant_scores(warehouse):
    reviews = [
        (1, "a", datetime(2023, 4, 1), True),
        (2, "b", datetime(2023, 5, 1), False),
    ]
    store(
        warehouse,
        {
            TX: payments("a", "b", NOON, 5) + payments("c", "b", None),
            PARTY_REVIEWS: reviews,
        },
    )
    assert abuse.train(warehouse, queries.REVIEWS_HELD_OUT_FROM) is None
    assert [row.score for row in warehouse.read(abuse.ABUSE_SCORES).collect()] == [
        0.5
    ] * 3


def test_streamed_risk_matches_sender_score(result_of, data_dir):
    scores = {
        row.party_id: row.score
        for row in result_of(queries.learn_abuse_score).collect()
    }
    streamed = sorted(result_of(queries.stream_model_scoring).collect())
    assert [row[:2] for row in streamed] == sorted(
        row[:2] for row in run_sql(VALID_MESSAGES, data_dir)
    )
    expected = [scores.get(row.from_party_id) for row in streamed]
    assert [row.risk for row in streamed] == pytest.approx(expected, abs=1e-3)


def test_stream_scoring_raises_without_model(warehouse, topic):
    with pytest.raises(LookupError):
        abuse.RiskScoring(warehouse).drain(topic.stream())


def test_trip_risks_cover_every_party_seen_before_cutoff(result_of, data_dir):
    risks = result_of(queries.learn_trip_risk)
    assert_matches_sql(risks.drop("score"), sql.HELD_OUT_TRIPS, data_dir)
    assert all(0 <= row.score <= 1 for row in risks.collect())


def test_trip_model_predicts_without_data_leakage(spark, sample_dir):
    cutoff = queries.PAYMENTS_HELD_OUT_FROM
    warehouse = Warehouse.working_copy(DataFolder(spark, sample_dir), TX)
    reported_auc = trips.forecast(warehouse, cutoff)
    risks = sorted(warehouse.read(trips.TRIP_RISKS).collect())
    assert reported_auc == pytest.approx(auc(risks, "tripped"))
    assert reported_auc >= 0.7

    with warehouse.transaction() as txn:
        txn.replace(TX, txn.read(TX).where(day_of("tx_dt") < cutoff))
    trips.forecast(warehouse, cutoff)
    risks_without_holdout = sorted(warehouse.read(trips.TRIP_RISKS).collect())
    assert [row.score for row in risks_without_holdout] == pytest.approx(
        [row.score for row in risks], abs=1e-9
    )


def test_learned_limits_outperform_global_limit(result_of, data_dir, sample_dir):
    limits = result_of(queries.learn_party_limits).toPandas()
    daily_counts = pd.DataFrame(
        run_sql(sql.DAILY_COUNTS, data_dir), columns=["role", "party_id", "day", "cnt"]
    )
    train = daily_counts[daily_counts.day < date(2023, 3, 29)]
    assert_same_rows(
        limits[["role", "party_id"]].values,
        train[["role", "party_id"]].drop_duplicates().values,
    )

    holdout = daily_counts.drop(train.index).merge(limits)
    exceeded = holdout.cnt > holdout.max_limit
    assert (limits.later_days.sum(), limits.exceeded_days.sum()) == (
        len(holdout),
        exceeded.sum(),
    )
    assert limits.max_limit.min() >= 1

    def pinball_loss(limit):
        return np.maximum(
            0.95 * (holdout.cnt - limit), 0.05 * (limit - holdout.cnt)
        ).mean()

    # The edge-case dataset has too few days to estimate a quantile.
    if data_dir == sample_dir:
        assert exceeded.mean() <= 0.07 and pinball_loss(
            holdout.max_limit
        ) < pinball_loss(train.cnt.quantile(0.95))


def test_volume_anomalies_match_sql(result_of, data_dir):
    assert_matches_sql(
        result_of(queries.learn_volume_anomalies), sql.VOLUME_ANOMALIES, data_dir
    )


def test_segments_converge_to_compact_clusters(result_of, data_dir):
    result = result_of(queries.learn_party_segments)
    assert_matches_sql(result.drop("segment", "distance"), sql.PARTY_ACTIVITY, data_dir)
    rows = result.collect()
    points = np.log1p([row[1:5] for row in rows])
    labels = np.array([row.segment for row in rows])
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.45 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    next_centroids = np.array(
        [
            points[distances.argmin(axis=1) == segment].mean(axis=0)
            for segment in range(5)
        ]
    )
    assert np.linalg.norm(next_centroids - centroids, axis=1).max() < segments.TOLERANCE


def test_segments_with_fewer_distinct_points_than_clusters(warehouse):
    store(warehouse, {TX: payments("a", "b", NOON) + payments("c", "d", NOON)})
    labels = {
        row.party_id: row.segment
        for row in segments.segment_parties(warehouse).collect()
    }
    assert labels["a"] == labels["c"] != labels["b"] == labels["d"]
    assert [
        row.members for row in warehouse.read(segments.SEGMENT_CENTRES).collect()
    ] == [2, 2]


def test_surprise_scores_cover_every_valid_message(result_of, data_dir):
    scored = result_of(queries.learn_payment_surprise).collect()
    assert_same_rows([row[:3] for row in scored], run_sql(VALID_MESSAGES, data_dir))
    assert all(
        0 < row.probability <= 1 and row.explained_by in surprise.MIXTURE_COMPONENTS
        for row in scored
    )
    assert [2**-row.surprise for row in scored] == pytest.approx(
        [row.probability for row in scored]
    )


def test_real_receivers_have_lower_surprise_than_shuffled_receivers(spark, sample_dir):
    _, senders, receivers = zip(
        *sorted(run_sql(VALID_MESSAGES, sample_dir)), strict=True
    )
    variants = {
        True: receivers,
        False: random.Random(1).sample(receivers, len(receivers)),
    }
    rows = [
        (is_real, *pair)
        for is_real, payees in variants.items()
        for pair in zip(senders, payees, strict=True)
    ]
    pairs = spark.createDataFrame(
        rows, "real boolean, from_party_id string, to_party_id string"
    )
    tx = DataFolder(spark, sample_dir).read(TX)
    weights = surprise.fit_weights(tx)
    scored = surprise.score_payments(pairs, tx, weights).withColumn(
        "score", -F.col("surprise")
    )
    assert auc(scored.collect(), "real") > 0.75
    next_weights = surprise.run_em_step(weights, surprise.held_out_likelihoods(tx))
    assert next_weights == pytest.approx(weights, abs=surprise.TOLERANCE)


@pytest.mark.usefixtures("large_plans")
def test_probabilities_per_sender_sum_to_at_most_one(spark, awkward_dir):
    tx = DataFolder(spark, awkward_dir).read(TX)
    parties = [row.party_id for row in run_sql(sql.PARTY_ACTIVITY, awkward_dir)] + [
        "newcomer"
    ]
    pairs = spark.createDataFrame(
        product(parties, parties), "from_party_id string, to_party_id string"
    )
    weights = dict(
        zip(surprise.MIXTURE_COMPONENTS, [0.4, 0.2, 0.1, 0.2, 0.1], strict=True)
    )
    totals = (
        surprise.score_payments(pairs, tx, weights)
        .groupBy("from_party_id")
        .agg(F.sum("probability"))
    )
    # The only unassigned probability mass comes from two-hop walks that return to the sender.
    assert all(0.75 <= total <= 1 + 1e-9 for _, total in totals.collect())


def test_training_and_scoring_share_one_graph(spark, warehouse):
    party_exprs = "id % 5 AS from_party_id", "id % 7 AS to_party_id"
    time_expr = "TIMESTAMP_NTZ '2023-03-01 12:00' + id * INTERVAL 1 SECOND AS tx_dt"
    with warehouse.transaction() as txn:
        txn.append(
            TX, spark.range(50_000).selectExpr("id AS tx_id", time_expr, *party_exprs)
        )
    messages = create_dataframe(
        spark, TX_MESSAGES, build_message_rows(payload("1", "2", NOON))
    )
    with counting_rows(spark) as row_counts:
        assert len(surprise.train_and_score(warehouse, messages).collect()) == 1
    # One of the two full scans finds the holdout cutoff. Any further reads are of aggregates with far fewer rows.
    assert row_counts["read"] // 50_000 == 2


@pytest.mark.usefixtures("large_plans")
def test_probabilities_match_adjacency_matrix_reference(spark):
    rng = np.random.default_rng(4)
    adj = rng.integers(1, 4, (12, 12)) * (rng.random((12, 12)) < 0.1) + np.roll(
        np.eye(12, dtype=int), 1, axis=1
    )
    np.fill_diagonal(adj, 0)
    tx = [
        row
        for (a, b), count in np.ndenumerate(adj)
        for row in payments(str(a), str(b), NOON, count)
    ]
    forward, reverse, walk = (
        counts / counts.sum(axis=1, keepdims=True)
        for counts in (adj, adj.T, adj + adj.T)
    )
    weights = dict(
        zip(surprise.MIXTURE_COMPONENTS, [0.4, 0.25, 0.2, 0.1, 0.05], strict=True)
    )
    components = forward, reverse, walk @ walk, adj.sum(axis=0) / adj.sum(), 1 / 13
    mixture = sum(
        weight * component
        for weight, component in zip(weights.values(), components, strict=True)
    )
    expected = {
        (str(a), str(b)): probability
        for (a, b), probability in np.ndenumerate(mixture)
        if a != b
    }
    pairs = spark.createDataFrame(
        list(expected), "from_party_id string, to_party_id string"
    )
    scored = surprise.score_payments(
        pairs, create_dataframe(spark, TX, tx), weights
    ).collect()
    assert {row[:2]: row.probability for row in scored} == pytest.approx(expected)
