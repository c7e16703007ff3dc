"""Predict each party's abuse risk, using manual review verdicts as labels.

Features are based only on transaction times and counterparties. Previous decisions are excluded so that the model
can't simply reproduce the blacklist.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.times import HOUR, day_of, timestamp_literal, time_of_day
from paysieve.learning.logistic import MODEL_SCHEMA, LogisticModel, area_under_roc
from paysieve.operators.activity import COUNTERPARTY_COLUMNS, explode_by_role
from paysieve.operators.parsing import parse_valid_payments
from paysieve.plans.joins import skew_join
from paysieve.plans.scratch import Scratch
from paysieve.sources.tables import PARTY_REVIEWS, TX, Table
from paysieve.sources.warehouse import Transaction, Warehouse
from paysieve.streaming.job import StreamJob
from paysieve.streaming.lookups import LookupSource

log = logging.getLogger(__name__)

NIGHT_END = 6 * HOUR

ABUSE_MODEL = Table("abuse_model", MODEL_SCHEMA)
ABUSE_SCORES = Table(
    "abuse_scores", "party_id string, label boolean, held_out boolean, score double"
)
SCORED_MESSAGES = Table(
    "scored_messages", "msg_id bigint, from_party_id string, risk double"
)

_SCORES = LookupSource(
    "abuse scores",
    (ABUSE_SCORES,),
    lambda tables: tables.read(ABUSE_SCORES).select("party_id", "score"),
)


def behaviour_features(tx: DataFrame) -> DataFrame:
    """Build one row of numeric features (log counts and smoothed ratios) per `party_id`, across both roles."""
    party_payments = explode_by_role(tx, "tx_dt", counterparty=COUNTERPARTY_COLUMNS)
    is_sender = F.col("role") == "from"
    is_night = time_of_day("tx_dt") < F.lit(NIGHT_END)
    sent, received = F.col("sent"), F.col("received")
    count_aggs = (
        F.count_if(is_sender).alias("sent"),
        F.count_if(~is_sender).alias("received"),
    )

    def smoothed_ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / (denominator + 2)

    counterparty_counts = party_payments.groupBy("party_id", "counterparty").agg(
        *count_aggs
    )
    counterparty_features = counterparty_counts.groupBy("party_id").agg(
        F.log1p(F.count_if(sent > 0)).alias("payees"),
        F.log1p(F.count_if(received > 0)).alias("payers"),
        F.log1p(F.count_if(sent + received == 1)).alias("one_off_partners"),
        smoothed_ratio(F.count_if(sent + received == 1), F.count("*")).alias(
            "one_off_share"
        ),
        smoothed_ratio(F.count_if((sent > 0) & (received > 0)), F.count("*")).alias(
            "two_way_share"
        ),
        smoothed_ratio(F.max(sent + received), F.sum(sent + received)).alias(
            "top_partner_share"
        ),
    )
    daily_counts = party_payments.groupBy("party_id", day_of("tx_dt")).agg(
        *count_aggs,
        F.count_if(is_sender & is_night).alias("night_sent"),
        F.count_if(~is_sender & is_night).alias("night_received")
    )
    temporal_features = daily_counts.groupBy("party_id").agg(
        F.log1p(F.sum(sent)).alias("payments_sent"),
        F.log1p(F.sum(received)).alias("payments_received"),
        F.log1p(F.count("*")).alias("active_days"),
        F.log1p(F.max(sent)).alias("peak_day_sent"),
        F.log1p(F.max(received)).alias("peak_day_received"),
        smoothed_ratio(F.sum("night_sent"), F.sum(sent)).alias("night_sent_share"),
        smoothed_ratio(F.sum("night_received"), F.sum(received)).alias(
            "night_received_share"
        ),
    )
    return counterparty_features.join(temporal_features, "party_id")


def review_labels(reviews: DataFrame, held_out_from: datetime) -> DataFrame:
    """Return each reviewed party's `label` (any abusive verdict) and `held_out` flag (based on its first review)."""
    return reviews.groupBy("party_id").agg(
        F.bool_or("abusive").alias("label"),
        (F.min("reviewed_at") >= timestamp_literal(held_out_from)).alias("held_out"),
    )


def train(warehouse: Warehouse, held_out_from: datetime) -> float | None:
    """Train on parties first reviewed before `held_out_from`, then save the model and every party's score.

    Returns the ROC AUC on the held-out parties.
    """
    with warehouse.transaction() as txn, Scratch(warehouse.spark) as scratch:
        features = behaviour_features(txn.read(TX))
        labelled = features.join(
            review_labels(txn.read(PARTY_REVIEWS), held_out_from), "party_id", "left"
        )
        parties = scratch.keep(labelled.fillna({"held_out": False}))
        train_df = parties.filter(F.col("label").isNotNull() & ~F.col("held_out"))
        model = LogisticModel.fit(train_df, features.columns[1:], "label")
        saved_model = LogisticModel.from_rows(
            txn.replace(ABUSE_MODEL, model.rows(txn.spark))
        )
        scores = txn.replace(
            ABUSE_SCORES,
            parties.withColumn("score", saved_model.score()).select(
                *ABUSE_SCORES.columns
            ),
        )
    auc = area_under_roc(scores.filter("held_out"), "label")
    log.info("abuse model: held-out area under the ROC curve %s", auc)
    return auc


@dataclass(frozen=True)
class RiskScoring(StreamJob):
    """Enriches each streamed payment with the sender's score saved by `train`, or null for an unknown sender."""

    name = "risk_scoring"

    def prepare(self, messages: DataFrame) -> DataFrame:
        if not self.warehouse.snapshot().segments(ABUSE_MODEL):
            raise LookupError("train the abuse model before scoring the stream")
        return parse_valid_payments(messages).select("msg_id", "from_party_id")

    def write_batch(self, batch: DataFrame, txn: Transaction) -> None:
        scores = self.lookups.rows_for(
            _SCORES, txn, batch.withColumnRenamed("from_party_id", "party_id")
        )
        risks = scores.selectExpr("party_id AS from_party_id", "score AS risk")
        txn.append(SCORED_MESSAGES, skew_join(batch, risks, ["from_party_id"]))

    def results(self) -> DataFrame:
        return self.warehouse.read(SCORED_MESSAGES)
