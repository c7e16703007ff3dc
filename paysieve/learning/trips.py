"""Predict which parties will violate a rule in the next week."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.rules import Rules
from paysieve.learning.logistic import MODEL_SCHEMA, LogisticModel, area_under_roc
from paysieve.operators.activity import PARTY_KEY, batch_counts
from paysieve.operators.history import with_rule_checks
from paysieve.plans.scratch import Scratch
from paysieve.sources.tables import TX, Table
from paysieve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

HORIZON_DAYS = 7

TRIP_MODEL = Table("trip_model", MODEL_SCHEMA)
TRIP_RISKS = Table(
    "trip_risks", "role string, party_id string, tripped boolean, score double"
)


def build_training_examples(
    counts: DataFrame, cutoffs: list[date], rules: Rules = Rules()
) -> DataFrame:
    """Build one row per cutoff date (`cut`) and party active before it, with the `tripped` label followed by features.

    The label is true if the party violated a rule in the week starting at the cutoff. Features use only daily counts
    before the cutoff, and are expressed as rates to be comparable across cutoffs.
    """
    daily_checks = with_rule_checks(counts, rules).withColumn(
        "cut", F.explode(F.lit(cutoffs))
    )
    age_days = F.datediff("cut", "day")
    is_past = age_days > 0
    past_cnt = F.when(is_past, F.col("cnt"))
    exposure_days = F.max(age_days) + HORIZON_DAYS
    log_rate = F.log(F.sum(past_cnt) / exposure_days)
    single_payment_share = F.count_if(past_cnt == 1) / (F.count(past_cnt) + 1)
    high_volume_share = F.count_if(past_cnt > rules.chg_limit) / exposure_days
    features = {
        "rate": log_rate,
        "rate_squared": log_rate * log_rate,
        "active_share": F.count(past_cnt) / exposure_days,
        "recent_payments": F.log1p(
            F.sum(F.when(is_past & (age_days <= HORIZON_DAYS), past_cnt).otherwise(0))
        ),
        "mean_cnt": F.log(F.avg(past_cnt)),
        "peak_cnt": F.log(F.max(past_cnt)),
        "last_cnt": F.log(F.min_by(past_cnt, F.when(is_past, age_days))),
        "nearness_to_limit": F.least(F.avg(past_cnt) / rules.max_limit, F.lit(1.0))
        ** 2,
        "swings": F.sqrt(single_payment_share * high_volume_share),
        "trip_rate": F.sqrt(F.count_if(is_past & F.col("trips")) / exposure_days),
        "days_idle": F.log(F.min(F.when(is_past, age_days))),
        "is_sender": (F.col("role") == "from").cast("double"),
    }
    grouped = daily_checks.filter(age_days > -HORIZON_DAYS).groupBy(*PARTY_KEY, "cut")
    examples = grouped.agg(
        F.bool_or(~is_past & F.col("trips")).alias("tripped"),
        *(value.alias(name) for name, value in features.items())
    )
    return examples.filter(F.col("rate").isNotNull())


def forecast(
    warehouse: Warehouse,
    cutoff: date,
    rules: Rules = Rules(),
    lookback_weeks: int | None = None,
) -> float | None:
    """Train on the weeks before `cutoff` and save each party's risk of a rule violation in the week starting then.

    Training uses every earlier week that has payments, limited to the last `lookback_weeks` weeks if given.
    Returns the ROC AUC for the forecast week, based on the data stored for it so far.
    """
    with warehouse.transaction() as txn, Scratch(warehouse.spark) as scratch:
        counts = scratch.keep(batch_counts(txn.read(TX)))
        week_offsets = (
            counts.select(F.ceil(F.datediff(F.lit(cutoff), "day") / HORIZON_DAYS))
            .distinct()
            .collect()
        )
        # Skip the earliest week, which has no prior history to build features from.
        train_offsets = sorted(offset for (offset,) in week_offsets if offset > 0)[:-1]
        cutoffs = [
            cutoff - timedelta(HORIZON_DAYS * offset)
            for offset in (0, *train_offsets)
            if lookback_weeks is None or offset <= lookback_weeks
        ]
        examples = scratch.keep(build_training_examples(counts, cutoffs, rules))
        feature_cols = examples.drop(*PARTY_KEY, "cut", "tripped").columns
        model = LogisticModel.fit(
            examples.filter(F.col("cut") < cutoff),
            feature_cols,
            "tripped",
            penalty=0.002,
        )
        txn.replace(TRIP_MODEL, model.rows(txn.spark))
        predictions = examples.filter(F.col("cut") == cutoff).withColumn(
            "score", model.score()
        )
        risks = txn.replace(TRIP_RISKS, predictions.select(*TRIP_RISKS.columns))
    auc = area_under_roc(risks, "tripped")
    log.info("trip model: area under the ROC curve %s in the week from %s", auc, cutoff)
    return auc
