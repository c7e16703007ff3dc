"""Cluster parties by activity, so that rules can differ for casual users, merchants and bulk senders."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.operators.activity import has_distinct_parties
from paysieve.plans.scratch import materialize
from paysieve.reports.parties import ACTIVITY_COUNTS, party_activity
from paysieve.sources.tables import TX, Table
from paysieve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# K-means converges when no centroid moves further than this in one iteration. There is no separate iteration limit.
TOLERANCE = 0.005
UNLIMITED_STEPS = 2**31 - 1

SEGMENT_CENTRES = Table(
    "segment_centres", "segment int, members bigint, centre array<double>"
)


def segment_parties(
    warehouse: Warehouse, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each party's activity counts, k-means `segment` and `distance` to the segment's centroid.

    The features are ln(1 + x) of the counts. Each segment's centroid (the mean of its members) and size are saved.
    """
    with warehouse.transaction() as txn:
        activity = party_activity(txn.read(TX).filter(has_distinct_parties()))
        parties = _fit_predict_kmeans(
            materialize(activity.select("party_id", *ACTIVITY_COUNTS)),
            num_segments,
            seed,
        )
        segment_aggs = F.count("*").alias("members"), F.array(
            *map(F.avg, _log_activity_features())
        ).alias("centre")
        centroids = txn.replace(
            SEGMENT_CENTRES, parties.groupBy("segment").agg(*segment_aggs)
        )
    distance = F.sqrt(
        sum(
            (feature - F.col("centre")[dim]) ** 2
            for dim, feature in enumerate(_log_activity_features())
        )
    )
    # Safe to broadcast: there is only one centroid per segment.
    return parties.join(F.broadcast(centroids), "segment").select(
        *parties.columns, distance.alias("distance")
    )


def _fit_predict_kmeans(parties: DataFrame, num_segments: int, seed: int) -> DataFrame:
    if parties.isEmpty():
        return parties.withColumn("segment", F.lit(0))
    vectors = parties.withColumn(
        "features", array_to_vector(F.array(*_log_activity_features()))
    )
    model = KMeans(
        k=num_segments,
        seed=seed,
        tol=TOLERANCE,
        maxIter=UNLIMITED_STEPS,
        predictionCol="segment",
    ).fit(vectors)
    log.info("the segments settled after %d steps", model.summary.numIter)
    return model.transform(vectors).drop("features")


def _log_activity_features() -> list[Column]:
    return [F.log1p(name) for name in ACTIVITY_COUNTS]
