"""Logistic risk models: fitted with MLlib, stored as a table of weights, and applied as a plain column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.plans.literals import values_to_df
from paysieve.plans.ordered import running_sum

MODEL_SCHEMA = "feature string, weight double"
INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        penalty: float = 0.02,
    ) -> Self:
        """Fit to a boolean label with an L2 penalty. If either class is missing, the model always predicts 0.5."""
        if train_df.select(label_col).distinct().count() < 2:
            return cls(0.0, {})
        vectors = train_df.select(
            array_to_vector(F.array(*feature_cols)).alias("features"),
            F.col(label_col).cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=penalty, tol=1e-5).fit(vectors)
        return cls(
            model.intercept,
            dict(zip(feature_cols, map(float, model.coefficients), strict=True)),
        )

    @classmethod
    def from_rows(cls, model_df: DataFrame) -> Self:
        """Load a model from a DataFrame produced by `rows`."""
        weights = dict(model_df.collect())
        if INTERCEPT not in weights:
            raise LookupError("no model has been saved")
        return cls(weights.pop(INTERCEPT), weights)

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with `MODEL_SCHEMA`."""
        entries = {INTERCEPT: self.intercept, **self.weights}.items()
        pairs = (
            F.struct(F.lit(name).alias("feature"), F.lit(weight).alias("weight"))
            for name, weight in entries
        )
        return values_to_df(spark, "pair", pairs).select("pair.*")

    def score(self) -> Column:
        """Return an expression that computes the predicted probability from the feature columns."""
        log_odds = sum(
            (F.col(name) * weight for name, weight in sorted(self.weights.items())),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-log_odds))


def area_under_roc(predictions: DataFrame, label_col: str) -> float | None:
    """Compute the ROC AUC of `score`, counting ties as 0.5. Return None if either class is missing."""
    counts_by_score = predictions.groupBy("score").agg(
        F.count_if(label_col).alias("hits"),
        F.count_if(~F.col(label_col)).alias("misses"),
    )
    cumulative = running_sum(
        counts_by_score, [], ["score"], F.col("misses"), "misses_so_far"
    )
    u_statistic = F.sum(F.col("hits") * (F.col("misses_so_far") - F.col("misses") / 2))
    return cumulative.agg(
        F.try_divide(u_statistic, F.sum("hits").cast("double") * F.sum("misses"))
    ).first()[0]
