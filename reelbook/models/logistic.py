"""Logistic regression over named numeric columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.scratch import scratch_scope, stage


@dataclass(frozen=True)
class LogisticModel:
    """Fitted parameters stored as plain floats, so they can be serialised as text and used in column expressions."""

    intercept: float
    coefficients: dict[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        weight: str | None = None,
    ) -> Self:
        """Fit a binary classifier on a boolean label column. Features must be non-null.

        One pseudo-observation per class, with weight 0.5, is added as a prior so that the model can
        be fitted even when the input is empty or contains a single class.
        """
        observed_df = df.select(
            F.array(*feature_cols).cast("array<double>").alias("features"),
            F.col(label_col).cast("double").alias("label"),
            (F.col(weight) if weight else F.lit(1)).cast("double").alias("weight"),
        )
        prior_df = df.sparkSession.range(2, numPartitions=1).select(
            F.lit([0.0] * len(feature_cols)), "id", F.lit(0.5)
        )
        with scratch_scope():
            train_df = (
                stage(observed_df)
                .union(prior_df)
                .withColumn("features", array_to_vector(F.col("features")))
            )
            model = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4).fit(
                train_df
            )
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        )

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        log_odds = sum(
            (F.col(name) * coef for name, coef in self.coefficients.items()),
            F.lit(self.intercept),
        )
        return (1 / (1 + F.exp(-log_odds))).alias("probability")
