"""Predict at checkout whether a rental will be returned late."""

from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.columns import sum_columns
from reelbook.functions.rentals import due_at
from reelbook.functions.times import TimestampLike, is_before
from reelbook.models.logistic import LogisticModel
from reelbook.operators.joins import lookup
from reelbook.plans import chains
from reelbook.scratch import resolve_output_folder, stage
from reelbook.sources.tables import Source, open_tables
from reelbook.storage.commits import CommitLog

FEATURES = ("habit", "allowance")
# Pseudocount that shrinks a customer's late rate towards the global rate when they have few returns.
PRIOR_RENTALS = 4


@dataclass(frozen=True)
class LateReturnModel:
    """Logistic regression on the customer's historical late rate and the film's allowed rental duration."""

    regression: LogisticModel
    records: DataFrame
    late_share: float

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Fit the model on completed rentals with `customer_id`, `rental_duration` and the label `late`."""
        counts = stage(
            train_df.groupBy("customer_id", "rental_duration", "late").agg(
                F.count("*").alias("rentals")
            )
        )
        late_flag = F.col("late").cast("int")
        agg_exprs = [
            F.sum("rentals").alias("returns"),
            F.sum(late_flag * F.col("rentals")).alias("late_returns"),
        ]
        totals = counts.agg(*agg_exprs).fillna(0).first()
        global_late_rate = (totals.late_returns + 0.5) / (totals.returns + 1)
        customer_stats = stage(
            counts.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(*agg_exprs)
        )
        # Customers with the same counts yield identical examples. Merging them keeps the training set small.
        examples = (
            lookup(counts, customer_stats, how="left")
            .groupBy("returns", "late_returns", "rental_duration", "late")
            .agg(*sum_columns("rentals"))
        )
        # Use leave-one-out counts to avoid target leakage and match what is available at scoring time.
        features = _build_features(
            F.col("returns") - 1, F.col("late_returns") - late_flag, global_late_rate
        )
        regression = LogisticModel.fit(
            examples.withColumns(features), FEATURES, "late", weight="rentals"
        )
        return cls(regression, customer_stats, global_late_rate)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model version saved at `path`."""
        commit = CommitLog(spark, path).latest()
        if not commit.folders:
            raise FileNotFoundError(f"No model is saved at {path}")
        customer_stats = spark.read.parquet(f"{path}/{commit.folders[0]}")
        return cls(
            LogisticModel(**commit.details["regression"]),
            customer_stats,
            commit.details["late_share"],
        )

    def save(self, path: str) -> None:
        """Save the model and its per-customer return counts to `path`, replacing any previous version."""
        log = CommitLog(self.records.sparkSession, path)
        previous_commit = log.latest()
        folder = log.new_version(previous_commit)
        self.records.write.parquet(str(folder))
        log.publish(
            previous_commit,
            [folder.name],
            regression=asdict(self.regression),
            late_share=self.late_share,
        )

    def score(self, rentals: DataFrame) -> DataFrame:
        """Add `probability` to rentals with `customer_id` and `rental_duration`. Unseen customers use the global rate."""
        enriched_df = lookup(rentals, self.records, how="left")
        features_df = enriched_df.withColumns(
            _build_features(F.col("returns"), F.col("late_returns"), self.late_share)
        )
        return features_df.select(*rentals.columns, self.regression.probability())


def late_return_prediction(
    spark: SparkSession,
    source: Source,
    cutoff: TimestampLike = "2024-10-01",
    output: str | None = None,
) -> DataFrame:
    """Return the late-return probability and actual outcome, if known, for rentals made on or after `cutoff`.

    The model is trained on rentals checked out and returned before the cutoff, and is saved to `output`.
    """
    tables = open_tables(spark, source)
    rentals = tables.read(
        "rental",
        "rental_id",
        "customer_id",
        "inventory_id",
        "rental_date",
        "return_date",
    )
    rental_durations = tables.read("film", "film_id", "rental_duration").dropna()
    outcomes = stage(
        lookup(
            rentals.filter(F.col("rental_date").isNotNull()),
            chains.copy_films(tables),
            rental_durations,
        ).select(
            "rental_id",
            "customer_id",
            "rental_duration",
            (F.col("return_date") > due_at()).alias("late"),
            is_before("rental_date", cutoff).alias("was_taken"),
            is_before("return_date", cutoff).alias("was_back"),
        )
    )
    model = LateReturnModel.fit(outcomes.filter(F.col("was_taken") & F.col("was_back")))
    model.save(resolve_output_folder(spark, output, "late-return-model"))
    return model.score(outcomes.filter(~F.col("was_taken"))).select(
        "rental_id", "late", "probability"
    )


def _build_features(
    returns: Column, late_returns: Column, global_late_rate: float
) -> dict[str, Column]:
    late_rate = (F.zeroifnull(late_returns) + PRIOR_RENTALS * global_late_rate) / (
        F.zeroifnull(returns) + PRIOR_RENTALS
    )
    return {
        "habit": F.log(late_rate / (1 - late_rate)),
        "allowance": F.log1p(F.greatest("rental_duration", F.lit(0))),
    }
