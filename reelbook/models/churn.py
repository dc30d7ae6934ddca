"""Predict customer churn, defined as no rentals in the next quarter."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.times import truncate_to_day
from reelbook.models.logistic import LogisticModel
from reelbook.scratch import stage
from reelbook.sources.tables import Source, open_tables

FEATURES = (
    "idle_days",
    "tenure",
    "visits",
    "visits_last_quarter",
    "visits_last_year",
    "visits_missed",
)
# Train on a full year of quarters to avoid seasonal bias.
TRAINING_QUARTERS = 4


def customer_churn_prediction(
    spark: SparkSession, source: Source, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Predict churn probability over the three months from `cutoff` for customers who rented before it.

    The model is trained on the quarters before the cutoff, whose outcomes were already known. Features are
    computed as of the start of each quarter, and the label is whether the customer had no rentals in it.
    The returned `churned` column is the actual outcome after the cutoff and is not used for prediction.
    """
    rentals = (
        open_tables(spark, source).read("rental", "customer_id", "rental_date").dropna()
    )
    snapshots = stage(_build_quarterly_snapshots(rentals, cutoff))
    model = LogisticModel.fit(
        snapshots.filter(F.col("quarters_back") > 0), FEATURES, "churned"
    )
    current_snapshot = snapshots.filter(F.col("quarters_back") == 0)
    return current_snapshot.select(
        "customer_id", "past_rentals", "churned", model.probability()
    )


def _build_quarterly_snapshots(rentals: DataFrame, cutoff: date) -> DataFrame:
    """Build one row per customer and quarter starting after their first rental. A visit is a day with rentals."""
    quarter_start = F.add_months(F.lit(cutoff), -3 * F.col("quarters_back"))
    quarter_end = F.add_months(F.lit(cutoff), 3 - 3 * F.col("quarters_back"))
    visit_age_days = F.when(
        F.col("day") < quarter_start, F.datediff(quarter_start, "day")
    )
    # Expected number of visits during the idle period at the customer's historical visit rate.
    missed_visits = (
        F.col("idle_days")
        * F.col("visits")
        / (F.col("tenure") - F.col("idle_days") + 90)
    )
    return (
        rentals.groupBy("customer_id", truncate_to_day("rental_date").alias("day"))
        .agg(F.count("*").alias("rentals"))
        # Partition by customer to avoid a shuffle after the explode. Skew is bounded by one row per customer per day.
        .repartition("customer_id")
        .withColumn(
            "quarters_back", F.explode(F.sequence(F.lit(0), F.lit(TRAINING_QUARTERS)))
        )
        .withColumn("age", visit_age_days)
        .groupBy("customer_id", "quarters_back")
        .agg(
            F.sum(F.when(F.col("age").isNotNull(), F.col("rentals"))).alias(
                "past_rentals"
            ),
            F.min("age").alias("idle_days"),
            F.max("age").alias("tenure"),
            F.count("age").alias("visits"),
            F.count_if(F.col("age") <= 91).alias("visits_last_quarter"),
            F.count_if(F.col("age") <= 365).alias("visits_last_year"),
            (
                F.count_if(
                    (F.col("day") >= quarter_start) & (F.col("day") < quarter_end)
                )
                == 0
            ).alias("churned"),
        )
        .filter(F.col("visits") > 0)
        .withColumn("visits_missed", missed_visits)
        .withColumns({name: F.log1p(name) for name in FEATURES})
    )
