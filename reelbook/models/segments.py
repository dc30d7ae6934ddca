"""Segment customers by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.money import money_or_zero, money_sum
from reelbook.functions.times import truncate_to_day
from reelbook.scratch import stage
from reelbook.sources.tables import Source, open_tables

FEATURES = ("rentals", "total", "idle_days")


def customer_segments(
    spark: SparkSession,
    source: Source,
    today: date = date(2025, 1, 1),
    segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return the rental count, total paid, days since last rental and k-means segment per customer with rentals.

    The three features are log-transformed and standardised. Centroids are fitted on all customers,
    with only identical feature vectors deduplicated into a single weighted point.
    """
    tables = open_tables(spark, source)
    activity = (
        tables.read("rental", "customer_id", "rental_date")
        .dropna()
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("rentals"),
            F.datediff(F.lit(today), truncate_to_day(F.max("rental_date"))).alias(
                "idle_days"
            ),
        )
    )
    payments = tables.read("payment", "customer_id", "amount")
    payment_totals = payments.groupBy("customer_id").agg(
        money_sum("amount").alias("total")
    )
    rfm_metrics = activity.join(payment_totals, "customer_id", "left").withColumn(
        "total", money_or_zero("total")
    )
    customers = stage(rfm_metrics.select("customer_id", *FEATURES))
    feature_vector = array_to_vector(F.array(*_standardise_features(customers)))
    distinct_points = customers.groupBy(*FEATURES).agg(F.count("*").alias("weight"))
    train_df = stage(distinct_points.select(feature_vector.alias("features"), "weight"))
    if len(train_df.take(2)) < 2:
        return customers.withColumn("segment", F.lit(0))
    k_means = KMeans(
        k=segments,
        seed=seed,
        weightCol="weight",
        predictionCol="segment",
        maxIter=100,
        tol=0.01,
    )
    model = k_means.fit(train_df)
    return model.transform(customers.withColumn("features", feature_vector)).drop(
        "features"
    )


def _standardise_features(customers: DataFrame) -> list[Column]:
    """Log-transform each feature and scale it to zero mean and unit variance. Constant features become 0."""
    log_cols = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in FEATURES
    ]
    stats = customers.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in log_cols)
    ).first()
    return [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_cols, stats)
    ]
