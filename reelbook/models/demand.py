"""Forecast daily rentals per category."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.times import truncate_to_day
from reelbook.operators.joins import lookup
from reelbook.plans import chains
from reelbook.scratch import stage
from reelbook.sources.tables import Source, open_tables

# Lookback window for estimating a category's baseline level.
LEVEL_WEEKS = 8
# Exactly 52 weeks, so weekdays align year over year.
YEAR_DAYS = 364
# Pseudocount that shrinks the weekday and seasonal factors towards 1 when history is sparse.
PRIOR_RENTALS = 100


def category_demand_forecast(
    spark: SparkSession, source: Source, start: date = date(2024, 12, 1), days: int = 28
) -> DataFrame:
    """Return forecast and actual daily rentals per category for `days` days from `start`.

    The forecast is the category's recent daily average multiplied by two chain-wide factors: a weekday
    factor and the seasonal change over the same weeks last year. It uses only data from before `start`.
    """
    tables = open_tables(spark, source)
    rentals = tables.read("rental", "inventory_id", "rental_date")
    rental_offsets = rentals.select(
        "inventory_id",
        F.datediff(truncate_to_day("rental_date"), F.lit(start)).alias("offset"),
    )
    daily_counts = stage(
        lookup(
            rental_offsets.filter(F.col("offset") < days),
            *chains.rental_to_category(tables),
        )
        .groupBy("category_id", "offset")
        .agg(F.count("*").alias("rentals"))
    )
    history = daily_counts.filter(F.col("offset") < 0)
    history_days, weekday_factors, season_factor = _estimate_chain_seasonality(
        history, days
    )
    level_days = max(1, min(history_days, 7 * LEVEL_WEEKS))
    levels = history.groupBy("category_id").agg(
        (_sum_rentals_between(-level_days, 0) / level_days).alias("level")
    )
    weekday_factor = F.get(F.lit(weekday_factors), F.pmod("offset", F.lit(7)))
    return (
        tables.read("category", "category_id")
        .join(levels, "category_id", "left")
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .join(daily_counts, ["category_id", "offset"], "left")
        .select(
            "category_id",
            F.date_add(F.lit(start), "offset").alias("day"),
            F.zeroifnull("rentals").alias("actual"),
            (F.zeroifnull("level") * weekday_factor * season_factor).alias("forecast"),
        )
    )


def _estimate_chain_seasonality(
    history: DataFrame, days: int
) -> tuple[int, list[float], float]:
    """Return the days of history, seven weekday factors (forecast start weekday first) and the seasonal factor."""
    level_days = 7 * LEVEL_WEEKS
    horizon_days = min(YEAR_DAYS, 7 * -(-days // 7))
    history_days, baseline_total, horizon_total, *weekday_totals = (
        history.agg(
            (-F.min("offset")).alias("known_days"),
            _sum_rentals_between(-YEAR_DAYS - level_days, -YEAR_DAYS).alias("before"),
            _sum_rentals_between(-YEAR_DAYS, -YEAR_DAYS + horizon_days).alias("after"),
            *(
                _sum_rentals_where(F.pmod("offset", F.lit(7)) == day).alias(
                    f"weekday_{day}"
                )
                for day in range(7)
            ),
        )
        .fillna(0)
        .first()
    )
    daily_mean = sum(weekday_totals) / max(1, history_days)
    occurrences = [(history_days + day) // 7 for day in range(7)]
    weekday_factors = [
        _smoothed_ratio(total, daily_mean * count)
        for total, count in zip(weekday_totals, occurrences)
    ]
    covers_last_year = history_days >= YEAR_DAYS + level_days and baseline_total > 0
    season_factor = (
        _smoothed_ratio(horizon_total, baseline_total * horizon_days / level_days)
        if covers_last_year
        else 1.0
    )
    return history_days, weekday_factors, season_factor


def _smoothed_ratio(observed: float, expected: float) -> float:
    return (observed + PRIOR_RENTALS) / (expected + PRIOR_RENTALS)


def _sum_rentals_between(start_offset: int, stop_offset: int) -> Column:
    return _sum_rentals_where(F.col("offset").between(start_offset, stop_offset - 1))


def _sum_rentals_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("rentals")))
