"""Most rented titles per month, updated incrementally from the rental stream."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions.columns import sum_columns
from reelbook.functions.times import truncate_to_month, truncate_to_period
from reelbook.operators.joins import lookup, semi_join
from reelbook.operators.ranking import top_rows
from reelbook.operators.sizing import reusable
from reelbook.plans import chains
from reelbook.scratch import stage
from reelbook.storage.keyed import KeyedTable
from reelbook.storage.tables import Batch, StoredTable
from reelbook.streaming.base import StreamJob


class MostRentedTitles(StreamJob):
    """Maintain the top ten titles per month by rental count. Late rentals count toward their event-time month.

    Counts are stored for all titles, so a title enters the ranking with its full total. Counts never
    decrease, so only titles in the previous ranking or the current batch can appear in the new ranking.
    """

    feeds = {"rental": ("inventory_id", "rental_date")}
    limit = 10

    @cached_property
    def _counts(self) -> KeyedTable:
        schema = "month date, title string, rentals bigint, period date"
        return KeyedTable(
            self.spark,
            f"{self.output}/counts",
            ["month", "title"],
            partition_by="period",
            schema=schema,
        )

    @cached_property
    def _lists(self) -> StoredTable:
        schema = "month date, position int, title string, rentals bigint"
        return StoredTable(self.spark, f"{self.output}/lists", schema=schema)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        tables = self.tables()
        rentals_df = batch_df.select(
            "inventory_id", truncate_to_month("rental_date").alias("month")
        ).dropna()
        increments_df = stage(
            lookup(
                rentals_df,
                chains.copy_films(tables),
                tables.read("film", "film_id", "title"),
            )
            .groupBy("month", "title")
            .agg(F.count("*").alias("rentals"))
        )
        stored_df = self._counts.read(self.periods(increments_df, "month")).drop(
            "period"
        )
        prior_df = semi_join(stored_df, increments_df.select("month", "title"))
        counts_df = reusable(
            prior_df.unionByName(increments_df)
            .groupBy("month", "title")
            .agg(*sum_columns("rentals"))
        )
        candidates_df = self._first(counts_df).unionByName(self.result())
        rankings_df = self._first(
            candidates_df.groupBy("month", "title").agg(
                F.max("rentals").alias("rentals")
            )
        )
        self._lists.replace(rankings_df, batch)
        self._counts.upsert(
            counts_df.withColumn("period", truncate_to_period("month", self.period)),
            batch,
        )

    def result(self) -> DataFrame:
        return self._lists.read()

    def _first(self, counts_df: DataFrame) -> DataFrame:
        top_titles_df = top_rows(
            counts_df,
            ["month"],
            [F.desc("rentals"), F.asc_nulls_last("title")],
            self.limit,
        )
        return top_titles_df.select("month", "position", "title", "rentals")
