"""Tests that results remain correct when Spark recomputes lost shuffle output."""

import pytest
from pyspark.sql import functions as F

from reelbook.exporting.results import export_catalog
from reelbook.maintenance.revenue import revenue_fact_table
from reelbook.operators.skew import add_salt
from reelbook.plans.films import film_peak_demand
from reelbook.plans.networks import duplicate_customer_clusters, film_centrality
from tests.support import assert_matches_sql, to_multiset


@pytest.mark.parametrize(
    "job",
    [
        film_peak_demand,
        revenue_fact_table,
        export_catalog,
        duplicate_customer_clusters,
        film_centrality,
    ],
)
def test_shuffle_file_loss_does_not_change_results(
    spark, sample, as_if_large, losing_shuffle_files, job
):
    assert_matches_sql(spark, job, sample)


def test_salt_is_independent_of_row_order_within_partitions(spark):
    df = spark.range(200, numPartitions=2)
    ascending_df, descending_df = (
        add_salt(df.sortWithinPartitions(order), F.lit(True))
        for order in ("id", F.desc("id"))
    )
    assert to_multiset(ascending_df) == to_multiset(descending_df)
