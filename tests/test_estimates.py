"""Tests that approximate results stay within their documented error bounds."""

import math
from collections import defaultdict
from itertools import product

import pytest

from reelbook.plans import estimates
from reelbook.session import session_settings
from reelbook.sources.tables import open_tables
from reelbook.storage.tables import StoredTable
from tests.support import (
    to_multiset,
    run_duckdb,
    physical_plan,
    records,
    collect_rows,
    write_tables,
)


@pytest.fixture(params=["large", "awkward", "empty"])
def source(request, data_dir):
    return (
        str(data_dir / "sf0.1")
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def test_distinct_renters_are_within_five_percent(spark, source, tmp_path):
    query = """
        SELECT category_id, date_trunc('month', rental_date)::DATE AS month, count(*), count(DISTINCT customer_id)
        FROM rental JOIN inventory USING (inventory_id) JOIN film_category USING (film_id)
        JOIN category USING (category_id)
        WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL
        GROUP BY category_id, ROLLUP (month)
    """
    exact = {row[:2]: row[2:] for row in run_duckdb(source, query).fetchall()}
    actual = collect_rows(
        estimates.approx_distinct_renters(spark, source, output=str(tmp_path))
    )
    assert to_multiset(row[:2] for row in actual) == to_multiset(exact)
    for *key, rentals, customers in actual:
        exact_rentals, exact_customers = exact[tuple(key)]
        assert rentals == exact_rentals and abs(customers - exact_customers) <= max(
            2, 0.05 * exact_customers
        )
    assert all(
        len(row.sketch) < 20_000
        for row in StoredTable(spark, str(tmp_path)).read().collect()
    )


def test_quantiles_are_observed_totals_within_rank_error_bounds(spark, source):
    query = """
        SELECT store_id, sum(amount) FROM payment JOIN rental_customer USING (customer_id)
        WHERE amount IS NOT NULL GROUP BY customer_id, store_id
    """
    totals_by_store = defaultdict(list)
    for store_id, total in run_duckdb(source, query).fetchall():
        totals_by_store[store_id].append(total)
    actual = collect_rows(estimates.approx_spend_quantiles(spark, source))
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        product(totals_by_store, (25, 50, 75, 90, 99))
    )
    for store_id, percentile, customers, spend in actual:
        totals = totals_by_store[store_id]
        assert customers == len(totals) and spend in totals
        assert (
            sum(total < spend for total in totals)
            <= customers * (percentile + 0.5) / 100
        )
        assert sum(total <= spend for total in totals) >= math.floor(
            customers * (percentile - 0.5) / 100
        )


@pytest.mark.parametrize("one_in", [500, 5])
def test_popular_titles_meet_error_bounds_in_a_single_pass(spark, source, one_in):
    query = """
        SELECT title, count(*) FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
        WHERE title IS NOT NULL GROUP BY title
    """
    exact = dict(run_duckdb(source, query).fetchall())
    total = sum(exact.values())
    result_df = estimates.approx_popular_titles(spark, source, one_in)
    assert physical_plan(result_df).count("FileScan") == 3
    actual = collect_rows(result_df)
    assert to_multiset(
        (title,) for title in exact if exact[title] * one_in >= total
    ) <= to_multiset(row[:1] for row in actual)
    for title, rentals, total_rentals in actual:
        assert total_rentals == total and exact[title] * one_in >= total / 2
        assert abs(rentals - exact[title]) * one_in <= total / 4


def assert_sample_is_plausible(result_df, source):
    query = """
        SELECT category_id, count(amount), coalesce(sum(amount), 0), coalesce(sum(amount * amount), 0)
        FROM payment JOIN rental USING (rental_id) JOIN inventory USING (inventory_id)
        JOIN film_category USING (film_id)
        RIGHT JOIN category USING (category_id) GROUP BY category_id
    """
    exact = {
        category_id: stats
        for category_id, *stats in run_duckdb(source, query).fetchall()
    }
    actual = collect_rows(result_df)
    assert sorted(row[0] for row in actual) == sorted(exact)
    for category_id, sample_size, revenue in actual:
        count, total, sum_of_squares = exact[category_id]
        assert abs(sample_size - count / 10) <= 2 * math.sqrt(count)
        assert abs(revenue - total) <= 18 * math.sqrt(sum_of_squares)


def test_sample_is_within_error_bounds_and_independent_of_file_splits(spark, source):
    result_df = estimates.sampled_category_revenue(spark, source)
    assert_sample_is_plausible(result_df, source)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "256k"}):
        assert to_multiset(
            estimates.sampled_category_revenue(spark, source)
        ) == to_multiset(result_df)


@pytest.mark.parametrize("from_files", [True, False])
def test_duplicate_payments_are_sampled_independently(spark, tmp_path, from_files):
    source = write_tables(
        tmp_path,
        payment=records("payment_id rental_id amount", *[(1, 1, "1.00")] * 5_000),
        rental=records("rental_id inventory_id", (1, 1)),
        inventory=records("inventory_id film_id", (1, 1)),
        film_category=records("film_id category_id", (1, 1)),
        category=records("category_id", (1,)),
    )
    tables = open_tables(spark, source)
    if not from_files:
        tables = tables.replacing(
            payment=spark.createDataFrame(tables.read("payment").toArrow())
        )
    assert_sample_is_plausible(
        estimates.sampled_category_revenue(spark, tables), source
    )
