"""Tests for the standard reports, using a small dataset with hand-computed expected results."""

from decimal import Decimal as D

import pytest

from reelbook.plans import standard
from reelbook.storage.datasets import read_materialized
from tests.support import (
    to_multiset,
    physical_plan,
    records,
    collect_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    # All names and email addresses are synthetic.
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        film=records(
            "film_id title rental_rate length rating",
            (1, "Alpha", "0.99", 59, "G"),
            (2, "Alpha", "2.99", 60, "G"),
            (3, "Atlas", "4.99", 120, "PG"),
            (4, "apex", "2.99", 90, "R"),
            (5, "Bravo", "4.99", 121, None),
            (6, None, "0.99", None, "PG"),
        ),
        category=records(
            "category_id name", (1, "Comedy"), (2, "Drama"), (3, "Drama"), (4, None)
        ),
        film_category=records(
            "film_id category_id",
            (1, 1),
            (2, 1),
            (3, 1),
            (3, 2),
            (4, 3),
            (5, 2),
            (6, 1),
            (6, 4),
        ),
        inventory=records(
            "inventory_id film_id",
            (10, 1),
            (20, 2),
            (30, 3),
            (31, 3),
            (40, 4),
            (50, 5),
            (60, 6),
        ),
        rental=records(
            "rental_id inventory_id",
            (1, 10),
            (2, 10),
            (3, 20),
            (4, 30),
            (5, 31),
            (6, 40),
            (7, 60),
        ),
        payment=records(
            "customer_id rental_id amount",
            (1, 1, "4"),
            (1, 1, "1"),
            (2, 4, "6"),
            (3, 6, "4"),
            (4, 7, None),
        ),
        rental_customer=records(
            "customer_id first_name last_name email",
            (1, "Ann", "Lee", "ann@a.example"),
            (2, "Ann", "Lee", "x@y@z"),
            (3, "Bo", None, "no-at"),
            (4, "Zoé", "Groß", None),
        ),
        actor=records(
            "first_name last_name",
            ("Ann", "Lee"),
            ("Ann", "Lee"),
            (None, "Fox"),
            ("Di", None),
            ("Di", ""),
        ),
        staff=records("first_name last_name", ("Ann", "Lee")),
    )


def test_price_list_sorts_by_code_point_with_nulls_last(spark, shop):
    result_df = standard.price_list(spark, shop)
    assert result_df.columns == ["Film Title", "Daily Price"]
    assert collect_rows(result_df) == [
        ("Alpha", D("0.99")),
        ("Alpha", D("2.99")),
        ("Atlas", D("4.99")),
        ("Bravo", D("4.99")),
        ("apex", D("2.99")),
    ]


def test_title_search_is_case_sensitive_with_inclusive_bounds(spark, shop):
    assert collect_rows(standard.title_search(spark, shop)) == [
        ("Alpha", 60),
        ("Atlas", 120),
    ]
    assert collect_rows(
        standard.title_search(spark, shop, prefix="a", low=90, high=90)
    ) == [("apex", 90)]
    assert collect_rows(standard.title_search(spark, shop, prefix="%")) == []


def test_rating_counts_return_zero_for_null_rating(spark, shop):
    assert collect_rows(standard.rating_counts(spark, shop)) == [
        ("G", 2),
        ("PG", 2),
        ("R", 1),
        (None, 0),
    ]


def test_large_categories_group_by_name_with_exclusive_threshold(spark, shop):
    assert collect_rows(standard.large_categories(spark, shop, more_than=2)) == [
        ("Comedy", 4),
        ("Drama", 3),
    ]
    assert collect_rows(standard.large_categories(spark, shop, more_than=3)) == [
        ("Comedy", 4)
    ]


def test_film_categories_keep_duplicates_and_sort_nulls_last(spark, shop):
    assert collect_rows(standard.film_categories(spark, shop)) == [
        ("Alpha", "Comedy"),
        ("Alpha", "Comedy"),
        ("Atlas", "Comedy"),
        (None, "Comedy"),
        ("Atlas", "Drama"),
        ("Bravo", "Drama"),
        ("apex", "Drama"),
        (None, None),
    ]


def test_customer_contacts_distinguish_empty_string_from_null(spark, shop):
    expected = [
        ("ANN LEE", "a.example"),
        ("ANN LEE", "y"),
        ("BO ", ""),
        ("ZOÉ GROSS", None),
    ]
    assert to_multiset(standard.customer_contacts(spark, shop)) == to_multiset(expected)


def test_people_directory_deduplicates_names_only_within_role(spark, shop):
    people = collect_rows(standard.people_directory(spark, shop))
    assert to_multiset(people[:2]) == to_multiset(
        [("Ann", "Lee", "actor"), ("Ann", "Lee", "staff")]
    )
    assert people[2:] == [
        ("Di", "", "actor"),
        ("Di", None, "actor"),
        (None, "Fox", "actor"),
    ]


def test_length_buckets_use_configurable_inclusive_bounds(spark, shop):
    assert dict(collect_rows(standard.length_buckets(spark, shop))) == {
        "short": 1,
        "medium": 3,
        "long": 1,
        None: 1,
    }
    assert dict(collect_rows(standard.length_buckets(spark, shop, low=0, high=60))) == {
        "medium": 2,
        "long": 3,
        None: 1,
    }


def test_average_spend_includes_only_paying_customers(spark, shop):
    assert collect_rows(standard.above_average_spenders(spark, shop)) == [
        ("Ann Lee", D("6.00"))
    ]


def test_above_average_prices_exclude_price_equal_to_mean(spark, shop):
    assert collect_rows(standard.above_average_prices(spark, shop)) == [
        ("Atlas", D("4.99")),
        ("Bravo", D("4.99")),
    ]


def test_rental_ranks_group_by_id_and_leave_gaps_after_ties(spark, shop):
    expected = [
        ("Comedy", "Alpha", 2, 1),
        ("Comedy", "Atlas", 2, 1),
        ("Comedy", "Alpha", 1, 3),
        ("Comedy", None, 1, 3),
        ("Drama", "Atlas", 2, 1),
        ("Drama", "apex", 1, 1),
        (None, None, 1, 1),
    ]
    assert to_multiset(standard.category_rental_ranks(spark, shop)) == to_multiset(
        expected
    )


def test_catalog_view_covers_all_categories(spark, shop):
    comedies_df = standard.catalog_by_category(spark, shop)
    assert [row.title for row in comedies_df.collect()] == [
        "Alpha",
        "Alpha",
        "Atlas",
        None,
    ]
    assert spark.table("film_catalog").count() == 8


def test_category_revenue_materializes_all_rows_and_sorts_nulls_first(
    spark, shop, tmp_path
):
    for _ in range(2):
        top_categories_df = standard.top_category_revenue(
            spark, shop, limit=2, store=str(tmp_path)
        )
        assert collect_rows(top_categories_df) == [(None, None), ("Comedy", D("11.00"))]
    materialized_df = read_materialized(
        spark.newSession(), "category_revenue", str(tmp_path)
    )
    assert dict(collect_rows(materialized_df)) == {
        None: None,
        "Comedy": D("11.00"),
        "Drama": D("10.00"),
    }


def test_most_rented_titles_group_and_break_ties_by_title(spark, shop):
    for _ in range(2):
        assert collect_rows(standard.most_rented_titles(spark, shop, limit=3)) == [
            ("Alpha", 3),
            ("Atlas", 2),
            ("apex", 1),
        ]
    assert spark.table("temp_rent").count() == 3


@pytest.mark.parametrize(
    ("report", "column", "descending"),
    [
        (standard.title_search, "length", False),
        (standard.above_average_spenders, "total", True),
        (standard.above_average_prices, "rental_rate", True),
    ],
)
def test_large_reports_are_sorted(spark, sample, report, column, descending):
    values = [row[column] for row in report(spark, sample).collect()]
    assert len(set(values)) > 1 and values == sorted(values, reverse=descending)


def test_title_search_uses_predicate_pushdown_and_column_pruning(spark, shop):
    plan = physical_plan(standard.title_search(spark, shop))
    assert "StringStartsWith(title,A)" in plan and "description" not in plan


def test_price_list_avoids_global_sort(spark, shop):
    assert "TakeOrderedAndProject" in physical_plan(standard.price_list(spark, shop))
