"""Test the stock, return and payment audit reports against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from reelbook.plans.audits import slipped_decimal_audit
from reelbook.plans.rentals import overlapping_rentals, return_punctuality
from reelbook.plans.stock import copy_utilization, films_in_stock
from tests.support import to_multiset, records, write_tables


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        film=records("film_id rental_duration", (1, 3)),
        inventory=records(
            "inventory_id store_id film_id",
            (10, 1, 1),
            (11, 1, 1),
            (12, 1, 1),
            (20, None, 1),
        ),
        rental=records(
            "rental_id inventory_id rental_date return_date",
            (1, 10, "2024-04-28", "2024-05-05"),
            (2, 10, "2024-05-02", "2024-05-03"),
            (3, 10, "2024-05-04", "2024-05-07"),
            (4, 11, "2024-05-07", None),
            (5, 12, "2024-05-08", "2024-05-02"),
            (6, 12, None, None),
        ),
    )


def test_films_in_stock_treats_rentals_as_half_open_intervals(spark, shop):
    assert to_multiset(films_in_stock(spark, shop, "2024-05-07")) == to_multiset(
        [(1, 1, 3, 2), (None, 1, 1, 1)]
    )


def test_copy_utilization_does_not_double_count_overlaps(spark, shop):
    utilization_df = copy_utilization(spark, shop, "2024-05-01", "2024-05-11").drop(
        "store_id", "film_id"
    )
    assert to_multiset(utilization_df) == to_multiset(
        [(10, 3, 6.0, 0.6), (11, 1, 4.0, 0.4), (12, 0, 0.0, 0.0), (20, 0, 0.0, 0.0)]
    )


def test_flags_all_rentals_overlapping_an_earlier_long_rental(spark, shop):
    assert to_multiset(overlapping_rentals(spark, shop)) == to_multiset(
        [(2, 10, 1, 1), (3, 10, 1, 1)]
    )


def test_return_at_due_time_is_on_time(spark, shop):
    expected = [
        (1, date(2024, 4, 1), 0, 1, 0, 4.0),
        (1, date(2024, 5, 1), 3, 0, 1, None),
    ]
    assert to_multiset(return_punctuality(spark, shop)) == to_multiset(expected)


def test_decimal_audit_flags_only_rare_amounts_100x_a_common_amount(spark, tmp_path):
    amounts = [
        "299.00",
        "-99.00",
        "777.00",
        *["2.99", "-0.99", "1.00", "100.00", "0.00"] * 10,
    ]
    payments = records("payment_id amount", *enumerate(amounts), (0, "299.00"))
    flagged_df = slipped_decimal_audit(
        spark, write_tables(tmp_path, payment=payments), times_rarer=5
    )
    assert to_multiset(flagged_df) == to_multiset(
        [
            (0, Decimal("299.00"), Decimal("2.99")),
            (1, Decimal("-99.00"), Decimal("-0.99")),
        ]
    )
