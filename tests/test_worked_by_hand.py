"""Tests for the more complex reports, using small datasets with hand-computed expected results."""

from datetime import datetime
from decimal import Decimal

import pytest

from reelbook.maintenance.rentals import rental_version_history, rentals_as_of
from reelbook.plans.audits import duplicate_payment_audit, revenue_reconciliation
from reelbook.plans.baskets import also_rented_films
from reelbook.plans.films import film_peak_demand
from reelbook.plans.revenue import revenue_cube
from tests.support import to_multiset, records, write_tables


def january(day):
    return datetime(2025, 1, day)


def test_revenue_cube_distinguishes_null_values_from_subtotals(spark, tmp_path):
    payments = [
        (1, 7, "1.00"),
        (1, 7, "1.00"),
        (2, 7, None),
        (2, None, None),
        (3, 8, "9.00"),
    ]
    source = write_tables(
        tmp_path,
        film=records("film_id rating length", (1, None, 120)),
        inventory=records("inventory_id film_id store_id", (1, 1, 1), (2, 1, 2)),
        rental=records("rental_id inventory_id", (1, 1), (2, 2)),
        payment=records("rental_id customer_id amount", *payments),
    )
    cells = [(0, 1, 2, 1, Decimal(2)), (0, 2, 2, 1, None), (4, None, 4, 1, Decimal(2))]
    buckets = {0: "medium", 1: None, 2: "medium", 3: None}
    expected = [
        (store_bit + film_bits, store_id, None, buckets[film_bits], *metrics)
        for store_bit, store_id, *metrics in cells
        for film_bits in buckets
    ]
    assert to_multiset(revenue_cube(spark, source)) == to_multiset(expected)


def test_reconciliation_classifies_payments_by_first_unmatched_join(spark, tmp_path):
    payments = [
        (None, "1.00"),
        (9, "2.00"),
        (1, None),
        (2, "4.00"),
        (3, "8.00"),
        (4, "16.00"),
    ]
    source = write_tables(
        tmp_path,
        payment=records("rental_id amount", *payments),
        rental=records("rental_id inventory_id", (1, 9), (2, 2), (3, 3), (4, 4)),
        inventory=records("inventory_id film_id", (2, None), (3, 3), (4, 4)),
        film_category=records("film_id category_id", (3, 1), (3, 9), (4, 1), (4, 2)),
        category=records("category_id", (1,), (2,)),
    )
    assert {
        row[0]: row[1:] for row in to_multiset(revenue_reconciliation(spark, source))
    } == {
        "no_rental": (2, 3, 0),
        "no_copy": (1, 0, 0),
        "no_category": (1, 4, 0),
        "one_category": (1, 8, 8),
        "several_categories": (1, 16, 32),
    }


def test_return_and_rental_at_same_timestamp_do_not_overlap(spark, tmp_path):
    intervals = [(1, 1, 3), (2, 3, 6), (1, 5, None), (2, 7, 8), (2, 5, 5), (2, 7, 2)]
    rentals = [
        (inventory_id, january(start), end and january(end))
        for inventory_id, start, end in intervals
    ]
    source = write_tables(
        tmp_path,
        rental=records("inventory_id rental_date return_date", *rentals),
        inventory=records("inventory_id film_id", (1, 1), (2, 1), (3, 1), (4, 2)),
    )
    assert to_multiset(film_peak_demand(spark, source)) == to_multiset(
        [(1, 3, 2, january(5))]
    )


def test_audit_flags_duplicate_charge_within_five_minutes_of_previous_payment(
    spark, tmp_path
):
    payment_times = {
        1: "10:00:00",
        2: "10:05:00",
        3: "10:10:00",
        4: "10:15:01",
        5: "10:15:01",
    }
    payments = [
        (payment_id, 1, 1, "2.00", f"2024-05-01 {time}")
        for payment_id, time in payment_times.items()
    ]
    payments += [
        payments[0],
        (6, None, 1, "2.00", "2024-05-01"),
        (7, None, 1, "2.00", "2024-05-01"),
    ]
    source = write_tables(
        tmp_path,
        payment=records(
            "payment_id customer_id rental_id amount payment_date", *payments
        ),
    )
    expected = [(1, 2, None, 2), (2, 1, 1, 2), (3, 1, 2, 2), (5, 1, 4, 2)]
    assert to_multiset(duplicate_payment_audit(spark, source)) == to_multiset(expected)


@pytest.fixture(scope="module")
def changed(tmp_path_factory):
    """Create a source where rental 1 has out-of-order change timestamps and rental 2 is deleted, then reinserted."""
    return write_tables(
        tmp_path_factory.mktemp("changed"),
        rental=records(
            "rental_id customer_id staff_id", (1, 10, 100), (2, 20, 200), (3, 30, 300)
        ),
        rental_change=records(
            "change_id op changed_at rental_id customer_id staff_id",
            (1, "update", january(20), 1, 11, 101),
            *[(2, "update", january(5), 1, 12, 102)] * 2,
            (3, "delete", january(10), 2, None, None),
            (4, "insert", january(25), 2, 21, 201),
        ),
    )


def test_version_history_follows_change_log_order(spark, changed):
    versions_df = rental_version_history(spark, changed).drop(
        "inventory_id", "rental_date", "return_date"
    )
    assert to_multiset(versions_df) == to_multiset(
        [
            (1, 1, 10, None, january(20), False),
            (1, 2, 11, january(20), january(5), False),
            (1, 3, 12, january(5), None, True),
            (2, 1, 20, None, january(10), False),
            (2, 2, 21, january(25), None, True),
            (3, 1, 30, None, None, True),
        ]
    )


@pytest.mark.parametrize(
    ("day", "expected"),
    [
        (4, [(1, 100), (2, 200), (3, 300)]),
        (10, [(1, 102), (3, 300)]),
        (25, [(1, 102), (2, 201), (3, 300)]),
    ],
)
def test_point_in_time_query_returns_one_version_per_rental(
    spark, changed, day, expected
):
    assert to_multiset(
        rentals_as_of(spark, changed, january(day)).select("rental_id", "staff_id")
    ) == to_multiset(expected)


def test_film_cooccurrence_is_symmetric_with_nulls_and_duplicates(spark, tmp_path):
    baskets = {
        1: [1, 1, 2, 3, 5, None],
        2: [1, 2, 3, 5, 9],
        3: [1, 3, 4],
        4: [3],
        5: [1, 2],
        6: [1, 2],
        None: [1, 2],
    }
    accounts = [
        (1, "personal"),
        *((customer_id, "personal") for customer_id in range(1, 5)),
        (5, "business"),
        (6, None),
    ]
    source = write_tables(
        tmp_path,
        rental=records(
            "customer_id inventory_id",
            *(
                (customer_id, inventory_id)
                for customer_id in baskets
                for inventory_id in baskets[customer_id]
            ),
        ),
        inventory=records(
            "inventory_id film_id",
            (1, -1),
            (1, -1),
            (2, 20),
            (3, 2**40),
            (4, 40),
            (5, None),
        ),
        rental_customer=records("customer_id account_type", *accounts),
    )
    cooccurrences = {
        -1: [(2**40, 3), (20, 2)],
        20: [(-1, 2), (2**40, 2)],
        2**40: [(-1, 3), (20, 2)],
    }
    expected = [
        (film_id, rank, *entry)
        for film_id in cooccurrences
        for rank, entry in enumerate(cooccurrences[film_id], start=1)
    ]
    assert to_multiset(also_rented_films(spark, source)) == to_multiset(expected)
