"""Test each streaming job against a pure Python reference, with out-of-order input and failures between writes."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reelbook.scratch import shared_folder
from reelbook.session import session_settings
from reelbook.storage.commits import CommitLog
from reelbook.streaming.matching import RentalPaymentMatch
from reelbook.streaming.open_rentals import OpenRentals
from reelbook.streaming.revenue import CategoryRevenue, DailyStoreRevenue
from reelbook.streaming.titles import MostRentedTitles
from reelbook.streaming.visits import CustomerVisits
from tests.awkward import make_edge_case_tables
from tests.support import (
    to_multiset,
    records,
    collect_rows,
    shuffle_sizes,
    write_table,
    write_tables,
)


def index(rows, key_col, value_col):
    return {row[key_col]: row[value_col] for row in rows}


def deduplicate_payments(payments):
    return {payment["payment_id"]: payment for payment in payments}.values()


def total(payments):
    amounts = [Decimal(payment["amount"]) for payment in payments if payment["amount"]]
    return sum(amounts) if amounts else None


def category_revenue(tables):
    inventory_by_rental = index(tables["rental"], "rental_id", "inventory_id")
    film_by_inventory = index(tables["inventory"], "inventory_id", "film_id")
    category_names = index(tables["category"], "category_id", "name")
    groups = defaultdict(list)
    for payment in tables["payment"]:
        for link in tables["film_category"]:
            if (
                link["film_id"]
                == film_by_inventory.get(inventory_by_rental.get(payment["rental_id"]))
                and link["category_id"] in category_names
            ):
                groups[category_names[link["category_id"]]].append(payment)
    return [(name, len(payments), total(payments)) for name, payments in groups.items()]


def daily_store_revenue(tables):
    store_by_staff = index(tables["staff"], "staff_id", "store_id")
    groups = defaultdict(list)
    for payment in deduplicate_payments(tables["payment"]):
        if payment["payment_date"]:
            groups[
                payment["payment_date"].date(), store_by_staff.get(payment["staff_id"])
            ].append(payment)
    return [(*key, len(payments), total(payments)) for key, payments in groups.items()]


def most_rented_titles(tables):
    film_by_inventory = index(tables["inventory"], "inventory_id", "film_id")
    titles = index(tables["film"], "film_id", "title")
    counts_by_month = defaultdict(Counter)
    for rental in tables["rental"]:
        if (
            rental["rental_date"]
            and (film_id := film_by_inventory.get(rental["inventory_id"])) in titles
        ):
            counts_by_month[rental["rental_date"].date().replace(day=1)][
                titles[film_id]
            ] += 1
    for month, counts in counts_by_month.items():
        ranked = sorted(
            counts.items(), key=lambda entry: (-entry[1], entry[0] is None, entry[0])
        )
        yield from (
            (month, rank, *entry) for rank, entry in enumerate(ranked[:10], start=1)
        )


def customer_visits(tables):
    events = [
        (rental["customer_id"], rental["rental_date"]) for rental in tables["rental"]
    ]
    visits = []
    for customer_id, rented_at in sorted(
        event for event in events if None not in event
    ):
        if (
            visits
            and visits[-1][0] == customer_id
            and rented_at - visits[-1][2] <= timedelta(minutes=30)
        ):
            visits[-1] = (customer_id, visits[-1][1], rented_at, visits[-1][3] + 1)
        else:
            visits.append((customer_id, rented_at, rented_at, 1))
    return visits


def rental_payment_match(tables):
    dated_payments = [
        payment
        for payment in deduplicate_payments(tables["payment"])
        if payment["payment_date"]
    ]
    for rental in tables["rental"]:
        if rented_at := rental["rental_date"]:
            candidates = [
                payment
                for payment in dated_payments
                if payment["rental_id"] == rental["rental_id"]
            ]
            matches = [
                payment
                for payment in candidates
                if rented_at
                <= payment["payment_date"]
                <= rented_at + timedelta(hours=1)
            ]
            first_paid_at = min(
                (payment["payment_date"] for payment in matches), default=None
            )
            yield rental["rental_id"], len(matches), total(matches), first_paid_at


def open_rentals(tables):
    versions = [
        *tables["rental"],
        *sorted(tables["rental_change"], key=lambda change: change["change_id"]),
    ]
    dates_by_customer = defaultdict(list)
    for latest in {version["rental_id"]: version for version in versions}.values():
        if latest.get("op") != "delete" and latest["return_date"] is None:
            dates_by_customer[latest["customer_id"]].append(latest["rental_date"])
    return [
        (customer_id, len(dates), min(filter(None, dates), default=None))
        for customer_id, dates in dates_by_customer.items()
    ]


EXPECTED = {
    CategoryRevenue: category_revenue,
    DailyStoreRevenue: daily_store_revenue,
    MostRentedTitles: most_rented_titles,
    CustomerVisits: customer_visits,
    RentalPaymentMatch: rental_payment_match,
    OpenRentals: open_rentals,
}


class Deliveries:
    """Streaming test harness that writes each feed to the landing directory as three files, in random row order."""

    def __init__(self, spark, base_dir, job, period):
        self.tables = make_edge_case_tables(seed=2)
        source = write_tables(base_dir / "source", **self.tables)
        self.landing = base_dir / "landing"
        self.new_job = lambda: job(spark, source, str(base_dir / "output"), period)
        self.waiting = {
            feed: random.Random(6).sample(self.tables[feed], len(self.tables[feed]))
            for feed in job.feeds
        }
        self.tables |= {feed: [] for feed in job.feeds}

    def deliver(self, file_index):
        for feed, rows in self.waiting.items():
            write_table(
                self.landing / feed / f"{file_index}.parquet", feed, rows[file_index::3]
            )
            self.tables[feed] += rows[file_index::3]

    def catch_up(self, **options):
        self.new_job().start(str(self.landing), **options).awaitTermination()
        return to_multiset(self.new_job().result())


@pytest.mark.parametrize("job", EXPECTED)
def test_result_matches_reference_after_each_batch_despite_failures(
    spark, tmp_path, monkeypatch, job
):
    original_publish = CommitLog.publish

    def publish_then_fail(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    deliveries = Deliveries(spark, tmp_path, job, period="month")
    for file_index in range(3):
        deliveries.deliver(file_index)
        if file_index == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped on purpose"
            ):
                patch.setattr(CommitLog, "publish", publish_then_fail)
                deliveries.catch_up()
        assert deliveries.catch_up() == to_multiset(EXPECTED[job](deliveries.tables))


@pytest.mark.parametrize("job", EXPECTED)
def test_multi_batch_run_matches_reference_with_daily_state_and_skew_handling(
    spark, tmp_path, as_if_large, job
):
    deliveries = Deliveries(spark, tmp_path, job, period="day")
    for file_index in range(3):
        deliveries.deliver(file_index)
    assert deliveries.catch_up(files_per_batch=2) == to_multiset(
        EXPECTED[job](deliveries.tables)
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_empty_files_produce_empty_result(spark, tmp_path, empty, job):
    for feed in job.feeds:
        write_table(tmp_path / feed / "nothing.parquet", feed, [])
    job_instance = job(spark, empty, str(tmp_path / "output"))
    job_instance.start(str(tmp_path)).awaitTermination()
    assert collect_rows(job_instance.result()) == []


@pytest.mark.parametrize(
    ("job", "period"), [(CustomerVisits, "day"), (MostRentedTitles, "month")]
)
def test_rejects_state_from_different_job_or_period(
    spark, tmp_path, empty, job, period
):
    (tmp_path / "rental").mkdir()
    CustomerVisits(spark, empty, str(tmp_path / "output"), "month").start(
        str(tmp_path)
    ).awaitTermination()
    with pytest.raises(ValueError, match="holds the state"):
        job(spark, empty, str(tmp_path / "output"), period).start(str(tmp_path))


def test_micro_batch_cleans_up_staged_data(spark, tmp_path):
    deliveries = Deliveries(spark, tmp_path, DailyStoreRevenue, period="month")
    shared_dir = Path(shared_folder(spark))
    initial_paths = set(shared_dir.iterdir())
    deliveries.deliver(0)
    assert deliveries.catch_up() and set(shared_dir.iterdir()) == initial_paths


def test_late_arriving_rental_merges_visits_across_month_boundary(
    spark, tmp_path, empty
):
    start, midpoint, end = (
        datetime(2024, 5, 31, 23, 40) + timedelta(minutes=30 * step)
        for step in range(3)
    )
    job = CustomerVisits(spark, empty, str(tmp_path / "output"))
    for batch_name, timestamps, expected_visits in [
        ("first", [start, end], 2),
        ("late", [midpoint], 1),
    ]:
        rentals = [
            {"customer_id": 1, "rental_date": rented_at} for rented_at in timestamps
        ]
        write_table(tmp_path / "rental" / f"{batch_name}.parquet", "rental", rentals)
        job.start(str(tmp_path)).awaitTermination()
        assert job.result().count() == expected_visits
    assert collect_rows(job.result()) == [(1, start, end, 3)]


@pytest.mark.parametrize("job", [OpenRentals, RentalPaymentMatch])
def test_single_row_batch_does_not_shuffle_state(spark, tmp_path, job):
    event_time = datetime(2024, 5, 1)
    row_count = 40_000
    rentals = [
        {"rental_id": i, "customer_id": i, "rental_date": event_time}
        for i in range(row_count)
    ]
    feeds = {
        "rental": rentals,
        "payment": [
            {"payment_id": i, "rental_id": i, "payment_date": event_time}
            for i in range(row_count)
        ],
        "rental_change": [
            rental | {"change_id": 1, "op": "update"} for rental in rentals
        ],
    }
    job_instance = job(
        spark,
        write_tables(tmp_path / "source", rental=rentals),
        str(tmp_path / "output"),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        for feed in job.feeds:
            write_table(tmp_path / feed / "many.parquet", feed, feeds[feed][1:])
        job_instance.start(str(tmp_path)).awaitTermination()
        for feed in job.feeds:
            write_table(tmp_path / feed / "one.parquet", feed, feeds[feed][:1])
        with shuffle_sizes(spark) as sizes:
            job_instance.start(str(tmp_path)).awaitTermination()
    assert sum(sizes) < row_count / 10
    assert job_instance.result().count() == row_count


def test_matching_reads_first_batch_once_and_later_batches_twice(spark, tmp_path):
    deliveries = Deliveries(spark, tmp_path, RentalPaymentMatch, period="month")
    for file_index, expected_scans in enumerate([1, 2]):
        deliveries.deliver(file_index)
        query = deliveries.new_job().start(str(deliveries.landing))
        query.awaitTermination()
        row_count = sum(
            len(rows[file_index::3]) for rows in deliveries.waiting.values()
        )
        assert (
            sum(progress.numInputRows for progress in query.recentProgress)
            == expected_scans * row_count
        )


@pytest.fixture
def matched(spark, tmp_path, empty):
    """Provide a function that processes a named batch of rentals and payments and returns the cumulative result."""

    def process_batch(batch_name, rentals, payments):
        for (feed, columns), rows in zip(
            RentalPaymentMatch.feeds.items(), (rentals, payments)
        ):
            write_table(
                tmp_path / feed / f"{batch_name}.parquet",
                feed,
                records(" ".join(columns), *rows),
            )
        job = RentalPaymentMatch(spark, empty, str(tmp_path / "output"))
        job.start(str(tmp_path)).awaitTermination()
        return to_multiset(job.result())

    return process_batch


def test_matching_ignores_nulls_and_duplicates_when_feeds_arrive_separately(matched):
    event_time = datetime(2024, 5, 1)
    later_time = datetime(2024, 8, 1)
    payment = (1, 1, "1.00", event_time)
    payments = [
        payment,
        payment,
        (2, 1, None, event_time),
        (3, None, "2.00", event_time),
        (4, 2, "4.00", None),
        (None, 1, "8.00", event_time),
    ]
    assert not matched("payments", [], payments)
    expected = [(1, 3, Decimal("9.00"), event_time), (2, 0, None, None)]
    assert matched(
        "rentals",
        [
            (1, event_time),
            (1, event_time),
            (2, event_time),
            (3, None),
            (None, event_time),
        ],
        [],
    ) == to_multiset(expected)
    assert matched("copies", [(1, event_time)], payments) == to_multiset(expected)
    # A reused ID with different values is a distinct record, not a duplicate.
    expected += [(1, 1, Decimal("16.00"), later_time)]
    assert matched(
        "reused", [(1, later_time)], [(1, 1, "16.00", later_time)]
    ) == to_multiset(expected)


def test_out_of_window_payment_preserves_match_across_month_boundary(matched):
    rented_at = datetime(2024, 5, 31, 23, 30)
    paid_at = datetime(2024, 6, 1, 0, 10)
    expected = to_multiset([(1, 1, Decimal("1.00"), paid_at)])
    assert matched("prompt", [(1, rented_at)], [(1, 1, "1.00", paid_at)]) == expected
    assert matched("stray", [], [(2, 1, "2.00", datetime(2024, 5, 15))]) == expected
    assert matched("late", [], [(3, 1, "4.00", rented_at)]) == to_multiset(
        [(1, 2, Decimal("5.00"), rented_at)]
    )
