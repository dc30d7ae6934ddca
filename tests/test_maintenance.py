"""Tests for table maintenance with duplicate input, late-arriving data and interrupted loads."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelbook.maintenance.nightly import nightly_refresh
from reelbook.maintenance.payments import (
    PaymentLedger,
    TillArchive,
    payment_file_load,
    payment_file_upsert,
)
from reelbook.maintenance.rentals import RentalReplica, rental_change_merge
from reelbook.maintenance.revenue import PaymentFacts, category_revenue_incremental
from reelbook.plain_sql import plain_sql
from reelbook.sources.tables import open_tables
from tests.support import (
    to_multiset,
    data_files,
    run_duckdb,
    records,
    collect_rows,
    write_tables,
)


def expected_rows(job, source):
    return to_multiset(run_duckdb(source, plain_sql(job)).fetchall())


def test_malformed_lines_are_quarantined_with_file_name_and_reason(spark, tmp_path):
    rows = [(1, "a.csv", "1,,,,,"), (2, "b.csv", "cut off")]
    archive = TillArchive(spark, str(tmp_path))
    archive.load(
        spark.createDataFrame(rows, "line_id bigint, file_name string, raw_line string")
    )
    assert collect_rows(archive.payments.read()) == [
        (1, 1, None, None, None, None, None)
    ]
    assert collect_rows(archive.quarantine.read()) == [
        (2, "b.csv", "cut off", "bad_shape")
    ]


def test_out_of_order_upsert_does_not_overwrite_newer_record(spark, empty, tmp_path):
    ledger = PaymentLedger(spark, str(tmp_path))
    ledger.start_from(open_tables(spark, empty).read("payment"))
    for line in [(2, "1,,,,2.00,"), (1, "1,,,,1.00,"), (3, "1,,,,three,")]:
        ledger.upsert(spark.createDataFrame([line], "line_id bigint, raw_line string"))
    assert collect_rows(ledger.read().select("payment_id", "amount")) == [
        (1, Decimal("2.00"))
    ]


def test_rental_replica_handles_out_of_order_and_duplicate_changes(
    spark, awkward, tmp_path
):
    tables = open_tables(spark, awkward)
    replica = RentalReplica(spark, str(tmp_path))
    replica.start_from(tables.read("rental"))
    for batch_filter in ("change_id > 45", "change_id <= 45", "change_id <= 60"):
        replica.store(
            replica.new_states(tables.read("rental_change").filter(batch_filter))
        )
    assert to_multiset(replica.read()) == expected_rows(rental_change_merge, awkward)


def test_rental_replica_resumes_when_new_changes_arrive(spark, awkward, tmp_path):
    tables = open_tables(spark, awkward)
    initial_tables = tables.replacing(
        rental_change=tables.read("rental_change").filter("received_at < '2025-01-22'")
    )
    rental_change_merge(spark, initial_tables, output=str(tmp_path), batches=2)
    resumed_df = rental_change_merge(spark, tables, output=str(tmp_path), batches=1)
    assert to_multiset(resumed_df) == expected_rows(rental_change_merge, awkward)


def test_payments_with_late_future_or_null_recorded_at_are_processed_exactly_once(
    spark, tmp_path
):
    def refresh_revenue(source_name, rental_ids, *payments, cutoffs=()):
        source = write_tables(
            tmp_path / source_name,
            payment=records("rental_id amount recorded_at", *payments),
            rental=records(
                "rental_id inventory_id", *((rental_id, 1) for rental_id in rental_ids)
            ),
            inventory=records("inventory_id film_id", (1, 1)),
            film_category=records("film_id category_id", (1, 1)),
            category=records("category_id", (1,)),
        )
        return collect_rows(
            category_revenue_incremental(
                spark, source, str(tmp_path / "revenue"), cutoffs
            )
        )

    initial_payments = [
        (1, "1.00", "2024-08-01"),
        (1, "2.00", "2042-08-01"),
        (1, "4.00", None),
    ]
    assert refresh_revenue("first", [1], *initial_payments) == [
        (None, None, 3, Decimal("7.00"))
    ]
    # Rental 1 is no longer in the source, so its payments count only if the first run persisted them.
    all_payments = [
        *initial_payments,
        (2, "8.00", "2024-08-01"),
        (2, "16.00", "2024-08-02"),
        (2, "32.00", None),
    ]
    assert refresh_revenue("second", [2], *all_payments) == [
        (None, None, 6, Decimal("63.00"))
    ]
    totals_after_cutoff = refresh_revenue(
        "third", [2], *all_payments, all_payments[3], cutoffs=("2024-08-02",)
    )
    assert totals_after_cutoff == [(None, None, 7, Decimal("71.00"))]


@pytest.mark.parametrize("recorded_at", ["2023-05-01", "2024-07-01", None])
def test_nulls_and_duplicates_aggregate_consistently_in_any_single_batch(
    spark, tmp_path, recorded_at
):
    payments = [
        *[(1, "1.00", "2023-04-30")] * 2,
        (1, None, None),
        (None, "2.00", None),
        (2, "4.00", None),
    ]
    source = write_tables(
        tmp_path,
        payment=records(
            "rental_id amount payment_date recorded_at",
            *((*row, recorded_at) for row in payments)
        ),
        rental=records("rental_id inventory_id", (1, 1), (1, 1), (2, None)),
        inventory=records("inventory_id film_id", (1, 1)),
        film_category=records("film_id category_id", (1, 1), (1, 2)),
        category=records("category_id", (1,)),
    )
    expected = [(None, date(2023, 4, 1), 4, Decimal("4.00")), (None, None, 2, None)]
    assert to_multiset(category_revenue_incremental(spark, source)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("kept", ["payment_id % 2 = 0", "false"])
def test_rewrite_month_leaves_other_partitions_unchanged(
    spark, awkward, tmp_path, kept
):
    tables = open_tables(spark, awkward)
    june = date(2024, 6, 1)
    facts = PaymentFacts(spark, str(tmp_path))
    facts.rebuild(tables)
    before_df = facts.read()
    files_before = data_files(tmp_path)
    facts.rewrite_month(
        tables.replacing(payment=tables.read("payment").filter(kept)), date(2024, 6, 15)
    )
    assert (
        to_multiset(facts.read())
        == to_multiset(
            before_df.filter(~F.col("month").eqNullSafe(june) | F.expr(kept))
        )
        != to_multiset(before_df)
    )
    assert files_before <= data_files(tmp_path)
    assert {path.parent.name for path in data_files(tmp_path) - files_before} <= {
        "month=2024-06-01"
    }
