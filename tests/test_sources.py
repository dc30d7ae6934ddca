"""Tests for Parquet, catalog and JDBC sources, till line parsing and custom SQL reports."""

import logging
import os
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelbook.exporting.batch import ExportedBatch, export_standard_reports
from reelbook.plans.custom import run_sql_report
from reelbook.plans.standard import (
    catalog_by_category,
    customer_contacts,
    film_catalog,
    top_category_revenue,
)
from reelbook.sources.database import SETTINGS_PREFIX, Database
from reelbook.sources.schemas import REPORT_COLUMNS
from reelbook.sources.tables import SourceError, catalog_tables, parquet_tables
from reelbook.sources.till_lines import FIELDS, parse_till_lines
from tests.support import (
    to_multiset,
    max_partition_share,
    physical_plan,
    records,
    collect_rows,
    write_tables,
)


class TestTables:
    def test_missing_column_error_names_table_and_column(self, spark, tmp_path):
        spark.range(1).toDF("film_id").write.parquet(str(tmp_path / "film.parquet"))
        with pytest.raises(SourceError, match="film lacks the required column title"):
            parquet_tables(spark, str(tmp_path)).require({"film": ["film_id", "title"]})

    def test_missing_table_error_names_table(self, spark, tmp_path):
        with pytest.raises(SourceError, match="table film"):
            parquet_tables(spark, str(tmp_path)).read("film")

    def test_accepts_extra_columns_and_upcasts_narrower_types(self, spark, tmp_path):
        source_df = spark.sql("SELECT 1S AS category_id, 'x' AS name, true AS extra")
        source_df.write.parquet(str(tmp_path / "category.parquet"))
        category_df = parquet_tables(spark, str(tmp_path)).read("category")
        assert category_df.dtypes == [
            ("category_id", "bigint"),
            ("name", "string"),
            ("extra", "boolean"),
        ]

    def test_overwritten_table_is_read_with_new_schema(self, spark, tmp_path):
        tables = parquet_tables(spark, str(tmp_path))
        for column in ("film_id", "length"):
            spark.range(1).toDF(column).write.mode("overwrite").parquet(
                str(tmp_path / "film.parquet")
            )
            assert tables.reopened().read("film").columns == [column]

    def test_catalog_table_names_can_be_remapped(self, spark):
        # Synthetic customer data.
        spark.sql("CREATE DATABASE shop")
        customer_df = spark.sql(
            "SELECT 'Ann' AS first_name, 'Lee' AS last_name, 'a@b.example' AS email"
        )
        customer_df.write.saveAsTable("shop.customer")
        tables = catalog_tables(spark, "shop")
        with pytest.raises(SourceError, match="shop.rental_customer"):
            customer_contacts(spark, tables)
        remapped_tables = tables.renamed({"rental_customer": "customer"})
        assert collect_rows(customer_contacts(spark, remapped_tables)) == [
            ("ANN LEE", "b.example")
        ]

    def test_datasets_published_to_source_database_are_visible_to_other_sessions(
        self, spark, awkward, tmp_path
    ):
        spark.sql("CREATE DATABASE chain")
        for table in (
            "film",
            "film_category",
            "category",
            "inventory",
            "rental",
            "payment",
        ):
            spark.sql(
                f"CREATE VIEW chain.{table} AS SELECT * FROM parquet.`{awkward}/{table}.parquet`"
            )
        catalog_by_category(spark, catalog_tables(spark, "chain"))
        revenue_df = top_category_revenue(
            spark, catalog_tables(spark, "chain"), limit=100, store=str(tmp_path)
        )
        new_session = spark.newSession()
        assert to_multiset(
            new_session.sql("SELECT * FROM chain.film_catalog")
        ) == to_multiset(film_catalog(spark, awkward))
        assert to_multiset(
            new_session.sql("SELECT * FROM chain.category_revenue")
        ) == to_multiset(revenue_df)


class TestDatabase:
    ROWS = [(1, 5, Decimal("1.10"))] * 2 + [
        (2, None, None),
        (3, -70, Decimal("-0.01")),
        (4, 900, None),
    ]

    @pytest.fixture(scope="class")
    @classmethod
    def url(cls, spark):
        """Create an embedded in-memory Derby database and return its JDBC URL."""
        spark._jvm.java.lang.System.setProperty("derby.stream.error.file", os.devnull)
        url = "jdbc:derby:memory:sources"
        payments_df = spark.createDataFrame(
            cls.ROWS, "PAYMENT_ID int, CUSTOMER_ID bigint, AMOUNT decimal(12,2)"
        )
        payments_df.coalesce(1).write.jdbc(f"{url};create=true", "payment")
        payments_df.limit(0).write.jdbc(url, "nothing")
        return url

    @pytest.mark.parametrize(
        ("slices", "bounds"), [(4, None), (7, (0, 100)), (4, (5, 5)), (1, None)]
    )
    def test_partitioned_read_does_not_drop_or_duplicate_rows(
        self, spark, url, slices, bounds
    ):
        database = Database.from_settings(
            {f"{SETTINGS_PREFIX}url": url, f"{SETTINGS_PREFIX}slices": str(slices)}
        )
        payments_df = database.read(spark, "payment", "customer_id", bounds)
        assert f"numPartitions={slices}" in physical_plan(payments_df)
        assert to_multiset(payments_df) == to_multiset(self.ROWS)

    def test_skewed_partition_is_split_on_secondary_column(self, spark, url):
        customer_col = F.when(F.col("id") % 2 == 0, F.lit(None)).otherwise(F.col("id"))
        source_df = (
            spark.range(800, numPartitions=1)
            .select(F.nullif("id", F.lit(4)), customer_col)
            .toDF("PAYMENT", "CUSTOMER")
        )
        source_df.write.jdbc(url, "lopsided")
        result_df = Database(url).read(
            spark, "lopsided", "customer", split_on="payment"
        )
        assert to_multiset(result_df) == to_multiset(source_df)
        assert max_partition_share(result_df) < 0.15

    def test_jdbc_source_balances_partitions(self, spark, url):
        source_df = spark.range(800, numPartitions=1).select(
            F.greatest("id", F.lit(600)), F.col("id") % 100
        )
        source_df.toDF("FILM", "CATEGORY").write.jdbc(url, "links")
        assert max_partition_share(Database(url).tables(spark).read("links")) < 0.15

    @pytest.mark.parametrize(
        ("table", "value"),
        [
            ("by_amount", "cast(id / 100 - 2 AS decimal(12, 2))"),
            ("by_day", "date'2023-01-01' + cast(id AS int)"),
            (
                "by_time",
                "timestamp'2024-05-01 00:00:00.25' + make_dt_interval(0, 0, cast(id AS int))",
            ),
        ],
    )
    def test_table_without_integers_is_partitioned_by_decimal_date_or_timestamp(
        self, spark, url, table, value
    ):
        source_df = spark.range(800, numPartitions=1).selectExpr(
            f"CASE WHEN id % 100 > 0 THEN {value} END AS NOTED"
        )
        source_df.write.jdbc(url, table)
        result_df = Database(url).read(spark, table)
        assert result_df.count() == 800 and to_multiset(result_df) == to_multiset(
            Database(url, slices=1).read(spark, table)
        )
        assert max_partition_share(result_df) < 0.15

    def test_partitions_by_second_column_when_first_is_all_null(self, spark, url):
        source_df = spark.range(800, numPartitions=1).selectExpr(
            "cast(NULL AS int) AS STAFF", "id AS PAYMENT"
        )
        source_df.write.jdbc(url, "unstaffed")
        result_df = Database(url).read(spark, "unstaffed")
        assert to_multiset(result_df) == to_multiset(source_df)
        assert max_partition_share(result_df) < 0.15

    def test_jdbc_source_partitions_automatically_and_pushes_down_filters(
        self, spark, url
    ):
        refunds_df = (
            Database(url)
            .tables(spark)
            .read("payment", "payment_id", "amount")
            .filter("amount < 0")
        )
        assert "numPartitions=8" in physical_plan(
            refunds_df
        ) and "LessThan(AMOUNT" in physical_plan(refunds_df)
        assert refunds_df.dtypes[0] == ("payment_id", "bigint") and collect_rows(
            refunds_df
        ) == [(3, Decimal("-0.01"))]

    def test_standard_reports_read_database_once_and_match_parquet_results(
        self, spark, url, awkward, tmp_path
    ):
        parquet_source = parquet_tables(spark, awkward)
        for table, columns in REPORT_COLUMNS.items():
            parquet_source.read(table, *columns).toDF(
                *map(str.upper, columns)
            ).write.jdbc(f"{url}-shop;create=true", table)
        jdbc_source = Database(f"{url}-shop", slices=2).tables(spark)
        assert "JDBC" not in physical_plan(
            jdbc_source.extracted({"film": ["title"]}).read("film")
        )
        results = []
        for name, source in {"files": parquet_source, "database": jdbc_source}.items():
            export_standard_reports(spark, source, str(tmp_path / name))
            batch = ExportedBatch(spark, str(tmp_path / name))
            results.append(
                {label: to_multiset(batch.result(label)) for label in batch.labels}
            )
        assert len(results[0]) == 14 and results[0] == results[1]

    def test_reads_empty_table_without_partition_bounds(self, spark, url):
        assert Database(url).read(spark, "nothing").isEmpty()

    def test_unreachable_database_raises_without_leaking_password(self, spark, url):
        # Dummy password for this test.
        database = Database(f"{url}-absent", {"password": "made-up"})
        with pytest.raises(SourceError, match="unreachable") as exc_info:
            database.read(spark, "payment")
        assert "made-up" not in f"{exc_info.value} {database}"

    def test_jdbc_url_is_required(self):
        with pytest.raises(SourceError, match="database.url"):
            Database.from_settings({})


class TestTillLines:
    # Synthetic lines, most of them deliberately malformed, mapped to their expected parse status.
    STATUSES = {
        "1,,,,,": "ok",
        "999999999999999999,2,3,4,-9999999999.99,0001-01-01 00:00:00": "ok",
        "1,2,3,4,0.00,1582-10-10 23:59:59": "ok",
        None: "bad_shape",
        "": "bad_shape",
        "1,2,3,4,1,50,2025-01-01 10:00:00": "bad_shape",
        "payment_id,x,y,z,,": "header",
        ",2,3,4,1.00,": "bad_id",
        "1, 2,3,4,x,x": "bad_id",
        "1,2,-3,4,,": "bad_id",
        "1,2,3,٤,,": "bad_id",
        "1000000000000000000,,,,,": "bad_id",
        "1\n,,,,,": "bad_id",
        "1,,,,1.5,x": "bad_amount",
        "1,,,,.50,": "bad_amount",
        "1,,,,+1.50,": "bad_amount",
        "1,,,,10000000000.00,": "bad_amount",
        "1,,,,,2025-02-29 10:00:00": "bad_date",
        "1,,,,,1900-02-29 10:00:00": "bad_date",
        "1,,,,,0000-01-01 10:00:00": "bad_date",
        "1,,,,,2025-01-01 24:00:00": "bad_date",
        "1,,,,,2025-01-01 23:59:60": "bad_date",
        "1,,,,,2025-01-01T10:00:00": "bad_date",
        "1,,,,,2025-01-01 10:00:00\r": "bad_date",
    }

    def test_assigns_first_matching_status_to_each_line(self, spark):
        lines_df = spark.createDataFrame(
            [(line,) for line in self.STATUSES], "raw_line string"
        )
        parsed_rows = parse_till_lines(lines_df).collect()
        assert {row.raw_line: row.status for row in parsed_rows} == self.STATUSES
        assert all(
            row[name] is None
            for row in parsed_rows
            if row.status != "ok"
            for name in FIELDS
        )

    def test_parses_typed_fields_including_timestamp_in_dst_gap(self, spark):
        lines_df = spark.createDataFrame(
            [("007,,3,4,-02.50,2024-03-10 02:30:00",)], "raw_line string"
        )
        expected = (7, None, 3, 4, Decimal("-2.50"), datetime(2024, 3, 10, 2, 30))
        assert collect_rows(parse_till_lines(lines_df).select(*FIELDS)) == [expected]


def test_sql_report_binds_parameters_and_preserves_column_names_and_row_order(
    spark, tmp_path, caplog
):
    source = write_tables(
        tmp_path, film=records("film_id title", (1, "It's"), (2, "Other"), (3, "It's"))
    )
    query = (
        "SELECT film_id AS `Film No.` FROM film WHERE title = :title ORDER BY 1 DESC"
    )
    with caplog.at_level(logging.INFO, "reelbook"):
        result_df = run_sql_report(spark, source, "quoted", query, {"title": "It's"})
    assert result_df.columns == ["Film No."] and collect_rows(result_df) == [(3,), (1,)]
    assert "quoted: 2 rows in" in caplog.text


def test_source_table_does_not_overwrite_temp_view_with_same_name(spark, sample):
    session = spark.newSession()
    session.range(10).createTempView("film")
    assert collect_rows(
        run_sql_report(session, sample, "own", "SELECT count(*) FROM film")
    ) == [(10,)]
