"""Tests for single and batch exports, column widths and result comparison."""

import logging
from datetime import datetime
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelbook.exporting.batch import ExportedBatch, export_batch
from reelbook.exporting.comparison import compare_results
from reelbook.exporting.results import export_result, read_export, with_row_numbers
from reelbook.exporting.widths import compute_column_widths
from reelbook.session import session_settings
from tests.support import to_multiset, data_files, collect_rows

# Synthetic data to stress CSV quoting and escaping: every string of up to three of these characters.
SPECIAL_CHAR_STRINGS = [
    "".join(chars)
    for length in range(4)
    for chars in product('a ,"\\\n\r\t#\0\ufeffé', repeat=length)
]
TEXTS = [*SPECIAL_CHAR_STRINGS, None, "NULL", "\\N", "text", "x" * 30_000]
BAD_LABELS = [
    "",
    ".",
    "..",
    "../up",
    "a/b",
    "a\\b",
    "/root",
    "_hidden",
    "a*",
    "s3:x",
    "a\n",
    "a ",
]


def make_failing_df(spark):
    return spark.range(100).filter(
        F.assert_true(F.col("id") < 99, "broke midway").isNull()
    )


class TestSingleExports:
    @pytest.mark.parametrize(
        "columns", [["text"], ["text", "id", "again"], ["text", "again"]], ids=",".join
    )
    def test_csv_round_trips_strings_in_any_column_position(
        self, spark, tmp_path, columns
    ):
        rows = [(text, index, text) for index, text in enumerate(TEXTS)]
        df = spark.createDataFrame(rows, "text string, id int, again string").select(
            *columns
        )
        export_result(df, str(tmp_path), "texts", "csv")
        assert to_multiset(read_export(spark, str(tmp_path), "texts")) == to_multiset(
            df
        )

    def test_csv_preserves_timestamp_microseconds(self, spark, tmp_path):
        rows = [(1, datetime(2024, 3, 10, 2, 30, 0, 123_456)), (2, None)]
        export_result(
            spark.createDataFrame(rows, "id int, at timestamp_ntz"),
            str(tmp_path),
            "times",
            "csv",
        )
        assert to_multiset(read_export(spark, str(tmp_path), "times")) == to_multiset(
            rows
        )

    def test_empty_csv_export_includes_header(self, spark, tmp_path):
        export_dir = export_result(
            spark.range(0).select("id", F.lit("").alias("Film Title")),
            str(tmp_path),
            "none",
            "csv",
        )
        assert [path.read_text() for path in data_files(Path(export_dir))] == [
            "id,Film Title\n"
        ]

    def test_empty_parquet_export_preserves_schema(self, spark, tmp_path):
        empty_df = spark.range(0).select(
            F.lit(1).cast("decimal(4,2)").alias("Daily Price")
        )
        assert (
            spark.read.parquet(export_result(empty_df, str(tmp_path), "none")).dtypes
            == empty_df.dtypes
        )

    def test_export_is_overwritten_only_on_success(self, spark, tmp_path):
        export_result(spark.range(5), str(tmp_path), "numbers", "csv")
        export_result(spark.range(2), str(tmp_path), "numbers")
        with pytest.raises(Exception, match="broke midway"):
            export_result(make_failing_df(spark), str(tmp_path), "numbers")
        assert to_multiset(read_export(spark, str(tmp_path), "numbers")) == to_multiset(
            [(0,), (1,)]
        )
        assert (
            spark.read.parquet(str(tmp_path / "numbers")).count()
            == len(pq.read_table(tmp_path / "numbers"))
            == 2
        )

    def test_row_order_is_preserved_across_files(self, spark, tmp_path, as_if_large):
        with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "40"}):
            export_dir = export_result(
                spark.range(500).orderBy(F.desc("id")), str(tmp_path), "sorted"
            )
        assert len(data_files(Path(export_dir))) > 10
        numbered_df = with_row_numbers(read_export(spark, str(tmp_path), "sorted"))
        assert to_multiset(numbered_df) == to_multiset(
            (row_number, 500 - row_number) for row_number in range(1, 501)
        )

    @pytest.mark.parametrize("label", BAD_LABELS)
    def test_rejects_labels_that_are_not_plain_directory_names(
        self, spark, tmp_path, label
    ):
        with pytest.raises(ValueError, match="plain folder name"):
            export_result(spark.range(1), str(tmp_path), label)
        assert not any(tmp_path.iterdir())


class TestBatches:
    @pytest.mark.parametrize(
        ("file_format", "concurrency"), [("parquet", 4), ("csv", 1)]
    )
    def test_report_failures_are_logged_and_isolated(
        self, spark, tmp_path, caplog, file_format, concurrency
    ):
        reports = {
            "first": lambda: spark.range(7).orderBy(F.desc("id")),
            "unplannable": lambda: spark.range(1).select("absent"),
            "empty": lambda: spark.range(5).filter("id < 0"),
            "midway": lambda: make_failing_df(spark),
            "last": lambda: spark.range(3),
        }
        with caplog.at_level(logging.INFO, "reelbook"):
            batch = export_batch(
                spark, reports, str(tmp_path), file_format, concurrency
            )
        summary = batch.summary().collect()
        assert [
            (row.position, row.question, row.rows_returned, row.status)
            for row in summary
        ] == [
            (1, "first", 7, "SUCCESS"),
            (2, "unplannable", 0, "FAILED"),
            (3, "empty", 0, "SUCCESS"),
            (4, "midway", 0, "FAILED"),
            (5, "last", 3, "SUCCESS"),
        ]
        for row in summary:
            assert (
                (row.execution_time > 0)
                == (row.error is None)
                == (row.status == "SUCCESS")
            )
            assert row.execution_time == round(row.execution_time, 4)
        assert {label: batch.result(label).count() for label in batch.labels} == {
            "first": 7,
            "empty": 0,
            "last": 3,
        }
        assert collect_rows(batch.totals()) == [(3, 2, 5)]
        assert "midway failed" in caplog.text and "broke midway" in caplog.text
        assert "3 succeeded, 2 failed, 5 in total" in caplog.text

    def test_rerun_exposes_no_stale_results(self, spark, tmp_path):
        export_batch(
            spark,
            dict.fromkeys(["kept", "broken", "removed"], lambda: spark.range(5)),
            str(tmp_path),
        )
        export_batch(
            spark,
            {"kept": lambda: spark.range(1), "broken": lambda: make_failing_df(spark)},
            str(tmp_path),
        )
        batch = ExportedBatch(spark, str(tmp_path))
        assert batch.labels == ["kept"] and collect_rows(batch.result("kept")) == [(0,)]
        assert [result_dir.name for result_dir in (tmp_path / "results").iterdir()] == [
            "kept"
        ]
        assert pq.read_table(tmp_path / "results" / "kept").to_pydict() == {"id": [0]}
        assert pq.read_table(tmp_path / "summary")["status"].to_pylist() == [
            "SUCCESS",
            "FAILED",
        ]
        for label in ("broken", "removed"):
            with pytest.raises(FileNotFoundError):
                batch.result(label)

    @pytest.mark.parametrize("concurrency", [1, 2])
    def test_interrupted_run_is_incomplete_and_can_be_restarted(
        self, spark, tmp_path, concurrency
    ):
        def interrupt():
            raise SystemExit

        reports = {"first": lambda: spark.range(4), "second": lambda: spark.range(2)}
        with pytest.raises(SystemExit):
            export_batch(
                spark,
                reports | {"second": interrupt},
                str(tmp_path),
                concurrency=concurrency,
            )
        with pytest.raises(FileNotFoundError, match="no complete run"):
            ExportedBatch(spark, str(tmp_path))
        batch = export_batch(spark, reports, str(tmp_path), concurrency=concurrency)
        assert [batch.result(label).count() for label in reports] == [4, 2]


def test_column_widths_count_code_points_and_are_capped(spark):
    df = spark.range(1).select(
        F.lit("\U0001f3ac\U0001f3ac\U0001f3ac").alias("a"),
        F.lit(None).alias("no.value"),
        F.lit(-0.5).cast("decimal(22,2)").alias("b"),
        F.lit("x" * 100).alias("c"),
    )
    assert collect_rows(compute_column_widths(df)) == [
        ("a", 5),
        ("no.value", 10),
        ("b", 7),
        ("c", 60),
    ]
    assert collect_rows(compute_column_widths(df.limit(0))) == [
        ("a", 3),
        ("no.value", 10),
        ("b", 3),
        ("c", 3),
    ]


def test_compare_results_distinguishes_null_values_from_missing_rows(spark):
    old_df = spark.createDataFrame(
        [(1, None), (2, None), (3, None), (4, 1)], "id int, n int"
    )
    new_df = spark.createDataFrame(
        [(1, None), (2, 5), (4, 1), (5, None)], "id int, n int"
    )
    expected = [
        (2, "changed", None, 5),
        (3, "removed", None, None),
        (5, "added", None, None),
    ]
    assert to_multiset(compare_results(old_df, new_df, ["id"])) == to_multiset(expected)
