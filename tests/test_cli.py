"""End-to-end CLI tests covering arguments, output files and exit codes."""

import csv
from decimal import Decimal
from pathlib import Path

import pytest

from reelbook.cli import main
from reelbook.exporting.batch import ExportedBatch
from reelbook.exporting.results import export_result, read_export
from reelbook.jobs import BATCH_JOBS, STREAM_JOBS
from reelbook.plans import standard
from reelbook.storage.datasets import read_materialized, rebuild_materialized
from reelbook.streaming.visits import CustomerVisits
from tests.support import (
    to_multiset,
    data_files,
    run_duckdb,
    records,
    collect_rows,
    write_table,
)


def test_export_writes_all_reports_and_preserves_row_order(spark, sample, tmp_path):
    assert (
        main(
            [
                "export",
                "--source",
                sample,
                "--output",
                str(tmp_path),
                "--format",
                "csv",
            ],
            spark,
        )
        == 0
    )
    batch = ExportedBatch(spark, str(tmp_path))
    assert batch.labels == [f"Exercise {position}" for position in range(1, 15)]
    csv_rows = []
    for path in sorted(data_files(tmp_path / "results" / "Exercise 5")):
        with path.open(encoding="utf-8", newline="") as file:
            csv_rows += [
                (row["title"], row["category"]) for row in csv.DictReader(file)
            ]
    assert csv_rows == collect_rows(standard.film_categories(spark, sample).fillna(""))


@pytest.mark.parametrize(
    "source", [["--source", "/nowhere/at/all"], ["--catalog", "absent"], ["--database"]]
)
def test_invalid_source_exits_with_code_one_and_writes_nothing(spark, tmp_path, source):
    assert main(["export", *source, "--output", str(tmp_path / "reports")], spark) == 1
    assert not any(tmp_path.iterdir())


def test_sql_batch_tolerates_an_invalid_file(spark, sample, tmp_path):
    query = (
        "SELECT min(length) > :minutes AS all_long FROM film WHERE length > :minutes;"
    )
    (tmp_path / "long films.sql").write_text(query)
    (tmp_path / "typo.sql").write_text("SELEC 1")
    files = sorted(map(str, tmp_path.glob("*.sql")))
    output = str(tmp_path / "reports")
    assert (
        main(
            [
                "sql",
                *files,
                "--source",
                sample,
                "--output",
                output,
                "--set",
                "minutes=120",
            ],
            spark,
        )
        == 0
    )
    batch = ExportedBatch(spark, output)
    assert collect_rows(batch.totals()) == [(1, 1, 2)] and collect_rows(
        batch.result("long films")
    ) == [(True,)]


def test_toml_reports_can_read_datasets_created_by_earlier_reports(
    spark, sample, tmp_path
):
    (tmp_path / "book.toml").write_text("""
        ["Best customer"]
        views.takings = "SELECT customer_id, amount FROM payment JOIN customer USING (customer_id)"
        materialized.totals = "SELECT customer_id, sum(amount) AS total FROM takings GROUP BY ALL"
        snapshots.best = "SELECT * FROM totals WHERE total > :least ORDER BY total DESC LIMIT 1"
        select = "SELECT * FROM best"

        ["Payers"]
        select = "SELECT count(*) AS payers FROM totals"
    """)
    output = str(tmp_path / "reports")
    args = [
        "sql",
        str(tmp_path / "book.toml"),
        "--source",
        sample,
        "--output",
        output,
        "--set",
        "least=1",
    ]
    query = "SELECT customer_id, sum(amount) FROM payment JOIN rental_customer USING (customer_id) GROUP BY ALL"
    totals = run_duckdb(sample, f"{query} ORDER BY 2 DESC").fetchall()
    for _ in range(2):
        assert main([*args, "--table", "customer=rental_customer"], spark) == 0
        batch = ExportedBatch(spark, output)
        assert [collect_rows(batch.result(label)) for label in batch.labels] == [
            totals[:1],
            [(len(totals),)],
        ]
    assert to_multiset(
        read_materialized(spark.newSession(), "totals", f"{output}/stored")
    ) == to_multiset(totals)


def test_user_sql_semantics_are_preserved(spark, sample, tmp_path):
    (tmp_path / "book.toml").write_text("""
        [shadowing]
        views.customer = "SELECT * FROM rental_customer LIMIT 10"
        select = "SELECT count(*) FROM customer"
        [commas]
        select = "SELECT count(*) FROM nation n, region r WHERE n.n_regionkey = r.r_regionkey"
        [limited]
        select = "SELECT :code AS code, :rate AS rate FROM film LIMIT :n"
        [misfit]
        kind = "view"
        create = "CREATE TEMP TABLE few AS SELECT 1"
        select = "SELECT * FROM few"
    """)
    (tmp_path / "later.sql").write_text("SELECT count(*) FROM few")
    (tmp_path / "few.toml").write_text("""
        [few]
        kind = "view"
        create = "create or replace view Few as select * from film limit 3;"
        select = "SELECT count(*) FROM few"
    """)
    output = str(tmp_path / "reports")

    def run_sql_command(session, file_name, *options):
        assert (
            main(
                [
                    "sql",
                    str(tmp_path / file_name),
                    "--source",
                    sample,
                    "--output",
                    output,
                    *options,
                ],
                session,
            )
            == 0
        )
        batch = ExportedBatch(session, output)
        return {label: collect_rows(batch.result(label)) for label in batch.labels}

    actual = run_sql_command(
        spark.newSession(),
        "book.toml",
        "--set",
        "n=1",
        "--set",
        "code=007",
        "--set",
        "rate=0.99",
    )
    assert actual == {
        "shadowing": [(10,)],
        "commas": [(25,)],
        "limited": [("007", Decimal("0.99"))],
    }
    assert run_sql_command(spark.newSession(), "few.toml") == {"few": [(3,)]}
    assert run_sql_command(spark.newSession(), "later.sql") == {"later": [(3,)]}


def test_column_alias_can_match_a_missing_table_name(spark, tmp_path):
    write_table(tmp_path / "film.parquet", "film", records("rating", ("PG",)))
    (tmp_path / "alias.sql").write_text("SELECT rating AS category FROM film")
    args = [
        "sql",
        str(tmp_path / "alias.sql"),
        "--output",
        str(tmp_path / "reports"),
        "--source",
    ]
    assert (
        main([*args, "/nowhere/at/all"], spark) == 1
        and not (tmp_path / "reports").exists()
    )
    assert main([*args, str(tmp_path)], spark) == 0
    assert collect_rows(
        ExportedBatch(spark, str(tmp_path / "reports")).result("alias")
    ) == [("PG",)]


def test_restating_a_month_writes_only_that_partition(spark, awkward, tmp_path):
    args = ["run", "revenue_fact_table", "--source", awkward, "--output", str(tmp_path)]
    assert main(args, spark) == 0
    files_before = data_files(tmp_path)
    assert main([*args, "--set", "restate=2024-06-20"], spark) == 0
    assert {path.parent.name for path in data_files(tmp_path) - files_before} == {
        "month=2024-06-01"
    }


def test_run_passes_typed_parameters(spark, sample, tmp_path):
    args = ["run", "title_search", "--source", sample, "--output", str(tmp_path)]
    assert main([*args, "--set", "prefix=B", "--set", "high=70"], spark) == 0
    expected = to_multiset(standard.title_search(spark, sample, prefix="B", high=70))
    assert (
        expected
        and to_multiset(read_export(spark, str(tmp_path), "title_search")) == expected
    )
    with pytest.raises(SystemExit, match="no parameter colour"):
        main([*args, "--set", "colour=red"], spark)


def test_stream_processes_available_data_and_exits(spark, empty, tmp_path):
    write_table(
        tmp_path / "rental" / "one.parquet",
        "rental",
        records("customer_id rental_date", (1, "2024-05-01")),
    )
    output = str(tmp_path / "visits")
    args = [
        "stream",
        "customer_visits",
        "--source",
        empty,
        "--landing",
        str(tmp_path),
        "--output",
        output,
    ]
    assert main(args, spark) == 0
    assert CustomerVisits(spark, empty, output).result().count() == 1


def test_reclaimable_lists_only_superseded_data(spark, tmp_path, capsys):
    def rebuild_and_export():
        export_result(
            rebuild_materialized(spark.range(1), "kept", f"{tmp_path}/stored"),
            str(tmp_path),
            "numbers",
        )
        return {path.name for path in data_files(tmp_path)}

    first_run_files = rebuild_and_export()
    rebuild_and_export()
    assert main(["reclaimable", str(tmp_path)], spark) == 0
    assert {
        path.name
        for line in capsys.readouterr().out.splitlines()
        for path in data_files(Path(line))
    } == first_run_files


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 2 * (
        len(BATCH_JOBS) + len(STREAM_JOBS)
    )
