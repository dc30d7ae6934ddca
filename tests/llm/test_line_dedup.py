import duckdb
import pyarrow.parquet as pq

from reelbook.llm.line_dedup import drop_common_lines
from reelbook.llm.queries import deduplicated_lines
from reelbook.llm.sorted_runs import SortedRuns
from reelbook.plain_sql import plain_sql
from tests.llm.corpus import (
    BOILERPLATE,
    assert_columns_preserved,
    make_documents,
    documents_from_texts,
    with_conflicting_columns,
)
from tests.support import to_multiset


def test_edge_case_rows_match_plain_sql(spark, corpus):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus}/documents.parquet/*.parquet").create_view(
        "documents"
    )
    actual = to_multiset(deduplicated_lines(spark, corpus))
    assert actual == to_multiset(
        connection.execute(plain_sql(deduplicated_lines)).fetchall()
    )
    assert {row[:3] for row in actual} >= {
        (100, 3, 2),
        (106, 3, 1),
        (110, 3, 2),
        (111, 3, 0),
        (300, 1, 0),
    }


def test_runs_are_sorted_compacted_and_preserve_line_ownership_across_calls(
    spark, tmp_path, as_if_large
):
    short_line, long_line = "é" * 39, "é" * 40
    initial_docs = documents_from_texts(
        spark,
        *(f"{short_line}\n{long_line}\n{BOILERPLATE} {doc_id}" for doc_id in range(6)),
    )
    runs = SortedRuns(spark, str(tmp_path), fanout=2, buckets=2)
    rows = drop_common_lines(
        with_conflicting_columns(initial_docs), batches=3, runs=runs
    ).collect()
    assert_columns_preserved(rows)
    expected_texts = {
        doc_id: f"{short_line}\n{BOILERPLATE} {doc_id}" for doc_id in range(5)
    }
    assert {row.doc_id: row.text for row in rows} == expected_texts | {
        5: f"{short_line}\n{long_line}\n{BOILERPLATE} 5"
    }

    assert sorted(runs.levels().values()) == [0, 1]
    files = [file for run in runs.levels() for file in (tmp_path / run).glob("part-*")]
    lines_per_file = [pq.read_table(file)["line"].to_pylist() for file in files]
    assert (
        len(files) <= 4
        and sum(map(len, lines_per_file)) == 7
        and all(lines == sorted(lines) for lines in lines_per_file)
    )

    new_docs = make_documents(
        spark,
        [(9, f"{long_line}\nnew", None, None, None), (10, None, None, None, None)],
    )
    incremental_result = drop_common_lines(
        new_docs, min_documents=1, batches=1, runs=SortedRuns(spark, str(tmp_path))
    )
    assert to_multiset(
        incremental_result.select("text", "n_lines", "n_dropped")
    ) == to_multiset([("new", 2, 1), (None, 1, 0)])
