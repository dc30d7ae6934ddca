import re
from collections import defaultdict

import duckdb
from pyspark.sql import functions as F

from reelbook.llm.exact_dedup import ExactDedupStream
from reelbook.llm.queries import exact_duplicates
from reelbook.plain_sql import plain_sql
from tests.llm.corpus import make_documents, with_conflicting_columns
from tests.support import to_multiset


def deliver(spark, source_dir, *rows):
    df = make_documents(
        spark, [(doc_id, text, None, None, None) for doc_id, text in rows]
    )
    with_conflicting_columns(df).withColumn("digest", F.lit(1)).coalesce(1).write.mode(
        "append"
    ).parquet(str(source_dir))


def expected_groups(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, min(group), len(group), doc_id == min(group))
        for group in ids_by_text.values()
        for doc_id in group
    ]


def test_edge_case_rows_match_plain_sql(spark, corpus):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus}/documents.parquet/*.parquet").create_view(
        "documents"
    )
    actual = to_multiset(exact_duplicates(spark, corpus))
    assert actual == to_multiset(
        connection.execute(plain_sql(exact_duplicates)).fetchall()
    )
    assert {row[:4] for row in actual} >= {
        (203, 201, 2, False),
        (301, 300, 2, False),
        (None, 3, 2, False),
    }


def test_state_survives_restart_and_hash_collisions_are_resolved_by_full_text(
    spark, tmp_path
):
    source_dir = tmp_path / "in [1] 50%"
    output_dir = str(tmp_path / "out")
    first_batch = [(5, "one"), (6, "one"), (7, "two"), (8, "a  b c")]
    second_batch = [(1, "one"), (2, "two"), (3, "a b\nc"), (4, "other")]

    def run_stream():
        # Use the text length as the digest to force hash collisions.
        stream = ExactDedupStream(
            spark,
            source_dir,
            output_dir,
            lambda text: F.length(text).cast("string").cast("binary"),
        )
        query = stream.start()
        query.awaitTermination()
        return stream, query

    deliver(spark, source_dir, *first_batch)
    run_stream()
    deliver(spark, source_dir, *second_batch)
    stream, query = run_stream()

    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert query.lastProgress.numInputRows == len(second_batch)
    decisions = {
        row.doc_id: (row.first_id, row.is_copy, row.colliding_text)
        for row in stream.decisions().collect()
    }
    assert decisions[1] == (5, True, None) and decisions[3] == (8, True, None)
    assert decisions[4] == (8, False, "other") and decisions[5] == (5, False, None)
    assert to_multiset(stream.groups().drop("digest")) == to_multiset(
        expected_groups(first_batch + second_batch)
    )
