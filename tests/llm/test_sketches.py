import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelbook.llm.shingles import iter_shingle_hashes
from reelbook.llm.sketches import compare_texts, merge_sketches, sketch_union, sketch
from tests.llm.corpus import assert_columns_preserved, generate_text


def hashed_shingles(text, shingle_size=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + shingle_size]), 42)
        for start in starts
    ]


def bottom_k_sketch(*texts):
    return sorted({value >> 1 for text in texts for value in hashed_shingles(text)})[
        :128
    ]


@settings(deadline=None, database=None)
@given(st.text("aB é\n\t ", max_size=60), st.integers(1, 5), st.integers(1, 20))
def test_shingle_hashes_are_independent_of_chunk_size(text, shingle_size, chunk_bytes):
    chunks = iter_shingle_hashes(text.encode(), shingle_size, chunk_bytes)
    assert np.concatenate(
        [np.empty(0, np.uint64), *chunks]
    ).tolist() == hashed_shingles(text, shingle_size)


def test_row_and_merged_sketches_match_bottom_k_for_edge_cases(docs):
    sketches_df = docs.withColumn("sketch", sketch())
    rows = sketches_df.collect()
    assert_columns_preserved(rows)
    assert all(row.sketch == bottom_k_sketch(row.text) for row in rows)
    expected = {
        row.source: bottom_k_sketch(
            *(other.text for other in rows if other.source == row.source)
        )
        for row in rows
    }
    assert dict(merge_sketches(sketches_df, ["source"]).collect()) == expected
    assert merge_sketches(sketches_df.limit(0), ["source"]).collect() == []


def test_estimates_are_exact_for_short_texts_and_within_tolerance_for_long_texts(spark):
    pairs = [
        (
            f"{generate_text(1, n)} {generate_text(2, n)}",
            f"{generate_text(1, n)} {generate_text(3, 2 * n)}",
        )
        for n in (20, 500, 4000)
    ]
    pairs += [
        (generate_text(4, 900), generate_text(5, 900)),
        (generate_text(6, 900), generate_text(6, 900).upper()),
    ]
    pairs_df = spark.createDataFrame(
        [*pairs, (None, ""), ("", "ka")], "a string, b string"
    )
    columns = [
        "b_resemblance",
        "b_containment",
        "distinct_shingles",
        sketch_union(F.col("a_sketch"), F.col("b_sketch")),
    ]
    *rows, both_empty, one_empty = (
        compare_texts(pairs_df, "a", ["b"]).select(*columns).collect()
    )
    for (left, right), (resemblance, containment, count, union) in zip(pairs, rows):
        left_hashes = set(hashed_shingles(left))
        right_hashes = set(hashed_shingles(right))
        tolerance = 1e-9 if len(left_hashes | right_hashes) < 128 else 0.15
        assert resemblance == pytest.approx(
            len(left_hashes & right_hashes) / len(left_hashes | right_hashes),
            abs=tolerance,
        )
        assert containment == pytest.approx(
            len(left_hashes & right_hashes) / len(left_hashes), abs=tolerance
        )
        assert count == pytest.approx(len(left_hashes), rel=2 * tolerance)
        assert union == bottom_k_sketch(left, right)
    assert both_empty[:3] == (1.0, 1.0, 0.0) and one_empty[:3] == (0.0, 1.0, 0.0)
