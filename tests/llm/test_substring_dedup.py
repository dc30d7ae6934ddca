import hashlib
import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelbook.llm.anchors import split_into_excerpts
from reelbook.llm.queries import deduplicated_passages
from reelbook.llm.substring_dedup import remove_repeated_passages
from reelbook.llm.suffix_array import sort_suffixes
from reelbook.session import session_settings
from tests.llm.corpus import (
    assert_columns_preserved,
    make_edge_case_rows,
    generate_text,
    documents_from_texts,
    with_conflicting_columns,
)
from tests.support import to_multiset


def brute_force_dedup(ordered_texts, window_size):
    """Yield the removed spans and remaining bytes of each text after dropping repeated windows."""
    seen = set()
    for text in ((text or "").encode() for text in ordered_texts):
        removed = np.zeros(len(text), bool)
        for start in range(len(text) - window_size + 1):
            if text[start : start + window_size] in seen:
                removed[start : start + window_size] = True
            seen.add(text[start : start + window_size])
        spans = (
            np.flatnonzero(np.diff(removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield list(map(tuple, spans)), np.frombuffer(text, np.uint8)[~removed].tobytes()


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"ab" * 9, b"\xff" * 11]), min_size=1).map(
        b"".join
    ),
    st.integers(1, 40),
)
def test_suffixes_are_sorted_and_bucketed_by_prefix(data, depth):
    suffixes, pointers = sort_suffixes(np.frombuffer(data, np.uint8), depth)
    assert sorted(suffixes) == list(range(len(data)))
    actual = [
        (data[start : start + depth], pointers[start])
        for start in suffixes
        if start + depth <= len(data)
    ]
    assert actual == sorted(actual)
    assert (
        len(set(actual)) == len(dict(actual)) == len({pointer for _, pointer in actual})
    )


def test_equal_windows_share_an_anchor_regardless_of_position():
    texts = [
        text.encode()
        for text in (
            generate_text(1, 30_000),
            "",
            generate_text(1, 300)[7:],
            "x" * 99,
            "x" * 100,
            "x" * 300,
        )
    ]
    sampled_anchors = split_into_excerpts(
        pa.array(texts), 100, np.empty(0, np.int64)
    ).anchor[::3]
    excerpts = split_into_excerpts(pa.array(texts), 100, np.unique(sampled_anchors))
    anchors = {}
    covered = []
    for row, start, num_windows, anchor, _ in zip(*excerpts):
        for offset in range(start, start + num_windows):
            assert (
                anchors.setdefault(texts[row][offset : offset + 100], anchor) == anchor
            )
            covered.append((row, offset))
    assert covered == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - 99)
    ]
    reordered_excerpts = split_into_excerpts(
        pa.array(texts[::-1]), 100, np.unique(sampled_anchors)
    )
    assert (
        reordered_excerpts.start[reordered_excerpts.row == 5].tolist()
        == excerpts.start[excerpts.row == 0].tolist()
    )


def test_edge_case_rows_match_brute_force(spark, corpus):
    rows = [row[:2] for row in make_edge_case_rows()]
    distinct = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    results = dict(
        zip(distinct, brute_force_dedup((text for _, text in distinct), 100))
    )
    expected = []
    for doc_id, text in rows:
        (spans, remaining_bytes), size = results[doc_id, text], len(
            (text or "").encode()
        )
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining_bytes),
                len(spans),
                hashlib.sha256(remaining_bytes).hexdigest(),
            )
        )
    assert to_multiset(deduplicated_passages(spark, corpus)) == to_multiset(expected)


def test_matches_brute_force_with_hot_anchors_periodic_text_and_small_batches(
    spark, as_if_large
):
    rng = random.Random(3)
    phrases = [generate_text(seed, 1 + seed, "cc") for seed in range(12)] + [
        "a" * 31,
        "ab" * 16,
        "abcdefg" * 5,
    ]
    texts = [
        "".join(
            rng.choice([rng.choice(phrases), generate_text(rng.random(), 3)])
            for _ in range(rng.randrange(9))
        )
        for _ in range(400)
    ]
    texts += ["z" * 30, "y" * 31, "0123456789" * 4, "qrs" * 11]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        rows = remove_repeated_passages(
            with_conflicting_columns(documents_from_texts(spark, *texts)),
            30,
            crowded_from=15,
        ).collect()
    assert_columns_preserved(rows)
    actual = [
        (list(map(tuple, row.spans)), bytes(row.kept))
        for row in sorted(rows, key=lambda row: row.doc_id)
    ]
    assert actual == list(brute_force_dedup(texts, 30))
