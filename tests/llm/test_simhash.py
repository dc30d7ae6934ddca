import random
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reelbook.llm.bk_trees import build_forest, search
from reelbook.llm.queries import near_duplicates
from reelbook.llm.simhash import drop_near_duplicates, find_near_duplicate_pairs
from tests.llm.corpus import assert_columns_preserved, make_edge_case_rows
from tests.llm.test_sketches import hashed_shingles
from tests.support import to_multiset


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def expected_groups():
    """Compute the doc ID, SimHash fingerprint and near-duplicate group of each edge-case row by brute force."""
    fingerprints = []
    for _, text, *_ in make_edge_case_rows():
        hashes = hashed_shingles(text, 3)
        fingerprints.append(
            sum(
                1 << bit
                for bit in range(64)
                if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
            )
        )
    groups = [frozenset([row]) for row in range(len(fingerprints))]
    for left, right in combinations(range(len(fingerprints)), 2):
        if hamming_distance(fingerprints[left], fingerprints[right]) <= 2:
            merged = groups[left] | groups[right]
            groups = [
                merged if row in merged else group for row, group in enumerate(groups)
            ]
    return [row[0] for row in make_edge_case_rows()], fingerprints, groups


def min_doc_id(doc_ids, group):
    return min(
        (doc_ids[row] for row in group if doc_ids[row] is not None), default=None
    )


@settings(deadline=None, database=None)
@given(
    st.sets(st.tuples(st.integers(0, 2), st.integers(-70, 70)), min_size=1),
    st.integers(0, 3),
)
def test_bk_tree_search_returns_exactly_the_values_within_radius(entries, radius):
    buckets, values = np.array(list(entries)).T
    actual = [
        pair
        for pairs in search(build_forest(buckets, values), buckets, values, radius)
        for pair in zip(*pairs)
    ]
    expected = [
        (a, b)
        for bucket_a, a in entries
        for bucket_b, b in entries
        if bucket_a == bucket_b and hamming_distance(a, b) <= radius
    ]
    assert sorted(actual) == sorted(expected)


def test_finds_all_pairs_when_buckets_are_sharded(spark, as_if_large):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(20)]
    values = {
        centre ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
        for centre in centres * 20
    } | {*centres}
    values |= {centres[0] ^ rng.getrandbits(9) for _ in range(300)}
    signed = sorted(value - (value >> 63 << 64) for value in values)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed * 2], "fingerprint bigint"
    )
    expected = {
        pair for pair in combinations(signed, 2) if hamming_distance(*pair) <= 2
    }
    assert (
        set(to_multiset(find_near_duplicate_pairs(fingerprints_df, shard_size=12)))
        == expected
    )


def test_edge_case_rows_match_brute_force(spark, corpus):
    doc_ids, fingerprints, groups = expected_groups()
    expected = [
        (doc_id, f"{value:016x}", min_doc_id(doc_ids, group))
        for doc_id, value, group in zip(doc_ids, fingerprints, groups)
    ]
    assert to_multiset(near_duplicates(spark, corpus)) == to_multiset(expected)
    assert {(row[0], row[2]) for row in expected} >= {
        (202, 201),
        (204, 201),
        (302, 300),
        (None, 3),
        (None, None),
    }


def test_drop_near_duplicates_keeps_one_row_per_group(docs):
    doc_ids, _, groups = expected_groups()
    deduplicated_df = drop_near_duplicates(docs)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns
    assert_columns_preserved(rows)
    assert to_multiset((row.doc_id,) for row in rows) == to_multiset(
        (min_doc_id(doc_ids, group),) for group in set(groups)
    )
