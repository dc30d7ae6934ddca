from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelbook.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_into_bins,
    assign_to_sequences,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset


def expected_bin_loads(lengths, capacity):
    large_lengths = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    loads = []
    while large_lengths:
        loads.append(large_lengths.pop(0))
        if paired_length := next(
            (length for length in large_lengths if loads[-1] + length <= capacity), None
        ):
            large_lengths.remove(paired_length)
            loads[-1] += paired_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def contiguous_bin_loads(placements):
    bins = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        bins[sequence_id].append((offset, length))
    for offsets, lengths in (zip(*items) for items in bins.values()):
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
    return sorted(sum(length for _, length in items) for items in bins.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30)))
def test_pairs_large_items_and_packs_small_items_by_best_fit(lengths):
    assert contiguous_bin_loads(
        zip(*pack_into_bins(lengths, 30), lengths)
    ) == expected_bin_loads(lengths, 30)


def test_rejects_invalid_lengths():
    for length in (31, -1, None):
        with pytest.raises(ValueError):
            pack_into_bins([length], 30)


def test_edge_case_rows_are_split_packed_and_assembled_without_loss(docs, tokenizer):
    capacity, expected = 512, []
    for doc_id, text, *_ in make_edge_case_rows():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = list(range(len(token_ids), 0, -capacity))[::-1]
        spans = enumerate(zip([0, *ends], ends))
        expected += [
            (doc_id, piece, start, end - start, token_ids[start:end].tobytes())
            for piece, (start, end) in spans
        ]
    packed = assign_to_sequences(
        with_conflicting_columns(tokenize_and_split(docs, 0, capacity)),
        capacity,
        pieces_per_shard=200,
    )
    rows = packed.collect()
    assert_columns_preserved(rows)
    assert to_multiset(
        (row.doc_id, row.piece, row.start, row.length, bytes(row.ids)) for row in rows
    ) == to_multiset(expected)
    loads = contiguous_bin_loads(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert max(loads) <= capacity and len(loads) <= 1.02 * sum(loads) / capacity

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_invalid_utf8_becomes_replacement_character(spark, tokenizer):
    # The text is corrupted on purpose.
    (piece,) = tokenize_and_split(
        spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS string) AS text"), 0
    ).collect()
    assert np.frombuffer(piece.ids, "<u4").tolist() == [
        *tokenizer.encode("a\N{REPLACEMENT CHARACTER}").ids,
        0,
    ]
