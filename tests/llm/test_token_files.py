import json
import os
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from reelbook.llm import encoding
from reelbook.llm.encoding import Encoder
from reelbook.llm.token_files import TokenFiles, write_token_files
from tests.llm.corpus import make_edge_case_rows, generate_text, documents_from_texts
from tests.support import to_multiset

FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "\x1c",
    "a",
    "the",
    "'s",
    "7",
    "é",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return Encoder()


def assert_matches_tokenizer(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary()), 2
    )
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
            "".join
        ),
        max_size=5,
    )
)
def test_cached_encoding_matches_tokenizer(encoder, tokenizer, texts):
    assert_matches_tokenizer(encoder, tokenizer, texts)


def test_cache_eviction_does_not_change_token_ids(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(encoding, "_MAX_KNOWN_WORDS", 100)
    for seed in range(4):
        assert_matches_tokenizer(encoder, tokenizer, [generate_text(seed, 5_000, "bb")])


def test_cached_words_are_not_reencoded_next_to_punctuation_or_newlines(
    tokenizer, monkeypatch
):
    encoder, cache_misses = Encoder(), []
    words = ["river", "stone", "café", "straße", "река"]
    assert_matches_tokenizer(
        encoder,
        tokenizer,
        [
            f"{word} {word}{punctuation}\n{word}"
            for word, punctuation in zip(words, ".,!?;")
        ],
    )
    original_encode = encoder._by_library
    monkeypatch.setattr(
        encoder,
        "_by_library",
        lambda texts: cache_misses.extend(texts.to_pylist()) or original_encode(texts),
    )
    recombined = [
        f"{first} {first}{punctuation}\n{second}"
        for first, punctuation, second in product(words, ".,!?;", words)
    ]
    assert_matches_tokenizer(encoder, tokenizer, recombined)
    assert cache_misses == []


def test_token_ids_are_independent_of_split_points_and_adjacent_texts(
    encoder, tokenizer
):
    fragments = ["it", "é", "×", "中", " ", "\n", ".", "'", "s", "7", "<|endoftext|>"]
    assert_matches_tokenizer(
        encoder, tokenizer, ["".join(parts) for parts in product(fragments, repeat=4)]
    )


def test_added_tokens_with_punctuation_or_newlines_are_not_split(tokenizer, tmp_path):
    extended = Tokenizer.from_str(tokenizer.to_str())
    path = str(tmp_path / "extended.json")
    extended.add_tokens(["e.g", "end\nof", AddedToken("zq", single_word=True)])
    extended.save(path)
    fragments = ["e.g", "end\nof", "zq", "it", " ", "\n", ",", "7"]
    assert_matches_tokenizer(
        Encoder(path),
        extended,
        ["".join(parts) for parts in product(fragments, repeat=4)],
    )


def test_hash_collisions_do_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(
        encoding, "_word_hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    encoder = Encoder()
    for seed in (0, 1, 0):
        assert_matches_tokenizer(encoder, tokenizer, [generate_text(seed, 200)])


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert_matches_tokenizer(
        Encoder(path),
        Tokenizer.from_file(path),
        ["Two  Words.", "", generate_text(1, 50)],
    )


def test_edge_case_rows_round_trip_in_order(docs, tokenizer, tmp_path, as_if_large):
    files = write_token_files(docs, str(tmp_path), end_id=2)
    rows = sorted(files.read().collect(), key=lambda row: row.start)
    expected = [
        (row[0], (*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 2))
        for row in make_edge_case_rows()
    ]
    assert to_multiset(
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in rows
    ) == to_multiset(expected)
    assert [row.doc_id for row in rows] == sorted(
        (row[0] for row in expected), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    assert to_multiset(files.read([7, 300]).collect()) == to_multiset(
        row for row in rows if row.doc_id in (7, 300)
    )

    # External readers can decompress a single document using the index, but only with the zstd dictionary.
    block = pq.read_table(tmp_path / "blocks").to_pylist()[0]
    entry = block["index"][1]
    frame = block["frames"][entry["offset"] : entry["offset"] + entry["size"]]
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(files.dictionary)
    )
    assert (
        tuple(np.frombuffer(decompressor.decompress(frame), "<u2"))
        == dict(expected)[entry["doc_id"]]
    )
    with pytest.raises(zstandard.ZstdError):
        zstandard.decompress(frame)


def test_single_document_needs_no_dictionary_and_checksum_mismatch_raises(
    spark, tmp_path
):
    (row,) = (
        write_token_files(
            documents_from_texts(spark, None), str(tmp_path), end_id=70_000
        )
        .read()
        .collect()
    )
    assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids)) == (
        0,
        0,
        1,
        (70_000).to_bytes(4, "little"),
    )
    mismatched_dir = tmp_path / "other"
    spark.read.parquet(f"{tmp_path}/dictionary").write.parquet(
        f"{mismatched_dir}/dictionary"
    )
    # Use a dummy checksum that does not match the dictionary.
    (mismatched_dir / "manifest.json").write_text(
        json.dumps({"dictionary_sha256": "0" * 64})
    )
    with pytest.raises(ValueError):
        TokenFiles(spark, str(mismatched_dir))
