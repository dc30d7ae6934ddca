"""Encode texts as token ids using a tokenizer file from the `tokenizers` library.

Most words in a corpus are repeats. Byte-level BPE never merges a word with the previous word, trailing
punctuation or a line break, so each worker encodes a distinct word once and caches the result. The ids
match the library's output exactly. Other tokenizer types bypass the cache and encode whole texts.
"""

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path
from string import digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelbook.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    iter_slices_by_size,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Callers encode about this many bytes at a time, which bounds the size of intermediate arrays.
SLICE_BYTES = 4 << 20

# Above this size, a worker evicts the newer half of its word cache. Common words appear early, so they stay cached.
_MAX_KNOWN_WORDS = 1_500_000
_LIBRARY_CALL_BYTES = 16 << 10
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# Masks that select the first 0 to 8 bytes of a little-endian integer, indexed by byte count.
_BYTE_MASKS = np.array([256**length - 1 for length in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Encoder:
    """Encodes text without adding special tokens. Embeds the tokenizer definition, so workers do not need the file.

    Broadcast the encoder so that each worker reuses its word cache across tasks. `path` defaults to
    `DEFAULT_TOKENIZER` in the directory given by the `TOKENIZER_DIR` environment variable.
    """

    def __init__(self, path: str | None = None):
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text("utf-8")
        self._opens_word = _build_word_start_mask(json.loads(self._definition))
        self.greatest_id = max(
            Tokenizer.from_str(self._definition).get_vocab().values()
        )
        self._id_type = np.min_scalar_type(self.greatest_id)
        # Word cache: the words in insertion order, and their token ids packed as bytes.
        self._known = self._known_ids = pa.array([], pa.binary())
        # Cache index: the sorted word hashes, and the cache position of each hash's word.
        self._hashes = np.empty(0, np.uint64)
        self._positions = np.empty(0, np.int32)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null UTF-8 texts, appending `end_id` to each. Return the concatenated ids and their offsets."""
        ids, counts = (
            self._by_library(texts)
            if self._opens_word is None
            else self._by_words(texts)
        )
        # Arrow's allocator would otherwise retain the memory of every old copy of the word cache.
        pa.default_memory_pool().release_unused()
        return np.insert(ids, np.cumsum(counts), end_id), lengths_to_offsets(counts + 1)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token's text, indexed by id. Byte-level tokens use one character per byte."""
        sizes = np.zeros(self.greatest_id + 1, np.int64)
        for token, token_id in self._tokenizer.get_vocab(
            with_added_tokens=False
        ).items():
            sizes[token_id] = len(token)
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        return sizes

    @cached_property
    def _touches_added_tokens(self) -> np.ndarray:
        """Mask of the bytes in added tokens, plus digits, which stop an adjacent single-word token from matching."""
        added_text = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        return np.isin(np.arange(256), list((added_text + digits).encode()))

    @cached_property
    def _ends_letter(self) -> np.ndarray:
        """Mask of the byte pairs ending in a one- or two-byte character that the pre-tokenizer treats as a letter."""
        mask = np.zeros((256, 256), bool)
        for character in map(chr, range(0x800)):
            if (
                len(self._tokenizer.pre_tokenizer.pre_tokenize_str(f"a{character}"))
                == 1
            ):
                mask[..., *character.encode()] = True
        return mask

    def _by_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated ids and per-text token counts from the library. Small batches limit its memory use."""
        ids, counts = [np.empty(0, np.uint32)], []
        for span in iter_slices_by_size(
            pc.binary_length(texts).to_numpy(), _LIBRARY_CALL_BYTES
        ):
            strings = [text.decode() for text in texts[span].to_pylist()]
            batch_ids = [
                result.ids
                for result in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
            counts += map(len, batch_ids)
        return np.concatenate(ids), np.array(counts, np.int64)

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_bytes_and_offsets(texts)
        word_offsets = self._cuts(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        ids, offsets = to_bytes_and_offsets(
            self._known_ids.take(cache_indices).take(words.indices)
        )
        counts = (
            np.diff(offsets[np.searchsorted(word_offsets, text_offsets)])
            // self._id_type.itemsize
        )
        return ids.view(self._id_type).astype(np.uint32), counts

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the offsets, including text boundaries, where `data` can be split without changing any token id."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        is_space = data[:-1] == ord(" ")
        # A text's trailing whitespace must not count as preceding the next text's first word.
        before_word = (
            np.frombuffer(data[1:].tobytes().translate(self._opens_word), bool)
            & ~is_boundary[1:-1]
        )
        is_boundary[:-2] |= is_space & before_word
        # Line breaks and common punctuation all come before the letters in ASCII.
        separators = np.flatnonzero((data[:-1] < ord("A")) & ~is_space)
        separators = separators[
            ~self._touches_added_tokens[data[separators]] & (separators >= 2)
        ]
        is_boundary[
            separators[self._ends_letter[data[separators - 2], data[separators - 1]]]
        ] = True
        line_breaks = separators[
            (data[separators] == ord("\n")) & before_word[separators]
        ]
        is_boundary[line_breaks] = is_boundary[line_breaks + 1] = True
        return np.flatnonzero(is_boundary)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct words, encoding and caching any that are missing."""
        if len(self._known) > _MAX_KNOWN_WORDS:
            self._forget_after(_MAX_KNOWN_WORDS // 2)
        hashes = _word_hashes(words)
        hash_order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[hash_order])
        cache_indices = np.empty(len(words), np.int32)
        is_miss = np.ones(len(words), bool)
        if len(self._known):
            # Verify each candidate against the word itself. A hash collision only causes a cache miss.
            cache_indices[hash_order] = self._positions.take(slots, mode="clip")
            is_miss = pc.not_equal(self._known.take(cache_indices), words).to_numpy(
                zero_copy_only=False
            )[hash_order]
        misses = hash_order[is_miss]
        slots = slots[is_miss]
        if len(misses):
            order, ids, counts = self._encode_words(words.take(misses))
            cache_indices[misses[order]] = len(self._known) + np.arange(len(misses))
            packed_ids = to_binary_array(
                ids.astype(self._id_type), lengths_to_offsets(counts)
            )
            self._known = pa.concat_arrays([self._known, words.take(misses[order])])
            self._known_ids = pa.concat_arrays([self._known_ids, packed_ids])
            self._hashes = np.insert(self._hashes, slots, hashes[misses])
            self._positions = np.insert(self._positions, slots, cache_indices[misses])
        return cache_indices

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode words, returning a permutation of their indices and the ids and per-word counts in that order.

        Words with a leading space cannot merge with the previous word, so they are concatenated and encoded as
        long texts, which is much cheaper. The ids are then mapped back to words by byte length.
        """
        data, offsets = to_bytes_and_offsets(words)
        second_bytes = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        can_concat = (data[offsets[:-1]] == ord(" ")) & self._opens_word[second_bytes]
        standalone = np.flatnonzero(~can_concat)
        concatenated = np.flatnonzero(can_concat)
        standalone_ids, standalone_counts = self._by_library(words.take(standalone))
        data, offsets = to_bytes_and_offsets(words.take(concatenated))
        chunk_starts = [
            offsets[span.start]
            for span in iter_slices_by_size(np.diff(offsets), _LIBRARY_CALL_BYTES)
        ]
        ids, _ = self._by_library(
            to_binary_array(data, np.array([*chunk_starts, len(data)]))
        )
        counts = np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )
        return (
            np.append(standalone, concatenated),
            np.append(standalone_ids, ids),
            np.append(standalone_counts, counts),
        )

    def _forget_after(self, count: int) -> None:
        self._known, self._known_ids = self._known[:count], self._known_ids[:count]
        keep_mask = self._positions < count
        self._hashes, self._positions = (
            self._hashes[keep_mask],
            self._positions[keep_mask],
        )


def _word_hashes(words: pa.Array) -> np.ndarray:
    """Hash each word from its length and its first, middle and last eight bytes."""
    data, offsets = to_bytes_and_offsets(words)
    uint64_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    lengths = np.diff(offsets)
    mask = _BYTE_MASKS[np.minimum(lengths, 8)]
    tail_offset = np.maximum(lengths - 8, 0)
    hashes = lengths.astype(np.uint64)
    for byte_offset in (0, tail_offset // 2, tail_offset):
        hashes = (hashes ^ (hashes >> 32)) * _HASH_MULTIPLIER + (
            uint64_windows[offsets[:-1] + byte_offset] & mask
        )
    return hashes


def _build_word_start_mask(config: dict) -> np.ndarray | None:
    """Return a mask of the bytes that, following a space, make it safe to split before that space.

    A byte qualifies if it cannot start whitespace or an added token. Return None if splitting is never safe.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_plain_byte_bpe = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
    )
    if not is_plain_byte_bpe:
        return None
    mask = np.arange(256) > ord(" ")
    mask[
        _UNICODE_SPACE_LEAD_BYTES
        + [token["content"].encode()[0] for token in added_tokens]
    ] = False
    return mask
