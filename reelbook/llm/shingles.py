"""Word shingle hashing for sketches and SimHash fingerprints."""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import xxhash

# This seed makes shingle hashes match Spark's built-in `xxhash64`.
SEED = 42

_SPACE = re.compile(rb"\s")


def iter_shingle_hashes(
    text: bytes, words: int, chunk_bytes: int = 1 << 20
) -> Iterator[np.ndarray]:
    """Yield the unsigned XXH64 hashes of all shingles of `words` words, including duplicates, one chunk at a time.

    Text is split on ASCII whitespace with A-Z lowercased, and each shingle's words are joined by single
    spaces. Text with fewer than `words` words yields one shingle, and text with no words yields none.
    """
    carryover, start, has_yielded = [], 0, False
    while start < len(text):
        space_match = _SPACE.search(text, start + chunk_bytes)
        end = space_match.end() if space_match else len(text)
        tokens = carryover + text[start:end].lower().split()
        num_shingles = max(0, len(tokens) - words + 1)
        if num_shingles:
            shingles = map(
                b" ".join, zip(*(tokens[offset:] for offset in range(words)))
            )
            yield np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(SEED)),
                np.uint64,
                num_shingles,
            )
            has_yielded = True
        carryover, start = tokens[num_shingles:], end
    if carryover and not has_yielded:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(carryover), SEED)], np.uint64)
