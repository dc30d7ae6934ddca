"""Depth-limited suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2005)."""

import numpy as np

from reelbook.llm.arrays import find_run_starts

# Initial buckets are keyed by q-grams that fit in a 64-bit integer.
QGRAM_BYTES = 8


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of `data`, sorted by the first `depth` bytes, and each suffix's bucket pointer.

    A bucket is a range of the suffix array that is still tied, and a pointer is the start index of a suffix's bucket.
    Two suffixes of at least `depth` bytes have equal pointers if and only if their first `depth` bytes match.

    A bucket whose members share a d-byte prefix is refined by sorting them on the pointers of the suffixes d
    bytes later. Those pointers were refined in the previous iteration, so each iteration doubles d. Singleton
    buckets are fully sorted and are skipped from then on.
    """
    size = len(data)
    prefix_len = min(QGRAM_BYTES, depth)
    padded = np.concatenate([data, np.zeros(QGRAM_BYTES, np.uint8)])
    keys = np.ndarray(size, ">u8", padded, strides=1) >> np.uint64(
        8 * (QGRAM_BYTES - prefix_len)
    )
    suffixes = np.argsort(keys)
    keys = keys[suffixes]
    positions = np.arange(size)
    active_suffixes = suffixes.copy()
    # Positions past the end represent empty suffixes, which sort first.
    pointers = np.full(size + depth, -1, np.int32 if size < 2**31 else np.int64)
    while True:
        run_starts = find_run_starts(keys)
        bucket_sizes = np.diff(run_starts, append=len(keys))
        bucket_starts = np.repeat(positions[run_starts], bucket_sizes)
        pointers[active_suffixes] = bucket_starts
        is_tied = np.repeat(bucket_sizes > 1, bucket_sizes)
        positions = positions[is_tied]
        active_suffixes = active_suffixes[is_tied]
        if prefix_len == depth or not len(active_suffixes):
            return suffixes, pointers[:size]
        offset = min(prefix_len, depth - prefix_len)
        keys = bucket_starts[is_tied] * (size + 1) + pointers[active_suffixes + offset]
        # Keys are already sorted except within buckets that split, and the stable sort exploits those sorted runs.
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        active_suffixes = active_suffixes[order]
        prefix_len = prefix_len + offset
        suffixes[positions] = active_suffixes
