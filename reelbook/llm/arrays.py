"""Small NumPy and Arrow idioms for the work inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_python_values(values: pa.Array) -> Iterator:
    """The values as Python objects, one at a time, so that a batch of texts is never held twice."""
    return (value.as_py() for value in values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all the ranges `start <= n < start + length`, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which a run of rows that are equal in all the columns begins."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for values in columns:
        begins[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(begins)


def iter_slices_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to about `budget`. Items are never split."""
    starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // budget).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def split_batch_by_bytes(
    batch: pa.RecordBatch, column: str, budget: int
) -> Iterator[pa.RecordBatch]:
    """A batch in slices that hold about `budget` bytes of a non-null text or binary column."""
    return (
        batch[span]
        for span in iter_slices_by_size(
            pc.binary_length(batch[column]).to_numpy(), budget
        )
    )


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts or binaries laid end to end, and the offsets of the values in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value per stretch of `items` between neighbouring offsets, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
