"""Ragged data inside a task: Arrow arrays of texts seen as flat numpy buffers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What a row costs a kernel besides its bytes, so that a block of empty rows is bounded too.
_ROW_BYTES = 64


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive pieces begins, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges of the given starts and lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it. The first row does."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like `np.unique`, which is several times slower on integers."""
    values = np.sort(values)
    return values[change_mask(values)]


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The offsets, from 0, and the bytes of a binary array without nulls."""
    if not len(values):
        return np.zeros(1, np.int64), np.empty(0, np.uint8)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """The bytes of `data`, cut at offsets that count its elements."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_binary_groups(
    pieces: pa.Array, chosen: pa.Array | np.ndarray, cuts: np.ndarray
) -> pa.Array:
    """For each two neighbouring `cuts`, the `chosen` binary pieces between them as one value."""
    offsets, data = unpack_binary_array(pieces.take(chosen))
    return binary_array(offsets[cuts], data)


def byte_lengths(values: pa.Array) -> np.ndarray:
    """The size of each value of a binary array without nulls."""
    return pc.binary_length(values).to_numpy()


def iter_block_slices(sizes: np.ndarray, max_bytes: int) -> Iterator[slice]:
    """Cut rows of the given sizes into blocks of at most `max_bytes`, or of one longer row."""
    offsets = lengths_to_offsets(sizes.astype(np.int64) + _ROW_BYTES)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield slice(start, int(end))
        start = int(end)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split at ASCII white space, with A-Z lower-cased.

    Returns each word's row, its index among the distinct words, and those words.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.view(pa.large_string())))
    coded = lists.flatten().view(pa.large_binary()).dictionary_encode()
    rows = pc.list_parent_indices(lists).to_numpy()
    words = coded.indices.to_numpy()
    # White space at either end of a text leaves an empty piece.
    real = (
        words != pc.index(coded.dictionary, pa.scalar(b"", pa.large_binary())).as_py()
    )
    return rows[real], words[real], coded.dictionary


def distinct_pairs(
    rows: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each (row, item) once, in ascending order. Both are below 2^31."""
    pairs = sorted_distinct(rows.astype(np.int64, copy=False) << 32 | items)
    return pairs >> 32, pairs & 0xFFFFFFFF


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
