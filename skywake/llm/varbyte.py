"""Byte-aligned variable-length integer encoding with separate control bytes.

A value takes one to four little-endian data bytes. A control byte stores `length - 1` for four
values, two bits each, lowest bits first (Stream VByte; Lemire, Kurz and Rupp, 2018). Each sequence
is zero-padded to a multiple of four values, so it can be decoded independently.
"""

import numpy as np
import pyarrow as pa

from skywake.llm.arrays import binary_array, lengths_to_offsets, concat_ranges

# Lookup tables indexed by control byte: the lengths, start offsets and bit masks of its values.
_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_STARTS = np.cumsum(_LENGTHS, axis=1) - _LENGTHS
_TOTALS = _LENGTHS.sum(axis=1)
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype("<u4")
_USED_BYTES = _MASKS.view(np.uint8) > 0


def control_lengths(counts: np.ndarray) -> np.ndarray:
    """Return the number of control bytes for each sequence, given its value count."""
    return (counts + 3) // 4


def encode(values: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode consecutive sequences of `counts` values into control bytes and data bytes."""
    padding_idx = np.repeat(np.cumsum(counts), -counts % 4)
    padded = np.insert(values.astype("<u4", copy=False), padding_idx, 0)
    codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = padded.view(np.uint8).compress(_USED_BYTES.take(control, axis=0).ravel())
    control_offsets = lengths_to_offsets(control_lengths(counts))
    return binary_array(control_offsets, control), binary_array(
        lengths_to_offsets(_TOTALS.take(control))[control_offsets], data
    )


def decode(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Decode consecutive sequences into a flat array, using the control byte lookup tables."""
    control = control.astype(np.intp)
    starts = _STARTS.take(control, axis=0)
    starts += lengths_to_offsets(_TOTALS.take(control))[:-1, None]
    # View the data as overlapping 32-bit words, one at each byte offset.
    words = np.ndarray(
        len(data), "<u4", np.append(data, np.zeros(4, np.uint8)), strides=(1,)
    )
    padded = (words.take(starts) & _MASKS.take(control, axis=0)).ravel()
    ends = 4 * lengths_to_offsets(control_lengths(counts))[:-1] + counts
    return np.delete(padded, concat_ranges(ends, -counts % 4))
