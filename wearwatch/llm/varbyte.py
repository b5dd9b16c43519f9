"""Byte-aligned variable-length integers with separate control bytes (Stream VByte; Lemire et al., 2018).

Each value takes one to four little-endian data bytes. A control byte stores the lengths of four values in
two bits each, least significant bits first, so decoding uses lookup tables with no per-value branching.
"""

from __future__ import annotations

import numpy as np

from wearwatch.llm import arrays

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)

# Lookup tables indexed by control byte: the lengths, start offsets, masks and total length of its four values.
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_STARTS = np.cumsum(_LENGTHS, axis=1) - _LENGTHS
_MASKS = (256**_LENGTHS - 1).astype("<u4")
_TOTAL_LENGTHS = _LENGTHS.sum(axis=1)
_BYTES_USED = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def control_size(count: int) -> int:
    """Return the number of control bytes needed for `count` values."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as control and data bytes, zero-padding the input to a multiple of four."""
    padded = np.zeros(4 * control_size(len(values)), "<u4")
    padded[: len(values)] = values
    length_codes = sum((padded >= 256**length).view(np.uint8) for length in (1, 2, 3))
    control = sum(length_codes[i::4] << shift for i, shift in enumerate(_SHIFTS))
    return control, padded.view(np.uint8)[_BYTES_USED.take(control, axis=0).ravel()]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first `count` values from the control and data bytes."""
    padded = np.append(data, np.zeros(4, np.uint8))
    uint32_windows = np.ndarray(len(data), "<u4", padded, strides=1)
    starts = _STARTS.take(control, axis=0)
    starts += arrays.lengths_to_offsets(_TOTAL_LENGTHS.take(control))[:-1, None]
    return (uint32_windows[starts.ravel()] & _MASKS.take(control, axis=0).ravel())[
        :count
    ]
