"""Split texts into overlapping segments so that identical windows always fall in segments with the same anchor.

A window's anchor is its minimizer: the smallest hash among its substrings of `gram` bytes, taking the leftmost
on ties. It depends only on the window's content. A segment covers all consecutive windows that share an anchor
position, so every window belongs to exactly one segment and no segment contains duplicate windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from wearwatch.llm import arrays

MIN_GRAM_SIZE = 8

_WINDOWS_AT_ONCE = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_into_segments(
    contents: pa.Array, window: int, gram: int
) -> dict[str, np.ndarray]:
    """Split byte strings into segments, each with its `row`, `start`, `length`, `anchor` and content `digest`.

    Periodic text produces runs of identical segments. Each run is collapsed into one entry with `copies` and `end`.
    """
    content, offsets = arrays.from_binary(contents)
    changes, anchors = _find_anchor_changes(content, window, gram)
    window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([changes, offsets, window_ends]), kind="stable")
    starts, stops = boundaries[:-1], boundaries[1:]
    rows = np.minimum(np.searchsorted(offsets, starts, "right"), len(window_ends)) - 1
    is_valid = (starts < stops) & (starts < window_ends[rows])
    rows = rows[is_valid]
    starts = starts[is_valid]
    ends = stops[is_valid] + window - 1

    segment_bytes = map(
        content.tobytes().__getitem__, map(slice, memoryview(starts), memoryview(ends))
    )
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, segment_bytes), np.uint64, len(starts)
    )
    run_offsets = arrays.find_run_offsets(rows, digests)
    run_starts = run_offsets[:-1]
    row_offsets = offsets[rows[run_offsets[:-1]]]
    return {
        "row": rows[run_starts],
        "start": starts[run_starts] - row_offsets,
        "length": ends[run_starts] - starts[run_starts],
        "end": ends[run_offsets[1:] - 1] - row_offsets,
        "copies": np.diff(run_offsets),
        "anchor": anchors[
            np.searchsorted(changes, starts[run_starts], "right") - 1
        ].view(np.int64),
        "digest": digests[run_starts].view(np.int64),
    }


def _find_anchor_changes(
    content: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and anchors of windows whose anchor position differs from the previous window's."""
    changes = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    last_position = -1
    position_mask = np.uint64((1 << (_WINDOWS_AT_ONCE + window).bit_length()) - 1)
    positions = np.arange(_WINDOWS_AT_ONCE + window, dtype=np.uint64)
    for block_start in range(0, len(content) - window + 1, _WINDOWS_AT_ONCE):
        hashes = _hash_ngrams(
            content[block_start : block_start + _WINDOWS_AT_ONCE + window - 1], gram
        )
        minimizers = _reduce_sliding_windows(
            hashes & ~position_mask | positions[: len(hashes)],
            1,
            window - gram + 1,
            np.minimum,
        )
        run_starts = arrays.find_run_offsets(minimizers)[:-1]
        anchor_positions = (minimizers[run_starts] & position_mask).astype(np.int64)
        new_runs = slice(int(block_start + anchor_positions[0] == last_position), None)
        changes.append(block_start + run_starts[new_runs])
        anchors.append(hashes[anchor_positions[new_runs]])
        last_position = block_start + anchor_positions[-1]
    return np.concatenate(changes), np.concatenate(anchors)


def _hash_ngrams(content: np.ndarray, gram: int) -> np.ndarray:
    word_hashes = (
        np.ndarray(len(content) - MIN_GRAM_SIZE + 1, "<u8", content, strides=1)
        * _HASH_MULTIPLIER
    )
    return _reduce_sliding_windows(
        word_hashes,
        MIN_GRAM_SIZE,
        gram,
        lambda left, right: (left ^ left >> np.uint64(29)) * _HASH_MULTIPLIER + right,
    )


def _reduce_sliding_windows(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` items to `target_width` items by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
