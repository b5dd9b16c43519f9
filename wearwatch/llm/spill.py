"""Arrays and a priority queue backed by a task's local disk, for data that does not fit in memory.

The backing files are anonymous temporary files in Spark's spill directory, so they are cleaned up with the task,
even if it is killed. They do not need to be durable, because a failed task is simply retried.
"""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict
from collections.abc import Iterable
from typing import IO, NamedTuple

import numpy as np
import pyarrow as pa

from wearwatch.llm import arrays


def create_spill_file() -> IO[bytes]:
    """Create an anonymous temporary file."""
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


def create_memmap_array(size: int, dtype) -> np.ndarray:
    """Create a zero-filled memory-mapped array, which the operating system can page out under memory pressure."""
    with create_spill_file() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=max(int(size), 1)))[:size]


class MemmapPool:
    """Reuses one memory-mapped file per key, because the first write to a page is by far the most expensive."""

    def __init__(self, max_items: int):
        self._files = defaultdict(lambda: create_memmap_array(max_items, np.int64))

    def array(self, key: str, size: int, dtype) -> np.ndarray:
        """Return an uninitialised array that reuses the buffer of the previous array for `key`."""
        return self._files[key].view(dtype)[:size]

    def zeros(self, key: str, size: int, dtype) -> np.ndarray:
        """Return a zero-filled array that reuses the buffer of the previous array for `key`."""
        values = self.array(key, size, dtype)
        values.fill(0)
        return values


def spill_batches(batches: Iterable[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """Spill batches to a memory-mapped file so that they can be reread without being held in memory."""
    with create_spill_file() as file:
        writer = None
        for batch in batches:
            writer = writer or pa.ipc.new_stream(file, batch.schema)
            writer.write(batch)
        if writer is None:
            return []
        writer.close()
        file.flush()
        return list(pa.ipc.open_stream(pa.py_buffer(np.memmap(file, mode="r"))))


class SuffixTuples(NamedTuple):
    """Each suffix's start position, first symbol and longest common prefix (LCP) with the previous suffix."""

    positions: np.ndarray
    symbols: np.ndarray
    shared: np.ndarray

    def at(self, index: np.ndarray | slice) -> SuffixTuples:
        """Select tuples by index array or slice."""
        return SuffixTuples(
            *(
                column[index] if isinstance(index, slice) else column.take(index)
                for column in self
            )
        )


class SuffixQueue:
    """A monotone priority queue of suffix tuples, bucketed by first-symbol range and FIFO within each bucket.

    Each bucket has its own region of the files, which is written and read sequentially. `first_symbols` gives
    each bucket's lowest symbol and `starts` its offset in `storage`, which must have capacity for all its tuples.
    """

    def __init__(
        self, first_symbols: np.ndarray, starts: np.ndarray, storage: SuffixTuples
    ):
        self._first_symbols = first_symbols
        self._stored = storage
        self._heads = starts.copy()
        self._tails = starts.copy()

    def remainder(self) -> SuffixQueue:
        """Return an empty queue backed by this queue's unused capacity. Do not push to this queue afterwards."""
        return SuffixQueue(self._first_symbols, self._tails, self._stored)

    def push(self, suffixes: SuffixTuples) -> None:
        """Enqueue tuples, which must already be sorted by symbol."""
        boundaries = np.append(
            np.searchsorted(suffixes.symbols, self._first_symbols),
            len(suffixes.symbols),
        )
        counts = np.diff(boundaries)
        write_indices = arrays.concat_ranges(self._tails, counts)
        for stored_column, column in zip(self._stored, suffixes):
            stored_column[write_indices] = column
        self._tails += counts

    def waiting(self, bucket: int) -> int:
        """Return the number of tuples queued in a bucket."""
        return int(self._tails[bucket] - self._heads[bucket])

    def pop(self, bucket: int, max_items: int) -> SuffixTuples:
        """Dequeue up to `max_items` of a bucket's oldest tuples."""
        start = self._heads[bucket]
        self._heads[bucket] += min(max_items, self.waiting(bucket))
        return self._stored.at(slice(start, self._heads[bucket]))
