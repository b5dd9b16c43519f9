"""Build suffix and LCP arrays by external induced sorting (Nong et al., 2009; Bingmann et al., 2013).

A suffix is *L-type* if it is greater than the next one and *S-type* (`rising`) otherwise. An *LMS* suffix
(`valleys`) is an S-type suffix preceded by an L-type one. Given the sorted LMS suffixes, an ascending pass
induces the order of all L-type suffixes, and a descending pass that of the S-type ones. Each pass pops the
smallest suffix tuples from a queue and pushes their predecessors, each with its longest common prefix (LCP)
length: one more than the minimum LCP popped since the last push of that symbol. The LMS suffixes are sorted
by naming the LMS substrings and recursively sorting the reduced string, which is at most half as long.

Queues and arrays are stored on disk, and every step handles at most `block` tuples, so memory usage does not
grow with the text. Queues are read and written sequentially; symbol lookups go through the page cache.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from wearwatch.llm import arrays
from wearwatch.llm.spill import (
    SuffixTuples,
    SuffixQueue,
    MemmapPool,
    create_memmap_array,
)

_WORD_BYTES = 8
_MIN_RANGES = 16
_MIN_BLOCK_SIZE = 1024


class DiskText:
    """A memory-mapped string of `size` symbols in [0, `alphabet`). Populate it by writing to `symbols`."""

    def __init__(self, size: int, alphabet: int):
        padded = create_memmap_array(
            size + _WORD_BYTES, np.min_scalar_type(alphabet - 1).newbyteorder("<")
        )
        self.size = size
        self.alphabet = alphabet
        self.symbols = padded[:size]
        self.position_type = np.int32 if size < 2**30 else np.int64
        self._words = np.ndarray(size + 1, "<u8", padded, strides=padded.itemsize)

    def common_prefix(
        self, left: np.ndarray, right: np.ndarray, limit, known=0
    ) -> np.ndarray:
        """Return the LCP of each suffix pair, capped at `limit`, assuming the first `known` symbols match."""
        limit = np.minimum(limit, self.size - np.maximum(left, right)).astype(np.int64)
        lcp = np.minimum(known, limit)
        symbol_bytes = self.symbols.itemsize
        pairs = np.flatnonzero(lcp < limit)
        left = left[pairs]
        right = right[pairs]
        matched = lcp[pairs]
        while len(pairs):
            diff_bits = self._words[left + matched] ^ self._words[right + matched]
            equal_bits = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
            matched += equal_bits // (8 * symbol_bytes)
            lcp[pairs] = matched
            active = np.flatnonzero((diff_bits == 0) & (matched < limit[pairs]))
            pairs = pairs[active]
            left = left[active]
            right = right[active]
            matched = matched[active]
        return np.minimum(lcp, limit)


def build_suffix_array(
    text: DiskText, max_prefix: int, block: int = 2**16
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP with the previous entry, capped at `max_prefix`."""
    return _sort_suffixes(
        text, max_prefix, block, MemmapPool(max(text.size, text.alphabet) + 1)
    )


def block_slices(size: int, block: int) -> list[slice]:
    """Split `size` items into consecutive slices of at most `block` items."""
    return [slice(start, min(start + block, size)) for start in range(0, size, block)]


def _sort_suffixes(
    text: DiskText, max_prefix: int, block: int, pool: MemmapPool
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes recursively.

    All levels can share one pool because each pass enqueues the entire previous result before writing its own.
    """
    if not text.size:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    level = _RecursionLevel(
        text,
        max_prefix,
        min(block, max(text.size // _MIN_RANGES, _MIN_BLOCK_SIZE)),
        pool,
    )
    reduced_arrays = _sort_suffixes(
        level.names(), (max_prefix + 1) // 2, level.block, pool
    )
    return level.induce(level.sorted_valleys(*reduced_arrays), with_prefixes=True)


class _RecursionLevel:
    """One recursion level: a text and the L/S types of its suffixes."""

    def __init__(self, text: DiskText, max_prefix: int, block: int, pool: MemmapPool):
        self.text = text
        self.max_prefix = max_prefix
        self.block = block
        self.space = pool
        self.types = (
            text.position_type,
            text.symbols.dtype,
            np.min_scalar_type(max_prefix + 1),
        )
        self.is_rising = self._classify()
        self.valleys = self._find_valleys()
        self.bounds, self.regions = self._symbol_ranges()

    def induce(
        self, lms_batches: Iterable[tuple[np.ndarray, np.ndarray]], with_prefixes: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Induce the order of all suffixes from the given order of the LMS suffixes."""
        size = self.text.size
        order = self.space.array("order", size, self.types[0])
        lcp = self.space.array("prefixes", size + 1, self.types[2])
        count = 0
        for batch in _InductionPass(
            _DirectionalView(self, rising=False), lms_batches, with_prefixes
        ).run(last=size - 1):
            l_suffixes = batch.at(np.flatnonzero(~self.is_rising.take(batch.positions)))
            chunk = slice(count, count + len(l_suffixes.positions))
            order[chunk], lcp[chunk], count = (
                l_suffixes.positions,
                l_suffixes.shared,
                chunk.stop,
            )

        # Reversing the order swaps each suffix's previous and next entries, so the LCP values shift by one.
        lcp[count] = 0
        seeds = (
            (order[chunk][::-1], lcp[1:][chunk][::-1])
            for chunk in reversed(block_slices(count, self.block))
        )
        end = size
        for batch in _InductionPass(
            _DirectionalView(self, rising=True), seeds, with_prefixes
        ).run():
            chunk = slice(end - len(batch.positions), end)
            order[chunk], lcp[1:][chunk], end = (
                batch.positions[::-1],
                batch.shared[::-1],
                chunk.start,
            )
        return order, lcp[:size]

    def sorted_valleys(
        self, order: np.ndarray, reduced_lcp: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted LMS positions and their LCP values, given the reduced string's suffix and LCP arrays."""
        for chunk in block_slices(len(order), self.block):
            positions = self.valleys.take(order[chunk])
            previous = np.append(
                self.valleys[order[chunk.start - 1]] if chunk.start else self.text.size,
                positions[:-1],
            )
            known = self.valleys.take(order[chunk] + reduced_lcp[chunk]) - positions
            yield positions, self.text.common_prefix(
                previous, positions, self.max_prefix, known
            )

    def _classify(self) -> np.ndarray:
        is_s_type = create_memmap_array(self.text.size, bool)
        for chunk in reversed(block_slices(self.text.size - 1, self.block)):
            symbols = self.text.symbols[chunk.start : chunk.stop + 1]
            is_s_type[chunk] = symbols[:-1] < symbols[1:]
            # In a run of equal symbols, every suffix inherits the type of the last one.
            tied = np.flatnonzero(symbols[:-1] == symbols[1:]) + chunk.start
            runs = arrays.find_run_offsets(tied - np.arange(len(tied)))
            is_s_type[tied] = np.repeat(
                is_s_type[tied[runs[1:] - 1] + 1], np.diff(runs)
            )
        return is_s_type

    def _find_valleys(self) -> np.ndarray:
        """Return the LMS positions, followed by the text length as a sentinel."""
        lms_positions = create_memmap_array(
            self.text.size // 2 + 1, self.text.position_type
        )
        count = 0
        for chunk in block_slices(self.text.size - 1, self.block):
            positions = (
                np.flatnonzero(self.is_rising[1:][chunk] & ~self.is_rising[chunk])
                + chunk.start
                + 1
            )
            lms_positions[count : count + len(positions)] = positions
            count += len(positions)
        lms_positions[count] = self.text.size
        return lms_positions[: count + 1]

    def _symbol_ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """Partition the alphabet into ranges and return each range's first symbol and starting rank.

        Each range either holds at most `block` suffixes or covers a single symbol.
        """
        bucket_starts = self.space.zeros("per_symbol", self.text.alphabet + 1, np.int64)
        for chunk in block_slices(self.text.size, self.block):
            np.add.at(bucket_starts[1:], self.text.symbols[chunk], 1)
        np.cumsum(bucket_starts, out=bucket_starts)
        bounds = np.array(
            [0, *(end for _, end in arrays.iter_row_slices(bucket_starts, self.block))]
        )
        return bounds, bucket_starts[bounds]

    def names(self) -> DiskText:
        """Build the reduced string by replacing each LMS substring with its dense rank."""
        count = len(self.valleys) - 1
        chunks = block_slices(count, self.block)
        unsorted_lms = (
            (self.valleys[chunk], np.zeros(chunk.stop - chunk.start, np.uint8))
            for chunk in chunks
        )
        order = (
            self.induce(unsorted_lms, with_prefixes=False)[0]
            if count > 1
            else self.valleys[:count]
        )

        # LMS ids start at 1 so that 0 marks non-LMS positions. No queue is active, so its file can be reused.
        lms_ids = self.space.zeros("positions", self.text.size, self.types[0])
        for chunk in chunks:
            lms_ids[self.valleys[chunk]] = np.arange(chunk.start, chunk.stop) + 1
        ranks = self.space.array("ranks", count, self.types[0])
        n_distinct, last_position, last_length = 0, 0, 0
        for chunk in block_slices(len(order), self.block):
            lms_indices = lms_ids.take(order[chunk])
            lms_indices = lms_indices.compress(lms_indices > 0) - 1
            if len(lms_indices):
                positions = np.append(last_position, self.valleys.take(lms_indices))
                lengths = np.append(
                    last_length, self.valleys.take(lms_indices + 1) + 1 - positions[1:]
                )
                limit = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
                is_new = (
                    self.text.common_prefix(positions[:-1], positions[1:], limit)
                    < lengths[1:]
                )
                ranks[lms_indices] = n_distinct - 1 + np.cumsum(is_new)
                n_distinct = n_distinct + int(is_new.sum())
                last_position = positions[-1]
                last_length = lengths[-1]
        reduced_text = DiskText(count, max(n_distinct, 1))
        reduced_text.symbols[:] = ranks
        return reduced_text


class _DirectionalView:
    """A view of the text for inducing S-type suffixes if `rising` is set, or L-type suffixes otherwise.

    The descending pass uses a reversed alphabet so that both passes can share one ascending implementation.
    """

    def __init__(self, level: _RecursionLevel, rising: bool):
        text, self.level = level.text, level
        self.symbols = level.space.array("text", text.size, text.symbols.dtype)
        # Each position's preceding symbol if this pass induces that predecessor, else an out-of-alphabet sentinel.
        self.before = level.space.array(
            "before", text.size + 1, np.min_scalar_type(text.alphabet)
        )
        self.before[0] = sentinel = self.before.dtype.type(text.alphabet)
        for chunk in block_slices(text.size, level.block):
            self.symbols[chunk] = (
                text.alphabet - 1 - text.symbols[chunk]
                if rising
                else text.symbols[chunk]
            )
            self.before[1:][chunk] = np.maximum(
                self.symbols[chunk], (level.is_rising[chunk] != rising) * sentinel
            )
        self.bounds = text.alphabet - level.bounds[::-1] if rising else level.bounds
        self.regions = text.size - level.regions[::-1] if rising else level.regions

    def queue(self) -> SuffixQueue:
        """Create an empty queue with capacity for every suffix."""
        columns = zip(SuffixTuples._fields, self.level.types)
        buffers = SuffixTuples(
            *(
                self.level.space.array(name, len(self.symbols), dtype)
                for name, dtype in columns
            )
        )
        return SuffixQueue(
            self.bounds[:-1].astype(self.symbols.dtype), self.regions[:-1], buffers
        )


class _InductionPass:
    """A single pass over the alphabet that merges seed suffixes with the suffixes they induce."""

    def __init__(
        self,
        view: _DirectionalView,
        seeds: Iterable[tuple[np.ndarray, np.ndarray]],
        with_prefixes: bool,
    ):
        self._direction = view
        self._level = view.level
        self._seeds = view.queue()
        for positions, lcp in seeds:
            batch = SuffixTuples(positions, view.symbols.take(positions), lcp)
            is_sorted = np.all(batch.symbols[:-1] <= batch.symbols[1:])
            self._seeds.push(
                batch if is_sorted else batch.at(_stable_argsort(batch.symbols))
            )
        self._induced = self._seeds.remainder()
        self._prefixes = _LcpTracker(self._level) if with_prefixes else None

    def run(self, last: int | None = None) -> Iterator[SuffixTuples]:
        """Yield all seed and induced suffixes in order. `last` is the position induced by the end of the text."""
        if last is not None:
            self._induced.push(self._tuples(np.array([last])))

        block = self._level.block
        bounds = self._direction.bounds.tolist()
        for range_id, size in enumerate(np.diff(self._direction.regions)):
            if size > block:
                for queue in (self._induced, self._seeds):
                    while queue.waiting(range_id):
                        yield self._take(queue.pop(range_id, block), bounds[range_id])
            elif self._induced.waiting(range_id) or self._seeds.waiting(range_id):
                induced = self._induced.pop(range_id, block)
                seeds = self._seeds.pop(range_id, block)
                yield self._take(
                    self._settle(induced, seeds, bounds[range_id + 1]),
                    bounds[range_id + 1],
                )

    def _tuples(self, positions: np.ndarray) -> SuffixTuples:
        placeholder_lcp = np.zeros(len(positions), self._level.types[2])
        return SuffixTuples(
            positions, self._direction.symbols.take(positions), placeholder_lcp
        )

    def _settle(
        self, induced: SuffixTuples, seeds: SuffixTuples, end_symbol: int
    ) -> SuffixTuples:
        """Sort a range that fits in memory, including the predecessors that fall into the same range.

        Within each symbol's bucket, `induced` tuples come first and `seeds` last, both in insertion order.
        """
        queued = SuffixTuples(*map(np.concatenate, zip(induced, seeds)))
        frontiers = [queued.positions]
        successors = [np.arange(len(queued.positions))]
        count = 0
        while len(
            inducing := np.flatnonzero(
                self._direction.before.take(frontiers[-1]) < end_symbol
            )
        ):
            successors.append(count + inducing)
            count += len(frontiers[-1])
            frontiers.append(frontiers[-1][inducing] - 1)
        n_induced = len(induced.positions)
        n_queued = len(queued.positions)
        predecessors = self._tuples(np.concatenate(frontiers)[n_queued:])
        suffixes = SuffixTuples(*map(np.concatenate, zip(queued, predecessors)))
        order = np.r_[
            :n_induced, n_queued : len(suffixes.positions), n_induced:n_queued
        ]
        order = order.take(_stable_argsort(suffixes.symbols.take(order)))
        _sort_ties_by_successor(
            order, suffixes.symbols, np.concatenate(successors), n_queued
        )
        return suffixes.at(order)

    def _take(self, batch: SuffixTuples, first_pending_symbol: int) -> SuffixTuples:
        """Process the next batch of sorted suffixes and enqueue any predecessors that are not yet placed."""
        prev_symbols = self._direction.before.take(batch.positions)
        inducing = np.flatnonzero(
            (prev_symbols >= first_pending_symbol)
            & (prev_symbols < self._level.text.alphabet)
        )
        prev_symbols = prev_symbols.astype(batch.symbols.dtype, copy=False)
        inducing = inducing.take(_stable_argsort(prev_symbols.take(inducing)))
        symbols = prev_symbols.take(inducing)
        lcp = (
            self._prefixes.carry(batch, inducing, symbols)
            if self._prefixes
            else batch.shared[: len(symbols)]
        )
        self._induced.push(
            SuffixTuples(batch.positions.take(inducing) - 1, symbols, lcp)
        )
        return batch


class _LcpTracker:
    """Derives the LCP values of induced suffixes from those of the suffixes processed so far."""

    def __init__(self, level: _RecursionLevel):
        self._text = level.text
        self._limit = level.max_prefix
        self._count = 0
        self._last_position = 0
        self._last_symbol = None
        # `_since` maps each symbol to the rank just after the suffix that last induced it.
        # `_last_at_most` maps each value to the last rank whose LCP is at most that value.
        self._since = create_memmap_array(level.text.alphabet, np.int64)
        self._last_at_most = np.full(self._limit + 1, -1)

    def carry(
        self, batch: SuffixTuples, inducing: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Fill in the batch's LCP values and return those of the predecessors of its `inducing` entries.

        `inducing` must be sorted by predecessor symbol.
        """
        self._complete(batch)
        runs = arrays.find_run_offsets(symbols)
        run_starts = runs[:-1]
        start_ranks = self._since[symbols[runs[:-1]]]
        range_starts = np.roll(inducing, 1) + 1
        range_starts[run_starts] = 0
        min_lcp = _range_minima(batch.shared, range_starts, inducing)
        min_lcp[run_starts] = np.minimum(
            min_lcp[run_starts], np.searchsorted(self._last_at_most, start_ranks)
        )

        self._since[symbols[run_starts]] = self._count + inducing[runs[1:] - 1] + 1
        np.maximum.at(
            self._last_at_most,
            batch.shared,
            np.arange(self._count, self._count + len(batch.shared)),
        )
        np.maximum.accumulate(self._last_at_most, out=self._last_at_most)
        self._count += len(batch.shared)
        return np.minimum(min_lcp + 1, self._limit)

    def _complete(self, batch: SuffixTuples) -> None:
        """Zero the LCP at bucket boundaries and compute missing values by comparing adjacent suffixes."""
        same_bucket = np.append(
            batch.symbols[0] == self._last_symbol,
            batch.symbols[1:] == batch.symbols[:-1],
        )
        np.multiply(batch.shared, same_bucket, out=batch.shared)
        missing = np.flatnonzero(same_bucket & (batch.shared == 0))
        previous = np.where(
            missing > 0, batch.positions[missing - 1], self._last_position
        )
        batch.shared[missing] = self._text.common_prefix(
            previous, batch.positions[missing], self._limit, known=1
        )
        self._last_position, self._last_symbol = batch.positions[-1], batch.symbols[-1]


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort. Wide keys are bit-packed with their indices because sorting values is much faster."""
    if keys.itemsize <= 2:
        return np.argsort(keys, kind="stable")
    index_bits = len(keys).bit_length()
    return (
        np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys)))
        & (1 << index_bits) - 1
    )


def _sort_ties_by_successor(
    order: np.ndarray, symbols: np.ndarray, successors: np.ndarray, first_tied: int
) -> None:
    """Break symbol ties by successor rank for suffixes from index `first_tied` onward, using pointer doubling."""
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    indices = np.flatnonzero(order >= first_tied)
    keys = symbols[order[indices]]
    while len(indices):
        runs = arrays.find_run_offsets(keys)
        run_lengths = np.diff(runs)
        ranks[order[indices]] = np.repeat(indices[runs[:-1]], run_lengths)
        indices = indices[np.repeat(run_lengths > 1, run_lengths)]
        tied = order[indices]
        keys = ranks[tied] * len(order) + ranks[successors[tied]]
        key_order = np.argsort(keys)
        order[indices], keys = tied[key_order], keys[key_order]
        successors[tied] = successors[successors[tied]]


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over inclusive [start, end] ranges using a sparse table."""
    levels = np.frexp(ends - starts + 1)[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels.astype(np.int64) * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + ends + 1 - (1 << levels)),
    )
