"""Pack documents into training sequences using online, bounded-space best-fit bin packing.

Each task keeps a fixed number of context windows open and assigns every piece to the best-fitting one.
If a piece fits in none, the fullest window is emitted to free a slot (Csirik and Johnson, 2001).
Only the windows still open when a task ends are shuffled, then merged in groups of bounded size.
"""

from __future__ import annotations

import bisect
import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wearwatch.llm import arrays, frames, tokens

_ID_BYTES = tokens.ID_TYPE.itemsize
_TASKS_PER_MERGE = 8
_SEQUENCES_PER_TASK = 2**32

_PIECES_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
    ]
    + [("ids", pa.binary()), ("merge_group", pa.int64())]
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 4096,
    open_windows: int = 64,
    max_padding: int = 16,
) -> DataFrame:
    """Tokenize each `text` without truncation, append `eos_id`, and pack into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `start` within the document, `length`, `doc_tokens`, `sequence_id`
    (unique but not consecutive), `offset` within the sequence, and `ids` as uint32 bytes. A document is split
    only if it exceeds the capacity, or to fill a sequence that would otherwise need more than `max_padding`
    padding tokens. At most one sequence per eight tasks exceeds that padding limit.

    A null text is treated as empty and produces only the EOS token. Every row is packed, even if its id is null
    or duplicated. Empty input produces no pieces. The packing depends on how the input is partitioned.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError("capacity and open_windows must be positive")
    encoder = tokens.broadcast_encoder(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        packer = OpenWindows(capacity, open_windows, max_padding)
        sequence_ids = itertools.count(2 * partition_id * _SEQUENCES_PER_TASK)
        for batch in arrays.split_batches_by_size(batches, "text", tokens.BATCH_BYTES):
            encoded = arrays.to_binary(
                *encoder.value.encode(batch["text"], eos_id)
            ).to_pylist()
            pieces = (
                Piece(doc_id, 0, len(ids) // _ID_BYTES, ids)
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded)
            )
            yield _to_record_batch(packer.place_all(pieces), sequence_ids)
        yield _to_record_batch(
            packer.close(), sequence_ids, merge_group=partition_id // _TASKS_PER_MERGE
        )

    def repack_group(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        pieces = map(Piece, *(table[name].to_pylist() for name in Piece._fields))
        sequence_ids = itertools.count((2 * key[0].as_py() + 1) * _SEQUENCES_PER_TASK)
        return pa.Table.from_batches(
            [
                _to_record_batch(
                    repack_partial_windows(pieces, capacity, max_padding), sequence_ids
                )
            ]
        )

    schema = from_arrow_schema(_PIECES_SCHEMA)
    packed = frames.materialize_to_storage(
        frames.select_id_and_text(docs).mapInArrow(pack_partition, schema), "snappy"
    )
    needs_repacking = F.col("merge_group").isNotNull()
    repacked = (
        packed.where(needs_repacking)
        .groupBy("merge_group")
        .applyInArrow(repack_group, schema)
    )
    return packed.where(~needs_repacking).unionByName(repacked).drop("merge_group")


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Aggregate pieces into `sequence_id`, `n_tokens`, `piece_offsets` for attention masks, and padded `ids`.

    Each sequence is padded to `capacity` unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    padded = F.rpad(
        ids, length * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        padded.alias("ids"),
    )


class Piece(NamedTuple):
    """A contiguous span of one document's token ids, stored as bytes."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // _ID_BYTES

    def part(self, start: int, end: int) -> Piece:
        """Return the slice of this piece covering tokens [`start`, `end`)."""
        return self._replace(
            start=self.start + start, ids=self.ids[start * _ID_BYTES : end * _ID_BYTES]
        )


class OpenWindows:
    """A best-fit packer with at most `limit` open windows, sorted by ascending free space."""

    def __init__(self, capacity: int, limit: int, max_padding: int):
        self._capacity = capacity
        self._limit = limit
        self._max_padding = max_padding
        self._room: list[int] = []
        self._windows: list[list[Piece]] = []

    def place_all(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack pieces in order, yielding each window as it closes."""
        for piece in pieces:
            for start in range(0, piece.length, self._capacity):
                yield from self._place(piece.part(start, start + self._capacity))

    def close(self) -> list[list[Piece]]:
        """Flush and return the windows that are still open."""
        windows, self._windows, self._room = self._windows, [], []
        return windows

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        if len(self._room) == self._limit and self._room[-1] < piece.length:
            free_space = self._room.pop(0)
            fullest = self._windows.pop(0)
            if free_space > self._max_padding:
                fullest.append(piece.part(0, free_space))
                piece = piece.part(free_space, piece.length)
            yield fullest
        best_fit = bisect.bisect_left(self._room, piece.length)
        fits = best_fit < len(self._room)
        free_space, window = (
            (self._room.pop(best_fit), self._windows.pop(best_fit))
            if fits
            else (self._capacity, [])
        )
        window.append(piece)
        if free_space == piece.length:
            yield window
        else:
            insert_index = bisect.bisect_right(self._room, free_space - piece.length)
            self._room.insert(insert_index, free_space - piece.length)
            self._windows.insert(insert_index, window)


def repack_partial_windows(
    pieces: Iterable[Piece], capacity: int, max_padding: int
) -> Iterator[list[Piece]]:
    """Repack pieces using best-fit decreasing, then concatenate and re-split windows that exceed `max_padding`."""
    longest_first = sorted(
        pieces, key=lambda piece: (-piece.length, str(piece.doc_id), piece[1:])
    )
    best_fit_packer = OpenWindows(capacity, len(longest_first), max_padding)
    yield from best_fit_packer.place_all(longest_first)
    next_fit_packer = OpenWindows(capacity, 1, max_padding)
    for window in best_fit_packer.close():
        if capacity - sum(piece.length for piece in window) <= max_padding:
            yield window
        else:
            yield from next_fit_packer.place_all(window)
    yield from next_fit_packer.close()


def _to_record_batch(
    windows: Iterable[list[Piece]],
    sequence_ids: Iterator[int],
    merge_group: int | None = None,
) -> pa.RecordBatch:
    rows = []
    for window, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for piece in window:
            sequence_fields = (sequence_id, offset, piece.ids, merge_group)
            rows.append(
                (
                    piece.doc_id,
                    piece.start,
                    piece.length,
                    piece.doc_tokens,
                    *sequence_fields,
                )
            )
            offset += piece.length
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_PIECES_SCHEMA)))
