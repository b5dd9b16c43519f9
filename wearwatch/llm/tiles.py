"""Pairwise comparison within hash buckets, using tiles of bounded size regardless of bucket size.

Each bucket is split into blocks, and a tile is a single block or a pair of blocks. A task compares a tile's
members by matrix multiplication and emits only the matches, so candidate pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.llm import arrays, frames

TILE_KEYS = ("bucket", "low_block", "high_block")


def assign_block(member_col: str, n_blocks: Column) -> Column:
    """Hash each member to a uniformly distributed block id below `n_blocks`, independently for each bucket."""
    return F.pmod(F.xxhash64("bucket", member_col), n_blocks)


def assign_diagonal_tiles(members: DataFrame) -> DataFrame:
    """Assign each member, given its `bucket` and `block`, to the tile that compares its block with itself."""
    return members.withColumns(
        {"low_block": F.col("block"), "high_block": F.col("block")}
    )


def assign_cross_block_tiles(members: DataFrame, n_partner_blocks: Column) -> DataFrame:
    """Replicate each member to the tiles that pair its block with each of the first `n_partner_blocks` blocks."""
    exploded = members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partner_blocks - 1))
    )
    return exploded.withColumns(
        {
            "low_block": F.least("block", "partner"),
            "high_block": F.greatest("block", "partner"),
        }
    )


def partition_by_tile(members: DataFrame, *columns: str) -> DataFrame:
    """Repartition by tile and sort by tile, block and `node` for `read_tiles`, retaining the extra `columns`."""
    sort_keys = (*TILE_KEYS, "block", "node")
    return frames.repartition_by_keys(
        members.select(*sort_keys, *columns), *TILE_KEYS
    ).sortWithinPartitions(*sort_keys)


def read_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, list[tuple[slice, slice]]]]:
    """Yield tables of complete tiles with each tile's left and right row slices (equal for diagonal tiles)."""
    for table, offsets in arrays.iter_complete_groups(batches, *TILE_KEYS):
        low, high, block = (
            table[name].to_numpy() for name in ("low_block", "high_block", "block")
        )
        left_starts = offsets[:-1]
        right_ends = offsets[1:]
        left_ends = left_starts + np.add.reduceat(block == low, left_starts)
        right_starts = np.where(
            low[left_starts] == high[left_starts], left_starts, left_ends
        )
        bounds = zip(left_starts, left_ends, right_starts, right_ends)
        yield table, [
            (slice(a, b), slice(c, d)) for a, b, c, d in bounds if a < b and c < d
        ]


def find_matching_pairs(
    matches: np.ndarray, left: slice, right: slice
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a tile's boolean match matrix to pairs of row indices, returning each pair once."""
    rows, columns = np.nonzero(matches)
    rows = rows + left.start
    columns = columns + right.start
    in_upper_triangle = rows < columns
    return rows[in_upper_triangle], columns[in_upper_triangle]
