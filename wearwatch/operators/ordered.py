"""Prefix aggregates and lookback windows over sequences too large for a single task.

A window function sends each key to one task. That does not scale for the log, which has no
partition key, or for a skewed key such as a machine that sends a third of all messages. This module
range-partitions rows into chunks of similar size using sampled boundaries, so a hot key or a traffic
burst simply spans more chunks. Windows are evaluated per chunk. Only a chunk's last key can continue
into the next chunk, so only one partial aggregate row per chunk has to be carried forward. Results
do not depend on the chunk boundaries.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from wearwatch.operators.rows import with_pushdown_barrier
from wearwatch.sources.scratch import materialize

CHUNK = "chunk"
IS_LOOKBACK = "lead_in"

MAX_CHUNKS = 32_768
_MIN_CHUNKS = 8
_MIN_ROWS_PER_CHUNK = 10_000
_MAX_ROWS_PER_CHUNK = 1_000_000
_SAMPLES_PER_CHUNK = 32
_MIN_SAMPLES = 2_048

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class RangeBoundaries:
    """A small ascending list of boundary points for assigning rows to ranges without a shuffle."""

    points: Sequence[str]
    schema: StructType

    @classmethod
    def of(cls, candidates: DataFrame, every: int = 1) -> RangeBoundaries:
        """Build deduplicated boundaries from every n-th row of `candidates`, in sort order.

        The caller must bound the size of `candidates`. Points are stored as JSON so that only Spark
        compares or converts them.
        """
        sorted_points = F.sort_array(F.collect_list(F.struct(*candidates.columns)))
        selected_points = F.filter(
            sorted_points, lambda _, index: index % every == every - 1
        )
        (points,) = candidates.agg(
            F.transform(
                selected_points, lambda point: F.to_json(point, _LOSSLESS_JSON_OPTIONS)
            )
        ).first()
        return cls(list(dict.fromkeys(points)), candidates.schema)

    def __len__(self) -> int:
        return len(self.points)

    def constant(self, subset: slice = slice(None)) -> Column:
        """Return the boundary points, or a slice of them, as a constant array column."""
        return F.from_json(
            F.lit(f"[{','.join(self.points[subset])}]"),
            ArrayType(self.schema),
            _LOSSLESS_JSON_OPTIONS,
        )

    def place(
        self, rows: DataFrame, name: str, precedes: Callable[[Column, Column], Column]
    ) -> DataFrame:
        """Add the number of boundaries preceding each row as `name`, by binary search with one projection per step."""
        sort_key = F.struct(*self.schema.names)
        range_index = F.col(name)
        rows = rows.withColumn(name, F.lit(0))
        for power in reversed(range(len(self).bit_length())):
            midpoint = F.get(
                self.constant(slice(2**power - 1, None, 2 ** (power + 1))), range_index
            )
            rows = rows.withColumn(
                name,
                2 * range_index + F.when(precedes(midpoint, sort_key), 1).otherwise(0),
            )
        return with_pushdown_barrier(rows, name, range_index)


@dataclass(frozen=True)
class PrefixAggregate:
    """An aggregate over all preceding rows that can be computed by merging partial results."""

    value: Column
    over_window: Callable[[Column], Column]
    over_group: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> PrefixAggregate:
    """Sum `value` over the preceding rows. The result is 0 for the first row."""
    return PrefixAggregate(
        value,
        F.sum,
        lambda col, _: F.sum(col),
        lambda carried, local: F.zeroifnull(carried) + F.zeroifnull(local),
    )


def row_count() -> PrefixAggregate:
    """Count the preceding rows."""
    return total(F.lit(1))


def highest(value: Column) -> PrefixAggregate:
    """Take the maximum of `value` over the preceding rows."""
    return PrefixAggregate(value, F.max, lambda col, _: F.max(col), F.greatest)


def last_non_null(value: Column) -> PrefixAggregate:
    """Take the last non-null `value` from the preceding rows."""
    return PrefixAggregate(
        value,
        lambda col: F.last(col, ignorenulls=True),
        lambda col, sort_key: F.max_by(col, F.when(col.isNotNull(), sort_key)),
        lambda carried, local: F.coalesce(local, carried),
    )


def previous(value: Column) -> PrefixAggregate:
    """Take `value` from the previous row even if it is null, like `lag`."""
    wrapped = last_non_null(F.struct(value.alias("value")))
    return replace(
        wrapped, combine=lambda carried, local: wrapped.combine(carried, local)["value"]
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows in ascending order per key, range-partitioned into chunks of similar size."""

    chunked: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    chunk_ends: RangeBoundaries
    size: int
    is_gathered: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        chunks: int | None = None,
    ) -> OrderedRows:
        """Materialize the rows and assign chunks. Together, `keys` and `order_by` must uniquely identify a row."""
        materialized = materialize(rows)
        size = materialized.count()
        chunks = min(
            chunks
            or _chunk_count(size, rows.sparkSession.sparkContext.defaultParallelism),
            MAX_CHUNKS,
        )
        fraction = min(
            1.0, max(chunks * _SAMPLES_PER_CHUNK, _MIN_SAMPLES) / max(1, size)
        )
        sample = materialized.select(*keys, *order_by).sample(fraction, seed=0)
        boundaries = RangeBoundaries.of(
            sample, every=max(1, round(size * fraction / chunks))
        )
        return cls(
            boundaries.place(materialized, CHUNK, operator.lt),
            tuple(keys),
            tuple(order_by),
            boundaries,
            size,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows without the chunk ID, including any columns added by `look_back`."""
        return self.chunked.drop(CHUNK)

    @property
    def window(self) -> WindowSpec:
        """An ordered window partitioned by chunk and key."""
        return Window.partitionBy(CHUNK, *self.keys).orderBy(*self.order)

    @property
    def tails(self) -> DataFrame:
        """The rows of each chunk's last key, which are the only rows a later chunk can depend on."""
        upper_bound = F.get(self.chunk_ends.constant(), F.col(CHUNK))
        tails = self.chunked.filter(F.col(CHUNK) < len(self.chunk_ends))
        for key in self.keys:
            tails = tails.filter(F.col(key).eqNullSafe(upper_bound[key]))
        return tails

    @property
    def tails_so_far(self) -> WindowSpec:
        """A cumulative window over each key's tails. Expects one row per tail, so at most `MAX_CHUNKS` rows."""
        return (
            Window.partitionBy(*self.keys)
            .orderBy(CHUNK)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition to one partition per chunk. Hash partitioning would put several chunks in one partition."""
        return rows.repartitionById(len(self.chunk_ends) + 1, CHUNK)

    def with_columns(self, **columns: Column) -> OrderedRows:
        """Add columns that depend only on the current row."""
        return replace(self, chunked=self.chunked.withColumns(columns))

    def look_back(self, **aggregates: PrefixAggregate) -> OrderedRows:
        """Add a column for each aggregate, computed over all preceding rows with the same key."""
        sort_key = F.struct(*self.order)
        tail_aggs = self.tails.groupBy(CHUNK, *self.keys).agg(
            *(
                agg.over_group(agg.value, sort_key).alias(name)
                for name, agg in aggregates.items()
            )
        )
        cumulative_aggs = [
            agg.over_window(F.col(name)).over(self.tails_so_far).alias(name)
            for name, agg in aggregates.items()
        ]
        preceding_window = self.window.rowsBetween(Window.unboundedPreceding, -1)
        local_aggs = {
            name: agg.over_window(agg.value).over(preceding_window)
            for name, agg in aggregates.items()
        }
        merged_aggs = {
            name: agg.combine(F.col("carried")[name], F.col(name))
            for name, agg in aggregates.items()
        }
        partitioned = self.chunked if self.is_gathered else self.gather(self.chunked)
        joined = self.carry(
            partitioned.withColumns(local_aggs), tail_aggs, F.struct(*cumulative_aggs)
        )
        return replace(
            self,
            chunked=joined.withColumns(merged_aggs).drop("carried"),
            is_gathered=True,
        )

    def with_key_total(self, column: str, name: str) -> DataFrame:
        """Add the per-key sum of `column` as `name`. The join key includes the chunk to avoid skew."""
        join_keys = [CHUNK, *self.keys]
        partial_sums = self.chunked.groupBy(*join_keys).agg(F.sum(column).alias(name))
        totals = partial_sums.withColumn(
            name, F.sum(name).over(Window.partitionBy(*self.keys))
        )
        return self.chunked.join(totals, join_keys).drop(CHUNK)

    def carry(self, rows: DataFrame, tail_aggs: DataFrame, value: Column) -> DataFrame:
        """Join each tail's `value`, as `carried`, to the `rows` with the same key in the next chunk."""
        join_key = F.struct(CHUNK, *self.keys)
        next_chunk_key = join_key.withField(CHUNK, F.col(CHUNK) + 1)
        carried_values = tail_aggs.select(
            next_chunk_key.alias("carried_to"), value.alias("carried")
        )
        # Safe to broadcast: one row per chunk, so about MAX_CHUNKS rows at most.
        joined = rows.withColumn("carried_to", join_key).join(
            F.broadcast(carried_values), "carried_to", "left"
        )
        return joined.drop("carried_to")

    def with_lead_in(self, length: int) -> DataFrame:
        """Extend each chunk with copies of the preceding `length` rows, flagged as `lead_in`."""
        descending_window = Window.partitionBy(CHUNK, *self.keys).orderBy(
            *map(F.desc, self.order)
        )
        other_columns = [name for name in self.rows.columns if name not in self.order]
        trailing_rows = (
            self.gather(self.tails)
            .withColumn("from_end", F.row_number().over(descending_window))
            .filter(F.col("from_end") <= length)
            .groupBy(CHUNK, *self.keys)
            .agg(
                F.sort_array(
                    F.collect_list(F.struct(*self.order, *other_columns))
                ).alias("ending")
            )
        )
        # Every tail has at least one row, so the last `length` tails always cover the lookback.
        recent_rows = F.flatten(
            F.collect_list("ending").over(self.tails_so_far.rowsBetween(1 - length, 0))
        )
        lookback_rows = (
            trailing_rows.select(
                CHUNK, F.slice(F.reverse(recent_rows), 1, length).alias("recent")
            )
            .select((F.col(CHUNK) + 1).alias(CHUNK), F.inline("recent"))
            .withColumn(IS_LOOKBACK, F.lit(True))
        )
        return self.chunked.withColumn(IS_LOOKBACK, F.lit(False)).unionByName(
            lookback_rows
        )

    def in_sequence(self, rows: DataFrame) -> DataFrame:
        """Partition and sort rows for `mapInArrow`, so each key's rows in a chunk are contiguous and ordered.

        Adds `step`, the 0-based row index within each chunk and key.
        """
        indexed = self.gather(rows).withColumn(
            "step", F.row_number().over(self.window) - 1
        )
        return indexed.sortWithinPartitions(CHUNK, *self.keys, *self.order)


def with_row_number(rows: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add a global 1-based row number, ordered by `order_by`."""
    indexed = OrderedRows.of(rows, [], order_by).look_back(**{name: row_count()}).rows
    return indexed.withColumn(name, F.col(name) + 1)


def _chunk_count(size: int, cores: int) -> int:
    """Choose a chunk count that keeps each sort small and uses all cores when there are enough rows."""
    return max(
        _MIN_CHUNKS,
        min(2 * cores, size // _MIN_ROWS_PER_CHUNK),
        math.ceil(size / _MAX_ROWS_PER_CHUNK),
    )
