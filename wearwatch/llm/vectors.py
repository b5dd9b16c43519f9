"""Validation, deduplication and sampling of embedding tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.llm import arrays, frames
from wearwatch.sources.tables import create_small_dataframe

_OVERSAMPLING = 1.25


def vector_digest() -> Column:
    """Return a 96-bit hash of `vector`, used as a grouping or join key to avoid shuffling the vector itself."""
    return F.struct(F.xxhash64("vector").alias("high"), F.hash("vector").alias("low"))


def rows_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct vector dimension with its row indices in ascending order."""
    lengths = np.asarray(pc.list_value_length(vectors))
    for dimension in np.unique(lengths).tolist():
        yield dimension, np.flatnonzero(lengths == dimension)


def split_by_dimension(
    batches: Iterable[pa.RecordBatch | pa.Table],
) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    """Split each batch into non-empty sub-batches by the dimension of `vector`."""
    for batch in batches:
        for dimension, rows in rows_by_dimension(batch["vector"]):
            yield dimension, batch if len(rows) == len(batch) else batch.take(rows)


@dataclass(frozen=True)
class Vectors:
    """Materialized embeddings with one row per `vec_id` and unusable vectors set to null.

    A vector is unusable if it is null, empty or all zeros, or has a null or non-finite component. Vectors of different
    dimensions cannot be compared, so each dimension is a separate space; `counts` holds its number of usable vectors.
    Rows with a null id are dropped. Rows that share an id are deduplicated by keeping the maximum usable vector.
    """

    rows: DataFrame
    counts: Mapping[int, int]

    @classmethod
    def of(cls, embeddings: DataFrame) -> Vectors:
        """Validate and deduplicate embeddings, reading only the `vec_id` and `embedding` columns."""
        is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
        usable_vector = F.when(
            is_finite & F.exists("embedding", lambda value: value != 0),
            F.col("embedding"),
        )
        rows_with_id = embeddings.select(
            F.col("vec_id").cast("long"), usable_vector.alias("vector")
        ).dropna(subset="vec_id")
        deduplicated = frames.materialize_to_storage(
            rows_with_id.groupBy("vec_id").agg(F.max("vector").alias("vector")),
            "snappy",
        )
        dimension_counts = (
            deduplicated.dropna()
            .groupBy(F.array_size("vector").alias("length"))
            .count()
        )
        return cls(deduplicated, dict(sorted(dimension_counts.collect())))

    @property
    def usable(self) -> DataFrame:
        """The rows with a non-null vector."""
        return self.rows.dropna()

    def samples(
        self, sizes: Mapping[int, int], seed: int
    ) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Sample up to `sizes[dimension]` usable vectors by id hash, returning the ids and matrix for each dimension.

        Dimensions with no sampled vectors are omitted.
        """
        fractions = [
            (dimension, _OVERSAMPLING * sizes[dimension] / count)
            for dimension, count in self.counts.items()
        ]
        fractions_df = F.broadcast(
            create_small_dataframe(
                self.rows.sparkSession, fractions, "dimension int, share double"
            )
        )
        sampled = self.usable.join(
            fractions_df, F.array_size("vector") == F.col("dimension")
        )
        sampled = sampled.withColumn(
            "lot", frames.uniform("vec_id", F.lit(seed))
        ).filter(F.col("lot") < F.col("share"))
        samples = {}
        for dimension, table in split_by_dimension([sampled.toArrow().sort_by("lot")]):
            sample = table[: sizes[dimension]]
            samples[dimension] = sample["vec_id"].to_numpy(), arrays.to_matrix(
                sample["vector"]
            )
        return samples
