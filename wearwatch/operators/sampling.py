"""Deterministic sampling and train/test splits of the log.

Rows are selected by a hash of their key rather than by a random number generator, so results are
unaffected by partitioning, executor loss or lines appended later.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.operators.ordered import with_row_number
from wearwatch.sources.scratch import materialize

# Default split seed, holdout rate (one key in five) and training sample size.
SPLIT_SEED = 74
HOLD_OUT_ONE_IN = 5
SAMPLE_LINES = 100_000


def is_held_out(
    key: str, seed: int = SPLIT_SEED, num_buckets: int = HOLD_OUT_ONE_IN
) -> Column:
    """Check whether a row is in the test set. Use `line_no` to split by line or `machine_id` to split by run."""
    hash_prefix = F.conv(F.substring(_digest(str(seed), key), 1, 8), 16, 10).cast(
        "bigint"
    )
    return hash_prefix % num_buckets == 0


def split_label(key: str) -> Column:
    """Label each row 'test' if it is held out and 'train' otherwise."""
    return F.when(is_held_out(key), "test").otherwise("train")


def split(lines: DataFrame, key: str = "line_no") -> tuple[DataFrame, DataFrame]:
    """Split the lines into (train, test) DataFrames."""
    return lines.filter(~is_held_out(key)), lines.filter(is_held_out(key))


def sample_lines(lines: DataFrame, sample_size: int = SAMPLE_LINES) -> DataFrame:
    """Return the `sample_size` lines with the lowest hashes, ranked by `pick_rank`.

    A smaller sample is a prefix of a larger one.

    `orderBy().limit()` would send `sample_size` rows from every partition to one task. Hashes are
    uniformly distributed, so filtering on a threshold slightly above the expected cutoff gives the
    same result. The threshold is raised in the unlikely case that too few rows pass.
    """
    hashed = materialize(lines).withColumn("digest", _digest("cap", "line_no"))
    fraction = (sample_size + 6 * math.sqrt(sample_size) + 1) / max(1, hashed.count())
    while fraction < 1:
        candidates = hashed.filter(F.col("digest") < f"{int(fraction * 2**64):016x}")
        if candidates.count() >= sample_size:
            hashed = candidates
            break
        fraction *= 2
    return (
        with_row_number(hashed, ["digest", "line_no"], "pick_rank")
        .filter(F.col("pick_rank") <= sample_size)
        .drop("digest")
    )


def _digest(salt: str, key: str) -> Column:
    return F.md5(F.concat(F.lit(f"{salt}:"), F.col(key).cast("string")))
