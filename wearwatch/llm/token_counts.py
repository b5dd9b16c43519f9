"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

All measures are additive, so a change to the corpus only needs to apply its own delta. Inserts are
positive, deletes are negative, and an update deletes the old count and inserts the new one.
A batch processes its own rows plus one row per group; the corpus is never rescanned.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.llm import arrays, tokens
from wearwatch.sources import files
from wearwatch.sources.tables import create_small_dataframe, list_versions, write_table

GROUP_COLUMNS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_documents", "n_empty", "n_tokens")

_ROLLUP_SCHEMA = ", ".join(
    [f"{name} string" for name in GROUP_COLUMNS] + [f"{name} long" for name in MEASURES]
)
_BATCHES_SCHEMA = "batch_id string, version long"


def count_tokens(
    spark: SparkSession, text_col: Column | str, tokenizer_path: str
) -> Column:
    """Count the tokens in the full text, without adding special tokens. Null text counts as 0."""
    encoder = tokens.broadcast_encoder(spark, tokenizer_path)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        batches = arrays.split_batches_by_size(
            [pa.record_batch([texts], ["text"])], "text", tokens.BATCH_BYTES
        )
        counts = [np.diff(encoder.value.encode(batch["text"])[1]) for batch in batches]
        return pa.array(np.concatenate([np.empty(0, np.int64), *counts]))

    return count(text_col)


def insert_delta(counts: DataFrame) -> DataFrame:
    """Return the delta for inserted documents, given their `GROUP_COLUMNS` and `n_tokens`.

    Rows are not deduplicated. A null count is treated as 0, and null is a distinct value in `GROUP_COLUMNS`.
    """
    return _signed(counts, 1)


def delete_delta(counts: DataFrame) -> DataFrame:
    """Return the delta for deleted documents, given their previously recorded groups and counts."""
    return _signed(counts, -1)


def update_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the delta for documents whose token count, source, language or tokenizer changed."""
    return delete_delta(before).unionByName(insert_delta(after))


class TokenLedger:
    """Versioned token totals. Each commit publishes a `version=N` directory with a single rename.

    A version contains the batch's `delta`, the updated `totals` and the ids of all committed `batches`.
    After a crash, the last committed version remains current. If two writers commit concurrently, one fails
    and can safely retry. Only the latest version is required; older ones are retained as history.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def totals(self, version: int | None = None) -> DataFrame:
        """Return `GROUP_COLUMNS` and `MEASURES` as of `version` (default: latest), omitting empty groups."""
        return self._read(
            "totals", _ROLLUP_SCHEMA, self._newest() if version is None else version
        )

    def batches(self) -> DataFrame:
        """Return each committed `batch_id` with its `version`."""
        return self._read("batches", _BATCHES_SCHEMA, self._newest())

    def commit(self, batch_id: str | int, *deltas: DataFrame) -> bool:
        """Apply `deltas` atomically and exactly once.

        Returns False without evaluating them if `batch_id` is already committed. A batch that would produce
        invalid totals, such as negative counts, raises ValueError and leaves the ledger unchanged.
        """
        latest_version = self._newest()
        committed_batches = self._read("batches", _BATCHES_SCHEMA, latest_version)
        if not committed_batches.filter(F.col("batch_id") == str(batch_id)).isEmpty():
            return False
        version = 0 if latest_version is None else latest_version + 1
        signed_counts = reduce(
            DataFrame.unionByName,
            deltas,
            create_small_dataframe(self._spark, [], _ROLLUP_SCHEMA),
        )
        with files.publishing(self._spark, self._path, f"version={version}") as staging:
            delta = write_table(
                _aggregate_counts(signed_counts), f"{staging.path}/delta"
            )
            previous_totals = self._read("totals", _ROLLUP_SCHEMA, latest_version)
            _validate_totals(
                write_table(
                    _aggregate_counts(previous_totals.unionByName(delta)),
                    f"{staging.path}/totals",
                )
            )
            batch_entry = create_small_dataframe(
                self._spark, [(str(batch_id), version)], _BATCHES_SCHEMA
            )
            write_table(
                committed_batches.unionByName(batch_entry).coalesce(1),
                f"{staging.path}/batches",
            )
        return True

    def _newest(self) -> int | None:
        return max(list_versions(self._spark, self._path), default=None)

    def _read(self, table: str, schema: str, version: int | None) -> DataFrame:
        if version is None:
            return create_small_dataframe(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(
            f"{self._path}/version={version}/{table}"
        )


def _signed(counts: DataFrame, sign: int) -> DataFrame:
    n_tokens = F.zeroifnull("n_tokens")
    measure_exprs = (F.lit(1), n_tokens == 0, n_tokens)
    return counts.select(
        *(F.col(name).cast("string") for name in GROUP_COLUMNS),
        *(
            (sign * expr.cast("long")).alias(name)
            for name, expr in zip(MEASURES, measure_exprs)
        ),
    )


def _aggregate_counts(signed_counts: DataFrame) -> DataFrame:
    sums = signed_counts.groupBy(*GROUP_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in MEASURES)
    )
    return sums.filter(F.greatest(*map(F.abs, MEASURES)) > 0)


def _validate_totals(totals: DataFrame) -> None:
    n_non_empty = F.col("n_documents") - F.col("n_empty")
    is_negative = F.least("n_empty", n_non_empty, F.col("n_tokens") - n_non_empty) < 0
    invalid_row = totals.filter(
        is_negative | ((n_non_empty == 0) & (F.col("n_tokens") > 0))
    ).first()
    if invalid_row:
        raise ValueError(
            f"the batch removes counts that were never added: {invalid_row.asDict()}"
        )
