"""Compacted prediction history: recent messages in full, older ones rolled up to one row per machine and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.functions.aggregates import last_by_arrival
from wearwatch.functions.numbers import is_finite
from wearwatch.functions.times import utc_date
from wearwatch.operators.fleet import RECENT_PREDICTIONS, get_recent_predictions
from wearwatch.schema import ARRIVAL_ORDER, ENVELOPE, POSITION
from wearwatch.sources.scratch import materialize
from wearwatch.sources.tables import SnapshotTable

DETAIL_RETENTION_DAYS = 7

_SUM_COLUMNS = ("messages", "critical_messages", "finite_ruls", "rul_sum")


class PredictionArchive:
    """Retains a message in full while it is within `days` of the latest arrival day, or among the last `messages`.

    Both cutoffs only advance and daily rollups are mergeable, so batch boundaries and order do not affect the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        days: int = DETAIL_RETENTION_DAYS,
        messages: int = RECENT_PREDICTIONS,
    ):
        self._table = SnapshotTable(spark, path)
        self._days = days
        self._messages = messages

    def add(self, predictions: DataFrame, batch_id: int) -> None:
        """Add new predictions and compact the archive. Batch IDs must increase; retrying the last batch is a no-op."""
        if self._table.includes_batch(batch_id):
            return
        df = materialize(_to_detail_rows(predictions))
        if self._table.is_started():
            df = df.unionByName(self.read())
        self._table.replace(self._compacted(df).orderBy("record_ts"), batch_id)

    def read(self) -> DataFrame:
        """Read the archive. Rows whose `tier` is 'detail' retain all their decoded fields."""
        return self._table.read()

    def overview(self) -> DataFrame:
        """Return each row's last message, message counts and min/mean/max finite RUL, across both tiers."""
        mean_rul = F.try_divide("rul_sum", "finite_ruls").alias("mean_rul")
        last_message_cols = (
            *POSITION,
            "tier",
            "mid",
            "arrival_day",
            "record_ts",
            "rul",
        )
        return self.read().select(
            *last_message_cols,
            "messages",
            "critical_messages",
            "min_rul",
            mean_rul,
            "max_rul",
        )

    def _compacted(self, df: DataFrame) -> DataFrame:
        arrival_key = F.struct(*ARRIVAL_ORDER)
        detail_df = df.filter(F.col("tier") == "detail").select(
            *ENVELOPE, "arrival_day"
        )
        recent_df = materialize(get_recent_predictions(detail_df, self._messages))
        age_days = F.datediff(
            recent_df.agg(F.max("arrival_day")).scalar(), "arrival_day"
        )
        is_retained = (age_days <= self._days) | (
            arrival_key >= recent_df.agg(F.min(arrival_key)).scalar()
        )
        daily_groups = df.filter(~is_retained).groupBy(
            "mid", "arrival_day", F.lit("daily").alias("tier")
        )
        rollup_df = daily_groups.agg(
            last_by_arrival(F.struct(*ENVELOPE, "rul")).alias("last"),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
            F.min("min_rul").alias("min_rul"),
            F.max("max_rul").alias("max_rul"),
        )
        return df.filter(is_retained).unionByName(
            rollup_df.select("*", "last.*").drop("last"), allowMissingColumns=True
        )


def _to_detail_rows(predictions: DataFrame) -> DataFrame:
    finite_rul = F.when(is_finite(F.col("rul")), F.col("rul"))
    return predictions.withColumns(
        {
            "tier": F.lit("detail"),
            "arrival_day": utc_date("record_ts"),
            "messages": F.lit(1).cast("bigint"),
            "critical_messages": (F.col("status") == "critical").cast("bigint"),
            "finite_ruls": finite_rul.isNotNull().cast("bigint"),
            **dict.fromkeys(("rul_sum", "min_rul", "max_rul"), finite_rul),
        }
    )
