"""Score live readings. Training drops incomplete lines, but scoring produces a prediction for every reading."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.functions.health import health_band, status_label
from wearwatch.functions.sensors import fill_missing, has_null_sensors
from wearwatch.models.forests import SavedForests
from wearwatch.models.store import ModelStore, ModelVersion
from wearwatch.operators.rows import with_pushdown_barrier, explode_range
from wearwatch.schema import ENVELOPE, POSITION

# Micro-batch interval for live scoring.
SCORING_INTERVAL = timedelta(seconds=5)


class Models(Protocol):
    """A pair of models: `SavedForests` or `LatestModels` from the model store, or `TrainedForests` from MLlib."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `rul_pred` and `failure_prob`. The `sensors` array must not contain nulls."""


def score(
    readings: DataFrame, models: Models, fill_value: float | Iterable[float] = 0.0
) -> DataFrame:
    """Replace `sensors` with `rul_pred`, `failure_prob` and `status_label`. Needs no shuffle and supports streaming."""
    predicted = models.predict(
        readings.withColumn("sensors", fill_missing("sensors", fill_value))
    )
    return predicted.drop("sensors").withColumn(
        "status_label", status_label(F.col("failure_prob"))
    )


def as_predictions(scored: DataFrame) -> DataFrame:
    """Convert scored readings to the schema that the fleet views read from the prediction topic."""
    return scored.filter(F.col("mid") != "").select(
        *ENVELOPE,
        "mid",
        "ts_text",
        F.col("rul_pred").alias("rul"),
        F.col("status_label").alias("original_status"),
        health_band(F.col("rul_pred")).alias("status"),
    )


class LatestModels:
    """Uses the store's highest version on each `predict` call, so a running stream picks up promotions."""

    def __init__(self, store: ModelStore):
        self._store, self._loaded = store, store.newest()

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `rul_pred` and `failure_prob` from a single version, recorded in `model_version`."""
        latest_version = self._store.versions()[-1]
        if latest_version.number != self._loaded.version:
            self._loaded.release()
            self._loaded = self._store.load(latest_version)
        return self._loaded.predict(df).withColumn(
            "model_version", F.lit(latest_version.number).cast("bigint")
        )


class PointInTimeModels:
    """Point-in-time model lookup. Each version is active from its `saved_at`; ties go to the higher number.

    The store is queried on every call, so a running stream picks up new versions. Only the versions
    needed for the current messages stay loaded.
    """

    def __init__(self, store: ModelStore):
        self._store = store
        self._loaded: dict[ModelVersion, SavedForests] = {}

    def divide(self, messages: DataFrame) -> list[tuple[DataFrame, SavedForests]]:
        """Split into (messages, models) pairs by the version active on arrival. Drop messages that predate all versions."""
        arrival_ts = F.unix_micros("record_ts")
        min_ts, max_ts = messages.agg(F.min(arrival_ts), F.max(arrival_ts)).first()
        intervals = {} if min_ts is None else self._terms(min_ts, max_ts)
        self._loaded = {
            version: self._loaded.get(version) or self._store.load(version)
            for version in intervals
        }
        return [
            (messages.filter(arrival_ts.between(*interval)), self._loaded[version])
            for version, interval in intervals.items()
        ]

    def _terms(self, start_ts: int, end_ts: int) -> dict[ModelVersion, tuple[int, int]]:
        intervals = {}
        for version in sorted(
            self._store.versions(), key=lambda v: (v.saved_at, v.number), reverse=True
        ):
            if max(version.saved_at, start_ts) <= end_ts:
                intervals[version] = (version.saved_at, end_ts)
                end_ts = version.saved_at - 1
        return intervals


def join_outputs(
    statuses: DataFrame, ruls: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Inner-join separately scored status and RUL outputs. `score` produces both without a join.

    A key that occurs k times on both sides yields k * k rows. Duplicates are aggregated into counts
    before the join, then expanded across many tasks.
    """
    label_counts = statuses.groupBy(*join_keys, "status_label").agg(
        F.count("*").alias("label_copies")
    )
    rul_counts = ruls.groupBy(*join_keys, "rul_pred").agg(
        F.count("*").alias("rul_copies")
    )
    expanded = explode_range(
        label_counts.join(rul_counts, join_keys),
        "copy",
        F.lit(1),
        F.col("label_copies") * F.col("rul_copies"),
    )
    return expanded.select(*join_keys, "status_label", "rul_pred")


def version_shift(
    readings: DataFrame, old_models: SavedForests, new_models: SavedForests
) -> DataFrame:
    """Count readings and machines per health band transition when `new_models` replaces `old_models`."""
    imputed = readings.select("mid", fill_missing("sensors").alias("sensors"))
    predictions = imputed.select(
        "mid",
        old_models.predictions("sensors").alias("old"),
        new_models.predictions("sensors").alias("new"),
    )
    old_rul = F.col("old.rul_pred")
    new_rul = F.col("new.rul_pred")
    label_changed = status_label(F.col("old.failure_prob")) != status_label(
        F.col("new.failure_prob")
    )
    return predictions.groupBy(
        health_band(old_rul).alias("old_status"),
        health_band(new_rul).alias("new_status"),
    ).agg(
        F.count("*").alias("readings"),
        F.count_distinct(F.when(F.col("mid") != "", F.col("mid"))).alias("machines"),
        F.avg(F.abs(new_rul - old_rul)).alias("mean_abs_change"),
        F.sum(label_changed.cast("bigint")).alias("label_changes"),
    )


def compare_imputation(
    readings: DataFrame, models: SavedForests, sensor_means: Iterable[float]
) -> DataFrame:
    """Compare the RUL of incomplete readings under zero imputation (used in serving) and mean imputation."""
    incomplete = with_pushdown_barrier(readings, "sensors", F.col("sensors")).filter(
        has_null_sensors()
    )
    predictions = incomplete.select(
        *POSITION,
        "mid",
        F.size(F.filter("sensors", F.isnull)).alias("missing_sensors"),
        models.rul(fill_missing("sensors")).alias("rul_zero_fill"),
        models.rul(fill_missing("sensors", sensor_means)).alias("rul_mean_fill"),
    )
    return predictions.withColumn(
        "band_changed",
        health_band(F.col("rul_zero_fill")) != health_band(F.col("rul_mean_fill")),
    )
