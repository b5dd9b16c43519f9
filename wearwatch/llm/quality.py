"""Positive-unlabelled (PU) quality classifier, trained on trusted documents and the raw corpus.

The corpus is a mixture of high- and low-quality text. The class prior, i.e. the high-quality fraction, is
estimated over all documents. `positive_unlabelled` uses the prior and the trusted documents to estimate and
minimise the risk on the negative class, so no negative labels are needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.llm import arrays, frames, text_features
from wearwatch.llm.positive_unlabelled import (
    FeatureBasis,
    LogisticScorer,
    estimate_prior,
    fit_pu_discriminator,
    fit_non_negative_pu,
)
from wearwatch.sources.tables import create_small_dataframe

ACCEPT_THRESHOLD = 0.5

_SCORE_BINS = 1000
_OVERSAMPLING = 1.25
_MODEL_SCHEMA = (
    "centre array<double>, spread array<double>, weights array<double>, prior double"
)


def extract_features(text: Column | str) -> Column:
    """Compute the whole-text statistics that are the classifier's only input. Null text is treated as empty."""
    return F.arrow_udf(_compute_feature_lists, "array<float>")(text)


@dataclass(frozen=True)
class QualityModel:
    """Scores text quality from 0 to 1, where higher is better. Null and empty texts all get the same score."""

    scorer: LogisticScorer
    prior: float

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        trusted_df: DataFrame,
        sample_size: int = 50_000,
        seed: int = 0,
    ) -> QualityModel:
        """Fit a model from corpus features (`doc_id`, `features`) and the `doc_id`s of trusted documents.

        The weights are fitted on hash-based samples of trusted and unlabelled rows, at most `sample_size` each.
        Ids may be null or duplicated; a null id is never trusted. If no document is trusted or the corpus is
        empty, every score is 0.5 and nothing is rejected.
        """
        trusted_flags = frames.broadcast_if_small(
            trusted_df.select("doc_id", F.lit(True).alias("is_trusted")).distinct()
        )
        examples = features_df.select("doc_id", "features").join(
            trusted_flags, "doc_id", "left"
        )
        examples = frames.materialize_to_storage(
            examples.select(
                "features",
                F.col("is_trusted").isNotNull().alias("is_trusted"),
                frames.uniform("doc_id", "features", F.lit(seed)).alias("lot"),
                (frames.uniform("features", F.lit(seed)) < 0.5).alias("fold"),
            )
        )
        positives, unlabelled = (
            _sample_features_by_fold(df, sample_size)
            for df in (examples.filter("is_trusted"), examples)
        )
        discriminators = {
            fold: fit_pu_discriminator(positives[not fold], unlabelled[not fold], seed)
            for fold in (False, True)
        }
        prior = estimate_prior(*_score_histograms(examples, discriminators))
        training_sets = (
            np.vstack(list(folds.values())) for folds in (positives, unlabelled)
        )
        return cls(fit_non_negative_pu(*training_sets, prior, seed), prior)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory so that later crawls can be scored consistently."""
        parameters = (
            self.scorer.basis.centre,
            self.scorer.basis.spread,
            self.scorer.weights,
        )
        row = (*(values.tolist() for values in parameters), self.prior)
        create_small_dataframe(spark, [row], _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a saved model, which produces the same scores as the original."""
        centre, spread, weights, prior = spark.read.parquet(path).first()
        return cls(
            LogisticScorer(
                FeatureBasis(np.array(centre), np.array(spread)), np.array(weights)
            ),
            prior,
        )

    def score_features(self, features: Column | str) -> Column:
        """Score features precomputed by `extract_features`."""

        def score(batch: pa.Array) -> pa.Array:
            return pa.array(self.scorer(_to_feature_matrix(batch)))

        return F.arrow_udf(score, "double")(features)

    def score(self, text: Column | str) -> Column:
        """Extract features from a text column and score them."""
        return self.score_features(extract_features(text))

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Filter to rows whose `text` scores at least `ACCEPT_THRESHOLD`, keeping all columns."""
        return docs.filter(self.score("text") >= ACCEPT_THRESHOLD)


def _compute_feature_lists(texts: pa.Array) -> pa.Array:
    return arrays.to_lists(text_features.features(texts))


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return arrays.to_matrix(features).reshape(-1, len(text_features.FEATURES))


def _sample_features_by_fold(
    examples: DataFrame, sample_size: int
) -> dict[bool, np.ndarray]:
    """Sample up to `sample_size` feature rows and split them by fold. Deduplicating keeps the collect bounded."""
    sampled = examples.filter(
        F.col("lot") * examples.count() < _OVERSAMPLING * sample_size
    ).dropDuplicates(["lot"])
    table = sampled.toArrow().sort_by("lot")[:sample_size]
    return {
        fold: _to_feature_matrix(table["features"])[table["fold"].to_numpy() == fold]
        for fold in (False, True)
    }


def _score_histograms(
    examples: DataFrame, discriminators: dict[bool, LogisticScorer]
) -> tuple[np.ndarray, ...]:
    """Return histograms of out-of-fold scores for the trusted documents and for all documents."""

    def count_bins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = _to_feature_matrix(batch["features"])
            scores = np.where(
                batch["fold"].to_numpy(False),
                discriminators[True](features),
                discriminators[False](features),
            )
            bins, bin_indices, counts = np.unique(
                (scores * _SCORE_BINS).astype(np.int64),
                return_inverse=True,
                return_counts=True,
            )
            trusted_counts = np.bincount(
                bin_indices[batch["is_trusted"].to_numpy(False)], minlength=len(bins)
            )
            yield pa.record_batch(
                [bins, trusted_counts, counts], ["bin", "trusted", "documents"]
            )

    partial_counts = examples.mapInArrow(
        count_bins, "bin long, trusted long, documents long"
    )
    bins, *counts = (
        partial_counts.groupBy("bin").sum("trusted", "documents").toArrow().columns
    )
    return tuple(
        np.bincount(bins.to_numpy(), column.to_numpy(), _SCORE_BINS + 1)
        for column in counts
    )
