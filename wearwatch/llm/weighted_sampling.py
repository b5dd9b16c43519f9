"""Consistent weighted sampling and exact weighted Jaccard similarity for sets of shingles."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from wearwatch.llm import arrays
from wearwatch.llm.words import hash_shingles

_POOL_BITS = 12
_SHINGLES_PER_BATCH = 1024
_CELLS_PER_BATCH = 2**21


class ShingleBags(NamedTuple):
    """Occurrence counts for each distinct (shingle, text) pair, sorted by shingle and then by text."""

    shingles: np.ndarray
    texts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, word_hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
    ) -> ShingleBags:
        """Count the shingles in each text, given its word hashes."""
        shingles, offsets = hash_shingles(word_hashes, offsets, shingle_size)
        order = np.argsort(shingles, kind="stable")
        shingles = shingles[order]
        text_indices = arrays.offsets_to_row_indices(offsets).astype(
            np.min_scalar_type(len(offsets))
        )[order]
        run_offsets = arrays.find_run_offsets(shingles, text_indices)
        return cls(
            shingles[run_offsets[:-1]],
            text_indices[run_offsets[:-1]],
            np.diff(run_offsets),
        )

    def by_text(self) -> np.ndarray:
        """Return the indices that sort the entries by text and then by shingle."""
        return np.argsort(self.texts, kind="stable")


@dataclass(frozen=True)
class ConsistentSampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    Two weighted sets produce the same sample with a probability equal to their weighted Jaccard similarity.
    A shingle's three random numbers per sample come from three precomputed pools, indexed by independent
    bits of its hash. This is far cheaper than generating them for every document.
    """

    samples: int
    seed: int

    def sample(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a set's signature, where each sample is a hash of the selected shingle and its quantised log weight."""
        rates, shifts, log_scales = self._pools
        sample_indices = np.arange(self.samples)
        min_log_score = np.full(self.samples, np.inf, np.float32)
        signature = np.zeros(self.samples, np.uint64)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            batch = shingles[start : start + _SHINGLES_PER_BATCH]
            log_weights = np.log(
                weights[start : start + _SHINGLES_PER_BATCH], dtype=np.float32
            )
            rate, shift, log_scale = (
                pool.take(
                    batch.view(np.int64) >> pool_index * _POOL_BITS & len(pool) - 1,
                    axis=0,
                )
                for pool_index, pool in enumerate((rates, shifts, log_scales))
            )
            step = np.floor(log_weights[:, None] / rate + shift)
            log_score = log_scale - rate * (step - shift + 1)
            min_indices = log_score.argmin(axis=0)
            batch_signature = batch[min_indices] + step[
                min_indices, sample_indices
            ].astype(np.int64).view(np.uint64)
            signature = np.where(
                log_score[min_indices, sample_indices] < min_log_score,
                batch_signature,
                signature,
            )
            min_log_score = np.minimum(
                min_log_score, log_score[min_indices, sample_indices]
            )
        return signature

    @cached_property
    def _pools(self) -> tuple[np.ndarray, ...]:
        rng = np.random.default_rng(self.seed)
        shape = (2**_POOL_BITS, self.samples)
        pools = (
            rng.gamma(2, size=shape),
            rng.uniform(size=shape),
            np.log(rng.gamma(2, size=shape)),
        )
        return tuple(pool.astype(np.float32) for pool in pools)


def weighted_jaccard(
    bags: ShingleBags, idf: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Compute sum(min) / sum(max) of the TF-IDF weights (count * idf) for every pair of `left` and `right` texts.

    Encoding the n-th occurrence of each shingle as its own column turns the sum of minima into a matrix product.
    Columns present in only one text contribute nothing to it and are skipped.
    """
    total_weights = np.bincount(bags.texts, bags.counts * idf)
    occurrence = arrays.concat_ranges(np.zeros_like(bags.counts), bags.counts).view(
        np.uint64
    )
    features = np.repeat(bags.shingles, bags.counts) + occurrence
    order = np.argsort(features, kind="stable")
    entries = np.repeat(np.arange(len(idf)), bags.counts)[order]
    run_offsets = arrays.find_run_offsets(features[order])
    shared_features = np.flatnonzero(np.diff(run_offsets) > 1)

    intersection = np.zeros((len(total_weights[left]), len(total_weights[right])))
    columns_per_batch = max(1, _CELLS_PER_BATCH // len(total_weights))
    for start in range(0, len(shared_features), columns_per_batch):
        columns = shared_features[start : start + columns_per_batch]
        doc_freqs = run_offsets[columns + 1] - run_offsets[columns]
        indicators = np.zeros((len(total_weights), len(columns)))
        indicators[
            bags.texts[entries[arrays.concat_ranges(run_offsets[columns], doc_freqs)]],
            np.repeat(np.arange(len(columns)), doc_freqs),
        ] = 1
        intersection += (
            indicators[left] * idf[entries[run_offsets[columns]]]
        ) @ indicators[right].T
    return intersection / (
        total_weights[left, None] + total_weights[right] - intersection
    )
