"""Tokenization with dictionary encoding, so string operations run once per distinct word in a batch."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wearwatch.llm import arrays

BATCH_BYTES = 4 * 2**20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split on ASCII whitespace, stored as `codes` into a `vocabulary` with per-text `offsets`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize each text in full. Null texts produce no tokens."""
        tokens = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        empty_indices = np.flatnonzero(
            codes == pc.index(encoded.dictionary, "").as_py()
        )
        offsets = arrays.lengths_to_offsets(tokens.value_lengths().to_numpy())
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 32-bit hash of each lowercased word."""
        lowercase_words = (
            pc.utf8_lower(self.vocabulary)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        return np.fromiter(
            map(xxhash.xxh32_intdigest, lowercase_words), "<u4", len(lowercase_words)
        )[self.codes]


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit shingle hashes and per-text offsets. Short or empty texts are padded to a single shingle."""
    lengths = np.diff(offsets)
    padded_lengths = np.maximum(lengths, shingle_size)
    padded = np.insert(
        word_hashes.astype(np.uint64) + np.uint64(1),
        np.repeat(offsets[1:], padded_lengths - lengths),
        0,
    )
    hashes = np.zeros(max(len(padded) - shingle_size + 1, 0), np.uint64)
    for position in range(shingle_size):
        hashes *= _GOLDEN_RATIO
        hashes += padded[position : position + len(hashes)]
    counts = padded_lengths - shingle_size + 1
    return arrays.splitmix64(
        hashes[
            arrays.concat_ranges(arrays.lengths_to_offsets(padded_lengths)[:-1], counts)
        ]
    ), arrays.lengths_to_offsets(counts)
