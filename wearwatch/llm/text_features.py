"""Feature extraction for the quality classifier: language-agnostic statistics computed over the full text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wearwatch.llm import arrays, words

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_ends": "\n",
    "full_stops": ".",
    "pauses": ",;:",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}
_WORD_CLASSES = {
    "short_words": r"^.{1,3}$",
    "long_words": r"^.{16}",
    "letterless_words": r"^\PL+$",
    "capitalised_words": r"^\p{Lu}",
    "irregular_words": r"\PL\PL|\PL\pL",
}
FEATURES = (
    *_CHARACTER_CLASSES,
    *_WORD_CLASSES,
    *(
        "commonest_word",
        "repeated_words",
        "repeated_triples",
        "brevity",
        "log_words",
        "log_word_length",
    ),
)

_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)


def features(texts: pa.Array) -> np.ndarray:
    """Return a row of `FEATURES` per text, treating null as empty. Ratios are square-rooted to stabilize variance."""
    batches = arrays.split_batches_by_size(
        [pa.record_batch([texts], ["text"])], "text", words.BATCH_BYTES
    )
    return np.vstack(
        [
            np.empty((0, len(FEATURES))),
            *(_compute_batch_features(batch["text"]) for batch in batches),
        ]
    ).astype(np.float32)


def _compute_batch_features(texts: pa.Array) -> np.ndarray:
    n_texts = len(texts)
    tokenized = words.TokenizedTexts.of(texts)
    n_words = np.diff(tokenized.offsets)
    row_indices = arrays.offsets_to_row_indices(tokenized.offsets)
    hashes = tokenized.hashes()

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return np.bincount(
            row_indices,
            vocab_values.to_numpy(zero_copy_only=False)[tokenized.codes],
            n_texts,
        )

    max_word_frequency, n_distinct_words = _hash_frequency_stats(
        hashes, row_indices, n_texts
    )
    trigrams, trigram_offsets = words.hash_shingles(hashes, tokenized.offsets, 3)
    n_distinct_trigrams = _hash_frequency_stats(
        trigrams.astype(np.uint32),
        arrays.offsets_to_row_indices(trigram_offsets),
        n_texts,
    )[1]
    word_counts = [
        sum_per_text(pc.match_substring_regex(tokenized.vocabulary, pattern))
        for pattern in _WORD_CLASSES.values()
    ]
    word_counts += [
        max_word_frequency,
        n_words - n_distinct_words,
        np.diff(trigram_offsets) - n_distinct_trigrams,
        np.ones(n_texts),
    ]
    word_ratios = np.column_stack(word_counts) / np.maximum(n_words, 1)[:, None]
    mean_word_length = sum_per_text(pc.utf8_length(tokenized.vocabulary)) / np.maximum(
        n_words, 1
    )
    return np.column_stack(
        [
            np.sqrt(_character_class_ratios(texts)),
            np.sqrt(word_ratios),
            np.log1p(n_words),
            np.log1p(mean_word_length),
        ]
    )


def _character_class_ratios(texts: pa.Array) -> np.ndarray:
    text_bytes, offsets = arrays.from_binary(texts)
    class_ids = np.frombuffer(text_bytes.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    positions_per_class = (
        np.flatnonzero(class_ids == class_id)
        for class_id in range(1, len(_CHARACTER_CLASSES) + 1)
    )
    counts = np.column_stack(
        [
            np.diff(np.searchsorted(positions, offsets))
            for positions in positions_per_class
        ]
    )
    return counts / np.maximum(np.diff(offsets), 1)[:, None]


def _hash_frequency_stats(
    hashes: np.ndarray, row_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum hash frequency and the number of distinct hashes for each text."""
    keys = np.sort(row_indices << 32 | hashes)
    run_offsets = arrays.find_run_offsets(keys)
    run_row_indices = keys[run_offsets[:-1]] >> 32
    max_frequency = np.zeros(n_texts, np.int64)
    np.maximum.at(max_frequency, run_row_indices, np.diff(run_offsets))
    return max_frequency, np.bincount(run_row_indices, minlength=n_texts)
