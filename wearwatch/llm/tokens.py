"""Encode full texts as token ids using a `tokenizers` file, with a word-level cache."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wearwatch.llm import arrays, frames

ID_TYPE = np.dtype("<u4")
BATCH_BYTES = 4 * 2**20

_WORDS_REMEMBERED = 1_500_000
_WORDS_PER_CALL = 256

# Config of lowercasing BPE tokenizers with an end-of-word suffix. With these settings, no token spans whitespace.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WORDWISE_SPECIAL_TOKENS = {"<|startoftext|>", "<|endoftext|>"}
_END_OF_WORD_SUFFIX = "</w>"
_PLAIN_WORD_PATTERN = "^ ?[a-zß-öø-ÿ]+$"


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast an `Encoder` that workers reuse across tasks. The broadcast is the size of the tokenizer file."""
    return frames.shared(spark, Encoder(Path(path).read_text(encoding="utf-8")))


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    If the config guarantees that words tokenize independently, each distinct word is tokenized once and
    then served from an array-backed cache. Otherwise, full texts are passed to the tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._wordwise = _is_wordwise(json.loads(tokenizer_json))
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, ID_TYPE)
        self._offsets = np.zeros(1, np.int64)

    def encode(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, appending `eos_id` to each text if set. Null is treated as empty."""
        ids, offsets = self._by_word(texts) if self._wordwise else self._by_text(texts)
        if eos_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    @cached_property
    def id_limit(self) -> int:
        """The highest token id in the vocabulary plus one."""
        return max(self._tokenizer.get_vocab().values()) + 1

    @cached_property
    def _ends_word(self) -> np.ndarray:
        mask = np.zeros(self.id_limit, bool)
        mask[
            [
                token_id
                for token, token_id in self._tokenizer.get_vocab().items()
                if token.endswith(_END_OF_WORD_SUFFIX)
            ]
        ] = True
        return mask

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids_per_text = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        return np.concatenate(
            [np.empty(0, ID_TYPE), *ids_per_text]
        ), arrays.lengths_to_offsets([len(ids) for ids in ids_per_text])

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_offsets = _split_independent_words(texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._places(dict_encoded.dictionary)
        codes = dict_encoded.indices.to_numpy()
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts)[codes]
        return (
            self._ids[arrays.concat_ranges(starts[codes], lengths)],
            arrays.lengths_to_offsets(lengths)[word_offsets],
        )

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, tokenizing and caching any misses."""
        if len(self._words) > _WORDS_REMEMBERED:
            # Frequent words tend to be cached early, so evict the newer half.
            n_retained = _WORDS_REMEMBERED // 2
            self._words, self._offsets = (
                self._words[:n_retained],
                self._offsets[: n_retained + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]
        matches = pc.fill_null(pc.index_in(self._words, words), -1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            words.take(misses).cast(pa.string()), _PLAIN_WORD_PATTERN
        ).to_numpy(False)
        for word_indices, tokenize in (
            (misses[is_plain], self._plain_words),
            (misses[~is_plain], self._other_words),
        ):
            cache_indices[word_indices] = len(self._words) + np.arange(
                len(word_indices)
            )
            self._learn(words.take(word_indices), tokenize)
        return cache_indices

    def _learn(
        self,
        words: pa.Array,
        tokenize: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
    ) -> None:
        word_strings = words.cast(pa.string()).to_pylist()
        ids, offsets = [self._ids], [self._offsets]
        for start in range(0, len(word_strings), _WORDS_PER_CALL):
            token_ids, word_ends = tokenize(
                word_strings[start : start + _WORDS_PER_CALL]
            )
            ids.append(token_ids)
            offsets.append(offsets[-1][-1] + word_ends)
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._offsets = np.concatenate(ids), np.concatenate(offsets)

    def _plain_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize plain words without tracking word ids, since each ends in exactly one end-of-word token."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        return ids, np.flatnonzero(self._ends_word[ids]) + 1

    def _other_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return np.array(encoding.ids, ID_TYPE), np.cumsum(lengths)


def _is_wordwise(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORDWISE_SPLITTERS
        and {token["content"] for token in config["added_tokens"]}
        <= _WORDWISE_SPECIAL_TOKENS
        and not config["model"].get("dropout")
        and config["model"].get("end_of_word_suffix") == _END_OF_WORD_SUFFIX
        and all(
            symbol + _END_OF_WORD_SUFFIX in config["model"]["vocab"]
            for symbol in ByteLevel.alphabet()
        )
    )


def _split_independent_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed token boundaries and return the words with their per-text offsets.

    Splits occur before a space and between a lowercase ASCII letter and a period or comma. To improve the cache
    hit rate, newlines become spaces and an uppercase letter between a space and a lowercase letter is lowercased.
    """
    text_bytes, offsets = arrays.from_binary(texts)
    text_bytes = np.where(text_bytes == ord("\n"), np.uint8(ord(" ")), text_bytes)
    is_lowercase = (text_bytes >= ord("a")) & (text_bytes <= ord("z"))
    is_boundary = np.append(text_bytes == ord(" "), True)
    inner_bytes = text_bytes[1:-1]
    is_initial_capital = (
        (inner_bytes >= ord("A"))
        & (inner_bytes <= ord("Z"))
        & is_boundary[: len(inner_bytes)]
        & is_lowercase[2:]
    )
    inner_bytes[is_initial_capital] += ord("a") - ord("A")
    is_boundary[1:-1] |= is_lowercase[:-1] & (
        (text_bytes[1:] == ord(".")) | (text_bytes[1:] == ord(","))
    )
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return arrays.to_binary(text_bytes, starts), np.searchsorted(starts, offsets)
