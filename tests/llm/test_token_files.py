"""Tests that token IDs match the reference tokenizer and round-trip through the file format."""

import itertools
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    tokenize_to_bytes,
    add_conflicting_columns,
)
from wearwatch.llm import arrays, queries, tokens, varbyte
from wearwatch.llm.token_files import read_token_files, write_token_files

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\xa0 \x1c\x85.,'sStTJIaé́̌̇ΣßÿǅK1!泵",
    " Ab",
    "'re",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(
        Path(queries.get_tokenizer_path()).read_text(encoding="utf-8")
    )


def encode_texts(encoder, texts, eos_id=None):
    return arrays.to_binary(
        *encoder.encode(pa.array(texts, pa.string()), eos_id)
    ).to_pylist()


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encode_texts(encoder, texts, 1) == [
        tokenize_to_bytes(text, 1) for text in texts
    ]


def test_word_cache_eviction_preserves_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "_WORDS_REMEMBERED", 50)
    for seed in (1, 2, 1):
        assert encode_texts(encoder, [generate_text(seed, 300)]) == [
            tokenize_to_bytes(generate_text(seed, 300))
        ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    text = "Two  spaces,\n\nand More."
    expected = np.array(
        Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, "<u4"
    ).tobytes()
    assert encode_texts(
        tokens.Encoder(Path(path).read_text(encoding="utf-8")), [text, None]
    ) == [expected, b""]


def test_varbyte_packs_four_lengths_per_control_byte_separately_from_data():
    control, data = varbyte.encode(np.array([255, 256, 65_536, 2**24, 7]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [255, 0, 1, 0, 0, 1, 0, 0, 0, 1, 7, 0, 0, 0]


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_varbyte_round_trips_uint32_values(values):
    assert (
        varbyte.decode(*varbyte.encode(np.array(values, "<u4")), len(values)).tolist()
        == values
    )


def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path):
    rows = make_edge_case_rows() + [(i, generate_text(i, 40)) for i in range(100, 300)]
    output_dir = str(tmp_path / "token files")
    index_df = write_token_files(
        add_conflicting_columns(make_documents_df(spark, rows)),
        queries.get_tokenizer_path(),
        output_dir,
        70_000,
        1_000,
    )
    offsets, doc_ids, lengths, token_bytes = zip(
        *collect_sorted_rows(
            read_token_files(spark, output_dir), "start", "doc_id", "n_tokens", "ids"
        )
    )
    assert sort_rows(zip(doc_ids, token_bytes)) == sort_rows(
        (row[0], tokenize_to_bytes(row[1], 70_000)) for row in rows
    )
    assert list(doc_ids) == [*sorted(doc_ids[:-2]), None, None]
    assert list(offsets) == list(itertools.accumulate(lengths[:-1], initial=0))

    shard_sizes = {
        file.name: file.stat().st_size for file in Path(output_dir, "shards").iterdir()
    }
    assert (
        dict(collect_sorted_rows(index_df, "shard", "n_bytes")) == shard_sizes
        and len(shard_sizes) > 8
    )
    token_counts = np.bincount(np.frombuffer(b"".join(token_bytes), "<u4"))
    _, ranked_token_ids, frequencies = zip(
        *collect_sorted_rows(spark.read.parquet(f"{output_dir}/ranks"))
    )
    assert (
        list(frequencies)
        == token_counts[list(ranked_token_ids)].tolist()
        == sorted(token_counts, reverse=True)
    )
    assert sum(shard_sizes.values()) < 2 * sum(lengths)


def test_empty_corpus_writes_empty_output_that_cannot_be_overwritten(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    with pytest.raises(FileNotFoundError, match="no index"):
        read_token_files(spark, output_dir)
    assert write_token_files(
        make_documents_df(spark, []), queries.get_tokenizer_path(), output_dir, 1
    ).isEmpty()
    assert read_token_files(spark, output_dir).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, []), queries.get_tokenizer_path(), output_dir, 1
        )


def test_token_shards_query_lists_every_document(spark, small_data):
    expected, offset = [], 0
    for doc_id, text in collect_sorted_rows(
        queries.read_documents(spark, small_data), "doc_id", "text"
    ):
        token_bytes = tokenize_to_bytes(text, 1)
        expected.append(
            (doc_id, offset, len(token_bytes) // 4, zlib.crc32(token_bytes))
        )
        offset += len(token_bytes) // 4
    assert collect_sorted_rows(queries.token_shards(spark, small_data)) == expected
