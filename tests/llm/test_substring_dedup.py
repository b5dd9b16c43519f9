"""Tests for suffix array construction and substring deduplication against brute-force results."""

import hashlib
import itertools
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from wearwatch.llm import frames, queries, segments
from wearwatch.llm.induced_sort import DiskText, build_suffix_array
from wearwatch.llm.substring_dedup import SubstringDeduplicator

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=25).map(bytes)
REPETITIVE_PATTERNS = st.lists(
    st.tuples(SMALL_ALPHABET_BYTES | st.binary(max_size=9), st.integers(1, 7)),
    max_size=4,
)


def make_disk_text(content):
    text = DiskText(len(content), 256)
    text.symbols[:] = np.frombuffer(content, np.uint8)
    return text


def brute_force_substring_dedup(rows, window):
    """Yield each row's ID, byte length, removed span starts and ends, and remaining bytes."""
    contents = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    window_counts = Counter(
        content[i : i + window]
        for _, content in contents
        for i in range(len(content) - window + 1)
    )
    for doc_id, content in contents:
        duplicate_mask = np.zeros(len(content), bool)
        for i in range(len(content) - window + 1):
            if window_counts[content[i : i + window]] > 1:
                duplicate_mask[i : i + window] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        yield doc_id, len(content), boundaries[::2], boundaries[1::2], bytes(
            itertools.compress(content, ~duplicate_mask)
        )


def assert_matches_brute_force(deduplicator, docs_df, rows):
    actual = collect_sorted_rows(
        deduplicator.remove(docs_df),
        "doc_id",
        "n_bytes",
        "spans.start",
        "spans.end",
        "kept",
    )
    assert actual == sort_rows(brute_force_substring_dedup(rows, deduplicator.window))


@settings(deadline=None, max_examples=150)
@given(
    REPETITIVE_PATTERNS,
    st.sampled_from([1, 5, 255, 999]),
    st.sampled_from([2, 9, 10_000]),
)
def test_suffix_and_lcp_arrays_match_brute_force_for_any_block_size(
    patterns, max_prefix, block_size
):
    content = b"".join(pattern * repeats for pattern, repeats in patterns)
    expected_order = sorted(range(len(content)), key=lambda start: content[start:])
    expected_lcp = [
        len(os.path.commonprefix([content[a:], content[b:]]))
        for a, b in zip([len(content), *expected_order], expected_order)
    ]
    suffix_array, lcp = build_suffix_array(
        make_disk_text(content), max_prefix, block_size
    )
    assert suffix_array.tolist() == expected_order
    assert lcp.tolist() == [min(length, max_prefix) for length in expected_lcp]


def fibonacci_word(steps):
    previous, current = b"b", b"a"
    for _ in range(steps):
        previous, current = current, current + previous
    return current


@pytest.mark.parametrize(
    "content",
    [fibonacci_word(20), random.Random(0).randbytes(220_000) + bytes(3_000)],
    ids=["deep recursion", "names wider than two bytes"],
)
def test_file_reuse_across_recursion_levels_does_not_corrupt_results(content):
    suffix_array, lcp = build_suffix_array(make_disk_text(content), 40)
    build_suffix_array(make_disk_text(b"a later sort leaves that result alone"), 40)
    ranks = np.append(np.argsort(suffix_array), -1)
    sort_keys = list(
        zip(
            np.frombuffer(content, np.uint8)[suffix_array].tolist(),
            ranks[suffix_array + 1].tolist(),
        )
    )
    assert np.array_equal(
        np.sort(suffix_array), np.arange(len(content))
    ) and sort_keys == sorted(sort_keys)
    prefixes = [b"", *(content[start : start + 40] for start in suffix_array.tolist())]
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in itertools.pairwise(prefixes)
    ]


def test_suffix_sort_peak_memory_is_below_input_size():
    content = (generate_text(1, 120_000) * 2).encode()
    text = make_disk_text(content)
    tracemalloc.start()
    suffix_array, _ = build_suffix_array(text, 200, block=2_048)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < len(content)
    prefixes = [content[start : start + 300] for start in suffix_array[::7].tolist()]
    assert prefixes == sorted(prefixes) and np.array_equal(
        np.sort(suffix_array), np.arange(len(content))
    )


@pytest.mark.parametrize("gram", [8, 13, 20])
def test_identical_windows_share_an_anchor_and_each_window_is_in_one_segment(
    monkeypatch, gram
):
    monkeypatch.setattr(segments, "_WINDOWS_AT_ONCE", 50)
    contents = [
        text.encode()
        for text in (
            "x" * 19,
            generate_text(1, 60),
            "",
            "y" + generate_text(1, 60),
            "abc" * 40,
            "z" * 20,
        )
    ]
    anchors_by_window = defaultdict(set)
    covered_positions = []
    for segment in pa.table(
        segments.split_into_segments(pa.array(contents), 20, gram)
    ).to_pylist():
        for start in range(segment["start"], segment["end"] - 19):
            anchors_by_window[contents[segment["row"]][start : start + 20]].add(
                segment["anchor"]
            )
            covered_positions.append((segment["row"], start))
    assert covered_positions == [
        (row, start)
        for row, content in enumerate(contents)
        for start in range(len(content) - 19)
    ]
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())


def test_handles_boundaries_overlaps_and_edge_case_rows(spark):
    rng = random.Random(0)
    full_window, too_short, cross_doc, repeated = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (200, 199, 240, 230)
    )
    texts = [
        f"1{full_window}2",
        f"3{full_window}4",
        f"5{too_short}6",
        f"7{too_short}8",
        too_short,
        cross_doc[:120],
        cross_doc[120:],
        cross_doc,
    ]
    texts += [
        f"{repeated}|{repeated}",
        "q" * 200,
        "r" * 201,
        "tick tock " * 300,
        f"ä{generate_text(9, 60)}é",
        f"Ĥ{generate_text(9, 60)}è",
    ]
    texts += [
        replace_random_words(generate_text(10, 600), seed, 8) for seed in range(4)
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, start=100)]
    assert_matches_brute_force(
        SubstringDeduplicator(),
        add_conflicting_columns(make_documents_df(spark, rows)),
        rows,
    )


def test_splits_skewed_anchor_across_shards(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    rng = random.Random(1)
    rows = [
        (i, "".join([*rng.choices("ab", k=9), "common words", *rng.choices("ab", k=9)]))
        for i in range(60)
    ]
    assert_matches_brute_force(
        SubstringDeduplicator(window=19, gram=8, shard_bytes=100),
        make_documents_df(spark, rows),
        rows,
    )


def test_empty_corpus_returns_no_rows(spark):
    assert SubstringDeduplicator().remove(make_documents_df(spark, [])).isEmpty()


def test_repeated_passages_query_matches_brute_force(spark, small_data):
    rows = collect_sorted_rows(
        queries.read_documents(spark, small_data), "doc_id", "text"
    )
    assert collect_sorted_rows(queries.repeated_passages(spark, small_data)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(span_starts),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, span_starts, _, deduplicated in brute_force_substring_dedup(
            rows, 200
        )
    ]
