"""Tests for near-duplicate clustering against all-pairs weighted Jaccard similarity."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    compute_expected_components,
    add_conflicting_columns,
)
from wearwatch.llm import frames, queries, text_dedup
from wearwatch.llm.text_dedup import NearDuplicateDetector
from wearwatch.llm.weighted_sampling import ConsistentSampler


def brute_force_text_duplicates(rows):
    shingle_counts = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        shingle_counts[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))
        )
    doc_frequencies = Counter(itertools.chain(*shingle_counts.values()))
    idf = {
        shingle: 1 + math.log(len(rows) / doc_freq, len(rows) + 1)
        for shingle, doc_freq in doc_frequencies.items()
    }
    total_weights = {
        doc_id: sum(tf * idf[shingle] for shingle, tf in counts.items())
        for doc_id, counts in shingle_counts.items()
    }

    def weighted_jaccard(a, b):
        intersection = sum(
            min(shingle_counts[a][shingle], shingle_counts[b][shingle]) * idf[shingle]
            for shingle in shingle_counts[a].keys() & shingle_counts[b].keys()
        )
        return intersection / (total_weights[a] + total_weights[b] - intersection)

    component_roots = compute_expected_components(
        shingle_counts,
        (
            pair
            for pair in itertools.combinations(shingle_counts, 2)
            if weighted_jaccard(*pair) >= 0.8
        ),
    )
    return sorted(
        (doc_id, root, doc_id == root) for doc_id, root in component_roots.items()
    )


def test_sample_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    sampler = ConsistentSampler(1_000, 0)
    for size in (3, 40, 2_500):
        shingles = rng.integers(2**64, size=size, dtype=np.uint64)
        weights_a = rng.uniform(1, 9, size)
        for weights_b in (
            weights_a * 1.25,
            rng.uniform(1, 9, size),
            weights_a * rng.choice([1e-9, 1], size),
        ):
            collision_rate = np.mean(
                sampler.sample(shingles, weights_a)
                == sampler.sample(shingles[::-1].copy(), weights_b[::-1])
            )
            assert collision_rate == pytest.approx(
                np.minimum(weights_a, weights_b).sum()
                / np.maximum(weights_a, weights_b).sum(),
                abs=0.05,
            )


def test_handles_near_threshold_edits_transitive_matches_repeats_and_shared_passages(
    spark, monkeypatch
):
    monkeypatch.setattr(text_dedup, "_SHINGLES_PER_RANGE", 3_000)
    monkeypatch.setattr(text_dedup, "_SHINGLE_BYTES_AT_ONCE", 5_000)
    texts = [
        text
        for i in range(16)
        for text in (
            generate_text(i, 200),
            replace_random_words(generate_text(i, 200), i, i // 2),
        )
    ]
    texts += itertools.accumulate(
        range(5),
        lambda text, seed: replace_random_words(text, seed, 3),
        initial=generate_text(50, 200),
    )
    texts += [
        f"{generate_text(51, 80)} {generate_text(seed, 40)}" for seed in range(60, 70)
    ]
    texts += ["a b c d e f " * repeats for repeats in (10, 11, 30)] + [
        generate_text(3, 200).upper().replace(" ", "\n "),
        "a b",
        "A  B",
        "a b c",
    ]
    rows = [(i * 37 % 101, text) for i, text in enumerate(texts)]
    expected = brute_force_text_duplicates(rows)
    assert 10 < sum(not is_canonical for *_, is_canonical in expected) < 24
    assert (
        collect_sorted_rows(
            NearDuplicateDetector().classes(make_documents_df(spark, rows))
        )
        == expected
    )


def test_skewed_lsh_buckets_do_not_drop_matches(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    base_text = generate_text(1, 120)
    dissimilar_texts = [replace_random_words(base_text, seed, 5) for seed in range(15)]
    texts = [
        *(f"{base_text} tail{i}" for i in range(40)),
        *dissimilar_texts,
        *(f"{text} tail" for text in dissimilar_texts),
        *[base_text] * 20,
    ]
    rows = list(enumerate(texts))
    detector = NearDuplicateDetector(bands=4, samples_per_band=1, block_size=6)
    assert collect_sorted_rows(
        detector.classes(make_documents_df(spark, rows))
    ) == brute_force_text_duplicates(rows)


def test_deduplicates_empty_texts_and_repeated_ids(spark):
    docs_df = add_conflicting_columns(
        make_documents_df(
            spark,
            [
                *make_edge_case_rows(),
                (7, generate_text(7, 60)),
                (8, replace_random_words(generate_text(4, 30_000), 0, 100)),
            ],
        )
    )
    deduplicated_df = NearDuplicateDetector().keep_one(docs_df)
    assert deduplicated_df.columns == docs_df.columns and set(
        collect_sorted_rows(deduplicated_df)
    ) <= set(collect_sorted_rows(docs_df))
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        None,
        -(2**63),
        1,
        4,
        5,
        6,
        2**63 - 1,
    ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(None, "a"), (1, "a")], [(None, None, True), (1, 1, True)])],
)
def test_handles_corpus_without_candidate_pairs(spark, rows, expected):
    assert (
        collect_sorted_rows(
            NearDuplicateDetector().classes(make_documents_df(spark, rows))
        )
        == expected
    )


def test_near_duplicate_documents_query_matches_brute_force(spark, small_data):
    expected = brute_force_text_duplicates(
        collect_sorted_rows(queries.read_documents(spark, small_data), "doc_id", "text")
    )
    assert (
        collect_sorted_rows(queries.near_duplicate_documents(spark, small_data))
        == expected
    )
