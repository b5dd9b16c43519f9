"""Test that source targets respect weights and caps, and that sampling matches a full sort by rank."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    add_conflicting_columns,
)
from wearwatch.llm import frames, queries
from wearwatch.llm.mixing import SourceMixer, weights_by_source, round_robin_weights


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_capped_targets(source_sizes):
    """Cap each target at three times its source's size, redistributing the excess until all are within the cap."""
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        budget_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if budget_per_weight * weight > 3 * source_sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def uneven(spark):
    """Build a skewed corpus that includes one very large source, two tiny ones and one with no words.

    The source names sort differently by code point than by UTF-16 code unit.
    """
    doc_counts = {"B": 3, "a": 600, "b": 40, "￿": 70, "\U00010000": 100, None: 9}
    doc_sizes = (
        np.random.default_rng(0).lognormal(3, 1, sum(doc_counts.values())).astype(int)
    )
    rows = [
        (n, "w\x0b" * doc_sizes[n], "en", source)
        for n, source in enumerate(Counter(doc_counts).elements())
    ]
    return make_documents_df(spark, [*rows, (-1, " ", "en", "0")])


def test_targets_are_capped_redistributed_and_met_within_tolerance(uneven):
    allocation_df = SourceMixer(round_robin_weights(5, 2, 1)).allocate(uneven)
    source_sizes = Counter()
    sampled_sizes = Counter()
    targets = {}
    for source, size, copies, target in collect_sorted_rows(
        allocation_df, "source", "size", "copies", "target"
    ):
        assert 0 <= copies <= 3
        source_sizes[source], sampled_sizes[source], targets[source] = (
            source_sizes[source] + size,
            sampled_sizes[source] + size * copies,
            target,
        )
    assert targets == pytest.approx(compute_capped_targets(source_sizes))
    assert sampled_sizes == pytest.approx(targets, rel=0.02)
    assert sampled_sizes["B"] == 3 * source_sizes["B"]


def test_fixed_size_sample_selects_lowest_odds_ratios(uneven):
    mixer = SourceMixer(
        weights_by_source({"a": 3, "￿": 1}),
        budget=0.5,
        length_bias=1,
        draws=1,
        tolerance=1,
        seed=7,
    )
    uniform_draws_df = uneven.select(
        "doc_id",
        frames.uniform(F.xxhash64("doc_id", "text"), F.lit(7), F.lit(1)).alias(
            "chance"
        ),
    )
    result_pdf = (
        mixer.allocate(uneven.repartition(5))
        .join(uniform_draws_df, "doc_id")
        .toPandas()
    )
    assert set(result_pdf[result_pdf.copies > 0].source) == {"a", "￿"}
    for _, docs in result_pdf[result_pdf.target > 0].groupby("source"):
        base_copies = int(docs.target.iloc[0] // docs.source_size.iloc[0])
        assert ((base_copies + docs.inclusion) * docs["size"]).sum() == pytest.approx(
            docs.target.iloc[0]
        )
        assert (
            docs.sort_values("size").inclusion.is_monotonic_increasing
            and docs.inclusion.nunique() > 10
        )
        candidates = docs[docs.inclusion.between(0, 1, "neither")]
        odds_ratios = (
            candidates.chance
            / (1 - candidates.chance)
            / (candidates.inclusion / (1 - candidates.inclusion))
        )
        is_sampled = docs.index.isin(
            odds_ratios.nsmallest(round(candidates.inclusion.sum())).index
        ) | (docs.inclusion == 1)
        assert docs.copies.tolist() == (base_copies + is_sampled).tolist()


def test_small_source_with_outlier_document_meets_target(spark):
    docs = make_documents_df(
        spark, [(n, "w " * (20 if n else 1_000)) for n in range(100)]
    )
    allocation_df = SourceMixer(F.lit(1), budget=0.4, length_bias=0.3).allocate(docs)
    assert sum(
        size * copies
        for size, copies in collect_sorted_rows(allocation_df, "size", "copies")
    ) == pytest.approx(1_200, abs=20)


def test_duplicate_rows_are_downsampled_deterministically(spark):
    duplicate_rows = [(None, "w " * 10, ("en", "de", None)[n % 3]) for n in range(900)]
    docs = make_documents_df(
        spark, [*duplicate_rows, *((n, "w " * 10, "fr") for n in range(100))]
    )
    mixer = SourceMixer(F.lit(1), budget=0.5)
    assert mixer.allocate(docs).agg(F.sum("copies")).first()[0] == 500
    mixed_rows = collect_sorted_rows(mixer.mix(docs), "doc_id", "lang")
    assert len(mixed_rows) == 500 and mixed_rows.count((None, "de")) == pytest.approx(
        150, abs=30
    )
    assert (
        collect_sorted_rows(mixer.mix(docs.repartition(7)), "doc_id", "lang")
        == mixed_rows
    )


def test_mix_matches_allocation_for_edge_case_rows_without_broadcast(
    spark, monkeypatch
):
    docs = add_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    allocations = collect_sorted_rows(
        queries.build_mixer().allocate(docs), "doc_id", "size", "copies"
    )
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    mixed_df = queries.build_mixer().mix(docs)
    assert mixed_df.columns == docs.columns and len(allocations) == len(
        make_edge_case_rows()
    )
    expected = Counter(
        (doc_id, size) for doc_id, size, copies in allocations for _ in range(copies)
    )
    assert (
        Counter(
            (doc_id, count_words(text))
            for doc_id, text in collect_sorted_rows(mixed_df, "doc_id", "text")
        )
        == expected
    )
    assert expected[5, 80] == 6


def test_empty_corpus_returns_empty_mix(spark):
    assert queries.build_mixer().mix(make_documents_df(spark, [])).isEmpty()


def test_source_mix_query_computes_sizes_without_python_udfs(spark, small_data, capsys):
    docs = collect_sorted_rows(
        queries.read_documents(spark, small_data), "doc_id", "text", "source"
    )
    source_sizes = Counter()
    for _, text, source in docs:
        source_sizes[source] += count_words(text)
    targets = compute_capped_targets(source_sizes)
    result_df = queries.source_mix(spark, small_data)
    expected = [
        (
            doc_id,
            count_words(text),
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        for doc_id, text, source in docs
    ]
    assert (
        collect_sorted_rows(result_df, "doc_id", "size", "source_size", "target")
        == expected
    )
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
