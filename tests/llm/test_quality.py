"""Tests for the text quality classifier trained on trusted and unlabelled documents."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import write_tables
from tests.compare import assert_tables_equal, collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from wearwatch.llm import queries
from wearwatch.llm.positive_unlabelled import estimate_prior, fit_non_negative_pu
from wearwatch.llm.quality import QualityModel, extract_features
from wearwatch.llm.text_features import FEATURES, features


def generate_low_quality_text(seed):
    """Generate synthetic low-quality text that is symbol-heavy, all caps or repetitive."""
    words = generate_text(seed, 150).split()
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:3] * 50)][
        seed % 3
    ]


def fit_quality_model(docs_df, trusted_ids, **fit_kwargs):
    trusted_df = make_documents_df(
        docs_df.sparkSession, [(doc_id, None) for doc_id in trusted_ids]
    )
    return QualityModel.fit(
        docs_df.withColumn("features", extract_features("text")),
        trusted_df,
        **fit_kwargs,
    )


def test_features_are_ratios_over_full_text():
    actual = dict(zip(FEATURES, features(pa.array([None, "Go go GO ## 7\n"]))[1] ** 2))
    expected = {
        "capitals": 3 / 14,
        "symbols": 2 / 14,
        "letterless_words": 0.4,
        "commonest_word": 0.6,
        "repeated_words": 0.4,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_prior_is_estimated_from_upper_tail_ratio():
    assert estimate_prior(
        np.array([0, 0, 500, 500]), np.array([2_000, 1_000, 3_500, 3_500])
    ) == pytest.approx(0.7)


def test_negative_class_risk_stays_non_negative():
    rng = np.random.default_rng(0)
    positives = rng.standard_t(3, (30, 200))
    unlabelled = rng.standard_t(3, (300, 200))
    scorer = fit_non_negative_pu(positives, unlabelled, 0.8, 0)
    assert scorer(unlabelled).mean() - 0.8 * scorer(positives).mean() > -0.02


@pytest.mark.parametrize("n_junk", [60, 600])
def test_rejects_low_quality_text_as_minority_or_majority_class(spark, n_junk):
    rows = [(i, generate_text(i, 100 + i % 200)) for i in range(400)] + [
        (i, generate_low_quality_text(i)) for i in range(400, 400 + n_junk)
    ]
    model = fit_quality_model(
        make_documents_df(spark, rows), range(0, 400, 2), sample_size=450
    )
    assert model.prior == pytest.approx(400 / len(rows), abs=0.06)
    held_out_rows = [
        (i, generate_text(-i, 150) if i < 100 else generate_low_quality_text(-i))
        for i in range(1, 200)
    ]
    noisy_suffix_row = (200, generate_text(1, 300) + " ## $$" * 2_000)
    accepted_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            model.accepted(
                make_documents_df(spark, [*held_out_rows, noisy_suffix_row])
            ),
            "doc_id",
        )
    ]
    assert len(accepted_ids) >= 95 and max(accepted_ids) < 100


def test_save_and_load_preserves_scores(spark, tmp_path):
    docs_df = make_documents_df(
        spark,
        [
            (i, generate_text(i, 100) if i % 4 else generate_low_quality_text(i))
            for i in range(200)
        ],
    )
    model = fit_quality_model(docs_df, range(1, 200, 2))
    model.save(spark, str(tmp_path / "model"))
    loaded_model = QualityModel.load(spark, str(tmp_path / "model"))
    scores = collect_sorted_rows(
        docs_df.select(model.score("text"), loaded_model.score("text").alias("again"))
    )
    assert (
        loaded_model.prior == model.prior
        and len(set(scores)) > 1
        and all(original == reloaded for original, reloaded in scores)
    )


def test_scores_all_edge_case_rows(spark):
    docs_df = add_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    model = fit_quality_model(docs_df, [5, 5, 6, None, 99])
    scores = collect_sorted_rows(docs_df.select("doc_id", model.score("text")))
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2]
    accepted_df = model.accepted(docs_df)
    assert accepted_df.columns == docs_df.columns and accepted_df.count() == sum(
        score >= 0.5 for _, score in scores
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_accepts_all_rows_when_no_documents_are_trusted(spark, rows):
    docs_df = make_documents_df(spark, rows)
    assert fit_quality_model(docs_df, []).accepted(docs_df).count() == len(rows)


def test_quality_scores_query_is_accurate_on_held_out_labels_without_leakage(
    spark, sample_data, tmp_path
):
    labels = pq.read_table(f"{sample_data}/labels.parquet").to_pandas()
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    result_df = queries.quality_scores(spark, sample_data)
    predictions = labels.merge(result_df.toPandas(), how="left")
    assert predictions.held_out.tolist() == is_held_out.tolist()
    assert (predictions.predicted == predictions.quality)[is_held_out].groupby(
        predictions.quality
    ).mean().min() >= 0.9

    trusted_labels = pa.table(
        labels[~is_held_out & (labels.quality == 1)].reset_index(drop=True)
    )
    trusted_only_dir = write_tables(
        tmp_path,
        labels=trusted_labels,
        documents=pq.read_table(f"{sample_data}/documents.parquet"),
    )
    assert_tables_equal(queries.quality_scores(spark, trusted_only_dir), result_df)
