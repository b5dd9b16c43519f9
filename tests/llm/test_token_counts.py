"""Tests that incremental token totals match a full recount and that batch commits are idempotent."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    tokenize_to_bytes,
    add_conflicting_columns,
)
from wearwatch.llm import queries
from wearwatch.llm.token_counts import (
    TokenLedger,
    delete_delta,
    insert_delta,
    update_delta,
    count_tokens,
)
from wearwatch.sources.files import OwnFolder
from wearwatch.sources.tables import create_small_dataframe


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


@pytest.fixture
def counts(spark):
    return lambda rows: create_small_dataframe(
        spark,
        rows,
        "source string, lang string, tokenizer_version string, n_tokens long",
    )


def compute_expected_totals(rows):
    groups = defaultdict(list)
    for *group_key, n_tokens in rows:
        groups[tuple(group_key)].append(n_tokens or 0)
    return sort_rows(
        (*group_key, len(token_counts), token_counts.count(0), sum(token_counts))
        for group_key, token_counts in groups.items()
    )


def test_totals_match_full_recount_after_inserts_deletes_and_updates(ledger, counts):
    rng = random.Random(3)
    corpus = []
    expected_by_version = []

    def generate_rows(n_rows):
        column_values = (
            ("a", "b", None),
            ("en", None),
            ("v1", "v2"),
            (None, 0, 5, 2**40),
        )
        return [tuple(map(rng.choice, column_values)) for _ in range(n_rows)]

    for batch_id in range(3):
        deleted = corpus[:8]
        before_update = corpus[8:14]
        inserted = generate_rows(20)
        after_update = generate_rows(len(before_update))
        assert ledger.commit(
            batch_id,
            insert_delta(counts(inserted)),
            delete_delta(counts(deleted)),
            update_delta(counts(before_update), counts(after_update)),
        )
        corpus = corpus[14:] + after_update + inserted
        expected_by_version.append(compute_expected_totals(corpus))
    assert [
        collect_sorted_rows(ledger.totals(version)) for version in range(3)
    ] == expected_by_version
    assert not ledger.commit(0, insert_delta(counts(generate_rows(5))))
    assert collect_sorted_rows(ledger.totals()) == expected_by_version[-1]
    assert (
        ledger.commit("purge", delete_delta(counts(corpus)))
        and ledger.totals().isEmpty()
    )


def test_failed_commit_is_atomic_and_retryable(ledger, counts, monkeypatch):
    def failing_rename(folder, target):
        raise OSError("made-up crash")

    delta = insert_delta(counts([("a", "en", "v1", 4)]))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(OwnFolder, "rename", failing_rename)
        patch.setattr(OwnFolder, "remove", lambda folder: None)
        ledger.commit("load", delta)
    assert ledger.totals().isEmpty()
    assert [ledger.commit("load", delta) for _ in range(2)] == [True, False]
    assert collect_sorted_rows(ledger.totals()) == [("a", "en", "v1", 1, 0, 4)]
    with pytest.raises(ValueError, match="never added"):
        ledger.commit("wrong", delete_delta(counts([("a", "en", "v1", 3)])))
    assert collect_sorted_rows(ledger.batches()) == [("load", 0)]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_every_row_is_counted(spark, ledger, rows):
    token_columns = {
        "n_tokens": count_tokens(spark, "text", queries.get_tokenizer_path()),
        "tokenizer_version": F.lit("v"),
    }
    ledger.commit(
        1,
        insert_delta(
            add_conflicting_columns(make_documents_df(spark, rows)).withColumns(
                {**token_columns, "n_empty": F.lit(9)}
            )
        ),
    )
    assert collect_sorted_rows(ledger.totals()) == compute_expected_totals(
        (source, lang, "v", len(tokenize_to_bytes(text)) // 4)
        for _, text, lang, source in rows
    )


def test_token_totals_query_matches_full_recount(spark, small_data):
    rows = collect_sorted_rows(
        queries.read_documents(spark, small_data), "source", "lang", "text"
    )
    expected = compute_expected_totals(
        (source, lang, queries.TOKENIZER, len(tokenize_to_bytes(text)) // 4)
        for source, lang, text in rows
    )
    assert collect_sorted_rows(queries.token_totals(spark, small_data)) == expected
