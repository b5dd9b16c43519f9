"""Test that each stage's output feeds the next stage. The corrupted text and email address are synthetic."""

import zlib
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.builders import write_tables
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    tokenize_to_bytes,
    add_conflicting_columns,
)
from wearwatch.sources.tables import write_table


def make_quality_labels(doc_ids):
    return pa.table(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "quality": pa.array([1] * len(doc_ids), pa.int32()),
        }
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 200), "en", "ab"[n % 4 > 0]) for n in range(100, 300)
    ]
    dirty_rows = [
        (300, " | ".join(generate_text(300, 200).split()), "en", "a"),
        (301, replace_random_words(generate_text(100, 200), 0, 1), "en", "a"),
        (302, generate_text(101, 200), "en", "a"),
        (303, f"{generate_text(303, 200)} ann@example.com", "en", "a"),
    ]
    data_dir = write_tables(
        tmp_path / "data", labels=make_quality_labels([*range(100, 280), 301, 303])
    )
    stage_dfs = [
        add_conflicting_columns(
            make_documents_df(spark, make_edge_case_rows() + clean_rows + dirty_rows)
        )
    ]
    for stage_name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            write_table(
                stage(spark, stage_dfs[-1], data_dir), str(tmp_path / stage_name)
            )
        )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    accepted, deduplicated, sanitised, mixed = (
        collect_sorted_rows(df, "doc_id", "text", "n_chars", "source")
        for df in stage_dfs[1:-1]
    )
    assert [row[0] for row in accepted if row[0] in range(300, 304)] == [301, 302, 303]
    assert [row for row in deduplicated if row[0] in range(100, 303)] == [
        row for row in accepted if row[0] in range(100, 300)
    ]
    redacted_text = f"{generate_text(303, 200)} [EMAIL]"
    assert (
        set(sanitised) - set(deduplicated)
        == {(303, redacted_text, len(redacted_text), "a")}
        and len(sanitised) == len(deduplicated) > 195
    )
    source_counts = Counter(source for *_, source in mixed)
    assert set(mixed) < set(sanitised) and source_counts["a"] > source_counts["b"]
    token_counts = Counter()
    for doc_id, length, checksum, token_bytes in collect_sorted_rows(
        stage_dfs[-1], "doc_id", "length", "ids_crc32", "ids"
    ):
        assert checksum == zlib.crc32(token_bytes)
        token_counts[doc_id] += length
    assert token_counts == sum(
        (
            Counter({doc_id: len(tokenize_to_bytes(text, 2)) // 4})
            for doc_id, text, *_ in mixed
        ),
        Counter(),
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(2, "b a"), (1, "B a")], [(1, tokenize_to_bytes("b a", 2))])],
)
def test_pipeline_runs_end_to_end_without_labels(spark, tmp_path, rows, expected):
    data_dir = write_tables(
        tmp_path,
        documents=make_documents_df(spark, rows).toArrow(),
        labels=make_quality_labels([]),
    )
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, data_dir), "doc_id", "ids")
        == expected
    )
