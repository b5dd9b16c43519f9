"""Builders for small test corpora. All words, people and numbers in them are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.builders import make_table
from wearwatch.llm import queries

DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
EMBEDDINGS_SCHEMA = pa.schema(
    [("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))]
)

# Column names that could collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "node",
        "component",
        "count",
        "copies",
        "size",
        "target",
        "rank",
        "draw",
        "stratum",
        "grade",
    ),
    *(
        "spans",
        "clean",
        "score",
        "features",
        "start",
        "ids",
        "doc",
        "content",
        "vector",
        "bucket",
        "origin",
        "a.b",
    ),
)

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouäé"
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences with a mix of frequent and rare synthetic words."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 1, 2, 3, 4))))
        starts_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.capitalize() if starts_sentence else word)
            + rng.choices(("", ",", "."), (17, 1, 2))[0]
        )
    return " ".join(words)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty, blank and very long text, duplicate rows and ids, and int64 limits."""
    return [
        (1, None, None, None),
        (2, "", "en", "a"),
        (3, " \n\t ", "en", "a"),
        (4, generate_text(4, 30_000), "de", "b"),
        (5, generate_text(5, 80), "en", "a"),
        (5, generate_text(5, 80), "en", "a"),
        (6, generate_text(6, 70), "en", None),
        (6, generate_text(7, 60), None, "b"),
        (None, generate_text(8, 50), "en", "a"),
        (None, None, None, None),
        (-(2**63), "İstanbul J̌ ΣΑΣ 泵 👩‍🔧 \x00 <|endoftext|> it's", "tr", "ü"),
        (2**63 - 1, "x", "en", ""),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame of up to three partitions from rows of id, text and optionally language and source."""
    table = make_table(((*row, "en", "web")[:4] for row in rows), DOCUMENTS_SCHEMA)
    return (
        spark.createDataFrame(table)
        .withColumn("n_chars", F.length("text").cast("long"))
        .coalesce(3)
    )


def make_embeddings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_table(rows, EMBEDDINGS_SCHEMA)).coalesce(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_edge_case_vectors() -> list[tuple]:
    """Return edge-case embedding rows, of which only ids 1 to 4 are comparable.

    Vectors 1 and 2 are equal and 3 is parallel to them. No other vector has the same dimension as 16.
    """
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [-float("inf"), 1.0],
    ]
    comparable_rows = [
        (1, [3.0, 4.0]),
        (2, [3.0, 4.0]),
        (2, [3.0, 4.0]),
        (3, [6.0, 8.0]),
        (4, None),
        (4, [-3.0, 4.0]),
    ]
    return [
        *comparable_rows,
        (None, [3.0, 4.0]),
        *enumerate(invalid_vectors, start=10),
        (16, [3.0, 4.0, 0.0]),
    ]


def tokenize_to_bytes(text: str | None, *suffix_ids: int) -> bytes:
    """Encode text directly with the production tokenizer, append `suffix_ids` and return the ids as uint32 bytes."""
    return np.array(
        [*_tokenizer().encode(text or "", add_special_tokens=False).ids, *suffix_ids],
        "<u4",
    ).tobytes()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def compute_expected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest id in its connected component, computed by merging sets."""
    components = {node_id: {node_id} for node_id in node_ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node_id: min(component) for node_id, component in components.items()}


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(queries.get_tokenizer_path())
