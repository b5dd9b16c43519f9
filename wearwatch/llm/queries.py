"""Queries that run each corpus operator with its production settings on a full table in a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality) and
`embeddings` (vec_id, embedding). Large outputs, such as token ids and texts, are reported as checksums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.llm import (
    frames,
    identifiers,
    mixing,
    packing,
    quality,
    token_counts,
    token_files,
    tokens,
)
from wearwatch.llm.embedding_dedup import find_near_duplicate_vectors
from wearwatch.llm.sanitising import Sanitiser
from wearwatch.llm.substring_dedup import SubstringDeduplicator
from wearwatch.llm.text_dedup import NearDuplicateDetector
from wearwatch.llm.vector_search import PostingIndex
from wearwatch.sources.scratch import create_scratch_path
from wearwatch.sources.tables import read_table, table_path

TOKENIZER = "word_bpe_49k"
TOKEN_FILE_EOD_ID = 1
SEQUENCE_EOD_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
QUERY_STRIDE = 100


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table."""
    return read_table(spark, table_path(data_dir, "documents"), spread_by=["doc_id"])


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `embeddings` table."""
    return read_table(spark, table_path(data_dir, "embeddings"))


def is_held_out() -> Column:
    """Return a predicate matching the third of documents whose labels are held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents that are labelled high quality and not held out."""
    labels = read_table(spark, table_path(data_dir, "labels"))
    return labels.filter((F.col("quality") == 1) & ~is_held_out()).select("doc_id")


def get_tokenizer_path() -> str:
    """Return the path of the production tokenizer under TOKENIZER_DIR."""
    return tokens.tokenizer_path(f"{TOKENIZER}.json")


def build_mixer() -> mixing.SourceMixer:
    """Build the production mixer, with a word budget equal to the corpus size and up to three copies per document."""
    return mixing.SourceMixer(mixing.round_robin_weights(*SOURCE_WEIGHTS))


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    output_dir = create_scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_documents(spark, data_dir),
        get_tokenizer_path(),
        output_dir,
        TOKEN_FILE_EOD_ID,
    )
    documents = token_files.read_token_files(spark, output_dir)
    return documents.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    allocated = build_mixer().allocate(read_documents(spark, data_dir))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return allocated.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
        "inclusion",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return the position of each piece."""
    return summarise_pieces(
        packing.pack_documents(
            read_documents(spark, data_dir), get_tokenizer_path(), SEQUENCE_EOD_ID
        )
    )


def summarise_pieces(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each packed piece's metadata and a checksum of its token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )


def counted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus with `n_tokens` and `tokenizer_version` columns for the production tokenizer."""
    n_tokens = token_counts.count_tokens(spark, "text", get_tokenizer_path())
    return read_documents(spark, data_dir).withColumns(
        {"tokenizer_version": F.lit(TOKENIZER), "n_tokens": n_tokens}
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new ledger and return its document and token counts by source, language and tokenizer version."""
    ledger = token_counts.TokenLedger(spark, create_scratch_path(spark, "ledger"))
    ledger.commit("load", token_counts.insert_delta(counted_documents(spark, data_dir)))
    return ledger.totals()


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges at cosine similarity >= 0.95, its connected component and whether it is kept."""
    return find_near_duplicate_vectors(read_embeddings(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of every hundredth vector."""
    index = PostingIndex.build(read_embeddings(spark, data_dir))
    return index.search(
        index.vectors.usable.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (five-word shingles, 0.8 similarity) and whether it is kept."""
    return NearDuplicateDetector().classes(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted class, with the estimated class prior."""
    features_df = frames.materialize_to_storage(
        read_documents(spark, data_dir).select(
            "doc_id", quality.extract_features("text").alias("features")
        )
    )
    model = quality.QualityModel.fit(features_df, read_trusted_ids(spark, data_dir))
    scored = features_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.score_features("features").alias("score"),
    )
    predicted = (F.col("score") >= quality.ACCEPT_THRESHOLD).cast("int")
    return scored.withColumns({"predicted": predicted, "prior": F.lit(model.prior)})


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 200-byte substrings, and checksum the remaining bytes."""
    return (
        SubstringDeduplicator()
        .remove(read_documents(spark, data_dir))
        .select(
            "doc_id",
            "n_bytes",
            F.aggregate(
                "spans",
                F.lit(0).cast("long"),
                lambda acc, span: acc + span["end"] - span["start"],
            ).alias("n_removed"),
            F.size("spans").cast("long").alias("n_spans"),
            F.sha2("kept", 256).alias("kept_sha256"),
        )
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a checksum of the PII spans, and all spans to be sanitised."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return (
        Sanitiser()
        .sanitise(read_documents(spark, data_dir).select("doc_id", "text"))
        .select(
            "row.doc_id",
            *(
                F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
                for kind in identifiers.PII_KINDS
            ),
            F.sha2(format_spans(filter_spans(*identifiers.PII_KINDS)), 256).alias(
                "base_sha256"
            ),
            format_spans("spans").alias("spans"),
        )
    )
