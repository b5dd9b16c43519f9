"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage except
the last preserves the schema of the `documents` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.llm import packing, quality, queries
from wearwatch.llm.sanitising import Sanitiser
from wearwatch.llm.text_dedup import NearDuplicateDetector
from wearwatch.sources.scratch import create_scratch_path, scratch_scope
from wearwatch.sources.tables import write_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the trusted documents in `sf_dir` and filter out low-quality documents."""
    features_df = docs.select(
        "doc_id", quality.extract_features("text").alias("features")
    )
    return quality.QualityModel.fit(
        features_df, queries.read_trusted_ids(spark, sf_dir)
    ).accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact or near duplicates, and one row per `doc_id`."""
    return NearDuplicateDetector().keep_one(docs)


def sanitise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact personal identifiers and terms that reveal them, then recompute `n_chars` (null for null text)."""
    return Sanitiser().redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their `doc_id`."""
    return queries.build_mixer().mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, returning the pieces with their token `ids`.

    Use `packing.assemble_sequences` to concatenate and pad the pieces.
    """
    pieces_df = packing.pack_documents(
        docs, queries.get_tokenizer_path(), queries.SEQUENCE_EOD_ID
    )
    return queries.summarise_pieces(pieces_df, "ids")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", sanitise_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output to shared scratch storage."""
    docs = queries.read_documents(spark, sf_dir)
    for stage_name, stage in STAGES:
        output_path = create_scratch_path(spark, stage_name)
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), output_path)
    return docs
