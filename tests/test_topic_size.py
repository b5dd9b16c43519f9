"""Tests for the on-disk size of stored topics."""

from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from wearwatch.operators.messages import machine_key, reading_payload
from wearwatch.sources import files
from wearwatch.sources.topics import StoredTopic


def test_stored_messages_round_trip_and_use_less_space_than_default_parquet(
    spark, tmp_path
):
    # The readings are synthetic test data.
    sensors_expr = "transform(sequence(1, 50), n -> double(100 * n + hash(id, n) % 100) / 100) AS sensors"
    readings_df = spark.range(3_000, numPartitions=1).selectExpr(
        "'a' AS mid", "id AS seq_id", "'' AS ts_text", sensors_expr
    )
    position_cols = F.lit(0).cast("bigint").alias("partition_id"), F.col(
        "seq_id"
    ).alias("msg_offset")
    record_ts_col = F.timestamp_seconds("seq_id").alias("record_ts")
    messages_df = readings_df.select(
        *position_cols, record_ts_col, machine_key(), reading_payload()
    )
    baseline_topic, batch_topic, streaming_topic = (
        StoredTopic(str(tmp_path / name)) for name in ("plain", "delivered", "streamed")
    )
    messages_df.write.parquet(baseline_topic.path)
    batch_topic.deliver(messages_df)
    streaming_topic.send_batch(messages_df, 0)
    for topic in (batch_topic, streaming_topic):
        assert collect_sorted_rows(topic.read(spark)) == collect_sorted_rows(
            messages_df
        )
        assert files.total_bytes(spark, topic.path) < 0.7 * files.total_bytes(
            spark, baseline_topic.path
        )
