"""A fake of Spark's Kafka connector that uses the same schema and stores each topic in a file.

It verifies the options and columns that the library passes, but not behaviour against a real broker.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

_KAFKA_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def register_fake_kafka(spark: SparkSession, topics_dir: Path) -> str:
    """Register the fake data source and return its format name.

    The classes are defined locally so that they are pickled by value and shipped with tasks.
    """

    class TopicFile:
        def __init__(self, options, topic_option: str):
            self.options = dict(options)
            self.file = (
                topics_dir
                / f"{options['kafka.bootstrap.servers']}-{options[topic_option]}"
            )

        def records(self) -> list[tuple]:
            return pickle.loads(self.file.read_bytes()) if self.file.exists() else []

    class FakeKafkaReader(TopicFile, DataSourceReader):
        def read(self, partition):
            return iter(self.records())

    class FakeKafkaStreamReader(TopicFile, SimpleDataSourceStreamReader):
        def initialOffset(self):
            assert self.options["failondataloss"] == "false"
            return {
                "offset": {"earliest": 0, "latest": len(self.records())}[
                    self.options["startingoffsets"]
                ]
            }

        def read(self, start):
            records = self.records()
            return iter(records[start["offset"] :]), {"offset": len(records)}

        def readBetweenOffsets(self, start, end):
            return iter(self.records()[start["offset"] : end["offset"]])

    @dataclass
    class FakeKafkaCommitMessage(WriterCommitMessage):
        records: list[tuple]

    class FakeKafkaWriter(TopicFile, DataSourceWriter):
        def write(self, rows):
            return FakeKafkaCommitMessage(
                [(bytes(row["key"]), bytes(row["value"])) for row in rows]
            )

        def commit(self, messages, *_):
            records = self.records()
            for key, value in (
                record for message in messages for record in message.records
            ):
                records.append(
                    (
                        key,
                        value,
                        self.options["topic"],
                        0,
                        len(records),
                        datetime.now(timezone.utc),
                        0,
                    )
                )
            self.file.write_bytes(pickle.dumps(records))

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "fake_kafka"

        def schema(self):
            return _KAFKA_SCHEMA

        def reader(self, schema):
            return FakeKafkaReader(self.options, "subscribe")

        def simpleStreamReader(self, schema):
            return FakeKafkaStreamReader(self.options, "subscribe")

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(self.options, "topic")

    spark.dataSource.register(FakeKafkaDataSource)
    return FakeKafkaDataSource.name()
