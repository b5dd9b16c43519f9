"""Run the full pipeline in one application: audit and scorer on sensor topics, monitor on prediction topics."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wearwatch.models.scoring import Models
from wearwatch.sources.topics import Topic
from wearwatch.streaming.monitor import FleetTables, start_monitor
from wearwatch.streaming.running import CATCH_UP, LIVE, Trigger, await_queries
from wearwatch.streaming.scorer import read_audit, start_audit, start_scorer


@dataclass(frozen=True)
class FleetService:
    """A streaming service defined by its topics, which may be on different clusters, and output and checkpoint paths.

    There can be several sensor topics, such as one for live data and one for backfills. The monitor
    also consumes `other_predictions`, the topics written by other scorers.
    """

    sensors: Sequence[Topic]
    predictions: Topic
    output: str
    checkpoint: str
    other_predictions: Sequence[Topic] = ()

    def starting_at(self, starting_offsets: str, spark: SparkSession) -> FleetService:
        """Return a copy with all topics starting at 'earliest' or 'latest', unless the service has run before."""

        def with_starting_offsets(*topics: Topic) -> list[Topic]:
            return [
                topic.starting_at(starting_offsets, spark, self.checkpoint)
                for topic in topics
            ]

        prediction_topic, *other_topics = with_starting_offsets(
            self.predictions, *self.other_predictions
        )
        return replace(
            self,
            sensors=with_starting_offsets(*self.sensors),
            predictions=prediction_topic,
            other_predictions=other_topics,
        )

    def run(self, spark: SparkSession, models: Models, trigger: Trigger = LIVE) -> None:
        """Run until a query fails or, with `CATCH_UP`, until the monitor has processed all available data."""
        with self.running(spark, models, trigger) as queries:
            await_queries(*queries)

    @contextmanager
    def running(
        self, spark: SparkSession, models: Models, trigger: Trigger = LIVE
    ) -> Iterator[list[StreamingQuery]]:
        """Start and yield the audit, scorer and monitor queries, in that order, and stop them on exit."""
        messages = _union_topic_streams(spark, self.sensors)
        queries = []
        try:
            queries.append(
                start_audit(
                    messages,
                    f"{self.output}/audit",
                    f"{self.checkpoint}/audit",
                    trigger,
                )
            )
            queries.append(
                start_scorer(
                    messages,
                    models,
                    self.predictions,
                    f"{self.checkpoint}/scorer",
                    trigger,
                )
            )
            if trigger == CATCH_UP:
                await_queries(*queries)
            predictions = _union_topic_streams(
                spark, [self.predictions, *self.other_predictions]
            )
            queries.append(
                start_monitor(
                    predictions, self.output, f"{self.checkpoint}/monitor", trigger
                )
            )
            yield queries
        finally:
            for query in queries:
                query.stop()

    def machine_report(self, spark: SparkSession) -> DataFrame:
        """Return each machine's audited message count, monitored prediction count and health, for reconciliation."""
        audit_counts = (
            read_audit(spark, f"{self.output}/audit")
            .groupBy(F.trim("mid").alias("mid"))
            .agg(F.count("*").alias("audited_messages"))
            .filter(F.col("mid") != "")
        )
        return audit_counts.join(
            FleetTables(spark, self.output).machines(), "mid", "full"
        ).select(
            "mid",
            F.zeroifnull("audited_messages").alias("audited_messages"),
            F.zeroifnull("messages").alias("monitored_predictions"),
            "rul",
            "status",
        )


def _union_topic_streams(spark: SparkSession, topics: Sequence[Topic]) -> DataFrame:
    return reduce(DataFrame.union, (topic.read_stream(spark) for topic in topics))
