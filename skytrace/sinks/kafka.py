"""Publish JSON messages to the position topic (needs the spark-sql-kafka connector)."""

from __future__ import annotations

from pyspark.sql import DataFrame


def kafka_publish(messages: DataFrame, brokers: str, topic: str) -> None:
    """Write each row's `value` as one unkeyed message (batch)."""
    messages.select("value").write.format("kafka").option("kafka.bootstrap.servers", brokers).option(
        "topic", topic
    ).save()


def kafka_publish_stream(messages: DataFrame, brokers: str, topic: str, checkpoint: str, trigger: str | None = None):
    """Publish a stream of messages; returns the StreamingQuery.

    Without a `trigger` interval it publishes what has landed and ends.
    """
    return (
        messages.select("value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .trigger(**({"processingTime": trigger} if trigger else {"availableNow": True}))
        .start()
    )
