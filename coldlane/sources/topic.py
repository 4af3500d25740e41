"""Kafka source and sink for readings. The cluster must have the `spark-sql-kafka-0-10` package."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coldlane.schemas import MESSAGES
from coldlane.sources.codec import encode_readings
from coldlane.sources.dataset import stream_table

# A larger partition backlog is split across tasks, so a hot partition does not delay the batch.
MAX_MESSAGES_PER_TASK = 500_000

# A larger total backlog is processed in multiple micro-batches.
MAX_MESSAGES_PER_BATCH = 20_000_000


@dataclass(frozen=True)
class Topic:
    """Kafka topic config. `options` go to the connector, e.g. security, `maxOffsetsPerTrigger`."""

    servers: str
    name: str = "sensor_data"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self) -> dict[str, str]:
        """Return options to read from the earliest offset, unless resuming from a checkpoint."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": str(MAX_MESSAGES_PER_TASK),
            "maxOffsetsPerTrigger": str(MAX_MESSAGES_PER_BATCH),
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        """Return options to publish to the topic."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }


def as_messages(records: DataFrame) -> DataFrame:
    """Map Kafka records to the message schema used by all ingest jobs."""
    return records.select(
        F.col("offset").alias("message_offset"),
        F.col("partition").cast("long").alias("topic_partition"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").alias("payload"),
    )


def read_topic(
    spark: SparkSession, source: Topic | str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream messages from a Kafka topic, or from a Parquet table if `source` is a path."""
    if isinstance(source, str):
        return stream_table(spark, source, MESSAGES, files_per_batch)
    return as_messages(
        spark.readStream.format("kafka").options(**source.source_options()).load()
    )


def topic_writer(readings: DataFrame, target: Topic | str) -> DataStreamWriter:
    """Build a stream writer of unkeyed JSON messages to a topic, or JSON Lines to a directory."""
    writer = encode_readings(readings).writeStream
    if isinstance(target, str):
        return writer.format("text").option("path", target)
    return writer.format("kafka").options(**target.sink_options())


def write_topic(readings: DataFrame, target: Topic | str) -> None:
    """Write readings as a batch to a Kafka topic, or to a directory if `target` is a path."""
    writer = encode_readings(readings).write.mode("append")
    if isinstance(target, str):
        writer.text(target)
    else:
        writer.format("kafka").options(**target.sink_options()).save()
