"""Queries that ingest from, publish to and monitor the readings topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldlane.operators import delivery
from coldlane.operators.arbitrage import HEADLINE_COLUMNS
from coldlane.plans.jobs import run_flow
from coldlane.schemas import READINGS
from coldlane.session import work_folder
from coldlane.sources.codec import decode_json, decode_messages, rejections
from coldlane.sources.dataset import Dataset
from coldlane.sources.tables import materialize
from coldlane.streaming.ingest import Deduplicate, Ingest, Replay, publish_stream


def resumable_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic's readings into a new live raw table, and return that table."""
    job = Ingest(spark, work_folder(spark), "raw_sensor_data_live")
    return job.catch_up(Dataset(spark, data_dir).stream("sensor_messages"))


def replay_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole topic on top of the existing readings, and return the updated raw table."""
    data = Dataset(spark, data_dir)
    job = Replay(spark, work_folder(spark))
    job.readings.load_history(data.readings)
    return job.catch_up(data.stream("sensor_messages"))


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table of deduplicated readings."""
    job = Deduplicate(spark, work_folder(spark))
    return job.catch_up(Dataset(spark, data_dir).stream("sensor_messages"))


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the live readings as JSON, and return each payload with its decoded columns."""
    folder = work_folder(spark)
    stream = Dataset(spark, data_dir).stream("raw_sensor_data_live")
    publish_stream(
        stream, f"{folder}/topic", f"{folder}/checkpoint", every=None
    ).awaitTermination()
    published = spark.read.text(f"{folder}/topic").toDF("payload")
    return decode_json(published, F.col("payload")).select("payload", *READINGS.names)


def topic_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from ingestion to market recommendations, and return the summary columns."""
    data = Dataset(spark, data_dir)
    recommendations = run_flow(data.stream("sensor_messages"), data, work_folder(spark))
    return recommendations.select(*HEADLINE_COLUMNS)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected messages to a table, and return their topic positions and reasons."""
    rejected = rejections(
        decode_messages(Dataset(spark, data_dir).table("sensor_messages"))
    )
    return materialize(rejected, "rejected_messages", "table", work_folder(spark)).drop(
        "payload"
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payload keys and value types seen each day."""
    return delivery.message_schema_drift(
        Dataset(spark, data_dir).table("sensor_messages")
    )


def topic_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, offset gaps, lag and clock skew per topic partition and day."""
    return delivery.topic_lag_report(Dataset(spark, data_dir).table("sensor_messages"))


def sender_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's clock offset, in hours ahead of UTC, from message arrival times."""
    return delivery.sender_clock_offsets(
        Dataset(spark, data_dir).table("sensor_messages")
    )
