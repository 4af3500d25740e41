"""Ingestion monitoring: schema drift, delivery lag, clock offsets and table reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldlane.functions.clock import SECONDS_PER_HOUR, seconds_between, utc_date
from coldlane.functions.readings import VALUE_COLUMNS, KEY_COLUMNS
from coldlane.functions.strict_json import key_types
from coldlane.operators.sequences import exact_median
from coldlane.schemas import READINGS
from coldlane.session import checkpoint
from coldlane.sources.codec import decode_messages, payload_text, with_json_fields


def message_schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages per day, JSON key and type, including expected keys that are missing."""
    missing_markers = F.array(
        *(
            F.struct(F.lit(name).alias("field"), F.lit("missing").alias("json_type"))
            for name in READINGS.names
        )
    )
    # There are few distinct schemas, so aggregate by schema before exploding into keys.
    schema_counts = (
        with_json_fields(messages, payload_text())
        .where(F.isnotnull("fields"))
        .groupBy(
            utc_date("arrived_at").alias("arrival_date"),
            key_types(payload_text()).alias("keys"),
        )
        .count()
        .withColumn("keys", F.concat(F.reverse("keys"), missing_markers))
    )

    def is_first_occurrence(key: Column, index: Column) -> Column:
        """Match a key's last value (first after reversal), or its `missing` marker if absent."""
        return F.array_position("keys.field", key["field"]) == index + 1

    field_counts = (
        schema_counts.select(
            "arrival_date", "count", F.inline(F.filter("keys", is_first_occurrence))
        )
        .withColumn("expected", F.col("field").isin(READINGS.names))
        .groupBy("arrival_date", "field", "json_type", "expected")
        .agg(F.sum("count").alias("messages"))
    )
    # Every message has exactly one type per expected key, so any such key gives the daily total.
    first_field_count = F.when(F.col("field") == READINGS.names[0], F.col("messages"))
    daily_total = F.sum(first_field_count).over(Window.partitionBy("arrival_date"))
    return field_counts.withColumn("share", F.col("messages") / daily_total)


def topic_lag_report(
    messages: DataFrame,
    sender_zone: str = "UTC",
    late_seconds: float = SECONDS_PER_HOUR,
) -> DataFrame:
    """Report message volume, offset gaps and delivery lag per topic partition and day.

    A message that arrives before its event timestamp indicates clock skew on the sender.
    """
    group_cols = ["topic_partition", "arrival_date"]
    lag = F.col("lag")
    lags = checkpoint(
        decode_messages(messages, sender_zone).select(
            "topic_partition",
            "message_offset",
            utc_date("arrived_at").alias("arrival_date"),
            seconds_between("timestamp", "arrived_at").alias("lag"),
        )
    )
    offset_span = F.max("message_offset") - F.min("message_offset") + 1
    stats = lags.groupBy(*group_cols).agg(
        F.count("*").alias("messages"),
        (offset_span - F.count("*")).alias("skipped_offsets"),
        F.count_if(lag.isNull()).alias("untimed_messages"),
        F.count_if(lag > late_seconds).alias("late_messages"),
        F.count_if(lag < 0).alias("early_messages"),
        F.max(lag).alias("max_lag_seconds"),
    )
    return stats.join(exact_median(lags, group_cols, lag), group_cols, "left").select(
        *stats.drop("max_lag_seconds").columns,
        F.col("median").alias("median_lag_seconds"),
        "max_lag_seconds",
    )


def sender_clock_offsets(messages: DataFrame) -> DataFrame:
    """Estimate each device's UTC offset, which gives the time zone for ingesting its readings.

    The estimate is the median of event time minus arrival time, which is robust to late and
    resent messages. It is rounded to the nearest 15 minutes to match real time zones. Every
    sender is listed with its count of timestamped `messages`; the estimate is null if that is 0.
    """
    offset = seconds_between("arrived_at", "timestamp").alias("lead")
    offsets = checkpoint(decode_messages(messages).select("container_id", offset))
    offsets = offsets.dropna(subset="container_id")
    senders = offsets.groupBy("container_id").agg(F.count("lead").alias("messages"))
    quarter_hours = F.round(F.col("median") / (SECONDS_PER_HOUR / 4))
    return (
        senders.join(
            exact_median(offsets, ["container_id"], "lead"), "container_id", "left"
        )
        .withColumn("clock_offset_hours", quarter_hours / 4)
        .withColumnRenamed("median", "median_lead_seconds")
    )


def reconcile_raw_tables(raw: DataFrame, live: DataFrame) -> DataFrame:
    """Count missing, duplicate and conflicting readings per day across two consumers of a topic."""
    combined = raw.withColumn("is_raw", F.lit(True)).unionByName(
        live.withColumn("is_raw", F.lit(False))
    )
    values = F.struct(*VALUE_COLUMNS)
    key_stats = combined.groupBy(*KEY_COLUMNS).agg(
        F.count_if("is_raw").alias("raw"),
        F.count_if(~F.col("is_raw")).alias("live"),
        (F.min(values) != F.max(values)).alias("varies"),
    )
    in_raw = F.col("raw") > 0
    in_live = F.col("live") > 0
    return key_stats.groupBy(utc_date("timestamp").alias("reading_date")).agg(
        F.count_if(in_raw & in_live).alias("in_both"),
        F.count_if(~in_live).alias("only_raw"),
        F.count_if(~in_raw).alias("only_live"),
        F.count_if(in_raw & in_live & F.col("varies")).alias("conflicting"),
        (F.sum("raw") - F.count_if(in_raw)).alias("raw_repeats"),
        (F.sum("live") - F.count_if(in_live)).alias("live_repeats"),
    )
