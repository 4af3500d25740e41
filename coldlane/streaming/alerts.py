"""Streaming alerts for high temperatures, excursions, unrecovered anomalies and silent devices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldlane.functions.clock import (
    MICROS_PER_HOUR,
    hours_between,
    seconds_between,
    utc_date,
)
from coldlane.functions.numeric import or_false
from coldlane.functions.readings import ALERT_THRESHOLD_C, is_alert
from coldlane.functions.spoilage import (
    is_out_of_band,
    is_too_warm,
    temperature_deviation,
)
from coldlane.operators.sequences import RunningAggregate, Sequences
from coldlane.operators.spoilage import attach_profile
from coldlane.operators.state import valid_readings
from coldlane.schemas import FLAG, INSTANT, INTEGER, NUMBER, TEXT, schema
from coldlane.session import checkpoint
from coldlane.sources.codec import decode_messages
from coldlane.sources.container_table import ContainerTable
from coldlane.sources.tables import (
    AppendTable,
    UpsertTable,
    cached,
    collect_distinct_days,
)
from coldlane.streaming.ingest import MessageJob
from coldlane.streaming.job import StreamJob

ALERTS = schema(
    topic_partition=INTEGER,
    message_offset=INTEGER,
    container_id=TEXT,
    commodity_type=TEXT,
    timestamp=INSTANT,
    temperature_c=NUMBER,
    price_per_kg=NUMBER,
    above_band=FLAG,
)

SESSIONS = schema(
    container_id=TEXT,
    start_ts=INSTANT,
    end_ts=INSTANT,
    readings=INTEGER,
    peak_deviation_c=NUMBER,
)

LAST_HEARD = schema(
    container_id=TEXT, last_heard_at=INSTANT, last_reading_ts=INSTANT, messages=INTEGER
)

MOMENTS = schema(container_id=TEXT, timestamp=INSTANT, flagged=FLAG, in_band=FLAG)

RECOVERIES = schema(
    container_id=TEXT, anomaly_ts=INSTANT, recovered_ts=INSTANT, recovery_minutes=NUMBER
)


class TemperatureAlerts(MessageJob):
    """Alerts on each high-temperature message, adding commodity price and an above-band flag."""

    name = "alerts"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        prices: DataFrame,
        profiles: DataFrame,
        threshold: float = ALERT_THRESHOLD_C,
        sender_zone: str = "UTC",
    ):
        super().__init__(spark, folder, sender_zone)
        self.prices = prices
        self.profiles = profiles
        self.threshold = threshold
        self.alerts = AppendTable(
            spark, self.table_path(), ALERTS, dated_by="timestamp"
        )

    def store_accepted(self, messages: DataFrame, batch: str) -> None:
        max_price = F.max("price_per_kg").alias("price_per_kg")
        alerts = (
            messages.where(is_alert("temperature_c", self.threshold))
            .join(
                self.prices.groupBy("commodity_type").agg(max_price),
                "commodity_type",
                "left",
            )
            .join(self.profiles, "commodity_type", "left")
            .withColumn("above_band", is_too_warm())
        )
        self.alerts.append(alerts, batch)

    def read(self) -> DataFrame:
        return self.alerts.read()


class ExcursionSessions(StreamJob):
    """Sessionizes each container's out-of-band readings instead of alerting on every reading.

    Spark's session windows emit a session only after the watermark closes it. This job exposes
    open sessions, and a late reading can still merge two existing sessions.
    """

    name = "excursion_sessions"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        profiles: DataFrame,
        max_pause_hours: float = 4,
    ):
        super().__init__(spark, folder)
        self.profiles = profiles
        self.max_pause_hours = max_pause_hours
        self.sessions = ContainerTable(spark, self.table_path(), SESSIONS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Convert each out-of-band reading to a single-reading session."""
        excursions = attach_profile(valid_readings(stream), self.profiles).where(
            is_out_of_band()
        )
        return excursions.select(
            "container_id",
            F.col("timestamp").alias("start_ts"),
            F.col("timestamp").alias("end_ts"),
            F.lit(1).cast(INTEGER).alias("readings"),
            temperature_deviation().alias("peak_deviation_c"),
        )

    def store(self, df: DataFrame, batch: str) -> None:
        # Readings in a time bucket as wide as the session gap always share a session. Aggregating
        # them first leaves the window a few rows per container per day, at any reporting rate.
        bucket = F.floor(
            F.unix_micros("start_ts") / (self.max_pause_hours * MICROS_PER_HOUR)
        )
        with cached(self._fuse(df.withColumn("session", bucket))) as updates:
            self.sessions.upsert(
                updates,
                lambda existing: self._chain(existing.unionByName(updates)),
                batch,
            )

    def read(self) -> DataFrame:
        return self.sessions.read()

    def _chain(self, partial_sessions: DataFrame) -> DataFrame:
        window = Window.partitionBy("container_id").orderBy("start_ts", "end_ts")
        prev_max_end = F.max("end_ts").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_same_session = or_false(
            hours_between(prev_max_end, "start_ts") <= self.max_pause_hours
        )
        sessionized = partial_sessions.withColumn("opens", ~is_same_session).withColumn(
            "session", F.count_if("opens").over(window)
        )
        return self._fuse(sessionized)

    @staticmethod
    def _fuse(partial_sessions: DataFrame) -> DataFrame:
        merged = partial_sessions.groupBy("container_id", "session").agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("readings").alias("readings"),
            F.max("peak_deviation_c").alias("peak_deviation_c"),
        )
        return merged.drop("session")


class SilentContainers(StreamJob):
    """Detects containers that have sent no messages for more than `max_silent_hours`.

    Inactivity is measured against the latest arrival time of any message, so a stalled job does
    not flag the whole fleet. The result is a view over a table of last-seen times per container;
    its null `container_id` row tracks the arrival time of messages without a container ID.
    """

    name = "last_heard"
    is_stateful = True
    reads_messages = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_silent_hours: float = 6,
        sender_zone: str = "UTC",
    ):
        super().__init__(spark, folder)
        self.max_silent_hours = max_silent_hours
        self.sender_zone = sender_zone
        self.last_heard = ContainerTable(spark, self.table_path(), LAST_HEARD)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            decode_messages(stream, self.sender_zone)
            .groupBy("container_id")
            .agg(
                F.max("arrived_at").alias("last_heard_at"),
                F.max("timestamp").alias("last_reading_ts"),
                F.count("*").alias("messages"),
            )
        )

    def store(self, df: DataFrame, batch: str) -> None:
        self.last_heard.upsert(df, lambda _: df, batch)

    def read(self) -> DataFrame:
        last_heard_df = self.last_heard.read()
        latest_arrival = self.last_heard.read().agg(F.max("last_heard_at")).scalar()
        return last_heard_df.select(
            "container_id",
            "last_heard_at",
            hours_between("last_heard_at", latest_arrival).alias("silent_hours"),
            "last_reading_ts",
            "messages",
        ).where(
            F.isnotnull("container_id")
            & (F.col("silent_hours") > self.max_silent_hours)
        )


class AnomalyRecovery(StreamJob):
    """Finds the first in-band reading up to `within_hours` after each flagged anomaly, if any.

    An anomaly can arrive later than its recovery, so flagged and in-band events are stored in a
    narrow table partitioned by day. Each batch looks up only its own containers, on the days
    around its readings.
    """

    name = "anomaly_recoveries"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        profiles: DataFrame,
        within_hours: float = 6,
    ):
        super().__init__(spark, folder)
        self.profiles = profiles
        self.within_hours = within_hours
        self.moments = AppendTable(
            spark, self.table_path("moments"), MOMENTS, dated_by="timestamp"
        )
        self.recoveries = UpsertTable(
            spark, self.table_path(), RECOVERIES, dated_by="anomaly_ts"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        enriched = valid_readings(stream).join(self.profiles, "commodity_type", "left")
        return enriched.select(
            "container_id",
            "timestamp",
            or_false("anomaly").alias("flagged"),
            or_false(~is_out_of_band()).alias("in_band"),
        ).where(F.col("flagged") | F.col("in_band"))

    def store(self, df: DataFrame, batch: str) -> None:
        max_offset = int(self.within_hours // 24) + 1
        day = utc_date("timestamp")
        day_range = F.array(
            *(F.date_add(day, offset) for offset in range(-max_offset, max_offset + 1))
        )
        with cached(df) as batch_df:
            self.moments.append(batch_df, batch)
            days = collect_distinct_days(
                batch_df.select(F.explode(day_range).alias("day")), "day"
            )
            container_ids = batch_df.select("container_id").distinct()
            events = self.moments.read(days).join(
                container_ids, "container_id", "left_semi"
            )
            updates = checkpoint(self._find_recoveries(events))
        self.recoveries.upsert(
            updates.drop("recovered_ts"),
            lambda existing: self._earliest(existing, updates),
            batch,
        )

    def read(self) -> DataFrame:
        return self.recoveries.read()

    def _find_recoveries(self, events: DataFrame) -> DataFrame:
        in_band_ts = F.when(F.col("in_band"), F.col("timestamp"))
        sequences = Sequences.of(
            events,
            ["container_id"],
            ["timestamp"],
            F.bool_or("flagged").alias("flagged"),
            F.bool_or("in_band").alias("in_band"),
        ).with_running(
            next_in_band=RunningAggregate(
                F.min, in_band_ts, backward=True, inclusive=False
            )
        )
        is_within_limit = (
            hours_between("timestamp", "next_in_band") <= self.within_hours
        )
        return sequences.rows.where("flagged").select(
            "container_id",
            F.col("timestamp").alias("anomaly_ts"),
            F.when(is_within_limit, F.col("next_in_band")).alias("recovered_ts"),
        )

    @staticmethod
    def _earliest(existing: DataFrame, updates: DataFrame) -> DataFrame:
        """Keep the earliest recovery per anomaly, since more readings can only move it earlier."""
        return (
            updates.unionByName(existing.drop("recovery_minutes"))
            .groupBy("container_id", "anomaly_ts")
            .agg(F.min("recovered_ts").alias("recovered_ts"))
            .withColumn(
                "recovery_minutes", seconds_between("anomaly_ts", "recovered_ts") / 60
            )
        )
