"""Ingest readings from the topic into a raw table, and publish readings to the topic."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coldlane.functions.clock import utc_date
from coldlane.functions.conversions import checked_zone
from coldlane.operators.consolidation import find_new_rows
from coldlane.schemas import READINGS
from coldlane.session import checkpoint
from coldlane.sources.codec import REJECTED_MESSAGES, decode_messages, rejections
from coldlane.sources.tables import (
    BATCH,
    AppendTable,
    AppliedBatches,
    cached,
    collect_distinct_days,
    new_batch_name,
    filter_by_days,
    raw_table,
    split_batch,
)
from coldlane.sources.topic import Topic, topic_writer
from coldlane.sources.warehouse import WarehouseTable
from coldlane.streaming.job import StreamJob, with_trigger


class MessageJob(StreamJob):
    """A topic consumer that routes malformed messages to `rejected` instead of failing."""

    reads_messages = True

    def __init__(self, spark: SparkSession, folder: str, sender_zone: str = "UTC"):
        super().__init__(spark, folder)
        self.sender_zone = checked_zone(sender_zone)
        self.rejected = AppendTable(
            spark, self.table_path("rejected"), REJECTED_MESSAGES, dated_by="arrived_at"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Decode each message once, keeping the raw payload only for rejected messages."""
        decoded = decode_messages(stream, self.sender_zone)
        return decoded.withColumn(
            "payload", F.when(~F.col("accepted"), F.col("payload"))
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        with cached(batch_df) as decoded:
            self.rejected.append(rejections(decoded), batch)
            self.store_accepted(decoded.where("accepted"), batch)

    @abstractmethod
    def store_accepted(self, messages: DataFrame, batch: str) -> None:
        """Apply a batch's accepted messages, which include the nine reading columns."""


class Ingest(MessageJob):
    """Append every reading to the raw table `name`, resuming from the last checkpoint.

    If `warehouse` is set, ingested readings are also inserted there with at-least-once delivery.
    Every `compact_every` batches, day partitions holding at least half that many batches are
    compacted in place, unless the latest batch wrote to them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str = "raw_sensor_data",
        sender_zone: str = "UTC",
        warehouse: WarehouseTable | None = None,
        compact_every: int | None = None,
    ):
        self.name = name
        self.warehouse = warehouse
        self.compact_every = compact_every
        super().__init__(spark, folder, sender_zone)
        self.readings = raw_table(spark, self.table_path())
        self._inserted = AppliedBatches(spark, f"{folder}/checkpoints/{name}-inserted")

    def store_accepted(self, messages: DataFrame, batch: str) -> None:
        landed = self.land(messages, batch)
        if self.warehouse and batch not in self._inserted:
            self.warehouse.append(landed)
            self._inserted.add(batch)
        if self.compact_every and (split_batch(batch)[1] + 1) % self.compact_every == 0:
            self._compact_closed_days(messages, max(2, self.compact_every // 2))

    def land(self, messages: DataFrame, batch: str) -> DataFrame:
        """Append a batch to the raw table and return the appended readings."""
        self.readings.append(messages, batch)
        return messages.select(*READINGS.names)

    def read(self) -> DataFrame:
        return self.readings.read()

    def _compact_closed_days(
        self, latest_messages: DataFrame, min_batches: int
    ) -> None:
        for table, sort_columns in (
            (self.readings, ["container_id", "timestamp"]),
            (self.rejected, []),
        ):
            open_days = collect_distinct_days(latest_messages, utc_date(table.dated_by))
            table.compact(*sort_columns, min_batches=min_batches, open_days=open_days)


class Replay(Ingest):
    """Re-ingest the whole topic on every start, duplicating readings already ingested."""

    def checkpoint_location(self) -> str:
        return f"{super().checkpoint_location()}-replay-{new_batch_name()}"


def append_new_readings(
    messages: DataFrame,
    table: AppendTable,
    batch: str,
    history: DataFrame | None = None,
) -> DataFrame:
    """Append and return the readings not already in `table` or `history`.

    Duplicates can arrive arbitrarily late, so a state store would have to retain every reading
    indefinitely. The table already does, and only the days present in the batch are scanned.
    """
    with cached(messages.select(*READINGS.names).distinct()) as incoming:
        days = collect_distinct_days(incoming, utc_date("timestamp"))
        existing = table.scan(days).where(F.col(BATCH) != batch).select(*READINGS.names)
        if history is not None:
            existing = existing.union(
                filter_by_days(history, days).select(*READINGS.names)
            )
        new_readings = checkpoint(find_new_rows(incoming, existing, READINGS.names))
    table.append(new_readings, batch)
    return new_readings


class Deduplicate(Ingest):
    """Ingest each distinct reading once, no matter how often or how late it is redelivered."""

    def land(self, messages: DataFrame, batch: str) -> DataFrame:
        return append_new_readings(messages, self.readings, batch)


def publish_stream(
    readings: DataFrame,
    target: Topic | str,
    checkpoint_location: str,
    every: str | None = "2 seconds",
) -> StreamingQuery:
    """Publish a stream of readings as unkeyed JSON messages at a fixed trigger interval.

    No data is lost on restart. Delivery is exactly-once to a folder and at-least-once to Kafka.
    """
    writer = topic_writer(readings, target).option(
        "checkpointLocation", checkpoint_location
    )
    return with_trigger(writer, every).start()
