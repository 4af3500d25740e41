"""Windowed and daily commodity aggregates that are updated as late readings arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldlane.functions.clock import utc_date
from coldlane.functions.numeric import finite_or_null, or_false, safe_divide
from coldlane.functions.readings import ALERT_THRESHOLD_C, is_alert
from coldlane.schemas import DATE, INSTANT, INTEGER, NUMBER, TEXT, schema
from coldlane.sources.tables import HISTORY_BATCH, UpsertTable, cached
from coldlane.streaming.ingest import MessageJob
from coldlane.streaming.job import StreamJob

_TOTALS = {
    "total_readings": INTEGER,
    "anomalies": INTEGER,
    "temperature_sum": NUMBER,
    "temperatures": INTEGER,
    "humidity_sum": NUMBER,
    "humidities": INTEGER,
}

COMMODITY_WINDOWS = schema(
    window_start=INSTANT,
    commodity_type=TEXT,
    avg_temperature=NUMBER,
    avg_humidity=NUMBER,
    **_TOTALS,
    alerts=INTEGER,
)

DAILY_MART = schema(
    reading_date=DATE,
    commodity_type=TEXT,
    avg_temperature=NUMBER,
    avg_humidity=NUMBER,
    **_TOTALS,
    written_by=TEXT,
)


def _reading_total_exprs() -> list[Column]:
    temperature = finite_or_null("temperature_c")
    humidity = finite_or_null("humidity_pct")
    return [
        F.lit(1).alias("total_readings"),
        or_false("anomaly").cast("int").alias("anomalies"),
        temperature.alias("temperature_sum"),
        temperature.isNotNull().cast("int").alias("temperatures"),
        humidity.alias("humidity_sum"),
        humidity.isNotNull().cast("int").alias("humidities"),
    ]


def _sum_totals(totals: DataFrame, period_column: str) -> DataFrame:
    group_keys = [period_column, "commodity_type"]
    sums = (F.sum(name).alias(name) for name in totals.drop(*group_keys).columns)
    return totals.groupBy(*group_keys).agg(*sums)


def _merge_with_stored_totals(
    existing: DataFrame, new_totals: DataFrame, period_column: str
) -> DataFrame:
    """Add the new totals to the stored ones and recompute the averages."""
    return _sum_totals(
        new_totals.union(existing.select(*new_totals.columns)), period_column
    ).withColumns(
        {
            "avg_temperature": safe_divide("temperature_sum", "temperatures"),
            "avg_humidity": safe_divide("humidity_sum", "humidities"),
        }
    )


class CommodityWindows(StreamJob):
    """Aggregate a stream of readings by commodity over sliding windows.

    Sums and counts are stored alongside the averages, so the streaming query is stateless.
    """

    name = "commodity_windows"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
        threshold: float = ALERT_THRESHOLD_C,
    ):
        super().__init__(spark, folder)
        self.length = length
        self.slide = slide
        self.threshold = threshold
        self.windows = UpsertTable(
            spark, self.table_path(), COMMODITY_WINDOWS, dated_by="window_start"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        alert = or_false(is_alert(finite_or_null("temperature_c"), self.threshold))
        return stream.withColumn(
            "window", F.window("timestamp", self.length, self.slide)
        ).select(
            F.col("window.start").alias("window_start"),
            "commodity_type",
            *_reading_total_exprs(),
            alert.cast("int").alias("alerts"),
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        with cached(_sum_totals(batch_df, "window_start")) as new_totals:
            keys = new_totals.select("window_start", "commodity_type")
            self.windows.upsert(
                keys,
                lambda existing: _merge_with_stored_totals(
                    existing, new_totals, "window_start"
                ),
                batch,
            )

    def read(self) -> DataFrame:
        return self.windows.read().select(*COMMODITY_WINDOWS.names[:6], "alerts")


class DailyMart(MessageJob):
    """A daily commodity summary, backfilled from history and upserted as messages arrive.

    Sums and counts are stored alongside the averages, so a refresh never rescans the raw table.
    """

    name = "mart_daily_commodities"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        sender_zone: str = "UTC",
    ):
        super().__init__(spark, folder, sender_zone)
        self.history = history
        self.mart = UpsertTable(
            spark, self.table_path(), DAILY_MART, dated_by="reading_date"
        )

    def load_history(self) -> None:
        self.store_accepted(self.history, HISTORY_BATCH)

    def store_accepted(self, messages: DataFrame, batch: str) -> None:
        increments = messages.where(F.isnotnull("timestamp")).select(
            utc_date("timestamp").alias("reading_date"),
            "commodity_type",
            *_reading_total_exprs(),
        )

        def merge_totals(existing: DataFrame) -> DataFrame:
            return _merge_with_stored_totals(
                existing, increments, "reading_date"
            ).withColumn("written_by", F.lit(batch))

        self.mart.upsert(increments.select("reading_date"), merge_totals, batch)

    def read(self) -> DataFrame:
        """Return the mart, with `refreshed` true for days that a message has updated."""
        refreshed = F.col("written_by") != HISTORY_BATCH
        return self.mart.read().select(
            *DAILY_MART.names[:6], refreshed.alias("refreshed")
        )
