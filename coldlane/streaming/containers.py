"""Incrementally maintained container state, spoilage risk and recommendations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldlane.functions.clock import utc_date
from coldlane.operators.arbitrage import (
    best_market,
    prune_dominated_loads,
    build_priced_candidates,
)
from coldlane.operators.consolidation import find_new_rows
from coldlane.operators.spoilage import time_to_spoilage
from coldlane.operators.state import (
    STATE_COLUMNS,
    container_state,
    totals_merge_exprs,
    reading_totals,
    with_state,
)
from coldlane.schemas import READINGS
from coldlane.session import checkpoint
from coldlane.sources.container_table import ContainerTable
from coldlane.sources.dataset import read_table
from coldlane.sources.paths import SharedPath
from coldlane.sources.tables import (
    BATCH,
    DAY,
    Days,
    Replacement,
    UpsertTable,
    cached,
    collect_distinct_days,
    new_batch_name,
    empty_dataframe,
    filter_by_days,
    raw_table,
    replace_table,
)
from coldlane.streaming.ingest import MessageJob, append_new_readings
from coldlane.streaming.job import StreamJob


class SpoilageRisk(StreamJob):
    """`time_to_spoilage` over a stream of readings, with one row of state per container."""

    name = "spoilage_risk"
    is_stateful = True

    def __init__(self, spark: SparkSession, folder: str, profiles: DataFrame):
        super().__init__(spark, folder)
        self.profiles = profiles
        risk_schema = time_to_spoilage(
            container_state(empty_dataframe(spark, READINGS)), profiles
        ).schema
        self.risk = ContainerTable(spark, self.table_path(), risk_schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return container_state(stream)

    def store(self, batch_df: DataFrame, batch: str) -> None:
        """Rescore the containers in the batch, deleting any whose new commodity has no profile."""
        self.risk.upsert(
            batch_df, lambda existing: time_to_spoilage(batch_df, self.profiles), batch
        )

    def read(self) -> DataFrame:
        return self.risk.read()


def _totals_with_source(readings: DataFrame, in_history: bool) -> DataFrame:
    source_flags = {"in_history": F.lit(in_history), "on_topic": F.lit(not in_history)}
    return reading_totals(readings.select(*READINGS.names)).withColumns(source_flags)


def _merge_totals_with_source(totals: DataFrame, *extra_keys: Column) -> DataFrame:
    source_flags = (F.bool_or(name).alias(name) for name in ("in_history", "on_topic"))
    return totals.groupBy("container_id", *extra_keys).agg(
        *totals_merge_exprs(), *source_flags
    )


def _aggregate_by_day(totals: DataFrame) -> DataFrame:
    return _merge_totals_with_source(
        totals, utc_date("timestamp").alias("reading_date")
    )


def _count_rows_by_day(readings: DataFrame, in_history: bool) -> DataFrame:
    """Count rows per day. For a table partitioned by day, this reads only file footers."""
    day = F.col(DAY) if DAY in readings.columns else utc_date("timestamp").alias(DAY)
    return readings.groupBy(day).count().withColumn("in_history", F.lit(in_history))


class ContainerStates(MessageJob):
    """Maintain `container_state` over historical readings plus new readings from the topic.

    Readings that duplicate the history or an earlier message are skipped. The history may grow
    between runs, e.g. when another job ingests the same topic into it, so each start recomputes
    only the days that have changed.
    """

    name = "containers"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        sender_zone: str = "UTC",
    ):
        super().__init__(spark, folder, sender_zone)
        self.history = history
        self.landed = raw_table(spark, self.table_path("new_readings"))
        totals = _totals_with_source(history, in_history=True)
        daily_schema = _aggregate_by_day(totals).schema
        state_schema = with_state(_merge_totals_with_source(totals)).schema
        self.daily = UpsertTable(
            spark, self.table_path("days"), daily_schema, dated_by="reading_date"
        )
        self.state = ContainerTable(spark, self.table_path("state"), state_schema)
        self._last_batch = SharedPath(spark, f"{self.landed.path}/_last_batch")

    def load_history(self) -> None:
        landed = self._counted_messages()
        counts_path = self.table_path("counted")
        row_counts = checkpoint(
            _count_rows_by_day(self.history, True).union(
                _count_rows_by_day(landed, False)
            )
        )
        days = None
        if SharedPath(self.spark, f"{counts_path}/_SUCCESS").exists():
            changed_counts = row_counts.subtract(
                read_table(self.spark, counts_path, row_counts.schema)
            )
            if changed_counts.where("in_history").isEmpty():
                return
            days = collect_distinct_days(changed_counts, DAY)
        self._recount(landed, days)
        replace_table(row_counts, counts_path)

    def store_accepted(self, messages: DataFrame, batch: str) -> None:
        """Merge new readings into the stored per-container totals."""
        self._last_batch.write(batch)
        new_readings = append_new_readings(messages, self.landed, batch, self.history)
        with cached(
            _merge_totals_with_source(
                _totals_with_source(new_readings, in_history=False)
            )
        ) as new_totals:
            self._update(
                new_totals,
                lambda existing: _merge_totals_with_source(
                    existing.select(*new_totals.columns).union(new_totals)
                ),
                batch,
            )

    def read(self) -> DataFrame:
        """Return the state; `change` shows whether messages inserted or updated each container."""
        change = F.when(~F.col("in_history"), "inserted").when(
            F.col("on_topic"), "updated"
        )
        change = change.otherwise("unchanged").alias("change")
        return self.state.read().select(*STATE_COLUMNS, change)

    def _counted_messages(self) -> DataFrame:
        """Return the readings ingested from the topic, excluding any unfinished batch."""
        last_batch = self._last_batch.read() if self._last_batch.exists() else ""
        landed = self.landed.scan()
        return (
            landed
            if self.state.has(last_batch)
            else landed.where(F.col(BATCH) != last_batch)
        )

    def _recount(self, landed: DataFrame, days: Days | None) -> None:
        """Recompute the totals for `days` (all if None) and the affected containers' state."""
        history, landed = (
            (df if days is None else filter_by_days(df, days)).select(*READINGS.names)
            for df in (self.history, landed)
        )
        topic_only_totals = _totals_with_source(
            find_new_rows(landed, history, READINGS.names), in_history=False
        )
        totals = _totals_with_source(self._countable(history), in_history=True).union(
            topic_only_totals
        )
        with cached(_aggregate_by_day(totals)) as recomputed:
            self.daily.upsert(
                recomputed.select("reading_date"),
                lambda existing: recomputed,
                new_batch_name(),
            )
            affected_totals = self.daily.read().join(
                recomputed, "container_id", "left_semi"
            )
            self._update(
                recomputed,
                lambda existing: _merge_totals_with_source(
                    recomputed if days is None else affected_totals
                ),
                None,
            )

    def _countable(self, history: DataFrame) -> DataFrame:
        return history

    def _update(
        self, containers: DataFrame, compute_totals: Replacement, batch: str | None
    ) -> None:
        self.state.upsert(
            containers, lambda existing: with_state(compute_totals(existing)), batch
        )


class Recommendations(ContainerStates):
    """Maintain `spoilage_arbitrage` over deduplicated readings from the history and the topic."""

    name = "recommendations"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        profiles: DataFrame,
        metadata: DataFrame,
        markets: DataFrame,
        sender_zone: str = "UTC",
    ):
        super().__init__(spark, folder, history, sender_zone)
        self.profiles = profiles
        self.metadata = metadata
        self.markets = markets
        output_schema = self._recommend(
            empty_dataframe(spark, self.state.columns)
        ).schema
        self.recommendations = ContainerTable(spark, self.table_path(), output_schema)

    def read(self) -> DataFrame:
        return self.recommendations.read()

    def _countable(self, history: DataFrame) -> DataFrame:
        return history.distinct()

    def _update(
        self, containers: DataFrame, compute_totals: Replacement, batch: str | None
    ) -> None:
        """Update the state, then recompute recommendations for the updated containers."""
        super()._update(containers, compute_totals, batch)
        with cached(self.state.read(containers)) as updated_state:
            self.recommendations.upsert(
                updated_state, lambda existing: self._recommend(updated_state), batch
            )

    def _recommend(self, state: DataFrame) -> DataFrame:
        loads = prune_dominated_loads(
            self.metadata.join(state, "container_id", "left_semi")
        )
        spoilage = time_to_spoilage(state, self.profiles)
        return best_market(build_priced_candidates(spoilage, loads, self.markets))
