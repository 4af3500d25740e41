"""Base class for streaming jobs: output folder, checkpointing and idempotent micro-batches."""

from abc import ABC, abstractmethod
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from coldlane.session import work_folder
from coldlane.sources.dataset import read_table


def with_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    """Set a processing-time trigger such as "2 seconds", or `availableNow` if `every` is None."""
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


class StreamJob(ABC):
    """A streaming job that incrementally updates the tables in one folder.

    On restart, Spark replays the unfinished micro-batch under the same batch name. The tables use
    that name to detect the replay, so every input row is applied exactly once. No job sets a
    watermark: readings arrive days late when a vessel reconnects, and none may be dropped.
    """

    # Prefix for the job's table and checkpoint names, so that jobs can share a folder.
    name: str

    # Whether `prepare` aggregates, in which case each batch holds the updated groups.
    is_stateful = False

    # Whether the stream holds topic messages rather than readings.
    reads_messages = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def load_history(self) -> None:
        """Backfill the job's tables from historical data, if any. Called on every start."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch: str) -> None:
        """Apply one micro-batch of prepared rows. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's currently stored result."""

    def checkpoint_location(self) -> str:
        """Return the path of the streaming checkpoint."""
        return f"{self.folder}/checkpoints/{self.name}"

    def table_path(self, suffix: str | None = None) -> str:
        """Return the path of the main table, or of an auxiliary table such as `rejected`."""
        return f"{self.folder}/{self.name}{f'_{suffix}' if suffix else ''}.parquet"

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start from the checkpoint. Without a trigger interval, the query stops once caught up."""
        self.load_history()
        # The query id is stored in the checkpoint, so a new checkpoint yields new batch names.
        query_id = Future()
        staging_dir = work_folder(self.spark) if self.is_stateful else None

        def store_batch(batch_df: DataFrame, batch_id: int) -> None:
            output_df = (
                self._computed_once(batch_df, staging_dir) if staging_dir else batch_df
            )
            self.store(output_df, f"{query_id.result()}.{batch_id}")

        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update" if self.is_stateful else "append")
            .option("checkpointLocation", self.checkpoint_location())
            .foreachBatch(store_batch)
        )
        query = with_trigger(writer, every).start()
        query_id.set_result(query.id)
        return query

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        return self.read()

    def _computed_once(self, batch_df: DataFrame, path: str) -> DataFrame:
        """Materialize a stateful batch to Parquet and read it back.

        Evaluating a batch commits its state, so it must be evaluated once and in full, even if
        the tables have already applied it. Reading it back also moves it out of the streaming
        query's session, where Spark disables adaptive query execution.
        """
        batch_df.write.mode("overwrite").parquet(path)
        return read_table(self.spark, path, batch_df.schema)
