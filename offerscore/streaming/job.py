"""Base class for streaming jobs: output directory, checkpointing and query startup."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from offerscore.plans.day import ScoringDay
from offerscore.primitives.staging import checkpoint
from offerscore.session import PARTITIONS_SETTING, parallelism, with_settings

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class StreamingJob(ABC):
    """Streams one source table and maintains its output tables under ``streams/<name>``.

    After a restart, Spark replays the incomplete micro-batch with the same batch ID. Every write
    is therefore keyed by batch ID, which gives exactly-once processing.
    """

    name: str
    source = "ad_events"
    # True if ``transform`` aggregates, in which case each batch contains only the updated keys.
    is_stateful = False

    def __init__(self, day: ScoringDay):
        self.day = day
        self.folder = day.warehouse.folder / "streams" / self.name
        self.quarantine = self.folder / "quarantine"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the output tables. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def set_aside(self, invalid_df: DataFrame, batch_id: int) -> None:
        """Write a batch's invalid rows to the quarantine directory."""
        invalid_df.write.parquet(
            (self.quarantine / f"batch={batch_id}").path, "overwrite"
        )

    def start(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or ``availableNow`` if unset."""
        spark = self.day.spark
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # State grows with the user count, so use RocksDB (off-heap) unless the session overrides it.
        state_conf = {
            STATE_STORE_SETTING: spark.conf.get(STATE_STORE_SETTING, ROCKSDB),
            PARTITIONS_SETTING: str(parallelism(spark)),
        }
        stream_df = with_settings(
            self.day.sources.stream(self.source, files_per_batch), state_conf
        )
        return (
            self.transform(stream_df)
            .writeStream.outputMode("update" if self.is_stateful else "append")
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .foreachBatch(self._store_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all files that have arrived since the last run and return the output."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.read()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # State is committed as the batch is evaluated, so materialize it fully and only once.
        self.store(checkpoint(batch_df) if self.is_stateful else batch_df, batch_id)
