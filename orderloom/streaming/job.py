"""Base class and helpers for streaming jobs: sources, checkpointing and query execution."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.session import changed_settings
from orderloom.sources.merged import MergedTable, make_sql_reducer
from orderloom.sources.raw import MAX_BYTES_PER_BATCH, stream_raw
from orderloom.sources.warehouse import Warehouse

# State never expires without a watermark, so keep it on disk in RocksDB rather than on the executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Streams Parquet files from ``<inbox>/<raw table>`` and maintains a table in the warehouse.

    The checkpoint is also stored in the warehouse, so a new job instance for the same warehouse resumes where the
    previous one stopped. Spark may replay the last batch on restart, so :meth:`store` must be idempotent.
    """

    name: str

    def __init__(
        self,
        warehouse: Warehouse,
        inbox: str,
        max_batch_bytes: int = MAX_BYTES_PER_BATCH,
    ):
        self.warehouse = warehouse
        self._inbox = inbox
        self._max_batch_bytes = max_batch_bytes

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the target table."""

    def read(self) -> DataFrame:
        """Return the result as of the last written batch, also queryable in the warehouse under the job's name."""
        return self.warehouse.attach(self.name)

    def start(
        self, interval: str | None = None, partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``1 minute``), or with ``availableNow`` if omitted.

        ``partitions`` overrides the session's shuffle partitions, which are usually sized for full tables rather
        than micro-batches. The partition count is fixed when the stream first starts.
        """
        spark = self.warehouse.spark
        settings = {
            key: spark.conf.get(key, None) or value
            for key, value in _STATE_STORE_DEFAULTS.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        writer = (
            self.changes()
            .writeStream.queryName(f"{self.warehouse.namespace}.{self.name}")
            .option(
                "checkpointLocation", self.warehouse.path(f"checkpoints/{self.name}")
            )
            .outputMode("update")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(self.store)
        )
        # A streaming query snapshots the session config at startup.
        with changed_settings(spark, settings):
            return writer.start()

    def catch_up(self, partitions: int | None = None) -> None:
        """Process all available files, then stop."""
        self.start(partitions=partitions).awaitTermination()

    def arriving(self, table: str) -> DataFrame:
        """Read a raw table as a stream."""
        return stream_raw(
            self.warehouse.spark, self._inbox, table, self._max_batch_bytes
        )

    def merged_table(
        self, reducer: Callable[[DataFrame], DataFrame], suffix: str = ""
    ) -> MergedTable:
        """Return the job's keyed table, or an auxiliary one identified by ``suffix``."""
        return MergedTable(
            self.warehouse.spark,
            self.warehouse.path(f"runs/{self.name}{suffix}"),
            reducer,
        )

    def merge_and_publish(
        self,
        batch_df: DataFrame,
        batch_id: int,
        reducer_sql: str,
        projection: str = "*",
    ) -> bool:
        """Merge a batch using ``reducer_sql`` and publish ``projection`` as a view. Return False on a replay."""
        table = self.merged_table(make_sql_reducer(reducer_sql))
        is_new = table.merge(batch_df, batch_id)
        self.warehouse.publish_view(
            self.name,
            f"SELECT {projection} FROM ({reducer_sql.format(rows=table.unfolded_sql())})",
        )
        return is_new


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, while partial aggregation combines them
    before the shuffle. The aggregate emits a row on every update, and the row is new if only one batch has seen it.
    """
    grouped = stream_df.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *stream_df.columns
    )
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return grouped.agg(is_new.alias("_is_new")).filter("_is_new").drop("_is_new")


def advance_state(batch_df: DataFrame) -> None:
    """Evaluate a batch, such as a replay, with a no-op write. Streaming state only advances on evaluation."""
    batch_df.write.save(format="noop", mode="append")
