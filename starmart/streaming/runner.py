"""Helpers for running file streams with exactly-once micro-batch writes."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from starmart.schemas import Schema, to_ddl
from starmart.scratch import scratch_scope
from starmart.sources.folders import Folder
from starmart.sources.keyed import KeyedTable
from starmart.sources.tables import Table
from starmart.warehouse.layers import Warehouse

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LandingZone:
    """A source directory where files arrive atomically.

    With a trigger ``interval`` such as ``"1 minute"``, the stream keeps polling for new files.
    Without one, it processes the available files and stops. A backlog is split into micro-batches
    of ``max_batch_bytes``.
    """

    path: str
    interval: str | None = None
    max_batch_bytes: int = 64 * 2**30

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a format-agnostic stream reader with recursive file lookup."""
        return spark.readStream.options(
            recursiveFileLookup=True, maxBytesPerTrigger=self.max_batch_bytes
        )

    def rows(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Read the Parquet files as a streaming DataFrame with the given schema."""
        return self.reader(spark).schema(to_ddl(schema)).parquet(self.path)

    def start(self, writer: DataStreamWriter, checkpoint: Folder) -> StreamingQuery:
        """Start the stream, or resume it from ``checkpoint``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", checkpoint.uri)
            .trigger(**trigger)
            .start()
        )


def stateful_session(
    spark: SparkSession, num_partitions: int | None = None
) -> SparkSession:
    """Create an isolated session for a stateful stream.

    Pass ``num_partitions`` for small state, which stays on the heap. Otherwise the state may exceed
    memory, so it uses RocksDB and the shuffle partition count of ``spark``. State is checkpointed
    in both cases.
    """
    session = spark.newSession()
    session.conf.set(
        SHUFFLE_PARTITIONS_SETTING,
        num_partitions or spark.conf.get(SHUFFLE_PARTITIONS_SETTING),
    )
    if num_partitions is None:
        for key, value in ROCKSDB_STATE_SETTINGS.items():
            session.conf.set(key, value)
    return session


def checkpoint_folder(warehouse: Warehouse, stream_name: str) -> Folder:
    """Return the checkpoint location, kept under the warehouse root so it moves with the tables."""
    return warehouse.root / "checkpoints" / stream_name


def for_each_batch(
    warehouse: Warehouse,
    stream_name: str,
    inbox: LandingZone,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a stream, passing each micro-batch and its load label to ``write_batch``.

    On restart, Spark replays the unfinished batch with the same rows. The label is also the same,
    which lets tables detect a batch they have already committed.
    """
    checkpoint = checkpoint_folder(warehouse, stream_name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(checkpoint.read_text("metadata"))["id"]
        with scratch_scope(warehouse.spark):
            write_batch(batch_df, f"{stream_id}-{batch_id:08d}")

    return inbox.start(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint,
    )


def skip_if_committed(
    table: Table | KeyedTable, write_batch: Callable[[DataFrame, str], object]
) -> Callable[[DataFrame, str], None]:
    """Wrap a stateful stream's ``write_batch`` to skip batches already committed to ``table``."""

    def write_if_uncommitted(batch_df: DataFrame, label: str) -> None:
        if table.holds(label):
            # State only advances when a batch is consumed, so a replayed batch must still be read.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, label)

    return write_if_uncommitted
