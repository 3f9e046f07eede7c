"""Read landing folders as streams, and run streaming queries until all available data is processed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillharbor.sources.schemas import SCHEMAS
from skillharbor.sources.store import Store, create_overwrite_writer

LANDED_FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3
# State grows with key cardinality, so keep it on disk and checkpoint only each micro-batch's changes.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_QUERY_START_LOCK = Lock()


def landing(
    spark: SparkSession,
    folder: str,
    table: str,
    files_per_batch: int = LANDED_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.parquet(folder)


def replay(
    source: Store, table: str, staging: Store, min_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table in roughly ``min_batches`` or more micro-batches to backfill a streaming job's tables.

    Files are streamed in place. A file cannot span micro-batches, so a table with too few files is first
    split into smaller ones in ``staging``, without a shuffle. This happens once; a restart reuses the same files.
    """
    df = source.read(table)
    if not staging.has(table) and len(df.inputFiles()) < min_batches:
        create_overwrite_writer(df).option(
            "maxRecordsPerFile", ceil(df.count() / min_batches)
        ).parquet(staging.path(table))
    store = staging if staging.has(table) else source
    files_per_batch = min(
        max(len(store.read(table).inputFiles()) // min_batches, 1),
        LANDED_FILES_PER_BATCH,
    )
    return landing(store.spark, store.path(table), table, files_per_batch)


def compute_running_totals(
    stream: DataFrame, keys: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Compute running aggregates per key for update mode, with ``is_new`` flagging keys first seen in the micro-batch.

    Unlike streaming deduplication, an aggregation combines rows with the same key before the shuffle.
    """
    timestamped_df = stream.withColumn("batch_time", F.current_timestamp())
    return timestamped_df.groupBy(*keys).agg(
        *aggregations, (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )


def process_available_batches(
    stream: DataFrame,
    output_mode: str,
    checkpoint_path: str,
    write_batch: Callable[[DataFrame, int], object],
) -> None:
    """Pass each available micro-batch to ``write_batch``, then stop. In update mode, state is kept on disk in RocksDB.

    After a failure, the last micro-batch is replayed with the same batch ID, so ``write_batch`` must be idempotent.
    """
    conf = stream.sparkSession.conf
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
    )
    # A query copies the session settings when it starts, so they can be restored immediately afterwards.
    with _QUERY_START_LOCK:
        original_settings = {
            name: conf.get(name, None)
            for name in ROCKSDB_STATE_SETTINGS
            if output_mode == "update"
        }
        try:
            for name in original_settings:
                conf.set(name, ROCKSDB_STATE_SETTINGS[name])
            query = writer.trigger(availableNow=True).start()
        finally:
            for name, value in original_settings.items():
                if value is None:
                    conf.unset(name)
                else:
                    conf.set(name, value)
    query.awaitTermination()
