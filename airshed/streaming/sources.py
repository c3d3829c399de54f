"""File streams over folders of Parquet files.

A stream picks up files as they land in a folder; ``glob`` selects the
files of one table when a folder holds several. Each file is taken whole
into one micro-batch, and the checkpoint records which files were done, so
a restarted stream resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keeps streaming state in RocksDB (on local disk, backed up to the checkpoint).

    Deduplication and aggregation state grows with the distinct keys seen, so
    it should not live on the JVM heap. A provider chosen explicitly is kept,
    and a restarted query keeps the provider recorded in its checkpoint.
    """
    if spark.conf.get(STATE_STORE_CONF, DEFAULT_STATE_STORE) == DEFAULT_STATE_STORE:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_until_drained(writer, checkpoint: str, target: str | None = None) -> None:
    """Processes everything available now, then stops (restartable from ``checkpoint``)."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(target) if target is not None else writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
