"""Starting checkpointed queries and reading back what they committed."""

from __future__ import annotations

import re
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_THRESHOLD = "spark.sql.sources.parallelPartitionDiscovery.threshold"
IGNORE_LOCALITY = "spark.sql.sources.ignoreDataLocality"
_BATCH_FOLDER = re.compile(r"/batch_id=([0-9]+)/")
# State store providers by short name; RocksDB keeps large state off the JVM heap.
STATE_STORES = {
    "hdfs": "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
    "rocksdb": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

#: A file source forgets files older than this, counted from the newest it has read; a copied file may be dated 1970.
ANY_AGE = "73000d"


@contextmanager
def query_settings(spark: SparkSession, settings: dict[str, str]):
    """Run queries with ``settings`` applied, restoring the session after.

    A started query plans its batches with its own copy of the session
    settings, but a file source lists each batch's files through the session
    that read the stream, so the settings stay applied until the run ends.
    The number of state partitions and the state store are fixed when a
    checkpoint is created; later starts take them from the checkpoint.
    """
    old = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in old.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run(writer: DataStreamWriter, spark: SparkSession, *, state_parts: int | None = None,
        state_store: str | None = None, available_now: bool = True,
        timeout: float | None = None, list_in_driver: bool = False) -> StreamingQuery:
    """Run a checkpointed query: process every file available now, then
    stop.  A restart from the same checkpoint reads only what is new, and a
    restart with nothing new runs no batch.  Errors of the query are raised.

    ``state_parts`` sets the number of state partitions and ``state_store``
    ('hdfs' or 'rocksdb') the state store of a new checkpoint; both are left
    to the session when not given.

    A file source lists the files of each batch with a Spark job of one task
    per path (up to 10,000).  Unless the session sets it, that job is capped
    at the cluster's default parallelism, so a batch of many small files is
    listed by a few tasks that each take many paths.  It doesn't send the
    driver the machines that hold each file's blocks.

    With ``list_in_driver`` the driver looks up the files of a batch itself, so
    that no task sends it a status for each file, again at every restart.  That
    is for disks and mounts, where it takes well under a millisecond a file.
    """
    if available_now:
        writer = writer.trigger(availableNow=True)
    settings = {IGNORE_LOCALITY: "true"}
    if spark.conf.get(LISTING_PARALLELISM, None) in (None, "10000"):
        settings[LISTING_PARALLELISM] = str(spark.sparkContext.defaultParallelism)
    if list_in_driver:
        settings[LISTING_THRESHOLD] = str(2**31 - 1)
    if state_parts is not None:
        settings[SHUFFLE_PARTITIONS] = str(state_parts)
    if state_store is not None:
        settings[STATE_PROVIDER] = STATE_STORES[state_store]
    with query_settings(spark, settings):
        query = writer.start()
        query.awaitTermination(timeout)
        if query.isActive:
            query.stop()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of ``batch_id=N`` outputs with ``batch_id`` as a long."""
    df = spark.read.parquet(path)
    return df.withColumn("batch_id", F.col("batch_id").cast("long"))


def last_batch_id(df: DataFrame) -> int | None:
    """The highest ``batch_id=N`` folder among the files of ``df``, taken
    from the file listing rather than a scan of every batch."""
    ids = {int(m.group(1)) for f in df.inputFiles() if (m := _BATCH_FOLDER.search(f))}
    return max(ids) if ids else None


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """The output of the highest batch in a folder of ``batch_id=N`` outputs;
    partition pruning reads only that batch's files."""
    df = read_batches(spark, path)
    return df.where(F.col("batch_id") == F.lit(last_batch_id(df)))
