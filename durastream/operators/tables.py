"""Table writers: bounded parts, day-partitioned tables and keyed merges.

Merges are expressed as batch-numbered folders: batch ``n`` writes
``<table>/batch=n`` with ``overwrite``, so applying a batch again (a task,
job or application retry) replaces its own output instead of adding to it, and
readers of the table folder see the union of all batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from durastream.operators.copies import distinct_copies


def write_bounded_parts(df: DataFrame, path: str, max_rows: int, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet with at most ``max_rows`` rows per file and
    return the part manifest read back from the written files: per partition
    value, ``n_rows``, ``n_parts`` and ``max_rows``.

    Rows are not repartitioned by the partition columns, which would put each
    value in one task; every task splits its own rows into bounded files.
    """
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", max_rows)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.parquet(path)
    keys = list(partition_by)
    per_file = back.groupBy(*keys, F.col("_metadata.file_path").alias("_file")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_file.groupBy(*keys).agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_parts"),
        F.max("_n").cast("long").alias("max_rows"),
    )


def insert_new_keys(table: str, batch: DataFrame, batch_no: int, key: Sequence[str]) -> None:
    """Merge a batch into a keyed table, inserting only keys the table does
    not hold from earlier batches (a known key is left as it is).

    The batch's rows are compared with batches numbered below ``batch_no``
    only, so applying the same batch twice writes the same folder again.
    """
    spark = batch.sparkSession
    key = list(key)
    fresh = distinct_copies(batch, key)
    if batch_no > 0:
        try:
            earlier = spark.read.parquet(table).where(F.col("batch") < batch_no).select(*key)
            fresh = fresh.join(earlier, key, "left_anti")
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
    fresh.write.mode("overwrite").parquet(f"{table}/batch={batch_no}")


def insert_new_keys_backlog(table: str, log: DataFrame, batch_col: str, key: Sequence[str]) -> None:
    """Apply a backlog of numbered batches to a keyed table in one pass.

    Gives exactly the folders that applying the batches one by one with
    :func:`insert_new_keys` gives: each batch folder holds the rows of that
    batch whose key no earlier batch held.  One shuffle on the key replaces
    one job per batch.
    """
    key = list(key)
    first = log.groupBy(*key).agg(F.min(batch_col).alias("_first"))
    fresh = log.join(first, key).where(F.col(batch_col) == F.col("_first")).drop("_first")
    fresh = distinct_copies(fresh, key).withColumnRenamed(batch_col, "batch")
    # Rebalance lets adaptive execution split large batches and merge small
    # ones, so each batch folder gets a few right-sized files.
    fresh.hint("rebalance", "batch").write.mode("overwrite").partitionBy("batch").parquet(table)


def keep_highest(table: str, batch: DataFrame, batch_no: int, key: Sequence[str], order_col: str) -> None:
    """Merge a batch into a table that keeps, per key, the row with the
    highest ``order_col``.

    Each batch appends its own per-key maxima as one batch folder (rewritten
    whole if the batch is applied again); :func:`read_highest` resolves the
    winner per key at read time, so the result does not depend on the order
    in which batches arrive.
    """
    key = list(key)
    cols = [c for c in batch.columns if c not in key]
    top = batch.groupBy(*key).agg(F.max(F.struct(order_col, *[c for c in cols if c != order_col])).alias("_v"))
    top.select(*key, "_v.*").write.mode("overwrite").parquet(f"{table}/batch={batch_no}")


def keep_highest_backlog(table: str, log: DataFrame, batch_col: str, key: Sequence[str], order_col: str) -> None:
    """Apply a backlog of numbered batches with :func:`keep_highest` in one
    pass: every batch folder gets that batch's per-key maxima."""
    key = list(key)
    cols = [c for c in log.columns if c not in key and c not in (batch_col, order_col)]
    top = log.groupBy(*key, batch_col).agg(F.max(F.struct(order_col, *cols)).alias("_v"))
    out = top.select(*key, F.col(batch_col).alias("batch"), "_v.*")
    out.hint("rebalance", "batch").write.mode("overwrite").partitionBy("batch").parquet(table)


def read_highest(spark, table: str, key: Sequence[str], order_col: str) -> DataFrame:
    """The current rows of a :func:`keep_highest` table: one per key."""
    key = list(key)
    log = spark.read.parquet(table).drop("batch")
    cols = [c for c in log.columns if c not in key and c != order_col]
    top = log.groupBy(*key).agg(F.max(F.struct(order_col, *cols)).alias("_v"))
    return top.select(*key, "_v.*")
