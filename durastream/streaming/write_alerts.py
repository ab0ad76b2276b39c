"""Alerts for failed object writes that no later write of the same object makes good.

The request log may deliver rows in any order and more than once, so an alert can prove wrong long after it was raised.
Each micro-batch therefore judges anew every hour of request time that its rows can change, from what it brought and
what earlier batches kept of those hours.  The alerts of such an hour replace those that an earlier batch raised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from durastream.operators.copies import distinct_copies

WRITES = ("s3.PutObject", "s3.CopyObject")
HOUR = 3_600_000_000
#: What an alert tells about the failed write.
ALERT = "request_id string, ts timestamp, api string, bucket string, object_key string, status int"
_REPAIRS = "bucket string, object_key string, span long, first timestamp, last timestamp"
_HOURS = "batch_id long, hour long"


def _span(ts: Column, micros: int, later: int = 0) -> Column:
    """Number of the time span of ``micros`` that holds ``ts``, or one ``later``."""
    return F.floor(F.unix_micros(ts) / F.lit(micros)).cast("long") + F.lit(later)


def not_made_good(failures: DataFrame, repairs: DataFrame, within: int) -> DataFrame:
    """``failures`` without a successful write of the same object in the ``within`` microseconds after them.

    ``repairs`` has the first and last successful write of each object and span of that length.  A failure is made good
    in its own span by the last of them, or in the next by the first, so an object with very many writes costs two
    lookups for each failure and no pairs of rows.
    """
    both = repairs.groupBy("bucket", "object_key", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    same = both.select("bucket", "object_key", "span", "last")
    following = both.select("bucket", "object_key", (F.col("span") - 1).alias("span"), "first")
    key = ["bucket", "object_key", "span"]
    judged = failures.withColumn("span", _span(F.col("ts"), within)).join(same, key, "left").join(following, key, "left")
    limit = F.unix_micros("ts") + F.lit(within)
    open_ = (F.col("last").isNull() | (F.col("last") <= F.col("ts"))) & (F.col("first").isNull() | (F.unix_micros("first") > limit))
    return judged.where(open_).select(*failures.columns)


class FailedWriteAlerts:
    """A ``foreachBatch`` function that keeps a table of alerts under ``out``.

    Batch ``N`` writes four folders named ``batch_id=N``, each with overwrite, so a replayed batch replaces its own
    output.  ``failures`` and ``repairs`` hold its failed writes, and the first and last successful write of each
    object and span of time, by hour of request time.  ``hours`` lists the hours that it judged, and ``alerts`` holds
    their alerts.  Rows equal in ``request_id`` are one request, in whichever batches they arrive.
    """

    def __init__(self, out: str, within_minutes: int = 10):
        self.out = out.rstrip("/")
        self.within = within_minutes * 60_000_000
        if HOUR % self.within:
            raise ValueError("within_minutes must divide an hour")

    def _read(self, spark: SparkSession, name: str, columns: str) -> DataFrame:
        schema = StructType.fromDDL(columns)
        for part in ("batch_id", "hour"):
            if part not in schema.names:
                schema.add(part, "long")
        return spark.read.schema(schema).parquet(f"{self.out}/{name}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        writes = batch.where(F.col("api").isin(*WRITES) & F.col("object_key").isNotNull())
        columns = StructType.fromDDL(ALERT).names
        failures = distinct_copies(writes.where("status >= 500"), ["request_id"], columns).withColumn("hour", _span(F.col("ts"), HOUR))
        span = _span(F.col("ts"), self.within)
        repairs = writes.where("status = 200").groupBy("bucket", "object_key", span.alias("span"))
        repairs = repairs.agg(F.min("ts").alias("first"), F.max("ts").alias("last")).withColumn("hour", _span(F.col("first"), HOUR))
        for name, rows in (("failures", failures), ("repairs", repairs)):
            rows.write.mode("overwrite").partitionBy("hour").parquet(f"{self.out}/{name}/batch_id={batch_id}")

        # Folder names tell which hours are new, so no rows are read; a success also changes the hour before it.
        so_far = F.col("batch_id") <= batch_id
        new = F.col("batch_id") == batch_id
        kept_failures, kept_repairs = self._read(spark, "failures", ALERT), self._read(spark, "repairs", _REPAIRS)
        repaired = kept_repairs.where(new).select("hour").distinct()
        touched = kept_failures.where(new).select("hour").distinct().union(repaired).union(repaired.select(F.col("hour") - 1)).distinct()
        hours = sorted(row.hour for row in touched.collect())
        spark.createDataFrame([(hour,) for hour in hours], "hour long").coalesce(1).write.mode("overwrite").parquet(f"{self.out}/hours/batch_id={batch_id}")

        to_judge = distinct_copies(kept_failures.where(so_far & F.col("hour").isin(hours)), ["request_id"], [*columns, "hour"])
        around = kept_repairs.where(so_far & F.col("hour").isin(sorted({*hours, *(hour + 1 for hour in hours)})))
        alerts = not_made_good(to_judge, around, self.within)
        alerts.write.mode("overwrite").partitionBy("hour").parquet(f"{self.out}/alerts/batch_id={batch_id}")

    def result(self, spark: SparkSession) -> DataFrame:
        """The alerts that stand after everything the stream has processed."""
        judged = spark.read.schema(_HOURS).parquet(f"{self.out}/hours").groupBy("hour").agg(F.max("batch_id").alias("batch_id"))
        return self._read(spark, "alerts", ALERT).join(judged, ["hour", "batch_id"]).select(*StructType.fromDDL(ALERT).names)
