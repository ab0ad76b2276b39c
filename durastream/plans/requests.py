"""Jobs over the object-store request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from durastream.operators import requests as ops
from durastream.operators.lineage import copy_roots
from durastream.operators.learning import client_clusters, duration_model, error_model
from durastream.operators.tables import insert_new_keys, insert_new_keys_backlog, write_bounded_parts
from durastream.session import new_work_dir, read_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_requests")


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bench_runs")


def api_call_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.api_profile(_requests(spark, data_dir))


def request_uri_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.uri_split(_requests(spark, data_dir))


def call_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.call_amplification(_requests(spark, data_dir), _runs(spark, data_dir))


def run_pair_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.run_pair_comparison(_runs(spark, data_dir), _requests(spark, data_dir))


def rename_commit_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rename_commits(_requests(spark, data_dir))


def api_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hourly_errors(_requests(spark, data_dir))


def hot_objects_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hot_objects(_requests(spark, data_dir), 10)


def request_version_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    v = ops.version_at_request(_requests(spark, data_dir), read_table(spark, data_dir, "object_versions"))
    return v.drop("api")


def head_miss_while_live(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.head_misses(_requests(spark, data_dir), read_table(spark, data_dir, "object_versions"))


def client_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.client_sessions(_requests(spark, data_dir), 30)


def throughput_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.throughput_peaks(_requests(spark, data_dir))


def call_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.volume_anomalies(_requests(spark, data_dir), 3.0)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.late_arrivals(_requests(spark, data_dir), 10)


def api_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latency_quantiles(_requests(spark, data_dir))


def api_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latency_histogram(_requests(spark, data_dir))


def distinct_objects_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_objects(_requests(spark, data_dir))


def request_log_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.stratified_sample(_requests(spark, data_dir), 0.01)


def heavy_hitter_objects_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.heavy_hitters(_requests(spark, data_dir), 0.01)


def copy_lineage_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    return copy_roots(_requests(spark, data_dir))


def client_api_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_clusters(_requests(spark, data_dir), 4)


def request_error_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_model(_requests(spark, data_dir))


def request_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_model(_requests(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.run_summary(_runs(spark, data_dir), _requests(spark, data_dir))


def request_log_part_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the request log partitioned by API in files of at most 10,000
    rows and return the part manifest."""
    out = new_work_dir(spark, "request-log-parts")
    return write_bounded_parts(_requests(spark, data_dir), out, 10_000, ["api"])


def request_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the request log into a clean table partitioned by UTC day.

    The rebalance hint lets adaptive execution size the files of each day
    (splitting busy days, merging quiet ones) instead of every task writing
    a small file into every day it touches.
    """
    out = new_work_dir(spark, "request-log")
    clean = ops.clean_requests(_requests(spark, data_dir))
    clean.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(out)
    back = spark.read.parquet(out)
    return back.select(
        "request_id", F.col("day").cast("date").alias("day"), "run_id", "ts", "api", "bucket",
        "object_key", "status", "rx_bytes", "tx_bytes", "duration_us", "uri_bucket", "uri_key",
        "uri_valid",
    )


def request_log_merge(spark: SparkSession, data_dir: str, replay_batch: int = 1) -> DataFrame:
    """Upsert the request log into a table keyed by request_id in delivery
    batches, one per UTC hour of ``logged_at`` in hour order; batch
    ``replay_batch`` is then applied a second time.

    The backlog of hourly batches is applied in one pass with the same
    per-batch result as applying them one by one; the replay goes through
    the single-batch merge and must leave the table unchanged.
    """
    log = _requests(spark, data_dir).select(
        "request_id", "ts", "logged_at", "api", "bucket", "object_key", "status"
    )
    hour = F.floor(F.unix_micros("logged_at") / F.lit(3_600_000_000))
    first_hour = log.agg(F.min(hour)).scalar()
    numbered = log.withColumn("_batch", (hour - first_hour).cast("long"))
    table = new_work_dir(spark, "request-merge")
    insert_new_keys_backlog(table, numbered, "_batch", ["request_id"])
    replay = numbered.where(F.col("_batch") == replay_batch).drop("_batch")
    insert_new_keys(table, replay, replay_batch, ["request_id"])
    return spark.read.parquet(table).drop("batch")


def rename_copy_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rename_copy_bytes(read_table(spark, data_dir, "api_requests"))
