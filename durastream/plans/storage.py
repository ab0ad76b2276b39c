"""Jobs over the versioned object listing and manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from durastream.operators import versions as ops
from durastream.operators.tables import keep_highest, keep_highest_backlog, read_highest
from durastream.session import new_work_dir, read_table


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "object_versions")


def version_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.version_census(_versions(spark, data_dir))


def live_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.live_object_listing(_versions(spark, data_dir))


def namespace_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.namespace_excess(_versions(spark, data_dir))


def excess_by_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.excess_by_checkpoint(_versions(spark, data_dir))


def checkpoint_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.checkpoint_footprint(_versions(spark, data_dir))


def prefix_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.prefix_usage(_versions(spark, data_dir))


def storage_class_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.storage_class_breakdown(_versions(spark, data_dir))


def deleted_key_purge_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.deleted_key_purge_plan(_versions(spark, data_dir))


def version_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.version_history(_versions(spark, data_dir))


def bucket_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.bucket_daily_growth(_versions(spark, data_dir))


def manifest_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.manifest_presence(read_table(spark, data_dir, "manifest_entries"), _versions(spark, data_dir))


def version_delete_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.version_delete_plan(read_table(spark, data_dir, "manifest_entries"), _versions(spark, data_dir))


def manifest_size_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.manifest_size_mismatch(read_table(spark, data_dir, "manifest_entries"), _versions(spark, data_dir))


def live_object_upsert(spark: SparkSession, data_dir: str, replay_batch: int = 0) -> DataFrame:
    """Maintain a live-object table by merging the listing in as a change
    feed, one batch per UTC hour of ``listed_at``, keeping the highest
    version_seq per key; batch ``replay_batch`` is applied again at the end
    and changes nothing.  A winning delete marker hides the key; a later
    winning data version brings it back."""
    listing = _versions(spark, data_dir)
    hour = F.floor(F.unix_micros(F.col("listed_at")) / F.lit(3_600_000_000)).cast("long")
    feed = listing.select(
        "bucket", "object_key", "version_seq", "version_id", "size_bytes", "is_delete_marker",
        (hour - listing.agg(F.min(hour)).scalar()).alias("_batch"),
    )
    table = new_work_dir(spark, "live-object-upsert")
    keep_highest_backlog(table, feed, "_batch", ops.KEY, "version_seq")
    replay = feed.where(F.col("_batch") == replay_batch).drop("_batch")
    keep_highest(table, replay, replay_batch, ops.KEY, "version_seq")
    current = read_highest(spark, table, ops.KEY, "version_seq")
    return current.where(~F.col("is_delete_marker")).select(
        "bucket", "object_key", "version_seq", "version_id", "size_bytes"
    )


def state_file_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.state_file_sizes(_versions(spark, data_dir))
