"""Jobs over the landed record lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from durastream.functions.records import RECORD_FIELDS, RECORD_SCHEMA
from durastream.operators import records as ops
from durastream.operators.compaction import compact
from durastream.session import new_work_dir, read_table
from durastream.sources.landed import decoded_records


def landed_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank landed line decoded against the declared schema."""
    recs = decoded_records(read_table(spark, data_dir, "landed_lines"), with_landed_at=False)
    return recs.select("file_path", "line_no", *RECORD_FIELDS)


def record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest good records into a clean table and divert unreadable lines and
    badly typed record numbers into a quarantine table; return the quarantine.

    One pass writes both tables as the two partitions of one dataset, so the
    input is read and decoded once.
    """
    split = ops.quarantine_split(read_table(spark, data_dir, "landed_lines"))
    out = new_work_dir(spark, "record-quarantine")
    routed = split.withColumn("route", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    routed.write.mode("overwrite").partitionBy("route").parquet(out)
    return quarantine_table(spark, out)


def clean_table(spark: SparkSession, path: str) -> DataFrame:
    """The clean records written by :func:`record_quarantine`."""
    return _route(spark, path, "clean").select("file_path", "line_no", *RECORD_FIELDS)


def quarantine_table(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined lines written by :func:`record_quarantine`."""
    return _route(spark, path, "quarantine").select("file_path", "line_no", "raw", "reason")


def _route(spark: SparkSession, path: str, route: str) -> DataFrame:
    """One side of the split; empty when no line went there."""
    schema = StructType.fromDDL("file_path string, line_no int, raw string, reason string, route string")
    for field in RECORD_SCHEMA:
        schema.add(field)
    return spark.read.schema(schema).parquet(path).where(F.col("route") == route)


def zip_keyed_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.state_zip_counts(read_table(spark, data_dir, "landed_lines"))


def zip_rollup_state_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.state_city_zip_rollup(read_table(spark, data_dir, "landed_lines"))


def duplicate_records_across_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duplicate_records(read_table(spark, data_dir, "landed_lines"))


def identical_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.identical_files(read_table(spark, data_dir, "landed_lines"))


def zip_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.zip_first_seen(read_table(spark, data_dir, "landed_lines"))


def record_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.consistency_check(read_table(spark, data_dir, "landed_lines"))


def location_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.location_parts(read_table(spark, data_dir, "landed_lines"))


def records_per_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.file_profile(read_table(spark, data_dir, "landed_lines"))


def zip_distinct_approx_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.zip_distinct_by_state(read_table(spark, data_dir, "landed_lines"))


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landing day's lines rewritten in files of at most 10 MB: files and lines read, bytes, and files written."""
    work = new_work_dir(spark, "landing-compaction")
    return compact(read_table(spark, data_dir, "landed_lines"), f"{work}/table", work)


def landed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and kinds of values that landed records carry, and how many of them the declared schema loses."""
    return ops.schema_drift(read_table(spark, data_dir, "landed_lines"))
