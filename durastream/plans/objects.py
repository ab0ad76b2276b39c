"""Jobs over stored object contents held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from durastream.operators import objects as ops
from durastream.session import read_table


def content_duplicate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.content_duplicates(read_table(spark, data_dir, "object_blobs"))


def snapshot_object_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.snapshot_totals(read_table(spark, data_dir, "object_blobs"))
