"""Operators over object contents: duplicate content and snapshot results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from durastream.functions.records import JSON_OPTIONS, is_blank, is_json_object, quote_numbers


def content_duplicates(blobs: DataFrame) -> DataFrame:
    """Objects whose bytes equal another object's.

    Contents are grouped by (SHA-256, length), so only a digest per object
    crosses the shuffle, never the bytes themselves.  The table holds each
    object once, so no de-duplication pass is needed.
    """
    objs = blobs.select(
        "bucket", "object_key",
        F.octet_length("content").cast("long").alias("size_bytes"),
        F.sha2(F.col("content"), 256).alias("_digest"),
    )
    groups = objs.groupBy("_digest", "size_bytes").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(F.concat_ws("/", "bucket", "object_key")).alias("group_first"),
    ).where(F.col("group_size") >= 2)
    return objs.join(groups, ["_digest", "size_bytes"]).select(
        "bucket", "object_key", "size_bytes", "group_size", "group_first"
    )


_SNAPSHOT_LINE = "Zipcode string, count long"


def snapshot_totals(blobs: DataFrame, bucket: str = "landing-zone", prefix: str = "zips/out/") -> DataFrame:
    """Total the per-zip counts of snapshot result objects (JSON lines)."""
    objs = blobs.where((F.col("bucket") == bucket) & F.col("object_key").startswith(prefix))
    lines = objs.select(
        "bucket", "object_key",
        F.explode(F.split(F.decode(F.col("content"), "UTF-8"), "\n")).alias("line"),
    ).where(~is_blank(F.col("line")))
    parsed = F.from_json(F.col("line"), _SNAPSHOT_LINE, JSON_OPTIONS)
    exact = F.from_json(quote_numbers(F.col("line")), "Zipcode string", JSON_OPTIONS)
    counted = lines.where(is_json_object(F.col("line"))).select(
        "bucket", "object_key",
        exact["Zipcode"].alias("Zipcode"),
        parsed["count"].alias("count"),
    ).where(F.col("Zipcode").isNotNull() & F.col("count").isNotNull())
    return counted.groupBy("Zipcode").agg(
        F.sum("count").cast("long").alias("total"),
        F.count_distinct("bucket", "object_key").alias("n_objects"),
        F.count(F.lit(1)).alias("n_lines"),
    )
