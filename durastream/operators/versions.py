"""Audits of a versioned object listing.

``object_versions`` rows are ``(bucket, object_key, version_id, version_seq,
is_delete_marker, size_bytes, etag, storage_class, modified_at, listed_at)``.
``version_seq`` orders the versions of one key (higher is newer) and never
repeats within a key; rows equal in ``(bucket, object_key, version_seq)`` are
copies of one version.

The latest version of each key is found with a grouped ``max`` over a struct
led by ``version_seq`` rather than a ranking window: the aggregate combines
map-side, so a key with millions of versions costs one partial row per task
instead of one task sorting all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from durastream.functions.paths import checkpoint_kind, checkpoint_root, utc_date
from durastream.operators.copies import distinct_copies
from durastream.operators.ordered import next_in_order

KEY = ["bucket", "object_key"]
VERSION = ["bucket", "object_key", "version_seq"]
_PAYLOAD = ["is_delete_marker", "version_id", "size_bytes", "etag", "storage_class", "modified_at"]


def distinct_versions(versions: DataFrame, *cols: str) -> DataFrame:
    """One row per version with the key, ``version_seq`` and ``cols`` (all
    columns when none are named): listing copies removed."""
    return distinct_copies(versions, VERSION, cols or None)


def null_version_id(version_id: Column) -> Column:
    """The id a delete request must name: a null, empty or blank id of an
    unversioned bucket becomes the text 'null'."""
    return F.when(
        version_id.isNull() | F.regexp_like(version_id, F.lit(r"^\s*$")), F.lit("null")
    ).otherwise(version_id)


def latest_versions(versions: DataFrame) -> DataFrame:
    """The latest version of every key, delete markers included.

    Listing copies need no de-duplication here: a copy of the maximum is the
    maximum.
    """
    present = [c for c in _PAYLOAD if c in versions.columns]
    latest = F.max(F.struct("version_seq", *present)).alias("_v")
    return versions.groupBy(*KEY).agg(latest).select(
        *KEY, "_v.version_seq", *[F.col(f"_v.{c}").alias(c) for c in present]
    )


def live_objects(versions: DataFrame) -> DataFrame:
    """Objects a plain listing shows: each key's latest version unless it is a
    delete marker.  A key rewritten after a marker is live with its newest data."""
    return latest_versions(versions).where(~F.col("is_delete_marker"))


def live_object_listing(versions: DataFrame) -> DataFrame:
    """Live objects with ``version_id, version_seq, size_bytes, modified_at``."""
    return live_objects(versions).select(
        *KEY, "version_id", "version_seq", "size_bytes", "modified_at"
    )


def version_census(versions: DataFrame) -> DataFrame:
    """Versions, data versions and delete markers per bucket."""
    v = distinct_versions(versions, "is_delete_marker")
    return v.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_if(~F.col("is_delete_marker")).alias("n_data"),
        F.count_if(F.col("is_delete_marker")).alias("n_markers"),
    )


def _flag_live(versions: DataFrame) -> DataFrame:
    """Distinct versions with ``is_live``: the key's latest version and not a
    marker.  The latest seq per key is an aggregate joined back on the key."""
    v = distinct_versions(versions, "is_delete_marker", "size_bytes")
    top = v.groupBy(*KEY).agg(F.max("version_seq").alias("_top"))
    return v.join(top, KEY).withColumn(
        "is_live", (F.col("version_seq") == F.col("_top")) & ~F.col("is_delete_marker")
    ).drop("_top")


def namespace_excess(versions: DataFrame) -> DataFrame:
    """Per bucket, versions that are not live objects: delete markers and
    superseded data, with their bytes.  A clean bucket reports zeros."""
    v = distinct_versions(versions, "is_delete_marker", "size_bytes")
    per_bucket = v.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("is_delete_marker")).alias("n_markers"),
        F.count_if(~F.col("is_delete_marker")).alias("_n_data"),
        F.sum("size_bytes").alias("_bytes"),
    )
    live = live_objects(versions).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("_n_live"), F.sum("size_bytes").alias("_live_bytes")
    )
    j = per_bucket.join(live, "bucket", "left").fillna(0, ["_n_live", "_live_bytes"])
    return j.select(
        "bucket",
        (F.col("_n") - F.col("_n_live")).alias("n_excess"),
        "n_markers",
        (F.col("_n_data") - F.col("_n_live")).alias("n_superseded"),
        (F.col("_bytes") - F.col("_live_bytes")).cast("long").alias("excess_bytes"),
    )


def excess_by_checkpoint(versions: DataFrame) -> DataFrame:
    """Versions, live objects, markers and excess bytes per checkpoint root."""
    v = _flag_live(versions.where(checkpoint_root(F.col("object_key")).isNotNull()))
    v = v.withColumn("root", checkpoint_root(F.col("object_key")))
    agg = v.groupBy("bucket", "root").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_if("is_live").alias("n_live"),
        F.count_if("is_delete_marker").alias("n_markers"),
        F.sum(F.when(~F.col("is_live"), F.col("size_bytes")).otherwise(0)).cast("long").alias("excess_bytes"),
    )
    return agg.select(
        "bucket", "root", "n_versions", "n_live", "n_markers",
        (F.col("n_versions") - F.col("n_live")).alias("n_excess"), "excess_bytes",
    )


def footprint(objects: DataFrame) -> DataFrame:
    """Objects and bytes per checkpoint root and kind of checkpoint file, for
    any table of ``bucket, object_key, size_bytes`` (an object inventory or
    the live objects of a listing); keys outside a checkpoint are skipped."""
    objs = objects.withColumn("root", checkpoint_root(F.col("object_key")))
    objs = objs.where(F.col("root").isNotNull()).withColumn("kind", checkpoint_kind(F.col("object_key")))
    return objs.groupBy("bucket", "root", "kind").agg(
        F.count(F.lit(1)).alias("n_objects"), F.sum("size_bytes").cast("long").alias("total_bytes")
    )


def checkpoint_footprint(versions: DataFrame) -> DataFrame:
    """Live objects and bytes per checkpoint root and kind of file."""
    return footprint(live_objects(versions).select(*KEY, "size_bytes"))


def prefix_usage(versions: DataFrame) -> DataFrame:
    """Live objects and bytes under every directory-like prefix.

    Each live key expands to its prefixes ('' and every leading part ending
    in '/'), which is bounded by the key's depth; the per-prefix aggregate
    then combines map-side.
    """
    live = live_objects(versions).select(*KEY, "size_bytes")
    segments = F.split(F.col("object_key"), "/")
    # Prefix i (0-based) is the first i segments joined, plus '/' when i > 0.
    idx = F.sequence(F.lit(0), F.size(segments) - 1)
    prefixes = F.transform(
        idx,
        lambda i: F.when(i == 0, F.lit("")).otherwise(
            F.concat(F.array_join(F.slice(segments, 1, i), "/"), F.lit("/"))
        ),
    )
    exploded = live.select("bucket", "size_bytes", F.explode(prefixes).alias("prefix"))
    agg = exploded.groupBy("bucket", "prefix").agg(
        F.count(F.lit(1)).alias("n_objects"), F.sum("size_bytes").cast("long").alias("total_bytes")
    )
    depth = (F.length("prefix") - F.length(F.regexp_replace("prefix", "/", ""))).cast("int")
    return agg.select("bucket", "prefix", depth.alias("depth"), "n_objects", "total_bytes")


def storage_class_breakdown(versions: DataFrame) -> DataFrame:
    """Live objects and bytes per bucket and storage class, with each class's
    share of the bucket's live bytes."""
    live = live_objects(versions)
    per_class = live.groupBy("bucket", "storage_class").agg(
        F.count(F.lit(1)).alias("n_objects"), F.sum("size_bytes").cast("long").alias("total_bytes")
    )
    per_bucket = per_class.groupBy("bucket").agg(F.sum("total_bytes").alias("_bucket_bytes"))
    return per_class.join(per_bucket, "bucket").select(
        "bucket", "storage_class", "n_objects", "total_bytes",
        F.try_divide(F.col("total_bytes").cast("double"),
                     F.nullif(F.col("_bucket_bytes"), F.lit(0)).cast("double")).alias("share"),
    )


def deleted_key_purge_plan(versions: DataFrame) -> DataFrame:
    """Every version of each key whose latest version is a delete marker.

    A plan only: nothing is deleted.
    """
    v = distinct_versions(versions, "version_id", "is_delete_marker")
    deleted = latest_versions(versions).where(F.col("is_delete_marker")).select(*KEY)
    return v.join(deleted, KEY, "left_semi").select(
        *KEY, "version_seq", null_version_id(F.col("version_id")).alias("version_id"),
        "is_delete_marker",
    )


def version_history(versions: DataFrame, seq_bucket_width: int = 1 << 40) -> DataFrame:
    """When each data version of each key was the current one.

    ``valid_to`` is the modification time of the key's next version (data or
    marker) in ``version_seq`` order.  The next version is found inside
    fixed-width ranges of ``version_seq`` and across range edges through one
    row per (key, range), so a key with a huge history is spread over many
    tasks.
    """
    v = distinct_versions(versions, "is_delete_marker", "size_bytes", "modified_at")
    nxt = next_in_order(v, KEY, "version_seq", ["version_seq", "modified_at"], seq_bucket_width)
    return nxt.where(~F.col("is_delete_marker")).select(
        *KEY, "version_seq", "size_bytes", F.col("modified_at").alias("valid_from"),
        F.col("next_modified_at").alias("valid_to"), F.col("next_version_seq").isNull().alias("is_current"),
    )


def bucket_daily_growth(versions: DataFrame) -> DataFrame:
    """Per bucket and UTC day: versions and markers created, bytes added, and
    the running total of bytes written."""
    v = distinct_versions(versions, "is_delete_marker", "size_bytes", "modified_at").withColumn("day", utc_date(F.col("modified_at")))
    daily = v.groupBy("bucket", "day").agg(
        F.count(F.lit(1)).alias("new_versions"),
        F.count_if("is_delete_marker").alias("new_markers"),
        F.sum(F.when(~F.col("is_delete_marker"), F.col("size_bytes")).otherwise(0)).cast("long").alias("bytes_added"),
    )
    w = Window.partitionBy("bucket").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_bytes", F.sum("bytes_added").over(w).cast("long"))


def manifest_presence(manifest: DataFrame, versions: DataFrame) -> DataFrame:
    """Each distinct manifest entry flagged present when exactly that bucket
    and key is a live object."""
    entries = manifest.select("manifest_id", *KEY).distinct()
    live = live_objects(versions).select(*KEY, F.lit(True).alias("present"))
    return entries.join(live, KEY, "left").select(
        "manifest_id", *KEY, F.coalesce(F.col("present"), F.lit(False)).alias("present")
    )


def version_delete_plan(manifest: DataFrame, versions: DataFrame) -> DataFrame:
    """For each requested key, the one version whose deletion removes the live
    object without leaving a delete marker.  A plan only."""
    requests = manifest.select(*KEY).distinct()
    live = live_objects(versions)
    return live.join(requests, KEY, "left_semi").select(
        *KEY, null_version_id(F.col("version_id")).alias("version_id")
    )


def manifest_size_mismatch(manifest: DataFrame, versions: DataFrame) -> DataFrame:
    """Manifest entries whose live object differs in size or checksum."""
    entries = manifest.select(
        "manifest_id", *KEY, "expected_size", "expected_etag"
    ).distinct()
    live = live_objects(versions).select(*KEY, F.col("size_bytes").alias("actual_size"), "etag")
    j = entries.join(live, KEY)
    size_ok = F.when(F.col("expected_size").isNotNull(), F.col("expected_size") == F.col("actual_size"))
    etag_ok = F.when(
        F.col("expected_etag").isNotNull(),
        F.coalesce(F.col("expected_etag") == F.col("etag"), F.lit(False)),
    )
    out = j.select("manifest_id", *KEY, "expected_size", "actual_size",
                   size_ok.alias("size_ok"), etag_ok.alias("etag_ok"))
    return out.where(~F.coalesce(F.col("size_ok"), F.lit(True)) | ~F.coalesce(F.col("etag_ok"), F.lit(True)))


_STATE_FILE = r"^(.*?)/state/([0-9]+)/([0-9]+)/([^/]+)$"


def state_file_sizes(versions: DataFrame) -> DataFrame:
    """Live state files per checkpoint root, stateful operator and state
    partition: delta and snapshot files, bytes, and the partition's share of
    its operator's state bytes, to size state partitions and spot skew."""
    key = F.col("object_key")
    live = live_objects(versions).where(F.regexp_like(key, F.lit(_STATE_FILE)))
    files = live.select(
        "bucket",
        F.regexp_extract(key, _STATE_FILE, 1).alias("root"),
        F.regexp_extract(key, _STATE_FILE, 2).cast("int").alias("operator_id"),
        F.regexp_extract(key, _STATE_FILE, 3).cast("int").alias("partition"),
        F.regexp_extract(key, _STATE_FILE, 4).alias("_name"),
        "size_bytes",
    )
    per_part = files.groupBy("bucket", "root", "operator_id", "partition").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("_name").endswith(".delta")).alias("n_delta"),
        F.count_if(F.col("_name").endswith(".snapshot")).alias("n_snapshot"),
        F.sum("size_bytes").cast("long").alias("total_bytes"),
    )
    per_op = per_part.groupBy("bucket", "root", "operator_id").agg(F.sum("total_bytes").alias("_op_bytes"))
    return per_part.join(per_op, ["bucket", "root", "operator_id"]).select(
        "bucket", "root", "operator_id", "partition", "n_files", "n_delta", "n_snapshot", "total_bytes",
        F.try_divide(F.col("total_bytes").cast("double"), F.nullif(F.col("_op_bytes"), F.lit(0)).cast("double"))
        .alias("share_of_operator"),
    )
