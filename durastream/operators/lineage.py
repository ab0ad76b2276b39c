"""Copy lineage: follow server-side copies back to the original object."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from durastream.operators.requests import distinct_requests
from durastream.session import shared_dir


def copy_edges(requests: DataFrame) -> DataFrame:
    """One edge per copied object: its source is that of its latest copy
    (by ts, then by the larger request_id)."""
    copies = distinct_requests(requests, "api", "status", "copy_source", "bucket", "object_key", "ts").where(
        (F.col("api") == "s3.CopyObject") & (F.col("status") == 200)
        & F.col("copy_source").contains("/") & F.col("object_key").isNotNull()
    )
    src = F.struct(
        F.substring_index("copy_source", "/", 1).alias("bucket"),
        F.expr("substr(copy_source, instr(copy_source, '/') + 1)").alias("object_key"),
    )
    latest = F.max_by(src, F.struct("ts", "request_id"))
    return copies.groupBy(F.struct("bucket", "object_key").alias("dst")).agg(latest.alias("src"))


def copy_roots(requests: DataFrame) -> DataFrame:
    """For every copy destination, the object its walk of sources ends at.

    Walks advance one source per step, all walks at once, as one join of
    the open walks with the edge table.  A walk ends at an object that is no
    copy's destination (its root, depth = steps taken) or when it would
    revisit an object of its own path (root null, depth = distinct objects
    seen).  Each step's result is checkpointed to the shared folder so the
    plan stays short and survives lost executors; the edge table is
    partitioned by key once and reused by every step.
    """
    spark = requests.sparkSession
    shared_dir(spark)
    edges = copy_edges(requests).checkpoint()
    walks = edges.select(
        F.col("dst").alias("start"), F.col("src").alias("cur"), F.array(F.col("dst")).alias("path")
    )
    done = []
    # Hash-partitioned by key once, so each step shuffles only the open walks.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    nexts = edges.select(F.col("dst").alias("cur"), F.col("src").alias("nxt")).repartition(parts, "cur").checkpoint()
    while True:
        step = walks.join(nexts, "cur", "left")
        cycle = F.array_contains(F.col("path"), F.col("cur"))
        finished = step.where(cycle | F.col("nxt").isNull()).select(
            "start",
            F.when(~cycle, F.col("cur")).alias("root"),
            F.size("path").alias("depth"),
        ).checkpoint()
        done.append(finished)
        walks = step.where(~cycle & F.col("nxt").isNotNull()).select(
            "start", F.col("nxt").alias("cur"), F.concat("path", F.array("cur")).alias("path")
        ).checkpoint()
        if walks.isEmpty():
            break
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.select(
        F.col("start.bucket").alias("bucket"), F.col("start.object_key").alias("object_key"),
        F.col("root.bucket").alias("root_bucket"), F.col("root.object_key").alias("root_key"),
        F.col("depth").cast("int").alias("depth"),
    )
