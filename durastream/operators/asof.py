"""As-of lookup: for each event, the latest version in effect at its time.

Spark has no as-of join.  A plain range join (key equal, version time <=
event time) emits every (event, earlier version) pair, and a window over a
whole key puts a hot key in one task.  This operator splits time into fixed
buckets instead:

1. versions are reduced to their maximum per (key, bucket);
2. a window over those per-bucket maxima, one row per (key, bucket) and so
   bounded by the time span rather than the data, carries the maximum of all
   earlier buckets into each bucket that has events;
3. inside one (key, bucket) a running maximum over versions and events
   sorted by time finds the in-bucket part.

The answer is the larger of the carried and in-bucket maxima.  A hot key is
spread over as many tasks as it has busy buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_latest(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    event_time: str,
    version_time: str,
    order_col: str,
    value_cols: Sequence[str],
    bucket_micros: int = 3_600_000_000,
) -> DataFrame:
    """Add to ``events`` the ``order_col`` and ``value_cols`` of the version
    with the highest ``order_col`` among versions of the same ``keys`` whose
    ``version_time`` is at or before the event's ``event_time`` (nulls when
    there is none).

    ``order_col`` must be unique within a key.  Event columns other than the
    keys are kept as they are.
    """
    keys = list(keys)
    value_cols = list(value_cols)
    top = F.struct(F.col(order_col), *[F.col(c) for c in value_cols])

    def bucket(col: str):
        return F.floor(F.unix_micros(F.col(col)) / F.lit(bucket_micros))

    ver = versions.select(*keys, bucket(version_time).alias("_b"),
                          F.unix_micros(F.col(version_time)).alias("_t"), top.alias("_v"))
    ev = events.withColumn("_b", bucket(event_time)).withColumn("_t", F.unix_micros(F.col(event_time)))

    # 1-2: maximum of all earlier buckets, per (key, bucket with events).
    per_bucket = ver.groupBy(*keys, "_b").agg(F.max("_v").alias("_m"))
    ev_buckets = ev.select(*keys, "_b").distinct().withColumn("_m", F.lit(None).cast(per_bucket.schema["_m"].dataType))
    earlier = Window.partitionBy(*keys).orderBy("_b").rangeBetween(Window.unboundedPreceding, -1)
    carried = (
        per_bucket.withColumn("_e", F.lit(False))
        .unionByName(ev_buckets.withColumn("_e", F.lit(True)))
        .withColumn("_carry", F.max("_m").over(earlier))
        .where("_e")
        .select(*keys, "_b", "_carry")
    )

    # 3: running maximum inside each (key, bucket); versions sort before
    # events of the same instant so that "at or before" holds.
    ev_cols = [c for c in ev.columns if c not in keys and c not in ("_b", "_t")]
    ev_rows = ev.select(*keys, "_b", "_t", F.lit(1).alias("_kind"),
                        F.struct(*ev_cols).alias("_ev"),
                        F.lit(None).cast(ver.schema["_v"].dataType).alias("_v"))
    ver_rows = ver.join(ev.select(*keys, "_b").distinct(), [*keys, "_b"], "left_semi").select(
        *keys, "_b", "_t", F.lit(0).alias("_kind"),
        F.lit(None).cast(ev_rows.schema["_ev"].dataType).alias("_ev"), "_v",
    )
    running = Window.partitionBy(*keys, "_b").orderBy("_t", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    inside = (
        ver_rows.unionByName(ev_rows)
        .withColumn("_in", F.max("_v").over(running))
        .where(F.col("_kind") == 1)
    )
    joined = inside.join(carried, [*keys, "_b"], "left")
    best = F.greatest(F.col("_in"), F.col("_carry"))
    return joined.select(
        *keys, *[F.col(f"_ev.{c}").alias(c) for c in ev_cols],
        best[order_col].alias(order_col), *[best[c].alias(c) for c in value_cols],
    )
