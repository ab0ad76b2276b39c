"""Ordered look-ups within a key that stay parallel when one key is huge.

A window partitioned by key alone sends all of a key's rows to one task.
These operators partition by (key, bucket) instead, where the bucket is a
fixed-width range of the ordering column, and carry what crosses a bucket
edge through a table with one row per (key, bucket), which grows with the
ordering span rather than with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(order_value: Column, width: int) -> Column:
    return F.floor(order_value / F.lit(width))


def next_in_order(df: DataFrame, keys: Sequence[str], order_col: str, value_cols: Sequence[str],
                  width: int, order_value: Column | None = None) -> DataFrame:
    """Add ``next_<col>`` for each of ``value_cols``: the values of the row
    that follows in ``order_col`` order within the same ``keys`` (null for
    the last row).  ``order_col`` must be unique within a key; ``width`` is
    the bucket width on ``order_value`` (``order_col`` as a number by
    default)."""
    keys, value_cols = list(keys), list(value_cols)
    value = order_value if order_value is not None else F.col(order_col)
    rows = df.withColumn("_b", _bucket(value, width))
    inner = Window.partitionBy(*keys, "_b").orderBy(order_col)
    nxt = F.lead(F.struct(*[F.col(c) for c in value_cols])).over(inner)
    rows = rows.withColumn("_in", nxt)
    carried = [order_col] + [c for c in value_cols if c != order_col]
    firsts = rows.groupBy(*keys, "_b").agg(F.min(F.struct(*carried)).alias("_first"))
    across = Window.partitionBy(*keys).orderBy("_b")
    edges = firsts.withColumn("_edge", F.lead("_first").over(across)).select(*keys, "_b", "_edge")
    out = rows.join(edges, [*keys, "_b"], "left")
    pick = F.coalesce(F.col("_in"), F.struct(*[F.col(f"_edge.{c}").alias(c) for c in value_cols]))
    out = out.withColumn("_pick", pick)
    return out.select(
        *[c for c in df.columns], *[F.col(f"_pick.{c}").alias(f"next_{c}") for c in value_cols]
    )


def previous_in_order(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value_col: str,
                      width: int, order_value: Column) -> DataFrame:
    """Add ``prev_<value_col>``: the value of the row just before in
    ``order_cols`` order within the same ``keys`` (null for the first)."""
    keys, order_cols = list(keys), list(order_cols)
    rows = df.withColumn("_b", _bucket(order_value, width))
    inner = Window.partitionBy(*keys, "_b").orderBy(*order_cols)
    rows = rows.withColumn("_in", F.lag(F.col(value_col)).over(inner))
    lasts = rows.groupBy(*keys, "_b").agg(F.max(F.struct(*order_cols, value_col)).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_b")
    edges = lasts.withColumn("_edge", F.lag(f"_last.{value_col}").over(across)).select(*keys, "_b", "_edge")
    first_in_bucket = F.row_number().over(inner) == 1
    out = rows.withColumn("_first", first_in_bucket).join(edges, [*keys, "_b"], "left")
    prev = F.when(F.col("_first"), F.col("_edge")).otherwise(F.col("_in"))
    return out.withColumn(f"prev_{value_col}", prev).drop("_b", "_in", "_edge", "_first")


def running_max(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value_col: str,
                width: int, order_value: Column, name: str) -> DataFrame:
    """Add ``name``: the maximum of ``value_col`` over the rows of the same
    ``keys`` up to and including this one in ``order_cols`` order."""
    keys, order_cols = list(keys), list(order_cols)
    rows = df.withColumn("_b", _bucket(order_value, width))
    inner = Window.partitionBy(*keys, "_b").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_in", F.max(value_col).over(inner))
    per_bucket = rows.groupBy(*keys, "_b").agg(F.max(value_col).alias("_m"))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("_carry", F.max("_m").over(earlier)).select(*keys, "_b", "_carry")
    out = rows.join(carry, [*keys, "_b"], "left")
    return out.withColumn(name, F.greatest("_in", "_carry")).drop("_b", "_in", "_carry")
