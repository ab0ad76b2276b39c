"""Top-k per group with ties, safe for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, group_cols: Sequence[str], value_col: str, k: int, salts: int = 64) -> DataFrame:
    """Rows whose ``rank`` (1 + rows of the group with a strictly larger
    value) is at most ``k``; ties at the k-th place are all kept.

    A ranking window over a whole group puts the group in one task.  Instead,
    rows are counted per distinct value, and the largest ``k`` values of each
    of ``salts`` sub-groups go on, so the places are computed from at most
    ``salts * k`` counts per group, however many rows tie.  The rows are then
    found by their value.  ``df`` is read twice.
    """
    group_cols = list(group_cols)
    counts = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
    largest_first = F.col(value_col).desc()
    salted = counts.withColumn("_salt", F.pmod(F.xxhash64(value_col), F.lit(salts)))
    local = Window.partitionBy(*group_cols, "_salt").orderBy(largest_first)
    highest = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    before = Window.partitionBy(*group_cols).orderBy(largest_first).rowsBetween(Window.unboundedPreceding, -1)
    rank = (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).alias("rank")
    keys = [*group_cols, value_col]
    places = highest.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(keys)], rank).where(F.col("rank") <= k)
    same = [df[c].eqNullSafe(places[f"_{i}"]) for i, c in enumerate(keys)]
    return df.join(places, same).select(*[df[c] for c in df.columns], F.col("rank").cast("int").alias("rank"))
