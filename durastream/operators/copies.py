"""One row per record when a table repeats some records as identical copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def distinct_copies(df: DataFrame, key: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key`` for tables whose rows equal in ``key`` are identical
    copies, keeping ``key`` plus ``cols`` (all columns when not given).

    Because copies are identical, a ``distinct`` over the key and the wanted
    columns is one row per key.  It runs as a hash aggregate that combines
    map-side and reads only those columns, where ``dropDuplicates(key)``
    would keep the other columns with ``first`` and fall back to a
    sort-based aggregate for text columns.
    """
    key = list(key)
    wanted = list(cols) if cols is not None else list(df.columns)
    return df.select(*key, *[c for c in wanted if c not in key]).distinct()
