"""Small helpers for the DataFrames of a corpus job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from durastream.session import new_work_dir


def saved(frame: DataFrame, name: str, **options: object) -> DataFrame:
    """Write a result that several steps read to the shared folder, and read it from there.

    Lost executors then cost no recomputation, and the steps know the table's size.  ``options`` are those of the writer.
    """
    path = new_work_dir(frame.sparkSession, name)
    frame.write.mode("overwrite").options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def fold(key: str | Column, folds: int) -> Column:
    """A stable fold from 0 to ``folds`` - 1 for each key; null keys are in fold 0."""
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))
