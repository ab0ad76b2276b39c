"""What a streaming query's checkpoint costs under different settings."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from durastream.sources.objects import inventory
from durastream.streaming.runner import query_settings, run

CHECKSUMS = "spark.sql.streaming.checkpoint.fileChecksum.enabled"


@dataclass(frozen=True)
class CheckpointCost:
    #: From the start of the first batch to its commit, as the query reports it.
    seconds: float
    #: Files in the checkpoint folder, hidden ones included, and their bytes.
    n_files: int
    total_bytes: int


def checkpoint_cost(spark: SparkSession, writer: Callable[[str], DataStreamWriter], checkpoint: str, state_parts: int, checksums: bool) -> CheckpointCost:
    """Run one batch of the query that ``writer`` makes for a new ``checkpoint`` folder, and measure that folder.

    The session's settings are as before afterwards.
    """
    with query_settings(spark, {CHECKSUMS: str(checksums).lower()}):
        query = run(writer(checkpoint), spark, state_parts=state_parts)
    first = next((progress for progress in query.recentProgress if progress.batchId == 0), None)
    if first is None:
        raise ValueError("the query had no input")
    parent, name = os.path.split(checkpoint.rstrip("/"))
    files, size = inventory(spark, parent, name).agg(F.count("*"), F.coalesce(F.sum("size_bytes"), F.lit(0))).first()
    return CheckpointCost(first.batchDuration / 1000, files, size)
