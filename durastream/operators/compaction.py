"""Many small landed files rewritten as few large ones, bounded by bytes.

The lines of a day are laid end to end, and each stretch of half the largest file size becomes one file: whatever
begins there goes in it.  A line that would make its file too large is the stretch's last and gets a file of its own; it
then reaches beyond the next stretch, so a day never has more files than stretches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from durastream.functions.paths import utc_date
from durastream.functions.records import is_blank

MOST_BYTES = 10_000_000
#: Running sums are taken over parts of a day of about so many bytes, each sorted in one task.
PART_BYTES = 64_000_000
KEY = ("file_path", "line_no")


def laid_end_to_end(landed: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """The distinct lines that aren't blank, with their ``day``, ``size`` in bytes, ``part`` of the day, and the sum
    ``before`` of the sizes of the part's earlier lines.

    Parts are dealt by a hash of the line's key, so a day or file of any size is spread evenly, and copies of a line meet.
    """
    lines = landed.where(~is_blank(F.col("raw"))).select(*KEY, "landed_at", "raw", utc_date(F.col("landed_at")).alias("day"), F.octet_length("raw").cast("long").alias("size"))
    parts = lines.groupBy("day").agg(F.ceil(F.sum("size") / part_bytes).alias("n_parts"))
    dealt = lines.join(parts, "day").withColumn("part", F.pmod(F.xxhash64(*KEY), F.greatest("n_parts", F.lit(1)))).drop("n_parts")
    in_part = Window.partitionBy("day", "part").orderBy(*KEY)
    same = F.lag("file_path").over(in_part).eqNullSafe(F.col("file_path")) & F.lag("line_no").over(in_part).eqNullSafe(F.col("line_no"))
    first = dealt.withColumn("copy", same).where(~F.col("copy")).drop("copy")
    earlier = in_part.rowsBetween(Window.unboundedPreceding, -1)
    return first.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))


def dealt_to_files(lines: DataFrame, most_bytes: int = MOST_BYTES) -> tuple[DataFrame, int]:
    """Lines from :func:`laid_end_to_end` with the number ``file`` of their new file, and the number of files.

    ``lines`` is read several times, so it should be a saved table.
    """
    stretch = most_bytes // 2
    totals = lines.groupBy("day", "part").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy("day").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("day", "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    placed = lines.join(starts, ["day", "part"]).withColumn("at", F.col("offset") + F.col("before"))
    placed = placed.withColumn("stretch", F.expr(f"at div {stretch}"))
    # A stretch's last line, if it ends too far from the first to share a file.
    ends = placed.groupBy("day", "stretch").agg(F.min("at").alias("low"), F.max(F.col("at") + F.col("size")).alias("high"), F.max("at").alias("last"))
    ends = ends.withColumn("alone", (F.col("high") - F.col("low") > most_bytes) & (F.col("last") > F.col("low")))
    counts = Window.partitionBy("day").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    n_files = F.lit(1) + F.col("alone").cast("int")
    in_day = ends.select("day", "stretch", "last", "alone", F.coalesce(F.sum(n_files).over(counts), F.lit(0)).alias("number"), n_files.alias("n"))
    days = in_day.groupBy("day").agg(F.sum("n").alias("n"))
    # One row for each day.
    before_day = days.select("day", (F.sum("n").over(Window.orderBy("day")) - F.col("n")).alias("first"))
    numbers = in_day.join(before_day, "day")
    own_file = (F.col("alone") & (F.col("at") == F.col("last"))).cast("int")
    dealt = placed.join(numbers, ["day", "stretch"]).withColumn("file", (F.col("first") + F.col("number") + own_file).cast("int"))
    return dealt.select("day", *KEY, "landed_at", "raw", "file"), days.agg(F.sum("n")).first()[0] or 0


def compact(landed: DataFrame, table: str, work: str, most_bytes: int = MOST_BYTES, part_bytes: int = PART_BYTES) -> DataFrame:
    """Write the distinct lines of ``landed`` that aren't blank to ``table``, by ``day`` of landing, in files of at most
    ``most_bytes`` of line text, and report each day: files and lines read, their bytes, and files written.

    A line longer than that has a file of its own.  Days that are written again replace their earlier files; other days
    stay.  Raises an error, and reports nothing, if the table doesn't hold exactly the lines that were read.  ``work`` is a
    shared folder for the lines in between.
    """
    spark = landed.sparkSession
    path = f"{work}/lines-{uuid.uuid4().hex[:12]}"
    laid_end_to_end(landed, part_bytes).write.parquet(path)
    lines = spark.read.parquet(path)
    dealt, n_files = dealt_to_files(lines, most_bytes)
    if n_files:
        one_file_a_task = dealt.repartitionById(n_files, "file").drop("file")
        one_file_a_task.sortWithinPartitions("day", *KEY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table)
    else:
        dealt.drop("file").write.mode("append").partitionBy("day").parquet(table)
    schema = "file_path string, line_no int, landed_at timestamp, raw string, day date"
    written = spark.read.schema(schema).parquet(table).withColumn("new_file", F.col("_metadata.file_path")).join(lines.select("day").distinct(), "day", "left_semi")

    def contents(rows: DataFrame) -> list:
        """Count and hash sum of the lines of each day."""
        digest = F.sum(F.xxhash64(*KEY, "landed_at", "raw").cast("decimal(38, 0)"))
        return sorted(map(tuple, rows.groupBy("day").agg(F.count("*"), digest).collect()))

    if contents(written) != contents(lines):
        raise ValueError(f"{table} does not hold the lines that were read")
    return written.groupBy("day").agg(
        F.countDistinct("file_path").alias("n_files_in"),
        F.count("*").alias("n_lines"),
        F.sum(F.octet_length("raw")).cast("long").alias("n_bytes"),
        F.countDistinct("new_file").alias("n_files_out"),
    )
