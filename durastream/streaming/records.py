"""Streams of landed JSON record files and the jobs built on them.

Files land in a folder (any depth) and are read line by line as text, so
numbers keep their text as written.  Where a job needs each record's
``file_path`` and ``line_no``, one task reads a whole file.  The file source logs every file it has taken in
the checkpoint, so a restart reads only files it has not seen.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from durastream.functions.records import RECORD_FIELDS, RECORD_SCHEMA
from durastream.operators.topk import top_k_with_ties
from durastream.session import local_path, new_work_dir
from durastream.sources.landed import decode_lines
from durastream.streaming.runner import ANY_AGE


def _below(path: Column, root: str) -> Column:
    """``path`` relative to the folder ``root``."""
    return F.substring_index(path, local_path(root).rstrip("/") + "/", -1)


#: The columns of Spark's binary file source.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def read_record_lines(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None,
                      numbered: bool = True, small_files: bool = False) -> DataFrame:
    """A stream of the lines ``raw`` of files landing under ``landing``.

    With ``numbered``, each line has its ``file_path`` (relative to
    ``landing``) and ``line_no``; one task then reads a whole file.  Without,
    large files are split among tasks.

    ``small_files`` is for many small files that are not compressed: it reads
    each whole, as bytes, which takes a fraction of the time that the text
    source needs to open a file.
    """
    if small_files:
        reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
    else:
        reader = spark.readStream.format("text").option("wholetext", str(numbered).lower()).option("lineSep", "\n")
    reader = reader.option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(landing)
    value = F.col("content").cast("string") if small_files else F.col("value")
    if not numbered:
        return files.select((F.explode(F.split(value, "\n")) if small_files else value).alias("raw"))
    path = _below(F.col("_metadata.file_path"), landing)
    lines = files.select(path.alias("file_path"), F.posexplode(F.split(value, "\n")).alias("_i", "raw"))
    return lines.select("file_path", (F.col("_i") + 1).cast("int").alias("line_no"), "raw")


def read_records(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None,
                 fields: Sequence[str] | None = None, schema: StructType = RECORD_SCHEMA,
                 numbered: bool = True, small_files: bool = False) -> DataFrame:
    """A stream of decoded records: the ``fields`` of ``schema`` (all when not
    given), after ``file_path`` and ``line_no`` if ``numbered``; blank lines
    give no row.  For ``small_files`` see :func:`read_record_lines`."""
    lines = read_record_lines(spark, landing, max_files_per_trigger, numbered, small_files)
    return decode_lines(lines, "raw", fields, schema)


def keyed_count(records: DataFrame, *keys: str) -> DataFrame:
    """Running count per key over everything the stream has read (state is
    kept in the checkpoint's state store, partial counts combine map-side)."""
    return records.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def write_complete_snapshots(counts: DataFrame, checkpoint: str, snapshots: str,
                             transform: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Emit the whole result after every batch as ``snapshots/batch_id=N``.

    Writing a batch again (a replay after a failure) overwrites its own
    snapshot, so no batch is ever duplicated.  Returns the writer to run.
    """

    def emit(df: DataFrame, batch_id: int) -> None:
        if transform:  # It may read the counts twice, but only one run of the batch may update its state.
            counted = new_work_dir(df.sparkSession, "batch-counts")
            df.write.mode("overwrite").parquet(counted)
            df = transform(df.sparkSession.read.schema(df.schema).parquet(counted))
        df.write.mode("overwrite").parquet(f"{snapshots}/batch_id={batch_id}")

    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(emit)
    )


def write_console(counts: DataFrame, checkpoint: str, num_rows: int = 30) -> DataStreamWriter:
    """Show the whole result after every batch on the console, untruncated."""
    return (
        counts.writeStream.outputMode("complete").format("console")
        .option("numRows", str(num_rows)).option("truncate", "false")
        .option("checkpointLocation", checkpoint)
    )


def zip_counts(spark: SparkSession, landing: str, checkpoint: str, snapshots: str,
               small_files: bool = False) -> DataStreamWriter:
    """The restartable zip-code count: records per Zipcode text, emitted
    whole after every batch as a snapshot."""
    records = read_records(spark, landing, fields=["Zipcode"], numbered=False, small_files=small_files)
    return write_complete_snapshots(keyed_count(records, "Zipcode"), checkpoint, snapshots)


#: The tax fields that some records carry beside the declared record schema.
WAGE_SCHEMA = StructType().add("State", "string").add("TaxReturnsFiled", "long").add("TotalWages", "long")


def state_wages(spark: SparkSession, landing: str, checkpoint: str, snapshots: str,
                max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """Running sums of tax returns and wages per State text, emitted whole after every batch as a snapshot.

    Sums are null where no record has a value; so is ``wages_per_return`` without returns."""
    records = read_records(spark, landing, max_files_per_trigger, schema=WAGE_SCHEMA, numbered=False)
    sums = records.groupBy("State").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("TaxReturnsFiled").alias("tax_returns"), F.sum("TotalWages").alias("total_wages"))
    return write_complete_snapshots(sums.withColumn("wages_per_return", F.try_divide("total_wages", "tax_returns")), checkpoint, snapshots)


def zip_top_k(spark: SparkSession, landing: str, checkpoint: str, out: str, k: int = 10) -> DataStreamWriter:
    """After every batch, the k most frequent non-null zip codes so far,
    ranked with ties (rank = 1 + zip codes with a larger count)."""
    records = read_records(spark, landing, fields=["Zipcode"], numbered=False).where(F.col("Zipcode").isNotNull())

    def top(df: DataFrame) -> DataFrame:
        return top_k_with_ties(df, [], "count", k)

    return write_complete_snapshots(keyed_count(records, "Zipcode"), checkpoint, out, transform=top)


def project_zipcodes(spark: SparkSession, landing: str, checkpoint: str, table: str) -> DataStreamWriter:
    """Project every decoded record to its Zipcode and append to a table."""
    records = read_records(spark, landing, fields=["Zipcode"], numbered=False)
    return append_atomic(records, table, checkpoint)


def append_atomic(records: DataFrame, table: str, checkpoint: str) -> DataStreamWriter:
    """Append a stream to a Parquet table through the file sink's commit log.

    A batch's files become visible only when its log entry is written, so a
    failed batch leaves nothing readers can see, and after a restart the
    batch is written again exactly once.  Read the table with
    :func:`read_committed`, through the table root.
    """
    return (
        records.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", table)
    )


def require(df: DataFrame, condition, message) -> DataFrame:
    """Fail the whole batch when any row breaks ``condition`` (a null result
    breaks it too); placed before an atomic sink, the batch writes nothing."""
    cond = F.coalesce(condition, F.lit(False))
    return df.where(F.assert_true(cond, message).isNull())


def validated_append(spark: SparkSession, landing: str, checkpoint: str, table: str) -> DataStreamWriter:
    """Append the record stream one file per batch; a batch holding a record
    without a Zipcode (an unreadable line included) fails whole and stops
    the stream, naming the file."""
    records = read_records(spark, landing, max_files_per_trigger=1, fields=["Zipcode"]).select(
        "file_path", "line_no", "Zipcode"
    )
    checked = require(
        records, F.col("Zipcode").isNotNull(),
        F.concat(F.lit("record without Zipcode in "), F.col("file_path"), F.lit(" line "),
                 F.col("line_no").cast("string")),
    )
    return append_atomic(checked, table, checkpoint)


def source_batches(spark: SparkSession, checkpoint: str, landing: str) -> DataFrame:
    """``file_path`` (relative to ``landing``) and ``batch_id`` of every file
    that a stream of one file source has taken.

    The source log numbers the sets of files it took, and keeps the numbers
    when it is compacted.  They are the query's batch ids as long as every
    batch had new files; a checkpoint that says otherwise raises an error.
    """
    taken = F.get_json_object("value", "$.logOffset").cast("long")
    offsets = spark.read.text(f"{checkpoint}/offsets").select(F.col("_metadata.file_name").alias("batch"), taken.alias("taken"))
    other = offsets.where(F.col("taken") != F.col("batch").cast("long")).first()
    if other is not None:
        raise ValueError(f"batch {other['batch']} of {checkpoint} took file set {other['taken']}")
    entry = F.from_json("value", "path string, batchId long")
    entries = spark.read.text(f"{checkpoint}/sources/0").select(entry.alias("entry")).where("entry.path is not null")
    return entries.select(_below(F.col("entry.path"), landing).alias("file_path"), F.col("entry.batchId").alias("batch_id")).distinct()


def read_committed(spark: SparkSession, table: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a file-sink table as its readers see it: only files its commit log
    lists.  Join it with :func:`source_batches` by ``file_path`` for the batch
    that wrote each row.  A table whose first batch failed has no file to take
    the columns from, so ``schema`` must name them."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(table)


def write_by_batch(records: DataFrame, out: str, checkpoint: str,
                   on_written: Callable[[int], None] | None = None) -> DataStreamWriter:
    """Write every batch to its own folder ``out/batch_id=N`` with overwrite,
    so a replayed batch replaces its earlier output.  ``on_written`` is
    called after a batch's output is written and before it is committed."""

    def emit(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        if on_written is not None:
            on_written(batch_id)

    return records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(emit)


def read_state(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """A streaming aggregation's keyed state as of a batch, read straight
    from its checkpoint without rerunning the query: ``key.*`` and
    ``value.*`` columns flattened."""
    reader = spark.read.format("statestore")
    if batch_id is not None:
        reader = reader.option("batchId", str(batch_id))
    state = reader.load(checkpoint)
    return state.select("key.*", "value.*")


RECORD_COLUMNS = ["file_path", "line_no", *RECORD_FIELDS]
