"""Batch analytics over decoded zip-code records and their landed files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from durastream.functions.paths import strip_ws
from durastream.functions.records import RECORD_FIELDS, is_blank, is_json_object, line_problem, quote_numbers
from durastream.operators.copies import distinct_copies
from durastream.sources.landed import decoded_records, distinct_lines, record_lines


def keyed_count(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per distinct key; nulls form their own group.  Map-side partial
    counts keep the shuffle at one row per key and task, even for hot keys."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def state_zip_counts(landed: DataFrame) -> DataFrame:
    """Decoded records per (State, Zipcode) over all landed files."""
    return keyed_count(decoded_records(landed, fields=["State", "Zipcode"], with_landed_at=False), "State", "Zipcode")


def state_city_zip_rollup(landed: DataFrame) -> DataFrame:
    """Record counts by (State, City, Zipcode) with subtotals at every level.

    ``level`` tells a subtotal (fewer grouping columns) from a null data value.
    """
    recs = decoded_records(landed, fields=["State", "City", "Zipcode"], with_landed_at=False)
    rolled = recs.rollup("State", "City", "Zipcode").agg(
        F.count(F.lit(1)).alias("count"), F.grouping_id().alias("_gid")
    )
    level = (F.lit(3) - F.bit_count(F.col("_gid"))).cast("int")
    return rolled.select(level.alias("level"), "State", "City", "Zipcode", "count")


def quarantine_split(landed: DataFrame) -> DataFrame:
    """Every non-blank line with its decoded fields and, for lines that cannot
    be ingested, a ``reason``: 'malformed' or 'bad_type'."""
    recs = decoded_records(landed, keep_raw=True, with_landed_at=False)
    return recs.withColumn("reason", line_problem(F.col("raw"), F.col("RecordNumber")))


def duplicate_records(landed: DataFrame) -> DataFrame:
    """Trimmed record texts that occur in at least two distinct files."""
    lines = record_lines(landed, "raw").select("file_path", strip_ws(F.col("raw")).alias("record"))
    return (
        lines.groupBy("record")
        .agg(F.countDistinct("file_path").alias("n_files"), F.count(F.lit(1)).alias("n_lines"))
        .where(F.col("n_files") >= 2)
    )


def identical_files(landed: DataFrame) -> DataFrame:
    """Files whose whole content repeats another file's under a different name.

    A file's content is the set of its distinct ``(line_no, raw)`` lines.  It
    is fingerprinted by an order-independent sum of two independent 64-bit
    hashes per line, together with its line count and byte count, so files
    group by one small row each and no file is ever gathered into one task.
    """
    lines = distinct_lines(landed, "raw")
    h1 = F.xxhash64(F.col("line_no"), F.col("raw")).cast("decimal(38,0)")
    h2 = F.hash(F.col("raw"), F.col("line_no")).cast("decimal(38,0)") * F.lit(4294967311)
    prints = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.octet_length("raw")).alias("bytes"),
        F.sum(h1).alias("h1"),
        F.sum(h2 + F.col("line_no").cast("decimal(38,0)")).alias("h2"),
    )
    fingerprint = ["n", "bytes", "h1", "h2"]
    groups = prints.groupBy(*fingerprint).agg(
        F.min("file_path").alias("group_first"), F.count(F.lit(1)).alias("group_size")
    ).where(F.col("group_size") >= 2)
    return prints.join(groups, fingerprint).select("file_path", "group_first", "group_size")


def zip_first_seen(landed: DataFrame) -> DataFrame:
    """Per zip code: earliest landing time, the first file landed then, and
    the number of distinct files carrying it."""
    recs = decoded_records(landed, fields=["Zipcode"]).where(F.col("Zipcode").isNotNull())
    first = F.min(F.struct("landed_at", "file_path"))
    return recs.groupBy("Zipcode").agg(
        first.alias("_first"), F.countDistinct("file_path").alias("n_files")
    ).select(
        "Zipcode",
        F.col("_first.landed_at").alias("first_landed_at"),
        F.col("_first.file_path").alias("first_file"),
        "n_files",
    )


def consistency_check(landed: DataFrame) -> DataFrame:
    """Zip codes whose records spell the city differently or name more than
    one state."""
    recs = decoded_records(landed, fields=["Zipcode", "City", "State"], with_landed_at=False).where(F.col("Zipcode").isNotNull())
    return (
        recs.groupBy("Zipcode")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.countDistinct("City").alias("n_variants"),
            F.countDistinct(F.upper(strip_ws(F.col("City")))).alias("n_cities"),
            F.countDistinct("State").alias("n_states"),
        )
        .where((F.col("n_variants") > 1) | (F.col("n_states") > 1))
    )


def location_parts(landed: DataFrame) -> DataFrame:
    """Split each record's Location code at its first three '-' and check the
    parts against the record's own fields."""
    recs = decoded_records(
        landed, fields=["Location", "WorldRegion", "Country", "State", "City"], with_landed_at=False
    ).where(
        F.col("Location").isNotNull()
    )
    parts = F.split(F.col("Location"), "-", 4)
    n = F.size(parts)

    def part(i: int):
        return F.when(n > i, parts.getItem(i))

    out = recs.select(
        "file_path", "line_no",
        part(0).alias("loc_region"), part(1).alias("loc_country"),
        part(2).alias("loc_state"), part(3).alias("loc_city"),
        "WorldRegion", "Country", "State", "City",
    )
    consistent = F.coalesce(
        (F.col("loc_region") == F.col("WorldRegion"))
        & (F.col("loc_country") == F.col("Country"))
        & (F.col("loc_state") == F.col("State"))
        & (F.col("loc_city") == F.regexp_replace(F.col("City"), " ", "")),
        F.lit(False),
    )
    return out.select(
        "file_path", "line_no", "loc_region", "loc_country", "loc_state", "loc_city",
        consistent.alias("consistent"),
    )


def file_profile(landed: DataFrame) -> DataFrame:
    """Per landed file: lines, blank lines, unreadable lines, records, bytes."""
    lines = distinct_lines(landed, "landed_at", "raw")
    blank = is_blank(F.col("raw"))
    malformed = ~blank & ~is_json_object(F.col("raw"))
    prof = lines.groupBy("file_path").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(blank).alias("n_blank"),
        F.count_if(malformed).alias("n_malformed"),
        F.sum(F.octet_length("raw")).cast("long").alias("raw_bytes"),
    )
    return prof.select(
        "file_path", "landed_at", "n_lines", "n_blank", "n_malformed",
        (F.col("n_lines") - F.col("n_blank") - F.col("n_malformed")).alias("n_records"),
        "raw_bytes",
    )


def zip_distinct_by_state(landed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per state: exact record count and a HyperLogLog++ estimate of its
    distinct zip codes (relative standard deviation ``rsd``)."""
    recs = decoded_records(landed, fields=["State", "Zipcode"], with_landed_at=False).where(
        F.col("State").isNotNull()
    )
    return recs.groupBy("State").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.approx_count_distinct("Zipcode", rsd).alias("approx_zips"),
    )


def schema_drift(landed: DataFrame) -> DataFrame:
    """The fields that record lines really carry, by kind of value, next to the declared schema.

    One row for each field and ``json_type``: string, integer (a number without a point or exponent), fraction, boolean,
    null, object or array, or ``absent`` for lines without a declared field.  ``n_lost`` counts lines whose value the
    declared schema drops or nulls, and ``first_landed_at`` tells since when such values arrive.  Lines that are not one
    JSON object are skipped.

    Each number is first put in quotes behind a mark of its line, so that it is told from text and keeps its spelling.
    """
    lines = landed.where(is_json_object(F.col("raw"))).withColumn("mark", F.xxhash64("raw").cast("string"))
    fields = F.expr("try_variant_get(try_parse_json(marked), '$', 'map<string, variant>')")
    found = lines.withColumn("marked", quote_numbers(F.col("raw"), F.col("mark"))).select("file_path", "line_no", "landed_at", "mark", fields.alias("fields"))

    def entry(name: Column, value: Column) -> Column:
        kind, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
        number = F.when(kind == "STRING", F.when(text.startswith(F.col("mark")), F.substring(text, F.length("mark") + 1, F.length(text))))
        named = (
            F.when(number.isNotNull(), F.when(F.regexp_like(number, F.lit("[.eE]")), "fraction").otherwise("integer"))
            .when(kind == "VOID", "null").when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise(F.lower(kind))
        )
        fits = (named == "integer") & number.try_cast("int").isNotNull()
        declared = name.isin(RECORD_FIELDS)
        lost = (named != "null") & (~declared | ((name == "RecordNumber") & ~F.coalesce(fits, F.lit(False))))
        return F.struct(name.alias("field"), named.alias("json_type"), lost.alias("lost"))

    carried = F.transform(F.map_entries("fields"), lambda e: entry(e["key"], e["value"]))
    missing = F.array_except(F.array(*map(F.lit, RECORD_FIELDS)), F.map_keys("fields"))
    absent = F.transform(missing, lambda name: F.struct(name.alias("field"), F.lit("absent").alias("json_type"), F.lit(False).alias("lost")))
    # Copies of a line are reduced to one while only its short entries are left.
    entries = distinct_copies(found.select("file_path", "line_no", "landed_at", F.concat(carried, absent).alias("entries")), ["file_path", "line_no"])
    return entries.select("landed_at", F.inline("entries")).groupBy("field", "json_type").agg(
        F.first(F.col("field").isin(RECORD_FIELDS)).alias("is_declared"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("lost").alias("n_lost"),
        F.min("landed_at").alias("first_landed_at"),
    )
