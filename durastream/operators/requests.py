"""Audits of an object-store request log.

``api_requests`` rows are one request each as the server logged it; rows
equal in ``request_id`` are copies of one request, so de-duplication
shuffles on that one column.  Every aggregate here combines map-side, which
keeps the hot object (a tenth of all requests) from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from durastream.functions.paths import split_uri, utc_date, utc_hour, utc_minute, utc_second
from durastream.operators.asof import asof_latest
from durastream.operators.copies import distinct_copies
from durastream.operators.ordered import previous_in_order, running_max
from durastream.operators.topk import top_k_with_ties
from durastream.operators.versions import distinct_versions


def distinct_requests(requests: DataFrame, *cols: str) -> DataFrame:
    """One row per request with ``request_id`` and ``cols`` (all columns when
    none are named): repeated deliveries removed."""
    return distinct_copies(requests, ["request_id"], cols or None)


def run_requests(requests: DataFrame, *cols: str) -> DataFrame:
    """Distinct requests that belong to a benchmark run."""
    return distinct_requests(requests.where(F.col("run_id").isNotNull()), "run_id", *cols)


def uri_split(requests: DataFrame) -> DataFrame:
    """Bucket and key of every request target, with a validity flag."""
    parts = split_uri(F.col("uri"))
    return distinct_requests(requests, "uri").select(
        "request_id", parts["bucket"].alias("bucket"), parts["key"].alias("key"),
        parts["is_valid"].alias("is_valid"),
    )


def clean_requests(requests: DataFrame) -> DataFrame:
    """The request log as a clean table: one row per request, its UTC day,
    and the target split into bucket and key."""
    parts = split_uri(F.col("uri"))
    return distinct_requests(requests).select(
        "request_id", utc_date(F.col("ts")).alias("day"), "run_id", "ts", "api", "bucket",
        "object_key", "status", "rx_bytes", "tx_bytes", "duration_us",
        parts["bucket"].alias("uri_bucket"), parts["key"].alias("uri_key"),
        parts["is_valid"].alias("uri_valid"),
    )


def api_profile(requests: DataFrame, error_from: int = 500) -> DataFrame:
    """Calls, bytes in and out and server errors per run and API, plus a
    'TOTAL' row per run (grouping sets (run_id, api) and (run_id))."""
    r = distinct_requests(requests, "run_id", "api", "rx_bytes", "tx_bytes", "status")
    agg = r.groupingSets(
        [["run_id", "api"], ["run_id"]], "run_id", "api"
    ).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.sum("rx_bytes").cast("long").alias("rx_bytes"),
        F.sum("tx_bytes").cast("long").alias("tx_bytes"),
        F.count_if(F.col("status") >= error_from).alias("n_errors"),
        F.grouping("api").alias("_total"),
    )
    api = F.when(F.col("_total") == 1, F.lit("TOTAL")).otherwise(F.col("api"))
    return agg.select("run_id", api.alias("api"), "n_calls", "rx_bytes", "tx_bytes", "n_errors")


def _run_stats(requests: DataFrame) -> DataFrame:
    r = run_requests(requests, "ts")
    return r.groupBy("run_id").agg(
        (F.max(F.unix_micros("ts")) - F.min(F.unix_micros("ts"))).alias("elapsed_us"),
        F.count(F.lit(1)).alias("n_calls"),
    )


def call_amplification(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: elapsed time, calls, calls per object touched, and calls
    relative to the baseline run (lowest run_id with manager 'rename')."""
    r = run_requests(requests, "ts", "bucket", "object_key").join(runs.select("run_id"), "run_id", "left_semi")
    stats = r.groupBy("run_id").agg(
        (F.max(F.unix_micros("ts")) - F.min(F.unix_micros("ts"))).alias("elapsed_us"),
        F.count(F.lit(1)).alias("n_calls"),
    )
    objs = (
        r.where(F.col("object_key").isNotNull())
        .groupBy("run_id").agg(F.count_distinct("bucket", "object_key").alias("n_objects"))
    )
    baseline_id = runs.where(F.col("manager") == "rename").agg(F.min("run_id")).scalar()
    baseline_calls = r.where(F.col("run_id") == baseline_id).agg(F.count(F.lit(1))).scalar()
    j = stats.join(objs, "run_id", "left").fillna(0, ["n_objects"])
    return j.select(
        "run_id", "elapsed_us", "n_calls", "n_objects",
        F.try_divide(F.col("n_calls").cast("double"), F.nullif(F.col("n_objects"), F.lit(0))).alias("calls_per_object"),
        F.try_divide(F.col("n_calls").cast("double"), F.nullif(baseline_calls, F.lit(0))).alias("calls_vs_baseline"),
    )


def run_pair_comparison(runs: DataFrame, requests: DataFrame) -> DataFrame:
    """Each run with a paired run: both runs' elapsed time and calls, the
    speed-up and the call reduction."""
    stats = _run_stats(requests)
    mine = stats.select("run_id", "elapsed_us", "n_calls")
    theirs = stats.select(F.col("run_id").alias("paired_run_id"),
                          F.col("elapsed_us").alias("pair_elapsed_us"),
                          F.col("n_calls").alias("pair_n_calls"))
    pairs = runs.where(F.col("paired_run_id").isNotNull()).select("run_id", "paired_run_id")
    j = pairs.join(mine, "run_id", "left").join(theirs, "paired_run_id", "left")

    def ratio(num: str, den: str):
        return F.try_divide(F.col(num).cast("double"), F.nullif(F.col(den), F.lit(0)).cast("double"))

    return j.select(
        "run_id", "paired_run_id", "elapsed_us", "pair_elapsed_us", "n_calls", "pair_n_calls",
        ratio("pair_elapsed_us", "elapsed_us").alias("speedup"),
        ratio("pair_n_calls", "n_calls").alias("call_reduction"),
    )


def rename_commits(requests: DataFrame) -> DataFrame:
    """Write-then-rename commits per run, and copies whose temporary source
    was never deleted.

    A copy joins the same run's successful puts and deletes of its source
    key; each side is first reduced to one row per (run, key) holding the
    earliest put and latest delete, so the join never fans out.
    """
    r = run_requests(requests, "ts", "api", "status", "copy_source", "bucket", "object_key")
    copies = r.where(
        (F.col("api") == "s3.CopyObject") & (F.col("status") == 200) & F.col("copy_source").contains("/")
    ).select(
        "run_id", "request_id", "ts",
        F.substring_index("copy_source", "/", 1).alias("src_bucket"),
        F.expr("substr(copy_source, instr(copy_source, '/') + 1)").alias("src_key"),
    )
    src = ["run_id", "src_bucket", "src_key"]
    puts = r.where((F.col("api") == "s3.PutObject") & (F.col("status") == 200)).groupBy(
        "run_id", F.col("bucket").alias("src_bucket"), F.col("object_key").alias("src_key")
    ).agg(F.min("ts").alias("first_put"))
    dels = r.where((F.col("api") == "s3.DeleteObject") & F.col("status").isin(200, 204)).groupBy(
        "run_id", F.col("bucket").alias("src_bucket"), F.col("object_key").alias("src_key")
    ).agg(F.max("ts").alias("last_delete"))
    j = copies.join(puts, src, "left").join(dels, src, "left")
    has_put = F.coalesce(F.col("first_put") <= F.col("ts"), F.lit(False))
    has_del = F.coalesce(F.col("last_delete") >= F.col("ts"), F.lit(False))
    return j.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.count_if(has_put & has_del).alias("n_renames"),
        F.count_if(has_put & ~has_del).alias("n_leftover"),
    )


def rename_copy_bytes(requests: DataFrame) -> DataFrame:
    """Bytes that each run copied through write-then-rename commits, and bytes that it wrote directly.

    A commit is a copy of an object that the run put before and deletes afterwards; it copied the bytes of the latest
    such put.  A put whose object the run doesn't copy at its time or later is direct.  Puts are found as of the copy's
    time, hour by hour, so an object with very many requests is not gathered in one task.
    """
    r = run_requests(requests, "ts", "api", "status", "copy_source", "bucket", "object_key", "rx_bytes").withColumn("id", F.col("request_id"))
    key = ["run_id", "b", "k"]
    named = F.col("object_key").isNotNull()
    puts = r.where((F.col("api") == "s3.PutObject") & (F.col("status") == 200))
    keyed_puts = puts.where(named).select("run_id", F.col("bucket").alias("b"), F.col("object_key").alias("k"), "ts", "id", "rx_bytes")
    copies = r.where((F.col("api") == "s3.CopyObject") & (F.col("status") == 200) & F.col("copy_source").contains("/")).select(
        "run_id", F.substring_index("copy_source", "/", 1).alias("b"), F.expr("substr(copy_source, instr(copy_source, '/') + 1)").alias("k"), "ts", "id")
    last_copy = copies.groupBy(*key).agg(F.max("ts").alias("last_copy"))
    read_later = F.coalesce(F.col("last_copy") >= F.col("ts"), F.lit(False))
    direct = keyed_puts.join(last_copy, key, "left").where(~read_later).select("run_id", "rx_bytes")
    direct = direct.unionByName(puts.where(~named).select("run_id", "rx_bytes"))
    deletes = r.where(named & (F.col("api") == "s3.DeleteObject") & F.col("status").isin(200, 204)).groupBy(
        "run_id", F.col("bucket").alias("b"), F.col("object_key").alias("k")).agg(F.max("ts").alias("last_delete"))
    found = asof_latest(copies, keyed_puts.withColumn("put", F.struct("ts", "id")), key, "ts", "ts", "put", ["rx_bytes"])
    renames = found.where("put is not null").join(deletes, key).where(F.col("last_delete") >= F.col("ts"))
    parts = r.select("run_id", F.lit(0).alias("n_renames"), F.lit(0).alias("copied_bytes"), F.lit(0).alias("n_direct"), F.lit(0).alias("direct_bytes")).distinct()
    parts = parts.unionByName(renames.select("run_id", F.lit(1).alias("n_renames"), F.col("rx_bytes").alias("copied_bytes")), allowMissingColumns=True)
    parts = parts.unionByName(direct.select("run_id", F.lit(1).alias("n_direct"), F.col("rx_bytes").alias("direct_bytes")), allowMissingColumns=True)
    return parts.groupBy("run_id").agg(*[F.sum(c).cast("long").alias(c) for c in parts.columns[1:]])


def hourly_errors(requests: DataFrame) -> DataFrame:
    """Calls and client and server errors per API and UTC hour of ``ts``."""
    r = distinct_requests(requests, "api", "ts", "status")
    agg = r.groupBy("api", utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(F.col("status").between(400, 499)).alias("n_4xx"),
        F.count_if(F.col("status").between(500, 599)).alias("n_5xx"),
    )
    return agg.withColumn("error_share", F.col("n_5xx") / F.col("n_calls"))


def hot_objects(requests: DataFrame, k: int = 10) -> DataFrame:
    """The k most requested objects of each run, ties at the k-th place kept."""
    r = run_requests(requests, "bucket", "object_key").where(F.col("object_key").isNotNull())
    counts = r.groupBy("run_id", "bucket", "object_key").agg(F.count(F.lit(1)).alias("n_calls"))
    return top_k_with_ties(counts, ["run_id"], "n_calls", k)


def client_sessions(requests: DataFrame, gap_seconds: int = 30, bucket_seconds: int = 60) -> DataFrame:
    """Each client's requests grouped into sessions split by more than
    ``gap_seconds`` of silence (exactly the gap stays in the session).

    A request opens a session when the client's previous request is more
    than the gap before it; each request belongs to the latest opening at or
    before it.  Both look-ups run per (client, minute of ts) with one carry row
    per (client, minute), so a very busy client is spread over many tasks.
    """
    r = distinct_requests(requests, "client_host", "ts", "status")
    t = F.unix_micros("ts")
    order = ["ts", "request_id"]
    width = bucket_seconds * 1_000_000
    r = r.withColumn("_t", t)
    r = previous_in_order(r, ["client_host"], order, "_t", width, t)
    opens = F.col("prev__t").isNull() | (F.col("_t") - F.col("prev__t") > F.lit(gap_seconds * 1_000_000))
    r = r.withColumn("_open", F.when(opens, F.col("_t")))
    r = running_max(r, ["client_host"], order, "_open", width, t, "_session")
    s = r.groupBy("client_host", "_session").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("n_calls"), F.count_if(F.col("status") >= 500).alias("n_errors"),
    )
    return s.select("client_host", "session_start", "session_end", "n_calls", "n_errors")


def throughput_peaks(requests: DataFrame) -> DataFrame:
    """Peak calls per second of each run and the earliest second it occurred."""
    r = run_requests(requests, "ts")
    per_sec = r.groupBy("run_id", utc_second(F.col("ts")).alias("second")).agg(
        F.count(F.lit(1)).alias("n")
    )
    agg = per_sec.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("active_seconds"),
        F.max("n").alias("peak_calls"),
        F.min_by("second", F.struct(-F.col("n"), F.col("second"))).alias("peak_second"),
        F.sum("n").alias("_n"),
    )
    return agg.select("run_id", "active_seconds", "peak_calls", "peak_second",
                      (F.col("_n") / F.col("active_seconds")).alias("mean_calls"))


def volume_anomalies(requests: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Minutes in which an API's call volume exceeds its mean by more than
    ``sigmas`` population standard deviations."""
    r = distinct_requests(requests, "api", "ts")
    per_min = r.groupBy("api", utc_minute(F.col("ts")).alias("minute")).agg(
        F.count(F.lit(1)).alias("n_calls")
    )
    stats = per_min.groupBy("api").agg(F.avg("n_calls").alias("_mu"), F.stddev_pop("n_calls").alias("_sd"))
    j = per_min.join(stats, "api").where(
        (F.col("_sd") > 0) & (F.col("n_calls") > F.col("_mu") + F.lit(sigmas) * F.col("_sd"))
    )
    return j.select("api", "minute", "n_calls", ((F.col("n_calls") - F.col("_mu")) / F.col("_sd")).alias("z"))


def late_arrivals(requests: DataFrame, late_minutes: int = 10) -> DataFrame:
    """Per UTC hour of request time: calls, calls logged more than
    ``late_minutes`` late, and the largest delay in microseconds."""
    r = distinct_requests(requests, "ts", "logged_at")
    delay = F.unix_micros("logged_at") - F.unix_micros("ts")
    return r.groupBy(utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(delay > F.lit(late_minutes * 60_000_000)).alias("n_late"),
        F.max(delay).alias("max_delay_us"),
    )


def latency_quantiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile duration per API
    (Greenwald-Khanna summaries merged across tasks)."""
    r = distinct_requests(requests, "api", "duration_us").where(F.col("duration_us").isNotNull())
    q = F.percentile_approx("duration_us", [0.5, 0.95, 0.99], accuracy)
    agg = r.groupBy("api").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("api", "n", *[F.col("_q")[i].cast("long").alias(name)
                                    for i, name in enumerate(["p50", "p95", "p99"])])


def latency_histogram(requests: DataFrame) -> DataFrame:
    """Durations per API in powers-of-two buckets with cumulative shares.

    Bucket b holds 2^b <= d < 2^(b+1), computed exactly from the binary
    length of d; durations below 1 fall in bucket -1.
    """
    r = distinct_requests(requests, "api", "duration_us").where(F.col("duration_us").isNotNull())
    d = F.col("duration_us")
    bucket = F.when(d < 1, F.lit(-1)).otherwise(F.length(F.bin(d)) - 1).cast("int")
    per = r.groupBy("api", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n_calls"))
    w_cum = Window.partitionBy("api").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy("api")
    return per.withColumn(
        "cum_share", F.sum("n_calls").over(w_cum) / F.sum("n_calls").over(w_all)
    )


def distinct_objects(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per run: exact calls and a HyperLogLog++ estimate of distinct objects."""
    r = run_requests(requests, "bucket", "object_key")
    obj = F.when(F.col("object_key").isNotNull(), F.struct("bucket", "object_key"))
    return r.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_calls"), F.approx_count_distinct(obj, rsd).alias("approx_objects")
    )


def stratified_sample(requests: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each request independently with probability ``fraction``; every
    kept row carries weight 1/fraction.

    The draw is a hash of the request id and the seed, so it is the same on
    every task retry and every rerun, and each API stratum is sampled at the
    same rate.
    """
    r = distinct_requests(requests, "api", "tx_bytes")
    scale = 1 << 31
    u = F.pmod(F.xxhash64(F.col("request_id"), F.lit(seed)), F.lit(scale))
    kept = r.where(u < F.lit(int(fraction * scale)))
    return kept.select("request_id", "api", "tx_bytes", F.lit(1.0 / fraction).alias("weight"))


def heavy_hitters(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Objects receiving at least ``share`` of all requests with an object key.

    Counts are exact: a grouped count combines map-side, and the total is a
    scalar subquery, so nothing but one number crosses to the filter.
    """
    r = distinct_requests(requests, "bucket", "object_key").where(F.col("object_key").isNotNull())
    total = r.agg(F.count(F.lit(1))).scalar()
    counts = r.groupBy("bucket", "object_key").agg(F.count(F.lit(1)).alias("est_calls"))
    return counts.where(F.col("est_calls") >= F.lit(share) * total)


def run_summary(runs: DataFrame, requests: DataFrame) -> DataFrame:
    """One line per run: settings with the writes, copies, lists and errors."""
    r = run_requests(requests, "api", "status")
    api = F.col("api")
    per_run = r.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(api == "s3.PutObject").alias("n_puts"),
        F.count_if(api == "s3.CopyObject").alias("n_copies"),
        F.count_if(api.isin("s3.ListObjectsV2", "s3.ListObjectVersions")).alias("n_lists"),
        F.count_if(F.col("status") >= 500).alias("n_errors"),
    )
    counts = ["n_calls", "n_puts", "n_copies", "n_lists", "n_errors"]
    j = runs.join(per_run, "run_id", "left").fillna(0, counts)
    return j.select("run_id", "manager", "shuffle_partitions",
                    F.col("ended_at").isNull().alias("aborted"), *counts)


def version_at_request(requests: DataFrame, versions: DataFrame, bucket_micros: int = 60_000_000) -> DataFrame:
    """For each object read or existence check, the version of the object
    current at the request's time: the highest version_seq among versions
    modified at or before it."""
    reads = distinct_requests(requests, "api", "bucket", "object_key", "ts", "status").where(
        F.col("api").isin("s3.GetObject", "s3.HeadObject") & F.col("object_key").isNotNull()
    ).select("request_id", "bucket", "object_key", "ts", "status", "api")
    v = distinct_versions(versions, "is_delete_marker", "modified_at")
    out = asof_latest(reads, v, ["bucket", "object_key"], "ts", "modified_at",
                      "version_seq", ["is_delete_marker"], bucket_micros)
    return out.select("request_id", "bucket", "object_key", "ts", "status", "api",
                      "version_seq", "is_delete_marker")


def head_misses(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Existence checks answered 404 while the object had a live data version."""
    v = version_at_request(requests, versions)
    return v.where(
        (F.col("api") == "s3.HeadObject") & (F.col("status") == 404) & ~F.col("is_delete_marker")
    ).select("request_id", "bucket", "object_key", "ts", "version_seq")
