"""Compaction of small files into large ones, on made-up lines of very different lengths."""

import datetime as dt
import math
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from durastream.operators.compaction import compact

COLUMNS = "file_path string, line_no int, landed_at timestamp, raw string"


def made_up_landing(rng, days=3, files=40, longest=700):
    rows = []
    for file in range(files):
        landed = dt.datetime(2026, 5, 4 + file % days, 23, 59)
        for line_no in range(1, rng.randint(2, 20)):
            raw = rng.choice(["", "  ", "é" * rng.randint(1, 9), "x" * rng.randint(1, longest), "{broken", "same"])
            rows.append((f"f{file}", line_no, landed, raw))
    return rows + rng.choices(rows, k=30)


@pytest.mark.parametrize("longest, most, part", [(700, 1000, 3000), (1500, 1000, 2000), (90, 1000, 10**9)])
def test_bounded_files_hold_every_line_once(spark, longest, most, part):
    base = tempfile.mkdtemp(prefix="durastream-compaction-test-")
    rows = made_up_landing(random.Random(longest), longest=longest)
    landed = spark.createDataFrame(rows, COLUMNS)
    lines = {row for row in rows if row[3].strip()}
    for _ in range(2):
        report = {r.day: r for r in compact(landed, f"{base}/table", base, most, part).collect()}
        table = spark.read.parquet(f"{base}/table")
        assert sorted(map(tuple, table.select("file_path", "line_no", "landed_at", "raw").collect())) == sorted(lines)
        assert set(report) == {row[2].date() for row in lines}
        for day, r in report.items():
            own = [row for row in lines if row[2].date() == day]
            size = sum(len(row[3].encode()) for row in own)
            assert (r.n_files_in, r.n_lines, r.n_bytes) == (len({row[0] for row in own}), len(own), size)
            assert r.n_files_out <= 2 * math.ceil(size / most)
        sizes = table.groupBy(F.col("_metadata.file_path")).agg(F.sum(F.octet_length("raw")), F.count("*")).collect()
        assert all(size <= most or n == 1 for _, size, n in sizes)


def test_only_days_that_are_written_again_are_replaced(spark):
    base = tempfile.mkdtemp(prefix="durastream-compaction-test-")
    rows = made_up_landing(random.Random(1))
    compact(spark.createDataFrame(rows, COLUMNS), f"{base}/table", base, 1000)
    again = [(f, n, t, "new") for f, n, t, _ in rows if t.day == 5]
    compact(spark.createDataFrame(again, COLUMNS), f"{base}/table", base, 1000)
    table = {tuple(r) for r in spark.read.parquet(f"{base}/table").select("file_path", "line_no", "landed_at", "raw").collect()}
    assert table == {row for row in rows if row[3].strip() and row[2].day != 5} | set(again)


def test_an_empty_landing_reports_no_days(spark):
    base = tempfile.mkdtemp(prefix="durastream-compaction-test-")
    assert compact(spark.createDataFrame([], COLUMNS), f"{base}/table", base).collect() == []
