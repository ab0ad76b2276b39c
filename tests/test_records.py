"""Record decoding and record analytics against a brute-force Python version."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from durastream.functions.records import decode_record, is_json_object
from durastream.plans import records as jobs
from tests import records_brute_force as ref
from tests.compare import normalize


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def rows_of(df):
    return normalize(tuple(r) for r in df.collect())


def test_decode_edge_cases(spark):
    # Lines made up for the test: odd numbers, wrong types and broken JSON.
    lines = [
        '{"RecordNumber": 5, "Zipcode": 00704}', '{"Zipcode": 704, "Lat": 35.50, "Long": 1e5}',
        ' {"Zipcode": "00704"} ', '{"RecordNumber": "5"}', '{"RecordNumber": 5.0}',
        '{"RecordNumber": 99999999999}', '{"a": 1} x', '[{"a": 1}]', "{'Zipcode': 1}",
        '{"Zipcode": NaN}', '{"Decommisioned": false, "City": "caf\\u00e9"}', '"{x"', '{"Zipcode":', 'null',
        '{"Zipcode":"1"}] junk', '{"x":{"Zipcode":5},"Zipcode":"00704"}', '{"Lat":1e400,"City":"a \\"7\\": 8, -9.50"}',
        '{"Zipcode":-0.10,"Long":"x"}',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "raw string")
    got = df.select("raw", decode_record(F.col("raw")).alias("r")).select("raw", "r.*").collect()
    for row in got:
        want = ref.decode(row["raw"])
        assert [row[f] for f in ref.FIELDS] == [want[f] for f in ref.FIELDS], row["raw"]
    flags = df.select("raw", is_json_object(F.col("raw")).alias("ok")).collect()
    for row in flags:
        assert row["ok"] == (ref.parse_object(row["raw"]) is not None), row["raw"]


def test_landed_json_decode(spark, data_dir):
    want = ref.decoded(data_dir).drop(columns=["landed_at"])
    got = jobs.landed_json_decode(spark, data_dir)
    assert got.columns == list(want.columns)
    assert rows_of(got) == normalize(want.itertuples(index=False))


def test_zip_keyed_count_batch(spark, data_dir):
    d = ref.decoded(data_dir)
    want = Counter(zip(d.State, d.Zipcode))
    got = jobs.zip_keyed_count_batch(spark, data_dir)
    assert rows_of(got) == normalize((s, z, c) for (s, z), c in want.items())


def test_zip_rollup_state_city(spark, data_dir):
    d = ref.decoded(data_dir)
    want = Counter()
    for s, c, z in zip(d.State, d.City, d.Zipcode):
        want[(3, s, c, z)] += 1
        want[(2, s, c, None)] += 1
        want[(1, s, None, None)] += 1
        want[(0, None, None, None)] += 1
    got = jobs.zip_rollup_state_city(spark, data_dir)
    assert rows_of(got) == normalize((*k, v) for k, v in want.items())


def test_record_quarantine(spark, data_dir):
    lines = ref.landed(data_dir)
    lines = lines[~lines.raw.map(ref.is_blank)]
    want = [(f, n, r, ref.problem(r)) for f, n, r in zip(lines.file_path, lines.line_no, lines.raw)
            if ref.problem(r) is not None]
    got = jobs.record_quarantine(spark, data_dir)
    assert rows_of(got) == normalize(want)


def test_records_per_file_profile(spark, data_dir):
    lines = ref.landed(data_dir)
    per = defaultdict(lambda: [None, 0, 0, 0, 0])
    for f, t, r in zip(lines.file_path, lines.landed_at, lines.raw):
        p = per[f]
        p[0] = t
        p[1] += 1
        if ref.is_blank(r):
            p[2] += 1
        elif ref.parse_object(r) is None:
            p[3] += 1
        p[4] += len(r.encode("utf-8"))
    want = [(f, t, n, b, m, n - b - m, size) for f, (t, n, b, m, size) in per.items()]
    assert rows_of(jobs.records_per_file_profile(spark, data_dir)) == normalize(want)


def test_duplicate_records_across_files(spark, data_dir):
    lines = ref.landed(data_dir)
    files, count = defaultdict(set), Counter()
    for f, r in zip(lines.file_path, lines.raw):
        if not ref.is_blank(r):
            files[r.strip()].add(f)
            count[r.strip()] += 1
    want = [(k, len(v), count[k]) for k, v in files.items() if len(v) >= 2]
    assert rows_of(jobs.duplicate_records_across_files(spark, data_dir)) == normalize(want)


def test_identical_landed_files(spark, data_dir):
    lines = ref.landed(data_dir)
    content = defaultdict(set)
    for f, n, r in zip(lines.file_path, lines.line_no, lines.raw):
        content[f].add((n, r))
    groups = defaultdict(list)
    for f, c in content.items():
        groups[frozenset(c)].append(f)
    want = [(f, min(g), len(g)) for g in groups.values() if len(g) > 1 for f in g]
    assert rows_of(jobs.identical_landed_files(spark, data_dir)) == normalize(want)


def test_zip_first_seen(spark, data_dir):
    d = ref.decoded(data_dir)
    d = d[d.Zipcode.notna()]
    want = []
    for z, g in d.groupby("Zipcode"):
        first = g.landed_at.min()
        want.append((z, first.to_pydatetime(), min(g[g.landed_at == first].file_path), g.file_path.nunique()))
    assert rows_of(jobs.zip_first_seen(spark, data_dir)) == normalize(want)


def test_record_consistency_check(spark, data_dir):
    d = ref.decoded(data_dir)
    d = d[d.Zipcode.notna()]
    want = []
    for z, g in d.groupby("Zipcode"):
        cities = g.City.dropna()
        row = (z, len(g), cities.nunique(), cities.map(lambda c: c.strip().upper()).nunique(), g.State.dropna().nunique())
        if row[2] > 1 or row[4] > 1:
            want.append(row)
    assert rows_of(jobs.record_consistency_check(spark, data_dir)) == normalize(want)


def test_location_text_parse(spark, data_dir):
    d = ref.decoded(data_dir)
    want = []
    for r in d[d.Location.notna()].itertuples(index=False):
        parts = r.Location.split("-", 3)
        parts += [None] * (4 - len(parts))
        ok = None not in parts and all(v is not None for v in (r.WorldRegion, r.Country, r.State, r.City)) and (
            parts[0] == r.WorldRegion and parts[1] == r.Country and parts[2] == r.State
            and parts[3] == r.City.replace(" ", ""))
        want.append((r.file_path, r.line_no, *parts, bool(ok)))
    assert rows_of(jobs.location_text_parse(spark, data_dir)) == normalize(want)


def test_zip_distinct_approx_by_state(spark, data_dir):
    d = ref.decoded(data_dir)
    d = d[d.State.notna()]
    exact = {s: (len(g), g.Zipcode.dropna().nunique()) for s, g in d.groupby("State")}
    got = {r.State: (r.n_records, r.approx_zips) for r in jobs.zip_distinct_approx_by_state(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for s, (n, z) in exact.items():
        assert got[s][0] == n
        assert abs(got[s][1] - z) <= 0.05 * z


def test_quarantine_with_only_one_kind_of_line(spark, tmp_path):
    for name, raw, bad in (("good", '{"Zipcode":"1"}', 0), ("bad", "{", 1)):
        line = [("f", 1, None, raw)]
        spark.createDataFrame(line, "file_path string, line_no int, landed_at timestamp, raw string").write.parquet(f"{tmp_path}/{name}/landed_lines.parquet")
        assert jobs.record_quarantine(spark, f"{tmp_path}/{name}").count() == bad
