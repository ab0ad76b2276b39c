"""Streaming jobs on small files the tests write themselves, odd lines included."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql.types import StructType

from durastream.streaming import records as rs
from durastream.streaming.runner import latest_batch, read_batches, run


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")


@pytest.fixture()
def dirs():
    base = tempfile.mkdtemp(prefix="durastream-stream-test-")
    return {k: os.path.join(base, k) for k in ("landing", "checkpoint", "out")}


# Made-up records: numbers, zero-padded text, a null, a truncated line, a blank line.
WAVE1 = ['{"RecordNumber":1,"Zipcode":704,"City":"A"}', '{"RecordNumber":2,"Zipcode":"00704"}', "",
         '{"RecordNumber":3,"Zipcode":704,"Lat":35.50}']
WAVE2 = ['{"RecordNumber":4,"Zipcode":null}', '{"RecordNumber":5,"Zipcode":704', '  {"Zipcode":"85209"}  ']


def _counts(df):
    return {r["Zipcode"]: r["count"] for r in df.collect()}


def test_zip_counts_restart_and_empty_restart(spark, dirs):
    _write(dirs["landing"], "d1/a.json", WAVE1)
    _write(dirs["landing"], "d1/b.json", WAVE1)

    def writer():
        return rs.zip_counts(spark, dirs["landing"], dirs["checkpoint"], dirs["out"])

    run(writer(), spark, state_parts=2)
    assert _counts(latest_batch(spark, dirs["out"]).drop("batch_id")) == {"704": 4, "00704": 2}
    _write(dirs["landing"], "d2/c.json", WAVE2)
    run(writer(), spark, state_parts=2)
    run(writer(), spark, state_parts=2)
    snaps = read_batches(spark, dirs["out"])
    assert sorted(r[0] for r in snaps.select("batch_id").distinct().collect()) == [0, 1]
    assert _counts(latest_batch(spark, dirs["out"]).drop("batch_id")) == {"704": 4, "00704": 2, None: 2, "85209": 1}
    state = rs.read_state(spark, dirs["checkpoint"], batch_id=0)
    assert _counts(state) == {"704": 4, "00704": 2}


def test_records_keep_number_text_and_lines(spark, dirs):
    _write(dirs["landing"], "x/a.json", WAVE1)
    run(rs.append_atomic(rs.read_records(spark, dirs["landing"]), dirs["out"], dirs["checkpoint"]), spark)
    rows = {(r.file_path, r.line_no): r for r in rs.read_committed(spark, dirs["out"]).collect()}
    assert set(rows) == {("x/a.json", 1), ("x/a.json", 2), ("x/a.json", 4)}
    assert rows[("x/a.json", 4)].Lat == "35.50" and rows[("x/a.json", 2)].Zipcode == "00704"


@pytest.mark.parametrize("numbered", [True, False])
def test_small_files_read_whole_give_the_same_records(spark, dirs, numbered):
    _write(dirs["landing"], "x/a.json", [*WAVE1, '{"Zipcode":"é"}'])
    _write(dirs["landing"], "b.json", WAVE2)
    _write(dirs["landing"], "empty.json", [])
    found = []
    for small_files in (False, True):
        records = rs.read_records(spark, dirs["landing"], numbered=numbered, small_files=small_files)
        table = f"{dirs['out']}-{small_files}"
        run(rs.append_atomic(records, table, f"{dirs['checkpoint']}-{small_files}"), spark)
        found.append(sorted(map(tuple, rs.read_committed(spark, table).collect()), key=str))
    assert found[0] == found[1] and len(found[0]) == 7


def test_batch_ids_outlast_log_compaction(spark, dirs):
    for i in range(12):
        _write(dirs["landing"], f"{i:02}.json", ['{"Zipcode":1}'])
        os.utime(os.path.join(dirs["landing"], f"{i:02}.json"), (1_700_000_000 + i,) * 2)
    records = rs.read_records(spark, dirs["landing"], max_files_per_trigger=1, fields=["Zipcode"])
    run(rs.append_atomic(records, dirs["out"], dirs["checkpoint"]), spark)
    batches = rs.source_batches(spark, dirs["checkpoint"], dirs["landing"])
    rows = rs.read_committed(spark, dirs["out"]).join(batches, "file_path", "left").collect()
    assert sorted((r.file_path, r.batch_id) for r in rows) == [(f"{i:02}.json", i) for i in range(12)]


def test_records_of_another_schema(spark, dirs):
    _write(dirs["landing"], "a.json", ['{"id":7,"price":1.50,"tags":["x"]}', "", '{"id":"x"}', "{"])
    schema = StructType.fromDDL("id long, price string, tags array<string>")
    run(rs.append_atomic(rs.read_records(spark, dirs["landing"], schema=schema, numbered=False), dirs["out"], dirs["checkpoint"]), spark)
    rows = [tuple(r) for r in rs.read_committed(spark, dirs["out"]).collect()]
    assert sorted(rows, key=str) == [(7, "1.50", ["x"]), (None, None, None), (None, None, None)]


def test_validated_append_stops_at_first_bad_file(spark, dirs):
    _write(dirs["landing"], "a.json", ['{"Zipcode":1}'])
    _write(dirs["landing"], "b.json", ['{"Zipcode":2}', '{"Zipcode":'])
    _write(dirs["landing"], "c.json", ['{"Zipcode":3}'])
    for i, name in enumerate(["a.json", "b.json", "c.json"]):
        t = 1_700_000_000 + i
        os.utime(os.path.join(dirs["landing"], name), (t, t))
    with pytest.raises(Exception, match="record without Zipcode in b.json"):
        run(rs.validated_append(spark, dirs["landing"], dirs["checkpoint"], dirs["out"]), spark)
    with pytest.raises(Exception, match="record without Zipcode"):
        run(rs.validated_append(spark, dirs["landing"], dirs["checkpoint"], dirs["out"]), spark)
    got = sorted(tuple(r) for r in rs.read_committed(spark, dirs["out"]).select("file_path", "Zipcode").collect())
    assert got == [("a.json", "1")]


def test_table_without_a_committed_batch_is_empty(spark, dirs):
    _write(dirs["landing"], "a.json", WAVE2)
    with pytest.raises(Exception, match="record without Zipcode in a.json"):
        run(rs.validated_append(spark, dirs["landing"], dirs["checkpoint"], dirs["out"]), spark)
    assert rs.read_committed(spark, dirs["out"], "file_path string, line_no int, Zipcode string").collect() == []


def test_counts_are_settled_before_a_transform_reads_them(spark, dirs):
    _write(dirs["landing"], "a.json", WAVE1)

    def twice(counts):
        os.remove(os.path.join(dirs["landing"], "a.json"))
        return counts.unionAll(counts)

    counts = rs.keyed_count(rs.read_records(spark, dirs["landing"], fields=["Zipcode"], numbered=False), "Zipcode")
    run(rs.write_complete_snapshots(counts, dirs["checkpoint"], dirs["out"], twice), spark, state_parts=2)
    assert sorted(r["count"] for r in latest_batch(spark, dirs["out"]).collect()) == [1, 1, 2, 2]


def test_write_by_batch_replay_overwrites(spark, dirs):
    _write(dirs["landing"], "w0/a.json", ['{"Zipcode":1}'])
    failed = []

    def crash_once(batch_id):
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("made-up crash after writing")

    def writer():
        recs = rs.read_records(spark, dirs["landing"]).select("file_path", "line_no")
        return rs.write_by_batch(recs, dirs["out"], dirs["checkpoint"], crash_once)

    run(writer(), spark)
    _write(dirs["landing"], "w1/b.json", ['{"Zipcode":2}', '{"Zipcode":3}'])
    with pytest.raises(Exception, match="made-up crash"):
        run(writer(), spark)
    run(writer(), spark)
    got = sorted(tuple(r) for r in read_batches(spark, dirs["out"]).select("batch_id", "file_path", "line_no").collect())
    assert got == [(0, "w0/a.json", 1), (1, "w1/b.json", 1), (1, "w1/b.json", 2)]


def _log_rows(rows):
    base = dt.datetime(2026, 5, 4, 0, 0, 0)
    return [(rid, "s3.GetObject", base + dt.timedelta(seconds=ts), base + dt.timedelta(seconds=lg), status)
            for rid, ts, lg, status in rows]


def test_latest_batch_orders_batch_ids_as_numbers(spark, dirs):
    out = dirs["out"]
    for batch_id in (2, 9, 10):
        spark.createDataFrame([(batch_id,)], "v int").write.parquet(f"{out}/batch_id={batch_id}")
    got = latest_batch(spark, out)
    assert [(r.v, r.batch_id) for r in got.collect()] == [(10, 10)]


def test_file_dated_1970_is_read_after_newer_ones(spark, dirs):
    _write(dirs["landing"], "new.json", ['{"Zipcode":"1"}'])

    def count():
        run(rs.zip_counts(spark, dirs["landing"], dirs["checkpoint"], dirs["out"]), spark, state_parts=2)
        return _counts(latest_batch(spark, dirs["out"]).drop("batch_id"))

    assert count() == {"1": 1}
    _write(dirs["landing"], "copied.json", ['{"Zipcode":"2"}'])
    os.utime(os.path.join(dirs["landing"], "copied.json"), (0, 0))
    assert count() == {"1": 1, "2": 1}


def test_state_wages_add_up_over_restarts(spark, dirs):
    """Made-up tax records: whole numbers count; text, fractions and numbers beyond 64 bits don't."""
    first = ['{"State":"PR","TaxReturnsFiled":2,"TotalWages":10}', '{"State":"PR","TaxReturnsFiled":"2","TotalWages":5}', '{"State":"pr","TotalWages":1.5}', "{", ""]
    second = ['{"State":"PR","TaxReturnsFiled":2,"TotalWages":10}', '{"State":"TX","TaxReturnsFiled":0,"TotalWages":3}', '{"TotalWages":99999999999999999999}']
    for name, lines in (("a.json", first), ("b.json", second)):
        _write(dirs["landing"], name, lines)
        run(rs.state_wages(spark, dirs["landing"], dirs["checkpoint"], dirs["out"]), spark, state_parts=2)
    found = {r[0]: tuple(r)[1:] for r in latest_batch(spark, dirs["out"]).drop("batch_id").collect()}
    assert found == {"PR": (3, 4, 25, 6.25), "pr": (1, None, None, None), "TX": (1, 0, 3, None), None: (2, None, None, None)}


def test_listing_leaves_out_block_locations(spark, dirs):
    _write(dirs["landing"], "a.json", ['{"Zipcode":1}'])
    setting, seen = "spark.sql.sources.ignoreDataLocality", []
    before = spark.conf.get(setting)
    records = rs.read_records(spark, dirs["landing"], fields=["Zipcode"])
    run(records.writeStream.option("checkpointLocation", dirs["checkpoint"]).foreachBatch(lambda df, batch_id: seen.append(spark.conf.get(setting))), spark)
    assert seen == ["true"] and spark.conf.get(setting) == before == "false"


def test_driver_can_list_files_itself(spark, dirs):
    """Each run has only the job that writes its batch: none looks up files, also not those of the last batch at a restart."""
    tracker = spark.sparkContext.statusTracker()
    for wave in range(2):
        for n in range(40):
            _write(dirs["landing"], f"w{wave}/{n}.json", ['{"Zipcode":1}'])
        records = rs.read_records(spark, dirs["landing"]).select("file_path", "line_no")
        query = run(rs.write_by_batch(records, dirs["out"], dirs["checkpoint"]), spark, list_in_driver=True)
        assert len(tracker.getJobIdsForGroup(str(query.runId))) == 1
    assert read_batches(spark, dirs["out"]).count() == 80
