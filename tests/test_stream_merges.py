"""Stream jobs whose tables must not depend on arrival order, batch splits, restarts or replays."""

from __future__ import annotations

import datetime as dt
import json
import random
import re
import tempfile

import pytest

from durastream.streaming.write_alerts import FailedWriteAlerts

START = dt.datetime(2026, 5, 4, 0, 50, tzinfo=dt.timezone.utc)


def made_up_requests(rng):
    """Invented writes of three objects over two hours, many at the same or an exactly ten minutes later time."""
    rows = []
    for i in range(400):
        ts = START + dt.timedelta(minutes=rng.choice([0, 5, 10, 15, 20, rng.randint(0, 130)]), microseconds=rng.choice([0, 0, 1]))
        api = rng.choice(["s3.PutObject", "s3.PutObject", "s3.CopyObject", "s3.GetObject"])
        rows.append((f"r{i}", ts, api, rng.choice("ab"), rng.choice(["k", "k2", "K", None]), rng.choice([200, 204, 404, 500, 503]), "h"))
    return rows + rng.choices(rows, k=40)


def unrepaired(rows):
    writes = {r for r in rows if r[2] in ("s3.PutObject", "s3.CopyObject") and r[4] is not None}
    good = [r for r in writes if r[5] == 200]
    late = dt.timedelta(minutes=10)
    return {r[:6] for r in writes if r[5] >= 500 and not any(g[3:5] == r[3:5] and r[1] < g[1] <= r[1] + late for g in good)}


@pytest.mark.parametrize("n_batches", [1, 4])
def test_alerts_stand_only_for_writes_that_stay_failed(spark, n_batches):
    rng = random.Random(n_batches)
    rows = made_up_requests(rng)
    rng.shuffle(rows)
    alerts = FailedWriteAlerts(tempfile.mkdtemp(prefix="durastream-alerts-test-"))
    columns = "request_id string, ts timestamp, api string, bucket string, object_key string, status int, client_host string"
    for n in range(n_batches):
        batch = spark.createDataFrame(rows[n::n_batches], columns)
        for _ in range(1 + (n == 2)):  # The third batch is replayed.
            alerts(batch, n)
    alerts(spark.createDataFrame([], columns), n_batches)
    found = [tuple(r) for r in alerts.result(spark).collect()]
    expected = {(i, ts.replace(tzinfo=None), *rest) for i, ts, *rest in unrepaired(rows)}
    assert len(found) == len(set(found)) and set(found) == expected and expected


def made_up_lines(rng):
    """Invented record lines: zip codes written in several ways, missing values, blank and broken lines."""
    lines = []
    for file in range(12):
        for line_no in range(1, rng.randint(2, 12)):
            zipcode = rng.choice([704, "704", "00704", "85209", "123456", "7a", " 704", "", None, 3.5])
            record = {"Zipcode": zipcode, "City": rng.choice(["A", "B", None]), "Lat": rng.choice([1.5, "2", None]), "Decommisioned": rng.choice([True, "false"])}
            raw = rng.choice([json.dumps(record)] * 8 + ["", "  ", '{"Zipcode": 704'])
            lines.append((f"f{file:02}.json", line_no, raw, START + dt.timedelta(minutes=file // 3)))
    return lines
