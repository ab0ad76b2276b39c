"""Bucketed ordered look-ups, as-of lookup and top-k equal their plain versions."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from durastream.operators.asof import asof_latest
from durastream.operators.ordered import next_in_order, previous_in_order, running_max
from durastream.operators.topk import top_k_with_ties


def _rows(seed=3, n=400):
    rng = random.Random(seed)
    # One hot key holds most rows; order values repeat across keys.
    return [("hot" if rng.random() < 0.6 else f"k{rng.randrange(5)}", i * 7 + rng.randrange(7), rng.randrange(100))
            for i in range(n)]


def test_next_and_previous_in_order(spark):
    df = spark.createDataFrame(_rows(), "k string, seq long, v long")
    got = next_in_order(df, ["k"], "seq", ["seq", "v"], width=50)
    w = Window.partitionBy("k").orderBy("seq")
    want = df.withColumn("next_seq", F.lead("seq").over(w)).withColumn("next_v", F.lead("v").over(w))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
    prev = previous_in_order(df, ["k"], ["seq"], "v", 50, F.col("seq"))
    want = df.withColumn("prev_v", F.lag("v").over(w))
    assert sorted(prev.collect()) == sorted(want.select(*prev.columns).collect())


def test_running_max(spark):
    df = spark.createDataFrame(_rows(5), "k string, seq long, v long")
    df = df.withColumn("v", F.when(F.col("v") % 3 == 0, F.col("v")))
    got = running_max(df, ["k"], ["seq"], "v", 40, F.col("seq"), "m")
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("m", F.max("v").over(w))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_asof_latest(spark):
    rng = random.Random(9)
    vers = [("hot" if rng.random() < 0.5 else "cold", s, rng.random() < 0.3, rng.randrange(10_000)) for s in range(300)]
    events = [(f"e{i}", "hot" if rng.random() < 0.7 else "cold", rng.randrange(10_000)) for i in range(500)]
    v = spark.createDataFrame(vers, "k string, seq long, flag boolean, t long").withColumn(
        "t", F.timestamp_micros(F.col("t") * 1_000_000))
    e = spark.createDataFrame(events, "id string, k string, t long").withColumn(
        "ts", F.timestamp_micros(F.col("t") * 1_000_000)).drop("t")
    got = {r.id: (r.seq, r.flag) for r in asof_latest(e, v, ["k"], "ts", "t", "seq", ["flag"], 600_000_000).collect()}
    for eid, k, t in events:
        cands = [(s, f) for kk, s, f, vt in vers if kk == k and vt <= t]
        assert got[eid] == (max(cands) if cands else (None, None))


def test_top_k_with_ties(spark):
    rng = random.Random(4)
    rows = [(g, f"o{i}", rng.randrange(6)) for g in ("a", "b") for i in range(200)]
    df = spark.createDataFrame(rows, "g string, o string, n long")
    got = sorted((r.g, r.o, r.n, r.rank) for r in top_k_with_ties(df, ["g"], "n", 10, salts=7).collect())
    want = []
    for g in ("a", "b"):
        vals = [n for gg, _, n in rows if gg == g]
        for gg, o, n in rows:
            rank = 1 + sum(1 for x in vals if x > n)
            if gg == g and rank <= 10:
                want.append((g, o, n, rank))
    assert got == sorted(want)
