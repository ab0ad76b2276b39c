"""Jobs whose results are approximate, sampled, learned or iterative,
checked against exact brute-force values and the laws they must keep."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from durastream.operators.learning import error_model
from durastream.plans import requests as jobs
from durastream.session import read_table


@pytest.fixture(scope="module")
def requests_pd(sf001):
    r = pd.read_parquet(os.path.join(sf001, "api_requests.parquet")).drop_duplicates(["request_id"])
    return r


def test_latency_quantiles_within_rank_error(spark, sf001, requests_pd):
    got = {r.api: r for r in jobs.api_latency_quantiles(spark, sf001).collect()}
    r = requests_pd[requests_pd.duration_us.notna()]
    for api, g in r.groupby("api"):
        vals = np.sort(g.duration_us.astype("int64").to_numpy())
        n = len(vals)
        row = got[api]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            ranks = np.nonzero(vals == v)[0] + 1
            assert len(ranks) and min(abs(ranks - q * n)) <= 0.01 * n + 1


def test_distinct_objects_within_five_percent(spark, sf001, requests_pd):
    r = requests_pd[requests_pd.run_id.notna()]
    got = {row.run_id: row for row in jobs.distinct_objects_approx(spark, sf001).collect()}
    for run, g in r.groupby("run_id"):
        exact = len(set(zip(g.bucket[g.object_key.notna()], g.object_key[g.object_key.notna()])))
        assert got[run].n_calls == len(g)
        assert abs(got[run].approx_objects - exact) <= 0.05 * exact


def test_sample_laws(spark, sf001, requests_pd):
    s = jobs.request_log_sample(spark, sf001).toPandas()
    assert s.request_id.is_unique
    assert set(s.request_id) <= set(requests_pd.request_id)
    assert (s.weight == 100.0).all()
    for api, n in requests_pd.api.value_counts().items():
        k = int((s.api == api).sum())
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_part_write_laws(spark, sf001):
    raw = pd.read_parquet(os.path.join(sf001, "api_requests.parquet"))
    got = {r.api: r for r in jobs.request_log_part_write(spark, sf001).collect()}
    for api, n in raw.api.value_counts().items():
        row = got[api]
        assert row.n_rows == n and row.max_rows <= 10_000
        assert row.n_parts >= math.ceil(n / 10_000)


def _walk(edges, start):
    path, cur = [start], edges[start]
    while True:
        if cur in path:
            return None, len(path)
        if cur not in edges:
            return cur, len(path)
        path.append(cur)
        cur = edges[cur]


def test_copy_lineage_roots(spark, sf001, requests_pd):
    c = requests_pd[(requests_pd.api == "s3.CopyObject") & (requests_pd.status == 200)
                    & requests_pd.copy_source.fillna("").str.contains("/") & requests_pd.object_key.notna()]
    c = c.sort_values(["ts", "request_id"])
    edges = {}
    for row in c.itertuples(index=False):
        b, k = row.copy_source.split("/", 1)
        edges[(row.bucket, row.object_key)] = (b, k)
    want = {}
    for dst in edges:
        root, depth = _walk(edges, dst)
        want[dst] = (root, depth)
    got = jobs.copy_lineage_roots(spark, sf001).collect()
    assert len(got) == len(want)
    for r in got:
        root, depth = want[(r.bucket, r.object_key)]
        assert (r.root_bucket, r.root_key) == (root if root else (None, None)) and r.depth == depth


def test_client_clusters_fixed_point(spark, sf001, requests_pd):
    counts = requests_pd.groupby(["client_host", "api"]).size().unstack(fill_value=0)
    shares = counts.div(counts.sum(axis=1), axis=0)
    got = jobs.client_api_clusters(spark, sf001).toPandas().set_index("client_host")
    assert set(got.index) == set(shares.index)
    labels = got.cluster.reindex(shares.index)
    centres = shares.groupby(labels).mean()
    if len(shares.drop_duplicates()) >= 4:
        assert len(centres) == 4
    for host, vec in shares.iterrows():
        d = ((centres - vec) ** 2).sum(axis=1) ** 0.5
        assert d[labels[host]] <= d.min() + 1e-9
        assert abs(got.dist[host] - d[labels[host]]) <= 1e-9


def test_error_model_learns_from_client(spark, sf001):
    requests = read_table(spark, sf001, "api_requests")
    # Made-up errors: half of the clients fail always.
    failing = F.pmod(F.xxhash64("client_host"), F.lit(2)) == 0
    scored = error_model(requests.withColumn("status", F.when(failing, 503).otherwise(200))).toPandas()
    base_rate = scored.is_error.mean()
    assert ((scored.p_error - scored.is_error) ** 2).mean() < 0.5 * base_rate * (1 - base_rate)


def test_error_model_is_calibrated(spark, sf001):
    scored = jobs.request_error_model(spark, sf001).toPandas()
    assert len(scored) > 0 and scored.p_error.between(0, 1).all()
    base_rate = scored.is_error.mean()
    brier = ((scored.p_error - scored.is_error) ** 2).mean()
    assert brier <= base_rate * (1 - base_rate) * 1.05


def test_duration_model_beats_mean(spark, sf001):
    scored = jobs.request_duration_model(spark, sf001).toPandas()
    y = np.log1p(scored.duration_us.clip(lower=0))
    pred = np.log1p(scored.predicted_us.clip(lower=0))
    assert ((pred - y) ** 2).mean() <= ((y.mean() - y) ** 2).mean()


def _is_json_value(text: str) -> bool:
    import json

    try:
        json.loads(text, parse_constant=lambda _: (_ for _ in ()).throw(ValueError()))
        return True
    except ValueError:
        return False
