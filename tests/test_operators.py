"""Operators against brute-force versions on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from tripmart.operators.graph import weighted_pagerank
from tripmart.operators.sessions import event_gaps, sessionize

T0 = dt.datetime(2024, 1, 1)


def _events(seed=3, n=400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        key = rnd.choice([1, 1, 1, 2, 3, None])
        minutes = rnd.choice([0, 5, 29, 30, 31, 60, 600, 1440, 3000]) * rnd.random() * 40
        rows.append((key, T0 + dt.timedelta(minutes=minutes, microseconds=rnd.randint(0, 10**6)), round(rnd.random() * 20, 2)))
    rows += [(4, T0, 1.0), (4, T0, 2.0), (5, T0, 3.0)]
    return rows


def test_gaps_match_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz, amt double")
    got = {r.k: r for r in event_gaps(df, "k", "ts", "hour").collect()}
    by_key = {}
    for k, ts, _ in rows:
        if k is not None:
            by_key.setdefault(k, []).append(ts)
    assert set(got) == set(by_key)
    for k, ts in by_key.items():
        ts.sort()
        gaps = [(b - a) / dt.timedelta(microseconds=1) / 60e6 for a, b in zip(ts, ts[1:])]
        r = got[k]
        assert (r.trip_count, r.gap_count) == (len(ts), len(gaps))
        if gaps:
            assert abs(r.max_gap_minutes - max(gaps)) < 1e-9
            assert abs(r.avg_gap_minutes - round(sum(gaps) / len(gaps), 2)) < 0.011
        else:
            assert r.avg_gap_minutes is None and r.max_gap_minutes is None


def test_sessions_match_brute_force(spark):
    rows = _events(seed=8)
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz, amt double")
    got = sorted(
        (r.k, r.session_start, r.session_end, r.trip_count, round(r.revenue, 6))
        for r in sessionize(df, "k", "ts", 30.0, {"revenue": "amt"}, "hour").collect()
    )
    want = []
    by_key = {}
    for k, ts, amt in rows:
        if k is not None:
            by_key.setdefault(k, []).append((ts, amt))
    for k, evs in by_key.items():
        evs.sort()
        start, last, n, rev = evs[0][0], evs[0][0], 1, evs[0][1]
        for ts, amt in evs[1:]:
            if ts - last > dt.timedelta(minutes=30):
                want.append((k, start, last, n, round(rev, 6)))
                start, n, rev = ts, 0, 0.0
            last, n, rev = ts, n + 1, rev + amt
        want.append((k, start, last, n, round(rev, 6)))
    assert got == sorted(want)


def test_pagerank_matches_dense_solution(spark):
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 1.0), (3, 3, 2.0), (1, 4, 1.0), (5, 1, 2.0)]
    df = spark.createDataFrame(edges, "src long, dst long, weight double")
    got = {r.node: r.score for r in weighted_pagerank(df).collect()}
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[idx[u], idx[v]] += w
    out = m.sum(axis=1)
    p = np.where(out[:, None] > 0, m / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        s = 0.15 / n + 0.85 * s @ p
    for node, i in idx.items():
        assert abs(got[node] - s[i]) / s[i] < 1e-6
    assert abs(sum(got.values()) - 1) < 1e-9
    with pytest.raises(RuntimeError):
        weighted_pagerank(df, max_iter=2)
    assert weighted_pagerank(df.limit(0)).count() == 0
