"""Estimates against exact answers, samples against their bounds, PageRank against numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from comparison import data_dir, duckdb_rows

from chorus.plans import approx
from chorus.plans.star import STAR_CTES_SQL

SCALE = "sf0.01"


def _within(est, exact, rel, small_abs):
    if exact < 100:
        return abs(est - exact) <= small_abs
    return abs(est - exact) <= rel * exact


def test_listeners_per_song(spark):
    folder = data_dir(SCALE)
    exact = dict(duckdb_rows(STAR_CTES_SQL + "SELECT song_id, count(DISTINCT user_id) FROM fact GROUP BY 1", folder))
    got = {r.song_id: r.listeners for r in approx.approx_listeners_per_song(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k], 0.15, 5) for k in exact)
    close = sum(_within(got[k], exact[k], 0.05, 5) for k in exact)
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("scale", [SCALE, "odd"])
def test_daily_listeners(spark, scale):
    folder = data_dir(scale)
    exact = dict(duckdb_rows(
        "SELECT CAST(make_timestamp(ts * 1000) AS DATE), count(DISTINCT userId) FROM listen_log "
        "WHERE page = 'NextSong' AND userId <> '' GROUP BY 1", folder))
    got = {r.day: r.listeners for r in approx.approx_daily_listeners(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k], 0.05, 5) for k in exact)


def test_length_quantiles(spark):
    folder = data_dir(SCALE)
    rows = duckdb_rows(
        "SELECT level, list(length ORDER BY length) FROM listen_log "
        "WHERE page = 'NextSong' AND length IS NOT NULL GROUP BY level", folder)
    values = dict(rows)
    got = approx.approx_length_quantiles(spark, folder).collect()
    assert {r.level for r in got} == values.keys()
    for r in got:
        v = values[r.level]
        n = len(v)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks, f"{est} is not a value of the group"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_hitters(spark):
    folder = data_dir(SCALE)
    counts = duckdb_rows(
        "SELECT artist, song, count(*) FROM listen_log WHERE page = 'NextSong' GROUP BY ALL", folder)
    n = sum(c for *_, c in counts)
    exact = {(a, s): c for a, s, c in counts}
    got = {(r.artist, r.song): r.est_plays for r in approx.approx_top_songs(spark, folder).collect()}
    must = {k for k, c in exact.items() if c > 0.001 * n}
    assert must <= got.keys()
    for k, est in got.items():
        assert exact[k] >= 0.0008 * n
        assert abs(est - exact[k]) <= 0.0002 * n


def test_sample_is_reproducible_and_sized(spark):
    folder = data_dir("sf0.1")
    n = duckdb_rows("SELECT count(*) FROM (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong')", folder)[0][0]
    a = approx.sample_plays(spark, folder, seed=7)
    rows = a.collect()
    assert abs(len(set(rows)) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    assert all(r.page == "NextSong" for r in rows)
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, approx.sample_plays(spark, folder, seed=7).collect()), key=repr)
    other = {tuple(r) for r in approx.sample_plays(spark, folder, seed=8).collect()}
    assert len(other & {tuple(r) for r in rows}) < 0.2 * len(rows)


def _numpy_pagerank(edges, nodes, d=0.85):
    index = {a: i for i, a in enumerate(sorted(nodes))}
    n = len(index)
    w = np.zeros((n, n))
    for s, t, c in edges:
        w[index[s], index[t]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        has = out > 0
        flow += (r[has, None] * w[has] / out[has, None]).sum(axis=0)
        new = (1 - d) / n + d * (flow + r[~has].sum() / n)
        if np.max(np.abs(new - r) / new) < 1e-14:
            r = new
            break
        r = new
    return {a: r[i] for a, i in index.items()}
