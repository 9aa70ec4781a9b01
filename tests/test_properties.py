"""Property tests: generated inputs against plain-Python versions of the same rules.

All inputs here are generated for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chorus.operators import sequence
from chorus.operators import star as ops

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

names = st.sampled_from(["a", "b", "B", "c "])
titles = st.sampled_from(["x", "y", "Y", "z"])

plays = st.lists(
    st.tuples(names, titles, st.integers(0, 3), st.integers(0, 2), st.integers(0, 10**6)),
    min_size=1,
    max_size=30,
)
catalogue = st.lists(
    st.tuples(st.sampled_from(["S1", "S2", "S3", "S4"]), titles, st.sampled_from(["A1", "A2", "A3"]), names),
    min_size=1,
    max_size=10,
)


def _events(spark, rows, partitions):
    df = spark.createDataFrame(
        [(a, s, u, sess, ts) for a, s, u, sess, ts in rows],
        "artist string, song string, userId int, sessionId int, ts bigint",
    )
    return df.select(
        "artist", "song", "userId", "sessionId", "ts",
        F.lit("NextSong").alias("page"), F.lit("free").alias("level"),
        F.lit("L").alias("location"), F.lit("UA").alias("userAgent"),
    ).repartition(partitions)


@SETTINGS
@given(rows=plays, songs=catalogue, partitions=st.integers(1, 5))
def test_fact_fan_out_matches_nested_loops(spark, rows, songs, partitions):
    song = spark.createDataFrame([(sid, t) for sid, t, _, _ in songs], "song_id string, title string").distinct()
    artist = spark.createDataFrame([(aid, n) for _, _, aid, n in songs], "artist_id string, name string").distinct()
    fact = ops.fact_candidates(_events(spark, rows, partitions), artist, song)
    got = Counter((r.user_id, r.session_id, r.song_id, r.artist_id) for r in fact.collect())
    song_rows = {(sid, t) for sid, t, _, _ in songs}
    artist_rows = {(aid, n) for _, _, aid, n in songs}
    want = Counter()
    for a, s, u, sess, _ in rows:
        for aid, n in artist_rows:
            for sid, t in song_rows:
                if n == a and t == s:
                    want[(u, sess, sid, aid)] += 1
    assert got == want


@SETTINGS
@given(stamps=st.lists(st.integers(0, 4_102_444_800_000), min_size=1, max_size=20))
def test_time_parts_match_python_calendar(spark, stamps):
    df = spark.createDataFrame([(t,) for t in stamps], "start_time bigint").distinct()
    got = {tuple(r) for r in ops.time_rows(df).collect()}
    want = set()
    for t in set(stamps):
        d = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=t // 1000)
        want.add((t, d.hour, d.day, d.isocalendar()[1], d.month, d.year, d.isoweekday() % 7))
    assert got == want


def _brute_sessions(records, gap):
    out = {}
    by_user = {}
    for u, ts in records:
        by_user.setdefault(u, []).append(ts)
    for u, stamps in by_user.items():
        stamps.sort()
        start = prev = None
        for ts in stamps:
            if prev is None or ts - prev > gap:
                start = ts
            out.setdefault((u, start), []).append(ts)
            prev = ts
    return Counter({(u, s, max(v), len(v)): 1 for (u, s), v in out.items()})


sessions_input = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 40).map(lambda m: m * 15 * 60_000)),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(records=sessions_input, bucket_minutes=st.sampled_from([1, 17, 60, 10_000]))
def test_gap_sessions_match_brute_force(spark, records, bucket_minutes):
    df = spark.createDataFrame(records, "user_id int, ts bigint")
    tagged = sequence.gap_sessions(df, "user_id", "ts", gap_ms=30 * 60_000, bucket_ms=bucket_minutes * 60_000)
    rows = tagged.groupBy("user_id", "session_start").agg(F.max("ts").alias("end"), F.count("*").alias("n")).collect()
    got = Counter({(r.user_id, r.session_start, r.end, r.n): 1 for r in rows})
    assert got == _brute_sessions(records, 30 * 60_000)


@SETTINGS
@given(records=st.lists(st.tuples(st.integers(0, 1), st.integers(0, 60), st.integers(0, 2)), min_size=1, max_size=30))
def test_windows_of_parts_merge_in_any_order(spark, records):
    """Parts of a log, cut into windows one by one, merge into the windows of the whole log."""
    gap, step = 30 * 60_000, 10 * 60_000
    rows = spark.createDataFrame([(u, t * step, "NextSong", p) for u, t, p in records], "user_id int, ts long, page string, part int")
    spans = [sequence.session_spans(rows.where(F.col("part") == p), gap) for p in range(3)]
    merged = sequence.merge_spans(spans[0].unionByName(spans[1]).unionByName(spans[2]), gap)
    got = Counter((r.user_id, r.start_ms, r.end_ms, r.records) for r in merged.collect())
    assert got == _brute_sessions([(u, t * step) for u, t, _ in records], gap)
