"""Simultaneous listeners, skips, charts and name corrections against SQL and brute force."""

from __future__ import annotations

import random
from functools import cache

import pytest
from comparison import assert_same_rows, data_dir
from pyspark.sql import functions as F

from chorus.operators.analytics import once_each
from chorus.operators.corrections import song_name_corrections
from chorus.operators.listening import peak_listeners, skip_rates, weekly_chart
from chorus.plans import analytics as a

JOBS = [
    (a.peak_listeners_per_hour, a.PEAK_LISTENERS_PER_HOUR_SQL),
    (a.song_skip_rate, a.SONG_SKIP_RATE_SQL),
    (a.weekly_song_chart, a.WEEKLY_SONG_CHART_SQL),
    (a.artist_payout_shares, a.ARTIST_PAYOUT_SHARES_SQL),
    (a.song_name_corrections, a.SONG_NAME_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_delivered_tables(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)


PLAY = "userId string, sessionId int, ts long, length double, artist string, song string, page string"


def made_up_plays(spark, seed):
    """Plays made up for the test: one heavy user, tied times, songs of up to two hours, missing lengths."""
    pick = random.Random(seed)
    rows = []
    for _ in range(300):
        user = pick.choice(["1", "1", "1", "2", "3", "4", ""])
        length = pick.choice([None, 0.9, 59.99, 200.5, 7_300.0])
        rows.append((user, pick.randrange(2), pick.randrange(30) * 600_000 + pick.choice([0, 0, 1]), length, pick.choice("ab"), pick.choice(["x", None]), "NextSong"))
    return spark.createDataFrame(rows, PLAY), rows


@pytest.mark.parametrize("seed", range(4))
def test_peaks_of_plays_that_cross_hours(spark, seed):
    log, rows = made_up_plays(spark, seed)
    plays = {(r[0], r[2], int(r[3]) * 1000) for r in rows if r[0] and r[3] is not None}
    spans = [(u, t, min([t + ms, *(n for v, n, _ in plays if v == u and n > t)])) for u, t, ms in plays]
    want = {}
    for hour in {t // 3_600_000 for _, t, _ in plays}:
        moments = {hour * 3_600_000} | {t for _, t, _ in plays if t // 3_600_000 == hour}
        peak = max((len({u for u, s, e in spans if s <= m < e}), -m) for m in moments)
        want[hour] = (peak[0], -peak[1])
    ms = lambda column: F.unix_millis(F.col(column).cast("timestamp"))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        got = {r[0] // 3_600_000: (r[1], r[2]) for r in peak_listeners(log).select(ms("hour_start"), "peak", ms("peak_at")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    assert got == want


def test_skips_of_plays_that_start_together(spark):
    log, rows = made_up_plays(spark, 9)
    want = {}
    for user, session, ts, length, artist, song, _ in set(rows):
        later = [r[2] for r in rows if r[:2] == (user, session) and r[2] > ts]
        if user and later and length is not None:
            judged, skipped = want.get((artist, song), (0, 0))
            want[artist, song] = judged + 1, skipped + (min(later) - ts < 1000 * int(length))
    assert {(r.artist, r.song): (r.judged, r.skipped) for r in skip_rates(log).collect()} == want


def test_later_weeks_leave_earlier_rows_alone(spark):
    pick = random.Random(3)
    rows = [(f"2025-0{1 + pick.randrange(4)}-{1 + pick.randrange(27):02} 12:00:00", f"s{min(pick.randrange(30), pick.randrange(30))}") for _ in range(900)]
    fact = spark.createDataFrame(rows, "t string, song_id string").selectExpr("cast(t as timestamp_ntz) start_time", "song_id")
    whole = {tuple(r) for r in weekly_chart(fact, 5).collect()}
    for end in ("2025-02-03", "2025-03-10"):
        early = {tuple(r) for r in weekly_chart(fact.where(F.col("start_time") < F.lit(end).cast("timestamp_ntz")), 5).collect()}
        assert early == {r for r in whole if str(r[0]) < end}
    assert any(r[4] is None and r[6] > 1 for r in whole)


@cache
def edits(one: str, other: str) -> int:
    if not one or not other:
        return len(one) + len(other)
    return min(edits(one[1:], other) + 1, edits(one, other[1:]) + 1, edits(one[1:], other[1:]) + (one[0] != other[0]))


def test_corrections_equal_a_comparison_of_all_pairs(spark):
    # Made-up names over few letters, so that many are near each other.
    pick = random.Random(1)
    name = lambda: "".join(pick.choice("abé") for _ in range(pick.randrange(0, 7)))
    logged, known = [(name(), name()) for _ in range(250)], [(name(), name()) for _ in range(250)]
    log = spark.createDataFrame([("NextSong", *p) for p in logged + logged[:20]], "page string, artist string, song string")
    catalogue = spark.createDataFrame([("S", *p) for p in known] + [(None, "a", "b")], "song_id string, artist_name string, title string")
    want = set()
    for a_, t in set(logged) - set(known):
        near = {(ka, kt): edits(a_, ka) + edits(t, kt) for ka, kt in known}
        least = min(near.values())
        want |= {(a_, t, *k, d, (logged + logged[:20]).count((a_, t))) for k, d in near.items() if d == least <= 2}
    got = [tuple(r) for r in song_name_corrections(log, catalogue).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_copies_of_a_record_count_once_and_nulls_tell_records_apart(spark):
    rows = [(1, "x", None), (1, "x", None), (1, None, "x"), (2, None, None)]
    records = spark.createDataFrame(rows, "ts INT, level STRING, gender STRING")
    assert sorted(r.ts for r in once_each(records, ["ts"]).collect()) == [1, 1, 2]
