"""Jobs that change stored tables: the reset, erased users, daily totals; and replicated dimensions."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from comparison import assert_same_rows, data_dir
from pyspark.sql import functions as F

from chorus.operators.replicas import join_replicated
from chorus.plans import erasure, etl, star, totals
from chorus.session import new_workspace
from chorus.sources.tables import listen_log, song_meta
from chorus.specs import ALL_TABLES, ARTIST, SONG, STAGING_SONGS, TIME, USERS


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def stored_files(folder):
    """Names and change times of all data files below a folder."""
    found = {}
    for at, _, names in os.walk(folder.removeprefix("file:")):
        found |= {os.path.join(at, n): os.stat(os.path.join(at, n)).st_mtime_ns for n in names if n.endswith(".parquet")}
    return found


def test_reset_lists_the_new_tables(spark):
    listed = etl.reset_schema_job(spark, data_dir("odd")).collect()
    assert len(listed) == 59 and {r.row_count for r in listed} == {0}
    want = [
        (s.name, i, name, kind.simpleString(), name in s.required, 0) for s in ALL_TABLES for i, (name, kind) in enumerate(s.columns, 1)
    ]
    assert sorted(map(tuple, listed)) == sorted(want)
    assert {r.column_name for r in listed if r.table_name == "artist" and not r.is_required} == {"location", "latitude", "longitude"}


def test_forgotten_users_leave_no_stored_row(spark):
    folder = data_dir("sf0.01")
    wh = etl.new_warehouse(spark, "forget-test")
    log = listen_log(spark, folder)
    etl.run_etl(wh, log, song_meta(spark, folder))
    users = erasure.cancelled_users(log)
    gone = {r.user_id for r in users.collect()}
    before = {s.name: rows(wh.table(s)) for s in ALL_TABLES}
    report = erasure.forget_users(wh, users)
    assert {r.user_id for r in report.collect()} == gone
    assert_same_rows(report, erasure.FORGET_USERS_SQL, folder)
    for spec, column, _ in erasure.PERSONAL:
        at = spec.names.index(column)
        want = Counter({r: n for r, n in before[spec.name].items() if r[at] not in gone})
        assert rows(wh.table(spec)) == want and want != before[spec.name]
        files = stored_files(f"{wh.location}/{spec.name}")
        assert rows(spark.read.parquet(*files).select(*spec.names)) == want
    for spec in (STAGING_SONGS, SONG, ARTIST, TIME):
        assert rows(wh.table(spec)) == before[spec.name]
    assert not [n for n in os.listdir(wh.location.removeprefix("file:")) if n.endswith("__next")]

    files = stored_files(wh.location)
    again = erasure.forget_users(wh, users).collect()
    assert all(r[1:] == (0, 0, 0) for r in map(tuple, again)) and stored_files(wh.location) == files


def test_a_stopped_replacement_is_finished(spark):
    wh = etl.new_warehouse(spark, "replace-test")
    wh.reset_schema()
    person = spark.createDataFrame([(1, "A", "B", "F", "free"), (2, "C", "D", "M", "paid")], USERS.schema)
    wh.insert_append(person, USERS)
    # As if the run had stopped after the old table was dropped.
    beside = wh._beside(USERS)
    wh.create_table(beside)
    wh.insert_append(person.where("user_id = 2"), beside)
    wh.drop_table(USERS)
    report = erasure.forget_users(wh, spark.createDataFrame([(2,), (2,), (None,)], "user_id int"))
    assert [tuple(r) for r in report.collect()] == [(2, 0, 1, 0)] and wh.count(USERS) == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_totals(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(totals.refresh_daily_song_totals(spark, folder), totals.REFRESH_DAILY_SONG_TOTALS_SQL, folder)


def test_totals_do_not_depend_on_how_files_are_divided(spark):
    log = listen_log(spark, data_dir("sf0.001"))
    counted = ["day", "artist", "song", "plays", "listeners"]
    whole = totals.DailySongTotals(spark, new_workspace(spark, "totals-test"))
    whole.add(log, 1)
    parts = totals.DailySongTotals(spark, new_workspace(spark, "totals-test"))
    part = F.pmod(F.xxhash64("log_file"), F.lit(3))
    for run in range(3):
        parts.add(log.where(part == run), run)
    assert rows(parts.read().select(counted)) == rows(whole.read().select(counted))

    # Made-up late record: one play of one day; a repeated run replaces itself.
    late = log.where("page = 'NextSong'").orderBy("ts", "userId", "song").limit(1)
    before = stored_files(parts.totals)
    parts.add(late, 3)
    parts.add(late, 3)
    after = stored_files(parts.totals)
    changed = {os.path.dirname(f) for f in before.keys() ^ after.keys()}
    assert len(changed) == 1 and sum(n * r[3] for r, n in rows(parts.read()).items()) == log.where("page = 'NextSong'").count() + 1


def test_replicated_dimensions(spark):
    folder = data_dir("sf0.001")
    small, large = star.wide_fact(spark, folder), star.wide_fact(spark, folder, limit=0)
    assert_same_rows(small, star.WIDE_FACT_SQL, folder)
    assert_same_rows(large, star.WIDE_FACT_SQL, folder)


def test_the_fact_stays_in_place_beside_small_dimensions(spark):
    fact = spark.range(1_000).selectExpr("id", "id % 10 as k")
    dimension = spark.range(10).selectExpr("id as k", "string(id) as name")
    plans = []
    for limit in (1 << 20, 10):
        joined = join_replicated(fact, dimension, "k", limit)
        assert joined.count() == 1_000
        plans.append(joined._jdf.queryExecution().executedPlan().toString())
    assert "BroadcastHashJoin" in plans[0] and "hashpartitioning" not in plans[0]
    assert "SortMergeJoin" in plans[1] and "Broadcast" not in plans[1]
