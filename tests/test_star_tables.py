"""Star builders against the same results stated in SQL, on the delivered tables."""

from __future__ import annotations

import pytest
from comparison import assert_same_rows, data_dir

from chorus.operators.star import already_stored, guard_against
from chorus.plans import star


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (star.dim_users, star.DIM_USERS_SQL),
        (star.dim_song, star.DIM_SONG_SQL),
        (star.dim_artist, star.DIM_ARTIST_SQL),
        (star.dim_time, star.DIM_TIME_SQL),
    ],
    ids=["users", "song", "artist", "time"],
)
def test_dimensions_match_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_fact_matches_sql_and_ids_are_unique(spark, scale):
    folder = data_dir(scale)
    fact = star.fact_songplay(spark, folder).cache()
    assert_same_rows(fact, star.FACT_SONGPLAY_ROWS_SQL, folder, drop=("songplay_id",))
    n, ids = fact.selectExpr("count(*)", "count(distinct songplay_id)").first()
    assert n == ids
    fact.unpersist()


def test_strict_fact_matches_sql(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(
        star.fact_songplay_strict(spark, folder),
        star.FACT_SONGPLAY_STRICT_ROWS_SQL,
        folder,
        drop=("songplay_id",),
    )


def test_time_rows_are_ordered(spark):
    rows = [r.start_time for r in star.dim_time(spark, data_dir("sf0.001")).collect()]
    assert rows == sorted(rows)


def test_users_fail_on_null_required_column(spark):
    # The odd copy has logged-in records without names, which must fail the insert.
    with pytest.raises(Exception, match="NOT_NULL_VIOLATION"):
        star.dim_users(spark, data_dir("odd")).collect()


def test_a_load_moves_only_its_own_stored_keys(spark):
    # Made-up history of many users, and a batch of two of them.
    history = spark.range(5_000).selectExpr("int(id % 50) user_id", "int(id % 7) session_id", "timestamp_ntz'2026-01-01 00:00:00' start_time")
    rows = [("NextSong", 3, 1, 0), ("NextSong", 3, 99, 0), ("NextSong", None, 1, 0), ("Home", 4, 1, 0)]
    batch = spark.createDataFrame(rows, "page string, userId int, sessionId int, ts long")
    stored = already_stored(batch, history)
    assert [tuple(r) for r in stored.collect()] == [(3, 1)]
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_fact_never_broadcasts_the_plays(spark):
    fact = star.fact_songplay(spark, data_dir("sf0.001")).select("artist_id")
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin [artist" in plan and "BuildRight" in plan.split("ShuffledHashJoin [artist")[1].splitlines()[0]


def test_stored_plays_are_left_out_before_they_are_matched(spark):
    events, songs = star.staging_inputs(spark, data_dir("sf0.001"))
    stored = spark.createDataFrame([(1, 1)], "user_id INT, session_id INT")
    fact = star.ops.fact_candidates(events, star.ops.dim_artist(songs), star.ops.dim_song(songs), stored=stored)
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Inner") < plan.index("LeftAnti")


def test_many_stored_keys_leave_plays_in_place(spark):
    # Made-up plays: one stored, one of the same hour, one of another hour, and one without a user.
    rows = [(1, 1, 0), (1, 1, 5), (1, 1, 7_200_000), (None, 1, 0)]
    batch = spark.createDataFrame(rows, "userId int, sessionId int, ts long")
    stored = spark.sql("select 1 user_id, 1 session_id, timestamp_ntz'1970-01-01 00:00:00' start_time")
    for limit in (0, None):
        kept = guard_against(batch, stored, "event", limit)
        assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows[1:], key=str)
    plan = guard_against(batch, stored, "event", 0)._jdf.queryExecution().optimizedPlan().toString()
    assert "_hour" in plan
