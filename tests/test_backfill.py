"""Later song deliveries against the same results stated in SQL."""

from __future__ import annotations

from comparison import assert_same_rows, data_dir
from pyspark.sql import functions as F

from chorus.plans import backfill, etl, star
from chorus.sources.tables import listen_log, song_meta
from chorus.specs import SONG


def test_later_songs_add_their_plays(spark):
    folder = data_dir("sf0.01")
    added = backfill.backfill_new_songs(spark, folder).cache()
    assert_same_rows(added, backfill.BACKFILL_NEW_SONGS_ROWS_SQL, folder, drop=("songplay_id",))
    assert added.count() == added.select("songplay_id").distinct().count() > 0


def test_a_stopped_delivery_can_be_repeated(spark):
    folder = data_dir("sf0.001")
    songs = song_meta(spark, folder)
    older, later = songs.where("year < 2000"), songs.where("year >= 2000")
    wh = etl.new_warehouse(spark, "backfill-test")
    etl.run_etl(wh, listen_log(spark, folder), older)
    # As if an earlier run had stopped after it stored the new songs.
    wh.insert_append(etl.star_ops.dim_song(backfill.staging_songs_from_meta(later)).subtract(wh.table(SONG)), SONG)
    for _ in range(2):
        backfill.add_songs(wh, later)
        assert_same_rows(wh.table("songplay"), star.FACT_SONGPLAY_ROWS_SQL, folder, drop=("songplay_id",))
        assert_same_rows(wh.table("song"), star.DIM_SONG_SQL, folder)
        assert_same_rows(wh.table("artist"), star.DIM_ARTIST_SQL, folder)
    ids = wh.table("songplay").agg(F.count("*"), F.countDistinct("songplay_id")).first()
    assert ids[0] == ids[1]


def test_gained_rows_are_found_without_moving_all_plays(spark):
    # Made-up plays: song S has all its rows, of T one is missing, U is new, and nobody knows V.
    plays = [("S", 1), ("T", 2), ("T", 2), ("U", 3), ("V", 4)]
    rows = [("NextSong", "A", s, ts, 7, "free", 1, "here", "phone") for s, ts in plays]
    events = spark.createDataFrame(rows, "page string, artist string, song string, ts long, userId int, level string, sessionId int, location string, userAgent string")
    artist = spark.createDataFrame([("a", "A")], "artist_id string, name string")
    song = spark.createDataFrame([(s.lower(), s) for s in "STU"], "song_id string, title string")
    due = etl.star_ops.fact_candidates(events, artist, song)
    stored = due.where("song_id <> 'u'").dropDuplicates(["song_id"])
    gained = backfill.gained_rows(events, artist, song, stored)
    assert sorted(r.song_id for r in gained.collect()) == ["t", "u"]
    plan = gained._jdf.queryExecution().optimizedPlan().toString()
    assert "_names" in plan and plan.count("LeftSemi") >= 2
    assert backfill.gained_rows(events, artist, song, due).isEmpty()
