"""Plays that a growing catalogue explains after the fact.

A play whose artist or title the catalogue did not know leaves no row in the fact. When a
later delivery of songs brings the missing names, ``add_songs`` adds the rows that those
plays gain. It adds what the plays should have and the stored fact lacks, so it can be
repeated, also after a run that stopped between two tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.functions.timeparts import epoch_ms_to_timestamp
from chorus.operators import star as star_ops
from chorus.operators.replicas import placed
from chorus.plans.catalog import Warehouse
from chorus.plans.etl import new_warehouse, run_etl
from chorus.plans.star import STAR_CTES_SQL
from chorus.session import cut_lineage
from chorus.sources.staging import staging_songs_from_meta
from chorus.sources.tables import listen_log, song_meta
from chorus.specs import ARTIST, SONG, SONGPLAY, STAGING_EVENTS, STAGING_SONGS

# Songs released from this year on count as delivered later.
LATER_DELIVERY_YEAR = 2010


IDS = ["song_id", "artist_id"]
PLAY_COLUMNS = ("start_time", "user_id", "level", "session_id", "location", "user_agent")


def digest(rows: DataFrame, keys: list[str], columns: Sequence[Column | str]) -> DataFrame:
    """How many rows each key has, with sums over hashes of their values; equal for equal rows in any order."""
    value = F.xxhash64(*columns)
    return rows.select(*keys, F.shiftright(value, 32).alias("_high"), value.bitwiseAND(0xFFFFFFFF).alias("_low")).groupBy(*keys).agg(
        F.count("*").alias("_rows"), F.sum("_high").alias("_high"), F.sum("_low").alias("_low")
    )


def changed_ids(plays: DataFrame, pairs: DataFrame, stored: DataFrame) -> DataFrame:
    """Song and artist ids whose stored rows are not those that the plays should have, and whether there are any.

    The plays are summed up by name and the stored rows by id, so neither are moved.
    """
    parts = ["_rows", "_high", "_low"]
    by_name = digest(plays, ["artist", "song"], [epoch_ms_to_timestamp("ts"), "userId", "level", "sessionId", "location", "userAgent"])
    due = by_name.join(pairs, ["artist", "song"]).groupBy(*IDS).agg(*[F.sum(c).alias(f"{c}_due") for c in parts])
    met = due.join(digest(stored, IDS, PLAY_COLUMNS), IDS, "left")
    same = [F.col(c).eqNullSafe(F.col(f"{c}_due")) for c in parts]
    return met.where(~(same[0] & same[1] & same[2])).select(*IDS, F.col("_rows").isNotNull().alias("_some"))


def gained_rows(events: DataFrame, artist: DataFrame, song: DataFrame, stored: DataFrame) -> DataFrame:
    """Fact rows that the plays should have and the stored fact lacks.

    Only plays of names whose rows changed are matched. Ids without any stored row gain all
    of theirs, and the rest are compared with the stored rows of their ids.
    """
    plays = star_ops.plays(events)
    pairs = cut_lineage(star_ops.pair_matches(plays, artist, song))
    changed = cut_lineage(changed_ids(plays, pairs, stored))
    lacking = cut_lineage(pairs.join(changed, IDS).select("artist", "song", "artist_id", "song_id", "_some"))
    # A hash of the names is short enough to go to the plays. It lets a few others through, which then match nothing.
    names = placed(lacking.select(F.xxhash64("artist", "song").alias("_names")).distinct())
    named = plays.join(names, F.xxhash64("artist", "song") == F.col("_names"), "left_semi")
    due = star_ops.matched_rows(named, lacking, keep=["_some"])
    some = due.where("_some").drop("_some")
    compared = stored.join(placed(changed.where("_some").select(*IDS)), IDS, "left_semi").select(*some.columns)
    return due.where("not _some").drop("_some").union(some.exceptAll(compared))


def add_songs(wh: Warehouse, delivery: DataFrame) -> int | None:
    """Take in more song records: new song and artist rows, and the fact rows that stored plays gain.

    Stored rows stay as they are. Returns the largest songplay_id stored before.
    """
    songs = staging_songs_from_meta(delivery)
    wh.insert_append(songs, STAGING_SONGS)
    wh.insert_append(star_ops.dim_song(songs).subtract(wh.table(SONG)), SONG)
    wh.insert_append(star_ops.dim_artist(songs).subtract(wh.table(ARTIST)), ARTIST)

    top = wh.max_value(SONGPLAY, "songplay_id")
    gained = gained_rows(wh.table(STAGING_EVENTS), wh.table(ARTIST), wh.table(SONG), wh.table(SONGPLAY))
    wh.insert_append(star_ops.with_surrogate_id(gained, start=0 if top is None else top + 1), SONGPLAY)
    return top


def backfill_new_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all plays with the older songs, then take in the later ones; the fact rows this added."""
    wh = new_warehouse(spark, "backfill")
    songs = song_meta(spark, data_dir)
    run_etl(wh, listen_log(spark, data_dir), songs.where(F.col("year") < LATER_DELIVERY_YEAR))
    top = add_songs(wh, songs.where(F.col("year") >= LATER_DELIVERY_YEAR))
    return wh.table(SONGPLAY).where(F.col("songplay_id") > F.lit(-1 if top is None else top))


# Added rows, without ids: the fact over all songs less the fact over the older ones.
BACKFILL_NEW_SONGS_ROWS_SQL = STAR_CTES_SQL + f"""
SELECT * FROM fact EXCEPT ALL
SELECT make_timestamp(e.ts * 1000), e.userId, e.level, s.song_id, a.artist_id, e.sessionId, e.location, e.userAgent
FROM staging_events e
JOIN (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
      FROM staging_songs WHERE year < {LATER_DELIVERY_YEAR} AND artist_id IS NOT NULL) a ON a.artist_name = e.artist
JOIN (SELECT DISTINCT song_id, title, artist_id, year, duration
      FROM staging_songs WHERE year < {LATER_DELIVERY_YEAR} AND song_id IS NOT NULL) s ON s.title = e.song
WHERE e.page = 'NextSong'
"""
