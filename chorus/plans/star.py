"""Star-schema jobs over the delivered tables.

Each job reads ``listen_log`` and ``song_meta`` from ``data_dir``, converts
them to staging rows and returns one builder's result. The ``*_SQL``
constants state the same results in plain SQL over the delivered tables and
give the tests an independent answer to compare with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.functions.timeparts import timestamp_to_epoch_ms
from chorus.operators import star as ops
from chorus.operators.replicas import REPLICA_BYTES, join_replicated
from chorus.sources.staging import staging_events_from_log, staging_songs_from_meta
from chorus.sources.tables import listen_log, song_meta

# Staging rows in SQL: userId '' becomes null, measures round half away from zero.
STAGING_CTES_SQL = """
staging_events AS (
  SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
         method, page, registration, sessionId, song, status, ts, userAgent,
         CAST(NULLIF(userId, '') AS INTEGER) AS userId
  FROM listen_log
),
staging_songs AS (
  SELECT song_id, title,
         CAST(round(duration) AS DECIMAL(18,0)) AS duration,
         CAST(year AS DECIMAL(18,0)) AS year,
         num_songs, artist_id,
         CAST(round(artist_latitude) AS DECIMAL(18,0)) AS artist_latitude,
         CAST(round(artist_longitude) AS DECIMAL(18,0)) AS artist_longitude,
         artist_location, artist_name
  FROM song_meta
)"""

DIM_USERS_CTE_SQL = """
users AS (
  SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
  FROM staging_events WHERE userId IS NOT NULL
)"""

DIM_SONG_CTE_SQL = """
song AS (
  SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration
  FROM staging_songs WHERE song_id IS NOT NULL
)"""

DIM_ARTIST_CTE_SQL = """
artist AS (
  SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude
  FROM staging_songs WHERE artist_id IS NOT NULL
)"""

DIM_TIME_CTE_SQL = """
time_dim AS (
  SELECT start_time,
         CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day,
         CAST(week(t) AS INTEGER) AS week, CAST(month(t) AS INTEGER) AS month,
         CAST(year(t) AS INTEGER) AS year, CAST(dayofweek(t) AS INTEGER) AS weekday
  FROM (SELECT DISTINCT ts AS start_time, make_timestamp((ts // 1000) * 1000000) AS t FROM staging_events)
)"""

# Fact rows without the generated id: independent matching of artist name and song title.
FACT_ROWS_CTE_SQL = """
fact AS (
  SELECT make_timestamp(e.ts * 1000) AS start_time, e.userId AS user_id, e.level,
         s.song_id, a.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent
  FROM staging_events e
  JOIN artist a ON a.name = e.artist
  JOIN song s ON s.title = e.song
  WHERE e.page = 'NextSong'
)"""

STAR_CTES_SQL = (
    "WITH"
    + ",".join([STAGING_CTES_SQL, DIM_USERS_CTE_SQL, DIM_SONG_CTE_SQL, DIM_ARTIST_CTE_SQL, DIM_TIME_CTE_SQL, FACT_ROWS_CTE_SQL])
    + "\n"
)

DIM_USERS_SQL = STAR_CTES_SQL + "SELECT * FROM users"
DIM_SONG_SQL = STAR_CTES_SQL + "SELECT * FROM song"
DIM_ARTIST_SQL = STAR_CTES_SQL + "SELECT * FROM artist"
DIM_TIME_SQL = STAR_CTES_SQL + "SELECT * FROM time_dim ORDER BY start_time"
FACT_SONGPLAY_ROWS_SQL = STAR_CTES_SQL + "SELECT * FROM fact"
FACT_SONGPLAY_STRICT_ROWS_SQL = STAR_CTES_SQL + """
SELECT make_timestamp(e.ts * 1000) AS start_time, e.userId AS user_id, e.level,
       c.song_id, c.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent
FROM staging_events e
JOIN (SELECT DISTINCT s.song_id, s.artist_id, s.title, a.name
      FROM song s JOIN artist a ON a.artist_id = s.artist_id) c
  ON c.title = e.song AND c.name = e.artist
WHERE e.page = 'NextSong'
"""


def staging_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Staging events and songs derived from the delivered tables."""
    return (
        staging_events_from_log(listen_log(spark, data_dir)),
        staging_songs_from_meta(song_meta(spark, data_dir)),
    )


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users dimension: every distinct (id, names, gender, level) tuple with a user."""
    events, _ = staging_inputs(spark, data_dir)
    return ops.dim_users(events)


def dim_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song dimension: distinct song tuples with whole-number durations."""
    _, songs = staging_inputs(spark, data_dir)
    return ops.dim_song(songs)


def dim_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist dimension: distinct artist tuples with whole-number coordinates."""
    _, songs = staging_inputs(spark, data_dir)
    return ops.dim_artist(songs)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension: one row per distinct event millisecond, in start_time order."""
    events, _ = staging_inputs(spark, data_dir)
    return ops.dim_time(events, ordered=True)


def fact_songplay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song-play fact with independent artist and title matching (fan-out kept)."""
    events, songs = staging_inputs(spark, data_dir)
    return ops.fact_songplay(events, ops.dim_artist(songs), ops.dim_song(songs))


def fact_songplay_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song-play fact matching only song and artist pairs that belong together."""
    events, songs = staging_inputs(spark, data_dir)
    return ops.fact_songplay(events, ops.dim_artist(songs), ops.dim_song(songs), match="strict")


WIDE_FACT_SQL = STAR_CTES_SQL + """
SELECT f.start_time, f.user_id, u.first_name, u.last_name, u.gender, u.level AS user_level, f.level, f.song_id, f.artist_id,
       a.name AS artist_name, a.location AS artist_location, f.session_id, f.location, f.user_agent,
       t.hour, t.day, t.week, t.month, t.year, t.weekday
FROM fact f JOIN users u ON u.user_id = f.user_id JOIN artist a ON a.artist_id = f.artist_id
JOIN time_dim t ON t.start_time = epoch_us(f.start_time) // 1000
"""

WIDE_FACT_COLUMNS = (
    "start_time", "user_id", "first_name", "last_name", "gender", "user_level", "level", "song_id", "artist_id", "artist_name",
    "artist_location", "session_id", "location", "user_agent", "hour", "day", "week", "month", "year", "weekday",
)


def wide_fact(spark: SparkSession, data_dir: str, limit: int = REPLICA_BYTES) -> DataFrame:
    """Every fact row with its user, artist and time attributes; dimensions up to ``limit`` bytes are replicated.

    A user with two levels, or an artist with two locations, gives each fact row twice.
    """
    events, songs = staging_inputs(spark, data_dir)
    artist = ops.dim_artist(songs, check=False)
    fact = ops.fact_candidates(events, artist, ops.dim_song(songs, check=False))
    users = ops.dim_users(events, check=False).withColumnRenamed("level", "user_level")
    artists = artist.select("artist_id", F.col("name").alias("artist_name"), F.col("location").alias("artist_location"))
    time = ops.dim_time(events, check=False).withColumnRenamed("start_time", "start_ms")
    joined = join_replicated(join_replicated(fact, users, "user_id", limit), artists, "artist_id", limit)
    joined = join_replicated(joined.withColumn("start_ms", timestamp_to_epoch_ms("start_time")), time, "start_ms", limit)
    return joined.select(*WIDE_FACT_COLUMNS)
