"""Data-quality audits of the star tables and the raw log, each also stated in SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.functions.timeparts import log_file_date, timestamp_to_epoch_ms
from chorus.operators import logs
from chorus.operators import quality
from chorus.operators import star as star_ops
from chorus.plans.star import STAR_CTES_SQL, staging_inputs
from chorus.session import cut_lineage
from chorus.sources.staging import staging_events_from_log, staging_songs_from_meta
from chorus.sources.tables import LISTEN_LOG_SCHEMA, SONG_META_SCHEMA, listen_log, song_meta
from chorus.specs import ARTIST, SONG, SONGPLAY, STAR_TABLES, TIME, USERS

# Parents loaded up to this file date, children over all data: some fact rows are orphans.
PARENT_CUTOFF = "2026-02-01"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _star_builders(events: DataFrame, songs: DataFrame, check: bool) -> dict[str, DataFrame]:
    artist = star_ops.dim_artist(songs, check=check)
    song = star_ops.dim_song(songs, check=check)
    return {
        USERS.name: star_ops.dim_users(events, check=check),
        SONG.name: song,
        ARTIST.name: artist,
        TIME.name: star_ops.dim_time(events, check=check),
        SONGPLAY.name: star_ops.fact_songplay(events, artist, song, check=check),
    }


# Primary keys ------------------------------------------------------------------

AUDIT_PRIMARY_KEYS_SQL = STAR_CTES_SQL + """
SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS n_rows FROM users
  GROUP BY user_id HAVING count(*) > 1
UNION ALL SELECT 'song', song_id, count(*) FROM song GROUP BY song_id HAVING count(*) > 1
UNION ALL SELECT 'artist', artist_id, count(*) FROM artist GROUP BY artist_id HAVING count(*) > 1
UNION ALL SELECT 'time', CAST(start_time AS VARCHAR), count(*) FROM time_dim GROUP BY start_time HAVING count(*) > 1
"""


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared star keys held by more than one row; nothing is removed."""
    events, songs = staging_inputs(spark, data_dir)
    built = _star_builders(events, songs, check=True)
    specs = {s.name: s for s in STAR_TABLES}
    return _union([quality.audit_primary_key(df, specs[name].key, name) for name, df in built.items()])


# Foreign keys ------------------------------------------------------------------

AUDIT_FOREIGN_KEYS_SQL = STAR_CTES_SQL + f""",
early AS (
  SELECT CAST(NULLIF(userId, '') AS INTEGER) AS userId, ts FROM listen_log
  WHERE CAST(regexp_extract(log_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})-events', 1) AS DATE) < DATE '{PARENT_CUTOFF}')
SELECT 'user_id' AS reference, CAST(user_id AS VARCHAR) AS value, count(*) AS n_rows FROM fact
  WHERE user_id NOT IN (SELECT userId FROM early WHERE userId IS NOT NULL) GROUP BY user_id
UNION ALL SELECT 'song_id', song_id, count(*) FROM fact
  WHERE song_id NOT IN (SELECT song_id FROM song) GROUP BY song_id
UNION ALL SELECT 'artist_id', artist_id, count(*) FROM fact
  WHERE artist_id NOT IN (SELECT artist_id FROM artist) GROUP BY artist_id
UNION ALL SELECT 'start_time', CAST(epoch_us(start_time) // 1000 AS VARCHAR), count(*) FROM fact
  WHERE epoch_us(start_time) // 1000 NOT IN (SELECT ts FROM early WHERE ts IS NOT NULL) GROUP BY 2
"""


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows over all data whose user, song, artist or time has no parent row.

    The users and time parents come only from log files dated before the
    cutoff, as after a partial load; song and artist parents from all songs.
    """
    log = listen_log(spark, data_dir)
    early_log = log.where(log_file_date(F.col("log_file")) < F.lit(PARENT_CUTOFF).cast("date"))
    events = staging_events_from_log(log)
    early_events = staging_events_from_log(early_log)
    songs = staging_songs_from_meta(song_meta(spark, data_dir))
    artist = star_ops.dim_artist(songs)
    song = star_ops.dim_song(songs)
    # Four audits read the fact; materialise its four key columns once
    # instead of running the fact's joins four times.
    fact = cut_lineage(star_ops.fact_songplay(events, artist, song).select(
        "user_id", "song_id", "artist_id", "start_time"
    ))
    users = star_ops.dim_users(early_events)
    time_dim = star_ops.dim_time(early_events)
    return _union(
        [
            quality.audit_foreign_key(fact, users, F.col("user_id"), "user_id", "user_id"),
            quality.audit_foreign_key(fact, song, F.col("song_id"), "song_id", "song_id"),
            quality.audit_foreign_key(fact, artist, F.col("artist_id"), "artist_id", "artist_id"),
            quality.audit_foreign_key(
                fact, time_dim, timestamp_to_epoch_ms(F.col("start_time")), "start_time", "start_time"
            ),
        ]
    )


# Required columns ----------------------------------------------------------------

_REQUIRED = [(s, c) for s in STAR_TABLES for c in s.required if c not in s.generated]
_SQL_TABLE = {"users": "users", "song": "song", "artist": "artist", "time": "time_dim", "songplay": "fact"}

AUDIT_REQUIRED_COLUMNS_SQL = STAR_CTES_SQL + "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) > 0 AS fails_insert FROM {_SQL_TABLE[s.name]}"
    for s, c in _REQUIRED
)


def audit_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per required star column in each builder's output, before the insert checks."""
    events, songs = staging_inputs(spark, data_dir)
    built = _star_builders(events, songs, check=False)
    frames = []
    for spec in STAR_TABLES:
        columns = [c for c in spec.required if c not in spec.generated]
        counts = quality.null_counts(built[spec.name], columns)
        frames.append(
            counts.select(
                F.lit(spec.name).alias("table_name"),
                "column_name",
                "null_rows",
                (F.col("null_rows") > 0).alias("fails_insert"),
            )
        )
    return _union(frames)


# Long text ------------------------------------------------------------------------

AUDIT_LONG_TEXT_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
    f"count(*) FILTER (WHERE strlen({f.name}) > 256) AS n_values, CAST(max(strlen({f.name})) AS INTEGER) AS max_bytes "
    f"FROM {table}"
    for table, schema in (("listen_log", LISTEN_LOG_SCHEMA), ("song_meta", SONG_META_SCHEMA))
    for f in schema.fields
    if f.dataType.simpleString() == "string"
) + "\n) WHERE n_values > 0"


def audit_long_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values over 256 UTF-8 bytes in every string column of the two delivered tables."""
    frames = [
        quality.long_text(listen_log(spark, data_dir)).select(F.lit("listen_log").alias("table_name"), "*"),
        quality.long_text(song_meta(spark, data_dir)).select(F.lit("song_meta").alias("table_name"), "*"),
    ]
    return _union(frames)


# Raw log ----------------------------------------------------------------------------

PROFILE_LOG_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {f.name} IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE {f.name} = '')" if f.dataType.simpleString() == "string" else "CAST(0 AS BIGINT)")
    + f" AS empties, count(DISTINCT {f.name}) AS distinct_values FROM listen_log"
    for f in LISTEN_LOG_SCHEMA.fields
)

DUPLICATE_LOG_RECORDS_SQL = f"""
WITH copies AS (SELECT log_file, count(*) AS n FROM listen_log GROUP BY {", ".join(f.name for f in LISTEN_LOG_SCHEMA.fields)})
SELECT log_file, sum(n) AS rows, sum(n - 1) AS extra_copies FROM copies GROUP BY log_file HAVING sum(n - 1) > 0
"""

LATE_LOG_RECORDS_SQL = """
SELECT log_file, file_date, count(*) AS rows, count(*) FILTER (WHERE event_date < file_date) AS late_rows,
       CAST(greatest(max(file_date - event_date), 0) AS INTEGER) AS max_days_late
FROM (SELECT log_file, CAST(regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2})-events', 1) AS DATE) AS file_date,
             CAST(make_timestamp(ts * 1000) AS DATE) AS event_date FROM listen_log)
GROUP BY log_file, file_date
"""

SESSION_ID_CONFLICTS_SQL = """
SELECT sessionId, count(DISTINCT userId) AS users, count(*) AS rows
FROM listen_log WHERE userId <> '' GROUP BY sessionId HAVING count(DISTINCT userId) >= 2
"""

UNMATCHED_PLAYS_SQL = STAR_CTES_SQL + """,
norm_names AS (SELECT DISTINCT lower(trim(nfc_normalize(name))) AS k FROM artist),
norm_titles AS (SELECT DISTINCT lower(trim(nfc_normalize(title))) AS k FROM song),
flags AS (
  SELECT artist IN (SELECT name FROM artist) AS a, song IN (SELECT title FROM song) AS s,
         lower(trim(nfc_normalize(artist))) IN (SELECT k FROM norm_names)
           AND lower(trim(nfc_normalize(song))) IN (SELECT k FROM norm_titles) AS fix
  FROM listen_log WHERE page = 'NextSong')
SELECT CASE WHEN coalesce(a, false) AND coalesce(s, false) THEN 'matched' WHEN coalesce(s, false) THEN 'no_artist'
            WHEN coalesce(a, false) THEN 'no_song' ELSE 'neither' END AS match_class,
       count(*) AS plays, count(*) FILTER (WHERE coalesce(fix, false)) AS fixable
FROM flags GROUP BY 1
"""


def profile_log_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls, empty strings and distinct values of every log column."""
    return quality.profile_columns(listen_log(spark, data_dir))


def duplicate_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: rows and extra copies of records delivered more than once."""
    return logs.duplicate_log_records(listen_log(spark, data_dir))


def late_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: rows whose event day is earlier than the file's day, and by how much."""
    return logs.late_log_records(listen_log(spark, data_dir))


def session_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session numbers shared by more than one user."""
    return logs.session_id_conflicts(listen_log(spark, data_dir))


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays by exact-match class, with the number a loose match would recover."""
    songs = staging_songs_from_meta(song_meta(spark, data_dir))
    return logs.unmatched_plays(
        listen_log(spark, data_dir), star_ops.dim_artist(songs), star_ops.dim_song(songs)
    )
