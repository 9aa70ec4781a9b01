"""Listening analytics jobs over the delivered tables, each also stated in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chorus.operators import analytics as ops
from chorus.operators import corrections, listening
from chorus.operators import star as star_ops
from chorus.plans.star import FACT_SONGPLAY_STRICT_ROWS_SQL, STAR_CTES_SQL, staging_inputs
from chorus.sources.tables import LISTEN_LOG_SCHEMA, listen_log, song_meta


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    events, songs = staging_inputs(spark, data_dir)
    return star_ops.fact_songplay(events, star_ops.dim_artist(songs), star_ops.dim_song(songs))


# Over the fact ----------------------------------------------------------------

TOP_SONGS_BY_PLAYS_SQL = STAR_CTES_SQL + """,
per_song AS (SELECT song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM fact GROUP BY song_id),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY plays DESC) AS INTEGER) AS rank FROM per_song)
SELECT song_id, plays, listeners, rank FROM ranked WHERE rank <= 10
"""

TOP_ARTISTS_BY_PLAYS_SQL = STAR_CTES_SQL + """,
per_artist AS (
  SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs
  FROM fact GROUP BY artist_id),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY plays DESC) AS INTEGER) AS rank FROM per_artist)
SELECT artist_id, plays, listeners, songs, rank FROM ranked WHERE rank <= 10
"""

PLAYS_BY_WEEKDAY_HOUR_SQL = STAR_CTES_SQL + """
SELECT t.weekday, t.hour, count(*) AS plays, count(DISTINCT f.user_id) AS listeners
FROM fact f JOIN time_dim t ON t.start_time = epoch_us(f.start_time) // 1000
GROUP BY t.weekday, t.hour
"""

PLAYS_BY_LEVEL_SQL = STAR_CTES_SQL + """
SELECT level, count(*) AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs,
       count(DISTINCT (user_id, session_id)) AS sessions
FROM fact GROUP BY level
"""

PLAYS_BY_RELEASE_DECADE_SQL = STAR_CTES_SQL + """
SELECT CASE WHEN s.year > 0 THEN CAST(s.year // 10 * 10 AS INTEGER) END AS decade,
       count(*) AS plays, count(DISTINCT f.user_id) AS listeners
FROM fact f JOIN song s ON s.song_id = f.song_id
GROUP BY 1
"""

ARTIST_CATALOG_SUMMARY_SQL = STAR_CTES_SQL + """,
names AS (SELECT artist_id, count(DISTINCT name) AS names FROM artist GROUP BY artist_id)
SELECT s.artist_id, count(DISTINCT s.song_id) AS songs, CAST(sum(s.duration) AS DECIMAL(28,0)) AS total_duration,
       min(CASE WHEN s.year > 0 THEN s.year END) AS first_year, max(CASE WHEN s.year > 0 THEN s.year END) AS last_year,
       coalesce(any_value(n.names), 0) AS names
FROM song s LEFT JOIN names n ON n.artist_id = s.artist_id
GROUP BY s.artist_id
"""


def top_songs_by_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played song ids in the fact, ties at the tenth count included."""
    return ops.top_songs(_fact(spark, data_dir))


def top_artists_by_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played artist ids in the fact, ties included."""
    return ops.top_artists(_fact(spark, data_dir))


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows by weekday and hour of the time dimension: the listening heat map."""
    events, songs = staging_inputs(spark, data_dir)
    fact = star_ops.fact_songplay(events, star_ops.dim_artist(songs), star_ops.dim_song(songs))
    return ops.plays_by_weekday_hour(fact, star_ops.dim_time(events))


def plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free against paid listening: plays, listeners, songs and sessions per level."""
    return ops.plays_by_level(_fact(spark, data_dir))


def plays_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners by the release decade of the matched song."""
    events, songs = staging_inputs(spark, data_dir)
    song = star_ops.dim_song(songs)
    fact = star_ops.fact_songplay(events, star_ops.dim_artist(songs), song)
    return ops.plays_by_release_decade(fact, song)


def artist_catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist id: songs, total whole-second duration, release-year range, name spellings."""
    _, songs = staging_inputs(spark, data_dir)
    return ops.artist_catalog_summary(star_ops.dim_song(songs), star_ops.dim_artist(songs))


# Over the raw log --------------------------------------------------------------

KNOWN_CTE_SQL = """
known AS (SELECT *, CAST(userId AS INTEGER) AS user_id FROM listen_log WHERE userId <> '')"""

DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS records,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS active_users,
       count(DISTINCT CASE WHEN userId <> '' AND page = 'NextSong' THEN userId END) AS listeners,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM listen_log GROUP BY 1
"""

LISTENING_TIME_PER_USER_MONTH_SQL = "WITH" + KNOWN_CTE_SQL + """
SELECT user_id, CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS month,
       count(*) AS plays, sum(length) AS seconds, count(DISTINCT (artist, song)) AS distinct_songs
FROM known WHERE page = 'NextSong' GROUP BY 1, 2
"""

USER_FIRST_LAST_SEEN_SQL = "WITH" + KNOWN_CTE_SQL + """
SELECT user_id, make_timestamp(min(ts) * 1000) AS first_seen, make_timestamp(max(ts) * 1000) AS last_seen,
       count(DISTINCT CAST(make_timestamp(ts * 1000) AS DATE)) AS active_days,
       count(DISTINCT sessionId) AS sessions, count(*) AS records
FROM known GROUP BY user_id
"""

TOP_USERS_BY_PLAYS_SQL = "WITH" + KNOWN_CTE_SQL + """,
per_user AS (SELECT user_id, count(*) AS plays FROM known WHERE page = 'NextSong' GROUP BY user_id),
ranked AS (SELECT *, plays / sum(plays) OVER () AS share, CAST(rank() OVER (ORDER BY plays DESC) AS INTEGER) AS rank
           FROM per_user)
SELECT user_id, plays, share, rank FROM ranked WHERE rank <= 20
"""

CONVERSION_FUNNEL_SQL = "WITH" + KNOWN_CTE_SQL + """,
steps AS (SELECT * FROM (VALUES ('upgrade', 'Upgrade', 'Submit Upgrade'),
                                ('downgrade', 'Downgrade', 'Submit Downgrade')) v(funnel, open_page, submit_page)),
per_user AS (
  SELECT s.funnel, k.user_id,
         min(CASE WHEN k.page = s.open_page THEN k.ts END) AS first_open,
         max(CASE WHEN k.page = s.submit_page THEN k.ts END) AS last_submit
  FROM steps s JOIN known k ON k.page IN (s.open_page, s.submit_page)
  GROUP BY s.funnel, k.user_id),
counts AS (
  SELECT s.funnel, count(p.first_open) AS opened,
         count(*) FILTER (WHERE p.last_submit >= p.first_open) AS submitted
  FROM steps s LEFT JOIN per_user p ON p.funnel = s.funnel GROUP BY s.funnel)
SELECT funnel, opened, submitted, CASE WHEN opened > 0 THEN submitted / opened END AS rate FROM counts
"""

SESSION_SUMMARY_SQL = "WITH" + KNOWN_CTE_SQL + """
SELECT user_id, sessionId AS session_id, make_timestamp(min(ts) * 1000) AS started,
       make_timestamp(max(ts) * 1000) AS ended, count(*) AS records,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN (artist, song) END) AS distinct_songs,
       (max(ts) - min(ts)) / 1000.0 AS seconds
FROM known GROUP BY user_id, sessionId
"""

CHURNED_USERS_SQL = "WITH" + KNOWN_CTE_SQL + """,
churn AS (SELECT user_id, min(ts) AS churn_ms FROM known WHERE page = 'Cancellation Confirmation' GROUP BY user_id),
lvl AS (SELECT k.user_id, max(k.level) AS level_at_churn FROM known k JOIN churn c
          ON k.user_id = c.user_id AND k.ts = c.churn_ms
        WHERE k.page = 'Cancellation Confirmation' GROUP BY k.user_id),
before AS (SELECT k.user_id, count(*) AS n FROM known k JOIN churn c ON k.user_id = c.user_id
           WHERE k.page = 'NextSong' AND k.ts < c.churn_ms GROUP BY k.user_id),
reg AS (SELECT user_id, min(registration) AS r FROM known GROUP BY user_id)
SELECT c.user_id, make_timestamp(c.churn_ms * 1000) AS churn_time, coalesce(b.n, 0) AS plays_before,
       l.level_at_churn, CAST(floor((c.churn_ms - g.r) / 86400000.0) AS BIGINT) AS days_registered
FROM churn c JOIN lvl l ON l.user_id = c.user_id LEFT JOIN before b ON b.user_id = c.user_id
JOIN reg g ON g.user_id = c.user_id
"""

ADVERT_EXPOSURE_SQL = "WITH" + KNOWN_CTE_SQL + """
SELECT user_id, level, count(*) FILTER (WHERE page = 'Roll Advert') AS adverts,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       CASE WHEN count(*) FILTER (WHERE page = 'NextSong') > 0
            THEN 100.0 * count(*) FILTER (WHERE page = 'Roll Advert') / count(*) FILTER (WHERE page = 'NextSong') END
         AS per_100_plays
FROM known GROUP BY user_id, level
"""

ERROR_RATE_BY_AGENT_SQL = """
SELECT userAgent AS user_agent, count(*) AS records, count(*) FILTER (WHERE status = 404) AS errors,
       count(*) FILTER (WHERE status = 404) / count(*) AS error_rate
FROM listen_log GROUP BY userAgent
"""

PLAYS_BY_REGION_SQL = """
SELECT region, count(*) AS plays, count(DISTINCT userId) AS listeners, sum(length) AS seconds
FROM (SELECT CASE WHEN contains(location, ', ') THEN string_split(location, ', ')[-1] END AS region, userId, length
      FROM listen_log WHERE page = 'NextSong')
WHERE region IS NOT NULL GROUP BY region
"""

NEW_USERS_PER_WEEK_SQL = "WITH" + KNOWN_CTE_SQL + """,
per_user AS (SELECT user_id, min(registration) AS r, max(CASE WHEN page = 'NextSong' THEN 1 ELSE 0 END) AS listened
             FROM known WHERE registration IS NOT NULL GROUP BY user_id)
SELECT CAST(date_trunc('week', make_timestamp(CAST(trunc(r) AS BIGINT) * 1000)) AS DATE) AS week_start,
       count(*) AS users, sum(listened) AS listeners
FROM per_user GROUP BY 1
"""

REPEAT_LISTENS_SQL = """
WITH plays AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong' AND userId <> '')
SELECT CAST(userId AS INTEGER) AS user_id, sessionId AS session_id, artist, song, count(*) AS times,
       make_timestamp(min(ts) * 1000) AS first_play
FROM plays GROUP BY userId, sessionId, artist, song HAVING count(*) >= 2
"""

WEEKLY_RETENTION_SQL = "WITH" + KNOWN_CTE_SQL + """,
uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week FROM known),
cohort AS (SELECT user_id, min(week) AS cohort_week FROM uw GROUP BY user_id),
size AS (SELECT cohort_week, count(*) AS cohort_size FROM cohort GROUP BY cohort_week)
SELECT c.cohort_week, CAST((uw.week - c.cohort_week) // 7 AS INTEGER) AS weeks_after,
       count(*) AS active_users, any_value(s.cohort_size) AS cohort_size
FROM uw JOIN cohort c ON c.user_id = uw.user_id JOIN size s ON s.cohort_week = c.cohort_week
GROUP BY 1, 2
"""


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, active users, listeners and plays per UTC day of the event."""
    return ops.daily_active_users(listen_log(spark, data_dir))


def listening_time_per_user_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, seconds and distinct songs per user and UTC month, from the raw plays."""
    return ops.listening_time_per_user_month(listen_log(spark, data_dir))


def user_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: first and last record, active days, sessions and records."""
    return ops.user_first_last_seen(listen_log(spark, data_dir))


def top_users_by_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty heaviest listeners by raw plays, with their share, ties included."""
    return ops.top_users_by_plays(listen_log(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrade and downgrade funnels: users who opened the page and who then submitted."""
    return ops.conversion_funnel(listen_log(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (user, app session): span, records, plays and distinct songs."""
    return ops.session_summary(listen_log(spark, data_dir))


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who cancelled: when, at which level, plays before and days since sign-up."""
    return ops.churned_users(listen_log(spark, data_dir))


def advert_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts against plays per user and level, the free tier's ad load."""
    return ops.advert_exposure(listen_log(spark, data_dir))


def error_rate_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of 404 responses per client string."""
    return ops.error_rate_by_agent(listen_log(spark, data_dir))


def plays_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listeners and seconds per region code of the user's location."""
    return ops.plays_by_region(listen_log(spark, data_dir))


def new_users_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-up cohorts by ISO week of registration, and how many of them listened."""
    return ops.new_users_per_week(listen_log(spark, data_dir))


def repeat_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs a user played at least twice within one session."""
    return ops.repeat_listens(listen_log(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users of each first-week cohort in every later ISO week."""
    return ops.weekly_retention(listen_log(spark, data_dir))


SONG_FEEDBACK_SQL = """
WITH known AS (SELECT * FROM listen_log WHERE userId <> ''),
carried AS (
  SELECT page,
         max(CASE WHEN page = 'NextSong' THEN {'ts': ts, 'item': itemInSession, 'artist_key': coalesce(artist, ''),
                                               'song_key': coalesce(song, ''), 'artist': artist, 'song': song} END)
           OVER (PARTITION BY userId, sessionId ORDER BY ts, itemInSession
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_play
  FROM known),
per_song AS (
  SELECT last_play.artist AS artist, last_play.song AS song,
         count(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up,
         count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down
  FROM carried WHERE page IN ('Thumbs Up', 'Thumbs Down') AND last_play IS NOT NULL
  GROUP BY 1, 2),
plays AS (SELECT artist, song, count(*) AS plays FROM listen_log WHERE page = 'NextSong' GROUP BY ALL)
SELECT p.artist, p.song, coalesce(q.plays, 0) AS plays, p.thumbs_up, p.thumbs_down
FROM per_song p LEFT JOIN plays q ON q.artist IS NOT DISTINCT FROM p.artist AND q.song IS NOT DISTINCT FROM p.song
"""


def song_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thumbs up and down per (artist, song), credited to the song playing before the feedback."""
    return ops.song_feedback(listen_log(spark, data_dir))


# Listening by the clock and the calendar -------------------------------------------------

PEAK_LISTENERS_PER_HOUR_SQL = """
WITH plays AS (SELECT userId, ts, CAST(floor(length) AS BIGINT) * 1000 AS ms FROM listen_log
               WHERE page = 'NextSong' AND userId <> '' AND length IS NOT NULL),
following AS (SELECT userId, ts, lead(ts) OVER (PARTITION BY userId ORDER BY ts) AS next_ts
              FROM (SELECT DISTINCT userId, ts FROM plays)),
spans AS (SELECT userId, ts AS from_ms, least(ts + ms, coalesce(next_ts, ts + ms)) AS to_ms
          FROM plays JOIN following USING (userId, ts)),
moments AS (SELECT ts - ts % 3600000 AS hour, ts AS moment FROM plays UNION SELECT ts - ts % 3600000, ts - ts % 3600000 FROM plays),
counts AS (SELECT hour, moment, count(DISTINCT userId) AS n FROM moments LEFT JOIN spans ON from_ms <= moment AND moment < to_ms GROUP BY ALL)
SELECT make_timestamp(hour * 1000) AS hour_start, max(n) AS peak, make_timestamp(-max((n, -moment))[2] * 1000) AS peak_at
FROM counts GROUP BY hour
"""

SONG_SKIP_RATE_SQL = f"""
WITH plays AS (SELECT DISTINCT {", ".join(f.name for f in LISTEN_LOG_SCHEMA.fields)} FROM listen_log WHERE page = 'NextSong' AND userId <> ''),
judged AS (SELECT artist, song, ts, length, (SELECT min(n.ts) FROM plays n WHERE n.userId = p.userId AND n.sessionId = p.sessionId AND n.ts > p.ts) AS next_ts
           FROM plays p)
SELECT artist, song, count(*) AS judged, count(*) FILTER (WHERE next_ts - ts < 1000 * floor(length)) AS skipped,
       count(*) FILTER (WHERE next_ts - ts < 1000 * floor(length)) / count(*) AS skip_rate
FROM judged WHERE next_ts IS NOT NULL AND length IS NOT NULL GROUP BY artist, song
"""

WEEKLY_SONG_CHART_SQL = f"""
WITH counts AS (SELECT CAST(date_trunc('week', start_time) AS DATE) AS week_start, song_id, count(*) AS plays
                FROM ({FACT_SONGPLAY_STRICT_ROWS_SQL}) GROUP BY ALL),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY week_start ORDER BY plays DESC) AS INTEGER) AS rank FROM counts),
chart AS (SELECT * FROM ranked WHERE rank <= 100)
SELECT c.week_start, c.song_id, c.plays, c.rank, any_value(p.rank) FILTER (WHERE p.week_start = c.week_start - 7) AS last_rank,
       min(p.rank) AS peak_rank, CAST(count(*) AS INTEGER) AS weeks_on_chart
FROM chart c JOIN chart p ON p.song_id = c.song_id AND p.week_start <= c.week_start GROUP BY ALL
"""


def peak_listeners_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most users listening at one moment of each hour, and when that was."""
    return listening.peak_listeners(listen_log(spark, data_dir))


def song_skip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each song's plays that the listener left before the end."""
    return listening.skip_rates(listen_log(spark, data_dir))


ARTIST_PAYOUT_SHARES_SQL = f"""
WITH paid AS (SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, artist_id, user_id
              FROM ({FACT_SONGPLAY_STRICT_ROWS_SQL}) WHERE level = 'paid'),
weighted AS (SELECT month, artist_id, 1 / count(*) OVER (PARTITION BY month, user_id) AS part FROM paid),
months AS (SELECT month, count(*) AS plays, count(DISTINCT coalesce(user_id, -1)) AS users FROM paid GROUP BY month)
SELECT w.month, artist_id, count(*) AS plays, count(*) / any_value(m.plays) AS pooled_share, sum(part) / any_value(m.users) AS listener_share
FROM weighted w JOIN months m ON m.month = w.month GROUP BY ALL
"""


def _strict_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays matched to a song and its own artist, before any null check."""
    events, songs = staging_inputs(spark, data_dir)
    artist, song = star_ops.dim_artist(songs, check=False), star_ops.dim_song(songs, check=False)
    return star_ops.fact_songplay(events, artist, song, match="strict", check=False)


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly top 100 songs with last week's place, best place and weeks on the chart."""
    return listening.weekly_chart(_strict_fact(spark, data_dir))


def artist_payout_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's subscription money split among artists, by all plays and by each subscriber's own."""
    return listening.payout_shares(_strict_fact(spark, data_dir))


# Every misspelt pair against every catalogue pair.
SONG_NAME_CORRECTIONS_SQL = """
WITH known AS (SELECT DISTINCT artist_name, title FROM song_meta WHERE song_id IS NOT NULL),
logged AS (SELECT artist, song, count(*) AS plays FROM listen_log
           WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL),
missing AS (SELECT * FROM logged ANTI JOIN known ON artist_name = artist AND title = song),
m AS (SELECT *, lower(trim(nfc_normalize(artist))) AS la, lower(trim(nfc_normalize(song))) AS lt FROM missing),
k AS (SELECT *, lower(trim(nfc_normalize(artist_name))) AS ka, lower(trim(nfc_normalize(title))) AS kt FROM known),
near AS (SELECT artist, song, artist_name, title, CAST(levenshtein(la, ka) + levenshtein(lt, kt) AS INTEGER) AS distance, plays
         FROM m JOIN k ON abs(length(la) - length(ka)) + abs(length(lt) - length(kt)) <= 2)
SELECT * FROM near WHERE distance <= 2 QUALIFY distance = min(distance) OVER (PARTITION BY artist, song)
"""


def song_name_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue songs that misspelt plays probably mean, at most two typing errors away."""
    return corrections.song_name_corrections(listen_log(spark, data_dir), song_meta(spark, data_dir))
