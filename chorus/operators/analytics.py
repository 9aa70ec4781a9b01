"""Listening analytics over the song-play fact and the raw log.

All of these are aggregations: Spark combines partial aggregates map-side,
so a hot user or artist costs one partial row per partition in the shuffle,
not all of its records in one task. Distinct counts inside a group become a
two-level aggregate over (group, value) pairs for the same reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.coerce import user_id_int
from chorus.functions.text import region_code
from chorus.functions.timeparts import (
    epoch_ms_to_timestamp,
    iso_week_monday,
    timestamp_to_epoch_ms,
    utc_date,
)
from chorus.operators.ranking import top_k_with_ties
from chorus.operators.sequence import time_bucket
from chorus.operators.sequence import carry_max, time_bucket
from chorus.operators.star import PLAY_PAGE

CANCEL_PAGE = "Cancellation Confirmation"
ADVERT_PAGE = "Roll Advert"
FUNNELS = (("upgrade", "Upgrade", "Submit Upgrade"), ("downgrade", "Downgrade", "Submit Downgrade"))


def is_play() -> Column:
    return F.col("page") == F.lit(PLAY_PAGE)


def known_user_records(log: DataFrame) -> DataFrame:
    """Log records of logged-in users, with ``user_id`` as an integer."""
    return log.where(F.col("userId") != F.lit("")).withColumn("user_id", user_id_int(F.col("userId")))


def raw_plays(log: DataFrame) -> DataFrame:
    """Play records of known users, repeats kept."""
    return known_user_records(log).where(is_play())


def once_each(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The named columns of the records, with copies of a record counted once.

    The other columns are compared by a hash of their values and of which are null, so
    that they need not be moved.
    """
    others = [c for c in records.columns if c not in columns]
    rest = F.xxhash64(*others, *[F.col(c).isNull() for c in others]).alias("_rest")
    return records.select(*columns, rest).distinct().drop("_rest")


# Over the fact --------------------------------------------------------------


def top_songs(fact: DataFrame, k: int = 10) -> DataFrame:
    per_song = fact.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")
    )
    return top_k_with_ties(per_song, "plays", k).select("song_id", "plays", "listeners", "rank")


def top_artists(fact: DataFrame, k: int = 10) -> DataFrame:
    per_artist = fact.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("user_id").alias("listeners"),
        F.countDistinct("song_id").alias("songs"),
    )
    return top_k_with_ties(per_artist, "plays", k).select("artist_id", "plays", "listeners", "songs", "rank")


def plays_by_weekday_hour(fact: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Fact rows by the weekday and hour of their time-dimension row.

    The fact is first reduced to (millisecond, user) counts, so the join to
    the time dimension moves one row per listener and instant instead of
    every fanned-out fact row.
    """
    per_instant = fact.groupBy(
        timestamp_to_epoch_ms(F.col("start_time")).alias("start_ms"), "user_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    joined = per_instant.join(
        time_dim.select(F.col("start_time").alias("start_ms"), "weekday", "hour"), "start_ms"
    )
    return joined.groupBy("weekday", "hour").agg(
        F.sum("n").alias("plays"), F.countDistinct("user_id").alias("listeners")
    )


def plays_by_level(fact: DataFrame) -> DataFrame:
    return fact.groupBy("level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("user_id").alias("listeners"),
        F.countDistinct("song_id").alias("songs"),
        F.countDistinct("user_id", "session_id").alias("sessions"),
    )


def release_decade(year: Column) -> Column:
    return F.when(year > 0, (F.floor(year / 10) * 10).cast("int"))


def plays_by_release_decade(fact: DataFrame, song: DataFrame) -> DataFrame:
    """Fact rows by the release decade of every dimension row of their song id.

    Fact rows are reduced to (song, user) counts before the join; a song id
    with several variants multiplies its counts, as the join would.
    """
    per_song_user = fact.groupBy("song_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    decades = song.select("song_id", release_decade(F.col("year")).alias("decade"))
    joined = per_song_user.join(decades, "song_id")
    return joined.groupBy("decade").agg(
        F.sum("n").alias("plays"), F.countDistinct("user_id").alias("listeners")
    )


def artist_catalog_summary(song: DataFrame, artist: DataFrame) -> DataFrame:
    per_artist = song.groupBy("artist_id").agg(
        F.countDistinct("song_id").alias("songs"),
        F.sum("duration").cast("decimal(28,0)").alias("total_duration"),
        F.min(F.when(F.col("year") > 0, F.col("year"))).alias("first_year"),
        F.max(F.when(F.col("year") > 0, F.col("year"))).alias("last_year"),
    )
    names = artist.groupBy("artist_id").agg(F.countDistinct("name").alias("names"))
    return per_artist.join(names, "artist_id", "left").select(
        "artist_id",
        "songs",
        "total_duration",
        "first_year",
        "last_year",
        F.coalesce("names", F.lit(0)).cast("long").alias("names"),
    )


# Over the raw log ------------------------------------------------------------


def daily_active_users(log: DataFrame) -> DataFrame:
    known = F.when(F.col("userId") != F.lit(""), F.col("userId"))
    return log.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct(known).alias("active_users"),
        F.countDistinct(F.when(is_play(), known)).alias("listeners"),
        F.count_if(is_play()).alias("plays"),
    )


def listening_time_per_user_month(log: DataFrame) -> DataFrame:
    month = F.trunc(utc_date("ts"), "month")
    return raw_plays(log).groupBy("user_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("length").alias("seconds"),
        F.countDistinct(F.struct("artist", "song")).alias("distinct_songs"),
    )


def user_first_last_seen(log: DataFrame) -> DataFrame:
    per_user = known_user_records(log).groupBy("user_id").agg(
        F.min("ts").alias("first_ms"),
        F.max("ts").alias("last_ms"),
        F.countDistinct(utc_date("ts")).alias("active_days"),
        F.countDistinct("sessionId").alias("sessions"),
        F.count(F.lit(1)).alias("records"),
    )
    return per_user.select(
        "user_id",
        epoch_ms_to_timestamp("first_ms").alias("first_seen"),
        epoch_ms_to_timestamp("last_ms").alias("last_seen"),
        "active_days",
        "sessions",
        "records",
    )


def top_users_by_plays(log: DataFrame, k: int = 20) -> DataFrame:
    per_user = raw_plays(log).groupBy("user_id").agg(F.count(F.lit(1)).alias("plays"))
    total = raw_plays(log).agg(F.count(F.lit(1))).scalar()
    top = top_k_with_ties(per_user, "plays", k)
    return top.select("user_id", "plays", (F.col("plays") / total).alias("share"), "rank")


def conversion_funnel(log: DataFrame) -> DataFrame:
    """Users who opened a change page, and those who submitted it at or after first opening."""
    known = known_user_records(log)
    rows = []
    for name, open_page, submit_page in FUNNELS:
        per_user = known.where(F.col("page").isin(open_page, submit_page)).groupBy("user_id").agg(
            F.min(F.when(F.col("page") == open_page, F.col("ts"))).alias("first_open"),
            F.max(F.when(F.col("page") == submit_page, F.col("ts"))).alias("last_submit"),
        )
        rows.append(
            per_user.agg(
                F.count_if(F.col("first_open").isNotNull()).alias("opened"),
                F.count_if(F.col("last_submit") >= F.col("first_open")).alias("submitted"),
            ).select(F.lit(name).alias("funnel"), "opened", "submitted")
        )
    out = rows[0].unionByName(rows[1])
    rate = F.when(F.col("opened") > 0, F.col("submitted") / F.col("opened"))
    return out.select("funnel", "opened", "submitted", rate.alias("rate"))


def session_summary(log: DataFrame) -> DataFrame:
    per_session = known_user_records(log).groupBy("user_id", F.col("sessionId").alias("session_id")).agg(
        F.min("ts").alias("first_ms"),
        F.max("ts").alias("last_ms"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(is_play()).alias("plays"),
        F.countDistinct(F.when(is_play(), F.struct("artist", "song"))).alias("distinct_songs"),
    )
    return per_session.select(
        "user_id",
        "session_id",
        epoch_ms_to_timestamp("first_ms").alias("started"),
        epoch_ms_to_timestamp("last_ms").alias("ended"),
        "records",
        "plays",
        "distinct_songs",
        ((F.col("last_ms") - F.col("first_ms")) / F.lit(1000.0)).alias("seconds"),
    )


def churned_users(log: DataFrame) -> DataFrame:
    """Cancelled users: churn time, level then, plays before it and days since sign-up.

    Plays are counted per user and hour before they meet the churn times, so a
    user brings one row for each hour listened. Only in the hour of the churn are
    single plays compared with its exact time.
    """
    known = known_user_records(log)
    churn = known.where(F.col("page") == F.lit(CANCEL_PAGE)).groupBy("user_id").agg(
        # Earliest record first; among records at that ts, the greatest level.
        F.max(F.struct((-F.col("ts")).alias("neg_ts"), F.col("level"))).alias("first")
    ).select("user_id", (-F.col("first.neg_ts")).alias("churn_ms"), F.col("first.level").alias("level_at_churn"))
    registered = known.groupBy("user_id").agg(F.min("registration").alias("registration"))
    plays = known.where(is_play()).select("user_id", "ts", time_bucket(F.col("ts")).alias("hour"))
    ends = churn.select("user_id", "churn_ms", time_bucket(F.col("churn_ms")).alias("churn_hour"))
    hourly = plays.groupBy("user_id", "hour").agg(F.count(F.lit(1)).alias("n"))
    whole_hours = hourly.join(ends, "user_id").where(F.col("hour") < F.col("churn_hour")).select("user_id", "n")
    last_hour = plays.join(ends.withColumnRenamed("churn_hour", "hour"), ["user_id", "hour"])
    last_hour = last_hour.where(F.col("ts") < F.col("churn_ms")).select("user_id", F.lit(1).alias("n"))
    before = whole_hours.unionByName(last_hour).groupBy("user_id").agg(F.sum("n").alias("plays_before"))
    days = F.floor((F.col("churn_ms") - F.col("registration")) / F.lit(86_400_000.0)).cast("long")
    return (
        churn.join(before, "user_id", "left")
        .join(registered, "user_id", "left")
        .select(
            "user_id",
            epoch_ms_to_timestamp("churn_ms").alias("churn_time"),
            F.coalesce("plays_before", F.lit(0)).cast("long").alias("plays_before"),
            "level_at_churn",
            days.alias("days_registered"),
        )
    )


def advert_exposure(log: DataFrame) -> DataFrame:
    per_group = known_user_records(log).groupBy("user_id", "level").agg(
        F.count_if(F.col("page") == F.lit(ADVERT_PAGE)).alias("adverts"),
        F.count_if(is_play()).alias("plays"),
    )
    per_100 = F.when(F.col("plays") > 0, F.lit(100.0) * F.col("adverts") / F.col("plays"))
    return per_group.select("user_id", "level", "adverts", "plays", per_100.alias("per_100_plays"))


def error_rate_by_agent(log: DataFrame) -> DataFrame:
    per_agent = log.groupBy(F.col("userAgent").alias("user_agent")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("status") == 404).alias("errors")
    )
    return per_agent.select("user_agent", "records", "errors", (F.col("errors") / F.col("records")).alias("error_rate"))


def plays_by_region(log: DataFrame) -> DataFrame:
    regional = log.where(is_play()).select(region_code(F.col("location")).alias("region"), "userId", "length")
    return (
        regional.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.countDistinct("userId").alias("listeners"),
            F.sum("length").alias("seconds"),
        )
    )


def new_users_per_week(log: DataFrame) -> DataFrame:
    per_user = (
        known_user_records(log)
        .where(F.col("registration").isNotNull())
        .groupBy("user_id")
        .agg(F.min("registration").alias("registration"), F.max(is_play().cast("int")).alias("listened"))
    )
    week = iso_week_monday(utc_date(F.col("registration").cast("long")))
    return per_user.groupBy(week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("listened").cast("long").alias("listeners")
    )


def repeat_listens(log: DataFrame) -> DataFrame:
    """Songs played at least twice in one session, counting identical records once."""
    known = log.where(is_play() & (F.col("userId") != F.lit("")))
    distinct_plays = once_each(known, ["userId", "sessionId", "artist", "song", "ts"])
    per_song = distinct_plays.groupBy(
        user_id_int(F.col("userId")).alias("user_id"),
        F.col("sessionId").alias("session_id"),
        "artist",
        "song",
    ).agg(F.count(F.lit(1)).alias("times"), F.min("ts").alias("first_ms"))
    return per_song.where(F.col("times") >= 2).select(
        "user_id", "session_id", "artist", "song", "times", epoch_ms_to_timestamp("first_ms").alias("first_play")
    )


def weekly_retention(log: DataFrame) -> DataFrame:
    """Active users of each signup-week cohort, by weeks since that week.

    Records are first reduced to distinct (user, week) pairs; the cohort is
    each user's smallest week, found with a window over those few rows per
    user rather than over the user's records.
    """
    user_weeks = known_user_records(log).select(
        "user_id", iso_week_monday(utc_date("ts")).alias("week")
    ).distinct()
    with_cohort = user_weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    cohort_size = with_cohort.groupBy("cohort_week").agg(F.countDistinct("user_id").alias("cohort_size"))
    active = with_cohort.groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    return active.join(cohort_size, "cohort_week").select(
        "cohort_week", "weeks_after", "active_users", "cohort_size"
    )


def song_feedback(log: DataFrame) -> DataFrame:
    """Thumbs up and down credited to the song last played before them in the same session.

    Feedback records name no song, so each is given the latest play at or
    before it in its (user, app session), ordered by (ts, itemInSession).
    The carry runs as an ordered scan per (session, hour bucket), so a heavy
    user's sessions do not gather in one task. Output: one row per
    (artist, song) with feedback: plays, thumbs_up, thumbs_down.
    """
    known = log.where(F.col("userId") != F.lit("")).select(
        "userId", "sessionId", "ts", "itemInSession", "page", "artist", "song"
    )
    # Plays at the same (ts, item) are told apart by null-free text keys first.
    play = F.when(
        is_play(),
        F.struct(
            "ts",
            "itemInSession",
            F.coalesce("artist", F.lit("")).alias("artist_key"),
            F.coalesce("song", F.lit("")).alias("song_key"),
            "artist",
            "song",
        ),
    )
    tagged = carry_max(
        known, ["userId", "sessionId"], ["ts", "itemInSession"], play, time_bucket(F.col("ts")), "_last_play"
    )
    feedback = tagged.where(F.col("page").isin("Thumbs Up", "Thumbs Down") & F.col("_last_play").isNotNull())
    per_song = feedback.groupBy(
        F.col("_last_play.artist").alias("artist"), F.col("_last_play.song").alias("song")
    ).agg(
        F.count_if(F.col("page") == F.lit("Thumbs Up")).alias("thumbs_up"),
        F.count_if(F.col("page") == F.lit("Thumbs Down")).alias("thumbs_down"),
    )
    plays = log.where(is_play()).groupBy(
        F.col("artist").alias("p_artist"), F.col("song").alias("p_song")
    ).agg(F.count(F.lit(1)).alias("plays"))
    same = F.col("artist").eqNullSafe(F.col("p_artist")) & F.col("song").eqNullSafe(F.col("p_song"))
    return per_song.join(plays, same, "left").select(
        "artist", "song", F.coalesce("plays", F.lit(0)).alias("plays"), "thumbs_up", "thumbs_down"
    )
