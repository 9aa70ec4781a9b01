"""Log hygiene: repeated deliveries, late files, shared session numbers and unmatched plays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.functions.text import loose_key
from chorus.functions.timeparts import log_file_date, utc_date
from chorus.operators.star import PLAY_PAGE
from chorus.session import cut_lineage


def duplicate_log_records(log: DataFrame) -> DataFrame:
    """Per log file with copies: ``rows`` and ``extra_copies`` (rows minus distinct rows).

    Copies agree in every column, the file name included, so counting equal
    rows per file is one aggregation over all columns; nulls group together.
    """
    copies = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("n"))
    per_file = copies.groupBy("log_file").agg(
        F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("extra_copies")
    )
    return per_file.where(F.col("extra_copies") > 0)


def late_log_records(log: DataFrame) -> DataFrame:
    """Per log file: its date, rows, rows whose UTC event day is earlier, and the largest lag."""
    lag_days = F.datediff(F.col("file_date"), utc_date("ts"))
    dated = log.select("log_file", log_file_date(F.col("log_file")).alias("file_date"), "ts")
    return dated.groupBy("log_file", "file_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag_days > 0).alias("late_rows"),
        F.greatest(F.max(lag_days), F.lit(0)).cast("int").alias("max_days_late"),
    )


def session_id_conflicts(log: DataFrame) -> DataFrame:
    """Session numbers carried by two or more users."""
    per_session = log.where(F.col("userId") != F.lit("")).groupBy("sessionId").agg(
        F.countDistinct("userId").alias("users"), F.count(F.lit(1)).alias("rows")
    )
    return per_session.where(F.col("users") >= 2)


def unmatched_plays(log: DataFrame, artist: DataFrame, song: DataFrame) -> DataFrame:
    """Classify plays by exact artist and title matches, and count loose matches.

    Everything runs on distinct values: plays collapse to (artist, song)
    counts first, materialised once because three branches read them, and
    the loose keys are computed once per distinct name or title, so the
    Python normaliser never sees the play rows.
    """
    pairs = cut_lineage(
        log.where(F.col("page") == F.lit(PLAY_PAGE))
        .groupBy("artist", "song")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    names = artist.select(F.col("name").alias("artist")).distinct().withColumn("has_artist", F.lit(True))
    titles = song.select(F.col("title").alias("song")).distinct().withColumn("has_song", F.lit(True))
    loose_names = (
        artist.select("name").distinct()
        .select(loose_key(F.col("name")).alias("artist_key")).distinct()
        .withColumn("loose_artist", F.lit(True))
    )
    loose_titles = (
        song.select("title").distinct()
        .select(loose_key(F.col("title")).alias("song_key")).distinct()
        .withColumn("loose_song", F.lit(True))
    )
    play_names = (
        pairs.select("artist").distinct().where(F.col("artist").isNotNull())
        .withColumn("artist_key", loose_key(F.col("artist")))
    )
    play_titles = (
        pairs.select("song").distinct().where(F.col("song").isNotNull())
        .withColumn("song_key", loose_key(F.col("song")))
    )
    flagged = (
        pairs.join(names, "artist", "left")
        .join(titles, "song", "left")
        .join(play_names, "artist", "left")
        .join(play_titles, "song", "left")
        .join(loose_names, "artist_key", "left")
        .join(loose_titles, "song_key", "left")
    )
    a = F.coalesce(F.col("has_artist"), F.lit(False))
    s = F.coalesce(F.col("has_song"), F.lit(False))
    cls = (
        F.when(a & s, "matched")
        .when(s, "no_artist")
        .when(a, "no_song")
        .otherwise("neither")
    )
    fixable = F.coalesce(F.col("loose_artist"), F.lit(False)) & F.coalesce(F.col("loose_song"), F.lit(False))
    return flagged.groupBy(cls.alias("match_class")).agg(
        F.sum("plays").alias("plays"),
        F.sum(F.when(fixable, F.col("plays")).otherwise(F.lit(0))).alias("fixable"),
    )
