"""Staging rows from the typed delivery tables.

``listen_log`` is the typed form of the log files and ``song_meta`` of the
song files. The staging tables hold the same records converted to the
staging column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.functions.coerce import coerce_to_schema, user_id_int, whole_number
from chorus.specs import STAGING_EVENTS, STAGING_SONGS


def staging_events_from_log(listen_log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The first 18 log columns; ``userId`` '' becomes null and the rest integers.

    Columns named in ``keep`` (such as ``log_file``) follow the staging columns.
    """
    typed = listen_log.withColumn("userId", user_id_int(F.col("userId")))
    return coerce_to_schema(typed, STAGING_EVENTS, keep)


def staging_songs_from_meta(song_meta: DataFrame) -> DataFrame:
    """Song records with duration, year and coordinates as whole numbers."""
    rounded = song_meta.select(
        "song_id",
        "title",
        whole_number(F.col("duration")).alias("duration"),
        whole_number(F.col("year")).alias("year"),
        "num_songs",
        "artist_id",
        whole_number(F.col("artist_latitude")).alias("artist_latitude"),
        whole_number(F.col("artist_longitude")).alias("artist_longitude"),
        "artist_location",
        "artist_name",
    )
    return coerce_to_schema(rounded, STAGING_SONGS)
