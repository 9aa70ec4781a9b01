"""Declarative specs of the staging and star tables.

One spec per table holds its column types, required columns, declared key and
storage layout. The DDL, the insert coercion, the not-null checks and the
audits are all driven from here, so a type rule lives in exactly one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Bare ``numeric`` in the warehouse means 18 digits and no fraction.
WHOLE_NUMBER = DecimalType(18, 0)


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, DataType], ...]
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    generated: tuple[str, ...] = field(default_factory=tuple)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(c, t, c not in self.required) for c, t in self.columns]
        )

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def type_of(self, column: str) -> DataType:
        return dict(self.columns)[column]


STAGING_EVENTS = TableSpec(
    "staging_events",
    (
        ("artist", StringType()),
        ("auth", StringType()),
        ("firstName", StringType()),
        ("gender", StringType()),
        ("itemInSession", IntegerType()),
        ("lastName", StringType()),
        ("length", DoubleType()),
        ("level", StringType()),
        ("location", StringType()),
        ("method", StringType()),
        ("page", StringType()),
        ("registration", DoubleType()),
        ("sessionId", IntegerType()),
        ("song", StringType()),
        ("status", IntegerType()),
        ("ts", LongType()),
        ("userAgent", StringType()),
        ("userId", IntegerType()),
    ),
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    (
        ("song_id", StringType()),
        ("title", StringType()),
        ("duration", WHOLE_NUMBER),
        ("year", WHOLE_NUMBER),
        ("num_songs", IntegerType()),
        ("artist_id", StringType()),
        ("artist_latitude", WHOLE_NUMBER),
        ("artist_longitude", WHOLE_NUMBER),
        ("artist_location", StringType()),
        ("artist_name", StringType()),
    ),
)

USERS = TableSpec(
    "users",
    (
        ("user_id", IntegerType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("gender", StringType()),
        ("level", StringType()),
    ),
    required=("user_id", "first_name", "last_name", "gender", "level"),
    key=("user_id",),
    sort_by=("user_id",),
)

SONG = TableSpec(
    "song",
    (
        ("song_id", StringType()),
        ("title", StringType()),
        ("artist_id", StringType()),
        ("year", IntegerType()),
        ("duration", WHOLE_NUMBER),
    ),
    required=("song_id", "title", "artist_id", "year", "duration"),
    key=("song_id",),
)

ARTIST = TableSpec(
    "artist",
    (
        ("artist_id", StringType()),
        ("name", StringType()),
        ("location", StringType()),
        ("latitude", WHOLE_NUMBER),
        ("longitude", WHOLE_NUMBER),
    ),
    required=("artist_id", "name"),
    key=("artist_id",),
)

TIME = TableSpec(
    "time",
    (
        ("start_time", LongType()),
        ("hour", IntegerType()),
        ("day", IntegerType()),
        ("week", IntegerType()),
        ("month", IntegerType()),
        ("year", IntegerType()),
        ("weekday", IntegerType()),
    ),
    required=("start_time", "hour", "day", "week", "month", "year", "weekday"),
    key=("start_time",),
    sort_by=("start_time",),
)

SONGPLAY = TableSpec(
    "songplay",
    (
        ("songplay_id", LongType()),
        ("start_time", TimestampNTZType()),
        ("user_id", IntegerType()),
        ("level", StringType()),
        ("song_id", StringType()),
        ("artist_id", StringType()),
        ("session_id", IntegerType()),
        ("location", StringType()),
        ("user_agent", StringType()),
    ),
    required=(
        "songplay_id",
        "start_time",
        "user_id",
        "level",
        "song_id",
        "artist_id",
        "session_id",
        "location",
        "user_agent",
    ),
    key=("songplay_id",),
    sort_by=("start_time",),
    bucket_by=("song_id",),
    generated=("songplay_id",),
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (USERS, SONG, ARTIST, TIME, SONGPLAY)

# Creation order of the schema: staging first, the fact last.
ALL_TABLES = STAGING_TABLES + STAR_TABLES

# Drop order: the fact goes before the dimensions it references.
DROP_ORDER = (STAGING_EVENTS, STAGING_SONGS, SONGPLAY, USERS, SONG, ARTIST, TIME)

# Foreign keys of the fact: (fact column, parent spec, parent column).
SONGPLAY_REFERENCES = (
    ("user_id", USERS, "user_id"),
    ("song_id", SONG, "song_id"),
    ("artist_id", ARTIST, "artist_id"),
    ("start_time", TIME, "start_time"),
)
