"""Star-schema builders: four dimensions and the song-play fact.

Each builder is a pure function from staging DataFrames to a DataFrame in
its table's column order, with the not-null checks built into the plan.

Semantics kept on purpose:

* Dimension rows are distinct over the whole tuple, so a key can repeat (a
  user seen as free and as paid has two rows).
* The fact matches the play's artist name and song title independently, so a
  play matching ``a`` artist rows and ``s`` song rows yields ``a x s`` facts.
  ``match="strict"`` only pairs a song with its own artist.
* The reload guard skips every play of a (user, session) already stored;
  ``guard="event"`` also compares the start time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.functions.timeparts import (
    day_part,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    hour_part,
    iso_week_part,
    month_part,
    weekday_part,
    year_part,
)
from chorus.operators.quality import enforce_not_null
from chorus.operators.replicas import REPLICA_BYTES, measured_bytes, placed
from chorus.session import cut_lineage
from chorus.specs import ARTIST, SONG, SONGPLAY, TIME, USERS, TableSpec

PLAY_PAGE = "NextSong"

GUARD_KEYS = {
    "session": ("user_id", "session_id"),
    "event": ("user_id", "session_id", "start_time"),
}

def _checked(df: DataFrame, spec: TableSpec, check: bool = True) -> DataFrame:
    rows = df.select(*spec.names)
    if not check:
        return rows
    required = [c for c in spec.required if c not in spec.generated]
    return enforce_not_null(rows, required, spec.name)


def dim_users(staging_events: DataFrame, check: bool = True) -> DataFrame:
    """Distinct user attribute tuples from every event that has a user, on any page."""
    rows = (
        staging_events.where(F.col("userId").isNotNull())
        .select(
            F.col("userId").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )
    return _checked(rows, USERS, check)


def dim_song(staging_songs: DataFrame, check: bool = True) -> DataFrame:
    """Distinct song tuples with a song id; ``year`` narrowed to int."""
    rows = (
        staging_songs.where(F.col("song_id").isNotNull())
        .select("song_id", "title", "artist_id", F.col("year").cast("int").alias("year"), "duration")
        .distinct()
    )
    return _checked(rows, SONG, check)


def dim_artist(staging_songs: DataFrame, check: bool = True) -> DataFrame:
    """Distinct artist tuples with an artist id; nulls compare equal in ``distinct``."""
    rows = (
        staging_songs.where(F.col("artist_id").isNotNull())
        .select(
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("latitude"),
            F.col("artist_longitude").alias("longitude"),
        )
        .distinct()
    )
    return _checked(rows, ARTIST, check)


def time_rows(start_times: DataFrame, check: bool = True) -> DataFrame:
    """Calendar parts of distinct ``start_time`` values, at whole-second precision."""
    t = epoch_ms_to_second(F.col("start_time"))
    rows = start_times.select(
        "start_time",
        hour_part(t).alias("hour"),
        day_part(t).alias("day"),
        iso_week_part(t).alias("week"),
        month_part(t).alias("month"),
        year_part(t).alias("year"),
        weekday_part(t).alias("weekday"),
    )
    return _checked(rows, TIME, check)


def dim_time(staging_events: DataFrame, ordered: bool = False, check: bool = True) -> DataFrame:
    """One row per distinct ``ts`` over all events, any page.

    With ``ordered=True`` the rows come range-partitioned and sorted by
    ``start_time``: the range exchange also clusters equal values, so the
    distinct runs without a second shuffle.
    """
    ts = staging_events.select(F.col("ts").alias("start_time"))
    if ordered:
        distinct = ts.repartitionByRange("start_time").distinct().sortWithinPartitions("start_time")
    else:
        distinct = ts.distinct()
    return time_rows(distinct, check)


def plays(staging_events: DataFrame) -> DataFrame:
    """Play events: ``page`` exactly 'NextSong', repeats kept."""
    return staging_events.where(F.col("page") == F.lit(PLAY_PAGE))


def _independent_matches(pairs: DataFrame, artist: DataFrame, song: DataFrame) -> DataFrame:
    names = artist.select(F.col("name").alias("artist"), "artist_id")
    titles = song.select(F.col("title").alias("song"), "song_id")
    return pairs.join(names, "artist").join(titles, "song")


def _strict_matches(pairs: DataFrame, artist: DataFrame, song: DataFrame) -> DataFrame:
    candidates = (
        song.select("song_id", "artist_id", F.col("title").alias("song"))
        .join(artist.select("artist_id", F.col("name").alias("artist")), "artist_id")
        .distinct()
    )
    return pairs.join(candidates, ["artist", "song"])


def pair_matches(play_rows: DataFrame, artist: DataFrame, song: DataFrame, match: str = "independent") -> DataFrame:
    """Resolve each distinct (artist, song) text pair of the plays to its id pairs.

    Matching distinct pairs first keeps the many-to-many joins off the play
    rows: the plays then meet the resolved pairs in a single equi-join on
    (artist, song), which shuffles the large side once instead of once per
    dimension, and spreads a hot artist over its many songs.
    """
    pairs = (
        play_rows.select("artist", "song")
        .where(F.col("artist").isNotNull() & F.col("song").isNotNull())
        .distinct()
    )
    if match == "independent":
        resolved = _independent_matches(pairs, artist, song)
    elif match == "strict":
        resolved = _strict_matches(pairs, artist, song)
    else:
        raise ValueError(f"match must be 'independent' or 'strict', not {match!r}")
    return resolved.select("artist", "song", "artist_id", "song_id")


def fact_candidates(
    staging_events: DataFrame,
    artist: DataFrame,
    song: DataFrame,
    match: str = "independent",
    keep: Sequence[str] = (),
    stored: DataFrame | None = None,
    guard: str = "session",
) -> DataFrame:
    """Fact rows before ids and checks: one row per play x matching artist row x song row.

    Event columns named in ``keep`` (such as ``log_file``) are carried along.
    Plays whose guard key is in ``stored`` are left out before they are matched and moved.
    The hash tables are built from the pairs. Left to itself, Spark may take the few
    columns of a compressed log for small and broadcast all plays.
    """
    play_rows = plays(staging_events)
    pairs = pair_matches(play_rows, artist, song, match).hint("shuffle_hash")
    if stored is not None:
        play_rows = guard_against(play_rows, stored, guard)
    return matched_rows(play_rows, pairs, keep)


def matched_rows(play_rows: DataFrame, pairs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """A fact row for each play and each id pair of its names."""
    return play_rows.join(pairs, ["artist", "song"]).select(
        epoch_ms_to_timestamp(F.col("ts")).alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        *keep,
    )


def guard_key(guard: str) -> list[Column]:
    """The guard key as a play has it before it is matched."""
    values = {"user_id": F.col("userId"), "session_id": F.col("sessionId"), "start_time": epoch_ms_to_timestamp("ts")}
    return [values[k].alias(k) for k in GUARD_KEYS[guard]]


def guard_against(play_rows: DataFrame, stored: DataFrame, guard: str = "session", limit: int | None = None) -> DataFrame:
    """Drop plays whose guard key is among the ``stored`` ones.

    ``not in`` over an empty correlated subquery is true, so a play with a
    null key survives, exactly as a ``left_anti`` join keeps it; the
    not-null check then fails the insert.
    """
    keys = list(GUARD_KEYS[guard])
    keyed = play_rows.select("*", *guard_key(guard))
    stored = cut_lineage(stored.select(*keys))
    if measured_bytes(stored) <= (REPLICA_BYTES if limit is None else limit):
        fresh = keyed.join(F.broadcast(stored), keys, "left_anti")
    elif "start_time" in keys:
        fresh = _guard_by_hour(keyed, stored, keys)
    else:
        fresh = keyed.join(stored.hint("merge"), keys, "left_anti")
    return fresh.select(*play_rows.columns)


def _guard_by_hour(keyed: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """The guard for more stored keys than can be copied to the plays.

    Plays of hours without stored plays pass. Of the other hours just the keys are moved. A hash
    of those that are not stored, mostly few, finds their plays, and these are compared in full.
    """
    hour, key = F.date_trunc("hour", "start_time"), F.xxhash64(*keys)
    hours = F.broadcast(stored.select(hour.alias("_hour")).distinct())
    met = keyed.join(hours, hour == F.col("_hour"), "left_semi")
    missing = met.select(*keys).distinct().join(stored.hint("merge"), keys, "left_anti")
    near = met.join(placed(missing.select(key.alias("_key"))), key == F.col("_key"), "left_semi")
    return keyed.join(hours, hour == F.col("_hour"), "left_anti").select(*keyed.columns).union(
        near.join(stored.hint("merge"), keys, "left_anti").select(*keyed.columns)
    )


def already_stored(staging_events: DataFrame, existing: DataFrame, guard: str = "session") -> DataFrame:
    """The guard keys of a batch's plays that the stored fact has, once each.

    The batch's keys go to the stored fact, so that only those that match are moved and
    a load's cost follows its own size. The stored rows are read, but just their keys.
    """
    keys = list(GUARD_KEYS[guard])
    batch = plays(staging_events).select(*guard_key(guard)).distinct()
    return existing.select(*keys).join(placed(batch), keys, "left_semi").distinct()


def with_surrogate_id(df: DataFrame, name: str = "songplay_id", start: int = 0) -> DataFrame:
    """Unique, increasing but not dense ids starting at ``start``, computed per partition."""
    return df.withColumn(name, F.monotonically_increasing_id() + F.lit(start))


def fact_songplay(
    staging_events: DataFrame,
    artist: DataFrame,
    song: DataFrame,
    existing: DataFrame | None = None,
    match: str = "independent",
    guard: str = "session",
    id_start: int = 0,
    check: bool = True,
) -> DataFrame:
    """The song-play fact, less the plays the reload guard says are already stored."""
    stored = None if existing is None else already_stored(staging_events, existing, guard)
    candidates = fact_candidates(staging_events, artist, song, match, stored=stored, guard=guard)
    return _checked(with_surrogate_id(candidates, start=id_start), SONGPLAY, check)


def natural_key_merge(candidates: DataFrame, keys: Sequence[str] = ("user_id", "session_id", "start_time", "song_id", "artist_id")) -> DataFrame:
    """One candidate per natural key, taking the greatest (level, location, user_agent).

    ``max`` over a struct is an ordinary aggregate, so a hot key is combined
    map-side instead of being gathered into one task.
    """
    best = F.max(F.struct("level", "location", "user_agent")).alias("_best")
    return candidates.groupBy(*keys).agg(best).select(
        *keys, "_best.level", "_best.location", "_best.user_agent"
    )
