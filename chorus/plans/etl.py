"""The load: staging tables, then the star schema, each table committed on its own.

``run_etl`` appends staging rows and then inserts users, song, artist, time
and songplay in that order. Nothing is cleared first, so a second run
doubles staging and the dimensions while the fact's session guard keeps the
fact unchanged; ``full_refresh`` resets the schema first and is repeatable.

Every insert is one Spark write job: a failed job commits no files, so a
failure stops the run and leaves the earlier tables loaded.
"""

from __future__ import annotations

import logging

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from chorus.operators import star as star_ops
from chorus.plans.catalog import Warehouse
from chorus.plans.star import STAR_CTES_SQL
from chorus.session import new_workspace
from chorus.sources.staging import staging_events_from_log, staging_songs_from_meta
from chorus.sources.tables import listen_log, song_meta
from chorus.specs import (
    ALL_TABLES,
    ARTIST,
    SONG,
    SONGPLAY,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIME,
    USERS,
)

COUNTS_SCHEMA = StructType([StructField("table_name", StringType(), False), StructField("row_count", LongType(), False)])

STAR_ORDER = tuple(s.name for s in STAR_TABLES)

_SQL_SOURCES = (
    ("staging_events", "staging_events"),
    ("staging_songs", "staging_songs"),
    ("users", "users"),
    ("song", "song"),
    ("artist", "artist"),
    ("time", "time_dim"),
    ("songplay", "fact"),
)


def _counts_sql(factors: dict[str, int], tables=_SQL_SOURCES) -> str:
    return STAR_CTES_SQL + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, {factors.get(name, 1)} * count(*) AS row_count FROM {source}"
        for name, source in tables
    )


# Row counts after one load into empty tables.
RUN_ETL_COUNTS_SQL = _counts_sql({})
# The star tables only.
LOAD_STAR_COUNTS_SQL = _counts_sql({}, _SQL_SOURCES[2:])
# Two loads without reset: all doubled except the guarded fact.
RERUN_ETL_NO_RESET_COUNTS_SQL = _counts_sql({n: 2 for n, _ in _SQL_SOURCES[:-1]})
# A stopped load and a full one: doubled staging and dimensions; each play meets 2 x 2 x 2 copies.
RESTART_AFTER_STOP_COUNTS_SQL = _counts_sql({**{n: 2 for n, _ in _SQL_SOURCES[:-1]}, "songplay": 8})


def new_warehouse(spark: SparkSession, label: str, buckets: int | None = None) -> Warehouse:
    """A warehouse in a fresh folder under the session's shared work root."""
    location = new_workspace(spark, label)
    database = "chorus_" + location.rsplit("/", 1)[-1]
    return Warehouse(spark, location, database, buckets=buckets)


def load_staging_from_tables(wh: Warehouse, log: DataFrame, songs: DataFrame) -> None:
    """Append the typed delivery tables to staging, events first, one commit each.

    Each file has a session's events together, whose user, place and client repeat, so that
    they take less room there and whenever they are moved.
    """
    wh.insert_append(staging_events_from_log(log).sortWithinPartitions("userId", "sessionId", "ts"), STAGING_EVENTS)
    wh.insert_append(staging_songs_from_meta(songs), STAGING_SONGS)


def star_insert(wh: Warehouse, table: str) -> DataFrame:
    """The rows one star insert appends, computed from the stored tables."""
    events = wh.table(STAGING_EVENTS)
    songs = wh.table(STAGING_SONGS)
    if table == USERS.name:
        return star_ops.dim_users(events)
    if table == SONG.name:
        return star_ops.dim_song(songs)
    if table == ARTIST.name:
        return star_ops.dim_artist(songs)
    if table == TIME.name:
        return star_ops.dim_time(events)
    if table == SONGPLAY.name:
        existing = wh.table(SONGPLAY)
        top = wh.max_value(SONGPLAY, "songplay_id")
        return star_ops.fact_songplay(
            events,
            wh.table(ARTIST),
            wh.table(SONG),
            existing=existing,
            id_start=0 if top is None else top + 1,
        )
    raise ValueError(f"unknown star table {table!r}")


def load_star(wh: Warehouse, stop_after: str | None = None) -> None:
    """Append users, song, artist, time and songplay in order, each committed alone.

    The fact reads the stored artist and song tables and skips sessions
    already in the stored fact. ``stop_after`` ends the run after the named
    insert, as a run cut short would.
    """
    specs = {s.name: s for s in STAR_TABLES}
    for table in STAR_ORDER:
        wh.insert_append(star_insert(wh, table), specs[table])
        if table == stop_after:
            return


def run_etl(wh: Warehouse, log: DataFrame, songs: DataFrame, stop_after: str | None = None) -> None:
    """Stage both sources, then load the star schema, without resetting anything."""
    wh.ensure_schema()
    load_staging_from_tables(wh, log, songs)
    load_star(wh, stop_after=stop_after)


def full_refresh(wh: Warehouse, log: DataFrame, songs: DataFrame) -> None:
    """Drop and recreate all seven tables, then run the whole load."""
    wh.reset_schema()
    run_etl(wh, log, songs)


def table_counts(wh: Warehouse, specs=ALL_TABLES) -> DataFrame:
    """Row count of each table, as a small DataFrame."""
    rows = [(s.name, wh.count(s)) for s in specs]
    return wh.spark.createDataFrame(rows, COUNTS_SCHEMA)


# Jobs over a data folder ----------------------------------------------------------


def load_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the delivered tables, then append the five star tables in order; star row counts."""
    wh = new_warehouse(spark, "load-star")
    wh.reset_schema()
    load_staging_from_tables(wh, listen_log(spark, data_dir), song_meta(spark, data_dir))
    load_star(wh)
    return table_counts(wh, STAR_TABLES)


def run_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One full load into empty tables; row counts of all seven tables."""
    wh = new_warehouse(spark, "run-etl")
    run_etl(wh, listen_log(spark, data_dir), song_meta(spark, data_dir))
    return table_counts(wh)


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the schema and load; row counts of all seven tables."""
    wh = new_warehouse(spark, "full-refresh")
    full_refresh(wh, listen_log(spark, data_dir), song_meta(spark, data_dir))
    return table_counts(wh)


def reset_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all tables, then drop and recreate them empty; the new tables' columns.

    A load that fails on the way leaves some tables filled, which the reset clears as well.
    """
    wh = new_warehouse(spark, "reset-schema")
    try:
        run_etl(wh, listen_log(spark, data_dir), song_meta(spark, data_dir))
    except PySparkException as error:
        logging.getLogger(__name__).warning("The load before the reset stopped: %s", error)
    wh.reset_schema()
    return wh.columns()


def rerun_etl_no_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two loads without a reset: staging and dimensions double, the fact stays."""
    wh = new_warehouse(spark, "rerun")
    wh.reset_schema()
    log, songs = listen_log(spark, data_dir), song_meta(spark, data_dir)
    run_etl(wh, log, songs)
    run_etl(wh, log, songs)
    return table_counts(wh)


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """A load stopped after the time insert, then a full load without reset."""
    wh = new_warehouse(spark, "restart")
    wh.reset_schema()
    log, songs = listen_log(spark, data_dir), song_meta(spark, data_dir)
    run_etl(wh, log, songs, stop_after=TIME.name)
    run_etl(wh, log, songs)
    return table_counts(wh)


def store_star_layout(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """Store the star tables with their layout; the fact read back from storage.

    The fact is bucketed by ``song_id`` and sorted by ``start_time`` within
    each bucket file; ``users`` and ``time`` are stored in key order.
    """
    wh = new_warehouse(spark, "layout", buckets)
    wh.reset_schema()
    events = staging_events_from_log(listen_log(spark, data_dir))
    songs = staging_songs_from_meta(song_meta(spark, data_dir))
    artist, song = star_ops.dim_artist(songs), star_ops.dim_song(songs)
    wh.insert_append(star_ops.dim_users(events), USERS)
    wh.insert_append(song, SONG)
    wh.insert_append(artist, ARTIST)
    wh.insert_append(star_ops.dim_time(events), TIME)
    wh.insert_append(star_ops.fact_songplay(events, wh.table(ARTIST), wh.table(SONG)), SONGPLAY)
    return wh.table(SONGPLAY)
