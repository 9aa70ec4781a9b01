"""The staged load into catalog tables: counts, reruns, restarts and layout."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from comparison import data_dir, duckdb_rows, normalise

from chorus.plans import etl
from chorus.plans import star as star_plans
from chorus.sources.tables import listen_log, song_meta

SCALE = "sf0.001"


@pytest.fixture(scope="module")
def expected(spark):
    """Row counts of one load, from the SQL statement of each builder."""
    folder = data_dir(SCALE)

    def n(sql):
        return len(duckdb_rows(sql, folder))

    return {
        "staging_events": listen_log(spark, folder).count(),
        "staging_songs": song_meta(spark, folder).count(),
        "users": n(star_plans.DIM_USERS_SQL),
        "song": n(star_plans.DIM_SONG_SQL),
        "artist": n(star_plans.DIM_ARTIST_SQL),
        "time": n(star_plans.DIM_TIME_SQL),
        "songplay": n(star_plans.FACT_SONGPLAY_ROWS_SQL),
    }


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_run_etl_counts(spark, expected):
    assert _counts(etl.run_etl_job(spark, data_dir(SCALE))) == expected


def test_load_star_counts(spark, expected):
    got = _counts(etl.load_star_job(spark, data_dir(SCALE)))
    assert got == {k: v for k, v in expected.items() if not k.startswith("staging")}


def test_rerun_doubles_all_but_the_fact(spark, expected):
    got = _counts(etl.rerun_etl_no_reset(spark, data_dir(SCALE)))
    want = {k: (v if k == "songplay" else 2 * v) for k, v in expected.items()}
    assert got == want


def test_restart_after_stop(spark, expected):
    got = _counts(etl.restart_after_stop(spark, data_dir(SCALE)))
    want = {k: (8 * v if k == "songplay" else 2 * v) for k, v in expected.items()}
    assert got == want


def test_full_refresh_is_repeatable(spark, expected):
    folder = data_dir(SCALE)
    wh = etl.new_warehouse(spark, "refresh-twice")
    log, songs = listen_log(spark, folder), song_meta(spark, folder)
    etl.run_etl(wh, log, songs)
    etl.full_refresh(wh, log, songs)
    first = {s.name: normalise(wh.table(s).drop("songplay_id").collect()) for s in etl.ALL_TABLES}
    etl.full_refresh(wh, log, songs)
    second = {s.name: normalise(wh.table(s).drop("songplay_id").collect()) for s in etl.ALL_TABLES}
    assert first == second
    assert {k: sum(v.values()) for k, v in second.items()} == expected


def test_failed_insert_keeps_earlier_tables(spark):
    folder = data_dir("odd")
    wh = etl.new_warehouse(spark, "odd-load")
    with pytest.raises(Exception, match="NOT_NULL_VIOLATION"):
        etl.run_etl(wh, listen_log(spark, folder), song_meta(spark, folder))
    # Staging committed before the users insert failed; users received nothing.
    assert wh.count(etl.STAGING_EVENTS) > 0
    assert wh.count(etl.USERS) == 0


def test_store_star_layout(spark, expected):
    folder = data_dir(SCALE)
    fact = etl.store_star_layout(spark, folder, buckets=4)
    assert fact.count() == expected["songplay"]
    assert fact.select("songplay_id").distinct().count() == expected["songplay"]
    files = [f.replace("file:", "") for f in fact.inputFiles()]
    for path in files:
        table = pq.read_table(path, columns=["song_id", "start_time"])
        times = table.column("start_time").to_pylist()
        assert times == sorted(times)
    # Bucket files are named by bucket id and each holds only its own song ids.
    buckets = {}
    for path in files:
        bucket = os.path.basename(path).split("_")[-1].split(".")[0]
        ids = set(pq.read_table(path, columns=["song_id"]).column("song_id").to_pylist())
        for other, other_ids in buckets.items():
            if other != bucket:
                assert not (ids & other_ids)
        buckets.setdefault(bucket, set()).update(ids)
    assert len(buckets) <= 4


def test_one_popular_song_is_written_by_several_tasks(spark):
    wh = etl.new_warehouse(spark, "popular-song", buckets=4)
    wh.reset_schema()
    rows = spark.range(200_000).selectExpr(
        "id AS songplay_id", "timestamp_millis(id)::timestamp_ntz AS start_time", "1 AS user_id", "'free' AS level", "'S1' AS song_id",
        "'A1' AS artist_id", "1 AS session_id", "sha2(string(id), 256) AS location", "'UA' AS user_agent",
    )
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "1m")
    try:
        wh.insert_append(rows, etl.SONGPLAY)
    finally:
        spark.conf.unset(size)
    fact = wh.table(etl.SONGPLAY)
    assert fact.count() == 200_000
    assert len(fact.inputFiles()) > 1


@pytest.mark.parametrize(
    "job, sql",
    [
        (etl.run_etl_job, etl.RUN_ETL_COUNTS_SQL),
        (etl.rerun_etl_no_reset, etl.RERUN_ETL_NO_RESET_COUNTS_SQL),
    ],
    ids=["run_etl", "rerun"],
)
def test_counts_match_sql(spark, job, sql):
    from comparison import assert_same_rows

    folder = data_dir(SCALE)
    assert_same_rows(job(spark, folder), sql, folder)


def test_staged_events_lie_together_by_session(spark):
    wh = etl.new_warehouse(spark, "staged-order")
    wh.ensure_schema()
    log = listen_log(spark, data_dir(SCALE)).coalesce(1)
    etl.load_staging_from_tables(wh, log, song_meta(spark, data_dir(SCALE)))
    found = [(r.userId or 0, r.sessionId, r.ts) for r in wh.table("staging_events").coalesce(1).collect()]
    assert found == sorted(found)
