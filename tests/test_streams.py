"""Streaming jobs give the same result however log files are grouped or split into batches."""

from __future__ import annotations

from collections import Counter

import pytest
from comparison import data_dir
from pyspark.sql import functions as F

from chorus.plans import star
from chorus.streaming import log_streams as ls


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """One log file in two parts, newest records first, then a second file that repeats them all (made up for the test)."""
    folder = str(tmp_path_factory.mktemp("landing"))
    log = spark.read.parquet(f"{data_dir('sf0.001')}/listen_log.parquet").withColumn("log_file", F.lit("a.json"))
    middle = log.approxQuantile("ts", [0.5], 0.01)[0]
    newest = log.where(F.col("ts") >= middle)
    parts = [newest, log.where(F.col("ts") < middle).union(newest), log.withColumn("log_file", F.lit("b.json"))]
    for number, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{folder}/{number}")
    return folder


def test_parts_of_a_file_never_exclude_each_other(spark, landing, tmp_path):
    folder = data_dir("sf0.001")
    artist, song = star.dim_artist(spark, folder).cache(), star.dim_song(spark, folder).cache()
    found = []
    for size in (1, 3):
        out = str(tmp_path / f"out-{size}")
        ls.run_to_end(ls.start_songplay_append(ls.log_stream(spark, landing, size), artist, song, out, f"{out}-progress"))
        found.append(Counter(tuple(r)[1:] for r in ls.appended_songplays(spark, out).collect()))
    assert found[0] == found[1]
    assert max(found[0].values()) > 1


def test_a_file_in_parts_is_not_late_behind_itself(spark, landing, tmp_path):
    found = []
    for size in (1, 3):
        out = str(tmp_path / f"out-{size}")
        ls.run_to_end(ls.start_plays_per_hour(ls.log_stream(spark, landing, size), out, f"{out}-progress"))
        found.append((sorted(map(tuple, ls.hourly_plays(spark, out).collect())), ls.dropped_late_plays(spark, out)))
    assert found[0] == found[1]
    assert found[0][1] > 0


def test_copies_pass_once_without_state(spark, landing, tmp_path):
    expected = Counter(map(str, spark.read.parquet(*(f"{landing}/{n}" for n in range(3))).distinct().collect()))
    for size in (1, 3):
        out = str(tmp_path / f"out-{size}")
        ls.run_to_end(ls.start_dedup(ls.log_stream(spark, landing, size), out, f"{out}-progress"))
        assert Counter(map(str, ls.distinct_records(spark, out).collect())) == expected
        assert not (tmp_path / f"out-{size}-progress" / "state").exists()
