"""Daily plays per song, kept up to date as log files arrive.

Numbers of plays can be added up over runs, numbers of listeners cannot: someone may have
heard a song in two runs. So each run also stores who played what, counted by day, song and
user, in a folder of its own. Totals are worked out from these counts, and only for the days
that a run's plays belong to; the folders of all other days stay as they are.

A run that is started again replaces what it stored before, so it never counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.functions.timeparts import utc_date
from chorus.operators.star import plays
from chorus.plans.incremental import before_cutoff
from chorus.session import new_workspace
from chorus.sources.tables import listen_log

SONG = ("day", "artist", "song")
COUNTS = "artist STRING, song STRING, userId STRING, plays BIGINT, run INT, day DATE"
TOTALS = "artist STRING, song STRING, plays BIGINT, listeners BIGINT, revised BOOLEAN, day DATE"


class DailySongTotals:
    """The stored totals and the counts behind them, both in folders by day."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.counts = f"{location.rstrip('/')}/user_counts"
        self.totals = f"{location.rstrip('/')}/totals"

    def _store(self, rows: DataFrame, location: str, *folders: str) -> None:
        """Write rows into their folders, replacing those folders only; a day with many rows gets several files."""
        writer = rows.hint("rebalance", *folders).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*folders).parquet(location)

    def add(self, log: DataFrame, run: int) -> None:
        """Take in the plays of one run's log files; later runs have greater numbers."""
        heard = plays(log).groupBy(utc_date("ts").alias("day"), "artist", "song", "userId").agg(F.count("*").alias("plays"))
        self._store(heard.withColumn("run", F.lit(run)), self.counts, "run", "day")
        stored = self.spark.read.schema(COUNTS).parquet(self.counts)
        days = [r.day for r in stored.where(F.col("run") == run).select("day").distinct().collect()]
        self._store(song_totals(stored.where(F.col("day").isin(days))), self.totals, "day")

    def read(self) -> DataFrame:
        return self.spark.read.schema(TOTALS).parquet(self.totals).select(*SONG, "plays", "listeners", "revised")


def song_totals(counts: DataFrame) -> DataFrame:
    """day, artist, song, plays, listeners, revised from counts by run, day, song and user.

    revised marks songs that got plays after an earlier run had published their day.
    Anonymous plays count as plays, but not as listeners.
    """
    first = counts.groupBy("day").agg(F.min("run").alias("first"))
    by_user = counts.groupBy(*SONG, "userId").agg(F.sum("plays").alias("plays"), F.max("run").alias("run"))
    totals = by_user.groupBy(*SONG).agg(
        F.sum("plays").alias("plays"), F.count_if(F.col("userId") != "").alias("listeners"), F.max("run").alias("run")
    )
    revised = (F.col("run") > F.col("first")).alias("revised")
    return totals.join(F.broadcast(first), "day").select(*SONG, "plays", "listeners", revised)


REFRESH_DAILY_SONG_TOTALS_SQL = """
WITH plays AS (
  SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, artist, song, userId,
         CAST(regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2})-events', 1) AS DATE) < DATE '2026-01-01' AS early
  FROM listen_log WHERE page = 'NextSong')
SELECT day, artist, song, count(*) AS plays, count(DISTINCT nullif(userId, '')) AS listeners,
       bool_or(NOT early) AND day IN (SELECT day FROM plays WHERE early) AS revised
FROM plays GROUP BY day, artist, song
"""


def refresh_daily_song_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals after two runs: the earlier log files, then the others with their late records."""
    totals = DailySongTotals(spark, new_workspace(spark, "song-totals"))
    log = listen_log(spark, data_dir)
    early = before_cutoff(log)
    totals.add(early, 1)
    totals.add(log.join(F.broadcast(early.select("log_file").distinct()), "log_file", "left_anti"), 2)
    return totals.read()
