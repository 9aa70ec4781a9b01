"""Approximate dashboards and reproducible samples over the delivered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.operators import approx as ops
from chorus.operators import star as star_ops
from chorus.plans.star import staging_inputs
from chorus.sources.tables import listen_log

DEFAULT_SEED = 42
SAMPLE_FRACTION = 0.01


def approx_listeners_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners per song id of the fact (about 1% standard error)."""
    events, songs = staging_inputs(spark, data_dir)
    fact = star_ops.fact_songplay(events, star_ops.dim_artist(songs), star_ops.dim_song(songs))
    return ops.approx_listeners_per_song(fact)


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of played length per level."""
    return ops.approx_length_quantiles(listen_log(spark, data_dir))


def approx_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(artist, song) pairs holding more than 0.1% of all plays, with their play counts."""
    return ops.heavy_hitters(listen_log(spark, data_dir))


# The heavy-hitter counts are exact, so plain SQL states them too.
APPROX_TOP_SONGS_SQL = """
SELECT artist, song, count(*) AS est_plays FROM listen_log WHERE page = 'NextSong'
GROUP BY artist, song
HAVING count(*) > 0.001 * (SELECT count(*) FROM listen_log WHERE page = 'NextSong')
"""


def approx_daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners per UTC day."""
    return ops.approx_daily_listeners(listen_log(spark, data_dir))


def sample_plays(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """A reproducible 1% Bernoulli sample of play records, all 19 columns unchanged."""
    log = listen_log(spark, data_dir)
    return ops.hash_sample(log.where(F.col("page") == F.lit(star_ops.PLAY_PAGE)), fraction, seed)
