"""Approximate and sampled views of the listening data.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles use Greenwald-Khanna summaries (``percentile_approx``); both are
merged map-side, so a hot group costs one small sketch per partition in the
shuffle. Samples are decided per row from a hash of a seed and the row's own
values, so they do not depend on partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.functions.timeparts import utc_date
from chorus.operators.analytics import is_play

# Relative standard error of the distinct-count sketches; 5 sigma stays under 5%.
DISTINCT_RSD = 0.01
# log2 of the sketch size for many small groups; relative standard error 0.8%.
SKETCH_PRECISION = 14
# Rank accuracy of the quantile summaries: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
SAMPLE_RESOLUTION = 1_000_000_000


def approx_listeners_per_song(fact: DataFrame, precision: int = SKETCH_PRECISION) -> DataFrame:
    sketch = F.hll_sketch_agg("user_id", F.lit(precision))
    return fact.groupBy("song_id").agg(F.hll_sketch_estimate(sketch).alias("listeners"))


def approx_length_quantiles(log: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    values = log.where(is_play() & F.col("length").isNotNull())
    q = F.percentile_approx("length", list(QUANTILES), accuracy)
    return values.groupBy("level").agg(q.alias("q")).select(
        "level",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def heavy_hitters(log: DataFrame, share: float = 0.001) -> DataFrame:
    """(artist, song) pairs with more than ``share`` of all plays, with their play counts.

    The counts are exact: a plain aggregation whose partial step runs
    map-side, compared against the total as a scalar subquery.
    """
    plays = log.where(is_play())
    total = plays.agg(F.count(F.lit(1))).scalar()
    per_pair = plays.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("est_plays"))
    return per_pair.where(F.col("est_plays") > total * F.lit(share))


def approx_daily_listeners(log: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    plays = log.where(is_play() & (F.col("userId") != F.lit("")))
    return plays.groupBy(utc_date("ts").alias("day")).agg(
        F.approx_count_distinct("userId", rsd).alias("listeners")
    )


def hash_sample(df: DataFrame, fraction: float, seed: int, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep each row with probability ``fraction``, decided from ``seed`` and the row's values.

    The same seed and input give the same sample on any cluster layout.
    Identical rows share a decision, since nothing else tells them apart.
    """
    cols = list(columns) if columns is not None else df.columns
    # The hash passes over nulls, so which columns are null is hashed as well.
    values = [part for c in cols for part in (F.col(c), F.col(c).isNull())]
    u = F.pmod(F.xxhash64(F.lit(seed), *values), F.lit(SAMPLE_RESOLUTION))
    return df.where(u < F.lit(int(round(fraction * SAMPLE_RESOLUTION))))
