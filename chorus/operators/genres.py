"""Group songs into kinds of music by who plays them.

Songs with the same listeners lie close together in the recommender's factor space, so
groups are clusters of song directions in it. Training and clustering are distributed; the
driver holds the group centres and one count per group.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.operators.ml import dense_index, train_recommender
from chorus.session import cut_lineage

# Few groups to begin with: those that hold too many plays are split.
GROUPS = 8
LARGEST_SHARE = 0.2


def song_directions(counts: DataFrame) -> DataFrame:
    """song_id, plays and the song's unit vector, from plays per (user_id, song_id)."""
    listeners = dense_index(counts, "user_id", "listener")
    numbered = counts.join(listeners, "user_id").select(F.col("listener").alias("user_id"), "song_id", "plays")
    model, index = train_recommender(numbered)
    plays = counts.groupBy("song_id").agg(F.sum("plays").cast("long").alias("plays"))
    factors = model.itemFactors.select(F.col("id").alias("item"), array_to_vector("features").alias("factors"))
    placed = factors.join(index, "item").join(plays, "song_id")
    return Normalizer(inputCol="factors", outputCol="direction").transform(placed).select("song_id", "plays", "direction")


def _clusters(songs: DataFrame, k: int) -> DataFrame:
    # The block solver fails if there are fewer distinct directions than clusters.
    means = KMeans(k=k, seed=42, featuresCol="direction", predictionCol="part", weightCol="plays", maxIter=50, solver="row")
    return means.fit(songs).transform(songs)


def song_groups(counts: DataFrame, groups: int = GROUPS, largest: float = LARGEST_SHARE) -> DataFrame:
    """song_id, group_id and plays for every song of ``counts`` (plays per user_id and song_id).

    Groups are numbered from 1 without gaps. A group with more than the ``largest`` share
    of all plays is split in two until none is left, unless it is a single song or its songs
    have the very same listeners. No plays give no rows.
    """
    if counts.isEmpty():
        return counts.select("song_id", F.lit(1).alias("group_id"), F.lit(0).cast("long").alias("plays"))
    songs = cut_lineage(_clusters(song_directions(counts), groups).withColumnRenamed("part", "place"))
    whole = set()
    while True:
        sizes = {r["place"]: r["plays"] for r in songs.groupBy("place").agg(F.sum("plays").alias("plays")).collect()}
        large = [g for g, plays in sizes.items() if plays > largest * sum(sizes.values()) and g not in whole]
        if not large:
            break
        halves = _clusters(songs.where(F.col("place") == large[0]), 2)
        moved = F.when(F.col("part") == 1, max(sizes) + 1).otherwise(F.col("place")).cast("int")
        halves = cut_lineage(halves.withColumn("place", moved).drop("part"))
        if halves.select("place").distinct().count() < 2:
            whole.add(large[0])
        songs = cut_lineage(songs.where(F.col("place") != large[0]).unionByName(halves))
    numbers = F.create_map(*[F.lit(n) for at, g in enumerate(sorted(sizes), 1) for n in (g, at)])
    return songs.select("song_id", numbers[F.col("place")].alias("group_id"), "plays")
