"""Top-k with ties, without a window over all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, measure: str, k: int, rank_name: str = "rank") -> DataFrame:
    """Rows whose ``rank = 1 + (number of rows with a larger measure)`` is at most ``k``.

    Rows are counted per value of the measure, and only the ``k`` largest values
    are ranked. The rows then take their rank from that table of at most ``k``
    rows, so any number of ties stays spread over the cluster.
    """
    values = df.where(F.col(measure).isNotNull()).groupBy(measure).agg(F.count(F.lit(1)).alias("_n"))
    larger = F.sum("_n").over(Window.orderBy(F.desc(measure)).rowsBetween(Window.unboundedPreceding, -1))
    top = values.orderBy(F.desc(measure)).limit(k)
    ranks = top.select(measure, (F.coalesce(larger, F.lit(0)) + 1).cast("int").alias(rank_name))
    return df.join(F.broadcast(ranks.where(F.col(rank_name) <= k)), measure)


def top_k_per_group(df: DataFrame, group: str, measure: str, k: int, rank_name: str = "rank") -> DataFrame:
    """``top_k_with_ties`` within each group, for many groups at once.

    A group's window runs over its distinct values of the measure. If that counts rows,
    n rows have fewer than the root of 2n of them.
    """
    values = df.where(F.col(measure).isNotNull()).groupBy(group, measure).agg(F.count(F.lit(1)).alias("_n"))
    larger = F.sum("_n").over(Window.partitionBy(group).orderBy(F.desc(measure)).rowsBetween(Window.unboundedPreceding, -1))
    ranks = values.select(group, measure, (F.coalesce(larger, F.lit(0)) + 1).cast("int").alias(rank_name))
    return df.join(ranks.where(F.col(rank_name) <= k), [group, measure])
