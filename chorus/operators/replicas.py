"""Joins of a large fact with dimensions that are copied to every executor if they fit.

Spark estimates sizes from files and guesses what joins and distinct rows leave, so a
dimension built on the way may be broadcast although it has grown, or not although it is
small. Here it is stored and measured first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.session import cut_lineage

# What one copy may hold; an executor's hash table of it takes a few times as much.
REPLICA_BYTES = 128 << 20
VALUE_BYTES = 16


def measured_bytes(df: DataFrame) -> int:
    """Rough size of the rows: the bytes of their texts, and a fixed size for every value and array element."""
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in df.dtypes if kind == "string"]
    arrays = [F.greatest(F.size(c), F.lit(0)) * VALUE_BYTES for c, kind in df.dtypes if kind.startswith("array")]
    row = sum(texts + arrays, F.lit(VALUE_BYTES * len(df.columns)))
    return df.agg(F.coalesce(F.sum(row.cast("long")), F.lit(0))).first()[0]


def placed(dimension: DataFrame, limit: int = REPLICA_BYTES) -> DataFrame:
    """The dimension, stored, with a hint how to join it: copied to all executors, or dealt out by key.

    A key that holds much of the fact is split by adaptive execution in the second case.
    """
    stored = cut_lineage(dimension)
    return F.broadcast(stored) if measured_bytes(stored) <= limit else stored.hint("merge")


def join_replicated(fact: DataFrame, dimension: DataFrame, on: str | Sequence[str], limit: int = REPLICA_BYTES) -> DataFrame:
    """Fact rows with each dimension row of equal key; the fact stays in place if the dimension fits the limit."""
    return fact.join(placed(dimension, limit), on)
