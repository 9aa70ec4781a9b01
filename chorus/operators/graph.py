"""Weighted PageRank over artist transitions within sessions.

Edges come from consecutive plays of one (user, app session): each adjacent
pair with different artist text adds weight 1 from the earlier artist to
the later. The previous play is found with the bucketed ordered scan, so a
heavy user's sessions do not pile into one task.

PageRank with uniform teleport and uniform redistribution of dangling mass
satisfies ``r = 0.85 P^T r + c 1`` for some scalar ``c``. We iterate the
unnormalised system ``x = 1 + 0.85 P^T x``, which needs only a join and an
aggregation per step and no global sums, and normalise ``r = x / sum(x)``
once at the end. Lineage is cut with a reliable checkpoint after every
block of iterations, where convergence is also checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.operators.sequence import time_bucket, with_previous
from chorus.session import cut_lineage

DAMPING = 0.85


def artist_transitions(plays: DataFrame) -> DataFrame:
    """Weighted edges ``src, dst, weight`` between consecutive different artists in a session.

    ``plays`` holds ``userId, sessionId, ts, itemInSession, artist``.
    """
    rows = plays.select("userId", "sessionId", "ts", "itemInSession", "artist")
    ordered = with_previous(
        rows,
        ["userId", "sessionId"],
        ["ts", "itemInSession", "artist"],
        ["artist"],
        time_bucket(F.col("ts")),
        name="_prev",
    )
    pairs = ordered.select(F.col("_prev.artist").alias("src"), F.col("artist").alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))
    )
    return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def weighted_pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-7,
    block: int = 10,
    max_iterations: int = 1000,
) -> DataFrame:
    """PageRank of ``nodes(node)`` over ``edges(src, dst, weight)``; ``node, rank`` summing to 1.

    Iterates in blocks, each cut off by one checkpoint, until no node's
    value changed by more than ``tolerance`` (relative) over the last block.
    The iterates rise monotonically to the fixed point at rate ``damping``,
    so the remaining relative error is at most about
    ``tolerance / (1 - damping)``.
    """
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    transition = cut_lineage(
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
    )
    node_ids = cut_lineage(nodes.select("node").distinct())
    x = node_ids.select("node", F.lit(1.0).alias("x"))

    def step(current: DataFrame) -> DataFrame:
        flow = (
            transition.join(current.withColumnRenamed("node", "src"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("p") * F.col("x")).alias("_in"))
        )
        return node_ids.join(flow.withColumnRenamed("dst", "node"), "node", "left").select(
            "node", (F.lit(1.0) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("x")
        )

    x = cut_lineage(x)
    done = 0
    while done < max_iterations:
        previous = x
        for _ in range(block):
            x = step(x)
        x = cut_lineage(x)
        done += block
        # Values rise monotonically, so the change over a whole block bounds
        # the change of its last step.
        change = (
            x.join(previous.withColumnRenamed("x", "_prev"), "node")
            .agg(F.max((F.col("x") - F.col("_prev")) / F.col("x")))
            .first()[0]
        )
        if change is None or change <= tolerance:
            break
    else:
        raise RuntimeError(f"PageRank did not converge to {tolerance} within {max_iterations} iterations")
    total = x.agg(F.sum("x")).scalar()
    return x.select("node", (F.col("x") / total).alias("rank"))
