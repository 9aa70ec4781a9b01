"""Shards of near-equal size, cut by a k-d tree over document metadata.

The corpus starts as one node. A node that is to become n shards is split along
the metadata dimension in which its documents spread widest, at the weighted
quantile that gives each side its part of the bytes, until every node is a shard.

The quantile is found in the cluster: documents are ordered by a list of digits
(position on the dimension, then text digest, then id digest), bytes are summed by
one digit at a time, and only the digit at the quantile is looked into. So equal
texts stay together, unless their group is so large that it would unbalance the
split. A single document too large to end a side evenly is set aside for the right
one. The driver sees a few numbers per node, never a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chorus.llm.texts import read_table, small_table
from chorus.session import cut_lineage

SHARDS = 16
DIMENSIONS = ("size", "lang")
LEVELS = 4096
TEXT_DIGITS = 5
ID_DIGITS = 5
TOLERANCE = 0.001
ONE_DOCUMENT = 0.01
SLOT_ROWS = 50_000


def _digits(hash: Column, count: int) -> list[Column]:
    return [F.shiftrightunsigned(hash, 52 - 12 * i).bitwiseAND(LEVELS - 1).cast("int") for i in range(count)]


def _positions(documents: DataFrame, dimensions: tuple[str, ...]) -> list[Column]:
    """Each dimension as one of LEVELS steps: numbers by log size, text by an arbitrary fixed order; null first."""
    kinds = dict(documents.dtypes)
    numeric = [d for d in dimensions if kinds[d] != "string"]
    top = documents.agg(F.lit(0), *[F.max(F.log2(F.greatest(F.col(d), F.lit(0)) + 2)) for d in numeric]).first()
    tops = dict(zip(numeric, top[1:], strict=True))
    steps = {
        d: F.log2(F.greatest(F.col(d), F.lit(0)) + 2) / F.lit(tops[d] or 1.0) * (LEVELS - 1) if d in tops else _digits(F.xxhash64(d), 1)[0]
        for d in dimensions
    }
    return [F.coalesce(steps[d].cast("int"), F.lit(0)) for d in dimensions]


def _quantiles(points: DataFrame, nodes: list[dict]) -> None:
    """Find where each node is cut: sets its cut, a list of digits; smaller lists go left."""
    last = TEXT_DIGITS + ID_DIGITS
    for node in nodes:
        node |= {"cut": [], "before": 0, "depth": 0, "open": True, "aside": []}
    while ready := [n for n in nodes if n["open"]]:
        ask = small_table(
            points.sparkSession,
            [{k: n[k] for k in ("shard", "axis", "cut", "depth", "aside")} | {"need": n["target"] - n["before"]} for n in ready],
            "shard int, axis int, cut array<int>, depth int, aside array<array<int>>, need double",
        )
        key = F.concat(F.array(F.get("at", F.col("axis"))), "ties")
        inside = points.join(F.broadcast(ask), "shard").withColumn("key", key)
        inside = inside.filter((F.slice("key", 1, F.col("depth")) == F.col("cut")) & ~F.array_contains("aside", F.col("ties")))
        sums = inside.groupBy("shard", "need", F.get("key", F.col("depth")).alias("digit")).agg(
            F.sum("size").alias("bytes"), F.min("ties").alias("low"), F.max("ties").alias("high")
        )
        upto = F.sum("bytes").over(Window.partitionBy("shard").orderBy("digit"))
        reached = sums.withColumn("upto", upto).filter(F.col("upto") >= F.col("need"))
        found = reached.groupBy("shard").agg(F.min_by(F.struct("digit", "bytes", "upto", "low", "high"), "digit").alias("at"))
        at = {r["shard"]: r["at"] for r in found.collect()}
        for node in ready:
            here = at.get(node["shard"])
            if here is None:  # all that is not set aside goes left
                node["cut"], node["open"] = [LEVELS], False
                continue
            before, after = node["before"] + here["upto"] - here["bytes"], node["before"] + here["upto"]
            short, over = node["target"] - before, after - node["target"]
            one = here["low"] == here["high"]
            if one and min(short, over) > ONE_DOCUMENT * node["bytes"]:
                node["aside"].append(here["low"])
                node |= {"cut": [], "before": 0, "depth": 0}
                continue
            if min(short, over) <= TOLERANCE * node["bytes"] or one or node["depth"] == last:
                node["cut"] = [*node["cut"], here["digit"] + (over < short)]
                node["open"] = False
                continue
            node["cut"], node["before"], node["depth"] = [*node["cut"], here["digit"]], before, node["depth"] + 1
            same_text = here["low"][:TEXT_DIGITS] == here["high"][:TEXT_DIGITS]
            if same_text and node["depth"] <= TEXT_DIGITS:
                node["cut"] += here["low"][node["depth"] - 1 : TEXT_DIGITS]
                node["depth"] = TEXT_DIGITS + 1


def shard_documents(documents: DataFrame, shards: int = SHARDS, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard (0 to shards - 1), slot (gapless from 0 in a shard).

    size is the text's UTF-8 bytes plus 1, a null text has none. documents: doc_id,
    text and the metadata columns named in dimensions ("size" is the text's). For
    shards of a given size, pass the total size over it. Null metadata sorts first.
    Repeated rows are placed one by one; an empty table gives an empty result. Sizes
    differ by the tolerance of the splits or, in a small corpus, by one document.
    """
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 1).cast("long")
    own = [F.col(d) for d in dimensions if d != "size"]
    rows = cut_lineage(documents.select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"), *own))
    ties = F.array(*_digits(F.col("text_hash"), TEXT_DIGITS), *_digits(F.xxhash64("doc_id", "text_hash"), ID_DIGITS))
    points = rows.select(
        "doc_id", "size", "text_crc32", F.array(*_positions(rows, dimensions)).alias("at"), ties.alias("ties"), F.lit(0).alias("shard")
    )
    leaves = {0: shards}
    while any(n > 1 for n in leaves.values()):
        spreads = [F.max(F.get("at", F.lit(i))) - F.min(F.get("at", F.lit(i))) for i in range(len(dimensions))]
        stats = points.groupBy("shard").agg(F.sum("size").alias("bytes"), F.array(*spreads).alias("spread")).collect()
        nodes = [
            {"shard": r["shard"], "bytes": r["bytes"], "left": leaves[r["shard"]] // 2, "axis": r["spread"].index(max(r["spread"]))}
            for r in stats
            if leaves[r["shard"]] > 1
        ]
        for node in nodes:
            node["target"] = node["bytes"] * node["left"] / leaves[node["shard"]]
        _quantiles(points, nodes)
        cuts = small_table(
            rows.sparkSession, [{k: n[k] for k in ("shard", "axis", "cut", "left", "aside")} for n in nodes],
            "shard int, axis int, cut array<int>, left int, aside array<array<int>>",
        )
        after = F.concat(F.array(F.get("at", F.col("axis"))), "ties") >= F.col("cut")
        right = after | F.array_contains("aside", F.col("ties"))
        moved = F.col("shard") + F.when(right, F.col("left")).otherwise(0)
        points = points.join(F.broadcast(cuts), "shard", "left").select(
            "doc_id", "size", "text_crc32", "at", "ties", moved.alias("shard")
        )
        leaves = {k: v for s, n in leaves.items() for k, v in (((s, n // 2), (s + n // 2, n - n // 2)) if n > 1 else ((s, n),))}

    parts = max(1, rows.count() // SLOT_ROWS)
    placed = points.select("doc_id", "size", "text_crc32", "shard", F.pmod(F.xxhash64("ties"), F.lit(parts)).alias("part"))
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    offsets = counts.select("shard", "part", before.alias("before"))
    order = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    numbered = placed.withColumn("nth", F.row_number().over(order) - 1).join(offsets, ["shard", "part"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("nth")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    placed = shard_documents(read_table(spark, data_dir, "documents"))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)
