"""Near-duplicate documents by a chosen-path join on word shingles.

A document is the set of its shingles of ``SHINGLE`` words, and two documents are
linked when the Jaccard similarity of their sets is at least ``SIMILARITY``. All
documents with the same set are one class from the start.

Similar sets share most shingles, so they also tend to agree on which of their
shingles a hash function puts first. Each run sends every set down ``CHOICES`` paths,
each named by the ``TOKENS`` shingles that come first. Sets that meet on one are a bucket. Small buckets are
compared pair by pair. In a larger one, a few pivots are compared with every member:
whatever is linked to one leaves the bucket, and the rest split again on further
shingles. So a passage that many documents share is soon told apart by the text around it.

Sets linked to one pivot are connected through it. A set linked to one of them but not
to the pivot is at most twice as far from the pivot as a link reaches, because Jaccard
distances obey the triangle inequality. Such sets are compared with those that leave.

Runs repeat until a pair at the threshold is found with probability ``RECALL``. Links are
counted last, between all sets of each class.
"""

from __future__ import annotations

import hashlib
import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm.texts import add_columns, join_groups, only, read_table
from chorus.session import cut_lineage, new_workspace

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999
CHOICES = 2
TOKENS = 2
SMALL = 400
PIVOTS = 3
BLOCK = 400
COLUMNS = 4_096
SLACK = 1e-9
CACHED_WORDS = 100_000

SEPARATORS = bytes(b if chr(b).isalnum() or b >= 0x80 else 0x20 for b in range(256))
ODD = np.uint64(0x9E3779B97F4A7C15)
POWERS = np.array([pow(0x100000001B3, i, 2**64) for i in range(SHINGLE)], np.uint64)


def runs(similarity: float, recall: float) -> int:
    """Runs needed for a pair at the threshold, with one split of its first bucket."""
    met = 1.0
    for _ in range(2):
        met = 1 - (1 - similarity**TOKENS * met) ** CHOICES
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * ODD
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        value = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value


def shingle_set(text: str, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct 32-bit hashes of the text's shingles; one for a shorter text, none without words."""
    words = text.encode().lower().translate(SEPARATORS).split()
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE, len(each))
    if not size:
        return np.empty(0, np.uint32)
    sums = sum(each[i : len(each) - size + 1 + i] * POWERS[i] for i in range(size))
    return np.unique((_mix(sums) >> np.uint64(32)).astype(np.uint32))


def next_paths(shingles: np.ndarray, path: int) -> list[int]:
    """The paths on which a set goes on: each is named by the TOKENS shingles that one hash function puts first."""
    wide, paths = shingles.astype(np.uint64), []
    for choice in range(CHOICES):
        seed = np.uint64((path + choice * 0x632BE59BD9B4E019) % 2**64)
        order = _mix(wide ^ seed)
        first = np.partition(order, TOKENS - 1)[:TOKENS] if len(order) > TOKENS else order
        paths.append((int(_mix(first).sum()) * int(ODD) + int(seed)) % 2**63)
    return paths


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def _places(sets: list[np.ndarray], shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which set holds which of the given shingles, in the order of the shingles."""
    every, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    at = np.searchsorted(shingles, every)
    there = np.flatnonzero(np.append(shingles, 0)[at] == every)
    there = there[at[there] < len(shingles)]
    there = there[np.argsort(at[there], kind="stable")]
    return owner[there], at[there]


def similar(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Whether each set of a is linked to each of b, as a matrix."""
    shingles, seen = np.unique(np.concatenate(a if a is b else [*a, *b]), return_counts=True)
    shingles = shingles[seen > 1]
    sides = [(len(sets), *_places(sets, shingles)) for sets in (a, b)]
    shared = np.zeros((len(a), len(b)))
    for first in range(0, len(shingles), COLUMNS):
        marks = []
        for n, owner, at in sides:
            part = slice(*np.searchsorted(at, (first, first + COLUMNS)))
            marks.append(np.zeros((n, COLUMNS), np.float32))
            marks[-1][owner[part], at[part] - first] = 1
        shared += marks[0] @ marks[1].T
    return shared / (np.add.outer([len(s) for s in a], [len(s) for s in b]) - shared) >= SIMILARITY


def _sets(texts: DataFrame, start: list[int]) -> DataFrame:
    hashes = _WordHashes()

    def compute(values: list[str]) -> tuple[list, list, list]:
        sets = [shingle_set(t, hashes) for t in values]
        raw = [s.tobytes() for s in sets]
        keys = [int.from_bytes(hashlib.blake2b(r, digest_size=8).digest(), "little", signed=True) if r else None for r in raw]
        return keys, raw, [[p for run in start for p in next_paths(s, run)] if len(s) else [] for s in sets]

    return add_columns(texts, "text", "set_id long, shingles binary, paths array<long>", compute)


def _of(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, np.uint32)


def _compare_bucket(bucket: pa.Table) -> pa.Table:
    ids, sets = bucket["set_id"].to_numpy(), [_of(r) for r in bucket["shingles"].to_pylist()]
    first, second = np.nonzero(np.triu(similar(sets, sets), 1))
    return pa.table({"a": ids[first], "b": ids[second]})


def _split(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Compare the members of large buckets with pivots, and send on those without a link.

    members: path, set_id. Returns set_id, is_pivot, near (pivots that are linked or that a
    linked set may lie between, with their similarity) and paths (the next ones).
    """
    # The text that others were copied from meets them on more paths than they meet each other.
    seen = members.join(members.groupBy("set_id").agg(F.count("*").alias("seen")), "set_id")
    central = F.max_by("set_id", F.struct("seen", "set_id"))
    others = [F.min_by("set_id", F.xxhash64("path", "set_id", F.lit(i))) for i in range(1, PIVOTS)]
    chosen = seen.groupBy("path").agg(F.array(central, *others).alias("ids"))
    pivots = chosen.select("path", F.explode(F.array_distinct("ids")).alias("set_id"))
    pivots = pivots.join(sets, "set_id").groupBy("path").agg(F.collect_list(F.struct("set_id", "shingles")).alias("pivots"))
    rows = members.join(sets, "set_id").join(pivots, "path")

    def compare(rows: list[dict]) -> tuple[list, list, list]:
        pivot, near, paths = [], [], []
        for row in rows:
            own = _of(row["shingles"])
            alike = {p["set_id"]: similarity(own, _of(p["shingles"])) for p in row["pivots"]}
            pivot.append(alike.pop(row["set_id"], None) is not None)
            near.append([{"pivot": p, "alike": x} for p, x in alike.items() if x >= 2 * SIMILARITY - 1 - SLACK])
            paths.append([] if pivot[-1] or any(x >= SIMILARITY for x in alike.values()) else next_paths(own, row["path"]))
        return pivot, near, paths

    packed = rows.select("set_id", F.struct("path", "set_id", "shingles", "pivots").alias("row"))
    return cut_lineage(add_columns(packed, "row", "is_pivot boolean, near array<struct<pivot: long, alike: double>>, paths array<long>", compare))


def _compare_border(rows: pa.Table) -> pa.Table:
    sides = [rows.filter(pc.equal(rows["inner"], inner)) for inner in (True, False)]
    if not all(side.num_rows for side in sides):
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    met = similar(*[[_of(r) for r in side["shingles"].to_pylist()] for side in sides])
    ids = [side["set_id"].to_numpy() for side in sides]
    # The inner sets are connected through their pivot, so one link connects an outer set to all.
    return pa.table({"a": ids[0][met.argmax(axis=0)[met.any(axis=0)]], "b": ids[1][met.any(axis=0)]})


def _border(near: DataFrame, sets: DataFrame) -> DataFrame:
    """Links a, b between sets that a pivot is linked to and sets that it is not.

    near: set_id, pivot, alike. Sets whose distances from the pivot differ by more than a
    link reaches are not linked, so only those on both sides of the border are compared.
    """
    inner, reach = F.col("alike") >= SIMILARITY, 1 - SIMILARITY + SLACK
    near = near.distinct().withColumn("inner", inner)
    limits = near.groupBy("pivot").agg(F.max(F.when(~inner, F.col("alike"))).alias("outermost"), F.min(F.when(inner, F.col("alike"))).alias("innermost"))
    close = F.when(F.col("inner"), F.col("alike") <= F.col("outermost") + reach).otherwise(F.col("alike") >= F.col("innermost") - reach)
    near = cut_lineage(near.join(F.broadcast(limits.filter("outermost is not null and innermost is not null")), "pivot").filter(close).select("pivot", "set_id", "inner"))
    blocks = near.groupBy("pivot").agg(*[F.ceil(F.count_if(F.col("inner") == side) / BLOCK).alias(name) for side, name in ((True, "ins"), (False, "outs"))])
    placed = near.join(F.broadcast(blocks.filter("ins > 0 and outs > 0")), "pivot").join(_once(sets, near), "set_id")
    own = F.pmod(F.xxhash64("set_id"), F.when(F.col("inner"), F.col("ins")).otherwise(F.col("outs")))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("inner"), F.col("outs")).otherwise(F.col("ins")) - 1))
    placed = placed.select("pivot", "set_id", "inner", "shingles", own.alias("own"), others.alias("other"))
    met = placed.withColumn("i", F.when(F.col("inner"), F.col("own")).otherwise(F.col("other"))).withColumn("o", F.when(F.col("inner"), F.col("other")).otherwise(F.col("own")))
    return cut_lineage(met.groupBy("pivot", "i", "o").applyInArrow(_compare_border, "a long, b long"))


def similar_sets(sets: DataFrame) -> DataFrame:
    """Links a, b that connect all similar sets. sets: set_id, shingles, paths; rows may repeat."""
    whole = sets.filter("set_id is not null").select("set_id", "shingles")
    members = sets.select("set_id", F.explode("paths").alias("path"))
    found = []
    while True:
        members = cut_lineage(members.distinct())
        sizes = members.groupBy("path").agg(F.count("*").alias("n")).filter("n > 1")
        small = members.join(sizes.filter(F.col("n") <= SMALL), "path")
        # The same sets often meet on several paths; each such bucket is compared once.
        buckets = small.groupBy("path").agg(F.sort_array(F.collect_list("set_id")).alias("ids")).select("ids").distinct()
        buckets = buckets.select(F.xxhash64("ids").alias("bucket"), F.explode("ids").alias("set_id"))
        needed = cut_lineage(buckets)
        used = _once(whole, needed)
        found.append(
            cut_lineage(needed.join(used, "set_id").groupBy("bucket").applyInArrow(_compare_bucket, "a long, b long").distinct())
        )
        large = cut_lineage(members.join(sizes.filter(F.col("n") > SMALL).select("path"), "path").select("path", "set_id"))
        if large.isEmpty():
            break
        rest = _split(large, _once(whole, large))
        near = rest.select("set_id", "is_pivot", F.inline("near"))
        found.append(near.filter(F.col("alike") >= SIMILARITY).select(F.col("set_id").alias("a"), F.col("pivot").alias("b")))
        found.append(_border(near.filter("not is_pivot").drop("is_pivot"), whole))
        members = rest.select("set_id", F.explode("paths").alias("path"))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return cut_lineage(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _once(sets: DataFrame, wanted: DataFrame) -> DataFrame:
    """One row for each wanted set."""
    return only(sets, wanted, "set_id").groupBy("set_id").agg(F.first("shingles").alias("shingles"))


def components(links: DataFrame) -> DataFrame:
    """set_id and root, equal for all sets that links a, b connect.

    In each round, all sets that share a root take the smallest root among their
    neighbours', so long chains of links need few rounds. Rounds are written as
    tables: checkpoints hand on the constraints of their plan, which double in
    each round until planning takes longer than the work.
    """
    folder = new_workspace(links.sparkSession, "components")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")

    both = stored(links.union(links.select("b", "a")).toDF("set_id", "other"), "links")
    roots = stored(both.groupBy("set_id").agg(F.least("set_id", F.min("other")).alias("root")), "roots-0")
    for turn in itertools.count(1):
        near = both.join(roots.toDF("other", "near"), "other").groupBy("set_id").agg(F.min("near").alias("near"))
        lowest = roots.join(near, "set_id").groupBy("root").agg(F.least("root", F.min("near")).alias("next"))
        lowest = stored(lowest, f"next-{turn}")
        if lowest.filter("next <> root").isEmpty():
            return roots
        jumped = lowest.join(lowest.toDF("next", "beyond"), "next").select("root", "beyond")
        roots = stored(roots.join(jumped, "root").select("set_id", F.col("beyond").alias("root")), f"roots-{turn}")


def _count_links(rows: pa.Table) -> pa.Table:
    """The documents that the sets of one block are linked to there, or those of two blocks across."""
    low = pc.equal(rows["own"], rows["low"])
    a, within = rows.filter(low), rows["low"][0] == rows["high"][0]
    b = a if within else rows.filter(pc.invert(low))
    if not a.num_rows or not b.num_rows:
        return pa.table({"set_id": pa.array([], pa.int64()), "others": pa.array([], pa.int64())})
    left = [_of(r) for r in a["shingles"].to_pylist()]
    met = similar(left, left if within else [_of(r) for r in b["shingles"].to_pylist()])
    if within:
        np.fill_diagonal(met, False)
        return pa.table({"set_id": a["set_id"], "others": met @ a["copies"].to_numpy()})
    others = [met @ b["copies"].to_numpy(), met.T @ a["copies"].to_numpy()]
    return pa.table({"set_id": np.concatenate([a["set_id"].to_numpy(), b["set_id"].to_numpy()]), "others": np.concatenate(others)})


def linked_documents(members: DataFrame, sets: DataFrame) -> DataFrame:
    """set_id, others: the documents of other sets that each set is linked to. members: set_id, root, copies."""
    sizes = cut_lineage(members.groupBy("root").agg(F.count("*").alias("size")))
    placed = join_groups(members, sizes, "root", "size", members.count()).join(_once(sets, members), "set_id")
    blocks = F.ceil(F.col("size") / BLOCK)
    placed = placed.withColumn("own", F.pmod(F.xxhash64("set_id"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    pairs = placed.select("root", "set_id", "copies", "shingles", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return pairs.groupBy("root", "low", "high").applyInArrow(_count_links, "set_id long, others long").groupBy("set_id").agg(F.sum("others").alias("others"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id, class_size, n_links.

    documents: doc_id (integer), text; other columns are ignored. Words are runs of
    letters, digits and non-ASCII characters after lower-casing A-Z. class_id is the
    smallest doc_id among all documents that chains of links connect, n_links the number
    of documents linked directly. Texts without words are alone, each in a class of
    its own, and so are texts that resemble no other. Rows that repeat an id all count.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    start = [int(x) for x in _mix(np.arange(1, runs(SIMILARITY, RECALL) + 1, dtype=np.uint64) * ODD).astype(np.int64)]
    sets = cut_lineage(_sets(texts, start))
    links = similar_sets(sets)

    rows = sets.select("doc_id", "set_id")
    sizes = rows.filter("set_id is not null").groupBy("set_id").agg(F.count("*").alias("copies"))
    roots = components(links)
    linked = linked_documents(cut_lineage(roots.join(sizes, "set_id")), sets.select("set_id", "shingles"))
    known = sizes.join(linked, "set_id", "left").join(roots, "set_id", "left")
    known = cut_lineage(
        known.select(
            "set_id", "copies", F.coalesce("root", "set_id").alias("root"),
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        )
    )
    total = rows.count()
    placed = join_groups(rows.filter("set_id is not null"), known, "set_id", "copies", total).select("doc_id", "root", "n_links")
    placed = cut_lineage(placed)
    classes = placed.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    found = join_groups(placed, cut_lineage(classes), "root", "class_size", total)
    alone = rows.filter("set_id is null").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("class_size"), F.lit(0).cast("long").alias("n_links")
    )
    return found.select("doc_id", "class_id", "class_size", "n_links").unionByName(alone)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
