"""Exact de-duplication on an index of live text digests.

The index is split into blocks by digest. A block has a cuckoo filter, which
tells most new digests from known ones in a few bytes each, and its stored keys:
the live digests with their number of documents and the document that stays. A
filter hit is checked against the stored keys, so a false alarm costs one lookup
and no document. A filter that overflows is rebuilt at twice the size from them.

Documents reach the index as (digest, slice) sums made before the shuffle, so a
text that fills a third of the corpus sends each block a few rows only.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm.texts import ascii_lower, join_groups, read_table
from chorus.session import cut_lineage

BLOCK_ROWS = 100_000
SLICES = 8
SLOTS = 4
MOVES = 200
STATE = "block int, digest string, live long, keep_id long, lost_keeper boolean, filter binary"


class CuckooFilter:
    """A set of digests as 16-bit fingerprints; each has two buckets of SLOTS places and can be removed."""

    def __init__(self, buckets: int = 64, data: bytes | None = None):
        self.places = array("H", data if data is not None else bytes(2 * SLOTS * buckets))
        self.mask = len(self.places) // SLOTS - 1

    def _home(self, digest: str) -> tuple[int, int]:
        bits = int(digest[-16:], 16)
        return (bits & 0xFFFF) or 1, (bits >> 16) & self.mask

    def _other(self, mark: int, bucket: int) -> int:
        return bucket ^ ((mark * 0x5BD1E995) & self.mask)

    def _find(self, mark: int, bucket: int) -> int:
        first = bucket * SLOTS
        for place in range(first, first + SLOTS):
            if self.places[place] == mark:
                return place
        return -1

    def __contains__(self, digest: str) -> bool:
        mark, bucket = self._home(digest)
        return self._find(mark, bucket) >= 0 or self._find(mark, self._other(mark, bucket)) >= 0

    def add(self, digest: str) -> bool:
        """False if no place was found; the filter then lacks one of its digests and must be rebuilt."""
        mark, bucket = self._home(digest)
        for turn in range(MOVES):
            for at in (bucket, self._other(mark, bucket)):
                if (free := self._find(0, at)) >= 0:
                    self.places[free] = mark
                    return True
            evicted = bucket * SLOTS + turn % SLOTS
            mark, self.places[evicted] = self.places[evicted], mark
            bucket = self._other(mark, bucket)
        return False

    def remove(self, digest: str) -> None:
        mark, bucket = self._home(digest)
        place = self._find(mark, bucket)
        self.places[place if place >= 0 else self._find(mark, self._other(mark, bucket))] = 0

    @classmethod
    def of(cls, digests, buckets: int) -> CuckooFilter:
        while True:
            made = cls(buckets)
            if all(made.add(d) for d in digests):
                return made
            buckets *= 2


@dataclass
class DigestIndex:
    """state: per block one row with its filter, and one row for each live digest."""

    state: DataFrame
    blocks: int

    @property
    def keys(self) -> DataFrame:
        return self.state.filter("digest is not null").select("digest", "live", "keep_id")


def text_digest(text: Column) -> Column:
    """SHA-256 of the text after lower-casing A-Z, as hex; a null text counts as empty."""
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))), 256)


def text_digests(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", text_digest(F.col("text")).alias("digest"))


def _fold(state: pa.Table, changes: pa.Table) -> Iterator[dict]:
    """Apply summed changes to one block: its state rows afterwards."""
    live: dict[str, list] = {}
    known = None
    for row in state.to_pylist():
        if row["digest"] is None:
            known = CuckooFilter(data=row["filter"])
        else:
            live[row["digest"]] = [row["live"], row["keep_id"], False]
    known = known or CuckooFilter()
    for row in changes.to_pylist():
        digest, count, top = row["digest"], row["live"], row["top_id"]
        stored = live.get(digest) if digest in known else None
        if stored is None:
            if count > 0:
                live[digest] = [count, top, False]
                if not known.add(digest):
                    known = CuckooFilter.of(live, 2 * (known.mask + 1))
            continue
        stored[0] += count
        if stored[0] <= 0:
            del live[digest]
            known.remove(digest)
        elif count > 0:
            stored[1] = top if stored[1] is None else max(stored[1], top if top is not None else stored[1])
        else:
            stored[2] |= top == stored[1]
    block = (changes if changes.num_rows else state)["block"][0].as_py()
    empty = dict.fromkeys(("digest", "live", "keep_id", "lost_keeper"))
    yield {"block": block, **empty, "filter": known.places.tobytes()}
    for digest, (count, keep, lost) in live.items():
        yield {"block": block, "digest": digest, "live": count, "keep_id": keep, "lost_keeper": lost, "filter": None}


ARROW_STATE = pa.schema(
    [("block", pa.int32()), ("digest", pa.string()), ("live", pa.int64()), ("keep_id", pa.int64()),
     ("lost_keeper", pa.bool_()), ("filter", pa.binary())]
)


def _changed(index: DigestIndex, digests: DataFrame, sign: int) -> DataFrame:
    block = F.pmod(F.conv(F.substring("digest", 1, 8), 16, 10).cast("long"), F.lit(index.blocks)).cast("int")
    changes = digests.groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).alias("slice")).agg(
        (F.count("*") * sign).alias("live"), F.max("doc_id").alias("top_id")
    )
    changes = changes.select(block.alias("block"), "digest", "live", "top_id")

    def fold(state: pa.Table, changes: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(list(_fold(state, changes)), schema=ARROW_STATE)

    both = index.state.groupBy("block").cogroup(changes.groupBy("block"))
    return cut_lineage(both.applyInArrow(fold, STATE))


def new_index(spark: SparkSession, expected_rows: int) -> DigestIndex:
    """An empty index whose blocks hold about BLOCK_ROWS digests each at the expected size."""
    return DigestIndex(spark.createDataFrame([], STATE), max(8, -(-expected_rows // BLOCK_ROWS)))


def insert(index: DigestIndex, digests: DataFrame) -> DigestIndex:
    """The index with more documents (doc_id, digest)."""
    return DigestIndex(_changed(index, digests, 1), index.blocks)


def delete(index: DigestIndex, digests: DataFrame, remaining: DataFrame) -> DigestIndex:
    """The index without the given documents, which it must hold.

    remaining: doc_id and digest of the documents that are left. They are read only
    for groups whose staying document was deleted, to name the next one.
    """
    state = _changed(index, digests, -1)
    orphans = state.filter("lost_keeper").select("digest")
    heirs = remaining.join(orphans, "digest", "left_semi").groupBy("digest").agg(F.max("doc_id").alias("heir"))
    renamed = state.join(heirs, "digest", "left").withColumn("keep_id", F.coalesce("heir", "keep_id"))
    return DigestIndex(cut_lineage(renamed.select(*state.columns)), index.blocks)


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, digest, keep_id, group_size, kept.

    documents: doc_id (integer), text; other columns are ignored. Texts are equal
    when identical after lower-casing A-Z; null counts as empty. The largest doc_id
    of a group stays. Rows that repeat an id and its text all count in group_size and
    share the mark; a null id stays only in a group without any other.
    """
    digests = cut_lineage(text_digests(documents))
    total = digests.count()
    index = insert(new_index(documents.sparkSession, total), digests)
    marked = join_groups(digests, index.keys, "digest", "live", total)
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return marked.select("doc_id", "digest", "keep_id", F.col("live").alias("group_size"), kept.alias("kept"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    found = exact_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


DUPLICATE_DOCUMENTS_SQL = """
WITH digests AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM digests WINDOW same AS (PARTITION BY text_sha256)
"""
