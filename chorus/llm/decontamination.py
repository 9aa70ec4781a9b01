"""Benchmark decontamination: which documents repeat passages of evaluation items.

A prefix-filtered set join finds them. Every item is cut into windows of
``WINDOW`` consecutive words (a shorter item is one window), and every window
is the set of its shingles of ``SHINGLE`` words. A document that holds a window
holds all of its shingles, so one of them is enough as the necessary prefix:
the one that is rarest among the documents. Documents are joined on these
prefixes only, the shingle's position bounds where the window can lie, and the
words there are compared with the window's, so no hit rests on a hash.

Everything is DataFrame functions. Document text never moves: it meets tables
made from the benchmark alone, broadcast in blocks of at most
``BROADCAST_ROWS`` rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chorus.llm.texts import ascii_lower, read_table
from chorus.session import cut_lineage

WINDOW = 10
SHINGLE = 5
BROADCAST_ROWS = 500_000
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The text's words: runs of digits, a-z and non-ASCII characters, after lower-casing A-Z."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def _shingles(tokens: str, at: Column, sizes: list[int]) -> Column:
    """Hashes of the shingles that start at a position, one for each size in use."""
    return F.array(*[F.xxhash64(F.lit(k), *[F.get(F.col(tokens), at + i) for i in range(k)]) for k in sizes])


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every item's distinct windows: item_id (as text) and tokens."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("w") - window, F.lit(0)))
    cut = items.filter(F.size("w") > 0).select("item_id", "w", F.explode(starts).alias("start"))
    return cut.select("item_id", F.slice("w", F.col("start") + 1, window).alias("tokens")).distinct()


def _window_shingles(windows: DataFrame, sizes: list[int], shingle: int) -> DataFrame:
    """All shingles of the distinct windows: tokens, offset, shingle."""
    size = F.least(F.size("tokens"), F.lit(shingle))
    spots = windows.select("tokens").distinct().select(
        "tokens", F.explode(F.sequence(F.lit(0), F.size("tokens") - size)).alias("offset")
    )
    of_size = F.get(_shingles("tokens", F.col("offset"), sizes), F.array_position(F.array(*map(F.lit, sizes)), size).cast("int") - 1)
    return spots.select("tokens", "offset", of_size.alias("shingle"))


def _rarest(docs: DataFrame, parts: DataFrame, sizes: list[int]) -> DataFrame:
    """One necessary prefix per window: its shingle that the documents hold least often.

    A window with a shingle that no document holds occurs nowhere and is left out.
    """
    wanted = cut_lineage(parts.select("shingle").distinct())
    places = F.when(F.size("w") > 0, F.sequence(F.lit(0), F.size("w") - 1))
    held = docs.select("w", F.explode(places).alias("at")).select(
        F.explode(_shingles("w", F.col("at"), sizes)).alias("shingle")
    )
    small = wanted.count() <= BROADCAST_ROWS
    counts = held.join(F.broadcast(wanted) if small else wanted, "shingle", "left_semi").groupBy("shingle").agg(
        F.count("*").alias("n")
    )
    rank = Window.partitionBy("tokens").orderBy(F.coalesce("n", F.lit(0)), "shingle", "offset")
    ranked = parts.join(counts, "shingle", "left").withColumn("rank", F.row_number().over(rank))
    return ranked.filter("rank = 1 and n > 0").select("shingle", "offset", "tokens")


def benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, shingle: int = SHINGLE
) -> DataFrame:
    """One row per document with the extent of its overlap with the benchmark.

    documents: doc_id, text. benchmark: item_id, text. Other columns are ignored.
    Returns doc_id, n_words, n_hit (words inside an occurrence of a window),
    items (ids, as sorted text, of the items with an occurring window).

    Null and empty texts have no words and no hits; an item without words has no
    window; items that share a window are all named. Every row of ``documents``
    gives one row, also if ids or whole rows repeat or are null.
    """
    windows = cut_lineage(item_windows(benchmark, window))
    sizes = sorted(r[0] for r in windows.select(F.least(F.size("tokens"), F.lit(shingle))).distinct().collect())
    docs = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("w"))
    if sizes:
        prefixes = cut_lineage(_rarest(docs, _window_shingles(windows, sizes, shingle), sizes))
        blocks = -(-prefixes.count() // BROADCAST_ROWS)
    else:
        blocks = 0

    # Position -1 stands for the document itself, which so keeps a row without any hit.
    none = F.lit(None)
    rows = [docs.select("doc_id", "text_hash", F.size("w").alias("n_words"), none.cast("int").alias("start"), none.cast("array<string>").alias("tokens"))] if not blocks else []
    for block in range(blocks):
        first = -1 if block == 0 else 0
        places = F.when(F.size("w") > first, F.sequence(F.lit(first), F.size("w") - 1))
        spots = docs.select("doc_id", "text_hash", "w", F.explode(places).alias("at"))
        at = F.when(F.col("at") < 0, F.array(none.cast("long"))).otherwise(_shingles("w", F.col("at"), sizes))
        spots = spots.select("*", F.explode(at).alias("shingle"))
        part = prefixes.filter(F.pmod("shingle", F.lit(blocks)) == block)
        start = F.col("at") - F.col("offset")
        fits = (start >= 0) & (start + F.size("tokens") <= F.size("w"))
        same = F.slice("w", F.greatest(start, F.lit(0)) + 1, F.size("tokens")) == F.col("tokens")
        rows.append(
            spots.join(F.broadcast(part), "shingle", "left")
            .filter((F.col("at") < 0) | (fits & same))
            .select("doc_id", "text_hash", F.size("w").alias("n_words"), start.alias("start"), "tokens")
        )
    # A document's own row matches no window; a key of its own keeps such rows from meeting in one task.
    own = F.array(F.concat(F.lit(" "), F.xxhash64("doc_id", "text_hash").cast("string")))
    hits = reduce(DataFrame.unionAll, rows).withColumn("tokens", F.coalesce("tokens", own)).join(windows, "tokens", "left")

    span = F.struct("start", (F.col("start") + F.size("tokens")).alias("end"))
    grouped = hits.groupBy("doc_id", "text_hash").agg(
        F.first("n_words").cast("long").alias("n_words"),
        F.count_if(F.col("start").isNull()).cast("int").alias("copies"),
        F.array_sort(F.collect_set(F.when(F.col("start").isNotNull(), span))).alias("spans"),
        F.array_sort(F.collect_set("item_id")).alias("items"),
    )
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(
        "spans",
        nothing,
        lambda seen, s: F.struct(
            F.greatest(seen["end"], s["end"]).alias("end"),
            (seen["n"] + F.greatest(s["end"] - F.greatest(s["start"], seen["end"]), F.lit(0))).alias("n"),
        ),
        lambda seen: seen["n"],
    )
    each = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return grouped.select("doc_id", "n_words", covered.alias("n_hit"), "items", each.alias("copy")).drop("copy")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of all documents with the benchmark, the items given as count and digest."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
