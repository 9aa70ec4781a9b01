"""Mixing sources to target weights, with whole documents repeated or left out.

Each source gets a budget of words. What a source cannot give, even when each of its
documents is taken as often as allowed, goes to the other sources by weight.

A budget of 1.4 times a source's words takes all its documents once and some twice.
Which ones, a threshold on a hash of the document says: those below it are taken once
more. So budgets are nested: a greater one takes what a smaller one takes, and more.

The threshold is found by histograms. Words are summed by source and leading hash
digit, running sums show the digit at which the budget ends, and only documents with
that digit are looked into, by their next digit. No document is sorted, and the last
step is a filter on the hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chorus.llm.texts import join_groups, only, read_table
from chorus.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS = 60
DIGIT_BITS = 12
SHARE = 1.5
MOST = 2.0
WEIGHTS = (3, 1, 2)


def _source_key(source: Column) -> Column:
    """The source as text that is never null, so that null is a source like any other."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(sources: DataFrame, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Add target, the words to take from each source, to rows of key, weight and source_size.

    Targets sum to ``share`` times all words and are in proportion to the weights, but
    none exceeds ``most`` times its source's size. Sources are filled up in the order in
    which they reach that limit: the level at which the rest share what is left is the
    first that the next source does not reach. The window runs over one row per source.
    """
    limit = F.col("source_size") * F.lit(most)
    ratio = F.when(F.col("weight") > 0, limit / F.col("weight"))
    order = Window.orderBy("ratio", "key")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    budget = F.lit(share) * F.sum("source_size").over(Window.partitionBy())
    levels = sources.withColumn("ratio", ratio).filter("ratio is not null").withColumn(
        "level", (budget - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    )
    level = levels.filter("ratio > level").agg(F.min_by("level", F.struct("ratio", "key")).alias("level"))
    target = F.when(F.col("weight") > 0, F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit)))
    return sources.join(F.broadcast(level)).withColumn("target", F.coalesce(target, F.lit(0.0))).drop("level")


def hash_thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """key, threshold: the documents of a source whose hash is below it have about ``need`` words.

    sized: key, hash (0 to 2^60), size. budgets: key and need, over 0 and under the source's size.
    The document at which the budget ends is taken if that comes nearer to it. A level
    looks at the documents of one digit per source, so each has 1/4096 of the rows before.
    """
    found, rows, shift = None, sized, HASH_BITS
    while True:
        shift -= DIGIT_BITS
        cell = F.shiftright("hash", shift).alias("cell")
        sums = rows.groupBy("key", cell).agg(F.sum("size").alias("words"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        upto = F.sum("words").over(Window.partitionBy("key").orderBy("cell"))
        reached = sums.join(budgets, "key").withColumn("rest", F.col("need") - upto + F.col("words"))
        edges = cut_lineage(reached.filter("rest >= 0 and rest < words"))
        nearest = F.col("low") + F.when(F.col("rest") * 2 >= F.col("words"), 1).otherwise(0)
        settled = edges.filter("low = high").select("key", nearest.alias("threshold"))
        found = settled if found is None else found.union(settled)
        edges = edges.filter("low < high")
        if edges.isEmpty():
            return found
        at = F.struct("key", cell)
        rows = cut_lineage(only(rows.withColumn("at", at), edges.select(F.struct("key", "cell").alias("at")), "at").drop("at"))
        budgets = edges.select("key", F.col("rest").alias("need"))


def mix_documents(documents: DataFrame, weights: DataFrame, share: float = SHARE, most: float = MOST) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, copies, taken.

    documents: doc_id, text, source; other columns are ignored. weights: source, weight;
    a source without a weight is left out of the mix. size is the text's number of words
    (null: none), copies how often the mix takes the document and taken the words that
    this gives. A source's sum of taken differs from its target by at most half the size
    of one document, or of one group of rows that are equal in doc_id and text, since
    these share a hash. Null is a source of its own. An empty table gives an empty result.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)
    sized = cut_lineage(documents.select("doc_id", "source", _source_key(F.col("source")).alias("key"), size.alias("size"), place.alias("hash")))
    given = weights.groupBy(_source_key(F.col("source")).alias("key")).agg(F.max("weight").alias("weight"))
    sizes = sized.groupBy("key").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows")).join(given, "key", "left")
    sources = cut_lineage(source_targets(sizes, share, most))

    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    budgets = sources.withColumn("whole", whole).withColumn("need", F.col("target") - F.col("whole") * F.col("source_size"))
    thresholds = hash_thresholds(sized, budgets.filter("need > 0").select("key", "need"))
    plan = cut_lineage(budgets.join(thresholds, "key", "left").drop("need", "weight"))

    total = plan.agg(F.coalesce(F.sum("n_rows"), F.lit(0))).first()[0]
    copies = F.col("whole") + F.when(F.col("hash") < F.col("threshold"), 1).otherwise(0)
    mixed = join_groups(sized, plan, "key", "n_rows", total).withColumn("copies", copies)
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def cyclic_weights(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """source, weight: the sources in code-point order, null last, take the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    each = F.element_at(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))) + 1)
    return documents.select("source").distinct().select("source", each.alias("weight"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the words that a mix of one and a half times the corpus takes from each."""
    documents = read_table(spark, data_dir, "documents")
    mixed = mix_documents(documents, cyclic_weights(documents))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
