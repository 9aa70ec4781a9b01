"""From raw documents to token ids, in five stages.

Every stage is a function of (spark, docs, data_dir) and returns a DataFrame, which
``run`` writes as Parquet and reads again for the next one. All but the last return
the columns that they were given. Documents with a null or empty text pass through
as empty texts, extra columns are kept whatever their names, and an empty table stays empty.

What a stage drops is found by a key of id and text, so rows that repeat an id with
another text are decided on their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm import bpe, decontamination, dedup, jaccard, quality
from chorus.llm.texts import columns_of, read_table
from chorus.session import cut_lineage, new_workspace

KEY = "__row_key"
REST = "__other_columns"
BROADCAST_KEYS = 2_000_000


def _key(text: str | Column = "text") -> Column:
    return F.xxhash64("doc_id", text)


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose key is not among the given ones, which are broadcast if few enough."""
    keys = cut_lineage(keys.select(KEY).distinct())
    return docs.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, KEY, "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit_documents(docs, read_table(spark, data_dir, "labels"))
    scored = quality.score_documents(docs, model, "__quality")
    return scored.filter(F.col("__quality") >= quality.GOOD).select(*columns_of(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the largest id of each group of equal texts, and once if its row repeats."""
    marked = cut_lineage(dedup.exact_duplicates(docs).withColumn(KEY, _key("digest")))
    keyed = docs.withColumn(KEY, _key(dedup.text_digest(F.col("text"))))
    repeated = marked.filter("kept").groupBy(KEY).count().filter("count > 1")
    once = keyed.join(repeated.select(KEY), KEY, "left_semi").dropDuplicates([KEY])
    rest = _without(keyed, marked.filter("not kept").select(KEY).union(repeated.select(KEY)))
    return rest.unionByName(once).select(*columns_of(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    keyed = docs.withColumn(KEY, _key())
    classes = jaccard.near_duplicates(keyed.select(F.col(KEY).alias("doc_id"), "text"))
    return _without(keyed, classes.filter("doc_id <> class_id").select(F.col("doc_id").alias(KEY))).select(*columns_of(docs))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that repeat a passage of a benchmark item."""
    keyed = docs.withColumn(KEY, _key())
    overlap = decontamination.benchmark_overlap(
        keyed.select(F.col(KEY).alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark")
    )
    return _without(keyed, overlap.filter("n_hit > 0").select(F.col("doc_id").alias(KEY))).select(*columns_of(docs))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ids, the packed token ids, in place of a column of that name; text is what they decode to."""
    ranks = bpe.read_ranks(bpe.tokenizer_file())
    rest = F.struct(*columns_of(docs, "text")).alias(REST)
    decoded = bpe.decode_documents(bpe.encode_documents(docs.select("text", rest), ranks), ranks)
    text = F.col("text_bytes").cast("string")
    given = [(text if c == "text" else F.col(REST).getField(c)).alias(c) for c in docs.columns if c != "ids"]
    return decoded.select(*given, "ids")


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; what each kept stays in the shared work folder."""
    folder = new_workspace(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
