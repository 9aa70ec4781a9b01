"""Each stage on its own: odd rows, clashing column names, an empty table."""

from __future__ import annotations

import pytest
from comparison import data_dir
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_keep_odd_rows_and_columns(spark, name, stage):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 40")
    # Made-up rows: a null and an empty text, a repeated row, and columns named as the stages' own.
    odd = docs.limit(1).select(*[F.lit(9_001).alias(c) if c == "doc_id" else F.lit(None).alias(c) if c == "text" else c for c in docs.columns])
    docs = docs.union(odd).union(odd).union(odd.withColumn("text", F.lit("")).withColumn("doc_id", F.lit(9_002)))
    docs = docs.withColumns({"ids": F.lit("x"), "score": F.lit(1), "text_bytes": F.lit(2), "digest": F.lit(3), "a.b": F.col("doc_id")})
    kept = stage(spark, docs, folder)
    if name == "token ids":
        assert sorted(kept.columns) == sorted(docs.columns) and dict(kept.dtypes)["ids"] == "binary"
        assert kept.count() == docs.count()
    else:
        assert kept.columns == docs.columns
    rows = kept.select("doc_id", F.col("`a.b`").alias("same")).collect()
    assert rows and all(r.doc_id == r.same for r in rows)
    assert stage(spark, docs.limit(0), folder).count() == 0
