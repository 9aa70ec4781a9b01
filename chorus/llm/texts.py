"""Small helpers that the corpus operators share."""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

HOT_SHARE = 5_000
SLICE_ROWS = 1_000
BROADCAST_KEYS = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else.

    ``lower`` does the same on texts without multi-byte characters and is much
    faster, so only the other texts are translated letter by letter.
    """
    plain = F.octet_length(text) == F.char_length(text)
    letters = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(plain, F.lower(text)).otherwise(letters)


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold, 0 to folds - 1, from the CRC-32 of its id as text; a null id has fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def columns_of(rows: DataFrame, *left_out: str) -> list[Column]:
    """The columns of a table, whatever characters their names have."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in rows.columns if name not in left_out]


def small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A DataFrame of a few rows that the driver holds, as a literal in the plan."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Join rows with the one row that describes their group, also when a few groups hold most rows.

    Groups with over one row in ``HOT_SHARE`` of the total number at most ``HOT_SHARE``,
    so they are broadcast; the others are small and meet their rows in a shuffle.
    """
    is_hot = F.col(size) * HOT_SHARE > total
    hot = F.broadcast(groups.filter(is_hot))
    rest = rows.join(hot.select(key), key, "left_anti")
    return rows.join(hot, key).unionByName(rest.join(groups.filter(~is_hot), key))


def only(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose key is among the given ones, which should be materialised.

    Up to BROADCAST_KEYS keys are broadcast, so that the rows stay in place.
    """
    keys = keys.select(key).distinct()
    return rows.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, key, "left_semi")


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows with the highest n, at most so many: all above a threshold, without a sort."""
    level = F.floor(F.log2("n") * 64)
    sizes = sorted(((r["level"], r["count"]) for r in counts.groupBy(level.alias("level")).count().collect()), reverse=True)
    lowest = None
    for step, size in sizes:
        most -= size
        if most < 0:
            break
        lowest = step
    return counts.filter(level >= lowest if lowest is not None else F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """text and label of about ``rows`` labelled documents, or all if there are fewer.

    The choice is the same on every run. The chosen ids are few enough to be broadcast,
    so no text is shuffled.
    """
    known = labels.filter(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "label")


def add_columns(rows: DataFrame, source: str, added: str, compute: Callable[[list], Iterable[Sequence]], keep: bool = False) -> DataFrame:
    """Rows with new columns that Python computes from ``source``, which goes unless kept.

    ``compute`` gets the values of up to SLICE_ROWS rows and returns one list per column
    of ``added`` (a schema as text). All other columns pass through unchanged, nulls included.
    """
    kept = rows if keep else rows.drop(source)
    columns = StructType.fromDDL(added)
    kinds = [to_arrow_type(c.dataType) for c in columns]
    order = kept.columns
    at = order.index(source) if keep else len(order)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(first, SLICE_ROWS)
                values = compute(part.column(at).to_pylist())
                new = [pa.array(v, kind) for v, kind in zip(values, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(order)], *new], [*order, *columns.names])
        # The worker lives on for later stages, beside the memory that they need.
        pa.default_memory_pool().release_unused()

    given = rows if keep else rows.select(*columns_of(kept), source)
    # Spark looks these columns up by name, which fails for names with dots.
    given = given.toDF(*[f"c{i}" for i in range(len(given.columns))])
    return given.mapInArrow(each, StructType([*kept.schema.fields, *columns.fields]))
