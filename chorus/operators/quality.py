"""Constraint checks and audits.

The warehouse enforces ``not null`` but treats primary and foreign keys as
information only. ``enforce_not_null`` fails the whole job from inside the
plan, so a failed insert writes nothing; the audits report key problems
without rejecting any row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from chorus.functions.text import TEXT_BYTE_LIMIT

NOT_NULL_MARKER = "NOT_NULL_VIOLATION"


def _required(c: str, table: str) -> Column:
    msg = f"{NOT_NULL_MARKER}: {table}.{c} would be null"
    return F.when(F.col(c).isNull(), F.raise_error(F.lit(msg))).otherwise(F.col(c)).alias(c)


def enforce_not_null(df: DataFrame, columns: Iterable[str], table: str) -> DataFrame:
    """Fail the job that evaluates ``df`` as soon as a required column is null."""
    required = set(columns)
    return df.select([_required(c, table) if c in required else F.col(c) for c in df.columns])


def key_text(c: Column) -> Column:
    """A key value as text; integers print as plain decimal digits."""
    return c.cast("string")


def audit_primary_key(df: DataFrame, keys: Sequence[str], table: str) -> DataFrame:
    """Key values held by more than one row: ``table_name, key_value, n_rows``.

    A plain aggregation: partial counts are combined map-side, so a hot key
    costs one row per partition in the shuffle.
    """
    key = key_text(F.col(keys[0])) if len(keys) == 1 else F.to_json(F.struct(*keys))
    return (
        df.groupBy(key.alias("key_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(F.lit(table).alias("table_name"), "key_value", "n_rows")
    )


def audit_foreign_key(
    child: DataFrame, parent: DataFrame, child_col: Column, parent_col: str, reference: str
) -> DataFrame:
    """Child values with no parent row: ``reference, value, n_rows``."""
    parent_keys = parent.select(F.col(parent_col).alias("_parent_key")).distinct()
    # Counted before the join, so that a key with many rows is one row there.
    values = child.select(child_col.alias("_child_key")).where(F.col("_child_key").isNotNull())
    counts = values.groupBy("_child_key").agg(F.count(F.lit(1)).alias("n_rows"))
    orphans = counts.join(parent_keys, F.col("_child_key") == F.col("_parent_key"), "left_anti")
    return orphans.select(
        F.lit(reference).alias("reference"),
        key_text(F.col("_child_key")).alias("value"),
        "n_rows",
    )


def unpivot_single_row(row_df: DataFrame, names: Sequence[str], value_cols: Sequence[str], id_col: str) -> DataFrame:
    """Turn a one-row aggregate ``<name>__<stat>`` into one row per name."""
    structs = [
        F.struct(F.lit(n).alias(id_col), *[F.col(f"{n}__{v}").alias(v) for v in value_cols])
        for n in names
    ]
    return row_df.select(F.inline(F.array(*structs)))


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where each column is null, in one pass: ``column_name, null_rows``."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"{c}__null_rows") for c in columns])
    return unpivot_single_row(agg, columns, ["null_rows"], "column_name")


def long_text(df: DataFrame, limit: int = TEXT_BYTE_LIMIT) -> DataFrame:
    """String columns holding a value over ``limit`` UTF-8 bytes, in one pass.

    Output: ``column_name, n_values, max_bytes`` for columns with at least one.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    aggs = []
    for c in text_cols:
        n = F.octet_length(F.col(c))
        aggs += [
            F.count_if(n > F.lit(limit)).alias(f"{c}__n_values"),
            F.max(n).cast("int").alias(f"{c}__max_bytes"),
        ]
    out = unpivot_single_row(df.agg(*aggs), text_cols, ["n_values", "max_bytes"], "column_name")
    return out.where(F.col("n_values") > 0)


def _canonical_text(field) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        # -0.0 equals 0.0 as a number; give both one spelling before comparing as text.
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: ``rows, nulls, empties, distinct_values``.

    Counts come from one aggregate. Distinct values are counted after
    unpivoting to ``(column, value)``: the map-side partial aggregate removes
    repeats before the shuffle, so low-cardinality columns cost almost
    nothing and no column needs its own pass.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"{f.name}__nulls"))
        empty = F.count_if(c == F.lit("")) if isinstance(f.dataType, StringType) else F.lit(0).cast("long")
        aggs.append(empty.alias(f"{f.name}__empties"))
    per_column = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col("_rows").alias("rows"),
            F.col(f"{f.name}__nulls").alias("nulls"),
            F.col(f"{f.name}__empties").alias("empties"),
        )
        for f in fields
    ]
    counts = df.agg(*aggs).select(F.inline(F.array(*per_column)))

    pairs = df.select(
        F.inline(F.array(*[F.struct(F.lit(f.name).alias("column_name"), _canonical_text(f).alias("v")) for f in fields]))
    ).where(F.col("v").isNotNull())
    distinct = pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))

    return (
        counts.join(distinct, "column_name", "left")
        .select(
            "column_name",
            "rows",
            "nulls",
            "empties",
            F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        )
    )
