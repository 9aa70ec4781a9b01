"""Type coercion on load and on insert.

Strings headed for a numeric column first turn ``''`` into null and are then
cast with ANSI semantics, so real conversion errors still fail the job; a bare
``try_cast`` would hide them. Doubles headed for ``decimal(18,0)`` round half
away from zero, which is how the decimal cast rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from chorus.specs import TableSpec


def to_type(c: Column, source: DataType, target: DataType) -> Column:
    """Convert one column to ``target`` the way the warehouse's insert does."""
    if isinstance(source, StringType) and isinstance(target, NumericType):
        return F.nullif(c, F.lit("")).cast(target)
    if source == target:
        return c
    return c.cast(target)


def coerce_to_schema(df: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select ``spec``'s columns in order, converted to their declared types.

    ``insertInto`` matches by position, so selecting in spec order right
    before a write is what keeps a join's reordered columns from landing in
    the wrong place. Columns named in ``keep`` follow unchanged.
    """
    source = {f.name: f.dataType for f in df.schema.fields}
    converted = [to_type(F.col(name), source[name], t).alias(name) for name, t in spec.columns]
    return df.select(*converted, *keep)


def user_id_int(user_id: Column) -> Column:
    """The log writes user numbers as text and ``''`` for logged-out records."""
    return F.nullif(user_id, F.lit("")).cast("int")


def whole_number(c: Column) -> Column:
    """Round half away from zero to ``decimal(18,0)``."""
    return c.cast("decimal(18,0)")
