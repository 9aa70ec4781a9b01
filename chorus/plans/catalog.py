"""A warehouse of Parquet catalog tables driven by the table specs.

``Warehouse`` owns one database whose files live under a folder the caller
chooses. It creates and drops the seven tables, and appends rows with the
insert rules of the warehouse:

* columns are selected in the table's order and converted to its types;
* a null in a required column fails the whole insert, which then adds no
  files, because the check runs inside the write job and an aborted job
  commits nothing;
* layout hints become storage layout: the fact is bucketed by ``song_id``,
  in one or more files a bucket, each sorted by ``start_time``; ``users`` and ``time``
  are range-partitioned and sorted by their keys, so Parquet min/max
  statistics let range filters skip files.
"""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.functions.coerce import coerce_to_schema
from chorus.operators.quality import enforce_not_null
from chorus.specs import ALL_TABLES, DROP_ORDER, TableSpec


# Parquet tables drop NOT NULL, so the rule is stored as the column's comment.
REQUIRED = "required"

COLUMNS_SCHEMA = (
    "table_name STRING, ordinal INT, column_name STRING, data_type STRING, is_required BOOLEAN, row_count BIGINT"
)


def _ident(name: str) -> str:
    return f"`{name}`"


def _safe_db_name(name: str) -> str:
    return re.sub(r"[^a-zA-Z0-9_]", "_", name).lower()


class Warehouse:
    """One database of staging and star tables stored under ``location``."""

    def __init__(self, spark: SparkSession, location: str, database: str, buckets: int | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = _safe_db_name(database)
        # By default the fact gets as many buckets as the session has shuffle
        # partitions, so bucket files grow with the cluster rather than the data.
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_ident(self.database)} LOCATION '{self.location}'"
        )

    def qualified(self, spec: TableSpec | str) -> str:
        name = spec if isinstance(spec, str) else spec.name
        return f"{_ident(self.database)}.{_ident(name)}"

    # DDL -----------------------------------------------------------------

    def create_table(self, spec: TableSpec) -> None:
        """``CREATE TABLE IF NOT EXISTS`` with the spec's columns and layout."""
        rule = {c: f" COMMENT '{REQUIRED}'" for c in spec.required}
        cols = ", ".join(f"{_ident(c)} {t.simpleString()}{rule.get(c, '')}" for c, t in spec.columns)
        layout = ""
        if spec.bucket_by:
            layout = f" CLUSTERED BY ({', '.join(spec.bucket_by)})"
            if spec.sort_by:
                layout += f" SORTED BY ({', '.join(spec.sort_by)})"
            layout += f" INTO {self.buckets} BUCKETS"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(spec)} ({cols}) USING parquet{layout}")

    def drop_table(self, spec: TableSpec) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(spec)}")

    def reset_schema(self) -> None:
        """Drop all seven tables, the fact before its dimensions, then recreate them empty."""
        for spec in DROP_ORDER:
            self.drop_table(spec)
        for spec in ALL_TABLES:
            self.create_table(spec)

    def ensure_schema(self) -> None:
        for spec in ALL_TABLES:
            self.create_table(spec)

    def columns(self, specs=ALL_TABLES) -> DataFrame:
        """One row per column of the stored tables, as the catalogue has them, with the table's row count."""
        rows = []
        for spec in specs:
            n = self.count(spec)
            listed = self.spark.catalog.listColumns(self.qualified(spec))
            rows += [(spec.name, i, c.name, c.dataType, c.description == REQUIRED, n) for i, c in enumerate(listed, 1)]
        return self.spark.createDataFrame(rows, COLUMNS_SCHEMA)

    # Reads ---------------------------------------------------------------

    def table(self, spec: TableSpec | str) -> DataFrame:
        return self.spark.table(self.qualified(spec))

    def count(self, spec: TableSpec | str) -> int:
        return self.table(spec).count()

    def max_value(self, spec: TableSpec, column: str) -> int | None:
        return self.table(spec).agg(F.max(column)).first()[0]

    # Writes --------------------------------------------------------------

    def prepare(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        """Rows converted, checked and laid out for ``spec``."""
        rows = coerce_to_schema(df, spec)
        if spec.required:
            rows = enforce_not_null(rows, spec.required, spec.name)
        if spec.bucket_by:
            # Same hash as the table's buckets. Spark splits an oversized bucket over several
            # tasks, so one very popular song is written in parallel, and sorts each file itself.
            rows = rows.hint("rebalance", self.buckets, *spec.bucket_by)
        elif spec.sort_by:
            rows = rows.repartitionByRange(*spec.sort_by).sortWithinPartitions(*spec.sort_by)
        return rows

    def insert_append(self, df: DataFrame, spec: TableSpec) -> None:
        """Append ``df`` to the table, all or nothing."""
        self.prepare(df, spec).write.insertInto(self.qualified(spec))

    def replace_rows(self, df: DataFrame, spec: TableSpec) -> None:
        """Make ``df`` the table's only rows; it may read the table itself.

        The rows are written to a table beside it, which takes its name once complete.
        """
        beside = self._beside(spec)
        self.drop_table(beside)
        self.create_table(beside)
        self.insert_append(df, beside)
        self.drop_table(spec)
        self.finish_replacing(spec)

    def finish_replacing(self, spec: TableSpec) -> None:
        """Give a complete replacement its name, if a run stopped after it had dropped the old table."""
        beside = self._beside(spec)
        exists = lambda s: self.spark.catalog.tableExists(self.qualified(s))
        if exists(beside) and not exists(spec):
            self.spark.sql(f"ALTER TABLE {self.qualified(beside)} RENAME TO {self.qualified(spec)}")

    def _beside(self, spec: TableSpec) -> TableSpec:
        return replace(spec, name=f"{spec.name}__next")
