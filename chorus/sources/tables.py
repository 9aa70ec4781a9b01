"""Typed readers for the delivered tables.

Each reader passes an explicit schema, so nothing is inferred and a column
that changes type upstream fails loudly instead of silently becoming null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

LISTEN_LOG_SCHEMA = StructType(
    [
        StructField("artist", StringType()),
        StructField("auth", StringType()),
        StructField("firstName", StringType()),
        StructField("gender", StringType()),
        StructField("itemInSession", IntegerType()),
        StructField("lastName", StringType()),
        StructField("length", DoubleType()),
        StructField("level", StringType()),
        StructField("location", StringType()),
        StructField("method", StringType()),
        StructField("page", StringType()),
        StructField("registration", DoubleType()),
        StructField("sessionId", IntegerType()),
        StructField("song", StringType()),
        StructField("status", IntegerType()),
        StructField("ts", LongType()),
        StructField("userAgent", StringType()),
        StructField("userId", StringType()),
        StructField("log_file", StringType()),
    ]
)

SONG_META_SCHEMA = StructType(
    [
        StructField("song_id", StringType()),
        StructField("title", StringType()),
        StructField("duration", DoubleType()),
        StructField("year", IntegerType()),
        StructField("num_songs", IntegerType()),
        StructField("artist_id", StringType()),
        StructField("artist_latitude", DoubleType()),
        StructField("artist_longitude", DoubleType()),
        StructField("artist_location", StringType()),
        StructField("artist_name", StringType()),
    ]
)

LANDING_LINES_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("line_no", IntegerType()),
        StructField("body", StringType()),
    ]
)

LOG_JSONPATHS_SCHEMA = StructType(
    [
        StructField("ordinal", LongType()),
        StructField("jsonpath", StringType()),
    ]
)

SCHEMAS = {
    "listen_log": LISTEN_LOG_SCHEMA,
    "song_meta": SONG_META_SCHEMA,
    "landing_lines": LANDING_LINES_SCHEMA,
    "log_jsonpaths": LOG_JSONPATHS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one delivered table ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def listen_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listen_log")


def song_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_meta")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def log_jsonpaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_jsonpaths")
