"""Erase users from every stored table that holds their personal data.

Parquet files cannot lose single rows, so a table that holds rows of the users is written
anew without them and takes the place of the old one, whose files go. Tables without such
rows are left alone, so asking again for the same users writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.operators.replicas import placed
from chorus.plans.catalog import Warehouse
from chorus.plans.etl import new_warehouse, run_etl
from chorus.plans.star import STAR_CTES_SQL
from chorus.session import cut_lineage
from chorus.sources.tables import listen_log, song_meta
from chorus.specs import SONGPLAY, STAGING_EVENTS, USERS

# Where users have rows: table, its user column, and the name of the count of removed rows.
PERSONAL = ((STAGING_EVENTS, "userId", "events_removed"), (USERS, "user_id", "user_rows_removed"), (SONGPLAY, "user_id", "plays_removed"))

CANCELLED = "Cancellation Confirmation"


def forget_users(wh: Warehouse, users: DataFrame) -> DataFrame:
    """Remove the users with the given ``user_id``; one row each with the rows removed per table."""
    report = cut_lineage(users.select("user_id").where("user_id is not null").distinct())
    gone = placed(report.withColumnRenamed("user_id", "_gone"))
    for spec, column, count in PERSONAL:
        wh.finish_replacing(spec)
        table = wh.table(spec)
        is_gone = F.col(column) == F.col("_gone")
        removed = table.join(gone, is_gone, "left_semi").groupBy(F.col(column).alias("user_id")).agg(F.count("*").alias(count))
        removed = cut_lineage(removed)
        if not removed.isEmpty():
            # Rows without a user match nobody; kept apart, they cannot gather under one key.
            named = table.where(F.col(column).isNotNull()).join(gone, is_gone, "left_anti")
            wh.replace_rows(named.union(table.where(F.col(column).isNull())), spec)
        report = report.join(removed, "user_id", "left").fillna(0, [count])
    return cut_lineage(report)


FORGET_USERS_SQL = STAR_CTES_SQL + """,
gone AS (SELECT DISTINCT CAST(userId AS INTEGER) AS user_id FROM listen_log WHERE page = 'Cancellation Confirmation' AND userId <> '')
SELECT user_id, (SELECT count(*) FROM staging_events e WHERE e.userId = g.user_id) AS events_removed,
       (SELECT count(*) FROM users u WHERE u.user_id = g.user_id) AS user_rows_removed,
       (SELECT count(*) FROM fact f WHERE f.user_id = g.user_id) AS plays_removed
FROM gone g
"""


def cancelled_users(log: DataFrame) -> DataFrame:
    """user_id of everyone whose account was closed."""
    return log.where((F.col("page") == CANCELLED) & (F.col("userId") != "")).select(F.col("userId").cast("int").alias("user_id"))


def forget_cancelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all tables, then forget everyone who cancelled; what was removed for each."""
    wh = new_warehouse(spark, "forget-users")
    log = listen_log(spark, data_dir)
    run_etl(wh, log, song_meta(spark, data_dir))
    return forget_users(wh, cancelled_users(log))
