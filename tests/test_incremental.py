"""Incremental loads, merges, histories and sessions against the same results stated in SQL."""

from __future__ import annotations

import pytest
from comparison import data_dir
from chorus.sources.tables import listen_log


def test_sessions_with_tiny_buckets_match(spark):
    """Bucket width only changes how work is split, never the windows."""
    from pyspark.sql import functions as F

    from chorus.operators import analytics, sequence
    from chorus.sources.tables import listen_log

    folder = data_dir("sf0.01")
    known = analytics.known_user_records(listen_log(spark, folder))
    rows = known.select("user_id", "ts", (F.col("page") == "NextSong").alias("_play"))
    wide = sequence.gap_sessions(rows, "user_id", "ts", bucket_ms=10**12)
    narrow = sequence.gap_sessions(rows, "user_id", "ts", bucket_ms=60_000)
    a = sorted(wide.select("user_id", "ts", "session_start").collect())
    b = sorted(narrow.select("user_id", "ts", "session_start").collect())
    assert a == b
