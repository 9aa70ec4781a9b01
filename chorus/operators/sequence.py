"""Ordered scans per key that stay parallel when one key holds a third of the rows.

A window partitioned by user alone sends each user's records to one task, so
the heaviest user sets the run time of the whole job. These scans partition
by (key, time bucket) instead: each bucket is scanned on its own, and the
only thing that crosses buckets is one summary row per (key, bucket), which
is scanned in a second, much smaller window.

* ``with_previous`` attaches the preceding row's values.
* ``next_times`` attaches the next greater time.
* ``carry_max`` attaches the running maximum of a column, inclusive of peers
  in the order; with increasing values this is "the latest marked value so
  far", which is how segment starts are propagated to the rows after them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.timeparts import epoch_ms_to_timestamp

HOUR_MS = 3_600_000
SESSION_GAP_MS = 1_800_000


def time_bucket(ts: Column, width_ms: int = HOUR_MS) -> Column:
    """Bucket number of an epoch-millisecond value; non-decreasing in ``ts``."""
    return F.floor(ts / F.lit(width_ms)).cast("long")


def _bucketed(df: DataFrame, bucket: Column | str) -> tuple[DataFrame, bool]:
    """``df`` with a ``_bucket`` column, and whether the caller already had one."""
    if isinstance(bucket, str):
        return df.withColumnRenamed(bucket, "_bucket"), True
    return df.withColumn("_bucket", bucket), False


def _unbucketed(df: DataFrame, bucket: Column | str, kept: bool) -> DataFrame:
    return df.withColumnRenamed("_bucket", bucket) if kept else df.drop("_bucket")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    bucket: Column | str,
    name: str = "prev",
) -> DataFrame:
    """Add struct ``name`` holding ``values`` of the preceding row in ``order`` within ``keys``.

    ``bucket`` must not decrease along ``order``. The first row of a bucket
    takes the last row of the nearest earlier bucket of the same key; the
    first row of a key gets null. Given the name of an existing bucket
    column, the result keeps it and stays partitioned by (keys, bucket), so
    a following scan over the same buckets needs no new shuffle.
    """
    keys = list(keys)
    order = list(order)
    row = F.struct(*[F.col(v).alias(v) for v in values])
    b, kept = _bucketed(df, bucket)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    b = b.withColumn("_lag", F.lag(row).over(in_bucket))

    last = b.groupBy(*keys, "_bucket").agg(
        F.max(F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], row.alias("v"))).alias("_last")
    )
    across = Window.partitionBy(*keys).orderBy("_bucket")
    carry = last.select(*keys, "_bucket", F.lag("_last.v").over(across).alias("_carry"))

    joined = b.join(carry, keys + ["_bucket"], "left")
    out = joined.withColumn(name, F.coalesce("_lag", "_carry")).drop("_lag", "_carry")
    return _unbucketed(out, bucket, kept)


def next_times(times: DataFrame, keys: Sequence[str], ts: str, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Add next_ts, the next greater ``ts`` of the same key, to rows with distinct (keys, ts); null for the last."""
    backwards = times.withColumn("_back", -F.col(ts)).withColumn("_later", F.struct(F.col(ts).alias("ts")))
    found = with_previous(backwards, keys, ["_back"], ["_later"], -time_bucket(F.col(ts), bucket_ms), "_next")
    return found.withColumn("next_ts", F.col("_next._later.ts")).drop("_back", "_later", "_next")


def carry_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    bucket: Column | str,
    name: str,
) -> DataFrame:
    """Add ``name``: the maximum of ``value`` over all rows at or before this one (peers included)."""
    keys = list(keys)
    b, kept = _bucketed(df, bucket)
    b = b.withColumn("_value", value)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    b = b.withColumn("_running", F.max("_value").over(in_bucket))

    per_bucket = b.groupBy(*keys, "_bucket").agg(F.max("_value").alias("_bucket_max"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(*keys, "_bucket", F.max("_bucket_max").over(earlier).alias("_before"))

    joined = b.join(before, keys + ["_bucket"], "left")
    out = joined.withColumn(name, F.greatest("_running", "_before")).drop("_value", "_running", "_before")
    return _unbucketed(out, bucket, kept)


def gap_sessions(
    records: DataFrame,
    key: str,
    ts: str,
    gap_ms: int = SESSION_GAP_MS,
    bucket_ms: int = HOUR_MS,
) -> DataFrame:
    """Tag each record with ``session_start``: the ts that opened its inactivity-gap session.

    A session opens at a key's first record and at every record more than
    ``gap_ms`` after the previous one; equal times share a session.
    """
    bucketed = records.withColumn("_hour", time_bucket(F.col(ts), bucket_ms))
    with_prev = with_previous(bucketed, [key], [ts], [ts], "_hour", name="_prev")
    opens = F.col("_prev").isNull() | ((F.col(ts) - F.col(f"_prev.{ts}")) > F.lit(gap_ms))
    marked = with_prev.withColumn("_open", F.when(opens, F.col(ts)))
    tagged = carry_max(marked, [key], [ts], F.col("_open"), "_hour", "session_start")
    return tagged.drop("_prev", "_open", "_hour")


def session_spans(known: DataFrame, gap_ms: int = SESSION_GAP_MS, is_play: Column | None = None) -> DataFrame:
    """Inactivity-gap windows in milliseconds: user_id, start_ms, end_ms, records, plays.

    ``known`` holds records with an integer ``user_id``, ``ts`` and ``page``.
    """
    play = is_play if is_play is not None else (F.col("page") == F.lit("NextSong"))
    rows = known.select("user_id", "ts", play.alias("_play"))
    tagged = gap_sessions(rows, "user_id", "ts", gap_ms)
    return tagged.groupBy("user_id", F.col("session_start").alias("start_ms")).agg(
        F.max("ts").alias("end_ms"),
        F.count(F.lit(1)).alias("records"),
        F.count_if("_play").alias("plays"),
    )


def merge_spans(spans: DataFrame, gap_ms: int = SESSION_GAP_MS, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Join each user's spans whose gap is at most ``gap_ms``; the same columns as ``session_spans``.

    More records only ever shorten gaps, so the spans of separate parts of a log
    merge into the windows of the whole log, in whatever order the parts came.
    """
    order = ["start_ms", "end_ms"]
    rows = spans.withColumn("_hour", time_bucket(F.col("start_ms"), bucket_ms))
    rows = carry_max(rows, ["user_id"], order, F.col("end_ms"), "_hour", "_reach")
    rows = with_previous(rows, ["user_id"], order, ["_reach"], "_hour", name="_prev")
    opens = F.col("_prev").isNull() | ((F.col("start_ms") - F.col("_prev._reach")) > F.lit(gap_ms))
    marked = rows.withColumn("_open", F.when(opens, F.col("start_ms")))
    tagged = carry_max(marked, ["user_id"], order, F.col("_open"), "_hour", "_start")
    return tagged.groupBy("user_id", F.col("_start").alias("start_ms")).agg(
        F.max("end_ms").alias("end_ms"), F.sum("records").alias("records"), F.sum("plays").alias("plays")
    )


def span_times(spans: DataFrame) -> DataFrame:
    """Session spans with timestamps: user_id, window_start, window_end, records, plays."""
    return spans.select(
        "user_id",
        epoch_ms_to_timestamp("start_ms").alias("window_start"),
        epoch_ms_to_timestamp("end_ms").alias("window_end"),
        "records",
        "plays",
    )


def user_session_windows(known: DataFrame, gap_ms: int = SESSION_GAP_MS, is_play: Column | None = None) -> DataFrame:
    """One row per inactivity-gap window of each user: span, records and plays."""
    return span_times(session_spans(known, gap_ms, is_play))


def level_periods(known: DataFrame, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Maximal runs of one subscription level per user, ordered by (ts, level).

    Output: ``user_id, level, valid_from, valid_to, is_current, records``.
    The lead to the next period runs over periods, a handful per user.
    """
    rows = known.select("user_id", "ts", "level", time_bucket(F.col("ts"), bucket_ms).alias("_hour"))
    with_prev = with_previous(rows, ["user_id"], ["ts", "level"], ["level"], "_hour", name="_prev")
    opens = F.col("_prev").isNull() | (F.col("_prev.level") != F.col("level"))
    marked = with_prev.withColumn("_open", F.when(opens, F.struct("ts", "level")))
    tagged = carry_max(marked, ["user_id"], ["ts", "level"], F.col("_open"), "_hour", "_period")
    periods = tagged.groupBy("user_id", "_period").agg(F.count(F.lit(1)).alias("records"))
    nxt = Window.partitionBy("user_id").orderBy("_period")
    with_next = periods.withColumn("_next_ms", F.lead("_period.ts").over(nxt))
    return with_next.select(
        "user_id",
        F.col("_period.level").alias("level"),
        epoch_ms_to_timestamp("_period.ts").alias("valid_from"),
        epoch_ms_to_timestamp("_next_ms").alias("valid_to"),
        F.col("_next_ms").isNull().alias("is_current"),
        "records",
    )
