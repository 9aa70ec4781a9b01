"""Structured Streaming jobs over newly landed log files.

Every job reads a folder of Parquet files as a file stream and writes with a
checkpoint location under the shared work root, so a stopped job restarts
from its saved progress. Sinks are exactly-once in one of two ways:

* the built-in Parquet file sink, whose commit log records each batch; or
* ``foreachBatch`` writing each batch into its own ``batch_id=<n>`` folder
  in overwrite mode, so a batch replayed after a failure replaces its own
  output instead of adding a second copy.

``run_to_end`` drives a job over everything available now and stops, which
is how a scheduled incremental run (or a test) uses these jobs; the same
functions run continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from chorus.functions.timeparts import epoch_ms_to_timestamp, utc_date
from chorus.operators import sequence
from chorus.operators import star as star_ops
from chorus.operators.analytics import known_user_records
from chorus.operators.replicas import placed
from chorus.operators.sequence import SESSION_GAP_MS
from chorus.session import cut_lineage
from chorus.sources import json_records as jr
from chorus.sources.staging import staging_events_from_log
from chorus.sources.tables import LANDING_LINES_SCHEMA, LISTEN_LOG_SCHEMA
from chorus.specs import SONGPLAY, STAGING_EVENTS



def _is_play():
    return F.col("page") == F.lit(star_ops.PLAY_PAGE)



# Sources ---------------------------------------------------------------------------


def log_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Log records landing as Parquet files in ``landing``, oldest files first."""
    reader = spark.readStream.schema(LISTEN_LOG_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw delivered lines (path, line_no, body) landing as Parquet files."""
    reader = spark.readStream.schema(LANDING_LINES_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _read_or_none(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


def _batch_folder(out: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/batch_id={batch_id}"


# Ingest with quarantine -----------------------------------------------------------------


def start_log_ingest(lines: DataFrame, paths: list[str], out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Validate each new log line and store it as loaded or quarantined, once.

    ``paths`` is the ordered JSON path list of the staging columns.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        records = jr.log_records(batch, paths)
        outcome = F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("quarantined"))
        body = F.when(F.col("reason").isNotNull(), F.col("body")).alias("body")
        rows = records.select(*[body if c == "body" else F.col(c) for c in records.columns], outcome.alias("outcome"))
        rows.write.mode("overwrite").partitionBy("outcome").parquet(_batch_folder(out, batch_id))

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def ingested_lines(spark: SparkSession, out: str) -> DataFrame:
    """Loaded log lines: path, line_no and the 18 staging columns."""
    stored = spark.read.parquet(out)
    return stored.where(F.col("outcome") == "loaded").select("path", "line_no", *STAGING_EVENTS.names)


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    stored = spark.read.parquet(out)
    return stored.where(F.col("outcome") == "quarantined").select("path", "line_no", "body", "reason")


# Song-play fact appends ----------------------------------------------------------------------


def start_songplay_append(
    log: DataFrame, artist: DataFrame, song: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append fact rows per batch of log files, skipping plays stored from earlier files.

    A row is skipped when a play from an earlier log file already produced
    the same (user, session, start time); rows of one file never exclude
    each other, also when their file is delivered in parts. Earlier batches are read from the stored output, limited to
    batch ids below the current one, so a replayed batch sees what it saw
    the first time. The output is partitioned by start date and equal keys
    share a date, so each batch reads only the stored dates it touches
    rather than the whole history.
    """
    keys = list(star_ops.GUARD_KEYS["event"])
    spark = log.sparkSession
    id_marks = out.rstrip("/") + "_ids"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        events = staging_events_from_log(batch, keep=("log_file",))
        candidates = star_ops.fact_candidates(events, artist, song, keep=("log_file",))
        candidates = candidates.withColumn("start_date", F.to_date("start_time")).dropna(subset=keys)
        candidates = cut_lineage(candidates)
        # Few keys come in several files or are stored already, so these travel to the rows.
        first, last = F.min("log_file").alias("_first"), F.max("log_file").alias("_last")
        repeated = candidates.groupBy(*keys).agg(first, last).where(F.col("_first") < F.col("_last")).drop("_last")
        met = candidates.join(placed(repeated), keys, "left")
        fresh = met.where(F.col("_first").isNull() | (F.col("log_file") == F.col("_first"))).drop("_first")
        stored = _read_or_none(spark, out)
        top = None
        if stored is not None:
            dated = [*keys, "start_date"]
            dates = [r.start_date for r in candidates.select("start_date").distinct().collect()]
            earlier = stored.where((F.col("batch_id") < batch_id) & F.col("start_date").isin(dates))
            shared = [r.start_date for r in earlier.select("start_date").distinct().collect()]
            due = candidates.where(F.col("start_date").isin(shared)).select(*dated).distinct()
            touched = earlier.join(placed(due), dated, "left_semi").groupBy(*dated).agg(F.min("log_file").alias("_stored"))
            met = fresh.join(placed(touched), dated, "left")
            fresh = met.where(F.col("_stored").isNull() | (F.col("_stored") >= F.col("log_file"))).drop("_stored")
        marks = _read_or_none(spark, id_marks)
        if marks is not None:
            top = marks.where(F.col("batch_id") < batch_id).agg(F.max("top_id")).first()[0]
        rows = star_ops.with_surrogate_id(fresh, start=0 if top is None else top + 1)
        target = _batch_folder(out, batch_id)
        rows.select(*SONGPLAY.names, "log_file", "start_date").write.mode("overwrite").partitionBy("start_date").parquet(target)
        written = _read_or_none(spark, target)
        top_written = None if written is None else written.agg(F.max("songplay_id")).first()[0]
        mark = spark.createDataFrame([(top_written,)], "top_id BIGINT")
        mark.write.mode("overwrite").parquet(_batch_folder(id_marks, batch_id))

    writer = log.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def appended_songplays(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select(*SONGPLAY.names)


# De-duplication ----------------------------------------------------------------------------------


def start_dedup(log: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pass each distinct record on once, whatever order or batching copies arrive in.

    Records are compared by hash with their own batch and with the output of earlier ones,
    whose hashes are stored beside them. Only records whose hash occurs again are moved and
    compared in full; all others are written where they were read.
    """
    spark, columns = log.sparkSession, log.columns
    row_hash = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        hashed = batch.withColumn("_hash", row_hash)
        hashes = hashed.select("_hash")
        stored = _read_or_none(spark, out)
        if stored is not None:
            span = batch.agg(F.min("ts"), F.max("ts")).first()
            # Copies have equal times, so older files need not be read.
            earlier = stored.where((F.col("batch_id") < batch_id) & (F.col("ts").isNull() | F.col("ts").between(*span)))
            hashes = hashes.union(earlier.select("_hash"))
        again = placed(hashes.repartition("_hash").groupBy("_hash").count().where("count > 1").select("_hash"))
        doubtful = hashed.join(again, "_hash", "left_semi").select(*columns, "_hash").distinct()
        if stored is not None:
            doubtful = doubtful.subtract(earlier.join(again, "_hash", "left_semi").select(*columns, "_hash"))
        fresh = hashed.join(again, "_hash", "left_anti").select(*columns, "_hash").union(doubtful)
        fresh.write.mode("overwrite").parquet(_batch_folder(out, batch_id))

    writer = log.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def distinct_records(spark: SparkSession, out: str) -> DataFrame:
    """The records passed on by all batches."""
    return spark.read.parquet(out).drop("_hash", "batch_id")


# Hourly plays with a lateness bound ----------------------------------------------------------------

LATE_DELAY_MS = 2 * 86_400_000
HOUR_MS = 3_600_000


def start_plays_per_hour(
    log: DataFrame, out: str, checkpoint: str, delay_ms: int = LATE_DELAY_MS, available_now: bool = True
) -> StreamingQuery:
    """Play counts per UTC clock hour of event time, dropping plays behind a per-file watermark.

    Files arrive in name order. Before a file is counted, the watermark is
    the largest event time of all earlier files less ``delay_ms``; its plays
    behind the watermark are dropped and counted as dropped. The rule is
    applied file by file inside each batch, so results do not depend on how
    files, or parts of one file, are grouped into batches. (Spark's built-in watermark filters late
    rows against the previous batch's watermark, which would tie the result
    to the batching.) The state is one progress row per file and batch: the
    largest event time and the dropped plays.
    """
    spark = log.sparkSession
    counts_out, progress_out = f"{out}/counts", f"{out}/progress"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        per_file = batch.groupBy("log_file").agg(F.max("ts").alias("top"))
        progress = _read_or_none(spark, progress_out)
        prior, known = None, per_file
        if progress is not None:
            first = per_file.agg(F.min("log_file")).first()[0]
            before = progress.where(F.col("batch_id") < batch_id)
            prior = before.where(F.col("log_file") < first).agg(F.max("top")).first()[0]
            # Parts of this batch's files that came before count for the files after them.
            known = per_file.unionByName(before.where(F.col("log_file") >= first).select("log_file", "top"))
            known = known.groupBy("log_file").agg(F.max("top").alias("top"))
        earlier = Window.orderBy("log_file").rowsBetween(Window.unboundedPreceding, -1)
        marks = known.select(
            "log_file",
            "top",
            (F.greatest(F.max("top").over(earlier), F.lit(prior).cast("long")) - F.lit(delay_ms)).alias("mark"),
        )
        marks = cut_lineage(marks)
        plays = batch.where(_is_play()).select("log_file", "ts").join(F.broadcast(marks.select("log_file", "mark")), "log_file")
        late = F.col("mark").isNotNull() & (F.col("ts") < F.col("mark"))
        hour = (F.floor(F.col("ts") / F.lit(HOUR_MS)) * F.lit(HOUR_MS)).cast("long")
        counts = plays.where(~late).groupBy(hour.alias("hour_ms")).agg(F.count(F.lit(1)).alias("plays"))
        counts.write.mode("overwrite").parquet(_batch_folder(counts_out, batch_id))
        dropped = plays.where(late).groupBy("log_file").agg(F.count(F.lit(1)).alias("dropped"))
        summary = marks.join(dropped, "log_file", "left").select("log_file", "top", F.coalesce("dropped", F.lit(0).cast("long")).alias("dropped"))
        summary.write.mode("overwrite").parquet(_batch_folder(progress_out, batch_id))

    writer = log.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def hourly_plays(spark: SparkSession, out: str) -> DataFrame:
    """Counted plays per hour window over all batches."""
    counts = spark.read.parquet(f"{out}/counts").groupBy("hour_ms").agg(F.sum("plays").alias("plays"))
    return counts.select(epoch_ms_to_timestamp("hour_ms").alias("window_start"), "plays")


def dropped_late_plays(spark: SparkSession, out: str) -> int:
    """Plays dropped behind the watermark, over all batches."""
    total = spark.read.parquet(f"{out}/progress").agg(F.sum("dropped")).first()[0]
    return 0 if total is None else int(total)


# Session windows in any arrival order --------------------------------------------------------------


def start_session_windows(
    log: DataFrame, out: str, checkpoint: str, gap_ms: int = SESSION_GAP_MS, available_now: bool = True
) -> StreamingQuery:
    """Inactivity-gap windows per user over records arriving in any order, none dropped.

    Each batch is cut into the windows of its own records and appends only
    those. ``session_windows`` merges them with the windows of other batches,
    so no state is kept and no earlier window is written again.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spans = sequence.session_spans(known_user_records(batch), gap_ms)
        spans.write.mode("overwrite").parquet(_batch_folder(out, batch_id))

    writer = log.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def session_windows(spark: SparkSession, out: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Current windows: those of all batches, merged where their gap is small enough."""
    spans = spark.read.parquet(out).select("user_id", "start_ms", "end_ms", "records", "plays")
    return sequence.span_times(sequence.merge_spans(spans, gap_ms))


# Running daily active users ---------------------------------------------------------------------------


def start_active_users_per_day(log: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Distinct known users per UTC day, kept current as records arrive.

    Streaming aggregations cannot count distinct values, so (day, user)
    pairs are de-duplicated first and then counted; in complete mode every
    batch rewrites the whole, small, per-day result.
    """
    pairs = log.where(F.col("userId") != F.lit("")).select(utc_date("ts").alias("day"), "userId")
    counts = pairs.dropDuplicates(["day", "userId"]).groupBy("day").agg(F.count(F.lit(1)).alias("active_users"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
