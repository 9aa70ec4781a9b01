"""Listening by the clock and the calendar: simultaneous listeners, songs left early, weekly charts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.timeparts import epoch_ms_to_timestamp, iso_week_monday
from chorus.operators.analytics import once_each
from chorus.operators.ranking import top_k_per_group
from chorus.operators.sequence import HOUR_MS, next_times
from chorus.operators.star import plays
from chorus.session import cut_lineage

MINUTE_MS = 60_000
CHART_PLACES = 100


def _play_ms(length: Column) -> Column:
    """A play's whole seconds, as milliseconds."""
    return F.greatest(length.cast("long"), F.lit(0)) * 1000


def _earlier_sum(rows: DataFrame, groups: list[str], order: str) -> DataFrame:
    """Each group's rows with ``before``, the sum of change over the rows earlier in ``order``."""
    window = Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("before", F.coalesce(F.sum("change").over(window), F.lit(0)))


def peak_listeners(log: DataFrame) -> DataFrame:
    """The largest number of simultaneous listeners of each clock hour: hour_start, peak, peak_at.

    A user listens from a play's start for its whole seconds, but not past the start of
    their next play, so a user's plays never overlap and each adds one listener at its
    start and removes one at its end. Summed per millisecond, these changes are added up
    within each minute, over the minutes of each hour and over the hours, so the longest
    ordered scan is that of a minute's milliseconds or of all hours, however many plays
    there are. Hours without a play's start give no row.
    """
    known = plays(log).where((F.col("userId") != "") & F.col("length").isNotNull())
    longest = known.groupBy("userId", "ts").agg(F.max(_play_ms(F.col("length"))).alias("ms"))
    spans = next_times(longest, ["userId"], "ts")
    end = F.least(F.col("ts") + F.col("ms"), "next_ts")
    at = lambda ms, change, starts: F.struct(ms.alias("ms"), F.lit(change).alias("change"), F.lit(starts).alias("starts"))
    hour = F.col("ts") - F.pmod(F.col("ts"), F.lit(HOUR_MS))
    # The hour's first millisecond may hold its peak, carried over from the hour before.
    changes = spans.select(F.inline(F.array(at(F.col("ts"), 1, True), at(end, -1, False), at(hour, 0, False))))
    moments = changes.groupBy("ms").agg(F.sum("change").alias("change"), F.max("starts").alias("starts"))
    floor = lambda width: F.col("ms") - F.pmod(F.col("ms"), F.lit(width))
    moments = cut_lineage(moments.withColumn("minute", floor(MINUTE_MS)).withColumn("hour", floor(HOUR_MS)))

    minutes = moments.groupBy("hour", "minute").agg(F.sum("change").alias("change"))
    hours = _earlier_sum(minutes.groupBy("hour").agg(F.sum("change").alias("change")), [], "hour")
    minutes = _earlier_sum(minutes, ["hour"], "minute").select("hour", "minute", F.col("before").alias("in_hour"))
    carried = minutes.join(hours, "hour").select("minute", (F.col("before") + F.col("in_hour")).alias("carried"))
    running = F.sum("change").over(Window.partitionBy("minute").orderBy("ms"))
    counted = moments.withColumn("running", running).join(carried, "minute")
    peak = F.max(F.struct((F.col("running") + F.col("carried")).alias("n"), (-F.col("ms")).alias("at"))).alias("peak")
    return counted.groupBy("hour").agg(peak, F.max("starts").alias("starts")).where("starts").select(
        epoch_ms_to_timestamp("hour").alias("hour_start"), F.col("peak.n").alias("peak"), epoch_ms_to_timestamp(-F.col("peak.at")).alias("peak_at")
    )


def skip_rates(log: DataFrame) -> DataFrame:
    """How often a song was left before its end: artist, song, judged, skipped, skip_rate.

    A play is judged if it has a length and another play follows in the same session; it
    was skipped if that one started before the song could end. Repeated records count
    once, and plays that start together share the play that follows.
    """
    known = plays(log).where(F.col("userId") != "")
    following = next_times(known.select("userId", "sessionId", "ts").distinct(), ["userId", "sessionId"], "ts")
    records = once_each(known.where(F.col("length").isNotNull()), ["userId", "sessionId", "ts", "artist", "song", "length"])
    judged = records.join(following.where("next_ts is not null"), ["userId", "sessionId", "ts"])
    skipped = F.col("next_ts") - F.col("ts") < _play_ms(F.col("length"))
    counts = judged.groupBy("artist", "song").agg(F.count("*").alias("judged"), F.count_if(skipped).alias("skipped"))
    return counts.withColumn("skip_rate", F.col("skipped") / F.col("judged"))


def payout_shares(fact: DataFrame) -> DataFrame:
    """Each artist's share of a month's subscription money: month, artist_id, plays, pooled_share, listener_share.

    pooled_share divides the money by plays. listener_share gives every subscriber an equal
    part, which their own plays divide, so heavy listeners weigh no more than others.
    """
    month = F.trunc("start_time", "month").alias("month")
    by_user = fact.where("level = 'paid'").groupBy(month, "user_id", "artist_id").agg(F.count("*").alias("plays"))
    by_user = cut_lineage(by_user)
    users = by_user.groupBy("month", "user_id").agg(F.sum("plays").alias("user_plays"))
    months = users.groupBy("month").agg(F.sum("user_plays").alias("month_plays"), F.count("*").alias("subscribers"))
    users = users.withColumnsRenamed({"month": "in_month", "user_id": "subscriber"})
    same_user = (F.col("month") == F.col("in_month")) & F.col("user_id").eqNullSafe(F.col("subscriber"))
    parts = by_user.join(users, same_user).withColumn("part", F.col("plays") / F.col("user_plays"))
    totals = parts.groupBy("month", "artist_id").agg(F.sum("plays").alias("plays"), F.sum("part").alias("part"))
    pooled, own = F.col("plays") / F.col("month_plays"), F.col("part") / F.col("subscribers")
    return totals.join(F.broadcast(months), "month").select("month", "artist_id", "plays", pooled.alias("pooled_share"), own.alias("listener_share"))


def weekly_chart(fact: DataFrame, places: int = CHART_PLACES) -> DataFrame:
    """Each week's most played songs and their past: week_start, song_id, plays, rank, last_rank, peak_rank, weeks_on_chart.

    All songs at the last place stay. A song's past is looked up among its own chart
    places, one row a week, and only in earlier weeks, so a new week changes no old row.
    """
    week = iso_week_monday(F.to_date("start_time")).alias("week_start")
    counts = fact.groupBy(week, "song_id").agg(F.count("*").alias("plays"))
    past = Window.partitionBy("song_id").orderBy("week_start")
    before = F.lag(F.struct("week_start", "rank")).over(past)
    chart = top_k_per_group(counts, "week_start", "plays", places).withColumn("before", before)
    return chart.select(
        "week_start",
        "song_id",
        "plays",
        "rank",
        F.when(F.date_add("before.week_start", 7) == F.col("week_start"), F.col("before.rank")).alias("last_rank"),
        F.min("rank").over(past).alias("peak_rank"),
        F.row_number().over(past).alias("weeks_on_chart"),
    )
