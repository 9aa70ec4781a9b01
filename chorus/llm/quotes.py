"""Conversations from mail-style messages, by linking each reply to what it quotes.

A quoted line starts with one ``>`` for each level. Taking one level off the quoted
lines gives back what the replied-to message said, with its own quotes one level
down. Every message offers the hashes of its normalised passages, every reply asks
for those that it quotes, and the parent is the latest earlier message that offers
the best of them: own words together with what they answered, own words alone, or most
of the quoted lines where only part was quoted, each line counting for the latest
earlier message that has it.

Offers and asks meet in an ordered scan by hash that is cut into blocks of messages,
so a greeting that opens a third of all conversations is spread over many tasks.
Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.operators.sequence import carry_max
from chorus.session import cut_lineage

BLOCK_MESSAGES = 65_536
NOT_OWN = r"(?md)^(>.*|On .* wrote:)$\n?"
QUOTED = r"(?md)^> ?(.*)$"


def own_words(text: Column) -> Column:
    """The text without quoted lines and the lines that introduce them."""
    return F.regexp_replace(text, NOT_OWN, "")


def unquote(text: Column) -> Column:
    """The quoted lines with one level taken off."""
    return F.array_join(F.regexp_extract_all(text, F.lit(QUOTED), F.lit(1)), "\n")


def _plain(text: Column) -> Column:
    return F.trim(F.lower(F.regexp_replace(text, r"\s+", " ")))


def _keys(own: Column, answered: Column, lines: Column) -> Column:
    """(rank, key) of the passages: the best rank is 2, and blank passages have none."""
    keys = [
        F.when(own != "", F.struct(F.lit(2).alias("rank"), F.xxhash64(F.lit(2), own, answered).alias("key"))),
        F.when(own != "", F.struct(F.lit(1).alias("rank"), F.xxhash64(F.lit(1), own).alias("key"))),
    ]
    each = F.transform(lines, lambda line: F.struct(F.lit(0).alias("rank"), F.xxhash64(F.lit(0), line).alias("key")))
    return F.concat(F.array_compact(F.array(*keys)), each)


def _lines(text: Column) -> Column:
    return F.array_distinct(F.filter(F.transform(F.split(text, "\n"), _plain), lambda line: line != ""))


def _parents(messages: DataFrame) -> DataFrame:
    texts = messages.select("message_id", F.coalesce("text", F.lit("")).alias("t0")).withColumn("t1", unquote(F.col("t0")))
    own = texts.select("message_id", *[own_words(F.col(t)).alias(t) for t in ("t0", "t1")], own_words(unquote(F.col("t1"))).alias("t2"))
    plain = own.select("*", *[_plain(F.col(t)).alias(f"p{t[1]}") for t in ("t0", "t1", "t2")])
    order = F.col("message_id") * 2
    offers = plain.select("message_id", (order + 1).alias("at"), F.lit(True).alias("offer"), F.inline(_keys(F.col("p0"), F.col("p1"), _lines(F.col("t0")))))
    asks = plain.select("message_id", order.alias("at"), F.lit(False).alias("offer"), F.inline(_keys(F.col("p1"), F.col("p2"), _lines(F.col("t1")))))
    # A key that nobody asks for, or that is asked for only, stays in its own small group.
    met = carry_max(
        offers.unionByName(asks), ["key"], ["at"], F.when(F.col("offer"), F.col("message_id")),
        F.floor(F.col("message_id") / BLOCK_MESSAGES), "parent_id",
    )
    found = met.filter("not offer and parent_id is not null")
    matches = found.groupBy("message_id", "parent_id").agg(F.max("rank").alias("rank"), F.count("*").alias("n"))
    return matches.groupBy("message_id").agg(F.max_by("parent_id", F.struct("rank", "n", "parent_id")).alias("parent_id"))


def _paths(parents: DataFrame) -> DataFrame:
    """(message_id, top, depth) of every reply: the message that opened its conversation and the way to it.

    Each round doubles the distance of the replies that have not reached the top yet;
    the others are only looked up, so long conversations cost the short ones nothing.
    """
    replies = parents.select(F.col("message_id").alias("top"), F.lit(True).alias("is_reply"))
    step = parents.select("message_id", F.col("parent_id").alias("top"), F.lit(1).alias("depth")).join(replies, "top", "left")
    step = cut_lineage(step.select("message_id", "top", "depth", F.col("is_reply").isNotNull().alias("open")))
    done = step.filter("not open")
    while not (ways := step.filter("open")).isEmpty():
        further = done.unionByName(ways).select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"), F.col("open").alias("still"))
        step = cut_lineage(ways.join(further, "top").select("message_id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), F.col("still").alias("open")))
        done = done.unionByName(step.filter("not open"))
    return done.drop("open")


def link_replies(messages: DataFrame) -> DataFrame:
    """One row per message: message_id, conversation_id, depth, parent_id, text without quotes.

    messages: message_id (integer, growing in the order of sending), text; other columns
    are ignored. conversation_id is the message that opened the conversation, depth the
    number of replies before this one: in that order the rows read as the conversation.
    A message that quotes nothing, or nothing known, opens a conversation. If several
    earlier messages said the quoted words, the latest is the parent. A null text counts
    as empty, and rows without a message_id are conversations of their own. Rows that
    repeat a message_id count as one message, with the greatest text.
    """
    known = messages.filter("message_id is not null").groupBy("message_id").agg(F.max("text").alias("text"))
    parents = cut_lineage(_parents(known))
    paths = _paths(parents)
    linked = known.join(parents, "message_id", "left").join(paths, "message_id", "left")
    unknown = messages.filter("message_id is null").select("message_id", "text", *[F.lit(None).cast("long").alias(c) for c in ("parent_id", "top")], F.lit(0).alias("depth"))
    return linked.unionByName(unknown).select(
        "message_id",
        F.coalesce("top", "message_id").alias("conversation_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "parent_id",
        F.regexp_replace(own_words(F.coalesce("text", F.lit(""))), r"^\s+|\s+$", "").alias("text"),
    )
