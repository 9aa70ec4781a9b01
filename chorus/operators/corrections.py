"""Catalogue songs meant by misspelt artists and titles: an edit-distance join on shared pieces.

Two pairs of (artist, title) at most two edits apart have one of three forms: equal
artists, equal titles, or one edit in each. And a text that is cut into one more piece than
it has edits keeps a piece whole. So both sides look each other up by the equal text with a
piece of the other, or by a piece of each, and only what they find is compared in full.

A piece's place in the other text follows from the edits around it. With one edit, the first
half is where it was, or the second half is where it was counted from the end. With two, the
same holds for the first and last third, or else there is one edit on either side of the
middle third, which has then moved by one place at most.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.text import loose_key
from chorus.operators.star import plays

MOST_EDITS = 2
PLACE = ("longer", "number", "moved")


def _pieces(text: Column, edits: int, places: list[tuple[int, int, int]]) -> Column:
    """Pieces of a text, each with its number and the length of the text that it is looked up in.

    A place says by how many characters that text is longer, which of its ``edits`` + 1
    pieces is meant, and by how many characters this has moved.
    """
    wanted = F.expr(f"from_json('{json.dumps([dict(zip(PLACE, p, strict=True)) for p in places])}', 'array<struct<longer int, number int, moved int>>')")

    def piece(place: Column) -> Column:
        length = F.char_length(text) + place["longer"]
        start, end = (F.floor(length * n / (edits + 1)) for n in (place["number"], place["number"] + 1))
        first = start + place["moved"]
        inside = (length >= 0) & (first >= 0) & (end + place["moved"] <= F.char_length(text))
        found = F.substring(text, (first + 1).cast("int"), (end - start).cast("int"))
        return F.when(inside, F.struct(length.alias("length"), place["number"].alias("number"), found.alias("piece")))

    return F.array_compact(F.transform(wanted, piece))


def _own(edits: int) -> list[tuple[int, int, int]]:
    """The places of a text's own pieces."""
    return [(0, number, 0) for number in range(edits + 1)]


def _sought(edits: int) -> list[tuple[int, int, int]]:
    """The places at which texts up to so many edits away have a piece that this text shares."""
    lengths = range(-edits, edits + 1)
    outer = [place for n in lengths for place in ((n, 0, 0), (n, edits, -n))]
    return outer + [(n, 1, moved) for n in lengths for moved in (-1, 0, 1) if edits == 2]


def _with_keys(pairs: DataFrame, places: Callable[[int], list[tuple[int, int, int]]]) -> DataFrame:
    """Pairs with comparable texts a and t, repeated for each ``key`` under which they look each other up."""
    cut = {f"{c}{edits}": _pieces(F.col(c), edits, places(edits)) for c in ("a", "t") for edits in (1, 2)}
    keys = F.concat(
        F.transform("t2", lambda p: F.xxhash64(F.lit("artist"), "a", p)),
        F.transform("a2", lambda p: F.xxhash64(F.lit("title"), "t", p)),
        F.flatten(F.transform("a1", lambda a: F.transform("t1", lambda t: F.xxhash64(F.lit("both"), a, t)))),
    )
    return pairs.withColumns(cut).withColumn("key", F.explode(F.array_distinct(keys))).drop(*cut)


def _normalised(pairs: DataFrame, artist: str, title: str) -> DataFrame:
    """The pairs with comparable texts a and t, each distinct text converted once."""
    for column, name in ((artist, "a"), (title, "t")):
        texts = pairs.select(column).distinct().withColumn(name, loose_key(F.col(column)))
        pairs = pairs.join(texts, column)
    return pairs


def song_name_corrections(log: DataFrame, song_meta: DataFrame) -> DataFrame:
    """The nearest catalogue pairs of logged pairs that match none: artist, song, artist_name, title, distance, plays.

    distance adds up the edits in both texts, in composed lower-case form without outer
    white space; all pairs at the least distance stay, if it is at most two.
    """
    catalogue = song_meta.where(F.col("song_id").isNotNull()).select("artist_name", "title").distinct()
    logged = plays(log).where(F.col("artist").isNotNull() & F.col("song").isNotNull()).groupBy("artist", "song").agg(F.count("*").alias("plays"))
    exact = (F.col("artist") == F.col("artist_name")) & (F.col("song") == F.col("title"))
    missing = _normalised(logged.join(catalogue, exact, "left_anti"), "artist", "song")
    known = _normalised(catalogue.where(F.col("title").isNotNull()), "artist_name", "title")

    sought, own = _with_keys(missing, _sought), _with_keys(known, _own).withColumnsRenamed({"a": "known_a", "t": "known_t"})
    edits = F.levenshtein("a", "known_a", MOST_EDITS), F.levenshtein("t", "known_t", MOST_EDITS)
    near = (edits[0] >= 0) & (edits[1] >= 0) & (edits[0] + edits[1] <= MOST_EDITS)
    found = sought.join(own, "key").where(near)
    found = found.select("artist", "song", "artist_name", "title", (edits[0] + edits[1]).alias("distance"), "plays").distinct()
    least = F.min("distance").over(Window.partitionBy("artist", "song"))
    return found.withColumn("least", least).where("distance = least").drop("least").select("artist", "song", "artist_name", "title", "distance", "plays")
