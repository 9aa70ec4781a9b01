"""Periodic runs: stretches of words that repeat with a fixed period, found on a grammar.

The words of many texts are numbered and compressed together by Re-Pair: frequent pairs
of neighbours become one symbol, again and again, until pairs hardly repeat. What is left
of each text is then paired up in halves. Every symbol stands for two parts side by side,
and a run that reaches from one part into the other has to be looked for only once per
symbol, however often the symbol occurs. The runs found are placed at all its occurrences.
Each run of a text reaches over the middle of exactly one symbol that holds it whole; pieces
found in smaller symbols lie inside it and are merged into it.

A run's period is the distance of equal groups of three words near that middle, so only
distances at which such a group recurs are tried.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chorus.llm.texts import add_columns

LEAST = 12
PAYS = 0.01
MIX = np.int64(-7046029254386353131)
RUN = ["start", "end", "period"]


def _shared(size: int) -> int:
    return max(10, size.bit_length() + 1)


def grammar(words: np.ndarray, last: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The symbols of a grammar for texts that lie one after another; last marks the last word of each.

    Yields left, middle and right of new symbols, as word positions of one occurrence, and
    the symbol number and left end of all occurrences.
    """
    symbols, ends, last = words, np.arange(1, len(words) + 1), last.copy()
    named, repeats = int(words.max(initial=0)) + 1, True
    while not last.all():
        size = len(symbols)
        index = np.arange(size - 1)
        if repeats:
            pair = symbols[:-1] * named + symbols[1:]
            cell = ((pair * MIX).view(np.uint64) >> np.uint64(64 - _shared(size))).astype(np.int64)
            often = np.where(last[:-1], 0, np.bincount(cell[~last[:-1]], minlength=1 << _shared(size))[cell])
            rank = np.where(often > 1, (often << _shared(size)) + cell, 0)
            around = np.concatenate([[-1], rank, [-1]])
            first = np.maximum.accumulate(np.where(rank != around[:-2], index, 0))
            chosen = np.flatnonzero((rank > 0) & (rank >= around[:-2]) & (rank >= around[2:]) & ((index - first) % 2 == 0))
            repeats = len(chosen) > PAYS * size
            if not repeats:
                continue
            _, one, symbol = np.unique(pair[chosen], return_index=True, return_inverse=True)
        else:
            first = np.maximum.accumulate(np.where(np.concatenate([[True], last[:-2]]), index, 0))
            chosen = np.flatnonzero(~last[:-1] & ((index - first) % 2 == 0))
            one = symbol = np.arange(len(chosen))
        starts = np.where(chosen > 0, ends[chosen - 1], 0)
        yield starts[one], ends[chosen[one]], ends[chosen[one] + 1], symbol, starts
        symbols = symbols.copy()
        symbols[chosen] = named + symbol
        named += len(one)
        kept = np.ones(size, bool)
        kept[chosen + 1] = False
        ends, last = ends.copy(), last.copy()
        ends[chosen], last[chosen] = ends[chosen + 1], last[chosen + 1]
        symbols, ends, last = symbols[kept], ends[kept], last[kept]


def _agree(one: np.ndarray, other: np.ndarray) -> int:
    """How many leading words two arrays share."""
    done, step = 0, 16
    while done < len(one):
        differ = np.flatnonzero(one[done : done + step] != other[done : done + step])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, step * 4
    return len(one)


class Recurrences:
    """Where each group of three words recurs."""

    def __init__(self, words: np.ndarray):
        self.words, self.size = words, len(words) + 1
        padded = np.concatenate([words, [-1, -2]])
        group = (padded[:-2] * MIX + padded[1:-1]) * MIX + padded[2:]
        order = np.argsort(group, kind="stable")
        group = group[order]
        number = np.cumsum(np.concatenate([[0], group[1:] != group[:-1]]))
        self.places = number * self.size + order
        apart = np.where(np.diff(number) > 0, len(words), np.diff(order))
        apart = np.concatenate([[len(words)], apart, [len(words)]])
        self.group, self.nearest = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        self.group[order], self.nearest[order] = number, np.minimum(apart[1:], apart[:-1])[: len(words)]

    def distances(self, left: np.ndarray, middle: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rows of symbol, period, at: distances at which words near the middle recur, far enough to be a run's period."""
        found = []
        half = (right - left) // 2
        for anchor in (middle, np.maximum(middle - 2, left)):
            near = np.flatnonzero(self.nearest[anchor] <= half)
            group = self.group[anchor[near]] * self.size
            low = np.searchsorted(self.places, group + np.maximum(left, anchor - half)[near])
            high = np.searchsorted(self.places, group + np.minimum(right, anchor + half + 1)[near])
            symbol = np.repeat(near, high - low)
            nth = np.arange(len(symbol)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
            other = self.places[np.repeat(low, high - low) + nth] % self.size
            period, at = np.abs(other - anchor[symbol]), np.minimum(other, anchor[symbol])
            # Of all places where the words agree at this distance, half lie on one side of ``at``.
            far = (np.maximum(LEAST - period, period) - 1) // 2
            ahead, back = np.minimum(at + far, right[symbol] - 1 - period), np.maximum(at - far, left[symbol])
            agrees = (self.words[ahead] == self.words[ahead + period]) & (ahead == at + far)
            agrees |= (self.words[back] == self.words[back + period]) & (back == at - far)
            kept = agrees & (period > 0)
            found.append(np.column_stack([symbol[kept], period[kept], at[kept]]))
        found = np.vstack(found)
        return found[np.lexsort(found.T[::-1])]

    def runs(self, left: np.ndarray, middle: np.ndarray, right: np.ndarray) -> pd.DataFrame:
        """symbol, start, end, period of the runs over the middle of each symbol, as far as the symbol reaches."""
        wide, rows = np.flatnonzero(right - left >= LEAST), []
        left, right = left[wide], right[wide]
        tried = self.distances(left, middle[wide], right)
        for group in np.split(tried, np.flatnonzero(np.diff(tried[:, 0])) + 1) if len(tried) else ():
            symbol, periods, places = group[0, 0], group[:, 1], group[:, 2]
            low, high = left[symbol], right[symbol]
            while len(periods):
                period, at = periods[0], places[0]
                end = at + period + _agree(self.words[at : high - period], self.words[at + period : high])
                start = at - _agree(self.words[low:at][::-1], self.words[low + period : at + period][::-1])
                inside = (places >= start) & (places + periods < end)
                done = inside & (periods == period)
                done[0] = True
                if end - start >= max(LEAST, 2 * period):
                    rows.append((wide[symbol], start, end, period))
                    done |= inside & (periods % period == 0)
                periods, places = periods[~done], places[~done]
        return pd.DataFrame(rows, columns=["symbol", *RUN], dtype=np.int64)


def periodic_runs(words: np.ndarray, last: np.ndarray) -> pd.DataFrame:
    """start, end, period of all maximal runs of texts that lie one after another, by start and period."""
    found, recurring = [pd.DataFrame(columns=RUN, dtype=np.int64)], Recurrences(words)
    for left, middle, right, symbol, starts in grammar(words, last):
        runs = recurring.runs(left, middle, right)
        if len(runs):
            held = np.isin(symbol, runs["symbol"])
            placed = runs.merge(pd.DataFrame({"symbol": symbol[held], "moved": starts[held] - left[symbol[held]]}), on="symbol")
            found.append(placed[["start", "end"]].add(placed["moved"], axis=0).assign(period=placed["period"]))
    runs = pd.concat(found).sort_values(RUN).drop_duplicates(["start", "end"])
    runs = runs.sort_values(["period", "start", "end"], ascending=[True, True, False])
    reached = runs.groupby("period")["end"].cummax().groupby(runs["period"]).shift(fill_value=-1)
    return runs[runs["end"].to_numpy() > reached.to_numpy()].sort_values(["start", "period"])


def _collapse(texts: list[str | None]) -> tuple[list, list, pa.Array]:
    """For each text its number of words, its runs, and its words without repetitions."""
    split = pc.ascii_split_whitespace(pa.array([t or "" for t in texts], pa.string()))
    flat, text_of = split.flatten(), pc.list_parent_indices(split).to_numpy()
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    flat, text_of = flat.filter(pa.array(real)), text_of[real]
    sizes = np.bincount(text_of, minlength=len(texts))
    first = np.cumsum(sizes) - sizes
    runs = periodic_runs(flat.dictionary_encode().indices.to_numpy().astype(np.int64), np.diff(text_of, append=-1) != 0)

    listed, kept = [[] for _ in texts], np.ones(len(flat), bool)
    for start, end, period in runs[RUN].to_numpy().tolist():
        text = text_of[start]
        listed[text].append({"start": start - first[text], "length": end - start, "period": period})
        kept[start + period : end] = False
    left = np.bincount(text_of[kept], minlength=len(texts))
    words = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(left)]).astype(np.int32), flat.filter(pa.array(kept)))
    return sizes.tolist(), listed, pc.binary_join(words, " ")


def find_periodic_runs(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, runs, collapsed.

    documents: doc_id, text; other columns are ignored. Words stand between ASCII white
    space and are numbered from 0. runs lists start, length and period, in words, of every
    stretch in which words one period apart are equal, which no neighbouring word extends,
    and which has two periods and 12 words at least; a run's period is its least. collapsed
    holds the words, joined by single spaces, without those that any run repeats: all after
    its first period. A null text has no words. Repeated rows are handled one by one; an
    empty table gives an empty result. A task holds up to 1,000 whole texts at once.
    """
    added = "n_words long, runs array<struct<start long, length long, period long>>, collapsed string"
    return add_columns(documents.select("doc_id", "text"), "text", added, _collapse)
