"""Licence scan: which known licence texts a document contains, how fully and where.

Templates are few and bring their fingerprints: hashes of ``GRAM`` words, of which
winnowing keeps the smallest in every ``SPAN`` neighbours, in an inverted index that
goes to every task. A document is winnowed the same way, so any run of GRAM + SPAN - 1
words that it shares with a template gives a common fingerprint. Fingerprints that follow
each other in both texts form a stretch, and stretches in the same order form a chain, one
candidate. A banded alignment compares it word by word. Its band follows the chain, so words
may be changed, left out, or added up to the template's own length in one place. Only the
phrases that tell a licence from its siblings, such as its version, must stand as they are.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm.license_texts import DISTINGUISHING, LICENSE_TEXTS
from chorus.llm.texts import add_columns, read_table

GRAM = 3
SPAN = 3
BAND = 12
COVERAGE = 0.8
MAX_TEMPLATE_WORDS = 1_000_000
WORD = re.compile(r"\w+")


class _Codes(dict):
    """32-bit word hashes, kept for words seen before."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        code = self[word] = zlib.crc32(word.encode())
        return code


def winnow(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of a text given as word hashes, and the words where they start."""
    if len(codes) < GRAM:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    grams = sum(codes[i : len(codes) - GRAM + 1 + i] * np.uint64(0x9E3779B97F4A7C15 >> (7 * i) | 1) for i in range(GRAM))
    grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    if len(grams) <= SPAN:
        return grams, np.arange(len(grams))
    views = np.lib.stride_tricks.sliding_window_view(grams, SPAN)
    places = np.unique(views.argmin(axis=1) + np.arange(len(views)))
    return grams[places], places


def stretches(hits: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Common fingerprints (place in the text, place in the template) joined along their diagonal.

    Each stretch is its first and last place in the text and its shift, text place minus
    template place; neighbours in it are at most BAND words apart.
    """
    joined = []
    for shift, at in sorted((at - place, at) for at, place in hits):
        if joined and joined[-1][2] == shift and at - joined[-1][1] <= BAND:
            joined[-1] = (joined[-1][0], at, shift)
        else:
            joined.append((at, at, shift))
    return sorted(joined)


def chains(parts: list[tuple[int, int, int]], reach: int) -> list[list[tuple[int, int, int]]]:
    """Stretches that follow each other in both texts, over at most ``reach`` words of the text.

    Every stretch is in one chain. Those that cover most words are formed first, with the
    smallest shifts where equal.
    """
    best, before = [], []
    longest = max((last - first for first, last, _ in parts), default=0)
    for i, (first, last, shift) in enumerate(parts):
        score, link = (0, 0), None
        for j in range(i - 1, -1, -1):
            start, end, other = parts[j]
            if first - start > reach + longest:
                break
            if end < first <= end + reach and end - other < first - shift:
                score, link = max((score, link), ((best[j][0], best[j][1] - abs(shift - other)), j), key=lambda c: c[0])
        best.append((score[0] + last - first + GRAM, score[1]))
        before.append(link)
    found, used = [], set()
    for i in sorted(range(len(parts)), key=best.__getitem__, reverse=True):
        chain = []
        while i is not None and i not in used:
            used.add(i)
            chain.append(parts[i])
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def align(template: list[int], text: list[int], chain: list[tuple[int, int, int]]) -> tuple[int, int, int]:
    """Best alignment of a whole template along a chain: matched words, first and last word excluded.

    Longest common subsequence within BAND words of the chain's shifts, and of all shifts
    between two stretches; each cell also carries the first and last matched word.
    """
    low, high = [chain[0][2]] * len(template), [chain[0][2]] * len(template)
    for (_, end, shift), (start, _, after) in zip(chain, chain[1:], strict=False):
        for i in range(end - shift, len(template)):
            between = i <= start - after
            low[i], high[i] = (min(low[i], after), max(high[i], after)) if between else (after, after)
    row = {}
    none = (0, 0, 0)
    for i, word in enumerate(template):
        new, left = {}, none
        for j in range(max(0, i + low[i] - BAND), min(len(text), i + high[i] + BAND + 1)):
            best = max(row.get(j, none), left, key=lambda cell: cell[0])
            if text[j] == word:
                before = row.get(j - 1, none)
                if before[0] + 1 > best[0]:
                    best = (before[0] + 1, before[1] if before[0] else j, j + 1)
            new[j] = left = best
        row = new or row
    return max(row.values(), key=lambda cell: cell[0], default=none)


def stands_in(phrase: list[int], text: list[int]) -> bool:
    return any(text[i : i + len(phrase)] == phrase for i in range(len(text) - len(phrase) + 1))


def scan_licenses(documents: DataFrame, templates: dict[str, str] = LICENSE_TEXTS, coverage: float = COVERAGE) -> DataFrame:
    """One row per document: doc_id and found, the licence texts it contains.

    found lists license, coverage (matched share of the template's words), start and end
    (the words between which it stands, end excluded), in the order of the text. Texts that
    are null, empty or without a licence have an empty list. Repeated rows give a row each, and
    an empty table gives none. Of templates that match at the same place the one with most
    matched words counts, then the one covered more fully. A template with phrases in
    DISTINGUISHING is found only where all of them stand. Templates of fewer than GRAM words
    are never found; all together may have MAX_TEMPLATE_WORDS words.
    """
    codes = _Codes()

    def read(text: str) -> np.ndarray:
        return np.fromiter(map(codes.__getitem__, WORD.findall(text.lower())), np.uint64)

    known = {name: read(text) for name, text in templates.items()}
    if sum(map(len, known.values())) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"templates have over {MAX_TEMPLATE_WORDS} words; scan with a part of them at a time")
    index = defaultdict(list)
    for name, words in known.items():
        for mark, place in zip(*winnow(words), strict=True):
            index[int(mark)].append((name, int(place)))
    marks = np.array(sorted(index), np.uint64)
    lists = {name: words.tolist() for name, words in known.items()}
    phrases = {name: [read(phrase).tolist() for phrase in DISTINGUISHING.get(name, [])] for name in templates}

    def matches(text: str) -> list[dict]:
        words = read(text)
        found, places = winnow(words)
        common = defaultdict(list)
        for at in np.flatnonzero(np.isin(found, marks)).tolist():
            for name, place in index[int(found[at])]:
                common[name].append((int(places[at]), place))
        hits, whole = [], words.tolist() if common else []
        for name, each in common.items():
            for chain in chains(stretches(each), max(BAND, len(lists[name]))):
                matched, first, end = align(lists[name], whole, chain)
                if matched >= coverage * len(lists[name]) and all(stands_in(p, whole[first:end]) for p in phrases[name]):
                    hits.append({"license": name, "coverage": matched / len(lists[name]), "start": first, "end": end, "n": matched})
        kept = []
        for hit in sorted(hits, key=lambda h: (-h["n"], -h["coverage"], h["start"], h["license"])):
            if all(hit["end"] <= k["start"] or hit["start"] >= k["end"] for k in kept):
                kept.append(hit)
        return [{k: h[k] for k in ("license", "coverage", "start", "end")} for h in sorted(kept, key=lambda h: h["start"])]

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = "found array<struct<license: string, coverage: double, start: int, end: int>>"
    return add_columns(texts, "text", kind, lambda values: ([matches(t) for t in values],))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence text found in the documents: doc_id, license, coverage, start, end."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select("doc_id", F.inline("found"))
