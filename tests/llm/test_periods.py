"""Periodic runs against a search over all periods and starts, on texts made up for the tests."""

from __future__ import annotations

import random
import time

import pytest

from chorus.llm.periods import _collapse, find_periodic_runs


def all_runs(words):
    """Every (start, length, period), by trying each period in growing order."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(12, 2 * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def shortened(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up(pick):
    words = [pick.choice("abcdefgh"[: pick.randrange(1, 9)]) for _ in range(pick.randrange(90))]
    for _ in range(pick.randrange(4)):
        if words:
            at, size = pick.randrange(len(words)), pick.randrange(1, 12)
            words[at:at] = words[at : at + size] * pick.randrange(2, 9)
    return words


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_a_full_search(seed):
    pick = random.Random(seed)
    texts = [made_up(pick) for _ in range(40)]
    texts += texts[:5]
    sizes, runs, collapsed = _collapse([" \n".join(t) for t in texts])
    for words, size, got, short in zip(texts, sizes, runs, collapsed.to_pylist(), strict=True):
        want = all_runs(words)
        assert size == len(words) and [(r["start"], r["length"], r["period"]) for r in got] == want
        assert short == shortened(words, want)


def test_odd_tables(spark):
    texts = [None, "", " \t ", "one", "a\xa0b " * 12, "x\x0by " * 6, "x\x0by " * 6]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in find_periodic_runs(docs).collect()}
    assert got[0] == got[1] == got[2] == (0, [], "") and got[3] == (1, [], "one")
    assert got[4] == (12, [(0, 12, 1)], "a\xa0b") and got[5] == got[6] == (12, [(0, 12, 2)], "x y")
    assert find_periodic_runs(docs.limit(0)).count() == 0


def test_very_long_texts():
    pick = random.Random(5)
    block = " ".join(str(pick.randrange(500)) for _ in range(30_000))
    began = time.time()
    _, runs, collapsed = _collapse(["na " * 200_000, f"{block} {block} {block} end", " ".join(pick.choice("ab") for _ in range(50_000))])
    assert [r["period"] for r in runs[0]] == [1] and collapsed[0].as_py() == "na"
    assert {"start": 0, "length": 90_000, "period": 30_000} in runs[1] and collapsed[1].as_py() == f"{block} end"
    assert time.time() - began < 60
