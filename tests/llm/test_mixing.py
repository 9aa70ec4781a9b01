"""Mixing against shares worked out by hand and by brute force."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from chorus.llm.mixing import cyclic_weights, mix_documents

SCHEMA = "doc_id long, text string, source string, size string, target int"


def corpus(spark, texts):
    """Rows of (source, text) with two columns that clash with those of the result."""
    return spark.createDataFrame([(i, t, s, "x", 1) for i, (s, t) in enumerate(texts)], SCHEMA)


def expected_targets(sizes: dict, weights: dict, share: float, most: float) -> dict:
    """Share out the budget again and again until no source is above its limit."""
    fixed, budget = {}, share * sum(sizes.values())
    while True:
        rest = {s: weights[s] for s in sizes if s not in fixed}
        left = budget - sum(fixed.values())
        given = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        above = {s: most * sizes[s] for s in given if given[s] > most * sizes[s]}
        if not above:
            return fixed | given
        fixed |= above


@pytest.mark.parametrize("share", [0.3, 1.5])
def test_sources_meet_their_targets(spark, share):
    texts = [(f"s{i % 5}" if i % 7 else None, "wort " * (1 + i * i % 37)) for i in range(900)]
    texts += [("s0", "a b c\x0bd"), ("tiny", "one two"), ("s1", None), ("s1", ""), ("none", None), ("s2", "very " * 3_000)]
    docs = corpus(spark, texts)
    got = mix_documents(docs, cyclic_weights(docs), share).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    sizes, taken, most = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        source, text = texts[r.doc_id]
        assert r.source == source and r.size == len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 2
        sizes[source] += r.size
        taken[source] += r.taken
        most[source] = max(most[source], r.size)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = expected_targets(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, share, 2.0)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for source, target in want.items():
        assert abs(taken[source] - target) <= most[source] / 2 + 1e-6


def test_greater_budgets_take_the_same_documents_and_more(spark):
    docs = corpus(spark, [("a", f"wort {i} " * (1 + i % 9)) for i in range(400)])
    weights = cyclic_weights(docs)
    before = {}
    for share in (0.2, 0.5, 0.9, 1.3, 2.0):
        now = {r.doc_id: r.copies for r in mix_documents(docs, weights, share).collect()}
        assert all(now[d] >= n for d, n in before.items())
        before = now
    assert set(before.values()) == {2}


def test_odd_tables(spark):
    docs = corpus(spark, [("a", "x y"), ("b", "x y"), ("b", None)])
    assert mix_documents(docs.limit(0), cyclic_weights(docs.limit(0))).count() == 0
    only_a = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("c", 5.0)], "source string, weight double")
    assert {r.doc_id: r.taken for r in mix_documents(docs, only_a, 0.5).collect()} == {0: 2, 1: 0, 2: 0}
    wordless = corpus(spark, [("a", None), ("b", "")])
    assert [r.taken for r in mix_documents(wordless, cyclic_weights(wordless)).collect()] == [0, 0]
    # Made up: rows equal in all columns are taken together.
    repeated = docs.filter("doc_id = 0").union(docs.filter("doc_id = 0"))
    assert len({r.copies for r in mix_documents(repeated, cyclic_weights(repeated)).collect()}) == 1
