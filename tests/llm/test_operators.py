"""The corpus operators against brute force, round trips and held-out rows, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from chorus.llm import bpe, decontamination, dedup, hmm, jaccard, licenses, quality, quotes, sharding, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "re", "sö") for b in ("ta", "vi", "po", "ne", "da", "zu", "ri", "mo")]


def prose(seed: int, size: int = 120) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(size))


def table(spark, texts, ids=None):
    ids = ids or range(len(texts))
    rows = [(i, t, "en" if k % 3 else None, f"s{k % 2}", "x") for k, (i, t) in enumerate(zip(ids, texts, strict=True))]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", "   ", "one", "\n\n", prose(1), prose(1), prose(2, 20_000), "É É é", prose(1).upper()]


@pytest.fixture
def odd(spark):
    return table(spark, [*ODD_TEXTS, ODD_TEXTS[-1]], [*range(len(ODD_TEXTS)), len(ODD_TEXTS) - 1])


@pytest.fixture
def empty(spark):
    return table(spark, [])


def test_decontamination_matches_brute_force(spark, odd, empty):
    items = spark.createDataFrame(
        [(1, prose(1, 30)), (2, "one"), (3, None), (4, ""), (5, prose(99)), (1, prose(1, 30))], "item_id long, text string"
    )

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())

    windows = {}
    for item, text in items.collect():
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item))
    want = []
    for doc, text in odd.select("doc_id", "text").collect():
        w, hit, named = words(text), set(), set()
        for window, ids in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    named |= ids
        want.append((doc, len(w), len(hit), sorted(named)))
    got = [tuple(r) for r in decontamination.benchmark_overlap(odd, items).collect()]
    assert sorted(got) == sorted(want)
    assert decontamination.benchmark_overlap(empty, items).count() == 0
    assert decontamination.benchmark_overlap(odd, items.limit(0)).filter("n_hit > 0").count() == 0


def test_documents_without_hits_are_spread_over_tasks(spark, monkeypatch):
    items = spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string")
    joined, join = [], type(items).join

    def watch(left, right, on=None, how=None):
        if how == "left" and "item_id" in right.columns:
            joined.append(left)
        return join(left, right, on, how)

    monkeypatch.setattr(type(items), "join", watch)
    decontamination.benchmark_overlap(table(spark, [prose(i % 50) for i in range(400)]), items)
    assert joined[0].filter("start is null").select("tokens").distinct().count() == 400


def test_exact_duplicates_of_odd_rows(odd, empty):
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in dedup.exact_duplicates(odd).collect()}
    assert (0, 1, 2, False) in got and (1, 1, 2, True) in got
    # The three equal texts differ in case only outside A-Z for "sö", so the upper-case ones are apart.
    assert {(5, 6, 2, False), (6, 6, 2, True), (9, 9, 2, True)} <= got
    assert dedup.exact_duplicates(empty).count() == 0


def test_index_follows_inserts_and_deletes(spark):
    digests = dedup.text_digests(table(spark, ["a", "b", "A", "c"])).persist()
    index = dedup.insert(dedup.insert(dedup.new_index(spark, 4), digests.filter("doc_id < 2")), digests.filter("doc_id >= 2"))
    index = dedup.delete(index, digests.filter("doc_id in (1, 2)"), digests.filter("doc_id in (0, 3)"))
    assert sorted((r.live, r.keep_id) for r in index.keys.collect()) == [(1, 0), (1, 3)]


def test_cuckoo_filter_grows_and_forgets():
    keys = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(5_000)]
    found = dedup.CuckooFilter.of(keys, 64)
    assert all(k in found for k in keys)
    for k in keys[:2_500]:
        found.remove(k)
    assert all(k in found for k in keys[2_500:]) and sum(k in found for k in keys[:2_500]) < 25


def test_shards_are_even_and_keep_copies_together(spark, odd, empty):
    docs = table(spark, [prose(i // 2, 50) for i in range(400)])
    rows = sharding.shard_documents(docs, 5, ("size",)).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() < 1.1 * sizes.min()
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])
    assert (rows.groupby("text_crc32")["shard"].nunique() == 1).mean() > 0.9
    assert sharding.shard_documents(odd, 3).count() == odd.count()
    assert sharding.shard_documents(empty, 3).count() == 0


def test_maximal_segments_match_brute_force():
    pick = np.random.default_rng(3)
    for _ in range(200):
        scores = pick.integers(-4, 5, 12).astype(float)
        best = max((scores[i:j].sum() for i in range(12) for j in range(i + 1, 13)), default=0)
        found = toxicity.maximal_segments(scores)
        assert max([s for *_, s in found], default=0) == max(best, 0)
        assert all(a[1] <= b[0] for a, b in zip(found, found[1:], strict=False))


def test_maximal_segments_of_long_texts_take_linear_time():
    began = time.process_time()
    assert len(toxicity.maximal_segments(np.tile([1.0, -2.0], 30_000))) == 30_000
    assert time.process_time() - began < 3


def test_toxicity_finds_the_insults(spark, odd, empty):
    # Made-up insults stand for toxic words.
    texts = [prose(i) + (" grubwort snarkel" if i % 4 == 0 else "") + " " + prose(i + 500) for i in range(400)]
    sample = spark.createDataFrame([(t, int(i % 4 == 0)) for i, t in enumerate(texts[:300])], "text string, label int")
    model = toxicity.fit(sample)
    rows = toxicity.score_documents(table(spark, texts), model).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in rows if r.doc_id >= 300)
    assert {(p.start, p.end) for p in rows[300].passages} == {(120, 122)}
    assert all(r.score < 0.5 for r in toxicity.score_documents(odd, model).collect())
    assert toxicity.score_documents(empty, model).count() == 0
    assert toxicity.fit(sample.limit(0)).probability(0.0) < 0.5


def test_quality_tells_prose_from_noise(spark, odd):
    texts = [prose(i) if i % 3 else " ".join(w.upper() + "!!" for w in prose(i, 10).split() * 12) for i in range(400)]
    sample = spark.createDataFrame([(t, int(i % 3 > 0)) for i, t in enumerate(texts[:300])], "text string, label int")
    model = quality.fit(sample)
    scores = quality.score_documents(table(spark, texts), model).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 3 > 0) for r in scores if r.doc_id >= 300)
    assert all(0 <= r.score <= 1 for r in quality.score_documents(odd, model).collect())
    assert quality.fit(sample.limit(0)).score(np.zeros((1, 16))).tolist() == [0.5]


def test_forward_recursion_is_exact():
    pick = np.random.default_rng(5)
    share = pick.dirichlet(np.ones(hmm.CLASSES))
    model = hmm._begin(share)
    texts = [pick.integers(0, hmm.CLASSES, n).astype(np.uint16) for n in (7, 4, 1)]
    for text, got in zip(texts, model.log_probabilities(texts), strict=True):
        state = model.start * model.emit[text[0]]
        for c in text[1:]:
            state = state @ model.move * model.emit[c]
        assert got == pytest.approx(np.log10(state.sum()))


def test_every_training_round_reads_all_documents(spark, monkeypatch):
    pick, read, whole = np.random.default_rng(6), [], hmm._round
    rows = spark.createDataFrame([(i, bytes(pick.integers(0, 200, 5).astype(np.uint16))) for i in range(4_500)], "row_key long, classes binary")
    monkeypatch.setattr(hmm, "_round", lambda coded, *rest: (read.append(coded.count()), whole(coded, *rest))[1])
    hmm.fit(rows, np.full(hmm.CLASSES, 1 / hmm.CLASSES))
    assert len(read) > 1 and set(read) == {4_500}


def test_language_model_scores_odd_rows(odd, empty):
    rows = hmm.score_documents(odd.withColumn("held_out", F.col("doc_id") % 2 == 0)).collect()
    assert len(rows) == odd.count() and all(np.isfinite(r.score) and r.n_known <= r.n_tokens for r in rows)
    assert {r.n_tokens for r in rows if r.doc_id in (0, 1, 2, 4)} == {1}
    assert hmm.score_documents(empty.withColumn("held_out", F.lit(False))).count() == 0


def test_replies_find_what_they_quote(spark):
    # A made-up exchange: 2 answers 1, 3 answers 2 with nested quotes, 4 quotes one line of 1.
    texts = {1: "Shall we meet?\nAt noon?", 2: "Yes.\nOn Monday A wrote:\n> Shall we meet?\n> At noon?"}
    texts[3] = "Good.\n> Yes.\n> > Shall we meet?\n> > At noon?"
    texts |= {4: "Rather at one.\n>at NOON?", 5: None, 6: "> words that nobody said", 7: ">"}
    rows = spark.createDataFrame([*texts.items(), (None, "lost")], "message_id long, text string")
    got = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.text) for r in quotes.link_replies(rows).collect()}
    assert got[2] == (1, 1, 1, "Yes.") and got[3] == (1, 2, 2, "Good.") and got[4] == (1, 1, 1, "Rather at one.")
    assert all(got[i][:3] == (i, 0, None) for i in (1, 5, 6, 7)) and got[None][3] == "lost"
    assert quotes.link_replies(rows.limit(0)).count() == 0


def test_partly_quoted_messages_are_found_by_any_line(spark):
    # A made-up exchange: the reply quotes three lines as they are and has the longest one cut.
    said = "Shall we meet?\nAt the lake?\nAt noon?\nI could bring the long list of things that we still have to do."
    texts = [(1, said), (2, "At noon?"), (3, "Yes.\n> Shall we meet?\n> At the lake?\n> At noon?\n> I could bring the long list")]
    got = {r.message_id: r.parent_id for r in quotes.link_replies(spark.createDataFrame(texts, "message_id long, text string")).collect()}
    assert got == {1: None, 2: None, 3: 1}


def test_long_conversations_reach_their_first_message(spark):
    # Made-up turns: message i answers message i - 1 in one long and many short conversations.
    turns = {100 * c + i: (f"turn {c} {i}", f"\n> turn {c} {i - 1}" if i else "") for c in range(9) for i in range(70 if c == 3 else c)}
    rows = spark.createDataFrame([(k, a + b) for k, (a, b) in turns.items()], "message_id long, text string")
    got = {r.message_id: (r.conversation_id, r.depth) for r in quotes.link_replies(rows).collect()}
    assert got == {k: (k - k % 100, k % 100) for k in turns}


def test_near_copies_share_a_class(spark, odd, empty):
    base = prose(7, 300).split()
    near = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(0, 290, 2)]
    found = jaccard.near_duplicates(table(spark, [*near, near[0], *[prose(i) for i in range(1_000, 1_050)]])).collect()
    assert {r.class_id for r in found if r.doc_id <= len(near)} == {0}
    assert all(r.class_size == 1 and r.n_links == 0 for r in found if r.doc_id > len(near))
    assert jaccard.near_duplicates(odd).count() == odd.count()
    assert jaccard.near_duplicates(empty).count() == 0


def test_large_groups_that_drift_keep_all_links(spark, monkeypatch):
    # Made-up texts: each is an earlier one of its group with one word changed.
    monkeypatch.setattr(jaccard, "SMALL", 30)
    monkeypatch.setattr(jaccard, "BLOCK", 50)
    pick, texts = random.Random(4), [prose(1, 200), prose(2, 200)]
    for i in range(2, 500):
        words = texts[pick.randrange(i % 2, i, 2)].split()
        words[pick.randrange(200)] = f"new{i}"
        texts.append(" ".join(words))
    sets = [jaccard.shingle_set(t, jaccard._WordHashes()) for t in texts]
    links = [[j for j in range(500) if j != i and jaccard.similarity(sets[i], sets[j]) >= jaccard.SIMILARITY] for i in range(500)]
    got = {r.doc_id: (r.class_id, r.class_size, r.n_links) for r in jaccard.near_duplicates(table(spark, texts)).collect()}
    assert got == {i: (i % 2, 250, len(links[i])) for i in range(500)}


def test_long_chains_of_links_are_one_component(spark):
    # Made-up links: one chain of 300 sets in random order, and many pairs.
    order = random.Random(2).sample(range(300), 300)
    links = [*zip(order, order[1:], strict=False), *((i, i + 1) for i in range(1_000, 1_100, 2))]
    got = {r.set_id: r.root for r in jaccard.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 if i < 300 else i - i % 2 for i in [*order, *range(1_000, 1_100)]}


@pytest.mark.parametrize("block", [bpe.BLOCK_WORDS, 2])
def test_tokens_round_trip(spark, odd, empty, block):
    import tiktoken

    ranks = bpe.read_ranks(bpe.tokenizer_file(os.environ["TOKENIZER_DIR"]))
    whole = tiktoken.Encoding("whole", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    extra = table(spark, ["it's  a\ttest \n\n 12a_b", "x\x1cy \x85 ½ ²a", "<|endoftext|>"], [20, 21, 22])
    docs = odd.union(extra)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    # Batches of two rows, so that a task has several blocks.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    encoded = bpe.encode_documents(docs.coalesce(2).withColumn("a.b", F.lit(1)).withColumn("ids", F.lit("old")), ranks, block)
    rows = bpe.decode_documents(encoded, ranks).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.collect()) and {r["a.b"] for r in rows} == {1}
    assert bpe.decode_documents(bpe.encode_documents(empty, ranks), ranks).count() == 0
    for r in rows:
        assert memoryview(r.ids).cast("I").tolist() == whole.encode_ordinary(texts[r.doc_id])
        assert r.text_bytes.decode() == texts[r.doc_id]


def test_licenses_are_found_in_place(spark, odd):
    text = licenses.LICENSE_TEXTS["ISC"].replace("any purpose", "any lawful purpose")
    docs = table(spark, [f"{prose(1, 9)}\n{text}\n{prose(2, 9)}", prose(3), "Released under the MIT License."])
    found = {r.doc_id: r.found for r in licenses.scan_licenses(docs).collect()}
    assert [(f.license, f.start) for f in found[0]] == [("ISC", 9)] and found[0][0].coverage == 1
    assert found[1] == [] and found[2][0].license == "MIT notice"
    assert all(r.found == [] for r in licenses.scan_licenses(odd).collect())


def test_licenses_are_followed_over_gaps(spark, empty):
    # Licence texts with made-up words added, left out and changed.
    words = licenses.LICENSE_TEXTS["MIT"].split()
    added, cut = [*words[:60], *prose(4, 25).split(), *words[60:]], [*words[:100], *words[125:]]
    both = [*cut[:40], *prose(5, 70).split(), *cut[40:90], "changed", *cut[91:]]
    texts = [" ".join([*prose(6, 30).split(), *each]) for each in (added, cut, both, [*words, *prose(7, 5).split(), *added])]
    found = {r.doc_id: r.found for r in licenses.scan_licenses(table(spark, texts)).collect()}
    assert [[f.license for f in found[i]] for i in range(4)] == [["MIT"], ["MIT"], ["MIT"], ["MIT", "MIT"]]

    def read(text):
        return re.findall(r"\w+", text.lower())

    template = read(licenses.LICENSE_TEXTS["MIT"])
    for i, text in enumerate(texts[:3]):
        row = [0] * (len(read(text)) + 1)
        for word in template:
            new = [0]
            for j, other in enumerate(read(text)):
                new.append(row[j] + 1 if word == other else max(row[j + 1], new[j]))
            row = new
        assert found[i][0].coverage == row[-1] / len(template)
    assert licenses.scan_licenses(empty).count() == 0


def test_sibling_licenses_keep_their_names(spark):
    header = licenses.LICENSE_TEXTS["GPL-3.0-or-later"]
    texts = {
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0 notice",
        header.replace("version 3", "version 2"): "GPL-2.0-or-later",
        header.replace("General", "Lesser General"): "LGPL-3.0-or-later",
        header.replace("version 3", "version 9"): None,
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0 notice",
    }
    texts |= {licenses.LICENSE_TEXTS[name]: name for name in licenses.LICENSE_TEXTS}
    found = {r.doc_id: [f.license for f in r.found] for r in licenses.scan_licenses(table(spark, list(texts))).collect()}
    assert found == {i: [name] if name else [] for i, name in enumerate(texts.values())}


def test_expected_counts_equal_a_sum_over_all_paths():
    # A made-up model of the first five classes and four states that are used.
    pick = np.random.default_rng(2)
    emit = pick.random((hmm.CLASSES, 4))
    model = hmm.HiddenMarkovModel(np.full(4, 0.25), pick.dirichlet(np.ones(4), 4), emit / emit.sum(axis=0))
    texts = [np.array(t, np.uint16) for t in ([1, 0, 4, 4], [2, 3, 1], [0])]
    starts, moves, emitted, total = np.zeros(4), np.zeros((4, 4)), np.zeros((hmm.CLASSES, 4)), 0.0
    for text in texts:
        paths = np.array(np.meshgrid(*[range(4)] * len(text))).reshape(len(text), -1).T
        weights = np.array([
            model.start[p[0]] * np.prod(model.move[p[:-1], p[1:]]) * np.prod(model.emit[text, p]) for p in paths
        ])
        total += np.log10(weights.sum())
        for path, weight in zip(paths, weights / weights.sum(), strict=True):
            starts[path[0]] += weight
            np.add.at(moves, (path[:-1], path[1:]), weight)
            np.add.at(emitted, (text, path), weight)
    for one, exact in ((model, 1e-9), (model.single_precision(), 1e-4)):
        got = one.expected_counts(texts)
        for have, want in zip(got, (starts, moves, emitted, total), strict=True):
            np.testing.assert_allclose(have, want, rtol=exact, atol=exact)
