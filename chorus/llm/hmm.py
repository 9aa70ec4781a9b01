"""A hidden Markov language model, trained on and scored over a whole corpus.

Latent states emit word classes: each of the ``OWN_CLASS`` most frequent tokens is a
class of its own, and the others share ``ENDINGS`` classes by their last bytes. Within
a class, a token has its share of the class's smoothed count, so every text has an
exact probability whatever its words.

Training is Baum-Welch. Every partition runs the forward and backward recursions
over its texts and returns expected counts, which one small aggregation sums: a few
thousand rows however large the corpus is. Every round reads all training documents,
and rounds end when the likelihood settles.

Token counts come from all training documents. The most frequent ``DICTIONARY_WORDS``
are broadcast, and only tokens outside them, each of which is rare, are joined with
the full count table.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm.texts import add_columns, fold, most_frequent, read_table
from chorus.session import cut_lineage

STATES = 8
OWN_CLASS = 16_384
ENDINGS = 1_024
DICTIONARY_WORDS = 200_000
COUNTER_WORDS = 500_000
UNSEEN = 0.1
SETTLED = 3e-4
PRIOR_TOKENS = 20.0
GROUP_TOKENS = 1_000_000
FOLDS, HELD_OUT = 10, 0
END = b""
CLASSES = OWN_CLASS + ENDINGS


def tokens(text: str) -> list[bytes]:
    """The text's tokens: words between ASCII white space with A-Z lower-cased, then the end."""
    return [*text.encode().lower().split(), END]


def count_tokens(documents: DataFrame) -> DataFrame:
    """token, n over all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(tokens(text))
                if len(seen) > COUNTER_WORDS:
                    yield pd.DataFrame({"token": list(seen.keys()), "n": list(seen.values())})
                    seen = Counter()
        if seen:
            yield pd.DataFrame({"token": list(seen.keys()), "n": list(seen.values())})

    return documents.select("text").mapInPandas(count, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _ending(token: bytes) -> int:
    return OWN_CLASS + zlib.crc32(token[-3:]) % ENDINGS


@dataclass
class Vocabulary:
    """Counts that place a token: total and distinct training tokens, the frequent ones, and the endings' sums."""

    total: int
    distinct: int
    ranks: dict[bytes, int]
    counts: np.ndarray
    ending_total: np.ndarray
    ending_distinct: np.ndarray

    @cached_property
    def class_of_rank(self) -> np.ndarray:
        return np.array([r if r < OWN_CLASS else _ending(t) for t, r in self.ranks.items()], np.uint16)

    @property
    def class_share(self) -> np.ndarray:
        """Each class's smoothed share of the training tokens."""
        own = np.zeros(OWN_CLASS)
        own[: min(len(self.counts), OWN_CLASS)] = self.counts[:OWN_CLASS]
        smooth = np.concatenate([own, self.ending_total]) + UNSEEN
        return smooth / smooth.sum()

    @cached_property
    def log_counts(self) -> np.ndarray:
        return np.log10(self.counts + UNSEEN)

    @cached_property
    def ending_size(self) -> np.ndarray:
        return np.log10(self.ending_total + UNSEEN * (self.ending_distinct + 1))


def vocabulary(counts: DataFrame) -> Vocabulary:
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = most_frequent(counts, DICTIONARY_WORDS).toPandas().sort_values(["n", "token"], ascending=[False, True])
    words, sizes = [bytes(t) for t in top["token"]], top["n"].to_numpy(np.int64)
    ending = F.crc32(F.expr("right_bytes")) % ENDINGS
    last = F.when(F.octet_length("token") > 3, F.substring("token", -3, 3)).otherwise(F.col("token"))
    sums = counts.select("n", last.alias("right_bytes")).groupBy(ending.alias("e")).agg(F.sum("n").alias("n"), F.count("*").alias("v"))
    all_n, all_v = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for row in sums.collect():
        all_n[row["e"]], all_v[row["e"]] = row["n"], row["v"]
    for token, n in zip(words[:OWN_CLASS], sizes[:OWN_CLASS].tolist(), strict=True):
        all_n[_ending(token) - OWN_CLASS] -= n
        all_v[_ending(token) - OWN_CLASS] -= 1
    return Vocabulary(total, distinct, {w: i for i, w in enumerate(words)}, sizes, all_n, all_v)


def code_documents(documents: DataFrame, known: Vocabulary) -> DataFrame:
    """Texts as class numbers, with the sums that frequent tokens add to the scores and the rare tokens left over."""

    def code(texts: list[str]) -> zip:
        class_of, log_counts, sizes, rows = known.class_of_rank, known.log_counts, known.ending_size, []
        for text in texts:
            words = tokens(text)
            ranks = np.fromiter(map(known.ranks.get, words, repeat(-1)), np.int64, len(words))
            absent = np.flatnonzero(ranks < 0)
            rest = [words[i] for i in absent.tolist()]
            classes = class_of[ranks] if len(class_of) else np.zeros(len(words), np.uint16)
            classes[absent] = [_ending(w) for w in rest]
            shared = classes >= OWN_CLASS
            within = log_counts[ranks[shared & (ranks >= 0)]].sum() - sizes[classes[shared] - OWN_CLASS].sum()
            rows.append((len(words), len(words) - len(rest), log_counts[ranks[ranks >= 0]].sum(), within, classes.tobytes(), rest))
        return zip(*rows, strict=True)

    added = "n_tokens long, n_known long, log_count double, log_in_class double, classes binary, rest array<binary>"
    return add_columns(documents, "text", added, code)


def _groups(packed: Sequence[bytes]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Texts in groups of about GROUP_TOKENS tokens, longest first, with their places.

    A group takes as many steps as its longest text has tokens, so texts of like length go together.
    """
    sizes = np.array([len(c) // 2 for c in packed], np.int64)
    order = np.argsort(-sizes, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(np.cumsum(sizes[order]) // GROUP_TOKENS)) + 1):
        if len(rows):
            yield rows, [np.frombuffer(packed[i], np.uint16) for i in rows]


@dataclass
class HiddenMarkovModel:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # by class, then state

    def forward(self, texts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Scaled forward recursion over texts in falling length, one time step of all texts at once.

        Returns the class numbers in step order, each step's first place, the scaled
        forward values and the scales, whose logarithms sum to a text's log-probability.
        """
        lengths = np.array([len(t) for t in texts])
        active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
        first = np.concatenate([[0], np.cumsum(active)])
        place = np.concatenate([first[: len(t)] + i for i, t in enumerate(texts)])
        classes = np.empty(first[-1], np.int64)
        classes[place] = np.concatenate(texts)
        values = self.emit[classes]
        scales = np.empty(len(classes))
        for t in range(len(active)):
            now = values[first[t] : first[t + 1]]
            now *= self.start if t == 0 else values[first[t - 1] : first[t - 1] + active[t]] @ self.move
            scales[first[t] : first[t + 1]] = scale = now.sum(axis=1)
            now /= scale[:, None]
        return classes, first, values, scales

    def expected_counts(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Baum-Welch counts of one group of texts: first states, moves, emissions; and its log10 probability."""
        classes, first, values, scales = self.forward(texts)
        active, moves = np.diff(first), np.zeros(self.move.shape)
        scales, kind = scales.astype(self.emit.dtype), self.emit.dtype
        later = np.ones((0, len(self.start)), kind)
        for t in range(len(active) - 1, -1, -1):
            now = slice(first[t], first[t + 1])
            back = np.ones((active[t], len(self.start)), kind)
            if len(later):
                back[: len(later)] = later @ self.move.T
                moves += values[first[t] : first[t] + len(later)].T @ later
            later = self.emit[classes[now]] * back / scales[now, None]
            values[now] *= back
        emitted = np.column_stack([np.bincount(classes, v, CLASSES) for v in np.ascontiguousarray(values.T)])
        return values[: active[0]].sum(axis=0), moves * self.move, emitted, float(np.log10(scales).sum(dtype=float))

    def single_precision(self) -> HiddenMarkovModel:
        """The model in single precision, which is enough for expected counts and moves half the memory."""
        return HiddenMarkovModel(*(x.astype(np.float32) for x in (self.start, self.move, self.emit)))

    def log_probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 of the probability of each text's classes."""
        _, first, _, scales = self.forward(texts)
        active = np.diff(first)
        return np.bincount(np.arange(len(scales)) - np.repeat(first[:-1], active), np.log10(scales), len(texts))


def _begin(share: np.ndarray) -> HiddenMarkovModel:
    """Sticky states whose emissions lean to random classes."""
    random = np.random.default_rng(11)
    emit = share[:, None] * random.gamma(1.0, 1.0, (CLASSES, STATES))
    move = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
    return HiddenMarkovModel(np.full(STATES, 1 / STATES), move, emit / emit.sum(axis=0))


def _round(coded: DataFrame, model: HiddenMarkovModel, share: np.ndarray) -> tuple[HiddenMarkovModel, float]:
    """One Baum-Welch step over all given texts, and their log10 probability before it."""
    columns = [f"s{i}" for i in range(STATES)]

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, quick = np.zeros((CLASSES + STATES + 2, STATES)), model.single_precision()
        for batch in batches:
            for _, texts in _groups(batch["classes"].tolist()):
                start, moves, emitted, likelihood = quick.expected_counts(texts)
                total += np.vstack([emitted, moves, start, np.full(STATES, likelihood)])
        seen = np.flatnonzero(total.any(axis=1))
        yield pd.DataFrame(total[seen], columns=columns).assign(row=seen)

    schema = ", ".join([*(f"{c} double" for c in columns), "row long"])
    sums = coded.select("classes").mapInPandas(expect, schema).groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
    total = np.zeros((CLASSES + STATES + 2, STATES))
    total[sums["row"].to_numpy()] = sums[columns].to_numpy()
    emit = total[:CLASSES] + PRIOR_TOKENS * share[:, None]
    move, start = total[CLASSES:-2] + 0.1, total[-2] + 0.1
    return HiddenMarkovModel(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0)), float(total[-1, 0])


def fit(coded: DataFrame, share: np.ndarray) -> HiddenMarkovModel:
    """Baum-Welch over coded training texts; without any, states emit by share alone."""
    model, before = _begin(share), -np.inf
    while True:
        model, likelihood = _round(coded, model, share)
        if likelihood - before <= SETTLED * abs(likelihood):
            return model
        before = likelihood


def score_documents(documents: DataFrame) -> DataFrame:
    """log10 probabilities of all texts: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    documents: doc_id, text, held_out; other columns are ignored. Texts with held_out
    false are learned from. base_score is the smoothed unigram model's value, score the
    hidden Markov model's. A null text counts as empty, which is one token, the end.
    Repeated rows are scored one by one; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    rows = documents.select("doc_id", text, "held_out", F.xxhash64("doc_id", text).alias("row_key"))
    counts = cut_lineage(count_tokens(rows.filter(~F.col("held_out"))))
    known = vocabulary(counts)
    coded = cut_lineage(code_documents(rows, known))
    share, training = known.class_share, coded.filter(~F.col("held_out"))
    model = fit(training, share)

    def score(packed: list[bytes]) -> tuple[np.ndarray]:
        result = np.empty(len(packed))
        for rows, texts in _groups(packed):
            result[rows] = model.log_probabilities(texts)
        return (result,)

    scored = add_columns(coded.withColumn("n_rest", F.size("rest")).drop("rest"), "classes", "log_classes double", score)

    # Rows that repeat an id and its text share a key: each takes its part of the joint sums.
    rest = coded.select("row_key", F.explode("rest").alias("token")).join(counts, "token", "left")
    sums = rest.groupBy("row_key").agg(
        F.count("*").alias("joined"), F.count("n").alias("found"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + UNSEEN)).alias("log_rest")
    )
    part = F.col("n_rest") / F.col("joined")
    log_rest = F.coalesce(F.col("log_rest") * part, F.lit(0.0))
    size = float(np.log10(known.total + UNSEEN * (known.distinct + 1)))
    return scored.join(sums, "row_key", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce(F.round(F.col("found") * part), F.lit(0))).cast("long").alias("n_known"),
        F.lit(known.total).cast("long").alias("train_tokens"),
        (F.col("log_count") + log_rest - F.col("n_tokens") * size).alias("base_score"),
        (F.col("log_classes") + F.col("log_in_class") + log_rest).alias("score"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, one in ten held out from training."""
    held_out = (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out")
    return score_documents(read_table(spark, data_dir, "documents").select("doc_id", "text", held_out))
