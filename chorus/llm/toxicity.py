"""Toxicity: the highest-scoring passages of a text, found by a linear scan.

A token's score is its log-odds between the toxic and clean labelled documents that
have it. Few
words are seen often enough to count alone, so each one's odds start from a
Dirichlet prior: those of all words with the same first letters, which in turn
start from the corpus. Minus a constant drift, ordinary prose sums to less than
nothing and every maximal segment above zero is a passage that stands out.

How high a clean text's passages reach by chance follows an extreme-value law.
Its rate is solved from the scores of clean tokens, its place and width are
fitted to clean documents, and a logistic curve over the reduced score gives the
document's probability.

The fit uses at most ``SAMPLE_ROWS`` labelled documents and keeps at most
``MAX_TERMS`` words and beginnings, so the model that executors receive is bounded.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm.texts import add_columns, fold, labelled_sample, read_table

SAMPLE_ROWS = 50_000
MAX_TERMS = 200_000
STEM = 4
PRIOR = 5.0
DRIFT = 1.5
FOLDS, HELD_OUT = 5, 0
WORD = re.compile(r"[^\W\d_]+")


class _Weights(dict):
    """Word scores; a word without its own has that of its beginning. Grows to a bounded cache."""

    def __init__(self, words: dict[str, float], stems: dict[str, float]):
        super().__init__(words)
        self.words, self.stems = words, stems

    def __missing__(self, word: str) -> float:
        if len(self) > 4 * MAX_TERMS:
            self.clear()
            self.update(self.words)
        score = self[word] = self.stems.get(word[:STEM], 0.0)
        return score


@dataclass
class ToxicityModel:
    words: dict[str, float]
    stems: dict[str, float]
    rate: float = 1.0
    place: float = 0.0
    width: float = 1.0
    curve: tuple[float, float] = (-3.0, 1.0)
    _weights: _Weights | None = field(default=None, repr=False)

    def token_scores(self, text: str) -> np.ndarray:
        if self._weights is None:
            self._weights = _Weights(self.words, self.stems)
        words = WORD.findall(text.lower())
        return np.fromiter(map(self._weights.__getitem__, words), float, len(words)) - DRIFT

    def reduced(self, passages: list[tuple[int, int, float]], tokens: int) -> float:
        """The passages' joint score in units of what clean texts of this length reach by chance."""
        total = np.logaddexp.reduce([self.rate * p[2] for p in passages]) if passages else 0.0
        return float((total - np.log(tokens + 1) - self.place) / self.width)

    def probability(self, reduced: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.curve[0] + self.curve[1] * reduced, -40, 40))))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (start, end, score), end excluded; none overlap.

    Runs over the positive scores with a stack of open segments, each known by the
    running totals before its start and at its end, and by the place of the nearest
    earlier one that starts lower. The search follows these places, so it is linear.
    """
    totals = np.concatenate([[0.0], np.cumsum(scores)])
    open_: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        start, low, high = at, totals[at], totals[at + 1]
        lower = len(open_) - 1
        while lower >= 0:
            if open_[lower][2] >= low:
                lower = open_[lower][4]
            elif open_[lower][3] >= high:
                break
            else:
                start, _, low, _, before = open_[lower]
                del open_[lower:]
                lower = before
        open_.append((start, at + 1, low, high, lower))
    return [(start, end, float(high - low)) for start, end, low, high, _ in open_]


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seen = (Counter(), Counter())
        for text, label in zip(batch["text"], batch["label"], strict=True):
            seen[bool(label)].update(set(WORD.findall(text.lower())))
        words = list(seen[0].keys() | seen[1].keys())
        yield pd.DataFrame({"word": words, "clean": [seen[0][w] for w in words], "toxic": [seen[1][w] for w in words]})


def _log_odds(toxic: Column, total: Column, prior: Column | float) -> tuple[Column, Column]:
    share = (toxic + PRIOR * prior) / (total + PRIOR)
    return share, F.log(share / (1 - share))


def _terms(sample: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    counts = sample.mapInPandas(_count_terms, "word string, clean long, toxic long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(F.col("toxic") + F.col("clean")).alias("n")
    )
    counts = counts.persist()
    toxic, n = counts.agg(F.sum("toxic"), F.sum("n")).first()
    if not toxic or toxic == n:
        return {}, {}
    base = toxic / n
    level = float(np.log(base / (1 - base)))
    stems = counts.groupBy(F.substring("word", 1, STEM).alias("stem")).agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    share, odds = _log_odds(F.col("toxic"), F.col("n"), base)
    stems = stems.select("stem", share.alias("share"), (odds - level).alias("stem_score"))
    words = counts.withColumn("stem", F.substring("word", 1, STEM)).join(stems, "stem")
    words = words.select("word", "stem_score", (_log_odds(F.col("toxic"), F.col("n"), F.col("share"))[1] - level).alias("score"))
    off = F.abs(F.col("score") - F.col("stem_score"))
    own = words.filter(off > 0.25).orderBy(off.desc(), "word").limit(MAX_TERMS).select("word", "score").toPandas()
    size = F.abs("stem_score")
    shared = stems.filter(size > 0.25).orderBy(size.desc(), "stem").limit(MAX_TERMS).toPandas()
    counts.unpersist()
    return dict(zip(own["word"], own["score"], strict=True)), dict(zip(shared["stem"], shared["stem_score"], strict=True))


def _rate(scores: np.ndarray, counts: np.ndarray) -> float:
    """The positive x with mean(exp(x * score)) = 1, at which chance passages thin out."""
    low, high = 1e-3, 5.0
    for _ in range(60):
        middle = (low + high) / 2
        below = np.logaddexp.reduce(np.log(counts / counts.sum()) + middle * scores) < 0
        low, high = (middle, high) if below else (low, middle)
    return low


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    design, curve = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ curve, -40, 40)))
        slope = design.T @ (y - p) - 1e-3 * curve
        curve = curve + np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2), slope)
    return float(curve[0]), float(max(curve[1], 0.0))


def fit(sample: DataFrame) -> ToxicityModel:
    """Learn from text and label (1: toxic). Without both classes every text scores low."""
    model = ToxicityModel(*_terms(sample))
    if not model.words and not model.stems:
        return model

    def histogram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            clean = [model.token_scores(t) for t, label in zip(batch["text"], batch["label"], strict=True) if not label]
            steps, n = np.unique(np.round(np.concatenate([*clean, np.empty(0)]), 1), return_counts=True)
            yield pd.DataFrame({"score": steps, "n": n})

    clean = sample.mapInPandas(histogram, "score double, n long").groupBy("score").agg(F.sum("n").alias("n")).toPandas()
    model.rate = _rate(clean["score"].to_numpy(), clean["n"].to_numpy())

    def reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = [model.token_scores(t) for t in batch["text"]]
            yield pd.DataFrame({"x": [model.reduced(maximal_segments(s), len(s)) for s in scores], "label": batch["label"]})

    seen = sample.mapInPandas(reach, "x double, label int").toPandas()
    x, y = seen["x"].to_numpy(), seen["label"].to_numpy().astype(float)
    clean = x[y == 0]
    width = max(float(clean.std()) * 6**0.5 / np.pi, 1e-3)
    model.place, model.width = float(clean.mean()) - 0.5772 * width, width
    model.curve = _logistic((x - model.place) / width, y)
    return model


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: doc_id, score (0 to 1), passages.

    passages are the words [start, end) that stand out beyond chance, with their
    scores. Null and empty texts count as texts without words and score low. Every
    row is scored by its text alone, so repeated rows get equal results.
    """

    def score(texts: list[str]) -> tuple[list, list]:
        chances, found = [], []
        for text in texts:
            scores = model.token_scores(text)
            passages = maximal_segments(scores)
            chance = (np.log(len(scores) + 1) + model.place + 3 * model.width) / model.rate
            chances.append(model.probability(model.reduced(passages, len(scores))))
            found.append([dict(zip(("start", "end", "score"), p, strict=True)) for p in passages if p[2] > chance])
        return chances, found

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return add_columns(texts, "text", "score double, passages array<struct<start: int, end: int, score: double>>", score)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels outside the held-out fold."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT
    model = fit(labelled_sample(documents, labels.filter(~held_out), "toxic", SAMPLE_ROWS))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_documents(documents, model).select("doc_id", held_out.alias("held_out"), "score", predicted, "passages")
