"""Text quality from document statistics, by an approximate Gaussian-kernel ridge fit.

Each text becomes a few statistics: length, repetition, compressibility and the
shares of kinds of characters. Random Fourier features turn them into a space where
a linear fit equals one with a Gaussian kernel. The normal equations are summed
within partitions, so the driver adds a few matrices of a fixed size and solves
them; isotonic regression then turns scores into probabilities.

The fit uses at most ``SAMPLE_ROWS`` labelled documents. Every text is scored whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm.texts import add_columns, fold, labelled_sample, read_table
from chorus.session import cut_lineage

SAMPLE_ROWS = 50_000
FEATURES = 400
BANDWIDTH = 3.0
RIDGE = 1e-3
PARTS = 16
FOLDS, HELD_OUT = 4, 2
GOOD = 0.7

KINDS = {
    "upper": range(0x41, 0x5B), "lower": range(0x61, 0x7B), "digit": range(0x30, 0x3A), "space": (9, 10, 13, 32),
    "line": (10,), "stop": b".,;:?'\"-", "shout": b"!", "bar": b"|", "symbol": b"#$%&*+/<=>@\\^_`~[]{}()", "wide": range(0x80, 0x100),
}
TABLE = np.zeros((256, len(KINDS)))
for _kind, _codes in enumerate(KINDS.values()):
    TABLE[list(_codes), _kind] = 1


def statistics(text: str) -> list[float]:
    """The numbers a text is judged by; an empty text has zeros."""
    raw, words = text.encode(), text.split()
    n = len(words)
    if not n:
        return [0.0] * (len(KINDS) + 6)
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ TABLE / len(raw)
    capitals = sum(map(str.isupper, words)) / n
    return [
        *np.sqrt(shares).tolist(), np.log1p(n), len(raw) / n / 10, len(set(words)) / n * (1 + np.log1p(n) / 5),
        sum(map(eq, words, words[1:])) / n, len(zlib.compress(raw, 1)) / len(raw), capitals,
    ]


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    knots: tuple[np.ndarray, np.ndarray] = (np.array([0.0]), np.array([0.5]))

    def features(self, stats: np.ndarray) -> np.ndarray:
        """cos(xW + b) for fixed random W and b, with a constant; x are the standardised statistics."""
        random = np.random.default_rng(7)
        turns = random.normal(0, 1 / BANDWIDTH, (len(self.centre), FEATURES))
        x = np.clip((stats - self.centre) / self.scale, -6, 6)
        waves = np.cos(x @ turns + random.uniform(0, 2 * np.pi, FEATURES)) * (2 / FEATURES) ** 0.5
        return np.column_stack([waves, np.ones(len(stats))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        raw = self.features(stats) @ self.weights if self.weights is not None else np.zeros(len(stats))
        return np.interp(raw, *self.knots)


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing means of y over x by pooling neighbours that break the order: places and values."""
    order = np.argsort(x, kind="stable")
    pools: list[list[float]] = []  # sum of x, sum of y, count
    for a, b in zip(x[order].tolist(), y[order].tolist(), strict=True):
        pools.append([a, b, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            top = pools.pop()
            pools[-1] = [p + q for p, q in zip(pools[-1], top, strict=True)]
    sums = np.array(pools)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def fit(sample: DataFrame) -> QualityModel:
    """Learn from text and label (1: good). Without labels every text scores 0.5."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"stats": [statistics(t) for t in batch["text"]], "label": batch["label"]})

    rows = cut_lineage(sample.mapInPandas(measure, "stats array<double>, label int").repartition(PARTS))
    width = len(KINDS) + 6
    each = [F.get("stats", F.lit(i)) for i in range(width)]
    sums = rows.agg(F.count("*"), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    if not sums[0]:
        return QualityModel(np.zeros(width), np.ones(width))
    model = QualityModel(np.array(sums[1 : width + 1]), np.maximum(np.array(sums[width + 1 :]), 1e-3))

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = model.features(np.array(batch["stats"].tolist()))
            total += z.T @ np.column_stack([z, batch["label"].to_numpy()])
        yield pd.DataFrame({"sums": [total.tobytes()]})

    parts = rows.mapInPandas(equations, "sums binary").collect()
    total = sum(np.frombuffer(r["sums"]).reshape(FEATURES + 1, FEATURES + 2) for r in parts)
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * sums[0] / FEATURES * np.eye(FEATURES + 1), total[:, -1])

    def raw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = model.features(np.array(batch["stats"].tolist())) @ model.weights
            yield pd.DataFrame({"x": scores, "label": batch["label"]})

    seen = rows.mapInPandas(raw, "x double, label int").toPandas()
    model.knots = isotonic(seen["x"].to_numpy(), seen["label"].to_numpy().astype(float))
    return model


def score_documents(documents: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """The documents with the probability, 0 to 1, that their text is good; null counts as empty."""

    def score(texts: list[str | None]) -> tuple[np.ndarray]:
        return (model.score(np.array([statistics(t or "") for t in texts])),)

    return add_columns(documents, "text", f"{name} double", score, keep=True)


def fit_documents(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from the labels outside the held-out fold."""
    known = labels.filter(fold(F.col("doc_id"), FOLDS) != HELD_OUT)
    return fit(labelled_sample(documents, known, "quality", SAMPLE_ROWS))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents: doc_id, held_out, score, predicted (1: good)."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_documents(documents, read_table(spark, data_dir, "labels"))
    held_out = (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out")
    scored = score_documents(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out, "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
