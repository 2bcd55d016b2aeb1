"""Toxicity scores from an FTRL-proximal logistic regression over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowforge.llm.storage import map_texts, stored
from flowforge.session import ship_package

BITS = 20
MAX_TRAINING_ROWS = 20_000
CACHED_WORDS = 500_000
STEM = 5  # bytes


class _WordHashes(dict):
    """64-bit hashes of words and of their stems, remembered up to a bound."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_digest(word) + xxhash.xxh64_digest(word[:STEM], 1)
        return value


_HASHES = _WordHashes()


def features(text: bytes | None) -> np.ndarray:
    """Distinct hashed features of a whole text: words, their stems, pairs of neighbours, pairs with one word between."""
    words = (text or b"").lower().replace(b".", b" ").replace(b",", b" ").split()
    h, stems = np.frombuffer(b"".join(map(_HASHES.__getitem__, words)), np.uint64).reshape(-1, 2).T
    pairs = [h[:-step] * np.uint64(0x9E3779B97F4A7C15) + h[step:] * np.uint64(2 * step + 1) for step in (1, 2)]
    mixed = np.concatenate([h, stems, *pairs]) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique((mixed >> np.uint64(64 - BITS)).astype(np.int32))


class Ftrl:
    """FTRL-proximal updates: each coordinate has its own rate, and small weights are exactly zero.

    ``l1`` above the number of passes leaves a feature of a single text without weight.
    """

    def __init__(self, intercept: float, rate: float = 2.0, smooth: float = 1.0, l1: float = 8.0, l2: float = 0.0):
        self.intercept, self.rate, self.smooth, self.l1, self.l2 = intercept, rate, smooth, l1, l2
        self.pull, self.squares = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull = self.pull[at]
        strength = (self.smooth + np.sqrt(self.squares[at])) / self.rate + self.l2
        return -np.sign(pull) * np.maximum(np.abs(pull) - self.l1, 0) / strength

    def learn(self, at: np.ndarray, label: int) -> None:
        now, seen = self.weights(at), self.squares[at]
        slope = logistic(self.intercept + now.sum()) - label
        self.pull[at] += slope - (np.sqrt(seen + slope * slope) - np.sqrt(seen)) / self.rate * now
        self.squares[at] = seen + slope * slope


def logistic(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -500, 500))))


class ToxicityModel:
    """Non-zero weights by feature, and the log-odds of a text without any."""

    def __init__(self, at: np.ndarray, weights: np.ndarray, intercept: float):
        self.at, self.weights, self.intercept = at, weights, intercept
        self._dense = None

    def __getstate__(self) -> dict:
        return {"at": self.at, "weights": self.weights, "intercept": self.intercept, "_dense": None}

    def score(self, text: bytes | None) -> float:
        if self._dense is None:
            self._dense = np.zeros(1 << BITS, np.float32)
            self._dense[self.at] = self.weights
        return logistic(self.intercept + float(self._dense[features(text)].sum()))


def train(docs: DataFrame, labels: DataFrame, epochs: int = 5, max_rows: int = MAX_TRAINING_ROWS, seed: int = 7,
          id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit on the labelled documents, at most ``max_rows`` of them, drawn by a hash of their id.

    Rows without a label or id are left out; a document labelled twice is toxic if
    any label says so. Without labelled rows every text scores low.
    Features are made in parallel; the updates run over that bounded sample in one task.
    """
    order = F.xxhash64(F.lit(seed), F.col("key"))
    chosen = (labels.select(F.col(id_col).alias("key"), F.col(label_col).cast("int").alias("label")).dropna()
              .groupBy("key").agg(F.max("label").alias("label"))
              .withColumn("draw", order).orderBy("draw", "key").limit(max_rows))
    chosen = stored(chosen, "toxicity-labels")
    n, positive = chosen.agg(F.count("*"), F.sum("label")).first()
    intercept = float(np.log(((positive or 0) + 1) / (n - (positive or 0) + 10)))
    texts = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "key")
    made = map_texts(texts, F.struct("draw", "label"), "text",
                     lambda part: [pa.array([features(t) for t in part], pa.list_(pa.int32()))], "at array<int>")
    made = stored(made.select("doc_id.*", "at"), "toxicity-features")
    ship_package(docs.sparkSession)

    def fit(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = Ftrl(intercept)
        rows = [row for part in parts for row in zip(part["at"], part["label"])]
        for at, label in rows * epochs:
            model.learn(at, label)
        weights = model.weights()
        kept = np.flatnonzero(weights)
        yield pd.DataFrame({"at": kept, "weight": weights[kept]})

    found = (made.repartition(1).sortWithinPartitions("draw").select("at", "label")
             .mapInPandas(fit, "at int, weight double").toPandas())
    return ToxicityModel(found["at"].to_numpy(np.int32), found["weight"].to_numpy(np.float32), intercept)


def toxicity(model: ToxicityModel) -> Callable[[str], Column]:
    """A function from the name of a text column to its score from 0 to 1. Missing and empty texts get the score of no evidence."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t) for t in texts.to_pylist()], pa.float64())

    return lambda text: score(F.col(text).cast("binary"))
