"""Quality classifier: hashed word n-grams, logistic regression, FTRL updates.

Words and runs of marks, alone and in pairs, are hashed to a fixed number of
weights. A pair of one word with itself is one feature for all words. Counts are
scaled to unit length, so long and short texts weigh the same. The model learns
on the driver from a bounded sample of labelled rows and scores whole texts in
tasks, as sparse dot products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contigflow.llm.labelled import held_out, training_rows
from contigflow.llm.words import WORDS_AND_MARKS, mix, word_hashes

BITS = 18
_SHIFT = np.uint64(64 - BITS)
_TWICE = np.uint64(0x5851F42D4C957F2D)


def features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(weight indexes, values) of each row's text."""
    for start in range(0, len(column), 256):
        words, bounds = word_hashes(column.slice(start, 256), WORDS_AND_MARKS)
        pairs = np.where(words[1:] == words[:-1], _TWICE, mix(words[:-1] * np.uint64(31) + words[1:]))
        words, pairs = (words >> _SHIFT).astype(np.int64), (pairs >> _SHIFT).astype(np.int64)
        for a, b in zip(bounds[:-1], bounds[1:]):
            at, count = np.unique(np.concatenate((words[a:b], pairs[a : max(a, b - 1)])), return_counts=True)
            yield at, count / max(np.sqrt(np.sum(count * count)), 1)


@dataclass
class FollowTheLeader:
    """Logistic regression by follow-the-regularised-leader with a rate for each weight."""

    rate: float = 3.0
    l1: float = 0.01
    l2: float = 1.0

    def __post_init__(self):
        self.z, self.n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        z = self.z[at]
        step = (1 + np.sqrt(self.n[at])) / self.rate + self.l2
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / step)

    def learn(self, at: np.ndarray, value: np.ndarray, label: int) -> None:
        at, value = np.append(at, 1 << BITS), np.append(value, 1.0)  # the last weight is the intercept
        weights = self.weights(at)
        slope = (probability(weights @ value) - label) * value
        grown = self.n[at] + slope * slope
        self.z[at] += slope - (np.sqrt(grown) - np.sqrt(self.n[at])) / self.rate * weights
        self.n[at] = grown


def probability(margin):
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(features(batch.column("text")))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("label"),
                pa.array([at.astype(np.int32).tobytes() for at, _ in found], pa.binary()),
                pa.array([value.astype(np.float32).tobytes() for _, value in found], pa.binary()),
            ],
            ["doc_id", "label", "at", "value"],
        )


def train_quality(rows: DataFrame, epochs: int = 4, seed: int = 5) -> np.ndarray:
    """Weights learned from `rows` (doc_id, text, label 0 or 1), whose number the caller bounds.

    Without rows all weights are 0 and every score is one half.
    """
    found = rows.select(F.col("doc_id").cast("long"), "text", "label").mapInArrow(
        _feature_rows, "doc_id long, label int, at binary, value binary"
    )
    sample = found.toArrow().sort_by("doc_id")
    label = sample.column("label").to_pylist()
    at = [np.frombuffer(x, np.int32) for x in sample.column("at").to_pylist()]
    value = [np.frombuffer(x, np.float32) for x in sample.column("value").to_pylist()]
    model, order = FollowTheLeader(), np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(label)):
            model.learn(at[i], value[i], label[i])
    return model.weights().astype(np.float32)


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) of each row: the probability that its text is labelled 1. Null reads as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margin = [weights[at] @ value + weights[-1] for at, value in features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(probability(np.array(margin, np.float64)))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, score double"
    )


def quality_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.3, sample_rows: int = 10000) -> DataFrame:
    """(doc_id, held_out, score, predicted) of each row of `documents`.

    Learns `labels.quality` from at most `sample_rows` labelled documents, none
    of the held-out fifth. Empty texts are scored by what the model knows of
    texts without words. Rows that repeat a doc_id are scored each by its text.
    """
    weights = train_quality(training_rows(documents, labels, "quality", 5, 0, sample_rows))
    return score_quality(documents, weights).select(
        "doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
