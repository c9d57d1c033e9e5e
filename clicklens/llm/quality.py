"""Quality classifier for graded ratings: an ordinal cumulative-link model.

All grades share one set of weights on hashed text features, and ordered
thresholds part the grades. The model gives the expected grade and the
probability of reaching each grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.labelled import MOST_ROWS, labelled_sample
from clicklens.llm.words import hash_words, small_batches

#: Bins for hashed runs of three bytes.
BINS = 1024
STEPS = 200
RIDGE = 1e-4
#: Bytes turned into features at once.
PIECE = 1 << 20


def features(texts: pa.Array) -> np.ndarray:
    """A row per text: shares of hashed byte runs, repeated words, and length.

    A null or empty text has zeros only.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    out = np.zeros((len(texts), BINS + 2), np.float32)
    for row, (begin, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        for at in range(begin, end - 2, PIECE):
            part = data[at : min(at + PIECE + 2, end)].astype(np.uint32)
            runs = part[:-2] | part[1:-1] << 8 | part[2:] << 16
            out[row, :BINS] += np.bincount((runs * np.uint32(2654435761)) >> np.uint32(22), minlength=BINS)
    out[:, :BINS] = np.sqrt(out[:, :BINS] / np.maximum(out[:, :BINS].sum(axis=1, keepdims=True), 1))
    bounds, hashes = hash_words(texts)
    counts = np.diff(bounds)
    same = np.zeros(len(hashes), bool)
    same[1:] = hashes[1:] == hashes[:-1]
    same[bounds[:-1][counts > 0]] = False  # a text's first word follows none
    again = np.concatenate([[0], np.cumsum(same)])
    out[:, BINS] = np.sqrt((again[bounds[1:]] - again[bounds[:-1]]) / np.maximum(counts, 1))
    out[:, BINS + 1] = np.log1p(counts) / 10
    return out


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        rows = [row.tobytes() for row in features(batch["text"])]
        yield pa.RecordBatch.from_arrays([batch["label"], pa.array(rows, pa.binary())], ["label", "features"])


class Model(NamedTuple):
    """weights: shared by all grades; thresholds: ordered, one below each grade but the first."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reached(self, x: np.ndarray) -> np.ndarray:
        """Probability of reaching each grade from 1 up."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - (x @ self.weights)[:, None], -50, 50)))

    def rate(self, text: str | Column) -> Column:
        """``expected`` grade and ``reached``: the probability of each grade from 1 up or more."""

        def rate(texts: pa.Array) -> pa.Array:
            parts = [self.reached(features(texts.slice(at, 256))) for at in range(0, len(texts), 256)]
            reached = np.concatenate([*parts, np.zeros((0, len(self.thresholds)))])
            return pa.StructArray.from_arrays(
                [pa.array(reached.sum(axis=1)), pa.array(list(reached), pa.list_(pa.float64()))], ["expected", "reached"]
            )

        return F.arrow_udf(rate, "expected double, reached array<double>")(text)


def fit(texts: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS) -> Model:
    """Learn from at most ``most_rows`` rated texts.

    ``texts`` has ``id`` and ``text``; ``labels`` has ``id`` and ``label``, a
    grade from 0 up. Rows with a null id or label are not used. Without
    ratings, every text reaches grade 1 with probability 0.5.
    """
    sample = labelled_sample(texts, labels, most_rows).mapInArrow(_featured, "label int, features binary").toArrow()
    grades = sample["label"].to_numpy()
    x = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32).reshape(-1, BINS + 2)
    top = max(int(grades.max(initial=0)), 1)
    if not len(grades):
        return Model(np.zeros(BINS + 2), np.zeros(top))
    center, scale = x.mean(axis=0), x.std(axis=0) + 1e-2
    x = ((x - center) / scale).astype(np.float32)
    above = (grades[:, None] >= np.arange(1, top + 1)).astype(float)
    share = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3)
    first = np.log((1 - share) / share)
    # Thresholds are the first one plus positive steps, so they stay in order.
    values = np.concatenate([np.zeros(x.shape[1]), first[:1], np.log(np.maximum(np.diff(first), 1e-2))])
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        weights, steps = values[: x.shape[1]], np.exp(values[x.shape[1] + 1 :])
        thresholds = values[x.shape[1]] + np.concatenate([[0.0], np.cumsum(steps)])
        slope, by_threshold = _slopes((x @ weights.astype(np.float32)).astype(float), thresholds, grades)
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([slope.astype(np.float32) @ x / len(x) + RIDGE * weights, later[:1], later[1:] * steps])
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        values = values - 0.03 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    weights = values[: x.shape[1]] / scale
    thresholds = values[x.shape[1]] + np.concatenate([[0.0], np.cumsum(np.exp(values[x.shape[1] + 1 :]))])
    return Model(weights, thresholds + center @ weights)


def _slopes(level: np.ndarray, thresholds: np.ndarray, grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the mean negative log-likelihood by each text's level and by each threshold."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    low, high = (1 / (1 + np.exp(np.clip(level - edges[grades + i], -50, 50))) for i in (0, 1))
    chance = np.maximum(high - low, 1e-12)
    at_low, at_high = low * (1 - low) / chance, high * (1 - high) / chance
    inner = np.bincount(grades, at_low, minlength=len(edges)) - np.bincount(grades + 1, at_high, minlength=len(edges))
    return at_high - at_low, inner[1:-1] / len(level)
