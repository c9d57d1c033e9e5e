"""Toxicity classifier that learns to ignore which group a text mentions.

Logistic regression on the presence of telling words. A labelled text that
names a group is also read with other groups in its place, and every change
of score between the readings is penalised.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.labelled import MOST_ROWS, labelled_sample
from clicklens.llm.tables import written
from clicklens.llm.words import hash_word, hash_words, parts, small_batches

#: Terms for groups of people; those of one line can stand in for one another.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "muslims", "christians", "jews", "hindus", "buddhists", "atheists", "immigrants", "refugees",
     "foreigners", "gays", "lesbians"),
    ("woman", "man", "girl", "boy", "christian", "jew", "hindu", "buddhist", "immigrant", "refugee", "foreigner"),
    ("female", "male", "muslim", "jewish", "catholic", "atheist", "gay", "lesbian", "bisexual", "straight", "transgender", "black", "white",
     "asian", "african", "latino", "disabled", "blind", "deaf", "old", "young"),
)
#: Readings of each text that names a group, each with other groups in their place.
SWAPS = 4
#: Bytes of the word beginnings that count as words too, to know a stem by any ending.
STEMS = (4, 5, 6, 7, 8)
#: Telling words kept, and texts that a word must occur in.
WORDS = 400
LEAST_TEXTS = 3
SWAP_PENALTY = 10.0
RIDGE = 0.02

#: Word boundaries: all ASCII characters but letters and digits.
_BYTES = np.arange(256)
GAPS = (_BYTES < 128) & ~(
    ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122))
)


class Model(NamedTuple):
    """Sorted word hashes with their weights, and the bias."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def logits(self, texts: pa.Array) -> np.ndarray:
        out = np.full(len(texts), self.bias)
        for begin, end in parts(texts):
            rows, words = present(texts.slice(begin, end - begin), self.words)
            out[begin:end] += np.bincount(rows, self.weights[words], minlength=end - begin)
        return out

    def score(self, text: str | Column) -> Column:
        """Probability from 0 to 1 that a text is toxic; a null text counts as empty."""

        def score(texts: pa.Array) -> pa.Array:
            return pa.array(1 / (1 + np.exp(-np.clip(self.logits(texts), -50, 50))))

        return F.arrow_udf(score, "double")(text)


def present(texts: pa.Array, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the given words occur in which texts: row and word numbers."""
    bounds, hashes = hash_words(texts, GAPS, STEMS)
    hashes = hashes.ravel()
    maybe = np.zeros(1 << 16, bool)
    maybe[words & np.uint64(0xFFFF)] = True
    at = np.flatnonzero(maybe[hashes & np.uint64(0xFFFF)])
    word = np.minimum(np.searchsorted(words, hashes[at]), len(words) - 1)
    same = words[word] == hashes[at]
    at, word = at[same], word[same]
    row = np.searchsorted(bounds, at // (1 + len(STEMS)), "right") - 1
    return np.divmod(np.unique(row * len(words) + word), len(words))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of a batch hold each word, and how many toxic ones."""
    for batch in small_batches(batches):
        bounds, hashes = hash_words(batch["text"], GAPS, STEMS)
        own = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        toxic = np.repeat(batch["label"].to_numpy(), [len(words) for words in own])
        words, place, texts = np.unique(np.concatenate([*own, hashes[:0, 0]]), return_inverse=True, return_counts=True)
        hits = np.bincount(place, toxic, minlength=len(words)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(texts), pa.array(hits)], ["word", "texts", "toxic"])


def _telling(sample: DataFrame, share: float) -> np.ndarray:
    """The words whose share of toxic texts departs most from the usual one."""
    usual = F.col("texts") * share
    surprise = F.abs(F.col("toxic") - usual) / F.sqrt(usual * (1 - share) + 1)
    counts = sample.mapInArrow(_word_counts, "word long, texts long, toxic long").groupBy("word")
    found = (
        counts.agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .where(F.col("texts") >= LEAST_TEXTS)
        .withColumn("surprise", surprise)
        .where("surprise > 2")
        .orderBy(F.desc("surprise"), "word")
        .limit(WORDS)
    )
    return found.select("word").toArrow()["word"].to_numpy().view(np.uint64)


class Swap:
    """Puts other groups in the place of those that a text names."""

    def __init__(self, identity_terms: Sequence[Sequence[str]]):
        self.places = {term: (line, place) for line in identity_terms for place, term in enumerate(line)}
        edge = "0-9A-Za-z\u0080-\U0010ffff"
        terms = "|".join(map(re.escape, self.places)) or "(?!)"
        self.pattern = re.compile(f"(?<![{edge}])(?:{terms})(?![{edge}])", re.ASCII | re.IGNORECASE)

    def readings(self, text: str | None, row: int) -> list[str]:
        """The text with its terms moved on by several steps, or nothing if it names no group."""
        if not text or not self.pattern.search(text):
            return []

        def other(step: int):
            def other(term: re.Match) -> str:
                line, place = self.places[term[0].lower()]
                return line[(place + 1 + step % max(len(line) - 1, 1)) % len(line)]

            return other

        return [self.pattern.sub(other(row * SWAPS + swap), text) for swap in range(SWAPS)]


def _known_words(words: np.ndarray, swap: Swap):
    """The telling words of each labelled text; then, without a label, those of its readings beside the text's own."""

    def listed(texts: pa.Array) -> pa.Array:
        rows, found = present(texts, words)
        own = np.split(found, np.searchsorted(rows, np.arange(1, len(texts))))
        return pa.array(own[: len(texts)], pa.list_(pa.int64()))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            own = listed(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["label"], own, pa.nulls(len(own), own.type)], ["label", "words", "swapped"])
            readings = [(row, other) for row, text in enumerate(batch["text"]) for other in swap.readings(text.as_py(), row)]
            rows = pa.array([row for row, _ in readings], pa.int64())
            other = listed(pa.array([text for _, text in readings], pa.string()))
            yield pa.RecordBatch.from_arrays([pa.nulls(len(rows), pa.int32()), own.take(rows), other], ["label", "words", "swapped"])

    return known


def _marks(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """A row per list with 1 at the listed places."""
    lists = lists.combine_chunks()
    out = np.zeros((len(lists), width))
    out[np.repeat(np.arange(len(lists)), pc.list_value_length(lists).fill_null(0)), lists.flatten()] = 1
    return out


def fit(
    texts: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> Model:
    """Learn from at most ``most_rows`` labelled texts.

    ``texts`` has ``id`` and ``text``; ``labels`` has ``id`` and ``label`` (1:
    toxic, 0: not). Rows with a null id or label are not used. Without
    labels, or with one label only, every text gets the same low or high score.
    ``identity_terms`` lists lower-case terms for groups of people, in lines
    of terms that can stand in for one another.
    """
    sample = written(labelled_sample(texts, labels, most_rows), "labelled")
    rows, toxic = sample.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = (toxic + 0.5) / (rows + 2)
    identity = [hash_word(term) for line in identity_terms for term in line]
    chosen = np.union1d(_telling(sample, share), np.array(identity, np.uint64))
    seen = sample.mapInArrow(_known_words(chosen, Swap(identity_terms)), "label int, words array<long>, swapped array<long>").toArrow()
    read = seen.filter(pc.is_valid(seen["label"]))
    toxic = read["label"].to_numpy().astype(float)
    x = _marks(read["words"], len(chosen) + 1)
    x[:, -1] = 1
    swapped = seen.filter(pc.is_null(seen["label"]))
    changes = np.zeros((x.shape[1], x.shape[1]))
    for begin in range(0, len(swapped), 4096):
        part = swapped.slice(begin, 4096)
        change = _marks(part["words"], x.shape[1]) - _marks(part["swapped"], x.shape[1])
        changes += change.T @ change / SWAPS
    ridge = np.full(x.shape[1], RIDGE)
    ridge[-1] = 1e-6
    fixed = np.diag(ridge) + SWAP_PENALTY * changes
    weights = np.zeros(x.shape[1])
    weights[-1] = np.log(share / (1 - share))
    for _ in range(30 if 0 < toxic.sum() < len(toxic) else 0):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (guess - toxic) + fixed @ weights
        step = np.linalg.solve((x * (guess * (1 - guess))[:, None]).T @ x + fixed, slope)
        weights -= step * min(1, 4 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-4:
            break
    return Model(chosen, weights[:-1], float(weights[-1]))
