"""Language-model scores of texts by online logistic mixing of bit predictors.

Each predictor knows, for the bytes before, how often each bit of the next
byte was set in the training texts. While a text is read, the predictions are
mixed with weights of their own for each bit place. The weights are refined
after the first few bytes and then after blocks that double up to a fixed
size, so short texts adapt them too. A unigram score over words stands beside
it as a base.

All words and contexts of the training texts are counted in full, in a table
dealt by word and context that grows with them. Texts are scored in groups of
bounded size: each lists what it holds, and gets only the counts of that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.tables import group_bounds, whole_groups, written
from clicklens.llm.words import hash_words, mix, small_batches

#: Bytes before the next one that each predictor looks at, and the predictors' weights before a text begins.
LENGTHS = (2, 3, 5)
FIRST_WEIGHTS = (0.15, 0.3, 0.65)
#: Bytes before the first refinement of the weights, most bytes between two, and how far each one goes.
FIRST_BLOCK = 4
BLOCK = 256
RATE = 0.002
#: Logits are kept in bytes, this many steps per unit.
UNIT = 16
#: Bytes of text in a group, and the least number of groups and of parts of the table.
GROUP = 1 << 25
GROUPS = 8
PARTS = 1024
#: Bytes of text scored side by side.
TOGETHER = 1 << 20
#: The token that closes each text, among the word hashes.
END = np.uint64((1 << 64) - 1)

_LONGEST = max(LENGTHS)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: Words come as kind 0, contexts as their length.
_KINDS = (0, *LENGTHS)


def _keys(data: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> list[np.ndarray]:
    """Each byte after the first few of a row, with the ``lengths`` bytes before it, as one number for each length."""
    keys = np.zeros((*data.shape[:-1], data.shape[-1] - _LONGEST), np.uint64)
    for before in range(_LONGEST, -1, -1):
        keys <<= np.uint64(8)
        keys |= data[..., _LONGEST - before : data.shape[-1] - before]
    return [keys & np.uint64((1 << 8 * (length + 1)) - 1) for length in lengths]


def _places(distinct: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each of ``keys`` stands in ``distinct``, which is sorted and holds them all.

    Most are found by one look at a table of hashes, which is much faster than
    sorting the keys with their places; only keys that lost their entry are searched.
    """
    size = len(distinct).bit_length() + 2
    table = np.zeros(1 << size, np.int64)
    table[distinct * _SPREAD >> np.uint64(64 - size)] = np.arange(len(distinct))
    places = table[keys * _SPREAD >> np.uint64(64 - size)]
    lost = distinct[places] != keys if len(distinct) else np.zeros(keys.shape, bool)
    places[lost] = np.searchsorted(distinct, keys[lost])
    return places


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, with the sum of their counts."""
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys)
    first = group_bounds(keys[order])[:-1]
    return keys[order][first], np.add.reduceat(counts[order], first)


def _listed(parts: int) -> Callable[[pa.Table], pa.Table]:
    """A function from a group of texts to its words and contexts, by part of the table.

    Their counts are those in training texts, so some are 0.
    """

    def listed(group: pa.Table) -> pa.Table:
        keys, counts = {kind: [] for kind in _KINDS}, {kind: [] for kind in _KINDS}
        for training in (True, False):
            for batch in small_batches(group.filter(pc.equal(group["training"], training)).to_batches()):
                texts = [bytes(_LONGEST), *((value.as_py() or "").encode() + bytes(_LONGEST) for value in batch["text"])]
                data = np.frombuffer(b"".join(texts), np.uint8)
                words = np.append(hash_words(batch["text"]).hashes, np.full(batch.num_rows, END))
                for kind, own in zip(_KINDS, (words, *_keys(data)), strict=True):
                    own, n = np.unique(own, return_counts=True)
                    keys[kind].append(own)
                    counts[kind].append(n * training)
        rows = []
        for kind in _KINDS:
            own, n = _summed(keys[kind], counts[kind])
            part = (mix(own >> np.uint64(8) if kind else own) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            part, own, n = part[order], own[order], n[order].astype(np.uint32)
            bounds = group_bounds(part)
            rows += [(int(part[a]) * 8 + kind, own[a:b].tobytes(), n[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        places, keys, counts = zip(*rows, strict=True)
        group_id = pa.array(np.full(len(rows), group["group"][0].as_py()))
        return pa.table([pa.array(places, pa.int64()), group_id, pa.array(keys, pa.binary()), pa.array(counts, pa.binary())], ["place", "group", "keys", "counts"])

    return listed


def _logits(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each byte after its context, how likely each of its bits was: eight logits in one number."""
    sums = []
    for bits in range(8, -1, -1):
        bounds = group_bounds(keys >> np.uint64(bits))
        sums.append(np.repeat(np.add.reduceat(counts, bounds[:-1]), np.diff(bounds)))
    sums = np.stack(sums, axis=1)
    logits = np.log((sums[:, 1:] + 0.4) / (sums[:, :-1] - sums[:, 1:] + 0.4))
    return np.clip(np.rint(logits * UNIT), -127, 127).astype(np.int8).view(np.uint64).ravel()


def _answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell each group what all training texts say of its words (counts) and contexts (logits)."""
    for table in whole_groups(batches, "place"):
        places = table["place"].to_numpy()
        bounds = group_bounds(places)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            part, kind = table.slice(a, b - a), int(places[a]) % 8
            keys = [np.frombuffer(own, np.uint64) for own in part["keys"].to_pylist()]
            distinct, total = _summed(keys, [np.frombuffer(own, np.uint32).astype(np.int64) for own in part["counts"].to_pylist()])
            values = _logits(distinct, total) if kind else total
            tokens, words = np.zeros((2, len(keys)), np.int64)
            if not kind:
                tokens[0], words[0] = total.sum(), np.count_nonzero(total)
            yield pa.RecordBatch.from_arrays(
                [
                    part["group"].combine_chunks(), pa.array(np.full(len(keys), kind)), part["keys"].combine_chunks(),
                    pa.array([values[np.searchsorted(distinct, own)].tobytes() for own in keys], pa.binary()), pa.array(tokens), pa.array(words),
                ],
                ["group", "kind", "keys", "values", "tokens", "words"],
            )


class Known:
    """What a group was told of its words or of its contexts of one length."""

    def __init__(self, answers: pa.Table, kind: int):
        own = answers.filter(pc.equal(answers["kind"], kind))
        keys, values = (np.frombuffer(b"".join(own[name].to_pylist()), np.uint64) for name in ("keys", "values"))
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]

    def of(self, keys: np.ndarray) -> np.ndarray:
        distinct, _ = np.unique(keys, return_counts=True)  # with counts numpy sorts, which is faster here than its hashing
        values = self.values[np.minimum(np.searchsorted(self.keys, distinct), len(self.keys) - 1)]
        return values[_places(distinct, keys)]


def _bits(texts: list[bytes], predictors: list[Known]) -> np.ndarray:
    """Bits that the mixed model needs for each text and its end; longest texts come first."""
    lengths = np.array([len(text) + 1 for text in texts])
    data = np.zeros((len(texts), _LONGEST + lengths[0]), np.uint8)
    for row, text in enumerate(texts):
        data[row, _LONGEST : _LONGEST + len(text)] = np.frombuffer(text, np.uint8)
    weights = np.zeros((len(predictors), len(texts), 1, 8), np.float32)
    weights += np.reshape(FIRST_WEIGHTS, (-1, 1, 1, 1)) / UNIT
    total = np.zeros(len(texts))
    begin = first = last = 0
    while begin < lengths[0]:
        end = min(begin + min(max(begin, FIRST_BLOCK), BLOCK), int(lengths[0]))
        rows = int(np.searchsorted(-lengths, -begin))
        if end > last:
            # One look at the counts serves many blocks: contexts recur, and finding them costs more than the mixing.
            first, last = begin, min(max(end, begin + TOGETHER // rows), int(lengths[0]))
            keys = _keys(data[:rows, first : last + _LONGEST])
            told = [known.of(own).view(np.int8).reshape(rows, last - first, 8) for known, own in zip(predictors, keys, strict=True)]
        inputs = [logits[:rows, begin - first : end - first].astype(np.float32) for logits in told]
        wrong = np.exp(np.minimum(-sum(x * w[:rows] for x, w in zip(inputs, weights, strict=True)), 30))
        if lengths[rows - 1] < end:
            wrong *= (np.arange(begin, end) < lengths[:rows, None])[..., None]
        total[:rows] += np.log(1 + wrong).sum(axis=(1, 2), dtype=float)
        error = wrong / (1 + wrong)
        for w, x in zip(weights, inputs, strict=True):
            w[:rows, 0] += RATE / UNIT**2 * np.einsum("rbp,rbp->rp", error, x)
        begin = end
    return total / np.log(2)


def _scored(group: pa.Table, answers: pa.Table) -> pa.Table:
    """Score the texts of a group; the first row also carries its share of the corpus totals."""
    vocabulary, *predictors = (Known(answers, kind) for kind in _KINDS)
    ends = int(vocabulary.of(np.array([END]))[0])
    out = []
    for batch in small_batches(group.to_batches()):
        bounds, hashes = hash_words(batch["text"])
        seen = vocabulary.of(hashes)
        sums = np.concatenate([[0], np.cumsum(np.log10(seen + 0.1))])[bounds]
        found = np.concatenate([[0], np.cumsum(seen > 0)])[bounds]
        texts = [(value.as_py() or "").encode() for value in batch["text"]]
        order = sorted(range(len(texts)), key=lambda row: -len(texts[row]))
        bits = np.zeros(len(texts))
        while order:
            together = max(1, min(64, TOGETHER // (len(texts[order[0]]) + 1)))
            rows, order = order[:together], order[together:]
            bits[rows] = _bits([texts[row] for row in rows], predictors)
        totals = np.zeros((2, len(texts)), np.int64)
        if not out:
            totals[:, 0] = [pc.sum(answers[name]).as_py() for name in ("tokens", "words")]
        out.append(
            pa.RecordBatch.from_arrays(
                [
                    batch["id"], pa.array(np.diff(bounds) + 1), pa.array(np.diff(found) + (ends > 0)), pa.array(np.diff(sums) + np.log10(ends + 0.1)),
                    pa.array(bits), pa.array([len(text) for text in texts], pa.int64()), *map(pa.array, totals),
                ],
                ["id", "n_tokens", "n_known", "logs", "bits", "n_bytes", "tokens", "words"],
            )
        )
    return pa.Table.from_batches(out)


def score_texts(df: DataFrame, training: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text with a model of the rows for which ``training`` holds.

    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (log10 probability of the
    words by smoothed counts), ``score`` (log10 probability of the text's
    bytes and its end by the mixed model) and ``bits_per_byte``. Words end
    at white space, and A-Z count as lower case for the base only.

    A null text counts as empty: an end alone. Repeated rows are scored each.
    An empty table gives an empty result, and without training rows all
    predictors start even. Other columns are not read.
    """
    kind = df.select(id).dtypes[0][1]
    texts = df.select(F.col(id).alias("id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = max(GROUPS, -(-size // GROUP))
    dealt = texts.withColumn("group", F.pmod(F.xxhash64("id", "text"), F.lit(groups)))
    listed = dealt.groupBy("group").applyInArrow(_listed(max(PARTS, groups)), "place long, group long, keys binary, counts binary")
    answers = listed.repartition("place").sortWithinPartitions("place").mapInArrow(
        _answered, "group long, kind long, keys binary, values binary, tokens long, words long"
    )
    columns = f"id {kind}, n_tokens long, n_known long, logs double, bits double, n_bytes long, tokens long, words long"
    scored = written(dealt.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(_scored, columns), "scores")
    tokens, distinct = scored.agg(*(F.coalesce(F.sum(name), F.lit(0)) for name in ("tokens", "words"))).first()
    smoothed = float(np.log10(tokens + 0.1 * (distinct + 1)))
    return scored.select(
        F.col("id").alias(id),
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * smoothed).alias("base_score"),
        (-F.col("bits") * float(np.log10(2))).alias("score"),
        (F.col("bits") / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )
