"""Group spelling variants: words that differ in one letter, found with an FM-index.

One wrong letter leaves at least one half of a word whole. Words that share a
half meet in one group, and groups are indexed together: suffix ranks of the
delimited words let a search match that half exactly and then extend across
the other half with one error. Read from the front, the index serves first
halves; over the words reversed, the same search serves last halves.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.tables import whole_groups, written

#: Runs of Latin letters, with and without accents.
LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A near word this many times as frequent is taken for the intended form.
TIMES = 10
#: Words of one group that are indexed at once; larger groups are searched in blocks.
BLOCK = 20_000


def vocabulary(df: DataFrame, id: str = "doc_id", text: str = "text", damage: int = 31) -> DataFrame:
    """Words of at least seven letters that occur at least twice, with their count ``n``.

    Only A-Z count in lower case. For one in ``damage`` pairs of document and
    word, chosen by checksum, a letter is left out, so that a text collection
    without errors has some to group. 0 leaves all words as they are. A null
    text has no words, a null id counts as an empty one.
    """
    lower = F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase)
    runs = df.select(
        F.coalesce(F.col(id).cast("string"), F.lit("")).alias("id"),
        F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("run"),
    ).where(F.length("run") >= LEAST_LETTERS)
    word = F.col("run")
    if damage:
        chance = F.crc32(F.concat("id", F.lit(":"), "run"))
        gap = (chance % F.length("run")).cast("int")
        word = F.when(chance % damage == 0, F.concat(F.substring("run", F.lit(1), gap), F.substring("run", gap + 2, F.length("run")))).otherwise(word)
    counts = runs.select(word.alias("word")).where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= LEAST_COUNT)


class Index:
    """An FM-index over words, each read from a delimiter on.

    A range of suffix ranks stands for all words that begin alike. ``step``
    narrows ranges by one more letter.
    """

    def __init__(self, letters: np.ndarray, bounds: np.ndarray):
        """``letters`` are numbers from 1 up; word i has those from bounds[i] to bounds[i + 1]."""
        self.words, self.size, self.kinds = len(bounds) - 1, len(letters) + len(bounds) - 1, int(letters.max(initial=0)) + 1
        # Each word backwards, followed by its delimiter 0: its first letter stands beside the delimiter.
        word = np.repeat(np.arange(self.words), np.diff(bounds))
        text = np.zeros(self.size, np.int64)
        text[bounds[word] + bounds[word + 1] - 1 - np.arange(len(letters)) + word] = letters
        delimiters = bounds[1:] + np.arange(self.words)
        rank = text + self.words
        rank[delimiters] = np.arange(self.words)
        order, reach = np.argsort(rank, kind="stable"), 1
        while True:
            later = np.zeros(self.size, np.int64)
            later[: max(self.size - reach, 0)] = rank[reach:] + 1
            key = rank * (self.size + self.kinds + 1) + later
            order = np.argsort(key, kind="stable")
            own = key[order]
            rank = np.empty(self.size, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(own[1:] != own[:-1])])[: self.size]
            if not self.size or rank[order[-1]] == self.size - 1:
                break
            reach *= 2
        self.before = text[order - 1]
        self.word = np.searchsorted(delimiters, order)
        places = np.argsort(self.before, kind="stable")
        self.places = self.before[places] * self.size + places

    def step(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of the words that go on with the given letters."""
        return np.searchsorted(self.places, letter * self.size + low), np.searchsorted(self.places, letter * self.size + high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range numbers and letters by which the words of each range go on."""
        wide = np.flatnonzero(high - low > self.kinds)
        small = np.flatnonzero(high - low <= self.kinds)
        at, rows = _spread(low[small], high[small])
        pairs = np.unique(small[at] * self.kinds + self.before[rows])
        every = (wide[:, None] * self.kinds + np.arange(self.kinds)).ravel()
        at, letter = np.divmod(np.concatenate([pairs, every]), self.kinds)
        return at[letter > 0], letter[letter > 0]

    def ended(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range numbers and the words that end at each range."""
        first, last = self.step(np.zeros(len(low), np.int64), low, high)
        at, places = _spread(first, last)
        return at, self.word[self.places[places]]


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of each range, with the range's own number."""
    counts = high - low
    at = np.repeat(np.arange(len(low)), counts)
    return at, np.arange(len(at)) + (low - np.cumsum(counts) + counts)[at]


def one_error(index: Index, letters: np.ndarray, begin: np.ndarray, length: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a word with one inserted, deleted or replaced letter.

    Query i has ``length[i]`` letters from ``begin[i]`` on, of which the first
    ``exact[i]`` are matched exactly. All queries move on together, letter by letter.
    """
    query = np.arange(len(begin))
    low, high = np.zeros(len(begin), np.int64), np.full(len(begin), index.words)
    wrong = np.zeros((3, 0), np.int64)  # query, low, high of matches with their error behind them
    found = [np.zeros((2, 0), np.int64)]
    for place in range(int(length.max(initial=0)) + 1):
        ends = length[query] == place
        open_ = np.flatnonzero(exact[query] <= place)
        at, letter = index.branches(low[open_], high[open_])
        at = open_[at]
        to_low, to_high = index.step(letter, low[at], high[at])
        branch = np.stack([query[at], to_low, to_high])[:, to_high > to_low]
        wrong = np.concatenate([wrong, branch], axis=1)  # a letter more than the query has
        due = letters[np.minimum(begin[query] + place, len(letters) - 1)]
        other = (letter != due[at]) & ~ends[at]
        gap = open_[~ends[open_]]
        later = [branch[:, other[to_high > to_low]], np.stack([query[gap], low[gap], high[gap]])]

        last = length[wrong[0]] == place
        rows, words = index.ended(*wrong[1:, last])
        found.append(np.stack([wrong[0, last][rows], words]))
        wrong = wrong[:, ~last]
        wrong[1:] = index.step(letters[begin[wrong[0]] + place], *wrong[1:])
        wrong = np.concatenate([wrong[:, wrong[2] > wrong[1]], *later], axis=1)
        _, once = np.unique(wrong[0] * index.size + wrong[1], return_index=True)
        wrong = wrong[:, once]

        query, low, high, due = query[~ends], low[~ends], high[~ends], due[~ends]
        low, high = index.step(due, low, high)
        alive = high > low
        query, low, high = query[alive], low[alive], high[alive]
        if not len(query) and not wrong.shape[1]:
            break
    pairs = np.concatenate(found, axis=1)
    return tuple(np.divmod(np.unique(pairs[0] * index.words + pairs[1]), max(index.words, 1)))


def _same_first(letters: np.ndarray, ends: np.ndarray, a: np.ndarray, b: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Whether the last ``count`` letters before each pair of ends are equal."""
    same = np.ones(len(a), bool)
    left, back = np.flatnonzero(count > 0), 1
    while len(left):
        equal = letters[ends[a[left]] - back] == letters[ends[b[left]] - back]
        same[left[~equal]] = False
        left = left[equal & (count[left] > back)]
        back += 1
    return same


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a group: how many near words the group holds, and the most frequent."""
    for table in whole_groups(batches, "node"):
        node, n, backwards, asks, held = (table[c].to_numpy() for c in ("node", "n", "backwards", "asks", "held"))
        words = table["word"].combine_chunks()
        length = pc.utf8_length(words).to_numpy().astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum(length)])
        points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        letters = np.unique(points, return_inverse=True)[1] + 1
        word = np.repeat(np.arange(len(length)), length)
        turned = np.where(backwards[word], bounds[word] + bounds[word + 1] - 1 - np.arange(len(letters)), np.arange(len(letters)))
        letters = letters[turned]
        asking, holding = np.flatnonzero(asks), np.flatnonzero(held)
        kept = np.concatenate([np.arange(0), *(np.arange(bounds[i], bounds[i + 1]) for i in holding)]) if len(holding) < len(held) else slice(None)
        index = Index(letters[kept], np.concatenate([[0], np.cumsum(length[holding])]))
        half = np.where(backwards, (length + 1) // 2, length // 2)
        query, near = one_error(index, letters, bounds[asking], length[asking], half[asking])
        query, near = asking[query], holding[near]
        own = node[query] == node[near]
        query, near = query[own], near[own]
        # A pair that also shares its first half is counted by the search from the front.
        fits = np.minimum(length[query], length[near]) >= length[query] // 2
        again = backwards[query] & fits
        again[again] = _same_first(letters, bounds[1:], query[again], near[again], length[query[again]] // 2)
        query, near = query[~again], near[~again]
        place = np.empty(len(length), np.int64)
        place[pc.sort_indices(words).to_numpy()] = np.arange(len(length))
        order = np.lexsort((place[near], -n[near], query))
        query, near = query[order], near[order]
        query, first, counts = np.unique(query, return_index=True, return_counts=True)
        best = near[first]
        yield pa.RecordBatch.from_arrays(
            [words.take(pa.array(query)), pa.array(counts), pa.array(n[best]), words.take(pa.array(best))],
            ["word", "n_near", "near_n", "near"],
        )


def _grouped(words: DataFrame, block: int) -> DataFrame:
    """Each word in the groups of its halves, and of the halves that a word one letter off would have.

    Rows that ``ask`` look for near words; rows that are ``held`` can be
    found. A group beyond ``block`` rows is held in blocks, each asked by all.
    """
    length = F.length("word")
    sides = []
    for backwards in (False, True):
        half = [F.floor((length + more + int(backwards)) / 2).cast("int") for more in (-1, 0, 1)]
        turned = F.reverse("word") if backwards else F.col("word")
        size = F.explode(F.array_distinct(F.array(*half))).alias("size")
        sides.append(
            words.select("word", "n", F.lit(backwards).alias("backwards"), turned.alias("turned"), half[1].alias("half"), size)
            .select("word", "n", "backwards", (F.col("size") == F.col("half")).alias("asks"),
                    F.xxhash64("backwards", "size", F.substring("turned", F.lit(1), F.col("size"))).alias("group"))
        )
    rows = sides[0].unionByName(sides[1])
    # At most four rows a word, so large groups are few.
    large = rows.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")).where("blocks > 1")
    placed = rows.join(F.broadcast(written(large, "large-groups")), "group", "left")
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("word"), blocks).cast("int")
    where = F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(own))).alias("block")
    return placed.select("word", "n", "backwards", "asks", "group", own.alias("own"), where).select(
        F.xxhash64("group", "block").alias("node"), "word", "n", "backwards", "asks", (F.col("block") == F.col("own")).alias("held")
    )


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """Count each word's near words and name its likely form.

    ``words`` has distinct ``word`` and its count ``n``; null words and counts
    are left out. Two words are near if one inserted, deleted or replaced
    letter parts them. ``form`` is the most frequent near word (ties: the
    first in code-point order) if it is at least ten times as frequent, with
    its count ``form_n``, else null. An empty table gives an empty result.
    """
    words = words.where("word is not null and n is not null").select("word", F.col("n").cast("long").alias("n"))
    groups = _grouped(words, block).repartition("node").sortWithinPartitions("node")
    found = groups.mapInArrow(_compare, "word string, n_near long, near_n long, near string").groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    )
    form = -F.col("best.n") >= TIMES * F.col("n")
    return words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(form, F.col("best.near")).alias("form"), F.when(form, -F.col("best.n")).alias("form_n"),
    )


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``: the last form reached from each word, or the word itself.

    Each form is more frequent than the word before it, so a chain ends. Every
    pass doubles the steps taken.
    """
    forms = written(forms, "forms")
    roots = written(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        above = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(roots.join(above, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        roots = moved.drop("next")
        if moved.where("next is not null").isEmpty():
            return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
