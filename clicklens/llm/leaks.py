"""Find benchmark items in texts, allowing for a share of wrong characters."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.fuzzy import Pieces, plain
from clicklens.llm.tables import written

#: Errors allowed per hundred characters of an item.
ERRORS = 6
#: Items sent to all tasks at once, and about how many bytes of them.
ITEMS = 5_000
ITEM_BYTES = 1 << 24

_FOUND = pa.list_(pa.struct([("item", pa.int32()), ("first_word", pa.int64()), ("edits", pa.int32())]))


class Item:
    """An item prepared for bit-parallel edit distance."""

    def __init__(self, phrase: str):
        self.length = len(phrase)
        self.places: dict[str, int] = {}
        for i, letter in enumerate(phrase):
            self.places[letter] = self.places.get(letter, 0) | 1 << i

    def nearest(self, window: str) -> tuple[int, int]:
        """The least edit distance to any part of the window, and where that part ends.

        One step per character updates a whole column of the distance table,
        kept as bits that say where it rises and falls.
        """
        whole = (1 << self.length) - 1
        top = 1 << (self.length - 1)
        rises, falls, distance = whole, 0, self.length
        best = (distance, 0)
        for end, letter in enumerate(window, 1):
            same = self.places.get(letter, 0)
            diagonal = (((same & rises) + rises) ^ rises) | same | falls
            right_up = falls | ~(diagonal | rises) & whole
            right_down = rises & diagonal
            distance += bool(right_up & top) - bool(right_down & top)
            right_up = right_up << 1 & whole
            right_down = right_down << 1 & whole
            rises = right_down | ~(diagonal | right_up) & whole
            falls = right_up & diagonal
            if distance < best[0]:
                best = (distance, end)
        return best


class Leaks:
    """Searches texts for a bounded list of items."""

    def __init__(self, items: list[str]):
        self.items = items
        self.pieces: Pieces | None = None

    def __getstate__(self) -> dict:
        return {"items": self.items, "pieces": None}

    def search(self, text: str | None) -> list[dict]:
        """Each item found, at its best place: first word (from 0) and edits."""
        if self.pieces is None:
            self.pieces = Pieces((item, len(item) * ERRORS // 100) for item in self.items)
            self.prepared = [Item(item) for item in self.items]
        words, best = plain(text), {}
        for number, first, last in self.pieces.candidates(words):
            item, errors = self.pieces.phrases[number]
            begin = max(first, 0)
            window = words[begin : last + len(item) + errors]
            at = window.find(item)
            edits, end = (0, at + len(item)) if at >= 0 else self.prepared[number].nearest(window)
            if edits <= errors:
                best[number] = min(best.get(number, (edits, begin + end)), (edits, begin + end))
        return [
            {"item": number, "first_word": words.count(" ", 0, max(end - len(self.items[number]), 0) + 1) - 1, "edits": edits}
            for number, (edits, end) in sorted(best.items())
        ]

    def found(self, text: str | Column) -> Column:
        def search(texts: pa.Array) -> pa.Array:
            return pa.array([self.search(value.as_py()) for value in texts], _FOUND)

        return F.arrow_udf(search, "array<struct<item:int,first_word:long,edits:int>>")(text)


def _block_count(items: DataFrame) -> int:
    """How many blocks keep both the number and the bytes of their items bounded."""
    count, size = items.where("text is not null").agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    return max(1, -(-count // ITEMS), -(-size // ITEM_BYTES))


def _blocks(items: DataFrame, blocks: int) -> Iterator[tuple[list, Leaks]]:
    """Items with words, one block at a time: their ids and the search."""
    items = items.where("text is not null").select("id", "text")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        rows = [(row.id, words) for row in rows if (words := plain(row.text))]
        yield [id for id, _ in rows], Leaks([words for _, words in rows])


def find_leaks(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a text and a benchmark item that it holds.

    Both tables have ``id`` and ``text``. Case, punctuation and white space
    don't matter, and up to 6 % of an item's characters may be wrong. Returns
    ``id``, ``item_id``, ``first_word`` (where the best match begins, from 0)
    and ``edits``. Null and empty texts hold nothing, and null, empty or
    wordless items are in nothing. Repeated rows give repeated pairs. Items go
    to the tasks in blocks, each against all texts. A block's hits are written
    before the next block is fetched.
    """
    kind = items.select("id").dtypes[0][1]
    parts = []
    for ids, leaks in _blocks(items, _block_count(items)):
        names = F.lit(ids).cast(f"array<{kind}>")
        hits = texts.select("id", F.explode(leaks.found("text")).alias("hit"))
        hits = hits.select("id", F.get(names, "hit.item").alias("item_id"), "hit.first_word", "hit.edits")
        parts.append(written(hits, "leaks"))
    return reduce(DataFrame.unionByName, parts)


def without_leaks(df: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``df`` whose text holds no benchmark item, with all their columns."""
    blocks = _block_count(items)
    if blocks == 1:
        _, leaks = next(_blocks(items, blocks))
        return df.where(F.size(leaks.found(F.col(text))) == 0)
    rows = written(df.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")), "numbered")
    leaking = [
        written(rows.where(F.size(leaks.found(F.col("row")[text])) > 0).select("number"), "leaking")
        for _, leaks in _blocks(items, blocks)
    ]
    return rows.join(reduce(DataFrame.unionByName, leaking).distinct(), "number", "left_anti").select("row.*")
