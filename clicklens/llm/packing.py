"""Cut tokenized texts into pieces and pack them into sequences of fixed length."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from clicklens.llm.tables import written
from clicklens.llm.words import small_batches

LENGTH = 2048
#: Closes every document.
END_ID = 0
#: Pieces packed together in one task. Each task leaves at most a few sequences half full.
TOGETHER = 25_000

#: How the byte-level vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The same vocabulary for a slower tokenizer that reads any text.
WHOLE_FILE = "byte_bpe_50k.json"
SPECIAL = {"<|endoftext|>": 50256}


@lru_cache(maxsize=1)
def encoding(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level tokenizer whose merge ranks a local file lists."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=1)
def _tokenizer(whole_file: str) -> Tokenizer:
    return Tokenizer.from_file(whole_file)


def token_ids(text: str, folder: str) -> np.ndarray:
    """Ids of a text by the vocabulary files of a folder."""
    try:
        return encoding(os.path.join(folder, RANKS_FILE)).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        # The fast tokenizer gives up on white space of about a million characters.
        return np.array(_tokenizer(os.path.join(folder, WHOLE_FILE)).encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(df: DataFrame, tokenizers: str | None = None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text, closed by id 0 and cut into pieces.

    Only texts longer than a sequence are cut. Their first piece takes what
    the whole ones leave. Returns the id, ``piece`` (from 0), ``start`` (ids
    before the piece), ``length`` and ``ids`` (little-endian unsigned 32-bit
    ids). A null or empty text is the closing id alone; repeated rows are
    repeated; other columns are not read; an empty table gives an empty
    result. ``tokenizers`` is a folder that every worker can open; without
    it the workers' own TOKENIZER_DIR counts.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = tokenizers or os.environ["TOKENIZER_DIR"]
        for batch in small_batches(batches):
            rows, pieces, starts, lengths, ids = [], [], [], [], []
            for row, value in enumerate(batch["text"]):
                tokens = token_ids(value.as_py() or "", folder)
                tokens = np.append(tokens, END_ID).astype("<u4")
                ends = range(len(tokens) % LENGTH or LENGTH, len(tokens) + 1, LENGTH)
                for piece, end in enumerate(ends):
                    start = ends[piece - 1] if piece else 0
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(end - start)
                    ids.append(tokens[start:end].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                ["id", "piece", "start", "length", "ids"],
            )

    kind = df.select(id).dtypes[0][1]
    texts = df.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return texts.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", id)


class OpenSequences:
    """Sequences with room left, found by a segment tree over remaining capacities."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.leaves = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.count = 0

    def _mark(self, room: int, step: int) -> None:
        at = room + self.leaves
        while at:
            self.filled[at] += step
            at >>= 1

    def _tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of at least ``length``."""
        at = length + self.leaves
        if self.filled[at]:
            return length
        while at > 1:
            if not at & 1 and self.filled[at + 1]:
                at += 1
                while at < self.leaves:
                    at = 2 * at if self.filled[2 * at] else 2 * at + 1
                return at - self.leaves
            at >>= 1
        return None

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece into the fullest sequence that holds it: its number and the offset there."""
        room = self._tightest(length)
        if room is None:
            room, sequence = self.capacity, self.count
            self.count += 1
        else:
            sequence = self.open[room].pop()
            self._mark(room, -1)
        if room > length:
            self.open[room - length].append(sequence)
            self._mark(room - length, 1)
        return sequence, self.capacity - room


def _pack(capacity: int, length: str):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        lengths = table[length].to_numpy()
        sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        bins = OpenSequences(capacity)
        for row in np.argsort(-lengths, kind="stable").tolist():
            sequences[row], offsets[row] = bins.place(int(lengths[row]))
        sequences += TaskContext.get().partitionId() << 32
        for name, values in (("sequence_id", sequences), ("offset", offsets)):
            table = table.append_column(name, pa.array(values))
        yield from table.to_batches()

    return pack


def best_fit(pieces: DataFrame, capacity: int = LENGTH, length: str = "length") -> DataFrame:
    """Pack pieces into as few sequences as best-fit decreasing finds.

    Returns all columns with ``sequence_id`` and ``offset`` (gapless from 0
    in each sequence), which replace input columns of these names. Lengths
    are from 1 to ``capacity``; rows with a null length are left out, as
    there is nothing to place. Ties and repeated rows are packed one by one.
    Pieces are dealt evenly to tasks that pack on their own, so carry small
    columns only.
    """
    pieces = written(pieces.drop("sequence_id", "offset").where(F.col(length).isNotNull()), "pieces")
    tasks = max(1, -(-pieces.count() // TOGETHER))
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    keys = [F.xxhash64(*pieces.columns), F.monotonically_increasing_id() % 64]
    return pieces.withColumn("spread", F.hash(*keys)).repartition(tasks, "spread").drop("spread").mapInArrow(_pack(capacity, length), schema)
