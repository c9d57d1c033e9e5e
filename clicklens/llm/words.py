"""Words of whole Arrow batches of text as 64-bit hashes, computed with numpy.

Texts are taken as UTF-8 with A-Z in lower case. Two different words share a
hash with a chance of about 1 in 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once; a longer word makes its piece longer.
PIECE = 1 << 17
#: Bytes of text handled at once by operators.
PART = 1 << 21

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: White space that ends a word.
SPACES = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))

_RANDOM = np.random.default_rng(5)
_CODES = _RANDOM.integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_ORDER = _RANDOM.integers(0, 1 << 64, 64, dtype=np.uint64) | np.uint64(1)


class Words(NamedTuple):
    """Row i of the batch has the hashes from bounds[i] to bounds[i + 1]."""

    bounds: np.ndarray
    hashes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base modulo 2^64, and their inverses."""

    def run(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return run(_BASE), run(pow(_BASE, -1, 1 << 64))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of each text and all bytes in lower case; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return offsets - offsets[0], _LOWER[raw]


def parts(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``PART`` bytes of text each, or one longer text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    begin = 0
    while begin < len(texts):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + PART, "right")))
        yield begin, end
        begin = end


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose column ``text`` is small, to bound a task's memory."""
    for batch in batches:
        for begin, end in parts(batch["text"]):
            yield batch.slice(begin, end - begin)


def _piece_end(gap: np.ndarray, cuts: np.ndarray, begin: int) -> int:
    """The last place near begin + PIECE where no word is cut."""
    size = PIECE
    while begin + size < len(gap):
        spaces = np.flatnonzero(gap[begin : begin + size])
        cut = cuts[np.searchsorted(cuts, begin + size, "right") - 1]
        end = max(begin + int(spaces[-1]) + 1 if len(spaces) else 0, int(cut))
        if end > begin:
            return end
        size *= 2
    return len(gap)


def hash_words(texts: pa.Array | pa.ChunkedArray, gaps: np.ndarray = SPACES, stems: tuple[int, ...] = ()) -> Words:
    """Hash every word; ``gaps`` marks the byte values between words.

    With ``stems``, each word has a row of hashes: its own and those of its
    first bytes, as many as each stem says or all it has.
    """
    cuts, data = text_bytes(texts)
    gap = gaps[data]
    starts, hashes, begin = [np.zeros(0, np.int64)], [np.zeros((0, 1 + len(stems)) if stems else 0, np.uint64)], 0
    while begin < len(data):
        end = _piece_end(gap, cuts, begin)
        inside = ~gap[begin:end]
        own = cuts[np.searchsorted(cuts, begin) : np.searchsorted(cuts, end)] - begin
        broken = np.ones(end - begin + 1, bool)
        broken[1:-1] = ~inside[:-1]
        broken[own] = True
        start = np.flatnonzero(inside & broken[:-1])
        broken[:-1] = ~inside
        broken[own] = True
        stop = np.flatnonzero(inside & broken[1:]) + 1
        powers, inverse = _powers(1 << max(PIECE, end - begin).bit_length())
        sums = np.zeros(end - begin + 1, np.uint64)
        np.cumsum(_CODES[data[begin:end]] * powers[: end - begin], out=sums[1:])
        before, scale = sums[start], inverse[start]
        own = [mix((sums[end] - before) * scale) for end in (stop, *(np.minimum(start + stem, stop) for stem in stems))]
        hashes.append(np.stack(own, axis=1) if stems else own[0])
        starts.append(start + begin)
        begin = end
    return Words(np.searchsorted(np.concatenate(starts), cuts), np.concatenate(hashes))


def hash_word(word: str) -> np.uint64:
    """The hash of one word."""
    return hash_words(pa.array([word]), np.zeros(256, bool)).hashes[0]


def shingles(words: Words, size: int) -> Words:
    """Hashes of each run of ``size`` words; a shorter text is one run, an empty one none."""
    bounds, hashes = words
    counts = np.diff(bounds)
    runs = np.maximum(counts - size + 1, np.minimum(counts, 1))
    new = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(new[-1]) + np.repeat(bounds[:-1] - new[:-1], runs)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    out = np.zeros(len(first), np.uint64)
    length = np.repeat(np.minimum(counts, size), runs)
    for i in range(size):
        out += np.where(i < length, padded[first + i] * _ORDER[i], np.uint64(0))
    return Words(new, mix(out + length.astype(np.uint64)))
