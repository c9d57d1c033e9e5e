"""Fuzzy search for short license notices."""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from clicklens.llm.fuzzy import Pieces, plain

#: Labels, notices in plain words, and the word of a short notice that tells its license from others.
NOTICES = (
    ("gpl", "gnu general public license", "gnu"),
    ("apache", "apache license", "apache"),
    ("cc-by", "cc by", "cc"),
    ("mit", "mit license", "mit"),
    ("agpl", "gnu affero general public license", "affero"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", None),
    ("bsd", "bsd license", "bsd"),
    ("cc-by", "creative commons attribution", "attribution"),
    ("epl", "eclipse public license", "eclipse"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", None),
    ("lgpl", "gnu lesser general public license", "lesser"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", None),
    ("mpl", "mozilla public license", "mozilla"),
    ("unlicense", "this is free and unencumbered software released into the public domain", None),
)
#: Characters of a notice for each error allowed in it.
PER_ERROR = 11

#: Longest window whose result is remembered, in characters.
REMEMBERED = 500

SPANS = "array<struct<notice:int,label:string,first_word:long,edits:int>>"


@lru_cache(maxsize=1)
def _seeds() -> Pieces:
    return Pieces((f" {notice} ", len(notice) // PER_ERROR) for _, notice, _ in NOTICES)


@lru_cache(maxsize=len(NOTICES))
def _pattern(notice: int) -> regex.Pattern:
    phrase = NOTICES[notice][1]
    return regex.compile(rf" (?:{regex.escape(phrase)}){{e<={len(phrase) // PER_ERROR}}}(?= )", regex.BESTMATCH)


@lru_cache(maxsize=1 << 14)
def _verified(notice: int, window: str) -> tuple[tuple[int, int], ...]:
    """Places and edits of a notice within a window; an exact place beats those that overlap it.

    The telling word allows no edits: a "hit license" is no MIT license.
    """
    exact, begin = [], -1
    phrase = f" {NOTICES[notice][1]} "
    while (begin := window.find(phrase, begin + 1)) >= 0:
        exact.append((begin, 0))
    if exact:
        return tuple(exact)
    telling = f" {NOTICES[notice][2] or ''}".rstrip() + " "
    return tuple((m.start(), sum(m.fuzzy_counts)) for m in _pattern(notice).finditer(window) if telling in f"{m[0]} ")


def notices_in(text: str | None) -> tuple[int, list[dict]]:
    """The number of words, and each notice found with its first word and edits."""
    words = plain(text)
    seeds, found = _seeds(), set()
    for notice, first, last in seeds.candidates(words):
        phrase, errors = seeds.phrases[notice]
        begin = max(first, 0)
        window = words[begin : last + len(phrase) + errors]
        verified = _verified if len(window) <= REMEMBERED else _verified.__wrapped__
        found.update((begin + at, notice, edits) for at, edits in verified(notice, window))
    spans, at, word = [], 0, 0
    for begin, notice, edits in sorted(found):
        word += words.count(" ", at, begin)
        at = begin
        spans.append({"notice": notice, "label": NOTICES[notice][0], "first_word": word, "edits": edits})
    return max(words.count(" ") - 1, 0), spans


def license_notices(text: str | Column) -> Column:
    """``n_words`` of a text and ``spans``: its license notices in order.

    Words are runs of letters, digits and non-ASCII characters, numbered from
    0. Each span has the notice's number in ``NOTICES``, its label, first
    word and edits. Null and empty texts have no words and no spans.
    """

    def search(texts: pa.Array) -> pa.Array:
        found = [notices_in(value.as_py()) for value in texts]
        kind = pa.list_(pa.struct([("notice", pa.int32()), ("label", pa.string()), ("first_word", pa.int64()), ("edits", pa.int32())]))
        return pa.StructArray.from_arrays(
            [pa.array([n for n, _ in found], pa.int64()), pa.array([spans for _, spans in found], kind)], ["n_words", "spans"]
        )

    return F.arrow_udf(search, f"n_words long, spans {SPANS}")(text)
