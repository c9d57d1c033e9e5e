"""Candidates for phrases with a few wrong characters, found by exact pieces.

A phrase with at most n errors, cut into n + 1 pieces, keeps at least one
piece unharmed. So every match lies where a piece occurs exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick

#: A-Z in lower case, and a space for every other ASCII character that is no letter or digit.
_PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def plain(text: str | None) -> str:
    """The words of a text, each between single spaces; a null text has none."""
    words = (text or "").encode("utf-8", "replace").translate(_PLAIN).split()
    return f" {b' '.join(words).decode()} " if words else ""


class Pieces:
    """Finds where phrases may stand; ``phrases`` are pairs of a plain phrase and its most errors."""

    def __init__(self, phrases: Iterable[tuple[str, int]]):
        self.phrases = list(phrases)
        owners: dict[str, list[tuple[int, int]]] = {}
        for number, (phrase, errors) in enumerate(self.phrases):
            cuts = [i * len(phrase) // (errors + 1) for i in range(errors + 2)]
            for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
                owners.setdefault(phrase[begin:end], []).append((number, begin))
        self.automaton = ahocorasick.Automaton()
        for piece, own in owners.items():
            if piece:
                self.automaton.add_word(piece, (len(piece), own))
        if len(self.automaton):
            self.automaton.make_automaton()

    def candidates(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Phrase numbers with the first and last place where the phrase may begin.

        Places that lie close together come as one stretch.
        """
        begins: dict[int, list[int]] = {}
        if len(self.automaton):
            for last, (length, own) in self.automaton.iter(text):
                for number, offset in own:
                    begins.setdefault(number, []).append(last + 1 - length - offset)
        for number, places in begins.items():
            errors = self.phrases[number][1]
            places.sort()
            first = last = places[0]
            for place in places[1:]:
                if place - last > 2 * errors:
                    yield number, first - errors, last + errors
                    first = place
                last = place
            yield number, first - errors, last + errors
