"""Find and redact personal data with built-in Spark expressions.

Regular expressions propose spans, checksums (Luhn for cards, mod 97 for
bank accounts) and digit counts confirm them, and words nearby raise or
lower each span's score.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.rows import boxed, unboxed

#: Characters on each side of a span in which context words count.
NEARBY = 40
#: Kinds that need this score to be reported at all.
LEAST_SCORE = 0.5
#: Words that make any number less likely to be personal.
DOUBTFUL = r"\b(example|version|invoice|order|isbn|sample)\b"


#: Characters of a bank account number (IBAN) by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "PT ST", 26: "IS TR",
    27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC",
}
IBAN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\\x20?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_LENGTHS.items()
)


class Kind(NamedTuple):
    """pattern: proposes spans, without backtracking into long runs.
    needs: a cheap pattern that a text with a span always holds.
    score: before context; helped: context words that raise it.
    always: reported whatever the score."""

    name: str
    pattern: str
    needs: str
    score: float
    helped: str
    always: bool


KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", 0.9, r"\b(e-?mail|contact|write|mailto)\b", True),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", 0.6, r"\b(ip|host|address|server|client)\b", True),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x20-]?[0-9]", 0.8, r"\b(card|visa|credit|debit|payment)\b", True),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.7, r"\b(phone|tel|call|mobile|fax)\b", True),
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{IBAN})(?![A-Za-z0-9])",
         r"[A-Z]{2}[0-9]{2}", 0.9, r"\b(iban|bank|account|konto)\b", False),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"[0-9]-[0-9]{2}-[0-9]",
         0.4, r"\b(ssn|social security)\b", False),
)
KIND_NAMES = tuple(kind.name for kind in KINDS)


def _running_sums(lengths: Column) -> Column:
    """Sums up to each element, by doubling the reach in each step."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(lengths) + 1)).cast("int"))

    def reach(sums: Column, step: Column) -> Column:
        back = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(sums, lambda x, i: x + F.when(i >= back, F.get(sums, i - back)).otherwise(0))

    return F.aggregate(steps, lengths, reach)


def _steps_between(kind: str) -> Column:
    """Characters from each match's start back to the start of the one before."""
    found, gaps = F.col(f"{kind}_found"), F.col(f"{kind}_gaps")
    return F.transform(
        found, lambda _, i: F.length(F.get(gaps, i)) + F.when(i > 0, F.length(F.get(found, i - 1))).otherwise(0)
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the checksum of a short digit string holds."""
    values = F.transform(
        F.sequence(F.lit(1), F.length(digits)),
        lambda i: F.reverse(digits).substr(i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1),
    )
    return F.aggregate(values, F.lit(0), lambda total, x: total + F.when(x > 9, x - 9).otherwise(x)) % 10 == 0


def _mod_97(value: Column) -> Column:
    """Whether a bank account number's check digits hold."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.concat(plain.substr(F.lit(5), F.length(plain)), plain.substr(1, 4))

    def add(rest: Column, i: Column) -> Column:
        code = F.ascii(turned.substr(i, F.lit(1)))
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def _confirmed(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "iban":
        return _mod_97(value)
    return F.lit(True)


def _spans(kind: Kind) -> Column:
    """Confirmed spans of a kind, from its matches and the gaps around them."""
    found, gaps, starts = (F.col(f"{kind.name}_{part}") for part in ("found", "gaps", "starts"))

    def span(value: Column, i: Column) -> Column:
        start = F.get(starts, i)
        around = F.lower(F.concat(F.right(F.get(gaps, i), F.lit(NEARBY)), F.lit(" "), F.left(F.get(gaps, i + 1), F.lit(NEARBY))))
        score = kind.score + F.when(around.rlike(kind.helped), 0.1).otherwise(0.0) - F.when(around.rlike(DOUBTFUL), 0.2).otherwise(0.0)
        return F.struct(
            F.lit(kind.name).alias("kind"),
            start.cast("long").alias("start"),
            (start + F.length(value)).cast("long").alias("end"),
            F.round(score, 2).alias("score"),
            _confirmed(kind.name, value).alias("sure"),
        )

    sure = F.filter(F.transform(found, span), lambda x: x["sure"] & (F.lit(kind.always) | (x["score"] >= LEAST_SCORE)))
    return F.transform(sure, lambda x: x.dropFields("sure"))


def find_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``df`` with ``spans``: kind, start, end and score of each find.

    Positions are code points, the end exclusive. Spans are ordered by kind
    as in ``KIND_NAMES``, then by start; kinds may overlap one another.
    Whole texts are searched. A null or empty text has no spans, repeated
    rows are searched alike, and an empty table gives an empty result. An
    input column named ``spans`` is replaced.
    """
    work = boxed(df, text=F.coalesce(F.col(text), F.lit("")))
    none = F.array().cast("array<string>")
    work = work.select("*", *[
        F.when(F.col("text").rlike(kind.needs), F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0))).otherwise(none).alias(f"{kind.name}_found")
        for kind in KINDS
    ])
    work = work.select("*", *[
        F.when(F.size(f"{kind.name}_found") > 0, F.split("text", kind.pattern, -1)).otherwise(none).alias(f"{kind.name}_gaps")
        for kind in KINDS
    ])
    work = work.select("*", *[
        F.when(
            F.size(f"{kind.name}_found") > 0,
            _running_sums(_steps_between(kind.name)),
        ).otherwise(F.array().cast("array<int>")).alias(f"{kind.name}_starts")
        for kind in KINDS
    ])
    return unboxed(work, df.columns, spans=F.concat(*[_spans(kind) for kind in KINDS]))


def redact_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``df`` with each found span replaced by its kind in brackets.

    Overlapping spans become one, named for the kind that starts first.
    Null texts stay null, and texts without finds stay as they are.
    """
    work = find_personal_data(boxed(df, text=F.col(text)), "text")
    by_start = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    state = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(done: Column, span: Column) -> Column:
        gap = F.col("text").substr((done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        added = F.when(span["start"] >= done["at"], F.array(gap, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["parts"], added).alias("parts"))

    joined = F.aggregate(
        by_start, state, cut,
        lambda done: F.concat(F.array_join(done["parts"], ""), F.col("text").substr((done["at"] + 1).cast("int"), F.length("text"))),
    )
    clean = F.when(F.size("spans") > 0, joined).otherwise(F.col("text"))
    return unboxed(work, df.columns, **{text: clean}).select(df.columns)
