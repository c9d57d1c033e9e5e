"""Spelling variants against plain Python.  All words are made up for the test."""

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clicklens.llm import queries, spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(counts):
    """word -> (form, root, n, n_near, form_n), by comparing all pairs."""
    forms, found = {}, {}
    for word, n in counts.items():
        partners = sorted((-counts[other], other) for other in counts if near(word, other))
        form = partners[0][1] if partners and -partners[0][0] >= 10 * n else None
        forms[word], found[word] = form, (n, len(partners), counts.get(form))
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        found[word] = (form, root, *found[word])
    return found


@pytest.mark.parametrize("block", [20_000, 5])
def test_near_words_match_all_pairs(spark, block):
    random.seed(block)
    words = {"".join(random.choices("abé", k=random.randint(1, 7))) for _ in range(500)} | {"a" * 300, "a" * 301, "a" * 299 + "b"}
    counts = {word: random.choice([1, 2, 3, 10, 25, 100, 1000]) for word in words}
    table = spark.createDataFrame([*counts.items(), (None, 3), ("abc" * 9, None)], "word string, n int")
    found = spelling.with_roots(spelling.near_words(table, block))
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()} == plain_variants(counts)


def test_variants_of_documents(spark, tmp_path):
    random.seed(8)
    names = ["harbour", "Harbour", "harbor", "straßen", "Éclairs", "eclairs", "windmill", "windmills", "short"]
    texts = [" ".join(random.choices(names, [40, 9, 3, 5, 5, 5, 20, 2, 9], k=60)) + random.choice(["", "9lettersx", "-"]) for _ in range(60)]
    rows = [*enumerate(texts), (100, None), (101, ""), (102, "harbour" * 9000), (103, "harbour" * 9000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            chance = zlib.crc32(f"{doc_id}:{run}".encode())
            if chance % 31 == 0:
                run = run[: chance % len(run)] + run[chance % len(run) + 1 :]
            counts[run] += 1
    expected = plain_variants({word: n for word, n in counts.items() if len(word) >= 7 and n >= 2})
    found = queries.spelling_variants(spark, str(tmp_path)).collect()
    assert len(expected) > 8 and {r.word: tuple(r)[1:] for r in found} == {
        word: (form, root, n, n_near, form_n) for word, (form, root, n, n_near, form_n) in expected.items()
    }


def test_no_words(spark):
    none = spark.createDataFrame([], "doc_id long, text string, word string, n int")
    assert spelling.with_roots(spelling.near_words(spelling.vocabulary(none))).count() == 0
    plain = spark.createDataFrame([(None, "harbour Harbour")], none.select("doc_id", "text").schema)
    assert [tuple(r) for r in spelling.vocabulary(plain.withColumn("word", F.lit("x")), damage=0).collect()] == [("harbour", 2)]
