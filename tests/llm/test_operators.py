"""Text-collection operators on small tables.  All texts, ids and personal data are made up for the test."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicklens.llm import (
    components, language_model, leaks, licenses, near_duplicates, packing, personal_data, quality, sharding, top_k, toxicity,
)

SENTENCE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree near the quiet river bank"


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and long texts, repeated rows, and columns named like results."""
    rows = [
        (1, SENTENCE, "a", 7), (2, SENTENCE.upper(), "b", 8), (3, SENTENCE + " at dawn", "c", 9), (4, None, None, None),
        (5, "", "", 0), (6, "word " * 30_000, "x", 1), (7, "short text", "y", 2), (7, "short text", "y", 2), (8, " \n\t", "z", 3),
        (None, "no id here at all today", "n", 4),
    ]
    return spark.createDataFrame(rows, "doc_id LONG, text STRING, spans STRING, shard INT")


def test_shards_are_even_gapless_and_reproducible(docs, spark):
    first = sharding.shard_rows(docs, 3).collect()
    again = sharding.shard_rows(docs.repartition(5), 3).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    slots = {s: sorted(r.slot for r in first if r.shard == s) for s in range(3)}
    assert sorted(map(len, slots.values())) == [3, 3, 4]
    assert all(own == list(range(len(own))) for own in slots.values())
    assert sharding.shard_rows(docs.limit(0), 3).count() == 0
    same = spark.range(1000).select(F.lit(1).alias("x"))
    assert sharding.shard_rows(same, 7).distinct().count() == 1000


def test_permutation_reaches_every_number(spark):
    for size in (1, 2, 5, 37, 2000):
        numbers = spark.range(size).select(F.col("id").alias("number"), F.lit(size).cast("long").alias("total"))
        found = [r.number for r in sharding.permute(numbers, "number", "total", 3).collect()]
        assert sorted(found) == list(range(size))
    assert found != sorted(found)


def test_personal_data_spans_and_redaction(spark, docs):
    text = "é mail ann@example.org, host 10.1.2.3 not 1.2.3.999, card 4111-1111 1111 1111 not 4111111111111112, +44 (20) 7946 0018"
    df = spark.createDataFrame([(text,), ("IBAN GB82 WEST 1234 5698 7654 32 EUR",), ("9" * 50_000 + "@",)], "text STRING")
    found = [[text[s.start:s.end] for s in r.spans] for r in personal_data.find_personal_data(df.limit(1)).collect()]
    assert found == [["ann@example.org", "10.1.2.3", "4111-1111 1111 1111", "+44 (20) 7946 0018"]]
    clean = [r.text for r in personal_data.redact_personal_data(df).collect()]
    assert clean[0].startswith("é mail [EMAIL], host [IP] not 1.2.3.999, card [CARD] not") and clean[0].endswith("[PHONE]")
    assert clean[1] == "IBAN [IBAN] EUR" and clean[2] == "9" * 50_000 + "@"
    assert all(r.spans == [] for r in personal_data.find_personal_data(docs).collect())
    assert personal_data.redact_personal_data(docs).exceptAll(docs).isEmpty()
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_near_duplicates_of_odd_rows(docs):
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    n = len(SENTENCE.split()) - 4
    assert got == {
        (1, n, 1, True), (2, n, 1, False), (3, n + 2, 1, False), (4, 0, 4, True), (5, 0, 5, True), (6, 1, 6, True),
        (7, 1, 7, True), (8, 0, 8, True), (None, 2, None, True),
    }
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    """A dense group of edited copies, larger than a node, and unrelated texts."""
    rng = random.Random(4)
    base = [f"w{i}" for i in range(120)]
    texts = [[f"u{rng.randrange(10**6)}" for _ in range(60)] for _ in range(50)]
    for _ in range(400):
        copy = list(base)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(len(copy))] = f"e{rng.randrange(10**6)}"
        texts.append(copy)
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    root = list(range(len(texts)))
    changed = True
    links = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= (root[a], root[b]) != (low, low)
            root[a] = root[b] = low
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id LONG, text STRING")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(df).collect()}
    assert got == dict(enumerate(root))


def test_near_duplicates_of_many_long_copies(spark):
    """Long texts that differ in one word share nearly all nodes, and some of these have no branches."""
    base = " ".join(f"w37x{i}" for i in range(2000))
    df = spark.range(300).select(F.col("id").alias("doc_id"), F.concat(F.lit(base + " e"), "id").alias("text"))
    assert {r.component_id for r in near_duplicates.near_duplicates(df).collect()} == {0}


def test_near_duplicates_among_many_texts_with_a_common_passage(spark, monkeypatch):
    """Texts that share a long passage are alike, but only those that also share their own part are linked."""
    compared = near_duplicates._compared
    rows = []

    def counted(members, texts):
        rows.append(members.count())
        return compared(members, texts)

    monkeypatch.setattr(near_duplicates, "_compared", counted)
    common = " ".join(f"common{i}" for i in range(140))
    work = []
    for n in (600, 1200):
        # Every tenth text differs from the one before it in its last word only.
        own = [i - 1 if i % 10 == 1 else i for i in range(n)]
        texts = [f"{common} " + " ".join(f"own{o}x{k}" for k in range(60)) + f" end{i}" for i, o in enumerate(own)]
        df = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
        rows.clear()
        got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(df).collect()}
        assert got == dict(enumerate(own))
        assert len(rows) > 1
        work.append(sum(rows))
    assert work[1] < 2.5 * work[0]


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 50), (61, 60), (60, 61), (None, 3)], "a LONG, b LONG")
    got = {r.id: r.root for r in components.components(links).collect()}
    assert got == {**{i: 1 for i in range(2, 41)}, 61: 60}


def test_pieces_keep_all_tokens(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.best_fit(packing.token_pieces(docs.where("doc_id <> 7"))).orderBy("doc_id", "piece").collect()
    for doc in docs.where("doc_id <> 7").collect():
        own = [r for r in rows if r.doc_id == doc.doc_id]
        ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0], "<u4")
        assert b"".join(r.ids for r in own) == ids.tobytes()
        assert [r.start for r in own] == [sum(p.length for p in own[:i]) for i in range(len(own))]
        assert all(r.length == packing.LENGTH for r in own[1:])
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= packing.LENGTH
    assert packing.best_fit(packing.token_pieces(docs.limit(0))).count() == 0


def test_very_long_white_space_has_the_ids_of_its_vocabulary(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "a" + " " * 2_000_000 + "b <|endoftext|>"
    with pytest.raises(ValueError):
        packing.encoding(os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS_FILE)).encode(text)
    rows = packing.token_pieces(spark.createDataFrame([(1, text)], "doc_id long, text string")).orderBy("piece").collect()
    ids = np.frombuffer(b"".join(r.ids for r in rows), "<u4")
    assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_best_fit_takes_the_tightest_sequence():
    rng = random.Random(2)
    bins, rooms = packing.OpenSequences(50), []
    for _ in range(500):
        length = rng.randint(1, 50)
        fitting = [room for room in rooms if room >= length]
        number, offset = bins.place(length)
        if fitting:
            assert 50 - offset == rooms[number] == min(fitting)
            rooms[number] -= length
        else:
            assert (number, offset) == (len(rooms), 0)
            rooms.append(50 - length)


def test_top_k_matches_all_scores(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.integers(-3, 4, 6).tolist() for i in range(900)}
    rows = [*vectors.items(), (1000, None), (1001, [1, None]), (1002, [5, 5]), (None, [1] * 6), (1003, [2**61] * 6)]
    df = spark.createDataFrame(rows, "id LONG, vector ARRAY<LONG>")
    got = top_k.top_k(df.where("id <> 1003"), df.where("id % 100 = 0 or id = 1002"), 5).collect()
    assert {r.query_id for r in got} == set(range(0, 900, 100))
    for query in range(0, 900, 100):
        best = sorted((-sum(map(int.__mul__, vectors[query], v)), i) for i, v in vectors.items() if i != query)[:5]
        assert [(-r.score, r.id) for r in sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)] == best
    assert top_k.top_k(df, df.where("id = 1003"), 2).count() == 2
    assert top_k.top_k(df.limit(0), df.limit(0), 2).count() == 0


def test_top_k_keeps_no_query_block(spark, monkeypatch):
    """Results of all blocks come from files, so the plan holds no block's queries."""
    monkeypatch.setattr(top_k, "QUERIES", 3)
    df = spark.range(10).select("id", F.array("id", F.lit(1).cast("long")).alias("vector"))
    found = top_k.top_k(df, df, 1)
    assert "MapInArrow" not in found._jdf.queryExecution().toString()
    assert {r.query_id: r.id for r in found.collect()} == {**{i: 9 for i in range(1, 9)}, 0: 1, 9: 8}


def test_license_notices(docs):
    words, spans = licenses.notices_in("MIT Licence; GNU  general-public license, cc by mit license.mit license")
    assert words == 12
    assert [(s["label"], s["first_word"], s["edits"]) for s in spans] == [
        ("mit", 0, 1), ("gpl", 2, 0), ("cc-by", 6, 0), ("mit", 8, 0), ("mit", 10, 0),
    ]
    others = licenses.notices_in("git license, hit license; bit license and apache licence, gnu general publik license")[1]
    assert [(s["label"], s["edits"]) for s in others] == [("apache", 1), ("gpl", 1)]
    rows = docs.select("doc_id", licenses.license_notices("text").alias("f")).collect()
    assert {r.doc_id: r.f.n_words for r in rows if r.doc_id in (4, 5, 6, 8)} == {4: 0, 5: 0, 6: 30_000, 8: 0}
    assert all(r.f.spans == [] for r in rows)


def test_edit_distance_matches_the_plain_table():
    rng = random.Random(1)
    for _ in range(200):
        item, window = ("".join(rng.choices("ab ", k=rng.randint(low, 12))) for low in (1, 0))
        row = [0] * (len(window) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(window, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        assert leaks.Item(item).nearest(window)[0] == min(row)


def test_leaks_with_errors(spark, docs):
    items = spark.createDataFrame([(1, SENTENCE), (2, None), (3, " .,"), (4, "nowhere to be found in any text")], "id LONG, text STRING")
    edited = "Well: " + SENTENCE.replace("quick", "quack").replace("seven wise", "SEVEN,  wyse") + ", he said"
    texts = docs.select(F.col("doc_id").alias("id"), "text").union(spark.createDataFrame([(20, edited)], "id LONG, text STRING"))
    assert {(r.id, r.item_id, r.first_word, r.edits) for r in leaks.find_leaks(texts, items).collect()} == {
        (1, 1, 0, 0), (2, 1, 0, 0), (3, 1, 0, 0), (20, 1, 1, 2),
    }
    assert leaks.without_leaks(docs, items).count() == docs.count() - 3
    assert leaks.find_leaks(texts, items.limit(0)).count() == 0


def test_leaks_keep_no_item_block(spark, docs, monkeypatch):
    """Blocks are bounded by bytes too, and the plan holds none of them."""
    monkeypatch.setattr(leaks, "ITEM_BYTES", 60)
    items = spark.createDataFrame([(1, SENTENCE), (2, "short text"), (3, "nowhere to be found")], "id LONG, text STRING")
    assert leaks._block_count(items) == 3
    found = leaks.find_leaks(docs.select(F.col("doc_id").alias("id"), "text"), items)
    assert "ArrowEvalPython" not in found._jdf.queryExecution().toString()
    assert sorted((r.id, r.item_id) for r in found.collect()) == [(1, 1), (2, 1), (3, 1), (7, 2), (7, 2)]
    clean = leaks.without_leaks(docs, items)
    assert clean.columns == docs.columns and clean.exceptAll(docs.where("doc_id is null or doc_id in (4, 5, 6, 8)")).isEmpty()
    assert clean.count() == 5


def _labelled(spark, make, n=400):
    rows = [(i, *make(i, random.Random(i))) for i in range(n)]
    df = spark.createDataFrame(rows, "id LONG, text STRING, label INT")
    return df.select("id", "text"), df.select("id", "label")


def test_toxicity_ignores_which_group_is_named(spark, docs):
    def make(i, rng):
        words = [f"w{rng.randrange(80)}" for _ in range(20)]
        toxic = i % 4 == 0
        if toxic:
            words[3] = "awful" + rng.choice(["", "ly", "ness"])
        if toxic and i % 8 == 0 or i % 40 == 1:
            words[5] = "women"
        return " ".join(words), int(toxic)

    texts, labels = _labelled(spark, make)
    model = toxicity.fit(texts, labels.where("id < 300"))
    scored = texts.join(labels, "id").where("id >= 300").select("label", model.score("text").alias("s")).collect()
    assert all((r.s >= 0.5) == bool(r.label) for r in scored)
    women, men = (spark.createDataFrame([(f"w1 w2 {group}",)], "text STRING").select(model.score("text")).first()[0] for group in ("women", "men"))
    assert abs(women - men) < 0.1 and women < 0.5
    assert all(0 <= r[0] < 0.5 for r in docs.select(model.score("text")).collect())
    empty = toxicity.fit(texts, labels.limit(0))
    assert len({r[0] for r in docs.select(empty.score("text")).collect()}) == 1


def test_toxicity_of_a_group_that_toxic_texts_often_name(spark):
    """Few toxic texts share an insult, but most name women: only the swapped readings keep that from being learned."""

    def make(i, rng):
        words = [f"w{rng.randrange(80)}" for _ in range(20)]
        if i % 4 == 0:
            words[3] = 6 * chr(97 + rng.randrange(24))  # insults that share no beginning
        if i % 4 == 0 and i % 5 or i % 30 == 1:
            words[5] = "Women"
        return " ".join(words), int(i % 4 == 0)

    texts, labels = _labelled(spark, make)
    neutral = [(f"w1 the {group} went to the market and bought bread",) for group in ("women", "men", "muslims", "jews", "immigrants")]
    neutral = spark.createDataFrame(neutral, "text STRING")

    def spread(model):
        scores = [r[0] for r in neutral.select(model.score("text")).collect()]
        return max(scores) - min(scores)

    assert spread(toxicity.fit(texts, labels)) < 0.1 < spread(toxicity.fit(texts, labels, identity_terms=())) - 0.1


def test_readings_name_other_groups():
    swap = toxicity.Swap([("women", "men", "jews"), ("black", "white")])
    readings = swap.readings("Women, men and a blackbird; BLACK", 0)
    assert len(readings) == toxicity.SWAPS and all(r.endswith("and a blackbird; white") for r in readings)
    assert {r.split()[0] for r in readings} == {"men,", "jews,"}
    assert swap.readings("gentlewomen", 0) == swap.readings(None, 0) == toxicity.Swap([]).readings("women", 0) == []


def test_grade_of_a_text_does_not_depend_on_its_neighbours():
    texts = ["hello", "hello", None, "hello hello", "hello", ""]
    together = quality.features(pa.array(texts))
    assert all((quality.features(pa.array([text], pa.string()))[0] == row).all() for text, row in zip(texts, together, strict=True))


def test_quality_grades_are_ordered(spark, docs):
    def make(i, rng):
        grade = i % 3
        return " ".join(rng.choice(["good clean prose", "BUY NOW!!!"] if rng.random() < 0.9 else ["x"]) if grade == 1
                        else ["BUY NOW!!!", "", "good clean prose"][grade] for _ in range(20)), grade

    texts, labels = _labelled(spark, make)
    model = quality.fit(texts, labels.where("id < 300"))
    assert list(model.thresholds) == sorted(model.thresholds) and len(model.thresholds) == 2
    scored = texts.join(labels, "id").where("id >= 300").select("label", model.rate("text").alias("r")).collect()
    means = [np.mean([r.r.expected for r in scored if r.label == grade]) for grade in range(3)]
    assert means[0] < 0.5 < means[1] < 1.5 < means[2]
    assert all(r.r.reached[0] >= r.r.reached[1] for r in scored)
    assert docs.select(model.rate("text")).count() == docs.count()


def test_language_model_prefers_what_it_has_read(spark, docs):
    rows = [(i, SENTENCE if i % 2 else None) for i in range(40)] + [(100, SENTENCE), (101, SENTENCE[::-1]), (102, "")]
    df = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    got = {r.doc_id: r for r in language_model.score_texts(df, F.col("doc_id") < 100).collect()}
    assert got[100].score > got[101].score and got[100].bits_per_byte < 2 < got[101].bits_per_byte
    assert got[100].n_known == got[100].n_tokens == 25 and got[101].n_known == 1
    assert got[100].train_tokens == 20 * 25 + 20 and got[102].n_tokens == 1
    assert language_model.score_texts(docs, F.lit(False)).count() == docs.count()
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_language_model_keeps_every_context(spark):
    """Far more distinct contexts than a small table holds: a text from training stays better known than a new one."""
    rng = random.Random(6)
    rows = [(i, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=4000))) for i in range(301)]
    df = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    got = {r.doc_id: r.bits_per_byte for r in language_model.score_texts(df, F.col("doc_id") < 300).collect()}
    assert max(got[i] for i in range(300)) < got[300] - 1


def test_short_texts_refine_the_weights():
    class Sure:
        """A predictor that always leans to the right bit."""

        def of(self, keys):
            return np.full((*keys.shape, 8), language_model.UNIT, np.int8).view(np.uint64)[..., 0]

    few, more = (language_model._bits([b"a" * n], [Sure()] * 3)[0] / (n + 1) for n in (3, 100))
    assert more < few - 0.05


def test_long_texts_find_their_contexts_in_few_looks():
    looks = []

    class Even:
        """A predictor without a leaning, which notes how many contexts it is asked for at once."""

        def of(self, keys):
            looks.append(keys.size)
            return np.zeros(keys.shape, np.uint64)

    assert language_model._bits([b"ab" * 50_000], [Even()] * 3)[0] == pytest.approx(8 * 100_001)
    assert len(looks) == 3 and sum(looks) == 3 * 100_001


def test_places_of_keys_equal_a_search():
    distinct = np.unique(np.random.default_rng(3).integers(0, 1 << 48, 5000, dtype=np.uint64))
    keys = np.random.default_rng(4).choice(distinct, (40, 500))
    assert (language_model._places(distinct, keys) == np.searchsorted(distinct, keys)).all()
    assert language_model._places(distinct[:0], keys[:, :0]).shape == (40, 0)


def test_checksum_of_ids_is_of_little_endian_values(docs):
    row = packing.token_pieces(docs.where("doc_id = 5")).select("ids", F.crc32("ids").alias("c")).first()
    assert row.c == zlib.crc32(b"\0\0\0\0") and bytes(row.ids) == b"\0\0\0\0"
