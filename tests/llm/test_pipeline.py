"""The corpus pipeline, stage by stage, on a small collection.  All texts, labels and personal data are made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """400 labelled texts, of which a quarter are toxic, a copy, a leaked benchmark item, and odd rows."""
    rng = random.Random(1)
    folder = str(tmp_path_factory.mktemp("corpus"))

    def words(n):
        return " ".join(f"{rng.choice('bcdfgmprst')}{rng.choice('aeiou')}{rng.randrange(900)}" for _ in range(n))

    texts = {i: words(60) + (" you vile scum" if i % 4 == 0 else "") for i in range(400)}
    texts[401] = texts[1] + " again"
    item = words(30)
    texts[402] = f"{words(40)} {item} {words(5)}"
    texts[403] = "write to ann@example.org " + words(30)
    rows = [(i, t, "en", "x", len(t)) for i, t in texts.items()] + [(404, None, None, None, None), (405, "", "en", "x", 0), (1, texts[3], "en", "x", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = {i for i in range(400) if i % 4} | {401, 402, 403, 404, 405}
    after = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "stage")
        assert docs.columns == [field.split()[0] for field in SCHEMA.split(", ")]
        after[name] = docs.collect()
    assert {r.doc_id for r in after["toxicity"]} == clean
    # One each of texts 1 and 401, and of text 3, which comes under the id 1 too.
    kept = after["near duplicates"]
    assert len(kept) == len(clean) - 1 and sum(r.text is not None and r.text.startswith(after["toxicity"][0].text[:30]) for r in kept) == 1
    assert {r.doc_id for r in kept} - {r.doc_id for r in after["benchmark decontamination"]} == {402}
    assert [r.text[:16] for r in after["personal data"] if r.doc_id == 403] == ["write to [EMAIL]"]
    packed = corpus_pipeline.pack(spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in docs.collect()}


def test_stages_keep_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert all(stage(spark, docs, folder).count() == 0 for _, stage in corpus_pipeline.STAGES)
