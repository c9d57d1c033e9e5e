"""Prepare a document table for training: filter, deduplicate, clean and pack it.

Each stage takes the session, the documents that the stage before kept, and
the folder of input tables. All stages but the last return the columns of
``documents``. Null, empty and repeated documents pass through as each
operator defines; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm import leaks, near_duplicates, personal_data, queries
from clicklens.llm.rows import boxed, unboxed
from clicklens.llm.tables import written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    model = queries.toxicity_model(spark, docs, folder)
    return docs.where(model.score("text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of copies and near copies.

    Rows are numbered for this, so a repeated or null id takes no other row along.
    """
    numbered = written(boxed(docs, number=F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates.near_duplicates(numbered.select("number", "row.text"), "number")
    kept = numbered.join(groups.where("not kept").select("number"), "number", "left_anti")
    return unboxed(kept, docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return leaks.without_leaks(docs, queries.benchmark_items(spark, folder))


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind and count characters anew."""
    clean = personal_data.redact_personal_data(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokens of all documents in sequences of fixed length."""
    return queries.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("personal data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage reads it."""
    docs = queries.documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
