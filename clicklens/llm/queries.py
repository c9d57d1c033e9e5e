"""Queries over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm import (
    language_model, leaks, licenses, near_duplicates, packing, personal_data, quality, sharding, spelling, top_k, toxicity,
    vector_codes, vector_duplicates,
)
from clicklens.llm.tables import with_key_facts, written

SHARDS = 40


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 40 shards in a reproducible random order.

    A null text counts as no bytes.
    """
    sized = documents(spark, folder).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return sharding.shard_rows(sized, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document and list its spans by kind."""
    found = personal_data.find_personal_data(documents(spark, folder).select("doc_id", "text"))
    base = ("email", "ip", "card", "phone")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[counted(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.array_max(F.transform("spans", lambda s: s["score"])).alias("top_score"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that are copies or near copies and mark one of each group."""
    return near_duplicates.near_duplicates(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2048 tokens."""
    return packed(documents(spark, folder))


def packed(docs: DataFrame) -> DataFrame:
    """Each piece of the documents with its place and a checksum of its token ids."""
    pieces = packing.token_pieces(docs)
    return packing.best_fit(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten best partners of every hundredth vector among all vectors."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = (
        spark.read.parquet(f"{folder}/embeddings.parquet")
        .where(finite)
        .select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    )
    return top_k.top_k(vectors, vectors.where("id % 100 = 0"), 10).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score"
    )


def _remainder(divisor: int):
    """Deals documents into fixed parts by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def _labels(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """Labels outside the held-out fifth of documents."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(_remainder(5) != 0)
    return labels.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label"))


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.Model:
    """A toxicity model learned from the labelled ones of the given documents."""
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    return toxicity.fit(texts, _labels(spark, folder, "toxic"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a model that a fifth of them never trains."""
    score = toxicity_model(spark, documents(spark, folder), folder).score("text")
    return documents(spark, folder).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Rate the quality of every document and mark those worth keeping."""
    texts = documents(spark, folder).select(F.col("doc_id").alias("id"), "text")
    rated = quality.fit(texts, _labels(spark, folder, "quality")).rate("text")
    return documents(spark, folder).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), rated.alias("rated")
    ).select(
        "doc_id", "held_out", F.col("rated.expected").alias("expected_grade"),
        F.get("rated.reached", F.lit(0)).alias("score"),
        (F.get("rated.reached", F.lit(0)) >= 0.5).alias("kept"),
    )


def benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/benchmark.parquet").select(F.col("item_id").alias("id"), "text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List which documents hold which benchmark items."""
    texts = documents(spark, folder).select(F.col("doc_id").alias("id"), "text")
    return leaks.find_leaks(texts, benchmark_items(spark, folder)).withColumnRenamed("id", "doc_id")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label every document with the licenses that its notices name.

    The four plain phrases are counted where they stand word for word; labels
    also come from longer notices and from notices with small errors.
    """
    found = documents(spark, folder).select("doc_id", licenses.license_notices("text").alias("found"))
    exact = F.filter("found.spans", lambda s: (s["notice"] < 4) & (s["edits"] == 0))

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    firsts = F.transform("exact", lambda s: s["first_word"])
    nearest = F.array_min(F.transform("found.spans", lambda s: s["edits"]))
    return found.withColumn("exact", exact).select(
        "doc_id",
        "found.n_words",
        F.size("exact").cast("long").alias("n_base"),
        F.array_min(firsts).alias("first_word"),
        F.array_max(firsts).alias("last_word"),
        labels(F.col("exact")).alias("base_labels"),
        labels(F.col("found.spans")).alias("labels"),
        F.coalesce(1 / (1 + nearest), F.lit(0.0)).alias("score"),
        F.array_join(F.transform("found.spans", lambda s: F.concat_ws(":", s["label"], s["first_word"], s["edits"])), ",").alias("spans"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model that a tenth of them never trains."""
    held_out = _remainder(10) == 0
    scored = language_model.score_texts(documents(spark, folder), F.coalesce(~held_out, F.lit(False)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Group the words of all documents with the frequent words that they are one letter away from."""
    words = written(spelling.vocabulary(documents(spark, folder)), "vocabulary")
    return spelling.with_roots(spelling.near_words(words)).select("word", "form", "root", "n", "n_near", "form_n")


def vector_code_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compress all vectors to 16 bytes each and sum the error of each label's vectors."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    codes, codebooks = vector_codes.compress(vectors.select(F.struct("vec_id", "label").alias("id"), "embedding"), "id")
    # Labels are joined as text, so that vectors without one form a group too.
    label = F.coalesce(F.concat(F.lit("="), F.col("id.label").cast("string")), F.lit("")).alias("label")
    rows = codes.select("id.vec_id", label, F.lower(F.hex("code")).alias("code"), "error")
    total = F.sum(F.col("error").cast("decimal(38,0)")).cast("long").alias("label_error")
    by_label = written(rows.groupBy("label").agg(total, F.count(F.lit(1)).alias("vectors")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return with_key_facts(rows, by_label, "label", "vectors").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def vector_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group vectors that point almost the same way and mark one of each group."""
    return vector_duplicates.similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
