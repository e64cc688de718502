"""From raw documents to packed training sequences, one written stage after another.

Each stage works on all that the one before it kept and is written to the shared
folder, so a stage never repeats another's work after a failure.  All but the
last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.corpus_queries import corpus_table, tokenizer_file
from marquee.llm.language import UNKNOWN, fit_languages, language_of
from marquee.llm.near_duplicates import near_duplicates
from marquee.llm.packing import pack_documents
from marquee.llm.repetition import repetition
from marquee.llm.texts import saved


# Share of the evidence that the predicted language must have.
MIN_LANGUAGE_SHARE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are in no language the labelled ones teach, or in none clearly.

    Null texts and texts without a letter go too.  Without any labelled document,
    all texts with letters stay.
    """
    model = fit_languages(docs.select("doc_id", "text", "lang"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_of(model)("text")
    return docs.where((found["lang_pred"] != UNKNOWN) & (found["score"] >= MIN_LANGUAGE_SHARE))


def keep_varied_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are very short or repeat themselves."""
    return docs.where(repetition("text")["kept"])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, whichever it is.

    Rows are named by a hash of their id and text, so different texts under one id
    are documents of their own; of rows equal in both, one stays.
    """
    named = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(spark, named.select(F.col("__row").alias("doc_id"), "text"))
    kept = saved(spark, groups.where(F.col("doc_id") == F.col("component_id")).select(
        F.col("doc_id").alias("__row")), "kept")
    found = named.join(kept, "__row", "left_semi")
    if not kept.groupBy("__row").count().where(F.col("count") > 1).isEmpty():
        found = found.dropDuplicates(["__row"])
    return found.drop("__row")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places the remaining documents' tokens in training sequences."""
    # Executors still hold memory of the stages before.
    return pack_documents(spark, docs, tokenizer_file("byte_bpe_50k.json"), texts_at_once=128)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_varied_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs every stage over the folder's documents; returns the packed pieces."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, folder), f"pipeline-{name}")
    return docs
