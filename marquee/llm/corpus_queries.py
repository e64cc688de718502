"""The corpus operators applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    clustering,
    fill_in_middle,
    language,
    licenses,
    near_duplicates,
    neighbours,
    packing,
    personal_data,
    repetition,
    token_files,
    toxicity,
    url_rules,
    word_bpe,
)
from marquee.llm.texts import id_remainder
from marquee.sources.tables import table_path


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document stands in sequences of 2048 tokens, with its ids' digest."""
    packed = packing.pack_documents(spark, corpus_table(spark, folder, "documents"),
                                    tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length",
                         "ids_crc32", "sequence_id", "offset")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' tokens to files and reports each document as read back."""
    files = token_files.write_token_files(spark, corpus_table(spark, folder, "documents"),
                                          tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(files, with_ids=False).drop("ids")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False))
    labels = corpus_table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out)
    model = toxicity.fit_toxicity(docs, labels)
    return (docs.select("doc_id", held_out.alias("held_out"),
                        toxicity.toxic_spans(model)("text").alias("found"))
            .select("doc_id", "held_out", "found.score",
                    (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                    "found.span_starts", "found.span_ends"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    docs = corpus_table(spark, folder, "documents")
    scan = licenses.license_scan(licenses.notice_word_counts(docs))
    return docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth one."""
    return neighbours.nearest(corpus_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's address."""
    return url_rules.judge_urls(corpus_table(spark, folder, "pages"))


def repetitive_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document and whether it is kept."""
    docs = corpus_table(spark, folder, "documents")
    return docs.select("doc_id", repetition.repetition("text").alias("found")).select(
        "doc_id", "found.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of documents with nearly the same word sequences."""
    return near_duplicates.near_duplicates(spark, corpus_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = corpus_table(spark, folder, "documents")
    held_out = F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False))
    model = language.fit_languages(docs.select("doc_id", "text", "lang").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        language.language_of(model)("text").alias("found"))
            .select("doc_id", "held_out", "found.*"))


def word_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's word-BPE ids and their decoding."""
    path = tokenizer_file("word_bpe_49k.json")
    docs = corpus_table(spark, folder, "documents")
    ids = docs.select("doc_id", word_bpe.encoder(path)("text").alias("ids"))
    return ids.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(word_bpe.decoder(path)("ids"), 256).alias("decoded_sha256"))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was rearranged for infilling, with digests of both texts."""
    docs = corpus_table(spark, folder, "documents")
    return fill_in_middle.fill_in_middle(spark, docs, with_output=False).drop("output")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data.find_personal_data(spark, corpus_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(
            ":", span["kind"], span["start"], span["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(usual, lambda span: span["kind"] == kind)).cast("bigint")

    usual = F.filter("spans", lambda span: ~span["learned"])
    counts = [number(kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(usual), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster among eight, after ten rounds."""
    return clustering.cluster_vectors(spark, corpus_table(spark, folder, "embeddings"))
