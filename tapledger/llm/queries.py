"""The operators applied to whole tables of a folder, with their usual parameters.

Each function takes the session and the folder that holds the tables as
``NAME.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.llm import bpe, chat, html, jaccard, likelihood, mixing, neighbours, quality, toxicity, vector_links
from tapledger.llm.frames import cut, part_of, small

RANKS = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ranks() -> bytes:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document's ids and of the text decoded from them."""
    known = ranks()
    decoded = bpe.decode(bpe.encode(table(spark, folder, "documents"), known), known)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def labelled_texts(docs: DataFrame, labels: DataFrame, column: str, most: int) -> DataFrame:
    """``doc_id, text`` and a 0/1 label of at most about ``most`` documents, picked at random; conflicting labels count as 1."""
    labels = labels.where(F.col(column).isNotNull()).groupBy("doc_id").agg(F.max(column).alias(column))
    count = labels.count()
    picked = labels.where(part_of(min(1.0, most / max(1, count)), F.lit("label"), "doc_id"))
    return docs.select("doc_id", "text").join(small(picked, min(count, most)), "doc_id")


def toxicity_models(docs: DataFrame, labels: DataFrame) -> toxicity.Models:
    """Models learned from labelled documents outside the held-out fifth."""
    labels = labels.where(~held_out())
    return toxicity.learn(labelled_texts(docs, labels, "toxic", toxicity.MAX_LABELLED), docs)


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic. A fifth of the labels, chosen by a checksum of the id, is never learned from."""
    docs = table(spark, folder, "documents")
    scored = toxicity.score(docs, toxicity_models(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings of the same label, by a cosine of at least 0.98."""
    return vector_links.link_vectors(table(spark, folder, "embeddings"), threshold=0.98)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every embedding whose id is divisible by 100."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 75 percent of their five-word shingles."""
    return jaccard.link_documents(table(spark, folder, "documents"), threshold=75)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return html.extract(table(spark, folder, "pages"), ["page_id", "url"]).withColumn("n_chars", F.length("text").cast("long"))


# Each source is repeated at most this often when documents are mixed.
REPETITION = 2.0


def token_estimate():
    """A text's tokens at four bytes each, at least one for any text."""
    return F.coalesce(F.ceil(F.octet_length("text") / 4), F.lit(0))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of an evened-out mix of sources, each as often as it appears, without their texts."""
    docs = table(spark, folder, "documents").select("doc_id", "source", token_estimate().alias("n_tokens"))
    return mixing.mix(docs, F.col("n_tokens"), repetition=REPETITION)


def quality_views(docs: DataFrame, labels: DataFrame) -> quality.Views:
    """Classifiers learned from labelled documents and all those without a label."""
    docs = docs.select("doc_id", "text", "lang", "source")
    known = labelled_texts(docs, labels, "quality", quality.MAX_LABELLED).select("doc_id", "quality")
    sample = quality.features(docs.join(small(known, quality.MAX_LABELLED), "doc_id"), "quality")
    labelled = labels.where("quality is not null").select("doc_id").distinct()
    return quality.learn(sample, cut(quality.features(docs, "doc_id").join(small(labelled), "doc_id", "left_anti").select("x")))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good, and whether it is kept."""
    docs = table(spark, folder, "documents")
    scored = quality.score(docs, quality_views(docs, table(spark, folder, "labels")))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def format_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The turns of all conversations in a legal order of roles, rendered for training."""
    return chat.format_chats(table(spark, folder, "conversations"))


# Rank file whose first entries also suit languages other than English.
SUBWORDS = "byte_bpe_multi_50k.tiktoken"


def score_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document's text is. A fifth of the documents, chosen by a checksum of the id, is never learned from."""
    docs, apart = table(spark, folder, "documents").select("doc_id", "text"), F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model, words = likelihood.learn(docs, ~apart, bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], SUBWORDS)))
    return likelihood.score(docs, model, words).withColumn("held_out", apart)
