"""Prepares a training corpus: filters, removes near duplicates, mixes sources and encodes.

Each stage takes the session, the documents left by the stage before and the
folder of the tables, and returns a DataFrame. Its result is written to the
shared checkpoint folder and read again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.llm import bpe, jaccard, mixing, quality, toxicity
from tapledger.llm.frames import cut, shared_folder, small
from tapledger.llm.queries import REPETITION, quality_views, ranks, table, token_estimate, toxicity_models


def _whole(docs: DataFrame) -> DataFrame:
    """What the operators read, with each row as one column ``row`` beside it, so that no other name can clash."""
    return docs.select(F.struct(*docs.columns).alias("row"), "text", "lang", "source")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier ordinary than toxic."""
    models = toxicity_models(docs, table(spark, sf_dir, "labels"))
    return toxicity.score(_whole(docs), models, "row").where("score < 0.5").select("row.*")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier good than bad."""
    views = quality_views(docs, table(spark, sf_dir, "labels"))
    return quality.score(_whole(docs), views, "row").where("score >= 0.5").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id. Documents without an id stay."""
    linked = cut(jaccard.link_documents(docs).where("doc_id is not null").groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.min(F.col("component_id") != F.col("doc_id")).alias("copy")))
    left = docs.join(small(cut(linked.where("copy").select("doc_id"))), "doc_id", "left_anti").select(*docs.columns)
    if linked.where("rows > 1").isEmpty():
        return left
    return left.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).unionByName(left.where("doc_id is null"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of small sources up to twice, so that no source outweighs the others as much as before."""
    return mixing.mix(_whole(docs), token_estimate(), key="row.doc_id", repetition=REPETITION).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, as often as the mix has it."""
    return bpe.encode(docs, ranks()).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near duplicates", drop_copies),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded corpus made from the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        folder = shared_folder(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
