"""A training corpus from raw documents: filtered, without near duplicates, mixed and encoded.

Each stage takes the documents that the one before it wrote, and the folder of
the tables for labels.  All but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import mixing, overlap, pieces, quality, toxicity
from kestrel.session import new_work_dir
from kestrel.sources.tables import load_table

#: Least quality, and the toxicity from which a document goes.
GOOD, TOXIC = 0.5, 0.3


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit(docs, load_table(spark, sf_dir, "labels"))
    return quality.with_score(docs, model, "_score").where(F.col("_score") >= GOOD).drop("_score")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    model = toxicity.fit(docs, load_table(spark, sf_dir, "labels"))
    return toxicity.with_score(docs, model, "_score").where(F.col("_score") < TOXIC).drop("_score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the least doc_id.

    Different texts that share a doc_id are documents of their own, and one of
    them stays if they are near duplicates.  Of rows with equal doc_id and text
    one stays.  Documents without an id all stay, since nothing tells which of
    them to keep.
    """
    key, with_id = F.xxhash64("doc_id", "text"), docs.where("doc_id is not null")
    groups = overlap.near_duplicates(docs.select(key.alias("doc_id"), "text")) \
                    .groupBy(F.col("doc_id").alias("_key")).agg(F.first("component_id").alias("component"))
    ids = with_id.groupBy(key.alias("_key")).agg(F.first("doc_id").alias("id"))
    kept = groups.join(ids, "_key").groupBy("component").agg(F.min(F.struct("id", "_key"))["_key"].alias("_key"))
    return (with_id.withColumn("_key", key).join(kept.select("_key"), "_key", "left_semi").dropDuplicates(["_key"])
                   .select(*docs.columns).union(docs.where("doc_id is null")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeated(mixing.mix_sources(mixing.measured(docs))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, as ``piece_ids`` beside its doc_id."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_texts(docs, model_file).select("doc_id", "piece_ids")


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; the result of each is written before the next reads it."""
    docs, root = load_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{k}")
        docs = spark.read.parquet(f"{root}/{k}")
    return docs
