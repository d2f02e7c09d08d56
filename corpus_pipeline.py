"""From raw documents to token files: each stage takes what the one before it kept.

``run(spark, data_dir)`` applies all stages to the table ``documents``. A stage is a function of the session, the
documents so far and the data folder; its result is written as Parquet and read again for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.config import materialize
from shopstream.llm.contamination import decontaminate
from shopstream.llm.mixture import domain, mix
from shopstream.llm.near_duplicates import near_duplicates
from shopstream.llm.quality import resample
from shopstream.llm.token_files import token_digest


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents like those that ``labels`` calls good."""
    return resample(docs, spark.read.parquet(f"{data_dir}/labels.parquet")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies: the one with the least id. Of rows with equal id and text, one stays."""
    copies = near_duplicates(docs).where("component_id < doc_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti")
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    again = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(again).select(docs.columns)


def keep_unseen(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of ``benchmark``."""
    return decontaminate(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def keep_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Nine tenths of the tokens, in one epoch, mixed by domain, language and source."""
    return mix(docs.withColumn("domain", domain()), share=0.9, epochs=1).select(docs.columns)


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files, and each document's place in them."""
    return token_digest(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", keep_unseen),
    ("mixture", keep_mixture),
    ("token files", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last stage's result for the table ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
