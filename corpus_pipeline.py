"""Preparing a training corpus: from raw documents to shards.

``run`` applies the stages in turn.  Each stage's result is written to the
shared work folder and read again, so a lost executor never repeats an earlier
stage, and all stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stockpulse.llm.contamination import drop_contaminated
from stockpulse.llm.languages import drop_unidentified
from stockpulse.llm.mixing import mix_sources
from stockpulse.llm.sharding import shard_documents
from stockpulse.llm.simhash import drop_near_duplicates
from stockpulse.session import shared_work_dir


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters, which are in no language."""
    return drop_unidentified(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain passages of the ``benchmark`` items."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out the documents of each source to meet its target."""
    return mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its shard and slot."""
    return shard_documents(docs)


STAGES = [
    ("identify languages", identify_languages),
    ("drop near duplicates", deduplicate),
    ("drop contaminated documents", decontaminate),
    ("mix sources", mix),
    ("shard", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the sharded corpus."""
    folder = f"{shared_work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
