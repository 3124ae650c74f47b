"""Prepare a corpus for training: known languages, no near duplicates, no benchmark items, mixed and sharded.

``run`` reads the ``documents`` and ``benchmark`` tables of a folder and returns the
sharded corpus. Every stage is written below the shared folder and read again, so a
lost executor costs no more than its part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.llm.decontamination import drop_contaminated
from demandcast.llm.languages import keep_identified, learn_usual_texts
from demandcast.llm.mixing import take_mix
from demandcast.llm.near_duplicates import drop_near_duplicates
from demandcast.llm.shards import shard_documents
from demandcast.sources.tables import table_path
from demandcast.storage import materialize

SHARDS = 40


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those mostly in no language of the corpus."""
    return keep_identified(docs, learn_usual_texts(docs))


def different(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their weights; a document of a small source can come up to three times."""
    return take_mix(docs)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put every document into one of 40 shards of nearly equal bytes."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("language identification", identified),
    ("near-duplicate removal", different),
    ("benchmark decontamination", decontaminated),
    ("source mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
