"""Turn a folder of raw documents into shards ready for training.

Each stage takes (spark, docs, tables_dir) and returns a table with the columns of
``documents``; the last adds the shard and the position in it. ``run`` writes every
stage's result and reads it back, so a stage never depends on the work of the ones
before it still being in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterkit.llm.decontaminate import drop_contaminated
from rosterkit.llm.mixing import mixed_documents
from rosterkit.llm.near_duplicates import drop_near_duplicates
from rosterkit.llm.quality import judge_quality
from rosterkit.llm.sharding import write_order
from rosterkit.session import stage

SHARDS = 16


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the base rules and the cutoffs certified on labels."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return judge_quality(docs, labels).where("kept").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixed_documents(docs, SHARDS)


def deal_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document with its shard, of nearly equal bytes, and its slot in it."""
    return write_order(docs, SHARDS)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_clean_of_benchmarks),
    ("source mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
