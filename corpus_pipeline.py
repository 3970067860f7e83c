"""From raw documents to token shards: filter, deduplicate, decontaminate, mix and write.

Each stage takes the session, the documents that its predecessor kept and the folder of tables.
``run`` writes every stage's result to the shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicstar.llm import decontamination, jobs, mixing, near_duplicates, quality, token_shards
from civicstar.session import new_work_dir
from civicstar.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and the classifier."""
    return quality.keep_good(docs, quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_representatives(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_leaks(docs, decontamination.prepare_items(benchmark, docs))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of the sources takes them."""
    return mixing.take_mixture(docs)


def sharded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token shards in training order; the rows say where each sequence is."""
    return token_shards.write_shards(docs, jobs.vocabulary(), new_work_dir(spark, "shards"))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("source mixture", mixed_documents),
    ("token shards", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
