"""Prepares the document corpus for training, stage by stage.

Each stage takes ``(spark, docs, source)`` and works on all that the one before it kept.
``run`` applies them in order and stores each result, so a lost executor costs one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm import bpe, decontaminate, quality, simhash, suffixes
from reelhouse.llm.text import read_table
from reelhouse.session import fresh_location


def drop_low_quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents far outside what is usual for their language and source."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Cut passages that an earlier document holds already."""
    return suffixes.cut_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_leaks(docs, read_table(spark, source, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encode_documents(docs, bpe.default_vocabulary())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the documents below ``source``; returns ids by document."""
    docs, target = read_table(spark, source, "documents"), fresh_location(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, source).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
