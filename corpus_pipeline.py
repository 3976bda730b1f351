"""Prepare training sequences from a folder of raw documents.

Each stage reads what its predecessor wrote. Run it as

    spark-submit corpus_pipeline.py /data/corpus /data/sequences
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.frames import stored
from logscope.llm.lines import drop_repeated_lines
from logscope.llm.mixing import mix_sources
from logscope.llm.packing import pack_documents, special_tokens
from logscope.llm.quality import keep_good_documents
from logscope.llm.simhash import drop_near_duplicates


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without lines that repeat an earlier one."""
    shortened = drop_repeated_lines(docs)
    return shortened.withColumn("n_chars", F.length("text").cast("long"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents repeated or thinned to their sources' weights."""
    return mix_sources(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of all documents and their places in the training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    return pack_documents(docs, f"{tokenizer}.tiktoken", special=special_tokens(f"{tokenizer}.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", unrepeated_lines),
    ("near-duplicate documents", distinct_documents),
    ("source mix", mixed_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
