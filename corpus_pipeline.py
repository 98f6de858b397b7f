"""Prepares a document collection for training a language model, in five stages.

Low-quality texts go first, so that later stages have less to compare. Then go near copies of whole
documents, and then passages that documents still repeat. What is left is mixed by source, and packed into
training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder. All but the last
return documents with the columns of the input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tagpulse.config import new_run_dir
from tagpulse.llm.mixture import mixed_documents
from tagpulse.llm.near_duplicates import keep_one_of_each
from tagpulse.llm.packing import pack
from tagpulse.llm.passages import without_repeated_passages
from tagpulse.llm.quality import keep_good
from tagpulse.llm.storage import read_documents


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good(docs, read_documents(spark, sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_of_each(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_repeated_passages(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_quality),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("source mixture", source_mixture),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents table, each written as Parquet and read again by the next."""
    docs = read_documents(spark, sf_dir)
    folder = new_run_dir(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
