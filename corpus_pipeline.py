"""From raw documents to token files: the stages of the training corpus.

Each stage takes the documents that the stage before it kept and returns
documents again, with the same columns; the last one writes token records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import read_documents, staged
from eventide.llm.decontaminate import remove_passages
from eventide.llm.mixing import mixed_documents
from eventide.llm.near_duplicates import keep_one_of_each
from eventide.llm.quality import keep_good
from eventide.llm.records import default_tokenizer, read_records, write_records
from eventide.sources.tables import table_location


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs, spark.read.parquet(table_location(root, "labels")).select("doc_id", "quality"))


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut benchmark passages out of documents, and drop those that consist of them."""
    items = spark.read.parquet(table_location(root, "benchmark"))
    return remove_passages(docs, items).withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop or repeat documents so that sources reach their target weights."""
    return mixed_documents(docs)


def tokenized_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the documents as token records, and list the records read back."""
    return read_records(write_records(docs, default_tokenizer()))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mixing", mixed_sources),
    ("token records", tokenized_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
