"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``docs`` is what the stage
before it kept and ``sf_dir`` is the folder with the tables. All but the last
return documents with the columns that they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.llm.exact import drop_exact_duplicates
from starforge.llm.language import keep_identified
from starforge.llm.near import drop_near_duplicates
from starforge.llm.packing import pack_documents
from starforge.llm.quality import keep_good_documents
from starforge.llm.queries import tokenizer_file
from starforge.session import scratch_folder, table_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good_documents(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def identified_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the known languages."""
    return keep_identified(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("language identification", identified_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is stored before the next reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
