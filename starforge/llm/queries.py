"""The corpus operators applied to the stored tables.

Each function takes a session and the folder that holds the tables. Where a
vocabulary is needed, ``tokenizers`` names the folder of its file, by default
the one in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starforge.llm import (bpe, exact, language, lines, near, packing, pages, quality, ranked, resampling, token_counts,
                           urls, vectors)
from starforge.session import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    table = _table(spark, root, "embeddings")
    return vectors.nearest_neighbours(table, table.where("vec_id % 100 = 0"))


def document_languages(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The language that every document is written in."""
    return language.predicted_languages(_table(spark, root, "documents"),
                                        tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers))


def document_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that its source repeats."""
    return lines.drop_site_boilerplate(_table(spark, root, "documents").select("doc_id", "source", "text"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stands for each group of equal ones."""
    return exact.exact_duplicates(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_main_text(_table(spark, root, "pages"))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near.near_duplicates(_table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them."""
    return bpe.token_digests(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is of good quality."""
    return quality.quality_scores(_table(spark, root, "documents"), _table(spark, root, "labels"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the URL policy allows or blocks every web page."""
    return urls.judge_urls(_table(spark, root, "pages"))


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts, with every document's weight."""
    return resampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked.ranked_search(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How many tokens every document has, and whether they exceed a sequence of 2,048."""
    return token_counts.document_token_counts(_table(spark, root, "documents"),
                                              tokenizer_file("word_bpe_49k.json", tokenizers))
