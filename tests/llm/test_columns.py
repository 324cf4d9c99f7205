"""Filters over documents give back every column that they came with, whatever its name."""

import os

from starforge.llm import exact, language, near, quality

NAMES = ["row", "id", "d", "k", "text_hash", "text_sha256", "kept", "score", "language", "chance", "_id", "_hash",
         "component", "shingle_set", "score_"]


def test_columns_with_the_operators_own_names_come_back_unchanged(spark, sf0001):
    stored = spark.read.parquet(f"{sf0001}/documents.parquet")
    labels = spark.read.parquet(f"{sf0001}/labels.parquet")
    docs = stored.selectExpr("*", *[f"concat('{name}', doc_id) AS {name}" for name in NAMES])
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    expected = {r.doc_id: r for r in docs.collect()}
    for found in (quality.keep_good_documents(docs, labels), language.keep_identified(docs, vocabulary),
                  exact.drop_exact_duplicates(docs), near.drop_near_duplicates(docs)):
        rows = found.collect()
        assert found.columns == docs.columns and len(rows) > 50
        assert all(row == expected[row.doc_id] for row in rows)
