"""Exact duplicates by recipes of content-defined chunks.

A text without its white space is cut where its own characters say so, so
copies are cut alike wherever they stand. A chunk's identifier is the SHA-256
digest of its bytes, and a text's recipe is the ordered list of its chunks'
identifiers: two texts are equal exactly if their recipes are. Long texts are
never moved or compared as a whole. Identifiers are verified: distinct chunks
meet once by identifier, and the job fails if two different ones share one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import keep_rows, materialize

WHITE_SPACE = " \t\n\v\f\r"
#: A chunk ends after a mark of punctuation that follows one of these letters, once it has 256
#: characters, and at 4,096 characters if there is no such place.
CHUNK = r"(?s).{255,4094}?[aeinrst][.,;:!?]|.{1,4096}"


def normalized(text: Column) -> Column:
    """A text without white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def chunks(text: Column) -> Column:
    """The content-defined chunks of a normalised text, in order."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def verify_chunks(texts: DataFrame, text: str) -> None:
    """Fail if two different chunks have one identifier.

    Each task sends every distinct chunk at most once, by its identifier.
    """
    distinct = (texts.select(F.explode(chunks(F.col(text))).alias("chunk"))
                .groupBy(F.unhex(F.sha2("chunk", 256)).alias("id"), "chunk").agg(F.count(F.lit(1)).alias("n")))
    if not distinct.groupBy("id").count().where("count > 1").isEmpty():
        raise ValueError("two different chunks have the same SHA-256 digest")


def recipes(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, length in code points, recipe, and digest of the whole normalised text."""
    texts = docs.select(F.col("doc_id").cast("long"), F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"),
                        normalized(F.col("text")).alias("_text"))
    verify_chunks(texts, "_text")
    recipe = F.transform(chunks(F.col("_text")), lambda chunk: F.unhex(F.sha2(chunk, 256)))
    return texts.select("doc_id", "n_chars", recipe.alias("recipe"), F.sha2("_text", 256).alias("text_sha256"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which document stands for each group of equal texts.

    Texts are equal if they are identical without white space; null and empty
    texts are equal. The longest original stays, then the smallest doc_id;
    a null doc_id comes last. Returns a row for every row of ``docs``:
    doc_id, keep_id, group_size, kept, text_sha256. Of rows repeated in full,
    only one is kept. Other columns are ignored.
    """
    rows = materialize(recipes(docs).groupBy("recipe", "doc_id", "n_chars", "text_sha256")
                       .agg(F.count(F.lit(1)).alias("copies")))
    best = (rows.groupBy("recipe")
            .agg(F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id")).alias("_best"),
                 F.sum("copies").alias("group_size")))
    copy = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")
    stays = ((F.col("_copy") == 1) & F.col("doc_id").eqNullSafe(F.col("keep_id"))
             & (F.col("n_chars") == -F.col("_best")["col1"]))
    return (rows.join(best, "recipe")
            .select("doc_id", "n_chars", F.col("_best")["doc_id"].alias("keep_id"), "group_size", "text_sha256",
                    "_best", copy)
            .select("doc_id", "keep_id", "group_size", stays.alias("kept"), "text_sha256", "n_chars"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stand for their groups, with their own columns only."""
    kept = exact_duplicates(docs).where("kept").select("doc_id", "n_chars", "text_sha256")
    return keep_rows(docs, kept, doc_id=F.col("doc_id").cast("long"), n_chars=F.char_length(F.coalesce("text", F.lit(""))),
                     text_sha256=F.sha2(normalized(F.col("text")), 256))
