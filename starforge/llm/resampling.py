"""Importance resampling towards a target distribution.

Texts are bags of hashed word features. A bucket's gain is the logarithm of
how much more frequent it is in the target texts than in the documents. A
document's weight is its mean gain, and a random term from its id turns the
highest scores into a sample drawn by weight.

The lowest drawn score is found without sorting all documents: a quantile
sketch gives a bracket around it, exact counts outside the bracket confirm
that it lies within or widen it, and only the rows of the bracket are sorted.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from starforge.llm.common import materialize, steps, text_bytes, with_arrow_columns, words_of
from starforge.operators.keys import assign_dense_keys

#: Buckets that features are hashed into.
BUCKETS = 10_000
#: Documents with fewer words are not drawn.
LEAST_WORDS = 20
#: Relative rank error of the quantile sketch, one in so many.
ACCURACY = 10_000


def word_features(text: bytes, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """How many words a text has, and the bucket of each run of up to ``longest`` of them."""
    words = words_of(text)
    runs = words + [b" ".join(words[at:at + n]) for n in range(2, longest + 1) for at in range(len(words) - n + 1)]
    return len(words), np.fromiter(map(zlib.crc32, runs), np.int64, len(runs)) % buckets


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; ``texts`` has a column text.

    Tasks add up their own rows, so at most one number for each bucket and task is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for rows in steps(batch):
                data, ends = text_bytes(rows.column(0))
                for a, b in zip(ends[:-1], ends[1:]):
                    counts += np.bincount(word_features(data[a:b].tobytes(), longest, buckets)[1], minlength=buckets)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], names=["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[row[0]] = row[1]
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's smoothed share in the target over that in the documents."""
    in_docs, in_target = float(documents.sum() + len(documents)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * in_docs / ((s + 1) * in_target)))
                     for s, t in zip(map(float, documents), map(float, target))], np.int64)


def random_term(doc_id: int | None, seed: int) -> int:
    """A thousand times a standard Gumbel number that depends on the seed and the id alone."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2 ** 32)))


def importance_scores(docs: DataFrame, gains: np.ndarray, longest: int = 1, seed: int = 2024) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_features, weight and score, by the gain of each bucket."""

    def compute(rows: pa.RecordBatch) -> list[pa.Array]:
        data, ends = text_bytes(rows.column("text"))
        found = [word_features(data[a:b].tobytes(), longest, len(gains)) for a, b in zip(ends[:-1], ends[1:])]
        sizes = np.array([len(buckets) for _, buckets in found], np.int64)
        sums = np.array([gains[buckets].sum() for _, buckets in found], np.int64)
        weight = sums // np.maximum(sizes, 1)
        score = weight + np.array([random_term(i, seed) for i in rows.column("doc_id").to_pylist()], np.int64)
        return [pa.array([words for words, _ in found], pa.int64()), *map(pa.array, (sizes, weight, score))]

    return with_arrow_columns(docs.select(F.col("doc_id").cast("long"), "text"), [
        StructField(name, LongType()) for name in ("n_words", "n_features", "weight", "score")], compute).drop("text")


def last_drawn(scored: DataFrame, wanted: int, total: int) -> tuple[int, int]:
    """Score and doc_id of the row at place ``wanted`` of ``total``, by falling score and rising doc_id."""
    score, margin = F.col("score"), 2 / ACCURACY
    while True:
        shares = [max(0.0, 1 - wanted / total - margin), min(1.0, 1 - wanted / total + margin)]
        low, high = scored.agg(F.percentile_approx("score", shares, ACCURACY)).first()[0]
        above, within = scored.agg(F.count_if(score > high), F.count_if(score.between(low, high))).first()
        if above < wanted <= above + within:
            break
        margin *= 4
    ordered = assign_dense_keys(scored.where(score.between(low, high)).select((-score).alias("below"), "doc_id"),
                                ["below", "doc_id"], "place", start=above + 1)
    found = ordered.where(F.col("place") == wanted).first()
    return -found["below"], found["doc_id"]


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = BUCKETS,
             seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents so that their words are spread as in the target texts.

    ``docs`` has doc_id and text, ``target`` has text; other columns are
    ignored. Returns a row for every row of ``docs``: doc_id, n_features,
    weight, score and rank, which counts the drawn documents from 1 and is
    null for all others. Only documents with an id and at least
    ``LEAST_WORDS`` words are drawn; repeated rows each count. A null text has
    no features, and its weight is 0. Equal scores are drawn by rising doc_id.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = materialize(importance_scores(docs, gains, longest, seed))
    columns = ["doc_id", "n_features", "weight", "score"]
    able = (F.col("n_words") >= LEAST_WORDS) & F.col("doc_id").isNotNull()
    total = scored.where(able).count()
    wanted = percent * total // 100
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    score, doc_id = last_drawn(scored.where(able), wanted, total)
    drawn = able & ((F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") <= doc_id)))
    ranked = assign_dense_keys(scored.where(drawn).select(*columns, (-F.col("score")).alias("below")),
                               ["below", "doc_id"], "rank")
    # Rows that repeat the last drawn one can exceed the number wanted.
    return (ranked.select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"))
            .unionByName(scored.where(~drawn | drawn.isNull()).select(*columns, F.lit(None).cast("long").alias("rank"))))
