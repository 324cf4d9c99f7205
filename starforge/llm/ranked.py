"""Ranked lexical search by range-maximum queries over posting lists.

Documents are searched in segments. A posting list holds, for one term, the
documents of a segment and what the term adds to each one's score. A sparse
table over the list tells the largest such part in any range of documents, so
the sum over a query's terms bounds every score in the range. The search takes
the ranges with the highest bounds first, scores in each the document behind
the largest single part, and splits the range there. It ends when no bound
reaches the last of the best scores found, so the result is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField

from starforge.llm.common import materialize, text_bytes, with_arrow_columns, words_of

#: Share of a document's relative length in its norm, in per cent, and the weight of the norm.
LENGTH_SHARE, NORM_WEIGHT = 90, 8
#: Bytes of query text that one pass over the documents answers. Their terms are sent to all executors.
BLOCK_BYTES = 4 << 20
#: Postings in a segment, which bound a worker's memory, and ranges that are split at once.
SEGMENT, AT_ONCE = 1_000_000, 48


def postings(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Per row of ``docs`` with a term of any kind: doc_id, n_terms, and which of ``terms`` occur how often."""
    numbers = docs.sparkSession.sparkContext.broadcast(terms)

    def compute(rows: pa.RecordBatch) -> list[pa.Array]:
        data, ends = text_bytes(rows.column("text"))
        sizes, found = [], []
        for a, b in zip(ends[:-1], ends[1:]):
            words = words_of(data[a:b].tobytes())
            counts = Counter(map(numbers.value.get, words))
            counts.pop(None, None)
            sizes.append(len(words))
            found.append(counts)
        lists = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return [pa.array(sizes, pa.int64()), *(
            pa.ListArray.from_arrays(lists, pa.array([x for c in found for x in part(c)], pa.int32()))
            for part in (Counter.keys, Counter.values))]

    return with_arrow_columns(docs.select(F.col("doc_id").cast("long"), "text"), [
        StructField("n_terms", LongType()), StructField("terms", ArrayType(IntegerType())),
        StructField("times", ArrayType(IntegerType()))], compute).drop("text").where("n_terms > 0")


class Segment:
    """Posting lists of some documents, one after another, with a sparse table over all of them."""

    def __init__(self, rows: pa.Table, weights: np.ndarray, documents: int, total_terms: int):
        terms, times = (rows[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
        sizes = rows["terms"].combine_chunks().value_lengths().to_numpy()
        self.ids, self.n = rows["doc_id"].to_numpy(), rows.num_rows
        norm = 100 - LENGTH_SHARE + LENGTH_SHARE * rows["n_terms"].to_numpy() * documents // total_terms
        place = np.repeat(np.arange(self.n), sizes)
        parts = weights[terms] * (1_000_000_000 * times // (1000 * times + NORM_WEIGHT * norm[place]))
        keys = terms * self.n + place
        order = np.argsort(keys)
        #: Term and place of the document in one number, what it adds to the score, and where each list starts.
        self.keys, self.parts = keys[order], parts[order]
        self.starts = np.searchsorted(self.keys, np.arange(len(weights) + 1) * self.n)
        levels = max(1, int(np.diff(self.starts).max(initial=0)).bit_length())
        #: Row r holds where the largest part among 2**r postings from each one on stands.
        self.largest = np.empty((levels, len(parts)), np.int32)
        self.largest[0] = np.arange(len(parts))
        for level in range(1, levels):
            half, (below, here) = 1 << level - 1, self.largest[level - 1:level + 1]
            here[:] = below
            later = self.parts[below[half:]] > self.parts[below[:-half]]
            here[:-half][later] = below[half:][later]

    def bounds(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of ranges (one a row, with a range of each term's list): the highest possible score, and the largest part."""
        filled, last = high > low, self.keys.size - 1
        level = np.frexp(np.maximum(high - low, 1))[1] - 1
        left = self.largest[level, np.minimum(low, last)]
        right = self.largest[level, np.maximum(high - (1 << level), 0)]
        largest = np.where(self.parts[right] > self.parts[left], right, left)
        parts = np.where(filled, self.parts[largest], 0)
        return parts.sum(1), largest[np.arange(len(parts)), parts.argmax(1)]

    def search(self, terms: np.ndarray, best: np.ndarray, k: int) -> np.ndarray:
        """The ``k`` best rows (minus score, doc_id) among ``best`` and this segment's documents, best first."""
        terms = terms[self.starts[terms + 1] > self.starts[terms]]
        if not len(terms):
            return best
        low, high = self.starts[terms][None], self.starts[terms + 1][None]
        bound, largest = self.bounds(low, high)
        while True:
            # A range that only reaches the last score can still hold an equal one with a smaller id.
            open_ = np.flatnonzero(bound >= (-best[-1, 0] if len(best) == k else 1))
            if not len(open_):
                return best
            taken = open_
            if len(open_) > AT_ONCE:
                taken = open_[np.argpartition(-bound[open_], AT_ONCE)[:AT_ONCE]]
            place = self.keys[largest[taken]] % self.n
            wanted = terms * self.n + place[:, None]
            split = np.searchsorted(self.keys, wanted)
            here = self.keys[np.minimum(split, self.keys.size - 1)] == wanted
            scores = np.where(here, self.parts[np.minimum(split, self.keys.size - 1)], 0).sum(1)
            best = np.concatenate([best, np.stack([-scores, self.ids[place]], 1)])
            best = best[np.lexsort([best[:, 1], best[:, 0]])[:k]]
            new_low, new_high = np.concatenate([low[taken], split + here]), np.concatenate([split, high[taken]])
            new_bound, new_largest = self.bounds(new_low, new_high)
            rest = np.setdiff1d(open_, taken, assume_unique=True)
            low, high = np.concatenate([low[rest], new_low]), np.concatenate([high[rest], new_high])
            bound, largest = np.concatenate([bound[rest], new_bound]), np.concatenate([largest[rest], new_largest])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together until they hold ``SEGMENT`` postings; a batch is cut where it alone has more."""
    held, size = [], 0
    for batch in batches:
        ends = np.cumsum(batch.column("terms").value_lengths().to_numpy())
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            end = max(int(np.searchsorted(ends, done + SEGMENT - size, side="right")), start + (not held))
            if end > start:
                held.append(batch.slice(start, end - start))
                size += int(ends[end - 1] - done)
                start = end
            if start < batch.num_rows:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _search_block(docs: DataFrame, items: list[Row], k: int) -> DataFrame:
    """The best documents of a bounded number of items: item (its place in the list), doc_id, score."""
    spark = docs.sparkSession
    queries = [sorted(set(words_of((item["text"] or "").encode()))) for item in items]
    terms = {term: number for number, term in enumerate(sorted(set().union(*queries)))}
    found = materialize(postings(docs, terms))
    documents, total_terms, size = found.agg(
        F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0)), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    weights = np.zeros(len(terms), np.int64)
    for term, holding in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))
    shared = spark.sparkContext.broadcast(
        (weights, [np.array([terms[t] for t in query], np.int64) for query in queries]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, queries = shared.value
        best = [np.empty((0, 2), np.int64)] * len(queries)
        for rows in _segments(batches):
            segment = Segment(rows, weights, documents, total_terms)
            best = [segment.search(query, old, k) for query, old in zip(queries, best)]
        rows = np.concatenate([np.empty((0, 2), np.int64), *best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(b) for b in best])), pa.array(rows[:, 1]), pa.array(-rows[:, 0])],
            names=["item", "doc_id", "score"])

    # Partitions with few postings are searched together, as each one starts without a score to beat.
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(size / SEGMENT))
    return found.coalesce(tasks).mapInArrow(run, "item long, doc_id long, score long").where("score > 0")


def _blocks(items: DataFrame) -> Iterator[list[Row]]:
    """The rows of ``items`` in lists of about ``BLOCK_BYTES`` of text."""
    block, size = [], 0
    for item in items.toLocalIterator():
        block.append(item)
        size += len(item["text"] or "")
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for the terms of each item.

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns
    are ignored. Returns item_id, rank (from 1), doc_id and score, only for
    scores above 0; equal scores are ranked by rising doc_id. Every row of
    either table counts by itself, repeated or not. A null text has no terms,
    so such an item finds nothing. Documents without an id aren't found.
    """
    spark: SparkSession = docs.sparkSession
    docs, results = docs.where(F.col("doc_id").isNotNull()), []
    for block in _blocks(items.select(F.col("item_id").cast("long"), "text")):
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        best = _search_block(docs, block, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(number, item["item_id"]) for number, item in enumerate(block)],
                                      "item long, item_id long")
        results.append(materialize(best.join(names, "item").select("item_id", "rank", "doc_id", "score")))
    if not results:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found
