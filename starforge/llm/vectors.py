"""Nearest neighbours by multi-index hashing of learned binary codes.

A rotation is learned that makes the signs of a vector's components its
binary code (iterative quantisation). The code is cut into substrings, and
each substring has an index. If two codes differ in at most ``r`` bits, then
by the pigeonhole principle one of their ``m`` substrings differs in at most
``r // m``: probing the index for all values that near finds every code within
``r``. The vectors found are ranked by their true distance.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the rotation and the radius are learned from; every vector is indexed.
SAMPLE = 8000
#: Bits of a substring, which address its index directly.
SUBSTRING = 16
#: Vectors of one index, and so of one task.
BLOCK = 16_384
#: Share of the true neighbours in the sample that the learned radius covers.
COVERED = 0.97


@dataclass
class BinaryCodes:
    """Learned codes: vectors are centred, turned and cut to their signs."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    @property
    def substrings(self) -> int:
        return self.rotation.shape[1] // SUBSTRING

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One 16-bit number per substring of every vector's code."""
        bits = (vectors - self.centre) @ self.rotation > 0
        return np.packbits(bits, axis=1).view(">u2").astype(np.uint16)

    @classmethod
    def fit(cls, vectors: np.ndarray, k: int, rounds: int = 30, seed: int = 5) -> "BinaryCodes":
        """Learn the rotation, and the radius that holds most of the true neighbours."""
        rng = np.random.default_rng(seed)
        size = vectors.shape[1]
        bits = -(-max(size, 2 * SUBSTRING) // SUBSTRING) * SUBSTRING
        centre = vectors.mean(0)
        x = vectors - centre
        # A random turn into as many dimensions as there are bits, refined in steps towards the signs.
        rotation = np.linalg.qr(rng.normal(size=(bits, bits)))[0][:size]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(x.T @ np.sign(x @ rotation), full_matrices=False)
            rotation = u @ v
        codes = cls(centre, rotation, bits)
        probes = vectors[rng.choice(len(vectors), min(200, len(vectors)), replace=False)]
        near = np.argsort(((probes[:, None] - vectors[None]) ** 2).sum(2) if len(vectors) <= 500 else
                          (vectors ** 2).sum(1) - 2 * probes @ vectors.T, axis=1)[:, :k + 1]
        own, found = codes.encode(probes), codes.encode(vectors)
        apart = np.bitwise_count(own[:, None] ^ found[near]).sum(2)
        codes.radius = int(np.quantile(apart, COVERED, method="higher")) if apart.size else bits
        return codes


@functools.cache
def flips(most: int) -> np.ndarray:
    """All 16-bit numbers with at most ``most`` bits set."""
    numbers = np.arange(2 ** SUBSTRING, dtype=np.uint32)
    return numbers[np.bitwise_count(numbers) <= most].astype(np.uint16)


class MultiIndex:
    """An index per substring over one block of codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.orders = [np.argsort(column, kind="stable") for column in codes.T]
        self.firsts = [np.searchsorted(column[order], np.arange(2 ** SUBSTRING + 1))
                       for column, order in zip(codes.T, self.orders)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Positions of all codes that differ from ``code`` in at most ``radius`` bits."""
        most, more = divmod(radius, len(code))
        found = []
        for i, (order, first) in enumerate(zip(self.orders, self.firsts)):
            # If all of the first ``more + 1`` differ in over ``most`` bits, some other differs in under ``most``.
            near = most if i <= more else most - 1
            if near < 0:
                continue
            values = flips(near) ^ code[i]
            starts, sizes = first[values], first[values.astype(np.int64) + 1] - first[values]
            held = sizes > 0
            starts, sizes = starts[held], sizes[held]
            if len(sizes):
                runs = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                found.append(order[np.repeat(starts, sizes) + runs])
        if not found:
            return np.empty(0, np.int64)
        found = np.unique(np.concatenate(found))
        return found[np.bitwise_count(self.codes[found] ^ code).sum(1) <= radius]


def usable_vectors(table: DataFrame) -> DataFrame:
    """vec_id and embedding in double precision, without vectors that are null, zero or not finite.

    Rows repeated in full count once; rows without a vec_id are left out.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("embedding"))
            .where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0))
            .dropDuplicates(["vec_id", "embedding"]))


def nearest_neighbours(table: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors of ``table`` nearest to each vector of ``queries``, by Euclidean distance.

    Both tables have vec_id and embedding, all of one length. A query's own
    vec_id is no candidate. Ties go to the smaller vec_id. Returns query_id,
    rank (from 1), vec_id, score (the distance). Where fewer than ``k`` codes
    lie within the learned radius, it is widened until there are enough.

    Vectors are dealt out to blocks with an index each, and queries to blocks
    of the same size. Each pair of blocks is a task of bounded size that
    finds the ``k`` best of its vectors, and the best of those stay.
    """
    vectors, asked = usable_vectors(table), usable_vectors(queries)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").collect()
    schema = "query_id long, vec_id long, score double"
    if not sample:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    model = vectors.sparkSession.sparkContext.broadcast(BinaryCodes.fit(np.array([r[0] for r in sample]), k))
    blocks = -(-vectors.count() // BLOCK)

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        codes, out = model.value, []
        if left.num_rows and right.num_rows:
            ids, points = left["vec_id"].to_numpy(), matrix(left["embedding"])
            index, width = MultiIndex(codes.encode(points)), codes.rotation.shape[1]
            targets = matrix(right["embedding"])
            for query, target, code in zip(right["vec_id"].to_pylist(), targets, codes.encode(targets)):
                radius = codes.radius
                while True:
                    found = index.within(code, radius)
                    found = found[ids[found] != query]
                    if len(found) >= k or radius >= width:
                        break
                    radius += 2
                score = np.sqrt(((points[found] - target) ** 2).sum(1))
                best = np.lexsort((ids[found], score))[:k]
                out += zip(itertools.repeat(query), ids[found][best].tolist(), score[best].tolist())
        columns = list(zip(*out)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    query_blocks = -(-asked.count() // BLOCK)
    number = F.xxhash64("vec_id")
    dealt = vectors.select("*", F.pmod(number, F.lit(blocks)).alias("block"),
                           F.explode(F.slice(F.sequence(F.lit(0), F.lit(query_blocks)), 1, query_blocks)
                                     .cast("array<long>")).alias("asked"))
    sent = asked.select("*", F.pmod(number, F.lit(max(1, query_blocks))).alias("asked"),
                        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("block"))
    found = dealt.groupBy("block", "asked").cogroup(sent.groupBy("block", "asked")).applyInArrow(search, schema)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
