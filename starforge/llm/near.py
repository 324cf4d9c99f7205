"""Near duplicates by an LSH forest over MinHash signatures.

Documents with one set of shingles form a class, and only classes are
compared. Each tree of the forest lists all classes in the order of a label,
a sequence of MinHash values, so that similar sets stand near each other: the
longer the common prefix of two labels, the nearer. Neighbours that share at
least ``DEPTH`` values are candidates. In a crowded region the nearest ones
share more values, so the depth adapts to the region.

The first pass checks the few neighbours of a class that are most similar by
sketch, which joins nearly all of a crowded group to one component. The second
returns to the classes with more similar neighbours than that, or with more
neighbours than the first pass looks at. It pairs those of different components
that share one of their rarest shingles: similar sets have so much in common
that they must, so no link among them is lost.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from starforge.llm.common import keep_rows, materialize, text_bytes, with_arrow_columns
from starforge.llm.components import connected_components
from starforge.llm.shingles import HASHES, parities, shingle_sets, signature

#: Similarity of linked documents, in per cent.
SIMILAR = 75
#: Orders of the forest, values that neighbours share at least, and values in a label.
TREES, DEPTH, LABEL = HASHES // 2, 2, 7
#: Neighbours on one side that a class is compared with by sketch in each order, and how many
#: of them the first pass checks in full.
NEIGHBOURS, CHECKED = 64, 3
#: Places of two sketches that agree at least: similar sets agree in 46 of 60 on average, and
#: in fewer than 33 once in ten thousand times.
AGREE = 33
#: Sets are indexed once for each range of sizes that similar sets can have; a range ends at so many times its start.
SIZE_STEP = 1.2
#: Bytes of a label that are equal in a region: its tree and the values that neighbours share.
REGION = 1 + 4 * DEPTH
_PLACES = (np.arange(TREES)[:, None] * DEPTH + np.arange(LABEL)) % HASHES


def shingle_marks(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, hash of the text, number of shingles, digest of the set and its signature."""

    def compute(rows: pa.RecordBatch) -> list[pa.Array]:
        sets = shingle_sets(*text_bytes(rows.column("text")))
        digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        signatures = {d: signature(s).tobytes() for d, s in dict(zip(digests, sets)).items() if d}
        return [pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                pa.array([signatures.get(d) for d in digests], pa.binary())]

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return with_arrow_columns(texts, [StructField("n_shingles", LongType()), StructField("shingle_set", BinaryType()),
                                      StructField("signature", BinaryType())], compute).drop("text")


def _binary(rows: np.ndarray) -> pa.Array:
    """Rows of a matrix of bytes as binary values."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows.tobytes())])


def _labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per class and tree: label, short sketch (four bits of each value), and the columns but the signature."""
    for batch in batches:
        for start in range(0, batch.num_rows, 2000):
            part = batch.slice(start, 2000)
            values = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.int32).reshape(-1, HASHES)
            trees = np.broadcast_to(np.arange(TREES, dtype=np.uint8)[None, :, None], (len(values), TREES, 1))
            # The values that neighbours must share are written in full; two bytes of the others do for the order.
            labels = values[:, _PLACES].astype(">i4", order="C").view(np.uint8).reshape(len(values), TREES, LABEL, 4)
            labels = np.concatenate([labels[:, :, :DEPTH].reshape(len(values), TREES, -1),
                                     labels[:, :, DEPTH:, 2:].reshape(len(values), TREES, -1)], 2)
            sketch = (values[:, ::2] & 15 | (values[:, 1::2] & 15) << 4).astype(np.uint8)
            names = part.drop_columns("signature")
            repeated = pa.array(np.repeat(np.arange(len(values)), TREES))
            yield pa.RecordBatch.from_arrays(
                [_binary(np.concatenate([trees, labels], 2).reshape(len(values) * TREES, -1)),
                 _binary(np.repeat(sketch, TREES, 0)), *[c.take(repeated) for c in names.columns]],
                names=["label", "sketch", *names.schema.names])


def _short_agreement(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Share of equal values in each row of two matrices of short sketches, which hold two in a byte.

    0 where the share is too small for similar sets.
    """
    apart = left ^ right
    equal = (apart & 15 == 0).sum(1) + (apart >> 4 == 0).sum(1)
    return np.where(equal >= AGREE, equal / HASHES, 0)


def _matrix(column: pa.ChunkedArray, kind: type = np.uint8) -> np.ndarray:
    """Binary values of one length as rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _pair_rows(pairs: set[tuple[bytes, bytes]]) -> pa.RecordBatch:
    ordered = sorted(pairs)
    return pa.RecordBatch.from_arrays([pa.array([p[i] for p in ordered], pa.binary()) for i in (0, 1)], names=["a", "b"])


def _neighbours(batches: Iterator[pa.RecordBatch], checked: int) -> Iterator[pa.RecordBatch]:
    """Pairs of classes that stand near each other in sorted labels and have similar sketches.

    Each class is paired with its ``checked`` most similar neighbours. Classes of
    further similar pairs, and those with more neighbours in their region than
    are compared here, are returned as pairs with themselves.
    """
    before: pa.Table | None = None
    for batch in batches:
        for start in range(0, batch.num_rows, 20_000):
            rows = pa.Table.from_batches([batch.slice(start, 20_000)])
            old = before.num_rows if before is not None else 0
            rows = pa.concat_tables([before, rows]).combine_chunks() if old else rows.combine_chunks()
            n, names = rows.num_rows, rows["shingle_set"].to_pylist()
            label, sketch = _matrix(rows["label"])[:, :REGION], _matrix(rows["sketch"])
            changes = np.concatenate([[0], np.cumsum((label[1:] != label[:-1]).any(1))])
            agree = np.zeros((NEIGHBOURS, n), np.float32)
            found, further = set(), np.zeros(n, bool)
            for back in range(1, min(NEIGHBOURS + 1, n - 1) + 1):
                at = np.flatnonzero(changes[back:] == changes[:-back]) + back
                at = at[at >= old]
                if not len(at):
                    break
                if back > NEIGHBOURS:
                    further[at] = further[at - back] = True
                else:
                    agree[back - 1, at] = _short_agreement(sketch[at], sketch[at - back])
            for rank, row in enumerate(np.argsort(-agree, axis=0, kind="stable")):
                similar = np.flatnonzero(agree[row, np.arange(n)] > 0)
                if not len(similar):
                    break
                partners = similar - row[similar] - 1
                if rank < checked:
                    found.update(tuple(sorted((names[a], names[b]))) for a, b in zip(similar, partners))
                else:
                    further[similar] = further[partners] = True
            before = rows.slice(max(0, n - NEIGHBOURS - 1))
            yield _pair_rows(found | {(names[at], names[at]) for at in np.flatnonzero(further)})


def _by_region(classes: DataFrame) -> DataFrame:
    """A row for each class and order, sorted by label, with every region in one partition.

    A region holds rows of one order only, so even a group with most classes
    has no more than one of ``TREES`` parts of the rows in a partition.
    """
    names = [f"{name} binary" for name in classes.columns if name != "signature"]
    labels = classes.mapInArrow(_labels, ", ".join(["label binary", "sketch binary", *names]))
    return labels.repartition(F.substring("label", 1, REGION)).sortWithinPartitions("label", "shingle_set")


def candidate_pairs(classes: DataFrame, checked: int) -> DataFrame:
    """Distinct pairs of classes (signature, shingle_set) that are neighbours in some order of the forest.

    A class with more than ``checked`` similar neighbours, each of those
    neighbours, and a class with neighbours that it wasn't compared with are
    also paired with themselves.
    """
    return _by_region(classes).mapInArrow(lambda batches: _neighbours(batches, checked), "a binary, b binary").distinct()


def _needed(n: Column, m: Column) -> Column:
    """Shingles that similar sets of these sizes have in common at least."""
    return F.ceil((n + m) * SIMILAR / (100 + SIMILAR))


def _size_range(n: Column) -> Column:
    return F.floor(F.log(n) / math.log(SIZE_STEP) + 1e-9)


def rare_shingles(classes: DataFrame) -> DataFrame:
    """The shingles under which each class can meet a similar one, by the other's range of sizes.

    With the shingles of all classes in one order, rarest first, two sets that
    need ``k`` common ones have one among the first of either, up to ``k - 1``
    before its end. Those held by one class alone are left out.
    """
    held = classes.select("shingle_set", F.explode("shingles").alias("shingle"))
    ordered = (held.join(held.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")), "shingle")
               .groupBy("shingle_set").agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("ordered")))
    n, place = F.col("n"), F.col("place")
    first = F.slice("ordered", 1, F.floor(F.size("ordered") * (100 - SIMILAR) / 100).cast("int") + 1)
    smallest = F.greatest(F.lit(1), F.floor(F.pow(F.lit(SIZE_STEP), F.col("other")) - 1e-6))
    return (ordered.select("shingle_set", F.size("ordered").alias("n"), first.alias("first"))
            .join(classes.select("shingle_set", "component"), "shingle_set")
            .select("shingle_set", "component", "n", F.posexplode("first").alias("place", "at")).where("at.holders > 1")
            .withColumn("other", F.explode(F.sequence(_size_range(F.ceil(n * SIMILAR / 100)),
                                                      _size_range(F.floor(n * 100 / SIMILAR)))))
            .where(n - place >= _needed(n, smallest))
            .select("shingle_set", "component", "n", "place", _size_range(n).alias("own"), "other", "at.shingle"))


def parted_pairs(classes: DataFrame) -> DataFrame:
    """Pairs of classes in different components that can be similar by their sizes and rarest shingles.

    ``classes`` has columns shingle_set, shingles and component. Members of the
    component that holds most classes with a shingle are not compared with each other.
    """
    rows = rare_shingles(classes).withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    key = ["shingle", "low", "high"]
    largest = (rows.groupBy(*key, "component").agg(F.count(F.lit(1)).alias("members"))
               .groupBy(*key).agg(F.max_by("component", "members").alias("largest"), F.count(F.lit(1)).alias("components"))
               .where("components > 1").drop("components"))
    rows = materialize(rows.join(largest, key))
    left, right = rows.where("component != largest").alias("l"), rows.alias("r")
    both = [F.col(f"l.{a}") == F.col(f"r.{b}") for a, b in (("shingle", "shingle"), ("own", "other"), ("other", "own"))]
    once = (F.col("r.component") == F.col("r.largest")) | (F.col("l.shingle_set") < F.col("r.shingle_set"))
    needed = _needed(F.col("l.n"), F.col("r.n"))
    for side in ("l", "r"):
        once &= F.col(f"{side}.n") - F.col(f"{side}.place") >= needed
    a, b = F.col("l.shingle_set"), F.col("r.shingle_set")
    return (left.join(right, both).where((F.col("l.component") != F.col("r.component")) & once)
            .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())


def linked_classes(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """The component of every class that has a link: node, component."""
    classes = marks.where("n_shingles > 0").select("signature", "shingle_set").dropDuplicates(["shingle_set"])
    pairs = materialize(candidate_pairs(classes, CHECKED))
    sets = full_sets(docs, marks, pairs)
    first = connected_components(confirmed_links(sets, pairs.where("a != b")))
    crowded = (sets.join(pairs.where("a = b").select(F.col("a").alias("shingle_set")), "shingle_set", "left_semi")
               .join(first, F.col("shingle_set") == F.col("node"), "left")
               .select("shingle_set", "shingles", F.coalesce("component", "shingle_set").alias("component")))
    return connected_components(confirmed_links(sets, parted_pairs(crowded)).unionByName(
        first.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def full_sets(docs: DataFrame, marks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Shingles of every class in ``pairs`` and their parities, stored: shingle_set, shingles, parities."""
    ends = pairs.select(F.col("a").alias("shingle_set")).distinct().unionByName(
        pairs.select(F.col("b").alias("shingle_set")).distinct()).distinct()
    needed = (marks.groupBy("shingle_set").agg(F.min("text_hash").alias("text_hash"))
              .join(ends, "shingle_set", "left_semi").select("text_hash"))

    def compute(rows: pa.RecordBatch) -> list[pa.Array]:
        sets = shingle_sets(*text_bytes(rows.column("text")))
        return [pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                pa.array([parities(s) for s in sets], pa.list_(pa.int64()))]

    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text").join(needed, "text_hash", "left_semi")
    return materialize(with_arrow_columns(texts.dropDuplicates(["text_hash"]), [
        StructField("shingle_set", BinaryType()), StructField("shingles", ArrayType(LongType())),
        StructField("parities", ArrayType(LongType()))], compute)
        .select("shingle_set", "shingles", "parities").dropDuplicates(["shingle_set"]))


def confirmed_links(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough.

    Parities come first. They differ in at most as many places as there are
    shingles in one set only, so a pair that they rule out is no link, and the
    full sets of most candidates need not be moved.
    """
    def joined(found: DataFrame, *columns: Column) -> DataFrame:
        for name in ("a", "b"):
            side = sets.select(F.col("shingle_set").alias(name), F.struct(*columns).alias(f"{name}_set"))
            found = found.join(side, name)
        return found

    apart = F.aggregate(F.zip_with("a_set.parities", "b_set.parities", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                        F.lit(0), lambda total, more: total + more)
    possible = joined(pairs, F.size("shingles").alias("n"), F.col("parities")).where(
        (100 + SIMILAR) * apart <= (100 - SIMILAR) * (F.col("a_set.n") + F.col("b_set.n"))).select("a", "b")
    common = F.size(F.array_intersect("a_set.shingles", "b_set.shingles"))
    size = F.size("a_set.shingles") + F.size("b_set.shingles")
    return (joined(materialize(possible), F.col("shingles"))
            .where(100 * common >= SIMILAR * (size - common)).select("a", "b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The component of linked documents that each document belongs to.

    Two documents are linked if their sets of five-word shingles are similar
    by ``SIMILAR`` per cent. Returns a row for every row of ``docs``: doc_id,
    n_shingles, component_id (the smallest doc_id of the component) and kept,
    which is true where that is the row's own. A text without words has no
    shingles and is linked with nothing. Other columns are ignored.
    """
    return _components(docs).drop("text_hash")


def _components(docs: DataFrame) -> DataFrame:
    marks = materialize(shingle_marks(docs))
    classes = (marks.where("n_shingles > 0").groupBy("shingle_set").agg(F.min("doc_id").alias("least"))
               .join(linked_classes(docs, marks), F.col("shingle_set") == F.col("node"), "left")
               .select("shingle_set", "least", F.coalesce("component", "shingle_set").alias("component")))
    smallest = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    return (marks.drop("signature")
            .join(classes.join(smallest, "component").select("shingle_set", "component_id"), "shingle_set", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_hash"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each component, with its own columns only.

    Rows that repeat the kept document's id and text are dropped as well.
    """
    kept = _components(docs).where("kept").select("doc_id", "text_hash")
    return keep_rows(docs, kept, doc_id=F.col("doc_id").cast("long"), text_hash=F.xxhash64("text"))
