"""Best-fit packing of documents into training sequences by a length histogram.

Only the number of pieces of each length reaches the driver: at most one row
per length, whatever the corpus holds. The plan fills sequences over those
counts, repeating a filling as often as the counts allow. It is a table of
slots: so many places for pieces of a length, in consecutive sequences, at
one offset. A piece takes the slot that has its rank among the pieces of its
length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.bpe import PATTERN, TextEncoder, read_ranks
from starforge.llm.common import materialize, steps

#: The id that ends every document.
END = 0
#: Groups that the pieces of one length are ranked in, so that a frequent length isn't one task's work.
RANK_GROUPS = 256


def encoder_of(data: bytes) -> TextEncoder:
    """An encoder for one task; the words that it remembers go with it."""
    encoding = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=read_ranks(data), special_tokens={})
    return TextEncoder(encoding.encode_ordinary)


def cut_documents(docs: DataFrame, tokenizer_file: str, size: int) -> DataFrame:
    """One row per piece of each document's ids: at most ``size`` of them, only the first piece shorter.

    A null text counts as empty, and an empty one has the end id alone.
    """
    file = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_bytes())
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder_of(file.value)
        end = np.array([END], "<u4").tobytes()
        for batch in batches:
            for rows in steps(batch):
                out = []
                for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                    ids = encode(text) + end
                    starts = [0, *range(len(ids) // 4 % size or size, len(ids) // 4, size)]
                    for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids) // 4])):
                        out.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a:4 * b])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in
                     zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def plan_slots(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Fill sequences of ``size`` tokens from ``counts`` pieces of each length.

    The longest piece left opens a sequence, and the one or two pieces that
    leave the least room go in, until none fits. Returns slots: length, rank
    of the first piece, number of pieces, sequence of the first, offset.
    """
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    slots, taken, sequence = [], Counter(), 0
    while left.any():
        filling = [int(np.flatnonzero(left)[-1])]
        left[filling[0]] -= 1
        room = size - filling[0]
        while room and left[1:room + 1].any():
            lengths = np.flatnonzero(left[:room + 1])
            partner = lengths[np.searchsorted(lengths, room - lengths, side="right") - 1]
            both = np.where((partner <= room - lengths) & ((partner != lengths) | (left[lengths] > 1)),
                            lengths + partner, 0)
            best = int(both.argmax())
            more = ([int(lengths[best]), int(partner[best])] if both[best] > lengths[-1] else [int(lengths[-1])])
            for length in more:
                left[length] -= 1
                room -= length
            filling += more
        need = Counter(filling)
        times = 1 + min(int(left[length]) // n for length, n in need.items())
        offset = 0
        for length in filling:
            slots.append((length, taken[length], times, sequence, offset))
            taken[length] += times
            offset += length
        for length, n in need.items():
            left[length] -= n * (times - 1)
        sequence += times
    return slots


def rank_within_length(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, ranking each group of them by itself."""
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)))
    sizes = grouped.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "_group", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first"))
    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    return (grouped.withColumn("_row", F.row_number().over(order) - 1)
            .join(firsts, ["length", "_group"])
            .withColumn("rank", F.col("_first") + F.col("_row")).drop("_group", "_row", "_first"))


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns a row
    per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    Repeated rows are packed as often as they come. An empty table gives none.
    """
    spark = docs.sparkSession
    pieces = materialize(cut_documents(docs, tokenizer_file, size))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(plan_slots(counts, size),
                                  "length long, first long, places long, sequence long, offset long")
    rank = F.col("rank")
    # The slots depend on the number of different lengths, not on the documents.
    return (rank_within_length(pieces)
            .join(F.broadcast(slots), "length")
            .where((rank >= F.col("first")) & (rank < F.col("first") + F.col("places")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + rank - F.col("first")).alias("sequence_id"), "offset"))
