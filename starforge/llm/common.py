"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starforge.session import checkpoint_root

#: Bytes of input that one vectorised step works on, which bounds a worker's memory.
STEP_BYTES = 2 << 20
#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def keep_rows(docs: DataFrame, kept: DataFrame, **keys: Column) -> DataFrame:
    """One row of ``docs`` for each row of ``kept``, whose columns are ``keys`` of the documents; nulls are equal.

    The documents' own columns travel in one struct, so any names among them come back unchanged.
    """
    rows = docs.select(F.struct("*").alias("row"), *[key.alias(name) for name, key in keys.items()]).alias("d")
    same = [F.col(f"d.{name}").eqNullSafe(F.col(f"k.{name}")) for name in keys]
    return rows.join(kept.alias("k"), same, "left_semi").dropDuplicates(list(keys)).select("row.*")


def unused(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one that no column of ``docs`` has."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def held_out(key: Column) -> Column:
    """True for the third of the keys that no model may learn from."""
    return F.coalesce(F.crc32(key.cast("string")) % 3 == 1, F.lit(False))


def steps(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``STEP_BYTES``; a longer row stays whole."""
    rows = max(1, batch.num_rows * STEP_BYTES // max(1, batch.nbytes))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def with_arrow_columns(df: DataFrame, fields: list[StructField],
                       compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """Append ``fields``, which ``compute`` fills for one slice of rows at a time.

    Columns of ``df`` with the names of new fields are replaced.
    """
    kept = df.drop(*[f.name for f in fields])
    schema = StructType([*kept.schema.fields, *fields])
    if not kept.columns:
        raise ValueError("the table needs a column besides the new ones")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch):
                yield pa.RecordBatch.from_arrays([*part.columns, *compute(part)],
                                                 names=schema.names)

    return kept.mapInArrow(run, schema)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (and the last ends).

    A null text has no bytes.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def words_of(text: bytes) -> list[bytes]:
    """The runs of letters, digits and non-ASCII characters in a UTF-8 text, with A-Z as a-z."""
    return text.translate(_WORD_BYTES).split()
