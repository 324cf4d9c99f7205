"""Surrogate keys.

Dense keys in natural-key order are issued without a single-partition window:
members are range-partitioned on the sort key and sorted within partitions,
``monotonically_increasing_id`` records (partition, position) and the result
is stored, since range bounds come from sampling and must not change
between the job that counts partitions and the job that numbers rows. Each
row's key is its partition's offset (a running sum over one row per
partition, small by construction) plus its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.sources.tables import stored_once

_POSITION_BITS = 33


def assign_dense_keys(df: DataFrame, order_by: list[str], key: str,
                      start: int | Column = 1, partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` ``start, start+1, ...`` in ascending ``order_by``.

    ``order_by`` must be unique per row. Ordering is binary for strings.
    ``start`` may be a column holding one value for all rows (for example a
    stored maximum plus one) so keys continue after those already issued.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = (df.repartitionByRange(n, *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn("_sf_mid", F.monotonically_increasing_id()))
    fixed = stored_once(ranged)
    part = F.shiftright(F.col("_sf_mid"), _POSITION_BITS)
    pos = F.col("_sf_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = fixed.groupBy(part.alias("_sf_part")).agg(F.count(F.lit(1)).alias("_sf_n"))
    offsets = counts.select(
        "_sf_part",
        (F.sum("_sf_n").over(Window.orderBy("_sf_part")
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_sf_n")).alias("_sf_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    keyed = (fixed.withColumn("_sf_part", part).withColumn("_sf_pos", pos)
             .join(F.broadcast(offsets), "_sf_part")
             .withColumn(key, (F.col("_sf_offset") + F.col("_sf_pos")).cast("long")
                         + start_col.cast("long")))
    return keyed.drop("_sf_mid", "_sf_part", "_sf_pos", "_sf_offset")


def continue_keys(members: DataFrame, stored: DataFrame | None, natural: list[str],
                  key: str) -> DataFrame:
    """Keep the keys of members already stored and number only new ones after the maximum.

    ``stored`` holds ``natural`` columns and ``key``; new members are
    anti-joined against it and numbered densely in natural-key order from
    the stored maximum plus one.
    """
    if stored is None:
        return assign_dense_keys(members.select(*natural).distinct(), natural, key)
    old = stored.select(*natural, key)
    new = members.select(*natural).distinct().join(old, natural, "left_anti")
    top = stored.agg(F.max(key)).first()[0] or 0
    return old.unionByName(assign_dense_keys(new, natural, key, start=int(top) + 1))


def key_of_first_line(df: DataFrame, group: list[str], key: str,
                      line_col: str = "line_id") -> DataFrame:
    """One row per ``group`` keyed by the smallest line id of its lines.

    A line belongs to one group, so the key is unique and stable for the same
    input without any global ordering.
    """
    return df.groupBy(*group).agg(F.min(line_col).alias(key))
