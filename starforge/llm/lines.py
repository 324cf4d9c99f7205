"""Boilerplate lines by how many of a site's pages contain them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key(line: Column) -> Column:
    """A line's 128-bit hash, so that the lines themselves needn't be moved to be counted."""
    return F.struct(F.xxhash64(line).alias("h1"), F.xxhash64(F.lit("line"), line).alias("h2"))


def drop_site_boilerplate(docs: DataFrame, site: str = "source", ratio: float = 0.05,
                          least_pages: int = 5) -> DataFrame:
    """Remove lines that stand on more than ``ratio`` of a site's pages, and on ``least_pages`` at least.

    Lines are compared without white space around them; empty ones stay. A
    line counts once per page. Rows without a site form one site together. A
    null text stays null. All columns come back, with the remaining text and
    n_lines_dropped.

    At most ``lines per page / ratio`` lines of a site can pass, so the list
    that each page is held against stays short whatever the site's size.
    """
    def lines(text: Column) -> Column:
        return F.split(text, "\n")

    def key(line: Column) -> Column:
        return _key(F.trim(line))

    site_key = F.coalesce(F.col(site).cast("string"), F.lit(""))
    pages = docs.select(site_key.alias("_site"), F.col("text").alias("_text"))
    totals = pages.groupBy("_site").agg(F.count(F.lit(1)).alias("_pages"))
    seen = (pages.select("_site", F.explode(F.array_distinct(F.transform(
                F.filter(lines(F.col("_text")), lambda x: F.trim(x) != ""), key))).alias("_line"))
            .groupBy("_site", "_line").agg(F.count(F.lit(1)).alias("_on"))
            .where(F.col("_on") >= least_pages))
    frequent = (seen.join(totals, "_site").where(F.col("_on") > ratio * F.col("_pages"))
                .groupBy("_site").agg(F.collect_list("_line").alias("_boilerplate")))
    listed = F.coalesce("_boilerplate", F.array().cast("array<struct<h1:bigint,h2:bigint>>"))
    kept = F.filter(lines(F.col("text")), lambda x: ~F.array_contains(listed, key(x)))
    return (docs.withColumn("_site", site_key).join(frequent, "_site", "left")
            .withColumn("_kept", kept)
            .withColumn("n_lines_dropped", F.coalesce(F.size(lines(F.col("text"))) - F.size("_kept"), F.lit(0)))
            .withColumn("text", F.array_join("_kept", "\n"))
            .select(*[c for c in docs.columns if c != "n_lines_dropped"], "n_lines_dropped"))
