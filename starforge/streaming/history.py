"""Streaming Type 6 team history: apply each standings snapshot once, in order, whole.

The lines of a snapshot may reach the stream in several files, and the same
lines may come again. Each batch is therefore reduced to one summary per
snapshot and team, made only of minima and maxima: summaries of different
batches merge in any order, and one that comes twice changes nothing. A batch
judges the snapshots of its leagues again over all their lines, computes the
history of the teams in them anew and takes all other versions over. However
the feed is cut into files, and wherever a run was stopped, the same history
and the same refused snapshots come out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.parsing import integer_text, ntz_micros, trimmed
from starforge.operators import history as H
from starforge.sources import tables as T
from starforge.sources.feeds import STANDINGS_NUMBERS, stream_table

SNAPSHOT = ["league_code", "snapshot_date"]


def summarize_lines(lines: DataFrame) -> DataFrame:
    """One row per snapshot and trimmed team: first arrival, faults, and the numbers of the newest line."""
    typed = lines.select(*SNAPSHOT, "line_id", "received_at", trimmed("team").alias("team"),
                         *[integer_text(c).alias(c) for c in STANDINGS_NUMBERS])
    numbers = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("~")) for c in STANDINGS_NUMBERS])
    return typed.groupBy(*SNAPSHOT, "team").agg(
        F.min("received_at").alias("arrival"),
        F.max(F.col("points").isNull() | F.col("pos").isNull()).alias("bad_number"),
        F.min(numbers).alias("lowest"), F.max(numbers).alias("highest"),
        F.max(F.struct("line_id", *STANDINGS_NUMBERS)).alias("newest"))


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Summaries of several batches as one row per snapshot and team."""
    return summaries.groupBy(*SNAPSHOT, "team").agg(
        F.min("arrival").alias("arrival"), F.max("bad_number").alias("bad_number"),
        F.min("lowest").alias("lowest"), F.max("highest").alias("highest"), F.max("newest").alias("newest"))


def judge_snapshots(teams: DataFrame) -> DataFrame:
    """One row per snapshot of merged summaries with ``skip_reason`` (NULL when it is applied).

    A snapshot comes too late if a later one of its league without a fault arrived before it.
    """
    conflict = F.col("team").isNotNull() & (F.col("lowest") != F.col("highest"))
    judged = teams.groupBy(*SNAPSHOT).agg(
        F.min("arrival").alias("arrival"),
        F.when(F.max(conflict), F.lit("duplicate_team")).when(F.max("bad_number"), F.lit("bad_number")).alias("fault"))
    earlier = (Window.partitionBy("league_code").orderBy(ntz_micros("arrival"))
               .rangeBetween(Window.unboundedPreceding, -1))
    newest = F.max(F.when(F.col("fault").isNull(), F.col("snapshot_date"))).over(earlier)
    late = F.when(F.col("snapshot_date") < newest, F.lit("out_of_order"))
    return judged.select(*SNAPSHOT, "arrival", F.coalesce("fault", late).alias("skip_reason"))


def _with_same(rows: DataFrame, column: str, others: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on one column, where nulls are equal."""
    keys = others.select(F.col(column).alias("same")).distinct()
    return rows.join(keys, F.col(column).eqNullSafe(F.col("same")), how)


@dataclass
class HistoryStore:
    """Folders of the streamed history: summaries per batch, and published runs with versions and verdicts."""

    root: str

    def _latest(self, spark: SparkSession, name: str) -> DataFrame | None:
        run = T.latest_published_run(spark, self.root)
        return spark.read.parquet(f"{run}/{name}") if run else None

    def latest_history(self, spark: SparkSession) -> DataFrame | None:
        return self._latest(spark, "history")

    def snapshots(self, spark: SparkSession) -> DataFrame | None:
        """Every snapshot seen so far, with the reason if it was refused."""
        return self._latest(spark, "snapshots")

    def apply_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """Publish the history with the lines of one more batch; doing so twice changes nothing."""
        spark = batch.sparkSession
        name = T.new_run_id()
        arrived = f"{self.root}/summaries/{name}"
        T.write_table(summarize_lines(batch), arrived)
        new = spark.read.parquet(arrived)
        if new.isEmpty():
            return
        summaries = spark.read.parquet(f"{self.root}/summaries/*")
        history, known = self.latest_history(spark), self.snapshots(spark)

        run = f"{self.root}/runs/{name}"
        leagues = _with_same(summaries, "league_code", new, "left_semi")
        judged = judge_snapshots(merge_summaries(leagues))
        if known is not None:
            judged = judged.unionByName(_with_same(known, "league_code", new, "left_anti"))
        T.write_table(judged, f"{run}/snapshots")

        applied = spark.read.parquet(f"{run}/snapshots").filter(F.col("skip_reason").isNull())
        touched = leagues.filter(F.col("team").isNotNull()).select("team").distinct()
        rows = (merge_summaries(summaries.join(touched, "team", "left_semi")).join(applied, SNAPSHOT, "left_semi")
                .select(*SNAPSHOT, "team", *[F.col(f"newest.{c}").alias(c) for c in STANDINGS_NUMBERS]))
        versions = H.replay_history(rows).select(*H.HISTORY_COLUMNS)
        if history is not None:
            versions = versions.unionByName(history.join(touched, "team", "left_anti"))
        T.write_table(versions, f"{run}/history")
        T.publish_run(spark, run)


def run_history_stream(spark: SparkSession, feed_folder: str, store: HistoryStore,
                       checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Apply every standings file available in ``feed_folder`` and stop."""
    source = stream_table(spark, feed_folder, "standings_feed", max_files_per_trigger)
    query = (source.writeStream.foreachBatch(store.apply_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def skipped_snapshots(spark: SparkSession, store: HistoryStore) -> DataFrame:
    """Snapshots the stream refused, each with its first arrival and the reason."""
    return (store.snapshots(spark).filter(F.col("skip_reason").isNotNull())
            .select(*SNAPSHOT, "arrival", "skip_reason"))
