"""Streaming ingest of result lines: typed match source, daily goals and live tables.

Store layout under one folder:

* ``lines/``: usable typed lines, append-only, partitioned by match month;
* ``quarantine/``: unusable lines with their reason, append-only;
* ``matches/``: one row per match (latest line wins), partitioned by match month;
* ``daily_goals/``: matches and goals per competition and day;
* ``standings/``: league tables, partitioned by season.

A batch appends its lines, then recomputes only the match months it touched
from the line store (partition pruning keeps this proportional to those
months), then the day totals and the tables of the seasons it touched.
Because each derived partition is recomputed from the store, replaying a
batch, a replayed file, a late line or a corrected score all converge to the
same tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.parsing import season_of
from starforge.operators import analytics as A
from starforge.operators import lines as L
from starforge.operators import matches as M
from starforge.sources import tables as T
from starforge.sources.feeds import stream_table


@dataclass
class ResultStore:
    """Folders of the streamed result store."""

    root: str
    league_codes: DataFrame | None = None

    @property
    def lines(self) -> str:
        return f"{self.root}/lines"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def matches(self) -> str:
        return f"{self.root}/matches"

    @property
    def daily_goals(self) -> str:
        return f"{self.root}/daily_goals"

    @property
    def standings(self) -> str:
        return f"{self.root}/standings"

    def apply_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """Fold one micro-batch of raw result lines into the store."""
        spark = batch.sparkSession
        typed = L.typed_match_lines(batch).persist()
        try:
            rejects = typed.filter(F.col("reject_reason").isNotNull()).select(
                "line_id", "feed_date", "reject_reason")
            refused = f"{self.quarantine}/epoch={epoch_id}"
            if not T.path_exists(spark, f"{refused}/_SUCCESS"):  # a replayed batch has written them
                T.append_table(rejects, refused)
            usable = (typed.filter(F.col("reject_reason").isNull()).drop("reject_reason")
                      .withColumn("match_month", F.trunc("match_date", "MM")))
            months = [r[0] for r in usable.select("match_month").distinct().collect()]
            if not months:
                return
            (T.gather(usable, ["match_month"]).write.mode("append")
             .partitionBy("match_month").parquet(self.lines))
            self._refresh_months(spark, months)
        finally:
            typed.unpersist()

    def _refresh_months(self, spark: SparkSession, months: list[dt.date]) -> None:
        stored = spark.read.parquet(self.lines).filter(F.col("match_month").isin(months))
        m = M.latest_per_match(stored, count_lines=True)
        m = (m.withColumn("season", season_of("match_date"))
             .withColumn("match_month", F.trunc("match_date", "MM")))
        T.overwrite_partitions(m, self.matches, ["match_month"])
        matches = spark.read.parquet(self.matches)
        touched = matches.filter(F.col("match_month").isin(months))
        goals = touched.groupBy("league_code", "match_date", "match_month").agg(
            F.count(F.lit(1)).alias("matches"),
            F.sum(F.col("home_goals") + F.col("away_goals")).cast("long").alias("goals"))
        T.overwrite_partitions(goals, self.daily_goals, ["match_month"])
        if self.league_codes is not None:
            # Folders by season only: one for each league as well would be far too many.
            seasons = [r[0] for r in touched.select("season").distinct().collect()]
            rows = matches.filter(F.col("season").isin(seasons)).join(self.league_codes, "league_code", "left_semi")
            tables = A.season_tables(M.team_match_rows(rows))
            T.overwrite_partitions(tables, self.standings, ["season"])


def run_result_stream(spark: SparkSession, feed_folder: str, store: ResultStore,
                      checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Process every result file available in ``feed_folder`` and stop.

    A later call with the same checkpoint resumes after the last committed
    batch, so no line is lost or counted twice.
    """
    source = stream_table(spark, feed_folder, "match_feed", max_files_per_trigger)
    query = (source.writeStream.foreachBatch(store.apply_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_matches(spark: SparkSession, store: ResultStore) -> DataFrame:
    """The typed match source kept by the stream."""
    return spark.read.parquet(store.matches).select(
        "league_code", "match_date", "home_team", "away_team", "home_goals", "away_goals",
        "line_id", "received_at", "line_count")


def read_daily_goals(spark: SparkSession, store: ResultStore) -> DataFrame:
    """Matches and goals per competition and match day."""
    return spark.read.parquet(store.daily_goals).select("league_code", "match_date", "matches",
                                                        "goals")


def read_standings(spark: SparkSession, store: ResultStore) -> DataFrame:
    """The live league tables."""
    return spark.read.parquet(store.standings).select(
        "league_code", "season", "pos", "team", *A.TOTALS)
