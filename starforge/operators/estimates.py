"""Cheap estimates: distinct counts and quantiles with fixed-size sketches.

Both aggregate partially on the map side and merge fixed-size sketches, so
their cost does not depend on how many rows share a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ sketches (0.5%).
DISTINCT_RSD = 0.005
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000


def approx_distinct_counts(match_rows: DataFrame, players: DataFrame) -> DataFrame:
    """Distinct teams of each competition season's matches, and an estimate of its player pairs.

    A league season has a few dozen teams, so their count comes from a
    two-level aggregation (distinct keys combine map-side, then a count):
    cheaper than a 16 KB sketch per group and exact, where one hash
    collision in a sketch would already be a 5% error. Player pairs use a
    HyperLogLog++ sketch, whose relative error is about 1% at their
    cardinality.
    """
    teams = match_rows.select("league_code", "season",
                              F.explode(F.array("home_team", "away_team")).alias("team"))
    t = teams.distinct().groupBy("league_code", "season").agg(
        F.count(F.lit(1)).alias("teams_est"))
    p = players.groupBy("league_code", "season").agg(
        F.approx_count_distinct(F.struct("player", "jersey_no"), DISTINCT_RSD)
        .alias("players_est"))
    out = t.join(p, ["league_code", "season"], "left")
    return out.select("league_code", "season", F.col("teams_est").cast("long"),
                      F.coalesce(F.col("players_est"), F.lit(0)).cast("long").alias("players_est"))


def approx_goal_quantiles(match_rows: DataFrame) -> DataFrame:
    """Exact count and estimated 50th, 90th and 99th percentiles of goals per match."""
    goals = F.col("home_goals") + F.col("away_goals")
    g = match_rows.groupBy("league_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(goals, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"))
    return g.select("league_code", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))
