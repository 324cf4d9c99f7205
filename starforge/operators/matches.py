"""Matches: one row per fixture from its delivered lines, and team-perspective rows.

A match is (league_code, match_date, home_team, away_team) over usable lines;
its score comes from the usable line received last (then the highest line id).
Most matches have one line, so lines are moved to their match before they are
aggregated. Copies of a line cannot change the winner, so no separate
de-duplication shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.parsing import season_date_key, season_of
from starforge.operators.lines import usable_match_lines

MATCH_KEY = ["league_code", "match_date", "home_team", "away_team"]


def latest_per_match(usable: DataFrame, count_lines: bool = False, together: list[str] = MATCH_KEY) -> DataFrame:
    """Collapse usable typed lines to one row per match, the latest line winning.

    The winner is the line with the greatest (received_at, line_id), neither of them NULL. With ``count_lines`` the distinct line ids of the
    match are counted too. Rows with equal ``together`` come into one task, so that a later step by
    these columns, which must be the same for all lines of a match, moves nothing.
    """
    group = [*MATCH_KEY, *[c for c in together if c not in MATCH_KEY]]
    dated = F.col("received_at").isNotNull() & F.col("line_id").isNotNull()
    aggs = [F.max(F.when(dated, F.struct("received_at", "line_id", "home_goals", "away_goals"))).alias("_sf_line")]
    if count_lines:
        aggs.append(F.count_distinct("line_id").alias("line_count"))
    out = usable.repartition(*together).groupBy(*group).agg(*aggs)
    cols = [*group, *[F.col(f"_sf_line.{c}").alias(c) for c in ("home_goals", "away_goals", "line_id", "received_at")]]
    if count_lines:
        cols.append("line_count")
    return out.select(*cols)


def matches(feed: DataFrame) -> DataFrame:
    """One row per match with its final score, season and season date key."""
    m = latest_per_match(usable_match_lines(feed))
    return m.withColumn("season", season_of("match_date")).withColumn(
        "date_key", season_date_key("match_date"))


def league_codes(competitions: DataFrame, kind: str | None = "league") -> DataFrame:
    """Codes of competitions of one kind (all competitions when ``kind`` is None)."""
    c = competitions
    if kind is not None:
        c = c.filter(F.col("kind") == kind)
    return c.select(F.col("competition_code").alias("league_code")).distinct()


def league_matches(feed: DataFrame, competitions: DataFrame) -> DataFrame:
    """Matches of competitions whose kind is ``league`` (the cup is left out)."""
    return matches(feed).join(league_codes(competitions), "league_code", "left_semi")


def team_match_rows(league_match_rows: DataFrame) -> DataFrame:
    """Two rows per match, one per team: venue, opponent, goals for and against, points.

    ``inline`` over a two-element array unfolds both sides in one scan, with no
    union and no second pass over the matches.
    """
    m = league_match_rows
    home = F.struct(m.home_team.alias("team"), m.away_team.alias("opponent"),
                    F.lit("home").alias("venue"), m.home_goals.alias("goals_for"),
                    m.away_goals.alias("goals_against"))
    away = F.struct(m.away_team.alias("team"), m.home_team.alias("opponent"),
                    F.lit("away").alias("venue"), m.away_goals.alias("goals_for"),
                    m.home_goals.alias("goals_against"))
    rows = m.select("league_code", "season", "match_date",
                    F.inline(F.array(home, away)))
    points = (F.when(F.col("goals_for") > F.col("goals_against"), 3)
              .when(F.col("goals_for") == F.col("goals_against"), 1).otherwise(0))
    return rows.select("league_code", "season", "match_date", "team", "opponent", "venue",
                       "goals_for", "goals_against", points.alias("points"))
