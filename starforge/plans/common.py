"""Shared inputs of the jobs: feed tables, matches and data-derived defaults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators import lines as L
from starforge.operators import matches as M
from starforge.sources.feeds import read_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A feed or lookup table under ``root``."""
    return read_table(spark, root, name)


def all_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every match of every competition, with its final score and season."""
    return M.matches(table(spark, root, "match_feed"))


def league_match_rows(spark: SparkSession, root: str) -> DataFrame:
    """Matches of league competitions (the cup left out)."""
    return all_matches(spark, root).join(
        M.league_codes(table(spark, root, "competitions")), "league_code", "left_semi")


def league_lines(spark: SparkSession, root: str) -> DataFrame:
    """Usable result lines of league competitions, copies kept."""
    return L.usable_match_lines(table(spark, root, "match_feed")).join(
        M.league_codes(table(spark, root, "competitions")), "league_code", "left_semi")


def team_rows(spark: SparkSession, root: str) -> DataFrame:
    """Two team-perspective rows per league match."""
    return M.team_match_rows(league_match_rows(spark, root))


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate."""
    return df.first()[0]


def latest_feed_date(spark: SparkSession, root: str) -> dt.date:
    """The most recent result file day."""
    return scalar(table(spark, root, "match_feed").agg(F.max("feed_date")))


def latest_snapshot_date(spark: SparkSession, root: str) -> dt.date:
    """The most recent standings snapshot date."""
    return scalar(table(spark, root, "standings_feed").agg(F.max("snapshot_date")))


def latest_player_season(spark: SparkSession, root: str) -> str:
    """The most recent season of the player feed."""
    return scalar(table(spark, root, "player_feed").agg(F.max("season")))


# DuckDB SQL building blocks for checking the jobs against an independent
# engine: typed result lines, matches (latest usable line per fixture) and
# team-perspective rows of league matches. Each check query is a complete
# statement built from these common table expressions.
TYPED_LINES_SQL = """
typed_lines AS (
  SELECT line_id, feed_date, received_at, league_code,
    CASE WHEN regexp_full_match(trim(match_date), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
         THEN try_strptime(trim(match_date), '%d-%b-%Y')::DATE END AS match_date,
    NULLIF(trim(home_team), '') AS home_team,
    NULLIF(trim(away_team), '') AS away_team,
    CASE WHEN regexp_full_match(trim(result), '[0-9]+:[0-9]+')
         THEN TRY_CAST(split_part(trim(result), ':', 1) AS INTEGER) END AS hg,
    CASE WHEN regexp_full_match(trim(result), '[0-9]+:[0-9]+')
         THEN TRY_CAST(split_part(trim(result), ':', 2) AS INTEGER) END AS ag
  FROM match_feed
),
typed AS (
  SELECT line_id, feed_date, received_at, league_code, match_date, home_team, away_team,
    CASE WHEN hg IS NOT NULL AND ag IS NOT NULL THEN hg END AS home_goals,
    CASE WHEN hg IS NOT NULL AND ag IS NOT NULL THEN ag END AS away_goals,
    CASE WHEN match_date IS NULL THEN 'bad_date'
         WHEN hg IS NULL OR ag IS NULL THEN 'bad_result'
         WHEN home_team IS NULL OR away_team IS NULL OR home_team = away_team THEN 'bad_team'
    END AS reject_reason
  FROM typed_lines
)"""

MATCHES_SQL = TYPED_LINES_SQL + """,
usable AS (SELECT * FROM typed WHERE reject_reason IS NULL),
matches AS (
  SELECT league_code, match_date, home_team, away_team,
    arg_max(home_goals, (received_at, line_id)) AS home_goals,
    arg_max(away_goals, (received_at, line_id)) AS away_goals,
    arg_max(line_id, (received_at, line_id)) AS line_id,
    CAST(year(match_date - INTERVAL 7 MONTH) AS VARCHAR) || '-' ||
      CAST(year(match_date - INTERVAL 7 MONTH) + 1 AS VARCHAR) AS season,
    CAST(year(match_date - INTERVAL 7 MONTH) * 10000 + 801 AS INTEGER) AS date_key
  FROM usable GROUP BY ALL
),
league_matches AS (
  SELECT * FROM matches
  WHERE league_code IN (SELECT competition_code FROM competitions WHERE kind = 'league')
),
team_rows AS (
  SELECT league_code, season, match_date, home_team AS team, away_team AS opponent,
         'home' AS venue, home_goals AS goals_for, away_goals AS goals_against
  FROM league_matches
  UNION ALL
  SELECT league_code, season, match_date, away_team, home_team, 'away', away_goals, home_goals
  FROM league_matches
),
tmr AS (
  SELECT *, CASE WHEN goals_for > goals_against THEN 3
                 WHEN goals_for = goals_against THEN 1 ELSE 0 END AS points
  FROM team_rows
)"""

STANDINGS_NUMBER_COLUMNS = ["pos", "played", "won", "drawn", "lost", "goals_for",
                            "goals_against", "goal_diff", "points"]
PLAYER_NUMBER_COLUMNS = ["jersey_no", "appearances", "substitutions", "goals", "penalties",
                         "yellow_cards", "red_cards"]


def integer_text_sql(c: str) -> str:
    """DuckDB expression for the int that a text denotes, else NULL."""
    return (f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({c}) AS INTEGER) END")


def standings_sql(where: str = "TRUE") -> str:
    """Typed standings lines and team rows of accepted snapshots, filtered by ``where``."""
    nums = ",\n    ".join(f"{integer_text_sql(c)} AS {c}" for c in STANDINGS_NUMBER_COLUMNS)
    tup = ", ".join(STANDINGS_NUMBER_COLUMNS)
    picks = ",\n    ".join(f"arg_max({c}, line_id) AS {c}" for c in STANDINGS_NUMBER_COLUMNS)
    return f"""
st_typed AS (
  SELECT line_id, snapshot_date, received_at, league_code, NULLIF(trim(team), '') AS team,
    {nums}
  FROM (SELECT DISTINCT ON (line_id) * FROM standings_feed WHERE {where})
),
snap_bad AS (
  SELECT league_code, snapshot_date,
         count(*) FILTER (WHERE points IS NULL OR pos IS NULL) AS bad
  FROM st_typed GROUP BY ALL
),
team_vals AS (
  SELECT league_code, snapshot_date, team, count(DISTINCT ({tup})) AS nv,
    {picks}
  FROM st_typed WHERE team IS NOT NULL GROUP BY ALL
),
snap_conflicts AS (
  SELECT league_code, snapshot_date, count(*) FILTER (WHERE nv > 1) AS c
  FROM team_vals GROUP BY ALL
),
accepted_rows AS (
  SELECT tv.league_code, tv.snapshot_date, tv.team, {", ".join("tv." + c for c in STANDINGS_NUMBER_COLUMNS)}
  FROM team_vals tv
  JOIN snap_bad b USING (league_code, snapshot_date)
  LEFT JOIN snap_conflicts k USING (league_code, snapshot_date)
  WHERE b.bad = 0 AND coalesce(k.c, 0) = 0
)"""


def player_facts_sql() -> str:
    """Player season fact rows of a full rebuild (needs ``accepted_rows``)."""
    counts = ",\n    ".join(f"coalesce({integer_text_sql(c)}, 0) AS {c}"
                            for c in PLAYER_NUMBER_COLUMNS[1:])
    return f"""
pf AS (SELECT DISTINCT ON (line_id) * FROM player_feed),
facts AS (
  SELECT line_id, league_code, season,
    CAST(CAST(substr(season, 1, 4) AS INTEGER) * 10000 + 801 AS INTEGER) AS date_key,
    team, player, coalesce({integer_text_sql("jersey_no")}, 0) AS jersey_no, position,
    {counts}
  FROM pf
  WHERE player IS NOT NULL AND trim(player) <> '' AND position IS NOT NULL
    AND trim(position) <> ''
    AND EXISTS (SELECT 1 FROM accepted_rows a
                WHERE a.league_code = pf.league_code AND a.team = trim(pf.team))
)"""
