"""Jobs building the star: keys, dimensions, lookups and facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators import history as H
from starforge.operators import lines as L
from starforge.operators import star as S
from starforge.plans.common import (
    MATCHES_SQL,
    all_matches,
    integer_text_sql,
    latest_player_season,
    standings_sql,
    table,
)
from starforge.sources.tables import stored_once


def accepted_team_rows(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Team rows of accepted standings snapshots."""
    return H.snapshot_team_rows(table(spark, root, "standings_feed"), **kw)


def player_facts_from(players: DataFrame, accepted_rows: DataFrame) -> DataFrame:
    """Player season fact rows: lines with a name and position whose team is in an
    accepted snapshot of the same league (trimmed names compared exactly).

    Lines are moved once, to their league and season, by which the reports go on.
    Few teams are unknown, so lines are looked up among those and not among all teams.
    """
    team = ["league_code", "team_trimmed"]
    known = accepted_rows.select("league_code", F.col("team").alias("team_trimmed")).distinct()
    strangers = (players.select("league_code", F.trim("team").alias("team_trimmed")).dropna().distinct()
                 .join(known, team, "left_anti").transform(stored_once))
    lines = L.player_fact_lines(players, together=["league_code", "season"]).dropna(subset=team)
    return S.player_fact_rows(lines.join(strangers, team, "left_anti"))


def player_season_facts(spark: SparkSession, root: str) -> DataFrame:
    """The player season fact of a full rebuild (every season)."""
    return player_facts_from(table(spark, root, "player_feed"), accepted_team_rows(spark, root))


def team_keys(spark: SparkSession, root: str) -> DataFrame:
    """Dense team keys in binary name order."""
    return S.team_surrogate_keys(table(spark, root, "standings_feed"))


def team_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every standings team numbered 1, 2, ... in binary order of its trimmed name."""
    return team_keys(spark, root)


def team_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Teams with their latest reported standings figures."""
    return S.dim_team(table(spark, root, "standings_feed"), team_keys(spark, root))


def dim_team(spark: SparkSession, root: str) -> DataFrame:
    """The team dimension."""
    return team_dimension(spark, root)


def dim_season(spark: SparkSession, root: str) -> DataFrame:
    """The date dimension at season grain."""
    return S.dim_season(L.usable_match_lines(table(spark, root, "match_feed")))


def dim_league(spark: SparkSession, root: str) -> DataFrame:
    """One row per competition season with matches, with name and country."""
    return S.dim_league(L.usable_match_lines(table(spark, root, "match_feed")),
                        table(spark, root, "competitions"))


def dim_player(spark: SparkSession, root: str) -> DataFrame:
    """Distinct player name, jersey and position combinations."""
    return S.dim_player(table(spark, root, "player_feed"))


def dim_position(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct position text."""
    return S.dim_position(table(spark, root, "player_feed"))


def player_team_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each player line's team key, NULL where the team has no member."""
    return S.player_team_lookup(table(spark, root, "player_feed"), team_keys(spark, root),
                                on_missing="keep")


def match_team_roles(spark: SparkSession, root: str) -> DataFrame:
    """Matches with home and away team keys (matches with an unknown team left out)."""
    roles = S.match_team_roles(all_matches(spark, root), team_keys(spark, root))
    return roles.select("league_code", "match_date", "home_team", "away_team",
                        "home_team_key", "away_team_key", "home_goals", "away_goals")


def league_season_members(competitions: DataFrame) -> DataFrame:
    """Competitions as league-season dimension members, keyed by code."""
    return competitions.select(F.col("competition_code").alias("league_code"),
                               F.col("competition_name").alias("league_name"), "country")


def attach_league_season(spark: SparkSession, root: str, league: str | None = None,
                         season: str | None = None) -> DataFrame:
    """Attach the named league season's member to each of its player lines.

    By default the latest player season and the first league (by code) with
    lines in it.
    """
    players = table(spark, root, "player_feed")
    season = season or latest_player_season(spark, root)
    if league is None:
        league = (players.filter(F.col("season") == season)
                  .agg(F.min("league_code")).first()[0])
    lines = L.distinct_lines(players.filter((F.col("league_code") == league)
                                            & (F.col("season") == season)))
    members = league_season_members(table(spark, root, "competitions"))
    out = S.attach_constant_member(lines.select("line_id", "league_code", "season"), members,
                                   {"league_code": league}, ["league_code"])
    return out.select("line_id", "league_code", "league_name", "country", "season",
                      (F.substring("season", 1, 4).cast("int") * 10000 + 801).alias("date_key"))


def fact_player_season_rows(spark: SparkSession, root: str, season: str) -> DataFrame:
    """One season's player fact rows with team keys."""
    players = table(spark, root, "player_feed").filter(F.col("season") == season)
    lines = L.player_fact_lines(players)
    keyed = S.lookup_keys(lines, team_keys(spark, root), [("team_trimmed", "team")],
                          "team_key", on_missing="drop")
    return keyed.select(
        "line_id", "team_key",
        (F.substring("season", 1, 4).cast("int") * 10000 + 801).alias("date_key"),
        "league_code", "player", "jersey_no", "position", *L.PLAYER_COUNTS, "season")


def fact_player_season(spark: SparkSession, root: str, season: str | None = None) -> DataFrame:
    """One season's player fact, written partitioned by season and read back."""
    from starforge.sources.tables import write_partitioned
    from starforge.session import scratch_folder

    season = season or latest_player_season(spark, root)
    rows = fact_player_season_rows(spark, root, season)
    path = scratch_folder(spark, "fact-player-season")
    write_partitioned(rows, path, ["season"])
    back = spark.read.parquet(path).filter(F.col("season") == season)
    return back.select("line_id", "team_key", "date_key", "league_code", "player", "jersey_no",
                       "position", *L.PLAYER_COUNTS)


def fact_match_rows(spark: SparkSession, root: str) -> DataFrame:
    """Match fact rows: matches with both team keys and a known competition."""
    roles = S.match_team_roles(all_matches(spark, root), team_keys(spark, root))
    return S.fact_match_results(roles, table(spark, root, "competitions"))


def fact_match_results(spark: SparkSession, root: str) -> DataFrame:
    """The match fact, written partitioned by season date key and read back."""
    from starforge.sources.tables import write_partitioned
    from starforge.session import scratch_folder

    path = scratch_folder(spark, "fact-match-results")
    write_partitioned(fact_match_rows(spark, root), path, ["date_key"])
    return spark.read.parquet(path).select(
        "match_key", F.col("date_key").cast("int"), "league_code", "match_date",
        "home_team_key", "away_team_key", "home_goals", "away_goals")


# DuckDB statements computing the same results, used by the tests.
TEAM_KEYS_CTE = """
team_keys AS (
  SELECT CAST(row_number() OVER (ORDER BY team COLLATE "C") AS BIGINT) AS team_key, team
  FROM (SELECT DISTINCT trim(team) AS team FROM standings_feed WHERE trim(team) <> '')
)"""

TEAM_SURROGATE_KEYS_SQL = "WITH " + TEAM_KEYS_CTE + "\nSELECT team_key, team FROM team_keys"

DIM_SEASON_SQL = "WITH " + MATCHES_SQL + """
SELECT DISTINCT CAST(y * 10000 + 801 AS INTEGER) AS date_key, make_date(y, 8, 1) AS full_date,
  CAST(y AS VARCHAR) || '-' || CAST(y + 1 AS VARCHAR) AS season_name,
  CAST(y AS INTEGER) AS season_year_start, CAST(y + 1 AS INTEGER) AS season_year_end
FROM (SELECT DISTINCT year(match_date - INTERVAL 7 MONTH) AS y FROM usable)"""

DIM_LEAGUE_SQL = "WITH " + MATCHES_SQL + """,
ls AS (
  SELECT league_code, CAST(year(match_date - INTERVAL 7 MONTH) AS VARCHAR) || '-' ||
    CAST(year(match_date - INTERVAL 7 MONTH) + 1 AS VARCHAR) AS season_name, min(line_id) AS league_key
  FROM usable GROUP BY ALL
)
SELECT ls.league_key, ls.league_code, c.competition_name AS league_name, c.country, ls.season_name
FROM ls JOIN competitions c ON c.competition_code = ls.league_code"""

DIM_TEAM_SQL = "WITH " + TEAM_KEYS_CTE + "," + standings_sql() + """,
ok AS (
  SELECT * FROM st_typed WHERE team IS NOT NULL AND pos IS NOT NULL AND played IS NOT NULL
    AND won IS NOT NULL AND drawn IS NOT NULL AND lost IS NOT NULL AND goals_for IS NOT NULL
    AND goals_against IS NOT NULL AND goal_diff IS NOT NULL AND points IS NOT NULL
),
latest AS (
  SELECT team, arg_max(league_code, (snapshot_date, line_id)) AS league_code,
    arg_max(pos, (snapshot_date, line_id)) AS pos, arg_max(played, (snapshot_date, line_id)) AS played,
    arg_max(won, (snapshot_date, line_id)) AS won, arg_max(drawn, (snapshot_date, line_id)) AS drawn,
    arg_max(lost, (snapshot_date, line_id)) AS lost,
    arg_max(goals_for, (snapshot_date, line_id)) AS goals_for,
    arg_max(goals_against, (snapshot_date, line_id)) AS goals_against,
    arg_max(goal_diff, (snapshot_date, line_id)) AS goal_diff,
    arg_max(points, (snapshot_date, line_id)) AS points
  FROM ok GROUP BY team
)
SELECT k.team_key, l.team AS team_name, l.league_code, l.pos, l.played, l.won, l.drawn, l.lost,
  l.goals_for, l.goals_against, l.goal_diff, l.points
FROM latest l JOIN team_keys k ON k.team = l.team"""

DIM_PLAYER_SQL = """
SELECT min(line_id) AS player_key, player_name, jersey_no, full_position_text
FROM (
  SELECT line_id, player AS player_name,
    coalesce(""" + integer_text_sql("jersey_no") + """, 0) AS jersey_no, position AS full_position_text
  FROM player_feed
  WHERE player IS NOT NULL AND trim(player) <> '' AND position IS NOT NULL AND trim(position) <> ''
)
GROUP BY player_name, jersey_no, full_position_text"""

DIM_POSITION_SQL = """
SELECT min(line_id) AS position_key, position AS position_name, CAST(NULL AS VARCHAR) AS position_group
FROM player_feed WHERE position IS NOT NULL AND trim(position) <> '' GROUP BY position"""

PLAYER_TEAM_LOOKUP_SQL = "WITH " + TEAM_KEYS_CTE + """
SELECT p.line_id, NULLIF(trim(p.team), '') AS team, k.team_key
FROM (SELECT DISTINCT ON (line_id) * FROM player_feed) p LEFT JOIN team_keys k ON k.team = trim(p.team)"""

MATCH_TEAM_ROLES_SQL = "WITH " + MATCHES_SQL + "," + TEAM_KEYS_CTE + """
SELECT m.league_code, m.match_date, m.home_team, m.away_team, h.team_key AS home_team_key,
  a.team_key AS away_team_key, m.home_goals, m.away_goals
FROM matches m JOIN team_keys h ON h.team = m.home_team JOIN team_keys a ON a.team = m.away_team"""

ATTACH_LEAGUE_SEASON_SQL = """
WITH x AS (SELECT max(season) AS season FROM player_feed),
l AS (SELECT min(league_code) AS league_code FROM player_feed WHERE season = (SELECT season FROM x))
SELECT DISTINCT p.line_id, p.league_code, c.competition_name AS league_name, c.country, p.season,
  CAST(CAST(substr(p.season, 1, 4) AS INTEGER) * 10000 + 801 AS INTEGER) AS date_key
FROM player_feed p JOIN competitions c ON c.competition_code = p.league_code
WHERE p.season = (SELECT season FROM x) AND p.league_code = (SELECT league_code FROM l)"""

FACT_PLAYER_SEASON_SQL = "WITH " + TEAM_KEYS_CTE + """,
x AS (SELECT max(season) AS season FROM player_feed)
SELECT p.line_id, k.team_key,
  CAST(CAST(substr(p.season, 1, 4) AS INTEGER) * 10000 + 801 AS INTEGER) AS date_key, p.league_code,
  p.player, coalesce(""" + integer_text_sql("p.jersey_no") + """, 0) AS jersey_no, p.position,
  """ + ",\n  ".join(f"coalesce({integer_text_sql('p.' + c)}, 0) AS {c}" for c in
                     ["appearances", "substitutions", "goals", "penalties", "yellow_cards",
                      "red_cards"]) + """
FROM (SELECT DISTINCT ON (line_id) * FROM player_feed) p JOIN team_keys k ON k.team = trim(p.team)
WHERE p.season = (SELECT season FROM x) AND p.player IS NOT NULL AND trim(p.player) <> ''
  AND p.position IS NOT NULL AND trim(p.position) <> ''"""

FACT_MATCH_RESULTS_SQL = "WITH " + MATCHES_SQL + "," + TEAM_KEYS_CTE + """
SELECT m.line_id AS match_key, m.date_key, m.league_code, m.match_date, h.team_key AS home_team_key,
  a.team_key AS away_team_key, m.home_goals, m.away_goals
FROM matches m JOIN team_keys h ON h.team = m.home_team JOIN team_keys a ON a.team = m.away_team
WHERE m.league_code IN (SELECT competition_code FROM competitions)"""
