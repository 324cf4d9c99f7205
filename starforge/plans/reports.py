"""Jobs answering the league's questions over matches and player facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators import analytics as A
from starforge.operators import estimates as E
from starforge.operators import ratings as R
from starforge.plans.common import (
    player_facts_sql,
    standings_sql,
    MATCHES_SQL,
    all_matches,
    league_match_rows,
    table,
    team_rows,
)
from starforge.plans.warehouse import player_season_facts, team_dimension


def team_match_rows(spark: SparkSession, root: str) -> DataFrame:
    """Two rows per league match, one per team, with venue, goals and points."""
    return team_rows(spark, root)


def home_away_performance(spark: SparkSession, root: str) -> DataFrame:
    """Which teams do better at home than away, per league season."""
    return A.home_away_performance(team_rows(spark, root))


def team_weaknesses(spark: SparkSession, root: str) -> DataFrame:
    """Goals conceded, win/loss ratio and rank by goals conceded per match."""
    return A.team_weaknesses(team_rows(spark, root))


def team_season_trend(spark: SparkSession, root: str) -> DataFrame:
    """Running points, goal difference and five-match form of every team season."""
    return A.team_season_trend(team_rows(spark, root))


def longest_unbeaten_runs(spark: SparkSession, root: str) -> DataFrame:
    """Each team's longest unbeaten run in a season."""
    return A.longest_unbeaten_runs(A.team_season_trend(team_rows(spark, root)))


def default_standings_date(spark: SparkSession, root: str) -> dt.date:
    """The day after the latest league match: the final table of the latest season."""
    last = league_match_rows(spark, root).agg(F.max("match_date")).first()[0]
    return last + dt.timedelta(days=1)


def standings_as_of(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Every league table recomputed from results as of a date."""
    d = as_of or default_standings_date(spark, root)
    return A.standings_as_of(team_rows(spark, root), d)


def clean_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Clean sheets and matches without scoring per team season."""
    return A.clean_sheets(team_rows(spark, root))


def home_away_goal_tallies(spark: SparkSession, root: str) -> DataFrame:
    """Goals at home and away per team, with a total line per league season."""
    return A.home_away_goal_tallies(team_rows(spark, root))


def average_goals_per_match(spark: SparkSession, root: str) -> DataFrame:
    """Matches, goals and goals per match per competition season."""
    return A.average_goals_per_match(all_matches(spark, root))


def biggest_wins(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Widest winning margins per competition season."""
    return A.biggest_wins(all_matches(spark, root), k)


def highest_scoring_matchups(spark: SparkSession, root: str, k: int = 10,
                             both_legs: bool = True) -> DataFrame:
    """Pairings with the most goals per competition season."""
    return A.highest_scoring_matchups(all_matches(spark, root), k, both_legs)


def score_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Frequency and share of each final score per competition season."""
    return A.score_distribution(all_matches(spark, root))


def season_summary_cube(spark: SparkSession, root: str) -> DataFrame:
    """Matches and goals by country and season with subtotals and a grand total."""
    return A.season_summary_cube(all_matches(spark, root), table(spark, root, "competitions"))


def head_to_head_records(spark: SparkSession, root: str) -> DataFrame:
    """All-time record of every pair of teams that met."""
    return A.head_to_head_records(all_matches(spark, root))


def top_scorers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top scorers of each league season."""
    return A.top_scorers(player_season_facts(spark, root), k)


def top_scorers_by_position(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Top scorers of each league season within each position."""
    return A.top_scorers_by_position(player_season_facts(spark, root), k)


def goals_per_appearance(spark: SparkSession, root: str, min_appearances: int = 1) -> DataFrame:
    """Players ranked by goals per appearance within each league season."""
    return A.goals_per_appearance(player_season_facts(spark, root), min_appearances)


def sale_candidates(spark: SparkSession, root: str, quantile: float = 0.25) -> DataFrame:
    """Players in the bottom quarter of their position on appearances and scoring."""
    return A.sale_candidates(player_season_facts(spark, root), quantile)


def player_of_the_season(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """The player of the season per league."""
    return A.player_of_the_season(player_season_facts(spark, root),
                                  team_dimension(spark, root), k)


def team_player_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each team's player statistics per season."""
    return A.team_player_totals(player_season_facts(spark, root))


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct teams and players per competition season."""
    return E.approx_distinct_counts(all_matches(spark, root), table(spark, root, "player_feed"))


def approx_goal_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and upper percentiles of goals per match per competition."""
    return E.approx_goal_quantiles(all_matches(spark, root))


def team_elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Team ratings replayed match by match within each league."""
    return R.team_elo_ratings(league_match_rows(spark, root))


# DuckDB statements computing the same results, used by the tests.

TEAM_MATCH_ROWS_SQL = "WITH " + MATCHES_SQL + """
SELECT league_code, season, match_date, team, opponent, venue, goals_for, goals_against, points
FROM tmr"""

HOME_AWAY_PERFORMANCE_SQL = "WITH " + MATCHES_SQL + """,
g AS (
  SELECT league_code, season, team,
    count(*) FILTER (WHERE venue = 'home') AS home_played,
    count(*) FILTER (WHERE venue = 'home' AND points = 3) AS home_won,
    count(*) FILTER (WHERE venue = 'home' AND points = 1) AS home_drawn,
    count(*) FILTER (WHERE venue = 'home' AND points = 0) AS home_lost,
    CAST(coalesce(sum(points) FILTER (WHERE venue = 'home'), 0) AS BIGINT) AS home_points,
    count(*) FILTER (WHERE venue = 'away') AS away_played,
    count(*) FILTER (WHERE venue = 'away' AND points = 3) AS away_won,
    count(*) FILTER (WHERE venue = 'away' AND points = 1) AS away_drawn,
    count(*) FILTER (WHERE venue = 'away' AND points = 0) AS away_lost,
    CAST(coalesce(sum(points) FILTER (WHERE venue = 'away'), 0) AS BIGINT) AS away_points
  FROM tmr GROUP BY ALL
)
SELECT league_code, season, team, home_played, home_won, home_drawn, home_lost, home_points,
  CASE WHEN home_played > 0 THEN home_points / home_played END AS home_ppm,
  away_played, away_won, away_drawn, away_lost, away_points,
  CASE WHEN away_played > 0 THEN away_points / away_played END AS away_ppm,
  CASE WHEN home_played = 0 OR away_played = 0 THEN NULL
       WHEN home_points / home_played > away_points / away_played THEN 'home'
       WHEN home_points / home_played < away_points / away_played THEN 'away'
       ELSE 'equal' END AS better_venue
FROM g"""

TEAM_WEAKNESSES_SQL = "WITH " + MATCHES_SQL + """,
g AS (
  SELECT league_code, season, team, count(*) AS played,
    CAST(sum(goals_against) AS BIGINT) AS conceded,
    CAST(coalesce(sum(goals_against) FILTER (WHERE venue = 'home'), 0) AS BIGINT) AS conceded_home,
    CAST(coalesce(sum(goals_against) FILTER (WHERE venue = 'away'), 0) AS BIGINT) AS conceded_away,
    count(*) FILTER (WHERE points = 3) AS wins, count(*) FILTER (WHERE points = 0) AS losses
  FROM tmr GROUP BY ALL
)
SELECT league_code, season, team, played, conceded, conceded / played AS conceded_per_match,
  conceded_home, conceded_away, wins, losses,
  CASE WHEN losses > 0 THEN wins / losses END AS win_loss_ratio,
  rank() OVER (PARTITION BY league_code, season ORDER BY conceded / played DESC) AS conceded_rank
FROM g"""

TEAM_SEASON_TREND_SQL = "WITH " + MATCHES_SQL + """
SELECT league_code, season, team,
  row_number() OVER w AS match_number, match_date, opponent, venue, points,
  CAST(sum(points) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_points,
  CAST(sum(goals_for - goals_against) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
    AS running_goal_diff,
  CAST(sum(points) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS BIGINT) AS form_points
FROM tmr
WINDOW w AS (PARTITION BY league_code, season, team
             ORDER BY match_date, opponent COLLATE "C", venue)"""

LONGEST_UNBEATEN_RUNS_SQL = "WITH " + MATCHES_SQL + """,
trend AS (
  SELECT league_code, season, team, match_date, points,
    row_number() OVER (PARTITION BY league_code, season, team
                       ORDER BY match_date, opponent COLLATE "C", venue) AS n
  FROM tmr
),
isl AS (
  SELECT *, n - row_number() OVER (PARTITION BY league_code, season, team ORDER BY n) AS grp
  FROM trend WHERE points > 0
),
runs AS (
  SELECT league_code, season, team, grp, CAST(count(*) AS INTEGER) AS run_length,
         min(n) AS first_n, min(match_date) AS run_start, max(match_date) AS run_end
  FROM isl GROUP BY ALL
)
SELECT league_code, season, team, run_length, run_start, run_end
FROM (SELECT *, row_number() OVER (PARTITION BY league_code, season, team
                                   ORDER BY run_length DESC, first_n) AS r FROM runs)
WHERE r = 1"""

STANDINGS_AS_OF_SQL = "WITH " + MATCHES_SQL + """,
d AS (SELECT max(match_date) + INTERVAL 1 DAY AS d FROM league_matches),
rows AS (
  SELECT tmr.* FROM tmr, d
  WHERE tmr.match_date < d.d::DATE
    AND tmr.season = CAST(year(d.d - INTERVAL 7 MONTH) AS VARCHAR) || '-' ||
                     CAST(year(d.d - INTERVAL 7 MONTH) + 1 AS VARCHAR)
),
t AS (
  SELECT league_code, season, team, count(*) AS played,
    count(*) FILTER (WHERE points = 3) AS won, count(*) FILTER (WHERE points = 1) AS drawn,
    count(*) FILTER (WHERE points = 0) AS lost,
    CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against,
    CAST(sum(goals_for) - sum(goals_against) AS BIGINT) AS goal_diff,
    CAST(sum(points) AS BIGINT) AS points
  FROM rows GROUP BY ALL
)
SELECT league_code, season,
  CAST(row_number() OVER (PARTITION BY league_code
       ORDER BY points DESC, goal_diff DESC, goals_for DESC, team COLLATE "C") AS INTEGER) AS pos,
  team, played, won, drawn, lost, goals_for, goals_against, goal_diff, points
FROM t"""

CLEAN_SHEETS_SQL = "WITH " + MATCHES_SQL + """
SELECT league_code, season, team, count(*) AS played,
  count(*) FILTER (WHERE goals_against = 0) AS clean_sheets,
  count(*) FILTER (WHERE goals_against = 0 AND venue = 'home') AS home_clean_sheets,
  count(*) FILTER (WHERE goals_against = 0 AND venue = 'away') AS away_clean_sheets,
  count(*) FILTER (WHERE goals_for = 0) AS failed_to_score
FROM tmr GROUP BY ALL"""

HOME_AWAY_GOAL_TALLIES_SQL = "WITH " + MATCHES_SQL + """,
t AS (
  SELECT league_code, season, team,
    CAST(coalesce(sum(goals_for) FILTER (WHERE venue = 'home'), 0) AS BIGINT) AS home_goals,
    CAST(coalesce(sum(goals_for) FILTER (WHERE venue = 'away'), 0) AS BIGINT) AS away_goals,
    CAST(sum(goals_for) AS BIGINT) AS total_goals
  FROM tmr GROUP BY ALL
)
SELECT league_code, season, team, false AS is_total, home_goals, away_goals, total_goals FROM t
UNION ALL
SELECT league_code, season, NULL, true, CAST(sum(home_goals) AS BIGINT),
  CAST(sum(away_goals) AS BIGINT), CAST(sum(total_goals) AS BIGINT)
FROM t GROUP BY league_code, season"""

AVERAGE_GOALS_PER_MATCH_SQL = "WITH " + MATCHES_SQL + """
SELECT league_code, season, count(*) AS matches, CAST(sum(home_goals) AS BIGINT) AS home_goals,
  CAST(sum(away_goals) AS BIGINT) AS away_goals,
  CAST(sum(home_goals) + sum(away_goals) AS BIGINT) AS goals,
  (sum(home_goals) + sum(away_goals)) / count(*) AS goals_per_match
FROM matches GROUP BY ALL"""

BIGGEST_WINS_SQL = "WITH " + MATCHES_SQL + """,
m AS (
  SELECT *, CAST(abs(home_goals - away_goals) AS INTEGER) AS margin,
    CAST(rank() OVER (PARTITION BY league_code, season
                      ORDER BY abs(home_goals - away_goals) DESC, home_goals + away_goals DESC)
         AS INTEGER) AS rank
  FROM matches WHERE home_goals <> away_goals
)
SELECT league_code, season, match_date, home_team, away_team, home_goals, away_goals, margin, rank
FROM m WHERE rank <= 5"""

HIGHEST_SCORING_MATCHUPS_SQL = "WITH " + MATCHES_SQL + """,
p AS (
  SELECT league_code, season,
    CASE WHEN home_team COLLATE "C" < away_team COLLATE "C" THEN home_team ELSE away_team END AS team_a,
    CASE WHEN home_team COLLATE "C" < away_team COLLATE "C" THEN away_team ELSE home_team END AS team_b,
    count(*) AS matches, CAST(sum(home_goals + away_goals) AS BIGINT) AS goals
  FROM matches GROUP BY ALL
),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY league_code, season ORDER BY goals DESC) AS INTEGER)
             AS rank FROM p)
SELECT league_code, season, team_a, team_b, matches, goals, rank FROM r WHERE rank <= 10"""

SCORE_DISTRIBUTION_SQL = "WITH " + MATCHES_SQL + """,
g AS (SELECT league_code, season, home_goals, away_goals, count(*) AS matches FROM matches GROUP BY ALL)
SELECT *, matches / sum(matches) OVER (PARTITION BY league_code, season) AS share FROM g"""

SEASON_SUMMARY_CUBE_SQL = "WITH " + MATCHES_SQL + """,
m AS (
  SELECT c.country, m.season, m.home_goals + m.away_goals AS goals
  FROM matches m JOIN competitions c ON c.competition_code = m.league_code
)
SELECT country, season, grouping(country) = 1 AS all_countries, grouping(season) = 1 AS all_seasons,
  count(*) AS matches, CAST(sum(goals) AS BIGINT) AS goals
FROM m GROUP BY CUBE (country, season)"""

HEAD_TO_HEAD_RECORDS_SQL = "WITH " + MATCHES_SQL + """,
p AS (
  SELECT *,
    CASE WHEN home_team COLLATE "C" < away_team COLLATE "C" THEN home_team ELSE away_team END AS team_a,
    CASE WHEN home_team COLLATE "C" < away_team COLLATE "C" THEN away_team ELSE home_team END AS team_b
  FROM matches
),
q AS (
  SELECT *, CASE WHEN home_team = team_a THEN home_goals ELSE away_goals END AS ga,
            CASE WHEN home_team = team_a THEN away_goals ELSE home_goals END AS gb
  FROM p
)
SELECT team_a, team_b, count(*) AS matches, count(*) FILTER (WHERE ga > gb) AS wins_a,
  count(*) FILTER (WHERE ga < gb) AS wins_b, count(*) FILTER (WHERE ga = gb) AS draws,
  CAST(sum(ga) AS BIGINT) AS goals_a, CAST(sum(gb) AS BIGINT) AS goals_b,
  min(match_date) AS first_met, max(match_date) AS last_met
FROM q GROUP BY team_a, team_b"""

PLAYER_FACTS_SQL = "WITH " + MATCHES_SQL + "," + standings_sql() + "," + player_facts_sql()

TOP_SCORERS_SQL = PLAYER_FACTS_SQL + """,
g AS (SELECT league_code, season, player, jersey_no, position, CAST(sum(goals) AS BIGINT) AS goals
      FROM facts GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY league_code, season ORDER BY goals DESC) AS INTEGER)
             AS rank FROM g)
SELECT league_code, season, player, jersey_no, position, goals, rank FROM r WHERE rank <= 10"""

TOP_SCORERS_BY_POSITION_SQL = PLAYER_FACTS_SQL + """,
g AS (SELECT league_code, season, player, jersey_no, position, CAST(sum(goals) AS BIGINT) AS goals
      FROM facts GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY league_code, season, position ORDER BY goals DESC)
             AS INTEGER) AS rank FROM g)
SELECT league_code, season, position, player, jersey_no, goals, rank FROM r WHERE rank <= 3"""

GOALS_PER_APPEARANCE_SQL = PLAYER_FACTS_SQL + """,
g AS (SELECT league_code, season, player, jersey_no, position, CAST(sum(goals) AS BIGINT) AS goals,
        CAST(sum(appearances) AS BIGINT) AS appearances
      FROM facts GROUP BY ALL HAVING sum(appearances) >= 1)
SELECT league_code, season, player, jersey_no, position, goals, appearances,
  goals / appearances AS ratio,
  CAST(rank() OVER (PARTITION BY league_code, season ORDER BY goals / appearances DESC) AS INTEGER) AS rank
FROM g"""

SALE_CANDIDATES_SQL = PLAYER_FACTS_SQL + """,
g AS (SELECT league_code, season, player, jersey_no, position, CAST(sum(goals) AS BIGINT) AS goals,
        CAST(sum(appearances) AS BIGINT) AS appearances
      FROM facts GROUP BY ALL HAVING sum(appearances) >= 0),
h AS (SELECT *, CASE WHEN appearances = 0 THEN 0.0 ELSE goals / appearances END AS gpa FROM g),
p AS (SELECT *,
        percent_rank() OVER (PARTITION BY league_code, season, position ORDER BY appearances) AS appearances_pct,
        percent_rank() OVER (PARTITION BY league_code, season, position ORDER BY gpa) AS gpa_pct
      FROM h)
SELECT league_code, season, position, player, jersey_no, appearances, goals, gpa, appearances_pct, gpa_pct
FROM p WHERE appearances_pct <= 0.25 AND gpa_pct <= 0.25"""

TEAM_PLAYER_TOTALS_SQL = PLAYER_FACTS_SQL + """
SELECT league_code, season, team, count(*) AS squad_lines, CAST(sum(goals) AS BIGINT) AS goals,
  CAST(sum(appearances) AS BIGINT) AS appearances, CAST(sum(substitutions) AS BIGINT) AS substitutions,
  CAST(sum(yellow_cards) AS BIGINT) AS yellow_cards, CAST(sum(red_cards) AS BIGINT) AS red_cards,
  count(*) FILTER (WHERE red_cards > 0) AS sent_off
FROM facts GROUP BY ALL"""

DIM_TEAM_CTE = """
dim_team AS (
  SELECT team AS team_name, arg_max(points, (snapshot_date, line_id)) AS points
  FROM st_all
  WHERE team IS NOT NULL AND pos IS NOT NULL AND played IS NOT NULL AND won IS NOT NULL
    AND drawn IS NOT NULL AND lost IS NOT NULL AND goals_for IS NOT NULL
    AND goals_against IS NOT NULL AND goal_diff IS NOT NULL AND points IS NOT NULL
  GROUP BY team
)"""

PLAYER_OF_THE_SEASON_SQL = PLAYER_FACTS_SQL + """,
st_all AS (SELECT * FROM st_typed),""" + DIM_TEAM_CTE + """,
g AS (
  SELECT f.league_code, f.season, f.player, f.jersey_no, f.position,
    CAST(sum(f.goals) AS BIGINT) AS goals, CAST(sum(f.appearances) AS BIGINT) AS appearances,
    max(d.points) AS team_points
  FROM facts f LEFT JOIN dim_team d ON d.team_name = trim(f.team) GROUP BY ALL HAVING sum(f.appearances) >= 0
),
h AS (SELECT *, CASE WHEN appearances = 0 THEN 0.0 ELSE goals / appearances END AS gpa FROM g),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY league_code, season
        ORDER BY goals DESC, gpa DESC, team_points DESC NULLS LAST, player COLLATE "C",
                 jersey_no, position COLLATE "C") AS INTEGER) AS nominee_rank FROM h)
SELECT league_code, season, nominee_rank, player, jersey_no, position, goals, gpa, team_points
FROM r WHERE nominee_rank <= 1"""

