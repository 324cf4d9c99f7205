"""Runnable streaming jobs: each streams the feed files of a folder to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.operators import matches as M
from starforge.plans.common import MATCHES_SQL, TYPED_LINES_SQL, standings_sql, table
from starforge.session import scratch_folder
from starforge.streaming import history as SH
from starforge.streaming import results as SR


def _result_store(spark: SparkSession, root: str, with_tables: bool) -> SR.ResultStore:
    store_root = scratch_folder(spark, "result-stream")
    codes = M.league_codes(table(spark, root, "competitions")) if with_tables else None
    store = SR.ResultStore(store_root, codes)
    SR.run_result_stream(spark, root, store, f"{store_root}/_checkpoint")
    return store


def match_feed_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Upsert streamed result lines into the typed match source; latest line wins."""
    store = _result_store(spark, root, with_tables=False)
    return SR.read_matches(spark, store)


def daily_goals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Matches and goals per competition and match day, kept current as lines stream in."""
    store = _result_store(spark, root, with_tables=False)
    return SR.read_daily_goals(spark, store)


def live_standings_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every league table, kept current from the stream of result lines."""
    store = _result_store(spark, root, with_tables=True)
    return SR.read_standings(spark, store)


def standings_history_stream(spark: SparkSession, root: str) -> DataFrame:
    """The Type 6 team history kept current by applying each arriving snapshot once."""
    store_root = scratch_folder(spark, "history-stream")
    store = SH.HistoryStore(store_root)
    SH.run_history_stream(spark, root, store, f"{store_root}/_checkpoint")
    return store.latest_history(spark)


def skipped_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The standings snapshots that the streamed team history refused, with their reason."""
    store_root = scratch_folder(spark, "history-stream")
    store = SH.HistoryStore(store_root)
    SH.run_history_stream(spark, root, store, f"{store_root}/_checkpoint")
    return SH.skipped_snapshots(spark, store).withColumnRenamed("skip_reason", "reason")



# DuckDB statements computing the same final results, used by the tests.
MATCH_FEED_INGEST_STREAM_SQL = "WITH " + TYPED_LINES_SQL + """,
u AS (SELECT * FROM typed WHERE reject_reason IS NULL)
SELECT league_code, match_date, home_team, away_team,
  arg_max(home_goals, (received_at, line_id)) AS home_goals,
  arg_max(away_goals, (received_at, line_id)) AS away_goals,
  arg_max(line_id, (received_at, line_id)) AS line_id,
  arg_max(received_at, (received_at, line_id)) AS received_at,
  count(DISTINCT line_id) AS line_count
FROM u GROUP BY league_code, match_date, home_team, away_team"""

DAILY_GOALS_STREAM_SQL = "WITH " + MATCHES_SQL + """
SELECT league_code, match_date, count(*) AS matches, CAST(sum(home_goals + away_goals) AS BIGINT) AS goals
FROM matches GROUP BY ALL"""

LIVE_STANDINGS_STREAM_SQL = "WITH " + MATCHES_SQL + """,
t AS (
  SELECT league_code, season, team, count(*) AS played,
    count(*) FILTER (WHERE points = 3) AS won, count(*) FILTER (WHERE points = 1) AS drawn,
    count(*) FILTER (WHERE points = 0) AS lost,
    CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against,
    CAST(sum(goals_for) - sum(goals_against) AS BIGINT) AS goal_diff,
    CAST(sum(points) AS BIGINT) AS points
  FROM tmr GROUP BY ALL
)
SELECT league_code, season,
  CAST(row_number() OVER (PARTITION BY league_code, season
       ORDER BY points DESC, goal_diff DESC, goals_for DESC, team COLLATE "C") AS INTEGER) AS pos,
  team, played, won, drawn, lost, goals_for, goals_against, goal_diff, points
FROM t"""

_STREAM_SNAPS = standings_sql().replace(
    """accepted_rows AS (""", """arrivals AS (
  SELECT league_code, snapshot_date, min(received_at) AS arrival
  FROM (SELECT DISTINCT ON (line_id) * FROM standings_feed) GROUP BY ALL
),
valid AS (
  SELECT a.* FROM arrivals a JOIN snap_bad b USING (league_code, snapshot_date)
  LEFT JOIN snap_conflicts k USING (league_code, snapshot_date)
  WHERE b.bad = 0 AND coalesce(k.c, 0) = 0
),
in_order AS (
  SELECT v.league_code, v.snapshot_date FROM valid v
  WHERE NOT EXISTS (SELECT 1 FROM valid e WHERE e.league_code = v.league_code
                    AND e.arrival < v.arrival AND e.snapshot_date >= v.snapshot_date)
),
all_accepted AS (""") + """,
accepted_rows AS (
  SELECT a.* FROM all_accepted a JOIN in_order o USING (league_code, snapshot_date)
)"""

STANDINGS_HISTORY_STREAM_SQL = "WITH " + _STREAM_SNAPS + """,
r AS (
  SELECT *, lag(points) OVER w AS pp, lag(pos) OVER w AS ppos, row_number() OVER w AS n
  FROM accepted_rows WINDOW w AS (PARTITION BY team ORDER BY snapshot_date, league_code COLLATE "C")
),
s AS (
  SELECT team, league_code, pos, played, won, drawn, lost, goals_for, goals_against, goal_diff, points,
    snapshot_date AS valid_from
  FROM r WHERE n = 1 OR points IS DISTINCT FROM pp OR pos IS DISTINCT FROM ppos
)
SELECT team, league_code, pos, played, won, drawn, lost, goals_for, goals_against, goal_diff, points,
  valid_from,
  coalesce(CAST(lead(valid_from) OVER w - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS valid_to,
  lead(valid_from) OVER w IS NULL AS is_current,
  last_value(points) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS current_points,
  last_value(pos) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS current_pos
FROM s WINDOW w AS (PARTITION BY team ORDER BY valid_from)"""

SKIPPED_SNAPSHOTS_SQL = "WITH " + _STREAM_SNAPS + """
SELECT league_code, snapshot_date, arrival,
  CASE WHEN coalesce(c, 0) > 0 THEN 'duplicate_team' WHEN bad > 0 THEN 'bad_number' ELSE 'out_of_order' END AS reason
FROM arrivals JOIN snap_bad USING (league_code, snapshot_date)
LEFT JOIN snap_conflicts USING (league_code, snapshot_date)
WHERE (league_code, snapshot_date) NOT IN (SELECT (league_code, snapshot_date) FROM in_order)"""
