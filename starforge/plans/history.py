"""Jobs over the Type 6 team history and the standings snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.parsing import season_of
from starforge.operators import analytics as A
from starforge.operators import feed_reports as FR
from starforge.operators import history as H
from starforge.operators import keys as K
from starforge.operators import lines as L
from starforge.operators import matches as M
from starforge.operators import star as S
from starforge.plans.common import (
    MATCHES_SQL,
    latest_snapshot_date,
    league_lines,
    standings_sql,
    table,
)
from starforge.plans.warehouse import accepted_team_rows
from starforge.sources.tables import stored_once

# History start used when a league's first snapshot opens the history.
DEFAULT_HISTORY_START = dt.date(2015, 8, 1)
# Load date of the history that match versions are looked up in.
MATCH_VERSIONS_LOAD_DATE = dt.date(2025, 7, 31)


def history_up_to(spark: SparkSession, root: str, load_date: dt.date) -> DataFrame:
    """The history after applying every accepted snapshot dated on or before ``load_date``."""
    return H.replay_history(accepted_team_rows(spark, root, up_to=load_date))


def scd_type6_merge(spark: SparkSession, root: str, load_date: dt.date | None = None) -> DataFrame:
    """The Type 6 team history brought up to a load date (default: the latest snapshot),
    published to a history store in one step and read back."""
    from starforge.session import scratch_folder

    d = load_date or latest_snapshot_date(spark, root)
    run, _ = store_history(spark, table(spark, root, "standings_feed"),
                           scratch_folder(spark, "team-history"), d)
    return spark.read.parquet(f"{run}/history").select(*H.HISTORY_COLUMNS)


def store_history(spark: SparkSession, standings: DataFrame, store: str,
                  load_date: dt.date) -> tuple[str, bool]:
    """Bring a stored history up to ``load_date`` and publish it in one step.

    Refuses a load date before the start of a stored current version. When
    the new history equals the stored one nothing is written. Returns the
    published run folder and whether a new one was written.
    """
    from starforge.sources import tables as T

    current = T.latest_published_run(spark, store)
    new = H.replay_history(H.snapshot_team_rows(standings, up_to=load_date)).select(
        *H.HISTORY_COLUMNS)
    if current is not None:
        old = spark.read.parquet(f"{current}/history")
        H.check_load_date(old, load_date)
        if H.same_versions(old, new):
            return current, False
    run = f"{store}/runs/{T.new_run_id()}"
    T.write_table(new, f"{run}/history")
    T.publish_run(spark, run)
    return run, True


def _day_inputs(spark: SparkSession, root: str, load_date: dt.date | None):
    d = load_date or latest_snapshot_date(spark, root)
    hist = history_up_to(spark, root, d - dt.timedelta(days=1))
    rows = accepted_team_rows(spark, root, up_to=d)
    source = rows.filter(F.col("snapshot_date") == F.lit(d)).drop("snapshot_date")
    return d, hist, source


def scd_detect_changes(spark: SparkSession, root: str, load_date: dt.date | None = None) -> DataFrame:
    """Teams of the day's snapshot whose points or position changed."""
    _, hist, source = _day_inputs(spark, root, load_date)
    return H.detect_changes(hist, source)


def scd_close_versions(spark: SparkSession, root: str, load_date: dt.date | None = None) -> DataFrame:
    """The history with each changed team's current version closed the day before."""
    d, hist, source = _day_inputs(spark, root, load_date)
    return H.close_versions(hist, H.detect_changes(hist, source), d).select(*H.HISTORY_COLUMNS)


def scd_open_versions(spark: SparkSession, root: str, load_date: dt.date | None = None) -> DataFrame:
    """New current versions of changed and new teams."""
    d, hist, source = _day_inputs(spark, root, load_date)
    return H.open_versions(source, H.detect_changes(hist, source), hist, d).select(
        *H.HISTORY_COLUMNS)


def scd_overwrite_current(spark: SparkSession, root: str,
                          load_date: dt.date | None = None) -> DataFrame:
    """Current values written onto every version of each changed team."""
    _, hist, source = _day_inputs(spark, root, load_date)
    changes = H.detect_changes(hist, source)
    over = H.overwrite_current(hist, changes)
    return over.join(changes.select("team"), "team", "left_semi").select(
        "team", "valid_from", "current_points", "current_pos")


def scd_initialize(spark: SparkSession, root: str, start: dt.date = DEFAULT_HISTORY_START) -> DataFrame:
    """One open version per team of each league's first snapshot."""
    first = S.first_snapshot_rows(table(spark, root, "standings_feed"))
    return H.initialize_history(first, start).select(*H.HISTORY_COLUMNS)


def scd_previous_values(spark: SparkSession, root: str, load_date: dt.date | None = None) -> DataFrame:
    """Each version's points and position next to the previous version's."""
    return H.previous_values(scd_type6_merge(spark, root, load_date))


def default_history_team(history: DataFrame) -> str:
    """The team reviewed by default: the first name, in binary order, with the most versions."""
    row = (history.groupBy("team").count()
           .orderBy(F.desc("count"), F.asc("team")).first())
    return row["team"]


def team_history(spark: SparkSession, root: str, team: str | None = None,
                 load_date: dt.date | None = None) -> DataFrame:
    """One team's versions in date order (default: the team with the most versions so far)."""
    history = scd_type6_merge(spark, root, load_date)
    if team is None:
        team = default_history_team(history if load_date is None else scd_type6_merge(spark, root))
    return H.team_history(history, team)


def match_team_versions(spark: SparkSession, root: str,
                        load_date: dt.date = MATCH_VERSIONS_LOAD_DATE) -> DataFrame:
    """Each league match with the home and away team versions valid on its date.

    The history is looked up four times (closed and current versions, home and
    away), so it is computed once and stored.
    """
    from starforge.plans.common import league_match_rows

    hist = history_up_to(spark, root, load_date).transform(stored_once)
    m = league_match_rows(spark, root).select("league_code", "match_date", "home_team",
                                              "away_team")
    home = H.history_as_of(m, hist, "home_team", "match_date", "home")
    both = H.history_as_of(home, hist, "away_team", "match_date", "away")
    return both.select("league_code", "match_date", "home_team", "away_team",
                       "home_valid_from", "away_valid_from", "home_points_then",
                       "away_points_then")


def results_by_opponent_position(spark: SparkSession, root: str,
                                 load_date: dt.date = MATCH_VERSIONS_LOAD_DATE) -> DataFrame:
    """Each team's points against opponents that stood above or below it on the match date."""
    matches = M.latest_per_match(league_lines(spark, root), together=["home_team"])
    return A.results_by_opponent_position(matches, history_up_to(spark, root, load_date))


def team_version_keys(spark: SparkSession, root: str, stored_date: dt.date = dt.date(2024, 7, 31),
                      load_date: dt.date = MATCH_VERSIONS_LOAD_DATE) -> DataFrame:
    """Team versions with surrogate keys that continue after those of the stored history.

    The history of ``stored_date`` is keyed and stored first. The load keeps
    its keys, numbers the versions opened since, and stores the result.
    """
    from starforge.session import scratch_folder
    from starforge.sources import tables as T

    store = scratch_folder(spark, "keyed-history")
    stored = None
    accepted = accepted_team_rows(spark, root, up_to=max(stored_date, load_date)).transform(stored_once)
    for day in (stored_date, load_date):
        versions = H.replay_history(accepted.filter(F.col("snapshot_date") <= F.lit(day))).transform(stored_once)
        keys = K.continue_keys(versions, stored, ["team", "valid_from"], "version_key")
        run = f"{store}/runs/{T.new_run_id()}"
        T.write_table(versions.join(keys, ["team", "valid_from"]), f"{run}/history")
        T.publish_run(spark, run)
        stored = spark.read.parquet(f"{run}/history")
    return stored.select("version_key", "team", "valid_from", "valid_to", "is_current", "pos", "points")


def snapshot_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Changed, new and gone teams of every accepted snapshot against the previous one."""
    return FR.snapshot_change_counts(accepted_team_rows(spark, root, together=("league_code",)))


def late_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots that arrived after a later-dated snapshot of their league."""
    return FR.late_snapshots(table(spark, root, "standings_feed"))


def default_arrival_day(spark: SparkSession, root: str) -> dt.date:
    """The day of the latest standings arrival."""
    return table(spark, root, "standings_feed").agg(
        F.max(F.col("received_at")).cast("date")).first()[0]


def standings_snapshot_as_of(spark: SparkSession, root: str,
                             day: dt.date | None = None) -> DataFrame:
    """Per league, the newest accepted snapshot that had arrived by a day."""
    d = day or default_arrival_day(spark, root)
    rows = accepted_team_rows(spark, root, received_before=d + dt.timedelta(days=1))
    return FR.standings_snapshot_rows(rows)


def standings_movement(spark: SparkSession, root: str) -> DataFrame:
    """Each team's movement between consecutive snapshots of its league season."""
    return FR.standings_movement(L.standings_lines_typed(table(spark, root, "standings_feed")))


def standings_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reported standings lines that disagree with tables recomputed from results.

    Both feeds are moved once, to their league and season, and compared there.
    """
    together = ["league_code", "season"]
    standings = table(spark, root, "standings_feed")
    reported = L.standings_lines_typed(standings.withColumn("season", season_of("snapshot_date")), together)
    matches = M.latest_per_match(league_lines(spark, root).withColumn("season", season_of("match_date")), together=together)
    return FR.standings_reconciliation(reported, M.team_match_rows(matches), standings)


# DuckDB statements computing the same results, used by the tests.
HISTORY_TAIL_SQL = """,
r AS (
  SELECT *, lag(points) OVER w AS pp, lag(pos) OVER w AS ppos, row_number() OVER w AS n
  FROM accepted_rows WINDOW w AS (PARTITION BY team ORDER BY snapshot_date, league_code COLLATE "C")
),
s AS (
  SELECT team, league_code, pos, played, won, drawn, lost, goals_for, goals_against, goal_diff, points,
    snapshot_date AS valid_from
  FROM r WHERE n = 1 OR points IS DISTINCT FROM pp OR pos IS DISTINCT FROM ppos
),
hist AS (
  SELECT team, league_code, pos, played, won, drawn, lost, goals_for, goals_against, goal_diff, points,
    valid_from,
    coalesce(CAST(lead(valid_from) OVER w - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS valid_to,
    lead(valid_from) OVER w IS NULL AS is_current,
    last_value(points) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS current_points,
    last_value(pos) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS current_pos
  FROM s WINDOW w AS (PARTITION BY team ORDER BY valid_from)
)"""


def history_sql(up_to: str) -> str:
    """The replayed history CTEs for snapshots dated on or before the SQL date ``up_to``."""
    return standings_sql(f"snapshot_date <= {up_to}") + HISTORY_TAIL_SQL


_LATEST_SNAP = "(SELECT max(snapshot_date) FROM standings_feed)"

SCD_TYPE6_MERGE_SQL = "WITH " + history_sql(_LATEST_SNAP) + "\nSELECT * FROM hist"

SCD_PREVIOUS_VALUES_SQL = "WITH " + history_sql(_LATEST_SNAP) + """
SELECT team, valid_from, points, pos,
  lag(points) OVER (PARTITION BY team ORDER BY valid_from) AS previous_points,
  lag(pos) OVER (PARTITION BY team ORDER BY valid_from) AS previous_pos,
  points - lag(points) OVER (PARTITION BY team ORDER BY valid_from) AS points_change
FROM hist"""

_DAY_SQL = ("WITH " + history_sql(f"{_LATEST_SNAP} - INTERVAL 1 DAY")
            + """,
src AS (
  SELECT * FROM (""" + "WITH " + standings_sql(f"snapshot_date <= {_LATEST_SNAP}").lstrip()
            + """ SELECT * FROM accepted_rows) WHERE snapshot_date = """ + _LATEST_SNAP + """
),
changes AS (
  SELECT s.team, s.league_code, h.points AS old_points, s.points AS new_points,
    h.pos AS old_pos, s.pos AS new_pos
  FROM src s JOIN hist h ON h.team = s.team AND h.is_current
  WHERE s.points IS DISTINCT FROM h.points OR s.pos IS DISTINCT FROM h.pos
)""")

SCD_DETECT_CHANGES_SQL = _DAY_SQL + "\nSELECT * FROM changes"

SCD_CLOSE_VERSIONS_SQL = _DAY_SQL + """
SELECT h.team, h.league_code, h.pos, h.played, h.won, h.drawn, h.lost, h.goals_for, h.goals_against,
  h.goal_diff, h.points, h.valid_from,
  CASE WHEN h.is_current AND c.team IS NOT NULL
       THEN CAST(""" + _LATEST_SNAP + """ - INTERVAL 1 DAY AS DATE) ELSE h.valid_to END AS valid_to,
  CASE WHEN h.is_current AND c.team IS NOT NULL THEN false ELSE h.is_current END AS is_current,
  h.current_points, h.current_pos
FROM hist h LEFT JOIN changes c ON c.team = h.team"""

SCD_OPEN_VERSIONS_SQL = _DAY_SQL + """
SELECT s.team, s.league_code, s.pos, s.played, s.won, s.drawn, s.lost, s.goals_for, s.goals_against,
  s.goal_diff, s.points, """ + _LATEST_SNAP + """ AS valid_from, DATE '9999-12-31' AS valid_to,
  true AS is_current, s.points AS current_points, s.pos AS current_pos
FROM src s
WHERE s.team IN (SELECT team FROM changes) OR s.team NOT IN (SELECT team FROM hist)"""

SCD_OVERWRITE_CURRENT_SQL = _DAY_SQL + """
SELECT h.team, h.valid_from, c.new_points AS current_points, c.new_pos AS current_pos
FROM hist h JOIN changes c ON c.team = h.team"""

_INT_COLS = ["pos", "played", "won", "drawn", "lost", "goals_for", "goals_against", "goal_diff",
             "points"]


def _int_text(c: str) -> str:
    from starforge.plans.common import integer_text_sql
    return integer_text_sql(c)


SCD_INITIALIZE_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM standings_feed),
f AS (
  SELECT l.* FROM l JOIN (SELECT league_code, min(snapshot_date) AS d FROM l GROUP BY ALL) m
    ON m.league_code = l.league_code AND m.d = l.snapshot_date
),
t AS (
  SELECT line_id, league_code, NULLIF(trim(team), '') AS team, """ + ", ".join(
    f"{_int_text(c)} AS {c}" for c in _INT_COLS) + """
  FROM f
),
b AS (
  SELECT team, arg_max(league_code, line_id) AS league_code, """ + ", ".join(
    f"arg_max({c}, line_id) AS {c}" for c in _INT_COLS) + """
  FROM t WHERE team IS NOT NULL GROUP BY team
)
SELECT team, league_code, pos, played, won, drawn, lost, goals_for, goals_against, goal_diff, points,
  DATE '2015-08-01' AS valid_from, DATE '9999-12-31' AS valid_to, true AS is_current,
  points AS current_points, pos AS current_pos
FROM b"""

MATCH_TEAM_VERSIONS_SQL = "WITH " + MATCHES_SQL + "," + history_sql("DATE '2025-07-31'") + """,
side AS (
  SELECT m.league_code, m.match_date, m.home_team, m.away_team,
    (SELECT h.valid_from FROM hist h WHERE h.team = m.home_team
       AND m.match_date BETWEEN h.valid_from AND h.valid_to) AS hf_in,
    (SELECT h.points FROM hist h WHERE h.team = m.home_team
       AND m.match_date BETWEEN h.valid_from AND h.valid_to) AS hp_in,
    (SELECT h.valid_from FROM hist h WHERE h.team = m.home_team AND h.is_current) AS hf_cur,
    (SELECT h.points FROM hist h WHERE h.team = m.home_team AND h.is_current) AS hp_cur,
    (SELECT h.valid_from FROM hist h WHERE h.team = m.away_team
       AND m.match_date BETWEEN h.valid_from AND h.valid_to) AS af_in,
    (SELECT h.points FROM hist h WHERE h.team = m.away_team
       AND m.match_date BETWEEN h.valid_from AND h.valid_to) AS ap_in,
    (SELECT h.valid_from FROM hist h WHERE h.team = m.away_team AND h.is_current) AS af_cur,
    (SELECT h.points FROM hist h WHERE h.team = m.away_team AND h.is_current) AS ap_cur
  FROM league_matches m
)
SELECT league_code, match_date, home_team, away_team,
  coalesce(hf_in, hf_cur) AS home_valid_from, coalesce(af_in, af_cur) AS away_valid_from,
  CASE WHEN hf_in IS NOT NULL THEN hp_in ELSE hp_cur END AS home_points_then,
  CASE WHEN af_in IS NOT NULL THEN ap_in ELSE ap_cur END AS away_points_then
FROM side"""

SNAPSHOT_CHANGE_COUNTS_SQL = "WITH " + standings_sql() + """,
snaps AS (
  SELECT league_code, snapshot_date,
    lag(snapshot_date) OVER (PARTITION BY league_code ORDER BY snapshot_date) AS previous_date
  FROM (SELECT DISTINCT league_code, snapshot_date FROM accepted_rows)
)
SELECT s.league_code, s.snapshot_date, s.previous_date,
  (SELECT count(*) FROM accepted_rows c JOIN accepted_rows p ON p.team = c.team
     AND p.league_code = s.league_code AND p.snapshot_date = s.previous_date
   WHERE c.league_code = s.league_code AND c.snapshot_date = s.snapshot_date
     AND (c.points IS DISTINCT FROM p.points OR c.pos IS DISTINCT FROM p.pos)) AS teams_changed,
  (SELECT count(*) FROM accepted_rows c WHERE c.league_code = s.league_code
     AND c.snapshot_date = s.snapshot_date AND c.team NOT IN (
       SELECT team FROM accepted_rows p WHERE p.league_code = s.league_code
         AND p.snapshot_date = s.previous_date)) AS teams_new,
  (SELECT count(*) FROM accepted_rows p WHERE p.league_code = s.league_code
     AND p.snapshot_date = s.previous_date AND p.team NOT IN (
       SELECT team FROM accepted_rows c WHERE c.league_code = s.league_code
         AND c.snapshot_date = s.snapshot_date)) AS teams_gone
FROM snaps s WHERE s.previous_date IS NOT NULL"""

LATE_SNAPSHOTS_SQL = """
WITH s AS (SELECT league_code, snapshot_date, min(received_at) AS arrival FROM standings_feed GROUP BY ALL)
SELECT a.league_code, a.snapshot_date, a.arrival, max(b.snapshot_date) AS overtaken_by
FROM s a JOIN s b ON b.league_code = a.league_code AND b.snapshot_date > a.snapshot_date
  AND b.arrival < a.arrival
GROUP BY a.league_code, a.snapshot_date, a.arrival"""

STANDINGS_SNAPSHOT_AS_OF_SQL = ("WITH " + standings_sql(
    "received_at < CAST((SELECT max(received_at) FROM standings_feed) AS DATE) + INTERVAL 1 DAY")
    + """
SELECT a.league_code, a.snapshot_date, a.team, a.pos, a.played, a.won, a.drawn, a.lost, a.goals_for,
  a.goals_against, a.goal_diff, a.points
FROM accepted_rows a
WHERE a.snapshot_date = (SELECT max(snapshot_date) FROM accepted_rows b
                         WHERE b.league_code = a.league_code)""")

_ST_TYPED = standings_sql().split("snap_bad AS")[0].rstrip().rstrip(",")

STANDINGS_MOVEMENT_SQL = "WITH " + _ST_TYPED + """,
ok AS (
  SELECT * FROM st_typed WHERE team IS NOT NULL AND pos IS NOT NULL AND played IS NOT NULL
    AND won IS NOT NULL AND drawn IS NOT NULL AND lost IS NOT NULL AND goals_for IS NOT NULL
    AND goals_against IS NOT NULL AND goal_diff IS NOT NULL AND points IS NOT NULL
),
r AS (
  SELECT league_code, snapshot_date, team, arg_max(pos, line_id) AS pos, arg_max(points, line_id) AS points,
    CAST(year(snapshot_date - INTERVAL 7 MONTH) AS VARCHAR) || '-' ||
      CAST(year(snapshot_date - INTERVAL 7 MONTH) + 1 AS VARCHAR) AS season
  FROM ok GROUP BY league_code, snapshot_date, team
),
d AS (
  SELECT league_code, season, snapshot_date,
    lag(snapshot_date) OVER (PARTITION BY league_code, season ORDER BY snapshot_date) AS prev_date
  FROM (SELECT DISTINCT league_code, season, snapshot_date FROM r)
)
SELECT r.league_code, r.season, r.snapshot_date, r.team, r.pos, r.points, p.pos AS prev_pos,
  p.points AS prev_points, p.pos - r.pos AS moved_up
FROM r JOIN d USING (league_code, season, snapshot_date)
LEFT JOIN r p ON p.league_code = r.league_code AND p.snapshot_date = d.prev_date AND p.team = r.team"""

STANDINGS_RECONCILIATION_SQL = "WITH " + MATCHES_SQL + "," + _ST_TYPED + """,
probes AS (SELECT DISTINCT league_code, snapshot_date FROM st_typed),
comp AS (
  SELECT p.league_code, p.snapshot_date, t.team, count(*) AS played,
    count(*) FILTER (WHERE t.points = 3) AS won, count(*) FILTER (WHERE t.points = 1) AS drawn,
    count(*) FILTER (WHERE t.points = 0) AS lost, sum(t.goals_for) AS goals_for,
    sum(t.goals_against) AS goals_against, sum(t.goals_for) - sum(t.goals_against) AS goal_diff,
    sum(t.points) AS points
  FROM probes p JOIN tmr t ON t.league_code = p.league_code AND t.match_date < p.snapshot_date
    AND t.season = CAST(year(p.snapshot_date - INTERVAL 7 MONTH) AS VARCHAR) || '-' ||
                   CAST(year(p.snapshot_date - INTERVAL 7 MONTH) + 1 AS VARCHAR)
  GROUP BY ALL
),
j AS (
  SELECT coalesce(r.league_code, c.league_code) AS league_code,
    coalesce(r.snapshot_date, c.snapshot_date) AS snapshot_date, coalesce(r.team, c.team) AS team,
    r.line_id, r.points AS reported_points, CAST(c.points AS BIGINT) AS computed_points,
    CASE WHEN r.line_id IS NULL OR c.team IS NULL THEN ['missing']
    ELSE list_filter([
      CASE WHEN r.drawn IS DISTINCT FROM c.drawn THEN 'drawn' END,
      CASE WHEN r.goal_diff IS DISTINCT FROM c.goal_diff THEN 'goal_diff' END,
      CASE WHEN r.goals_against IS DISTINCT FROM c.goals_against THEN 'goals_against' END,
      CASE WHEN r.goals_for IS DISTINCT FROM c.goals_for THEN 'goals_for' END,
      CASE WHEN r.lost IS DISTINCT FROM c.lost THEN 'lost' END,
      CASE WHEN r.played IS DISTINCT FROM c.played THEN 'played' END,
      CASE WHEN r.points IS DISTINCT FROM c.points THEN 'points' END,
      CASE WHEN r.won IS DISTINCT FROM c.won THEN 'won' END], lambda x: x IS NOT NULL) END AS mismatched
  FROM st_typed r FULL JOIN comp c
    ON c.league_code = r.league_code AND c.snapshot_date = r.snapshot_date AND c.team = r.team
)
SELECT * FROM j WHERE len(mismatched) > 0"""

TEAM_HISTORY_SQL = "WITH " + history_sql(_LATEST_SNAP) + """,
c AS (SELECT team, count(*) AS n FROM hist GROUP BY team),
t AS (SELECT team FROM c ORDER BY n DESC, team COLLATE "C" LIMIT 1)
SELECT *, CAST(row_number() OVER (ORDER BY valid_from) AS INTEGER) AS version_number
FROM hist WHERE team = (SELECT team FROM t)"""

RESULTS_BY_OPPONENT_POSITION_SQL = "WITH " + MATCHES_SQL + "," + history_sql("DATE '2025-07-31'") + """,
sided AS (
  SELECT t.league_code, t.season, t.team, t.points, a.pos AS own, b.pos AS other
  FROM tmr t
  LEFT JOIN hist a ON a.team = t.team AND t.match_date BETWEEN a.valid_from AND a.valid_to
  LEFT JOIN hist b ON b.team = t.opponent AND t.match_date BETWEEN b.valid_from AND b.valid_to
),
g AS (
  SELECT league_code, season, team,
    count(*) FILTER (WHERE other < own) AS above_played,
    CAST(coalesce(sum(points) FILTER (WHERE other < own), 0) AS BIGINT) AS above_points,
    count(*) FILTER (WHERE other > own) AS below_played,
    CAST(coalesce(sum(points) FILTER (WHERE other > own), 0) AS BIGINT) AS below_points,
    count(*) AS n, CAST(sum(points) AS BIGINT) AS p
  FROM sided GROUP BY ALL
)
SELECT league_code, season, team, above_played, above_points, above_points / nullif(above_played, 0) AS above_ppm,
  below_played, below_points, below_points / nullif(below_played, 0) AS below_ppm,
  n - above_played - below_played AS other_played, p - above_points - below_points AS other_points
FROM g"""

TEAM_VERSION_KEYS_SQL = "WITH " + history_sql("DATE '2025-07-31'") + """,
stored AS (
  SELECT team, valid_from FROM (WITH """ + history_sql("DATE '2024-07-31'") + """ SELECT team, valid_from FROM hist)
)
SELECT row_number() OVER (ORDER BY s.team IS NULL, h.team COLLATE "C", h.valid_from) AS version_key,
  h.team, h.valid_from, h.valid_to, h.is_current, h.pos, h.points
FROM hist h LEFT JOIN stored s ON s.team = h.team AND s.valid_from = h.valid_from"""
