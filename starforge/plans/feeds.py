"""Jobs typing the delivered feeds and reporting on their quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.parsing import match_date_text, score_goals
from starforge.operators import feed_reports as FR
from starforge.operators import lines as L
from starforge.operators import quality as Q
from starforge.plans.common import (
    MATCHES_SQL,
    TYPED_LINES_SQL,
    PLAYER_NUMBER_COLUMNS,
    STANDINGS_NUMBER_COLUMNS,
    all_matches,
    integer_text_sql,
    latest_feed_date,
    table,
)
from starforge.session import scratch_folder
from starforge.sources import tables as T


def match_lines_typed(spark: SparkSession, root: str) -> DataFrame:
    """Typed result lines; rejected lines are also stored apart with their reason."""
    typed = L.match_lines_typed(table(spark, root, "match_feed"))
    folder = scratch_folder(spark, "match-lines")
    T.write_table(typed, f"{folder}/typed")
    stored = spark.read.parquet(f"{folder}/typed")
    T.write_table(stored.filter(F.col("reject_reason").isNotNull())
                  .select("line_id", "feed_date", "reject_reason"), f"{folder}/rejects")
    return stored


def standings_lines_typed(spark: SparkSession, root: str) -> DataFrame:
    """Typed standings lines; rejected lines are also stored apart with their reason."""
    typed = L.standings_lines_typed(table(spark, root, "standings_feed"))
    folder = scratch_folder(spark, "standings-lines")
    T.write_table(typed, f"{folder}/typed")
    stored = spark.read.parquet(f"{folder}/typed")
    T.write_table(stored.filter(F.col("reject_reason").isNotNull())
                  .select("line_id", "snapshot_date", "reject_reason"), f"{folder}/rejects")
    return stored


def stage_player_lines(spark: SparkSession, players: DataFrame, staging_root: str) -> str:
    """Publish a new version of the player staging table; readers move to it at once.

    The previous version stays as it was (files are never rewritten); the
    newest published version replaces it for every reader.
    """
    run = f"{staging_root}/runs/{T.new_run_id()}"
    T.write_table(L.player_lines_staged(players), f"{run}/stg_player_lines")
    T.publish_run(spark, run)
    return run


def player_lines_staged(spark: SparkSession, root: str) -> DataFrame:
    """Player lines staged as text, one per line id, as the newest staging version."""
    staging = scratch_folder(spark, "player-staging")
    stage_player_lines(spark, table(spark, root, "player_feed"), staging)
    return spark.read.parquet(f"{T.latest_published_run(spark, staging)}/stg_player_lines")


def clean_player_integers(spark: SparkSession, root: str) -> DataFrame:
    """Player numbers as integers; the per-column count of values replaced by 0 is stored too.

    The counts are gathered with an ``Observation`` while the cleaned lines
    are written, so the report costs no second pass over the data.
    """
    from pyspark.sql import Observation

    cleaned = L.clean_player_integers(table(spark, root, "player_feed"))
    obs = Observation("replaced_values")
    observed = cleaned.observe(obs, *L.replacement_counts(cleaned, L.PLAYER_INTEGERS))
    folder = scratch_folder(spark, "player-clean")
    T.write_table(observed.drop(*[f"{c}_replaced" for c in L.PLAYER_INTEGERS]),
                  f"{folder}/players")
    counts = obs.get
    report = spark.createDataFrame([(c, int(counts[c])) for c in L.PLAYER_INTEGERS],
                                   "column_name string, replaced long")
    T.write_table(report, f"{folder}/replaced_values")
    return spark.read.parquet(f"{folder}/players")


def replacement_report(spark: SparkSession, root: str) -> DataFrame:
    """How many values of each numeric player column were replaced by 0."""
    cleaned = L.clean_player_integers(table(spark, root, "player_feed"))
    counts = cleaned.agg(*L.replacement_counts(cleaned, L.PLAYER_INTEGERS))
    return counts.unpivot([], L.PLAYER_INTEGERS, "column_name", "replaced")


def parse_match_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct delivered match date text and the date it denotes."""
    raw = table(spark, root, "match_feed").select(F.col("match_date").alias("raw_text"))
    d = raw.filter(F.col("raw_text").isNotNull()).distinct()
    return d.select("raw_text", match_date_text("raw_text").alias("match_date"))


def parse_match_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct delivered result text split into home and away goals."""
    raw = table(spark, root, "match_feed").select(F.col("result").alias("raw_text"))
    d = raw.filter(F.col("raw_text").isNotNull()).distinct()
    h, a = score_goals("raw_text")
    return d.select("raw_text", h.alias("home_goals"), a.alias("away_goals"))


def player_source_typed(spark: SparkSession, root: str) -> DataFrame:
    """Typed player source with generated ids and the rules each line breaks."""
    p = L.distinct_lines(table(spark, root, "player_feed"))
    cleaned = L.clean_integers(p, L.PLAYER_INTEGERS)

    def blank(c):
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")

    def longer(c, n):
        return F.char_length(F.trim(F.col(c))) > n

    rules = F.array(
        F.when(blank("team"), F.lit("team_null")),
        F.when(blank("player"), F.lit("player_null")),
        F.when(blank("position"), F.lit("position_null")),
        F.when(longer("team", 50), F.lit("team_length")),
        F.when(longer("player", 100), F.lit("player_length")),
        F.when(longer("position", 50), F.lit("position_length")),
        F.when(F.col("jersey_no") < 0, F.lit("jersey_negative")))
    return cleaned.select(
        F.col("line_id").alias("player_id"), "season", "league_code", "team", "jersey_no",
        "player", "position", *L.PLAYER_COUNTS,
        F.array_sort(F.array_compact(rules)).alias("violations"))


def feed_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lines, repeats and reject reasons per result file day."""
    return FR.feed_quality_summary(table(spark, root, "match_feed"))


def conflicting_match_reports(spark: SparkSession, root: str) -> DataFrame:
    """Matches reported with more than one score."""
    return FR.conflicting_match_reports(table(spark, root, "match_feed"))


def postponed_matches(spark: SparkSession, root: str) -> DataFrame:
    """Postponed fixtures and the day each was replayed."""
    return FR.postponed_matches(table(spark, root, "match_feed"), all_matches(spark, root))


def team_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Team spellings that only differ by case or outer spaces."""
    return FR.team_name_variants(table(spark, root, "match_feed"),
                                 table(spark, root, "standings_feed"),
                                 table(spark, root, "player_feed"))


def player_multi_listing(spark: SparkSession, root: str) -> DataFrame:
    """Name-and-jersey pairs listed more than once in a season."""
    return FR.player_multi_listing(table(spark, root, "player_feed"))


def match_lines_append(spark: SparkSession, root: str, feed_date: dt.date | None = None) -> DataFrame:
    """Append one file day's new usable lines to the typed line store.

    The store is first built from every earlier file day; the day's lines
    not yet stored are appended with ``load_status`` defaulted to ``loaded``.
    Returns the appended rows as read back from the store.
    """
    f = feed_date or latest_feed_date(spark, root)
    typed = L.match_lines_typed(table(spark, root, "match_feed"))
    usable = typed.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    cols = ["line_id", "league_code", "match_date", "home_team", "away_team", "home_goals",
            "away_goals", "feed_date"]
    store = scratch_folder(spark, "match-line-store")
    T.append_table(usable.filter(F.col("feed_date") < F.lit(f)).select(
        *cols, F.lit("loaded").alias("load_status")), store)
    appended = append_new_lines(spark, usable.filter(F.col("feed_date") == F.lit(f)), store)
    return appended


def append_new_lines(spark: SparkSession, day_lines: DataFrame, store: str) -> DataFrame:
    """Append lines whose id is not yet in the store; omitted columns get defaults."""
    stored_ids = spark.read.parquet(store).select("line_id")
    new = day_lines.join(stored_ids, "line_id", "left_anti")
    batch = f"{store}_batch_{T.new_run_id()}"
    T.write_table(new.select("line_id", "league_code", "match_date", "home_team", "away_team",
                             "home_goals", "away_goals", "feed_date",
                             F.lit("loaded").alias("load_status")), batch)
    rows = spark.read.parquet(batch)
    T.append_table(rows, store)
    return rows


def standings_duplicate_teams(spark: SparkSession, root: str) -> DataFrame:
    """Teams listed twice in one standings snapshot."""
    return Q.standings_duplicate_teams(table(spark, root, "standings_feed"))


def standings_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots whose team key is repeated or missing."""
    return Q.standings_key_violations(table(spark, root, "standings_feed"))


def orphan_team_names(spark: SparkSession, root: str) -> DataFrame:
    """Team names of matches and players that no standings table knows."""
    return Q.orphan_team_names(table(spark, root, "match_feed"), table(spark, root, "player_feed"),
                               table(spark, root, "standings_feed"))


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the three source foreign key violations."""
    return Q.foreign_key_violations(L.usable_match_lines(table(spark, root, "match_feed")),
                                    table(spark, root, "player_feed"),
                                    table(spark, root, "standings_feed"))


def column_violations(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the not-null, length and range rule violations."""
    return Q.column_violations(table(spark, root, "standings_feed"),
                               table(spark, root, "match_feed"),
                               table(spark, root, "player_feed"))


# DuckDB statements computing the same results, used by the tests.
MATCH_LINES_TYPED_SQL = "WITH " + TYPED_LINES_SQL + """
SELECT DISTINCT ON (line_id) line_id, feed_date, received_at, league_code, match_date, home_team,
  away_team, home_goals, away_goals, reject_reason
FROM typed"""

_ST_NUMS = ",\n  ".join(f"{integer_text_sql(c)} AS {c}" for c in STANDINGS_NUMBER_COLUMNS)
STANDINGS_LINES_TYPED_SQL = f"""
WITH t AS (
  SELECT line_id, snapshot_date, received_at, league_code, NULLIF(trim(team), '') AS team,
  {_ST_NUMS}
  FROM (SELECT DISTINCT ON (line_id) * FROM standings_feed)
)
SELECT *, CASE WHEN team IS NULL THEN 'bad_team'
  WHEN {" OR ".join(c + " IS NULL" for c in STANDINGS_NUMBER_COLUMNS)} THEN 'bad_number' END
  AS reject_reason
FROM t"""

PLAYER_LINES_STAGED_SQL = "SELECT DISTINCT ON (line_id) * FROM player_feed"

_PL_NUMS = ",\n  ".join(f"coalesce({integer_text_sql(c)}, 0) AS {c}" for c in PLAYER_NUMBER_COLUMNS)
CLEAN_PLAYER_INTEGERS_SQL = f"""
SELECT line_id, team, player, position,
  {_PL_NUMS}
FROM (SELECT DISTINCT ON (line_id) * FROM player_feed)"""

PARSE_MATCH_DATES_SQL = """
SELECT raw_text,
  CASE WHEN regexp_full_match(trim(raw_text), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
       THEN try_strptime(trim(raw_text), '%d-%b-%Y')::DATE END AS match_date
FROM (SELECT DISTINCT match_date AS raw_text FROM match_feed WHERE match_date IS NOT NULL)"""

PARSE_MATCH_SCORES_SQL = """
WITH d AS (SELECT DISTINCT result AS raw_text FROM match_feed WHERE result IS NOT NULL),
p AS (
  SELECT raw_text,
    CASE WHEN regexp_full_match(trim(raw_text), '[0-9]+:[0-9]+')
         THEN TRY_CAST(split_part(trim(raw_text), ':', 1) AS INTEGER) END AS h,
    CASE WHEN regexp_full_match(trim(raw_text), '[0-9]+:[0-9]+')
         THEN TRY_CAST(split_part(trim(raw_text), ':', 2) AS INTEGER) END AS a
  FROM d
)
SELECT raw_text, CASE WHEN h IS NOT NULL AND a IS NOT NULL THEN h END AS home_goals,
  CASE WHEN h IS NOT NULL AND a IS NOT NULL THEN a END AS away_goals
FROM p"""

PLAYER_SOURCE_TYPED_SQL = f"""
WITH c AS (
  SELECT line_id AS player_id, season, league_code, team, player, position,
  {_PL_NUMS}
  FROM (SELECT DISTINCT ON (line_id) * FROM player_feed)
)
SELECT player_id, season, league_code, team, jersey_no, player, position, appearances, substitutions,
  goals, penalties, yellow_cards, red_cards,
  list_sort(list_filter([
    CASE WHEN team IS NULL OR trim(team) = '' THEN 'team_null' END,
    CASE WHEN player IS NULL OR trim(player) = '' THEN 'player_null' END,
    CASE WHEN position IS NULL OR trim(position) = '' THEN 'position_null' END,
    CASE WHEN length(trim(team)) > 50 THEN 'team_length' END,
    CASE WHEN length(trim(player)) > 100 THEN 'player_length' END,
    CASE WHEN length(trim(position)) > 50 THEN 'position_length' END,
    CASE WHEN jersey_no < 0 THEN 'jersey_negative' END], lambda x: x IS NOT NULL)) AS violations
FROM c"""

FEED_QUALITY_SUMMARY_SQL = "WITH " + TYPED_LINES_SQL + """,
per_line AS (
  SELECT feed_date, line_id, count(*) AS copies, any_value(reject_reason) AS reason,
         any_value(match_date) AS match_date
  FROM typed GROUP BY feed_date, line_id
)
SELECT feed_date, CAST(sum(copies) AS BIGINT) AS lines, count(*) AS distinct_lines,
  CAST(sum(copies) - count(*) AS BIGINT) AS replayed,
  count(*) FILTER (WHERE reason IS NULL) AS usable,
  count(*) FILTER (WHERE reason = 'bad_date') AS bad_date,
  count(*) FILTER (WHERE reason = 'bad_result') AS bad_result,
  count(*) FILTER (WHERE reason = 'bad_team') AS bad_team,
  count(*) FILTER (WHERE reason IS NULL AND feed_date - match_date > 7) AS late
FROM per_line GROUP BY feed_date"""

CONFLICTING_MATCH_REPORTS_SQL = "WITH " + TYPED_LINES_SQL + """,
u AS (SELECT DISTINCT ON (line_id) * FROM typed WHERE reject_reason IS NULL),
g AS (
  SELECT league_code, match_date, home_team, away_team, count(*) AS lines,
    count(DISTINCT (home_goals, away_goals)) AS scores,
    arg_min(home_goals || ':' || away_goals, (received_at, line_id)) AS first_score,
    arg_max(home_goals || ':' || away_goals, (received_at, line_id)) AS final_score
  FROM u GROUP BY ALL
)
SELECT * FROM g WHERE scores >= 2"""

POSTPONED_MATCHES_SQL = "WITH " + MATCHES_SQL + """,
p AS (
  SELECT DISTINCT league_code,
    CASE WHEN regexp_full_match(trim(match_date), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
         THEN try_strptime(trim(match_date), '%d-%b-%Y')::DATE END AS postponed_date,
    NULLIF(trim(home_team), '') AS home_team, NULLIF(trim(away_team), '') AS away_team
  FROM match_feed WHERE trim(result) = 'P-P'
),
pp AS (
  SELECT *, CAST(year(postponed_date - INTERVAL 7 MONTH) AS VARCHAR) || '-' ||
            CAST(year(postponed_date - INTERVAL 7 MONTH) + 1 AS VARCHAR) AS season
  FROM p WHERE postponed_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
    AND home_team <> away_team
)
SELECT pp.league_code, pp.postponed_date, pp.home_team, pp.away_team,
  min(m.match_date) AS replay_date,
  CAST(min(m.match_date) - pp.postponed_date AS INTEGER) AS days_delayed
FROM pp LEFT JOIN matches m ON m.league_code = pp.league_code AND m.home_team = pp.home_team
  AND m.away_team = pp.away_team AND m.season = pp.season AND m.match_date > pp.postponed_date
GROUP BY pp.league_code, pp.postponed_date, pp.home_team, pp.away_team"""

TEAM_NAME_VARIANTS_SQL = """
WITH s AS (
  SELECT 'match_feed' AS src, line_id, home_team AS spelling FROM match_feed
  UNION ALL SELECT 'match_feed', line_id, away_team FROM match_feed
  UNION ALL SELECT 'standings_feed', line_id, team FROM standings_feed
  UNION ALL SELECT 'player_feed', line_id, team FROM player_feed
),
f AS (SELECT *, lower(trim(spelling)) AS folded FROM s WHERE spelling IS NOT NULL),
v AS (
  SELECT folded, list_sort(list(DISTINCT spelling)) AS variants FROM f GROUP BY folded
  HAVING count(DISTINCT spelling) >= 2
)
SELECT v.folded, v.variants,
  (SELECT count(*) FROM (SELECT DISTINCT src, line_id FROM f WHERE f.folded = v.folded)) AS lines
FROM v"""

PLAYER_MULTI_LISTING_SQL = f"""
WITH l AS (
  SELECT line_id, season, player, coalesce({integer_text_sql("jersey_no")}, 0) AS jersey_no, team, position
  FROM (SELECT DISTINCT ON (line_id) * FROM player_feed)
  WHERE player IS NOT NULL AND trim(player) <> '' AND position IS NOT NULL AND trim(position) <> ''
)
SELECT season, player, jersey_no, count(*) AS lines,
  list_sort(list(DISTINCT team) FILTER (WHERE team IS NOT NULL)) AS teams,
  list_sort(list(DISTINCT position)) AS positions
FROM l GROUP BY ALL HAVING count(*) >= 2"""

STANDINGS_DUPLICATE_TEAMS_SQL = """
SELECT league_code, snapshot_date, trim(team) AS team, count(DISTINCT line_id) AS line_count
FROM standings_feed WHERE team IS NOT NULL AND trim(team) <> ''
GROUP BY ALL HAVING count(DISTINCT line_id) > 1"""

STANDINGS_KEY_VIOLATIONS_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) league_code, snapshot_date, NULLIF(trim(team), '') AS team
           FROM standings_feed),
t AS (SELECT league_code, snapshot_date, team, count(*) AS n FROM l WHERE team IS NOT NULL GROUP BY ALL),
d AS (SELECT league_code, snapshot_date, count(*) FILTER (WHERE n > 1) AS duplicate_keys FROM t GROUP BY ALL),
n AS (SELECT league_code, snapshot_date, count(*) FILTER (WHERE team IS NULL) AS null_keys FROM l GROUP BY ALL),
r AS (
  SELECT n.league_code, n.snapshot_date, coalesce(d.duplicate_keys, 0) AS duplicate_keys, n.null_keys
  FROM n LEFT JOIN d USING (league_code, snapshot_date)
)
SELECT *, duplicate_keys + null_keys AS violations FROM r WHERE duplicate_keys + null_keys > 0"""

ORPHAN_TEAM_NAMES_SQL = """
WITH known AS (SELECT DISTINCT trim(team) AS team FROM standings_feed WHERE trim(team) <> ''),
c AS (
  SELECT 'home_team' AS source_column, NULLIF(trim(home_team), '') AS team, line_id FROM match_feed
  UNION ALL SELECT 'away_team', NULLIF(trim(away_team), ''), line_id FROM match_feed
  UNION ALL SELECT 'player_team', NULLIF(trim(team), ''), line_id FROM player_feed
)
SELECT source_column, team, count(DISTINCT line_id) AS line_count
FROM c WHERE team IS NULL OR team NOT IN (SELECT team FROM known)
GROUP BY ALL"""

FOREIGN_KEY_VIOLATIONS_SQL = "WITH " + TYPED_LINES_SQL + """,
known AS (SELECT DISTINCT trim(team) AS team FROM standings_feed WHERE trim(team) <> ''),
u AS (SELECT * FROM typed WHERE reject_reason IS NULL)
SELECT 'matches' AS table_name, 'fk_home_team' AS constraint_name,
  (SELECT count(DISTINCT line_id) FROM u WHERE home_team NOT IN (SELECT team FROM known)) AS violations
UNION ALL
SELECT 'matches', 'fk_away_team',
  (SELECT count(DISTINCT line_id) FROM u WHERE away_team NOT IN (SELECT team FROM known))
UNION ALL
SELECT 'players', 'fk_player_team',
  (SELECT count(DISTINCT line_id) FROM player_feed
   WHERE NULLIF(trim(team), '') IS NOT NULL AND trim(team) NOT IN (SELECT team FROM known))"""

_RANGE_BAD = " OR ".join(
    f"({integer_text_sql(c)} NOT BETWEEN 0 AND 255)" for c in
    ["pos", "played", "won", "drawn", "lost", "goals_for", "goals_against", "points"]
) + f" OR ({integer_text_sql('goal_diff')} NOT BETWEEN -32768 AND 32767)"

COLUMN_VIOLATIONS_SQL = f"""
WITH s AS (SELECT DISTINCT ON (line_id) * FROM standings_feed),
m AS (SELECT DISTINCT ON (line_id) * FROM match_feed),
p AS (SELECT DISTINCT ON (line_id) * FROM player_feed)
SELECT 'standings' AS table_name, 'team_not_null' AS constraint_name,
  (SELECT count(*) FROM s WHERE team IS NULL OR trim(team) = '') AS violations
UNION ALL SELECT 'standings', 'team_length_50', (SELECT count(*) FROM s WHERE length(trim(team)) > 50)
UNION ALL SELECT 'standings', 'numbers_range', (SELECT count(*) FROM s WHERE coalesce({_RANGE_BAD}, false))
UNION ALL SELECT 'matches', 'home_team_length_50', (SELECT count(*) FROM m WHERE length(trim(home_team)) > 50)
UNION ALL SELECT 'matches', 'away_team_length_50', (SELECT count(*) FROM m WHERE length(trim(away_team)) > 50)
UNION ALL SELECT 'players', 'player_length_100', (SELECT count(*) FROM p WHERE length(trim(player)) > 100)
UNION ALL SELECT 'players', 'position_not_null',
  (SELECT count(*) FROM p WHERE position IS NULL OR trim(position) = '')
UNION ALL SELECT 'players', 'position_length_50', (SELECT count(*) FROM p WHERE length(trim(position)) > 50)
UNION ALL SELECT 'players', 'jersey_not_negative',
  (SELECT count(*) FROM p WHERE {integer_text_sql("jersey_no")} < 0)"""

MATCH_LINES_APPEND_SQL = "WITH " + TYPED_LINES_SQL + """,
u AS (SELECT DISTINCT ON (line_id) * FROM typed WHERE reject_reason IS NULL),
f AS (SELECT max(feed_date) AS f FROM match_feed)
SELECT line_id, league_code, match_date, home_team, away_team, home_goals, away_goals, feed_date,
  'loaded' AS load_status
FROM u WHERE feed_date = (SELECT f FROM f)
  AND line_id NOT IN (SELECT line_id FROM u WHERE feed_date < (SELECT f FROM f))"""


def team_name_repair(spark: SparkSession, root: str, distance: int = 1) -> DataFrame:
    """The known team that each unknown team name most likely stands for."""
    return Q.team_name_repair(table(spark, root, "match_feed"), table(spark, root, "player_feed"),
                              table(spark, root, "standings_feed"), distance)


TEAM_NAME_REPAIR_SQL = """
WITH known AS (SELECT DISTINCT trim(team) AS team FROM standings_feed WHERE trim(team) <> ''),
uses AS (
  SELECT 'm' AS feed, line_id, trim(home_team) AS name FROM match_feed
  UNION SELECT 'm', line_id, trim(away_team) FROM match_feed
  UNION SELECT 'p', line_id, trim(team) FROM player_feed
),
unknown AS (
  SELECT name, count(*) AS lines FROM uses WHERE name <> '' AND name NOT IN (SELECT team FROM known) GROUP BY name
),
near AS (
  SELECT name, team, levenshtein(lower(name), lower(team)) AS d FROM unknown, known
  WHERE abs(length(name) - length(team)) <= 1 AND levenshtein(lower(name), lower(team)) <= 1
),
best AS (
  SELECT name, count(*) AS candidates, min(d) AS d, count(*) FILTER (WHERE d = least_d) AS n, arg_min(team, d) AS team
  FROM (SELECT *, min(d) OVER (PARTITION BY name) AS least_d FROM near) GROUP BY name
)
SELECT name AS unknown_name, lines, coalesce(candidates, 0) AS candidates, CAST(d AS INTEGER) AS distance,
  CASE WHEN n = 1 THEN team END AS suggestion
FROM unknown LEFT JOIN best USING (name)"""
