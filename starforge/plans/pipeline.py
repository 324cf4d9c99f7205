"""The nightly load and the warehouse rebuilds.

A run never changes a table that a reader may be reading: every table of a
run goes to a new run folder under ``<warehouse>/runs/``, the folder is
marked published only after all writes succeeded, and readers take the
newest published run. The run log and the alert outbox are append-only
tables beside the runs. A failed run logs one ``FAILED`` row, writes its
alert and re-raises; the last published run stays readable.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.parsing import ntz_literal, season_of
from starforge.operators import history as H
from starforge.operators import keys as K
from starforge.operators import lines as L
from starforge.operators import matches as M
from starforge.operators import quality as Q
from starforge.operators import runs as RN
from starforge.operators import star as S
from starforge.plans.common import (
    MATCHES_SQL,
    TYPED_LINES_SQL,
    latest_feed_date,
    player_facts_sql,
    standings_sql,
    table,
)
from starforge.session import scratch_folder
from starforge.sources.feeds import STANDINGS_NUMBERS
from starforge.sources import tables as T
from starforge.sources.releases import Release, ReleaseStore

FACT_MATCH_COLUMNS = ["league_code", "season", "date_key", "match_date", "home_team",
                      "away_team", "home_goals", "away_goals"]
# Declared, because a fact without rows has no file to read its columns from.
FACT_SCHEMAS = {
    "fact_match_results": "league_code string, season string, match_date date, home_team string, away_team string, "
                          "home_goals int, away_goals int, match_key long, date_key int",
    "fact_player_season": "line_id long, league_code string, date_key int, team string, player string, "
                          "jersey_no int, position string, " + ", ".join(f"{c} int" for c in L.PLAYER_COUNTS)
                          + ", season string",
}


@dataclass
class Feeds:
    """The three delivered feeds and the competitions table."""

    matches: DataFrame
    standings: DataFrame
    players: DataFrame
    competitions: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str) -> "Feeds":
        return cls(table(spark, root, "match_feed"), table(spark, root, "standings_feed"),
                   table(spark, root, "player_feed"), table(spark, root, "competitions"))

    def as_of(self, load_date: dt.date) -> "Feeds":
        """Lines a load on ``load_date`` sees: files up to that day, standings received by then."""
        before = dt.datetime.combine(load_date + dt.timedelta(days=1), dt.time())
        return Feeds(self.matches.filter(F.col("feed_date") <= F.lit(load_date)),
                     self.standings.filter(F.col("received_at") < ntz_literal(before)),
                     self.players.filter(F.col("feed_date") <= F.lit(load_date)),
                     self.competitions)


@dataclass
class LoadResult:
    """Where a run wrote its tables, and whether it succeeded."""

    run_folder: str | None
    status: str
    tables: dict[str, str] = field(default_factory=dict)


def write_all(tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None,
              threads: int = 4) -> None:
    """Write independent tables as concurrent Spark jobs.

    Each write is its own job; submitting them from a few threads lets the
    scheduler fill idle task slots while one job waits on a narrow stage.
    The first failure is raised after all writes have stopped.
    """
    from concurrent.futures import ThreadPoolExecutor

    parts = partition_by or {}

    def one(item):
        path, df = item
        if path in parts:
            T.write_partitioned(df, path, parts[path])
        else:
            T.write_table(df, path)
        return path

    with ThreadPoolExecutor(max_workers=threads) as pool:
        futures = [pool.submit(one, item) for item in tables.items()]
        errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]


@dataclass
class Staged:
    """Typed inputs of one load, written once and read back by every later step."""

    match_lines: DataFrame
    accepted_rows: DataFrame
    standings_lines: DataFrame
    player_lines: DataFrame
    competitions: DataFrame


def stage_inputs(spark: SparkSession, feeds: Feeds, folder: str) -> Staged:
    """Parse each feed once into typed tables under ``folder``.

    Every later table of the run is derived from these stored tables, which
    also cuts the lineage: a lost executor recomputes from them, not from
    the raw feeds. Copies of match and standings lines stay; they change no
    match or snapshot, and are dropped from the rejects.
    """
    columns = ["line_id", "league_code", "season", "team", "player", "position"]
    players = L.without_copies(feeds.players.select(*columns, *L.PLAYER_INTEGERS)).select(
        *columns, *[F.coalesce(L.integer_text(c), F.lit(0)).alias(c) for c in L.PLAYER_INTEGERS])
    write_all({
        f"{folder}/match_lines": L.typed_match_lines(feeds.matches),
        f"{folder}/standings_accepted": H.snapshot_team_rows(feeds.standings),
        f"{folder}/standings_lines": feeds.standings.select(
            "line_id", "league_code", "snapshot_date",
            (F.trim("team") != "").alias("has_team")),
        f"{folder}/player_lines": players.withColumn("team_trimmed", F.trim("team")).withColumn(
            "named", L.nonblank("player") & L.nonblank("position")),
    })
    read = spark.read.parquet
    return Staged(read(f"{folder}/match_lines"), read(f"{folder}/standings_accepted"),
                  read(f"{folder}/standings_lines"), read(f"{folder}/player_lines"),
                  feeds.competitions)


def build_star(staged: Staged, previous: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Every table of one load as lazy DataFrames over the staged inputs.

    ``previous`` holds the stored dimensions of the last published run: season
    and league members are kept as stored and only new ones are added; team,
    player and position keys are kept and only new members are numbered
    after the stored maximum.
    """
    typed = staged.match_lines
    usable = typed.filter(F.col("reject_reason").isNull())
    accepted = staged.accepted_rows
    known = accepted.select("team").distinct()
    # Few names are unknown, so lines are looked up among those and not among all teams.
    strangers = (usable.select(F.explode(F.array("home_team", "away_team")).alias("team")).distinct()
                 .join(known, "team", "left_anti").transform(T.stored_once))
    marked = usable
    for side in ("home_team", "away_team"):
        marked = marked.join(strangers.select(F.col("team").alias(side), F.lit(True).alias(f"{side}_unknown")), side, "left")
    orphan = F.col("home_team_unknown").isNotNull() | F.col("away_team_unknown").isNotNull()
    y = F.year(F.add_months("match_date", -7))
    fact = (M.latest_per_match(marked.filter(~orphan)).withColumn("season", F.concat_ws("-", y.cast("string"), (y + 1).cast("string")))
            .withColumn("date_key", (y * 10000 + 801).cast("int")))
    match_rejects = L.distinct_lines(typed.filter(F.col("reject_reason").isNotNull()).select("line_id", "reject_reason").unionByName(
        marked.filter(orphan).select("line_id", F.lit("unknown_team").alias("reject_reason"))))
    snapshot = ["league_code", "snapshot_date"]
    accepted_snapshots = accepted.select(*snapshot).distinct()
    refused = (staged.standings_lines.select(*snapshot).distinct().join(accepted_snapshots, snapshot, "left_anti")
               .transform(T.stored_once).withColumn("refused", F.lit(True)))
    judged = staged.standings_lines.join(refused, snapshot, "left").select(
        "line_id", F.when(F.col("refused"), "refused_snapshot")
        .when(~F.coalesce("has_team", F.lit(False)), "no_team").alias("reject_reason"))
    refused_lines = L.distinct_lines(judged.filter("reject_reason IS NOT NULL"))

    prev = previous or {}
    history = merge_history(accepted, prev.get("dim_team"), prev.get("applied_snapshots"))
    known_lt = accepted.select("league_code", F.col("team").alias("team_trimmed")).distinct()
    named = staged.player_lines.filter(F.col("named"))
    pair = ["league_code", "team_trimmed"]
    outside = named.select(*pair).distinct().join(known_lt, pair, "left_anti").transform(T.stored_once).alias("o")
    unknown = F.col("n.league_code").eqNullSafe(F.col("o.league_code")) & F.col("n.team_trimmed").eqNullSafe(F.col("o.team_trimmed"))
    player_lines = named.alias("n").join(outside, unknown, "left_anti")
    player_rejects = staged.player_lines.filter(~F.col("named")).select(
        "line_id", F.lit("blank_name_or_position").alias("reject_reason")).unionByName(
        named.alias("n").join(outside, unknown, "left_semi").select("line_id", F.lit("unknown_team").alias("reject_reason")))

    dim_team = K.continue_keys(known, prev.get("dim_team_keys"), ["team"], "team_key")
    players = player_lines.select(F.col("player").alias("player_name"), "jersey_no",
                                  F.col("position").alias("full_position_text"))
    dim_player = K.continue_keys(players, prev.get("dim_player"),
                                 ["player_name", "jersey_no", "full_position_text"], "player_key")
    dim_position = K.continue_keys(player_lines.select(
        F.col("position").alias("position_name")), prev.get("dim_position"),
        ["position_name"], "position_key").withColumn(
        "position_group", F.lit(None).cast("string"))
    dim_date = S.dim_season(usable)
    dim_league = S.dim_league(usable, staged.competitions)
    if "dim_date" in prev:
        dim_date = prev["dim_date"].unionByName(dim_date.join(
            prev["dim_date"].select("date_key"), "date_key", "left_anti"))
        dim_league = prev["dim_league"].unionByName(dim_league.join(
            prev["dim_league"].select("league_code", "season_name"),
            ["league_code", "season_name"], "left_anti"))
    return {
        "dim_date": dim_date,
        "dim_league": dim_league,
        "dim_team_keys": dim_team,
        "dim_team": history,
        "dim_player": dim_player,
        "dim_position": dim_position,
        "fact_match_results": fact.select(*FACT_MATCH_COLUMNS, F.col("line_id").alias("match_key")),
        "fact_player_season": S.player_fact_rows(player_lines),
        "applied_snapshots": accepted_snapshots,
        "rejects": match_rejects.withColumn("feed", F.lit("match_feed"))
        .unionByName(refused_lines.withColumn("feed", F.lit("standings_feed")))
        .unionByName(player_rejects.withColumn("feed", F.lit("player_feed"))).select("line_id", "feed", "reject_reason"),
    }


def merge_history(accepted: DataFrame, stored: DataFrame | None,
                  stored_snapshots: DataFrame | None) -> DataFrame:
    """The team history after this load's accepted snapshots.

    With a stored history, only snapshots not applied before are merged: the
    stored versions stand for every earlier snapshot, so one window pass over
    versions plus new rows gives the same history as a full replay. A new
    snapshot dated on or before the latest applied one of its league (a late
    arrival) would have to be slotted between stored versions, so then the
    whole history is replayed from the accepted snapshots.
    """
    if stored is None or stored_snapshots is None:
        return H.replay_history(accepted)
    snaps = accepted.select("league_code", "snapshot_date").distinct()
    new = snaps.join(stored_snapshots, ["league_code", "snapshot_date"], "left_anti")
    latest = stored_snapshots.groupBy("league_code").agg(F.max("snapshot_date").alias("_sf_last"))
    late = new.join(latest, "league_code").filter(F.col("snapshot_date") <= F.col("_sf_last"))
    gone = stored_snapshots.join(snaps, ["league_code", "snapshot_date"], "left_anti")
    if not late.isEmpty() or not gone.isEmpty():
        return H.replay_history(accepted)
    rows = accepted.join(new, ["league_code", "snapshot_date"], "left_semi")
    versions = stored.select("league_code", F.col("valid_from").alias("snapshot_date"), "team",
                             *STANDINGS_NUMBERS)
    return H.replay_history(versions.unionByName(rows))


def read_fact(spark: SparkSession, run_folder: str, name: str) -> DataFrame:
    """A fact table of a run, with its declared columns."""
    return spark.read.schema(FACT_SCHEMAS[name]).parquet(f"{run_folder}/{name}")


def check_fact_keys(spark: SparkSession, folder: str) -> None:
    """Every fact key must have its dimension member before the run is published."""
    fm = read_fact(spark, folder, "fact_match_results")
    fp = read_fact(spark, folder, "fact_player_season")
    teams = spark.read.parquet(f"{folder}/dim_team_keys").select("team")
    uses = [("matches", "fk_home_team", fm, F.col("home_team")), ("matches", "fk_away_team", fm, F.col("away_team")),
            ("players", "fk_player_team", fp, F.trim("team"))]
    counts = [rows.groupBy(team.alias("team")).agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(name).alias("table_name"), F.lit(rule).alias("constraint_name"), "team", "violations")
        for name, rule, rows, team in uses]
    missing = counts[0].unionByName(counts[1]).unionByName(counts[2]).join(teams, "team", "left_anti")
    Q.fail_on_violations(missing.groupBy("table_name", "constraint_name").agg(F.sum("violations").alias("violations")),
                         "fact keys without a dimension member")


def _read_previous(spark: SparkSession, run: str | None) -> dict[str, DataFrame] | None:
    if run is None:
        return None
    names = ["dim_date", "dim_league", "dim_team_keys", "dim_team", "dim_player", "dim_position",
             "applied_snapshots"]
    return {n: spark.read.parquet(f"{run}/{n}") for n in names
            if T.path_exists(spark, f"{run}/{n}")}


def daily_load_run(spark: SparkSession, feeds: Feeds, warehouse_root: str, load_date: dt.date,
                   warehouse: str = "starforge", clock=None, on_table_written=None) -> LoadResult:
    """One nightly run over ``feeds`` as of ``load_date``; logs, alerts and publishes.

    The typed inputs are dropped at the end, so that stored runs hold tables only.
    ``clock`` returns the current time (injected so tests control it);
    ``on_table_written`` is called with each table name once it is written,
    for progress reporting.
    """
    now = clock or (lambda: dt.datetime.now())
    start = now()
    run_folder = f"{warehouse_root}/runs/{T.new_run_id()}"
    stage = f"{run_folder}/stage"
    log_path = f"{warehouse_root}/load_log"
    outbox = f"{warehouse_root}/alert_outbox"
    from starforge.plans.runs import append_run

    try:
        previous = _read_previous(spark, T.latest_published_run(spark, warehouse_root))
        staged = stage_inputs(spark, feeds.as_of(load_date), stage)
        tables = build_star(staged, previous)
        dims = {n: df for n, df in tables.items() if not n.startswith("fact_")}
        facts = {n: df for n, df in tables.items() if n.startswith("fact_")}
        for group in (dims, facts):
            write_all({f"{run_folder}/{n}": df for n, df in group.items()},
                      {f"{run_folder}/fact_match_results": ["date_key"],
                       f"{run_folder}/fact_player_season": ["season"]})
            if on_table_written is not None:
                for name in group:
                    on_table_written(name)
        T.write_table(spark.createDataFrame([(load_date,)], "load_date date"),
                      f"{run_folder}/run_info")
        check_fact_keys(spark, run_folder)
        T.publish_run(spark, run_folder)
    except Exception as exc:
        row = append_run(spark, log_path, warehouse, start, now(), "FAILED", str(exc))
        try:
            T.append_table(RN.load_alerts(row), outbox)
        finally:
            raise
    finally:
        T.remove_folder(spark, stage)
    row = append_run(spark, log_path, warehouse, start, now(), "SUCCESS", None)
    T.append_table(RN.load_alerts(row), outbox)
    return LoadResult(run_folder, "SUCCESS", {n: f"{run_folder}/{n}" for n in tables})


def published_load_dates(spark: SparkSession, warehouse_root: str) -> set[dt.date]:
    """Load dates of every published run of a warehouse."""
    from starforge.sources.tables import PUBLISHED_MARKER, list_children, path_exists

    done: set[dt.date] = set()
    for name in list_children(spark, f"{warehouse_root}/runs"):
        folder = f"{warehouse_root}/runs/{name}"
        if path_exists(spark, f"{folder}/{PUBLISHED_MARKER}"):
            done.update(r[0] for r in spark.read.parquet(f"{folder}/run_info").collect())
    return done


def resume_nightly_loads(spark: SparkSession, feeds: Feeds, warehouse_root: str,
                         days: list[dt.date], warehouse: str = "starforge") -> list[LoadResult]:
    """Apply each feed day not yet published, once and in date order.

    After a run stopped midway its folder was never published, so readers
    still see the last good run; the day is simply run again. Days already
    published are skipped, so calling this twice applies nothing twice. So
    are days before the newest published one: its load has read their files,
    and publishing them now would take readers back.
    """
    done = published_load_dates(spark, warehouse_root)
    results = []
    for d in sorted(set(days)):
        if done and d <= max(done):
            continue
        results.append(daily_load_run(spark, feeds, warehouse_root, d, warehouse))
    return results


def latest_match_fact(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """The match fact of the newest published run."""
    run = T.latest_published_run(spark, warehouse_root)
    if run is None:
        raise FileNotFoundError(f"no published run under {warehouse_root}")
    return read_match_fact(spark, run)


def read_match_fact(spark: SparkSession, run_folder: str) -> DataFrame:
    """The match fact of a published run, in its published column order."""
    f = read_fact(spark, run_folder, "fact_match_results")
    return f.select(*[F.col(c).cast("int") if c == "date_key" else F.col(c)
                      for c in FACT_MATCH_COLUMNS])


def daily_load(spark: SparkSession, root: str, load_date: dt.date | None = None) -> DataFrame:
    """Run the nightly load into a new warehouse and return its match fact."""
    d = load_date or latest_feed_date(spark, root)
    wh = scratch_folder(spark, "warehouse")
    result = daily_load_run(spark, Feeds.from_tables(spark, root), wh, d)
    return read_match_fact(spark, result.run_folder)


def preview_facts(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` match fact rows of the nightly load in a fixed order."""
    from pyspark.sql import Window

    fact = daily_load(spark, root)
    w = Window.orderBy("match_date", "league_code", "home_team", "away_team")
    top = fact.orderBy("match_date", "league_code", "home_team", "away_team").limit(n)
    return top.select(F.row_number().over(w).cast("int").alias("row_number"), *FACT_MATCH_COLUMNS)


def newest_line_date(feeds: Feeds) -> dt.date:
    """The first day on which a load sees every delivered line."""
    days = [feeds.matches.agg(F.max("feed_date")), feeds.players.agg(F.max("feed_date")),
            feeds.standings.agg(F.max("received_at").cast("date"))]
    return max(d for d in (df.first()[0] for df in days) if d is not None)


def warehouse_reload(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild dimensions and facts over a stored warehouse; return the player fact.

    A first load a year before the latest file day stores keys; the reload
    then keeps those keys and numbers only new members after the stored
    maximum, checks every fact key and publishes a new run.
    """
    feeds = Feeds.from_tables(spark, root)
    latest = latest_feed_date(spark, root)
    wh = scratch_folder(spark, "warehouse")
    daily_load_run(spark, feeds, wh, latest - dt.timedelta(days=365))
    result = daily_load_run(spark, feeds, wh, newest_line_date(feeds))
    f = read_fact(spark, result.run_folder, "fact_player_season")
    return f.select("line_id", "league_code", "season", F.col("date_key").cast("int"), "team",
                    "player", "jersey_no", "position", *L.PLAYER_COUNTS)


def source_tables_build(spark: SparkSession, root: str) -> DataFrame:
    """Typed standings, match and player sources, written only after their checks are stored.

    Duplicate standings keys and orphan team names are reported, not used to
    drop rows. Returns the typed match source.
    """
    feeds = Feeds.from_tables(spark, root)
    folder = scratch_folder(spark, "sources")
    T.write_table(Q.standings_duplicate_teams(feeds.standings), f"{folder}/report_duplicate_keys")
    T.write_table(Q.orphan_team_names(feeds.matches, feeds.players, feeds.standings),
                  f"{folder}/report_orphan_teams")
    # One row for each team of a snapshot, from its last line; lines without a team have no key.
    named = L.standings_lines_typed(feeds.standings).filter("team IS NOT NULL")
    values = F.struct("line_id", "received_at", *STANDINGS_NUMBERS)
    standings = named.groupBy("league_code", "snapshot_date", "team").agg(F.max_by(values, "line_id").alias("line"))
    T.write_table(standings.select("league_code", "snapshot_date", "team", "line.*"), f"{folder}/standings")
    players = L.clean_integers(L.distinct_lines(feeds.players), L.PLAYER_INTEGERS).select(
        F.col("line_id").alias("player_id"), *[c for c in feeds.players.columns if c != "line_id"])
    T.write_table(players, f"{folder}/players")
    matches = M.latest_per_match(L.usable_match_lines(feeds.matches)).select(
        F.col("line_id").alias("match_id"), *M.MATCH_KEY, "home_goals", "away_goals")
    T.write_table(matches, f"{folder}/matches")
    return spark.read.parquet(f"{folder}/matches").select(
        "match_id", "league_code", "match_date", "home_team", "away_team", "home_goals",
        "away_goals")


#: The stored match table, by season: each match with the line that gave its score.
MATCH_TABLE = ("season string, league_code string, match_date date, home_team string, away_team string, home_goals int, "
               "away_goals int, line_id long, received_at timestamp_ntz")


def _match_table(usable: DataFrame) -> DataFrame:
    return M.latest_per_match(usable).withColumn("season", season_of("match_date"))


def refresh_season(store: ReleaseStore, usable: DataFrame, season: str) -> Release:
    """Replace one season of the match table by the matches of ``usable`` lines in it.

    Only that season is written. Readers that began earlier finish on the old
    one, and a season without matches leaves the table.
    """
    stored = store.latest()
    fresh = store.write("matches", _match_table(usable).filter(F.col("season") == season), F.col("season"))
    return store.publish(stored.changed({"matches": {season: None, **fresh}}))


def season_refresh(spark: SparkSession, root: str, season: str | None = None,
                   cutoff: dt.date | None = None, previous_cutoff: dt.date | None = None) -> DataFrame:
    """The match table after one of its seasons was computed anew.

    Defaults: the latest file day as the new cut-off, 28 days earlier as the
    previous one, and the season of the latest match as the one refreshed.
    """
    usable = L.usable_match_lines(table(spark, root, "match_feed"))
    f = cutoff or latest_feed_date(spark, root)
    p = previous_cutoff or (f - dt.timedelta(days=28))
    new = usable.filter(F.col("feed_date") <= F.lit(f))
    season = season or new.agg(F.max(season_of("match_date"))).first()[0]
    store = ReleaseStore(spark, scratch_folder(spark, "match-table"))
    old = store.write("matches", _match_table(usable.filter(F.col("feed_date") <= F.lit(p))), F.col("season"))
    store.publish(store.latest().changed({"matches": old}))
    release = refresh_season(store, new, season)
    return store.read(release, "matches", MATCH_TABLE).select("season", *M.MATCH_KEY, "home_goals", "away_goals")


def merge_day(store: ReleaseStore, day_lines: DataFrame) -> DataFrame:
    """Merge one day's usable lines into the stored match table; return inserted and updated matches.

    The stored table keeps each match's winning line (received_at, line_id),
    so a line arriving after a newer one never overwrites it and merging the
    same day twice changes nothing. Only the seasons of the day's matches are
    written, and published together.
    """
    stored, day = store.latest(), _match_table(day_lines)
    seasons = {r[0] for r in day.select("season").distinct().collect()}
    old = store.read(stored, "matches", MATCH_TABLE, lambda season: season in seasons)
    columns = [*M.MATCH_KEY, "home_goals", "away_goals", "line_id", "received_at"]
    merged = _match_table(old.select(*columns).unionByName(day.select(*columns)))
    release = store.publish(stored.changed({"matches": store.write("matches", merged, F.col("season"))}))

    score = F.struct("home_goals", "away_goals")
    now = store.read(release, "matches", MATCH_TABLE, lambda season: season in seasons)
    touched = now.join(day.select(*M.MATCH_KEY), M.MATCH_KEY, "left_semi").withColumn("is", score)
    action = F.when(F.col("was").isNull(), "insert").when(F.col("was") != F.col("is"), "update")
    return (touched.join(old.select(*M.MATCH_KEY, score.alias("was")), M.MATCH_KEY, "left")
            .select(*M.MATCH_KEY, "home_goals", "away_goals", action.alias("action")).filter("action IS NOT NULL"))


def match_upsert_by_day(spark: SparkSession, root: str, feed_date: dt.date | None = None) -> DataFrame:
    """Merge one file day into the stored match table; return inserted and updated matches."""
    f = feed_date or latest_feed_date(spark, root)
    usable = L.usable_match_lines(table(spark, root, "match_feed"))
    store = ReleaseStore(spark, scratch_folder(spark, "match-store"))
    before = store.write("matches", _match_table(usable.filter(F.col("feed_date") < F.lit(f))), F.col("season"))
    store.publish(store.latest().changed({"matches": before}))
    return merge_day(store, usable.filter(F.col("feed_date") == F.lit(f)))


# DuckDB statements computing the same results, used by the tests.

_LOAD_STANDINGS = standings_sql(
    "received_at < (SELECT max(feed_date) FROM match_feed) + INTERVAL 1 DAY")

DAILY_LOAD_SQL = "WITH " + MATCHES_SQL + "," + _LOAD_STANDINGS + """
SELECT league_code, season, date_key, match_date, home_team, away_team, home_goals, away_goals
FROM matches
WHERE home_team IN (SELECT team FROM accepted_rows) AND away_team IN (SELECT team FROM accepted_rows)"""

PREVIEW_FACTS_SQL = "WITH d AS (" + DAILY_LOAD_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY match_date, league_code COLLATE "C", home_team COLLATE "C",
                                      away_team COLLATE "C") AS INTEGER) AS row_number, *
FROM d ORDER BY row_number LIMIT 5"""

SOURCE_TABLES_BUILD_SQL = "WITH " + MATCHES_SQL + """
SELECT line_id AS match_id, league_code, match_date, home_team, away_team, home_goals, away_goals
FROM matches"""

_SEASON = ("CAST(year(match_date - INTERVAL 7 MONTH) AS VARCHAR) || '-' || "
           "CAST(year(match_date - INTERVAL 7 MONTH) + 1 AS VARCHAR)")

SEASON_REFRESH_SQL = "WITH " + MATCHES_SQL.replace("usable AS (SELECT * FROM typed WHERE reject_reason IS NULL)", "usable AS (SELECT * FROM typed WHERE reject_reason IS NULL), cut AS (SELECT max(feed_date) AS f FROM match_feed)") + """,
m_at AS (
  SELECT league_code, match_date, home_team, away_team, cutoff,
    arg_max(home_goals, (received_at, line_id)) AS home_goals,
    arg_max(away_goals, (received_at, line_id)) AS away_goals
  FROM (SELECT u.*, 'new' AS cutoff FROM usable u WHERE feed_date <= (SELECT f FROM cut)
        UNION ALL
        SELECT u.*, 'old' FROM usable u WHERE feed_date <= (SELECT f FROM cut) - INTERVAL 28 DAY)
  GROUP BY ALL
),
s AS (SELECT *, """ + _SEASON + """ AS season FROM m_at),
x AS (SELECT max(season) AS x FROM s WHERE cutoff = 'new')
SELECT season, league_code, match_date, home_team, away_team, home_goals, away_goals
FROM s WHERE (season = (SELECT x FROM x) AND cutoff = 'new')
   OR (season <> (SELECT x FROM x) AND cutoff = 'old')"""

MATCH_UPSERT_BY_DAY_SQL = "WITH " + TYPED_LINES_SQL + """,
u AS (SELECT * FROM typed WHERE reject_reason IS NULL),
f AS (SELECT max(feed_date) AS f FROM match_feed),
old AS (
  SELECT league_code, match_date, home_team, away_team,
    arg_max(home_goals, (received_at, line_id)) AS home_goals,
    arg_max(away_goals, (received_at, line_id)) AS away_goals
  FROM u WHERE feed_date < (SELECT f FROM f) GROUP BY ALL
),
new AS (
  SELECT league_code, match_date, home_team, away_team,
    arg_max(home_goals, (received_at, line_id)) AS home_goals,
    arg_max(away_goals, (received_at, line_id)) AS away_goals
  FROM u WHERE feed_date <= (SELECT f FROM f) GROUP BY ALL
),
touched AS (SELECT DISTINCT league_code, match_date, home_team, away_team FROM u
            WHERE feed_date = (SELECT f FROM f))
SELECT n.league_code, n.match_date, n.home_team, n.away_team, n.home_goals, n.away_goals,
  CASE WHEN o.league_code IS NULL THEN 'insert' ELSE 'update' END AS action
FROM touched t JOIN new n USING (league_code, match_date, home_team, away_team)
LEFT JOIN old o USING (league_code, match_date, home_team, away_team)
WHERE o.league_code IS NULL OR o.home_goals <> n.home_goals OR o.away_goals <> n.away_goals"""

WAREHOUSE_RELOAD_SQL = "WITH " + MATCHES_SQL + "," + standings_sql() + "," + player_facts_sql() + """
SELECT line_id, league_code, season, date_key, team, player, jersey_no, position, appearances,
  substitutions, goals, penalties, yellow_cards, red_cards
FROM facts"""
