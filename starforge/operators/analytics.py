"""The league's analytical questions, answered over matches and player facts.

Aggregations group by league, season and team name, so the map side combines
rows before any shuffle. Every window is partitioned by league and season (or
finer), so no window ever sorts a whole table in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.parsing import season_of

LS = ["league_code", "season"]
LST = ["league_code", "season", "team"]
TOTALS = ["played", "won", "drawn", "lost", "goals_for", "goals_against", "goal_diff", "points"]


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _standings_totals() -> list[Column]:
    return [F.count(F.lit(1)).alias("played"),
            F.count_if(F.col("points") == 3).alias("won"),
            F.count_if(F.col("points") == 1).alias("drawn"),
            F.count_if(F.col("points") == 0).alias("lost"),
            F.sum("goals_for").cast("long").alias("goals_for"),
            F.sum("goals_against").cast("long").alias("goals_against"),
            F.sum("points").cast("long").alias("points")]


def rank_table(totals: DataFrame, partition: list[str]) -> DataFrame:
    """Number teams 1, 2, ... by points, goal difference, goals for, then name."""
    w = Window.partitionBy(*partition).orderBy(
        F.desc("points"), F.desc("goal_diff"), F.desc("goals_for"), F.asc("team"))
    return totals.withColumn("pos", F.row_number().over(w))


def standings_as_of(team_rows: DataFrame, as_of: dt.date) -> DataFrame:
    """Every league table of the season holding ``as_of``, from matches before it."""
    d = F.lit(as_of)
    rows = team_rows.filter((F.col("season") == season_of(d)) & (F.col("match_date") < d))
    totals = rows.groupBy(*LST).agg(*_standings_totals()).withColumn(
        "goal_diff", F.col("goals_for") - F.col("goals_against"))
    ranked = rank_table(totals, ["league_code"])
    return ranked.select("league_code", "season", "pos", "team", *TOTALS)


def season_tables(team_rows: DataFrame) -> DataFrame:
    """Final table of every league season over all its matches."""
    totals = team_rows.groupBy(*LST).agg(*_standings_totals()).withColumn(
        "goal_diff", F.col("goals_for") - F.col("goals_against"))
    return rank_table(totals, LS).select(*LS, "pos", "team", *TOTALS)


def home_away_performance(team_rows: DataFrame) -> DataFrame:
    """Record and points per match at each venue, and the better venue."""
    aggs = []
    for v in ["home", "away"]:
        at = F.col("venue") == v
        aggs += [F.count_if(at).alias(f"{v}_played"),
                 F.count_if(at & (F.col("points") == 3)).alias(f"{v}_won"),
                 F.count_if(at & (F.col("points") == 1)).alias(f"{v}_drawn"),
                 F.count_if(at & (F.col("points") == 0)).alias(f"{v}_lost"),
                 F.coalesce(F.sum(F.when(at, F.col("points"))), F.lit(0)).cast("long")
                 .alias(f"{v}_points")]
    g = team_rows.groupBy(*LST).agg(*aggs)
    g = (g.withColumn("home_ppm", _ratio(F.col("home_points"), F.col("home_played")))
         .withColumn("away_ppm", _ratio(F.col("away_points"), F.col("away_played"))))
    better = (F.when(F.col("home_ppm").isNull() | F.col("away_ppm").isNull(), F.lit(None))
              .when(F.col("home_ppm") > F.col("away_ppm"), F.lit("home"))
              .when(F.col("home_ppm") < F.col("away_ppm"), F.lit("away"))
              .otherwise(F.lit("equal")))
    return g.select(*LST, "home_played", "home_won", "home_drawn", "home_lost", "home_points",
                    "home_ppm", "away_played", "away_won", "away_drawn", "away_lost",
                    "away_points", "away_ppm", better.alias("better_venue"))


def team_weaknesses(team_rows: DataFrame) -> DataFrame:
    """Goals conceded overall, per match and by venue; win/loss ratio; rank by conceding."""
    g = team_rows.groupBy(*LST).agg(
        F.count(F.lit(1)).alias("played"),
        F.sum("goals_against").cast("long").alias("conceded"),
        F.coalesce(F.sum(F.when(F.col("venue") == "home", F.col("goals_against"))), F.lit(0))
        .cast("long").alias("conceded_home"),
        F.coalesce(F.sum(F.when(F.col("venue") == "away", F.col("goals_against"))), F.lit(0))
        .cast("long").alias("conceded_away"),
        F.count_if(F.col("points") == 3).alias("wins"),
        F.count_if(F.col("points") == 0).alias("losses"))
    g = (g.withColumn("conceded_per_match", _ratio(F.col("conceded"), F.col("played")))
         .withColumn("win_loss_ratio", _ratio(F.col("wins"), F.col("losses"))))
    w = Window.partitionBy(*LS).orderBy(F.desc("conceded_per_match"))
    return g.select(*LST, "played", "conceded", "conceded_per_match", "conceded_home",
                    "conceded_away", "wins", "losses", "win_loss_ratio",
                    F.rank().over(w).alias("conceded_rank"))


def team_season_trend(team_rows: DataFrame, form: int = 5) -> DataFrame:
    """Match by match: number, running points and goal difference, form over ``form`` matches."""
    w = Window.partitionBy(*LST).orderBy("match_date", "opponent", "venue")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_n = w.rowsBetween(-(form - 1), Window.currentRow)
    return team_rows.select(
        *LST, F.row_number().over(w).alias("match_number"), "match_date", "opponent", "venue",
        "points",
        F.sum("points").over(upto).cast("long").alias("running_points"),
        F.sum(F.col("goals_for") - F.col("goals_against")).over(upto).cast("long")
        .alias("running_goal_diff"),
        F.sum("points").over(last_n).cast("long").alias("form_points"))


def longest_unbeaten_runs(trend: DataFrame) -> DataFrame:
    """Each team's longest run of consecutive matches without defeat, earliest on ties.

    Gaps and islands: among unbeaten rows, ``match_number`` minus the row's
    rank among unbeaten rows is constant within a run.
    """
    unbeaten = trend.filter(F.col("points") > 0)
    w = Window.partitionBy(*LST).orderBy("match_number")
    islands = unbeaten.withColumn("_sf_run", F.col("match_number") - F.row_number().over(w))
    runs = islands.groupBy(*LST, "_sf_run").agg(
        F.count(F.lit(1)).cast("int").alias("run_length"),
        F.min("match_number").alias("first_number"),
        F.min_by("match_date", "match_number").alias("run_start"),
        F.max_by("match_date", "match_number").alias("run_end"))
    best = runs.groupBy(*LST).agg(F.max_by(
        F.struct("run_length", "run_start", "run_end"),
        F.struct(F.col("run_length"), -F.col("first_number"))).alias("b"))
    return best.select(*LST, "b.run_length", "b.run_start", "b.run_end")


def clean_sheets(team_rows: DataFrame) -> DataFrame:
    """Clean sheets (overall, home, away) and matches without scoring per team season."""
    cs = F.col("goals_against") == 0
    return team_rows.groupBy(*LST).agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(cs).alias("clean_sheets"),
        F.count_if(cs & (F.col("venue") == "home")).alias("home_clean_sheets"),
        F.count_if(cs & (F.col("venue") == "away")).alias("away_clean_sheets"),
        F.count_if(F.col("goals_for") == 0).alias("failed_to_score"))


def home_away_goal_tallies(team_rows: DataFrame) -> DataFrame:
    """Goals scored at home and away per team, plus a total line per league season.

    One grouping-sets aggregation: the map side emits each row for the team
    level and the league-season level, so both come from one shuffle.
    """
    home = F.when(F.col("venue") == "home", F.col("goals_for"))
    away = F.when(F.col("venue") == "away", F.col("goals_for"))
    g = team_rows.groupingSets([["league_code", "season", "team"], ["league_code", "season"]],
                               "league_code", "season", "team").agg(
        F.coalesce(F.sum(home), F.lit(0)).cast("long").alias("home_goals"),
        F.coalesce(F.sum(away), F.lit(0)).cast("long").alias("away_goals"),
        F.sum("goals_for").cast("long").alias("total_goals"),
        F.grouping("team").alias("_sf_g"))
    return g.select(*LST, (F.col("_sf_g") == 1).alias("is_total"), "home_goals",
                    "away_goals", "total_goals")


def average_goals_per_match(match_rows: DataFrame) -> DataFrame:
    """Matches, goals and goals per match for every competition season."""
    g = match_rows.groupBy(*LS).agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("home_goals").cast("long").alias("home_goals"),
        F.sum("away_goals").cast("long").alias("away_goals"))
    g = g.withColumn("goals", F.col("home_goals") + F.col("away_goals"))
    return g.withColumn("goals_per_match", _ratio(F.col("goals"), F.col("matches")))


def biggest_wins(match_rows: DataFrame, k: int = 5) -> DataFrame:
    """Widest winning margins of each competition season, ties at the cut included."""
    m = match_rows.filter(F.col("home_goals") != F.col("away_goals")).withColumn(
        "margin", F.abs(F.col("home_goals") - F.col("away_goals"))).withColumn(
        "_sf_goals", F.col("home_goals") + F.col("away_goals"))
    w = Window.partitionBy(*LS).orderBy(F.desc("margin"), F.desc("_sf_goals"))
    ranked = m.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= k)
    return ranked.select(*LS, "match_date", "home_team", "away_team", "home_goals",
                         "away_goals", "margin", "rank")


def highest_scoring_matchups(match_rows: DataFrame, k: int = 10,
                             both_legs: bool = True) -> DataFrame:
    """Pairings with the most goals per competition season."""
    if both_legs:
        a = F.least("home_team", "away_team")
        b = F.greatest("home_team", "away_team")
    else:
        a, b = F.col("home_team"), F.col("away_team")
    key = [*LS, a.alias("team_a"), b.alias("team_b")]
    if not both_legs:
        key.append(F.col("match_date"))
    g = match_rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.col("home_goals") + F.col("away_goals")).cast("long").alias("goals"))
    w = Window.partitionBy(*LS).orderBy(F.desc("goals"))
    ranked = g.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= k)
    return ranked.select(*LS, "team_a", "team_b", "matches", "goals", "rank")


def score_distribution(match_rows: DataFrame) -> DataFrame:
    """How often each final score occurs, and its share of the league season."""
    g = match_rows.groupBy(*LS, "home_goals", "away_goals").agg(
        F.count(F.lit(1)).alias("matches"))
    total = F.sum("matches").over(Window.partitionBy(*LS))
    return g.withColumn("share", F.col("matches") / total)


def season_summary_cube(match_rows: DataFrame, competitions: DataFrame) -> DataFrame:
    """Matches and goals by country and season, with subtotals and a grand total."""
    m = match_rows.join(
        competitions.select(F.col("competition_code").alias("league_code"), "country"),
        "league_code")
    g = m.cube("country", "season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.col("home_goals") + F.col("away_goals")).cast("long").alias("goals"),
        F.grouping("country").alias("_sf_gc"), F.grouping("season").alias("_sf_gs"))
    return g.select("country", "season", (F.col("_sf_gc") == 1).alias("all_countries"),
                    (F.col("_sf_gs") == 1).alias("all_seasons"), "matches", "goals")


def head_to_head_records(match_rows: DataFrame) -> DataFrame:
    """All-time record of every pair of teams that met, across competitions."""
    a = F.least("home_team", "away_team")
    home_is_a = F.col("home_team") == F.col("team_a")
    goals_a = F.when(home_is_a, F.col("home_goals")).otherwise(F.col("away_goals"))
    goals_b = F.when(home_is_a, F.col("away_goals")).otherwise(F.col("home_goals"))
    m = (match_rows.withColumn("team_a", a)
         .withColumn("team_b", F.greatest("home_team", "away_team"))
         .withColumn("ga", goals_a).withColumn("gb", goals_b))
    return m.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("ga") > F.col("gb")).alias("wins_a"),
        F.count_if(F.col("ga") < F.col("gb")).alias("wins_b"),
        F.count_if(F.col("ga") == F.col("gb")).alias("draws"),
        F.sum("ga").cast("long").alias("goals_a"), F.sum("gb").cast("long").alias("goals_b"),
        F.min("match_date").alias("first_met"), F.max("match_date").alias("last_met"))


PLAYER_GROUP = ["league_code", "season", "player", "jersey_no", "position"]


def player_groups(facts: DataFrame) -> DataFrame:
    """Goals and appearances summed per league season, player, jersey and position."""
    return facts.groupBy(*PLAYER_GROUP).agg(
        F.sum("goals").cast("long").alias("goals"),
        F.sum("appearances").cast("long").alias("appearances"))


def top_scorers(facts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` scorers per league season; everyone tied at the cut is kept."""
    g = player_groups(facts)
    w = Window.partitionBy(*LS).orderBy(F.desc("goals"))
    r = g.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= k)
    return r.select(*PLAYER_GROUP, "goals", "rank")


def top_scorers_by_position(facts: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` scorers per league season within each position text."""
    g = player_groups(facts)
    w = Window.partitionBy(*LS, "position").orderBy(F.desc("goals"))
    r = g.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= k)
    return r.select(*LS, "position", "player", "jersey_no", "goals", "rank")


def goals_per_appearance(facts: DataFrame, min_appearances: int = 1) -> DataFrame:
    """Players ranked by goals per appearance within each league season."""
    g = player_groups(facts).filter(F.col("appearances") >= min_appearances)
    g = g.withColumn("ratio", _ratio(F.col("goals"), F.col("appearances")))
    w = Window.partitionBy(*LS).orderBy(F.desc("ratio"))
    return g.select(*PLAYER_GROUP, "goals", "appearances", "ratio",
                    F.rank().over(w).alias("rank"))


def _gpa() -> Column:
    return F.coalesce(_ratio(F.col("goals"), F.col("appearances")), F.lit(0.0))


def sale_candidates(facts: DataFrame, quantile: float = 0.25) -> DataFrame:
    """Bottom ``quantile`` of their position for both appearances and goals per appearance."""
    g = player_groups(facts).filter(F.col("appearances") >= 0).withColumn("gpa", _gpa())
    w_app = Window.partitionBy(*LS, "position").orderBy("appearances")
    w_gpa = Window.partitionBy(*LS, "position").orderBy("gpa")
    g = (g.withColumn("appearances_pct", F.percent_rank().over(w_app))
         .withColumn("gpa_pct", F.percent_rank().over(w_gpa)))
    c = g.filter((F.col("appearances_pct") <= quantile) & (F.col("gpa_pct") <= quantile))
    return c.select(*LS, "position", "player", "jersey_no", "appearances", "goals", "gpa",
                    "appearances_pct", "gpa_pct")


def player_of_the_season(facts: DataFrame, dim_team: DataFrame, k: int = 1) -> DataFrame:
    """Most goals, then goals per appearance, then the strongest team (by its latest points)."""
    pts = dim_team.select(F.col("team_name").alias("_sf_team"),
                          F.col("points").alias("_sf_points"))
    f = facts.join(pts, F.trim(facts["team"]) == pts["_sf_team"], "left")
    g = f.groupBy(*PLAYER_GROUP).agg(
        F.sum("goals").cast("long").alias("goals"),
        F.sum("appearances").cast("long").alias("appearances"),
        F.max("_sf_points").alias("team_points")).filter(F.col("appearances") >= 0).withColumn("gpa", _gpa())
    w = Window.partitionBy(*LS).orderBy(
        F.desc("goals"), F.desc("gpa"), F.desc_nulls_last("team_points"),
        F.asc("player"), F.asc("jersey_no"), F.asc("position"))
    r = g.withColumn("nominee_rank", F.row_number().over(w)).filter(F.col("nominee_rank") <= k)
    return r.select(*LS, "nominee_rank", "player", "jersey_no", "position", "goals", "gpa",
                    "team_points")


def team_player_totals(facts: DataFrame) -> DataFrame:
    """Squad lines, goals, appearances and discipline per team season (names as delivered)."""
    return facts.groupBy("league_code", "season", "team").agg(
        F.count(F.lit(1)).alias("squad_lines"),
        *[F.sum(c).cast("long").alias(c) for c in
          ["goals", "appearances", "substitutions", "yellow_cards", "red_cards"]],
        F.count_if(F.col("red_cards") > 0).alias("sent_off"))


def results_by_opponent_position(matches: DataFrame, history: DataFrame) -> DataFrame:
    """Matches and points of each team against sides above it, below it, and all others.

    A side's position on a date is that of the version opened last by then:
    versions and matches are read in date order, first by home team and then by
    away team, so no match is joined to every version.
    """
    versions = history.select("team", F.col("valid_from").alias("match_date"), F.col("pos").alias("version_pos"))
    placed = matches.select("league_code", "match_date", "home_team", "away_team",
                            F.signum(F.col("home_goals") - F.col("away_goals")).cast("int").alias("lead"))
    for side in ("home", "away"):
        by_date = (Window.partitionBy(f"{side}_team").orderBy("match_date")
                   .rangeBetween(Window.unboundedPreceding, Window.currentRow))
        placed = (placed.unionByName(versions.withColumnRenamed("team", f"{side}_team"), allowMissingColumns=True)
                  .withColumn(f"{side}_pos", F.last("version_pos", ignorenulls=True).over(by_date))
                  .filter(F.col("lead").isNotNull()).drop("version_pos"))

    def view(side: str, other: str, lead: Column) -> Column:
        return F.struct(F.col(f"{side}_team").alias("team"), F.col(f"{side}_pos").alias("own_pos"),
                        F.col(f"{other}_pos").alias("other_pos"),
                        F.when(lead > 0, 3).when(lead == 0, 1).otherwise(0).alias("points"))

    rows = placed.select("league_code", season_of("match_date").alias("season"), F.inline(F.array(
        view("home", "away", F.col("lead")), view("away", "home", -F.col("lead")))))
    grouped = rows.withColumn(
        "side", F.when(F.col("other_pos") < F.col("own_pos"), "above")
        .when(F.col("other_pos") > F.col("own_pos"), "below").otherwise("other"))
    totals = []
    for side in ("above", "below", "other"):
        here = F.col("side") == side
        played, points = F.count_if(here), F.sum(F.when(here, F.col("points")).otherwise(0))
        totals += [played.alias(f"{side}_played"), points.alias(f"{side}_points")]
        if side != "other":
            totals.append(F.try_divide(points.cast("double"), played).alias(f"{side}_ppm"))
    return grouped.groupBy("league_code", "season", "team").agg(*totals)
