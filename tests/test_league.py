"""The invented small league end to end: matches, tables, venues and player facts."""

import datetime as dt

from pyspark.sql import functions as F

from starforge.operators import analytics as A
from starforge.operators import matches as M
from starforge.operators import history as H
from starforge.plans.warehouse import player_facts_from
from tests import league


def _team_rows(spark):
    ms = M.league_matches(league.match_feed(spark), league.competitions(spark))
    return M.team_match_rows(ms)


def test_six_matches_with_twenty_one_goals(spark):
    m = M.matches(league.match_feed(spark))
    row = m.agg(F.count("*"), F.sum(F.col("home_goals") + F.col("away_goals"))).first()
    assert tuple(row) == (6, 21)


def test_standings_recomputed_from_matches(spark):
    table = A.standings_as_of(_team_rows(spark), dt.date(2022, 7, 1))
    got = sorted(tuple(r) for r in table.select("pos", "team", *A.TOTALS).collect())
    assert got == league.STANDINGS


def test_goals_for_equal_goals_against(spark):
    row = _team_rows(spark).agg(F.sum("goals_for"), F.sum("goals_against")).first()
    assert row[0] == row[1] == 21


def test_team_without_losses_has_no_win_loss_ratio(spark):
    w = A.team_weaknesses(_team_rows(spark)).filter(F.col("team") == "Dunes").first()
    assert w["losses"] == 0 and w["win_loss_ratio"] is None


def test_average_goals_per_match(spark):
    a = A.average_goals_per_match(M.matches(league.match_feed(spark))).first()
    assert (a["matches"], a["goals"], a["goals_per_match"]) == (6, 21, 3.5)


def test_player_facts_are_not_doubled_by_a_second_position(spark):
    table = [(1, t, 3, 1, 1, 1, 3, 3, 0, 4) for t in ["Alder", "Birch", "Cedar", "Dunes"]]
    standings = league.standings_feed(spark, {dt.date(2021, 9, 1): table})
    facts = player_facts_from(league.player_feed(spark), H.snapshot_team_rows(standings))
    row = facts.agg(F.count("*"), F.sum("goals"), F.sum("appearances")).first()
    assert tuple(row) == (6, 21, 12)
    clean = {r["player"]: (r["jersey_no"], r["substitutions"], r["penalties"], r["yellow_cards"])
             for r in facts.collect() if r["team"] in ("Alder", "Birch")}
    assert clean["Ben Oda"] == (4, 0, 0, 0)
    assert clean["Cy Lund"] == (0, 1, 0, 0)


def test_top_scorer_and_position_groups(spark):
    table = [(1, t, 3, 1, 1, 1, 3, 3, 0, 4) for t in ["Alder", "Birch", "Cedar", "Dunes"]]
    standings = league.standings_feed(spark, {dt.date(2021, 9, 1): table})
    facts = player_facts_from(league.player_feed(spark), H.snapshot_team_rows(standings))
    top = A.top_scorers(facts, 1).collect()
    assert [(r["player"], r["goals"]) for r in top] == [("Cy Lund", 10)]
    by_pos = A.top_scorers_by_position(facts, 1).collect()
    assert {(r["position"], r["player"]) for r in by_pos} == {
        ("Forward", "Cy Lund"), ("Defender", "Ben Oda"), ("Midfielder", "Dee Park"),
        ("Goalkeeper", "Eli Moss")}


def test_home_and_away_rows_mirror_each_other(spark):
    rows = _team_rows(spark)
    assert rows.count() == 12
    assert rows.filter(F.col("venue") == "home").count() == 6
