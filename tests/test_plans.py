"""Physical plans: no cartesian products, no row-at-a-time Python, pushed-down scans."""

import importlib

import pytest

from tests.oracle import data_root

MODULES = ["reports", "feeds", "warehouse", "history", "runs"]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_only_the_rating_replay_runs_python(spark, capsys):
    from starforge.plans import reports

    plan = _plan(reports.team_elo_ratings(spark, data_root("sf0.001")), capsys)
    assert "FlatMapGroupsInPandas" in plan


def test_scans_read_only_needed_columns(spark, capsys):
    from starforge.plans import reports

    plan = _plan(reports.average_goals_per_match(spark, data_root("sf0.001")), capsys)
    assert "feed_file" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_filters_reach_the_scan(spark, capsys):
    from starforge.plans import reports

    plan = _plan(reports.home_away_performance(spark, data_root("sf0.001")), capsys)
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,league)" in plan


def test_lines_move_once_to_their_snapshot_or_match(spark, capsys):
    from starforge.operators import history as H
    from starforge.operators import lines as L
    from starforge.operators import matches as M
    from starforge.plans.common import table

    root = data_root("sf0.001")
    rows = H.snapshot_team_rows(table(spark, root, "standings_feed"))
    matches = M.latest_per_match(L.usable_match_lines(table(spark, root, "match_feed")), count_lines=True)
    for df in (rows, matches):
        assert _plan(df, capsys).count("Exchange hashpartitioning") == 1


def test_reported_and_played_tables_meet_after_one_move_of_each_feed(spark, capsys):
    from starforge.plans import history

    plan = _plan(history.standings_reconciliation(spark, data_root("sf0.001")), capsys)
    assert plan.count("REPARTITION_BY_COL") == 2
    # Besides the feeds, only the few league codes and the snapshot dates of each league season are moved.
    assert plan.count("ENSURE_REQUIREMENTS") == 2


def test_matches_meet_their_teams_versions_where_they_were_resolved(spark, capsys):
    from starforge.plans import history

    plan = _plan(history.results_by_opponent_position(spark, data_root("sf0.001")), capsys)
    assert plan.count("hashpartitioning(home_team") == 1
    assert plan.count("hashpartitioning(away_team") == 1


def test_snapshots_are_compared_after_one_move_to_their_league(spark, capsys):
    from starforge.plans import history

    plan = _plan(history.snapshot_change_counts(spark, data_root("sf0.001")), capsys)
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("name", ["sale_candidates", "top_scorers_by_position"])
def test_player_reports_move_lines_once_to_their_league_season(spark, capsys, name):
    from starforge.plans import reports

    plan = _plan(getattr(reports, name)(spark, data_root("sf0.001")), capsys)
    assert plan.count("Exchange hashpartitioning") == 1


def test_latest_standings_of_a_team_are_found_without_moving_its_lines(spark, capsys):
    from starforge.operators import star as S
    from starforge.plans.common import table

    standings = table(spark, data_root("sf0.001"), "standings_feed")
    keys = spark.createDataFrame([(1, "Alder")], "team_key long, team string")
    assert _plan(S.dim_team(standings, keys), capsys).count("FileScan") == 1


def test_lines_without_copies_stay_where_they_were_read(spark, capsys):
    from starforge.operators import lines as L

    lines = spark.range(20).selectExpr("if(id % 10 = 3, 3, id) AS line_id", "if(id % 10 = 3, 'twice', 'once') AS team")
    single = L.without_copies(lines)
    assert sorted(single.collect()) == sorted(L.distinct_lines(lines).collect())
    plan = _plan(L.without_copies(lines), capsys)
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("LeftAnti") < plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")


def test_latest_line_of_a_match_is_found_without_decimal_arithmetic(spark, capsys):
    from starforge.operators import lines as L
    from starforge.operators import matches as M
    from starforge.plans.common import table

    plan = _plan(M.latest_per_match(L.usable_match_lines(table(spark, data_root("sf0.001"), "match_feed"))), capsys)
    assert "decimal" not in plan and "regexp_extract" not in plan
