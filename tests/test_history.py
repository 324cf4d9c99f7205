"""Type 6 history: the merge scenarios, replay equivalence and interval invariants."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge.functions.parsing import OPEN_END
from starforge.operators import history as H
from starforge.sources.feeds import STANDINGS_NUMBERS
from tests import league

START = dt.date(2021, 8, 1)
NUMS = ", ".join(f"{c} int" for c in STANDINGS_NUMBERS)
SCHEMA = f"team string, league_code string, {NUMS}"


def _source(spark, rows):
    """Rows (pos, team, played, won, drawn, lost, gf, ga, gd, points) as a snapshot source."""
    return spark.createDataFrame(
        [(t, league.LEAGUE, p, pl, w, d, lo, gf, ga, gd, pts)
         for p, t, pl, w, d, lo, gf, ga, gd, pts in rows], SCHEMA)


def _initial(spark):
    return H.initialize_history(_source(spark, league.STANDINGS), START)


def _alder(rows, points=None, won=None, pos=None):
    out = []
    for r in rows:
        r = list(r)
        if r[1] == "Alder":
            r[9] = r[9] if points is None else points
            r[3] = r[3] if won is None else won
            r[0] = r[0] if pos is None else pos
        out.append(tuple(r))
    return out


def _versions(hist, team):
    return [r.asDict() for r in hist.filter(F.col("team") == team).orderBy("valid_from").collect()]


def test_points_change_closes_and_opens(spark):
    hist, changed = H.merge_snapshot(_initial(spark), _source(
        spark, _alder(league.STANDINGS, points=7, won=2)), dt.date(2022, 2, 1))
    assert changed
    v = _versions(hist, "Alder")
    assert [(x["points"], x["won"], x["valid_from"], x["valid_to"], x["is_current"],
             x["current_points"]) for x in v] == [
        (4, 1, START, dt.date(2022, 1, 31), False, 7),
        (7, 2, dt.date(2022, 2, 1), OPEN_END, True, 7)]
    assert hist.count() == 5


def test_same_snapshot_again_changes_nothing(spark):
    hist, changed = H.merge_snapshot(_initial(spark), _source(spark, league.STANDINGS),
                                     dt.date(2022, 2, 1))
    assert not changed and hist.count() == 4


def test_only_position_opens_a_version_and_only_wins_does_not(spark):
    pos_hist, pos_changed = H.merge_snapshot(_initial(spark), _source(
        spark, _alder(league.STANDINGS, pos=1)), dt.date(2022, 2, 1))
    assert pos_changed and len(_versions(pos_hist, "Alder")) == 2
    _, won_changed = H.merge_snapshot(_initial(spark), _source(
        spark, _alder(league.STANDINGS, won=3)), dt.date(2022, 2, 1))
    assert not won_changed


def test_points_becoming_null(spark):
    rows = [r if r[1] != "Alder" else r[:9] + (None,) for r in league.STANDINGS]
    hist, changed = H.merge_snapshot(_initial(spark), _source(spark, rows), dt.date(2022, 2, 1))
    assert changed and _versions(hist, "Alder")[-1]["points"] is None
    assert _versions(hist, "Alder")[0]["current_points"] is None
    _, strict = H.merge_snapshot(_initial(spark), _source(spark, rows), dt.date(2022, 2, 1),
                                 null_safe=False)
    assert not strict


def test_new_team_and_missing_team(spark):
    rows = league.STANDINGS[1:] + [(5, "Elm", 0, 0, 0, 0, 0, 0, 0, 0)]
    hist, _ = H.merge_snapshot(_initial(spark), _source(spark, rows), dt.date(2022, 2, 1))
    assert [x["is_current"] for x in _versions(hist, "Elm")] == [True]
    assert [x["is_current"] for x in _versions(hist, "Dunes")] == [True]
    none, changed = H.merge_snapshot(_initial(spark), _source(spark, rows), dt.date(2022, 2, 1),
                                     insert_new=False)
    assert not changed and none.filter(F.col("team") == "Elm").count() == 0


def test_second_change_on_the_same_day_replaces_that_days_version(spark):
    day = dt.date(2022, 2, 1)
    once, _ = H.merge_snapshot(_initial(spark), _source(spark, _alder(league.STANDINGS, points=7)), day)
    twice, _ = H.merge_snapshot(once, _source(spark, _alder(league.STANDINGS, points=8)), day)
    v = _versions(twice, "Alder")
    assert [(x["points"], x["valid_from"], x["is_current"]) for x in v] == [
        (4, START, False), (8, day, True)]
    third, _ = H.merge_snapshot(twice, _source(spark, _alder(league.STANDINGS, points=9)),
                                dt.date(2022, 2, 2))
    v = _versions(third, "Alder")
    assert [(x["valid_from"], x["valid_to"]) for x in v] == [
        (START, dt.date(2022, 1, 31)), (day, day), (dt.date(2022, 2, 2), OPEN_END)]


def test_load_date_before_the_current_version_is_refused(spark):
    hist, _ = H.merge_snapshot(_initial(spark), _source(spark, _alder(league.STANDINGS, points=7)),
                               dt.date(2022, 2, 1))
    with pytest.raises(H.HistoryError):
        H.merge_snapshot(hist, _source(spark, league.STANDINGS), dt.date(2022, 1, 15))


def test_as_of_lookup(spark):
    hist, _ = H.merge_snapshot(_initial(spark), _source(spark, _alder(league.STANDINGS, points=7)),
                               dt.date(2022, 2, 1))
    sides = spark.createDataFrame([("Alder", dt.date(2022, 1, 31)), ("Alder", dt.date(2022, 2, 1)),
                                   ("Alder", dt.date(2021, 7, 1)), ("Nobody", dt.date(2022, 1, 1))],
                                  "team string, d date")
    got = sorted((r["d"], r["x_valid_from"], r["x_points_then"])
                 for r in H.history_as_of(sides, hist, "team", "d", "x").collect())
    assert got == [(dt.date(2021, 7, 1), dt.date(2022, 2, 1), 7),
                   (dt.date(2022, 1, 1), None, None),
                   (dt.date(2022, 1, 31), START, 4),
                   (dt.date(2022, 2, 1), dt.date(2022, 2, 1), 7)]


def test_previous_values(spark):
    hist, _ = H.merge_snapshot(_initial(spark), _source(spark, _alder(league.STANDINGS, points=7)),
                               dt.date(2022, 2, 1))
    prev = H.previous_values(hist).filter(F.col("team") == "Alder").orderBy("valid_from").collect()
    assert [(r["previous_points"], r["points_change"]) for r in prev] == [(None, None), (4, 3)]


TEAMS = ["Alder", "Birch", "Cedar"]
snapshot = st.lists(st.tuples(st.sampled_from(TEAMS), st.integers(0, 3), st.integers(1, 3)),
                    min_size=1, max_size=3, unique_by=lambda t: t[0])


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(snapshot, min_size=1, max_size=3))
def test_sequential_merges_equal_the_replay(spark, snapshots):
    days = [dt.date(2021, 9, 1) + dt.timedelta(days=30 * i) for i in range(len(snapshots))]
    rows = []
    for day, snap in zip(days, snapshots):
        for team, points, pos in snap:
            rows.append((league.LEAGUE, day, team, pos, 0, 0, 0, 0, 0, 0, 0, points))
    team_rows = spark.createDataFrame(rows, f"league_code string, snapshot_date date, team string, {NUMS}")
    replayed = H.replay_history(team_rows)
    hist = None
    for day in days:
        src = team_rows.filter(F.col("snapshot_date") == day).drop("snapshot_date")
        if hist is None:
            hist = H.initialize_history(src, day)
        else:
            hist, _ = H.merge_snapshot(hist, src, day)
    key = ["team", "valid_from"]
    a = sorted(tuple(r) for r in replayed.select(*H.HISTORY_COLUMNS).orderBy(*key).collect())
    b = sorted(tuple(r) for r in hist.select(*H.HISTORY_COLUMNS).orderBy(*key).collect())
    assert a == b
    for team in {r[0] for r in a}:
        versions = sorted((r for r in a if r[0] == team), key=lambda r: r[11])
        assert sum(1 for r in versions if r[13]) == 1
        for x, y in zip(versions, versions[1:]):
            assert x[12] == y[11] - dt.timedelta(days=1)
        assert len({(r[14], r[15]) for r in versions}) == 1


def test_both_keyed_histories_come_from_one_reading_of_the_snapshots(spark, monkeypatch):
    from starforge.plans import history
    from tests.oracle import data_root

    read, accepted = [], history.accepted_team_rows
    monkeypatch.setattr(history, "accepted_team_rows", lambda *a, **kw: read.append(kw) or accepted(*a, **kw))
    assert history.team_version_keys(spark, data_root("sf0.001")).count() > 0
    assert len(read) == 1


def test_the_default_team_is_chosen_from_the_history_that_is_shown(spark, monkeypatch):
    from starforge.plans import history
    from tests.oracle import data_root

    built, merge = [], history.scd_type6_merge
    monkeypatch.setattr(history, "scd_type6_merge", lambda *a: built.append(a) or merge(*a))
    assert history.team_history(spark, data_root("sf0.001")).count() > 0
    assert len(built) == 1
