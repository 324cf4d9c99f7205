"""Options of the operators: carried columns, folded matching, column conforming, error limits."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starforge.operators import history as H
from starforge.operators import lines as L
from starforge.operators import star as S
from tests import league
from tests.test_history import _alder, _initial, _source, _versions


def test_new_version_can_carry_the_previous_rows_other_columns(spark):
    src = _source(spark, _alder(league.STANDINGS, points=7, won=2))
    fresh, _ = H.merge_snapshot(_initial(spark), src, dt.date(2022, 2, 1))
    kept, _ = H.merge_snapshot(_initial(spark), src, dt.date(2022, 2, 1), carry="previous")
    assert _versions(fresh, "Alder")[-1]["won"] == 2
    assert _versions(kept, "Alder")[-1]["won"] == 1
    assert _versions(kept, "Alder")[-1]["points"] == 7


def test_folded_lookup_ignores_case_and_trailing_spaces(spark):
    dim = spark.createDataFrame([("Alder", 1), ("Birch", 2)], "team string, team_key long")
    rows = spark.createDataFrame([("ALDER ",), ("birch",), ("Elm",)], "team string")
    exact = S.lookup_keys(rows, dim, [("team", "team")], "team_key", on_missing="keep")
    assert exact.filter(F.col("team_key").isNotNull()).count() == 0
    folded = S.lookup_keys(rows, dim, [("team", "team")], "team_key", on_missing="keep",
                           fold_case=True)
    assert sorted((r["team"], r["team_key"]) for r in folded.collect()) == [
        ("ALDER ", 1), ("Elm", None), ("birch", 2)]
    with pytest.raises(S.LookupError_):
        S.lookup_keys(rows, dim, [("team", "team")], "team_key")
    assert S.lookup_keys(rows, dim, [("team", "team")], "team_key", on_missing="drop",
                         fold_case=True).count() == 2


def test_conform_columns(spark):
    df = spark.createDataFrame([("1", "x"), ("oops", "y")], "a string, b string")
    out = L.conform_columns(df, [("a", "pos", "int"), ("b", "team", "string")]).collect()
    assert [tuple(r) for r in out] == [(1, "x"), (None, "y")]
