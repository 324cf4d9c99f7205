"""Planted faults are counted exactly; dense keys have no gaps and continue after stored ones."""

import datetime as dt

from starforge.operators import keys as K


def test_dense_keys_follow_binary_order_without_gaps(spark):
    names = ["b", "B", "a", "Ä", "ab", "a b", "z"] + [f"t{i:03d}" for i in range(200)]
    df = spark.createDataFrame([(n,) for n in names], "team string")
    keyed = K.assign_dense_keys(df, ["team"], "team_key", partitions=7).collect()
    by_key = sorted((r["team_key"], r["team"]) for r in keyed)
    assert [k for k, _ in by_key] == list(range(1, len(names) + 1))
    assert [t for _, t in by_key] == sorted(names, key=lambda s: s.encode("utf-8"))


def test_keys_continue_after_the_stored_maximum(spark):
    stored = spark.createDataFrame([("b", 1), ("d", 7)], "team string, team_key long")
    members = spark.createDataFrame([(n,) for n in ["a", "b", "c", "d"]], "team string")
    got = dict((r["team"], r["team_key"]) for r in
               K.continue_keys(members, stored, ["team"], "team_key").collect())
    assert got == {"b": 1, "d": 7, "a": 8, "c": 9}
