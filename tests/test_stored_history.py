"""A stored history is published in one step, left alone when nothing changed, and guarded."""

import datetime as dt

import pytest

from starforge.operators.history import HistoryError
from starforge.plans.history import store_history
from starforge.sources import tables as T
from tests import league

TABLE = [(1, "Alder", 1, 1, 0, 0, 2, 0, 2, 3), (2, "Birch", 1, 0, 0, 1, 0, 2, -2, 0)]
LATER = [(1, "Birch", 2, 1, 0, 1, 10, 4, 6, 3), (2, "Alder", 2, 1, 0, 1, 3, 3, 0, 3)]


def test_store_history_writes_once_and_refuses_going_back(spark, tmp_path):
    standings = league.standings_feed(spark, {dt.date(2021, 9, 1): TABLE,
                                              dt.date(2021, 10, 1): LATER})
    store = str(tmp_path / "history")
    first, wrote = store_history(spark, standings, store, dt.date(2021, 9, 1))
    assert wrote and T.latest_published_run(spark, store) == first
    same, wrote = store_history(spark, standings, store, dt.date(2021, 9, 15))
    assert not wrote and same == first
    second, wrote = store_history(spark, standings, store, dt.date(2021, 10, 1))
    assert wrote and spark.read.parquet(f"{second}/history").count() == 4
    with pytest.raises(HistoryError):
        store_history(spark, standings, store, dt.date(2021, 9, 20))
