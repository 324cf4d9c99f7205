"""Readers: declared schemas."""

from starforge.sources.feeds import SCHEMAS, read_table
from tests.oracle import data_root


def test_feeds_are_read_with_their_declared_schema(spark):
    for name in ["match_feed", "standings_feed", "player_feed", "competitions", "load_runs"]:
        assert read_table(spark, data_root("sf0.001"), name).schema == SCHEMAS[name]
