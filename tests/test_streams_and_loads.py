"""Streaming restarts, failed runs and restarts of the nightly load, and CSV reading."""

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starforge.operators import lines as L
from starforge.plans import pipeline as P
from starforge.sources import tables as T
from starforge.sources.feeds import read_feed_csv
from starforge.streaming import history as SH
from starforge.streaming import jobs
from starforge.streaming import results as SR
from tests import league
from tests.oracle import assert_same, data_root


def _split(src: str, out_dir: str, name: str, column: str, parts: int) -> list[str]:
    """Write a feed table as ``parts`` files cut on ``column`` (the delivery order)."""
    table = pq.read_table(src)
    values = sorted(set(table.column(column).to_pylist()))
    bounds = [values[(len(values) * i) // parts] for i in range(parts)] + [None]
    files = []
    for i in range(parts):
        mask = pc.greater_equal(table.column(column), bounds[i])
        if bounds[i + 1] is not None:
            mask = pc.and_(mask, pc.less(table.column(column), bounds[i + 1]))
        path = os.path.join(out_dir, f"{name}_{i:03d}.parquet")
        pq.write_table(table.filter(mask), path)
        files.append(path)
    return files


def test_result_stream_resumes_without_losing_or_doubling(spark, tmp_path):
    root = data_root("sf0.001")
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    staging = tmp_path / "later"
    staging.mkdir()
    files = _split(os.path.join(root, "match_feed.parquet"), str(staging), "match_feed",
                   "received_at", 4)
    store = SR.ResultStore(str(tmp_path / "store"))
    checkpoint = str(tmp_path / "checkpoint")
    for f in files[:2]:
        os.link(f, incoming / os.path.basename(f))
    SR.run_result_stream(spark, str(incoming), store, checkpoint, max_files_per_trigger=1)
    for f in files[2:]:
        os.link(f, incoming / os.path.basename(f))
    # A re-sent copy of the first file under a new name.
    os.link(files[0], incoming / "match_feed_resent.parquet")
    SR.run_result_stream(spark, str(incoming), store, checkpoint, max_files_per_trigger=1)
    SR.run_result_stream(spark, str(incoming), store, checkpoint)
    assert_same(SR.read_matches(spark, store), jobs.MATCH_FEED_INGEST_STREAM_SQL, root)
    assert_same(SR.read_daily_goals(spark, store), jobs.DAILY_GOALS_STREAM_SQL, root)
    quarantine = spark.read.parquet(store.quarantine).select("line_id").distinct().count()
    typed = L.match_lines_typed(spark.read.parquet(os.path.join(root, "match_feed.parquet")))
    assert quarantine == typed.filter(F.col("reject_reason").isNotNull()).count()


def test_history_stream_applies_each_snapshot_once_across_restarts(spark, tmp_path):
    root = data_root("sf0.001")
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    staging = tmp_path / "later"
    staging.mkdir()
    files = _split(os.path.join(root, "standings_feed.parquet"), str(staging), "standings_feed",
                   "received_at", 3)
    store = SH.HistoryStore(str(tmp_path / "store"))
    checkpoint = str(tmp_path / "checkpoint")
    os.link(files[0], incoming / os.path.basename(files[0]))
    SH.run_history_stream(spark, str(incoming), store, checkpoint)
    for f in files[1:]:
        os.link(f, incoming / os.path.basename(f))
    SH.run_history_stream(spark, str(incoming), store, checkpoint, max_files_per_trigger=1)
    SH.run_history_stream(spark, str(incoming), store, checkpoint)
    assert_same(store.latest_history(spark), jobs.STANDINGS_HISTORY_STREAM_SQL, root)
    snapshots = store.snapshots(spark)
    assert snapshots.count() == snapshots.select("league_code", "snapshot_date").distinct().count()


def test_any_cut_of_the_standings_feed_gives_the_same_history(spark, tmp_path):
    root = data_root("sf0.001")
    feed = spark.read.parquet(os.path.join(root, "standings_feed.parquet"))
    store = SH.HistoryStore(str(tmp_path / "store"))
    # Lines of one snapshot fall into all three batches, the newest first; the second batch comes twice.
    for epoch, part in enumerate([2, 0, 0, 1]):
        store.apply_batch(feed.filter(F.pmod(F.xxhash64("line_id"), F.lit(3)) == part), epoch)
    store.apply_batch(feed.limit(0), 4)
    assert_same(store.latest_history(spark), jobs.STANDINGS_HISTORY_STREAM_SQL, root)
    assert_same(SH.skipped_snapshots(spark, store).withColumnRenamed("skip_reason", "reason"),
                jobs.SKIPPED_SNAPSHOTS_SQL, root)


def test_a_snapshot_in_two_files_is_applied_whole_and_judged_again(spark, tmp_path):
    store = SH.HistoryStore(str(tmp_path / "store"))

    def line(line_id, day, team, points, pos):
        numbers = [pos, "1", "1", "0", "0", "2", "0", "2", points]
        values = dict(zip(SH.STANDINGS_NUMBERS, numbers)) | {"pos": pos, "points": points}
        return {"line_id": line_id, "league_code": "L", "snapshot_date": dt.date(2024, day, 1), "team": team,
                "received_at": dt.datetime(2024, day, 2), **values}

    def deliver(*lines):
        numbers = ", ".join(f"{c} string" for c in SH.STANDINGS_NUMBERS)
        store.apply_batch(spark.createDataFrame(
            list(lines), f"line_id long, league_code string, snapshot_date date, team string, received_at timestamp_ntz, {numbers}"), 0)
        return sorted((r.team, r.valid_from.month, r.points) for r in store.latest_history(spark).collect())

    assert deliver(line(1, 1, "Alder", "3", "1")) == [("Alder", 1, 3)]
    assert deliver(line(2, 1, " Birch ", "0", "2")) == [("Alder", 1, 3), ("Birch", 1, 0)]
    assert deliver(line(3, 2, "Alder", "6", "1")) == [("Alder", 1, 3), ("Alder", 2, 6), ("Birch", 1, 0)]
    # The rest of the second snapshot has a fault, so none of it counts any more.
    assert deliver(line(4, 2, "Birch", "n/a", "2")) == [("Alder", 1, 3), ("Birch", 1, 0)]
    assert [(r.snapshot_date.month, r.skip_reason) for r in SH.skipped_snapshots(spark, store).collect()] == [(2, "bad_number")]


def test_failed_run_keeps_the_last_good_warehouse_and_logs_once(spark, tmp_path):
    root = data_root("sf0.001")
    feeds = P.Feeds.from_tables(spark, root)
    wh = str(tmp_path / "warehouse")
    days = sorted(r[0] for r in feeds.matches.select("feed_date").distinct()
                  .orderBy(F.desc("feed_date")).limit(2).collect())
    first = P.daily_load_run(spark, feeds, wh, days[0])

    def stop(name):
        if name == "fact_match_results":
            raise RuntimeError("disk full")

    try:
        P.daily_load_run(spark, feeds, wh, days[1], on_table_written=stop)
        raise AssertionError("the run should have failed")
    except RuntimeError as exc:
        assert "disk full" in str(exc)
    assert T.latest_published_run(spark, wh) == first.run_folder
    log = spark.read.parquet(f"{wh}/load_log").orderBy("load_id").collect()
    assert [(r["load_id"], r["status"]) for r in log] == [(1, "SUCCESS"), (2, "FAILED")]
    assert log[1]["error_message"] == "disk full"
    outbox = spark.read.parquet(f"{wh}/alert_outbox").orderBy("load_id").collect()
    assert [r["subject"] for r in outbox] == ["DW Daily Load - SUCCESS", "DW Daily Load - FAILED"]
    done = P.resume_nightly_loads(spark, feeds, wh, days)
    assert len(done) == 1 and P.resume_nightly_loads(spark, feeds, wh, days) == []
    assert_same(P.latest_match_fact(spark, wh), P.DAILY_LOAD_SQL, root)


def test_csv_feed_is_read_as_text_and_typed_like_parquet(spark, tmp_path):
    feed = league.match_feed(spark, league.MATCHES + [("30-Feb-2022", " Alder ", "P-P", "Birch")])
    text = feed.select(*[F.col(c).cast("string") for c in feed.columns])
    path = str(tmp_path / "results_csv")
    text.coalesce(1).write.option("header", "true").csv(path)
    back = read_feed_csv(spark, path, "match_feed")
    assert all(t == "string" for _, t in back.dtypes)
    typed_back = L.match_lines_typed(back.select(
        F.col("line_id").cast("long"), F.col("feed_date").cast("date"),
        F.col("received_at").cast("timestamp_ntz"), "league_code", "match_date", "home_team",
        "result", "away_team")).orderBy("line_id").collect()
    typed = L.match_lines_typed(feed).orderBy("line_id").collect()
    assert typed_back == typed
    assert typed[-1]["reject_reason"] == "bad_date"


def test_stream_jobs_run_over_a_feed_folder(spark):
    hist = jobs.standings_history_stream(spark, data_root("sf0.001"))
    assert hist.filter(F.col("is_current")).groupBy("team").count().filter("count > 1").count() == 0


@pytest.mark.parametrize("name", ["daily_goals_stream", "match_feed_ingest_stream", "skipped_snapshots", "standings_history_stream",
                                  "live_standings_stream"])
def test_streams_read_tables_stored_as_folders_of_part_files(spark, tmp_path, name):
    root = data_root("sf0.001")
    for feed in ("match_feed", "standings_feed", "competitions"):
        stored = spark.read.parquet(os.path.join(root, f"{feed}.parquet"))
        stored.repartition(3).write.parquet(str(tmp_path / f"{feed}.parquet"))
    assert_same(getattr(jobs, name)(spark, str(tmp_path)), getattr(jobs, f"{name.upper()}_SQL"), root)


def test_incremental_history_of_a_second_load_equals_a_full_replay(spark, tmp_path):
    from starforge.operators import history as H

    root = data_root("sf0.001")
    feeds = P.Feeds.from_tables(spark, root)
    wh = str(tmp_path / "warehouse")
    latest = feeds.matches.agg(F.max("feed_date")).first()[0]
    P.daily_load_run(spark, feeds, wh, latest - dt.timedelta(days=400))
    second = P.daily_load_run(spark, feeds, wh, latest)
    stored = spark.read.parquet(f"{second.run_folder}/dim_team")
    full = H.replay_history(H.snapshot_team_rows(feeds.as_of(latest).standings))
    assert H.same_versions(stored.select(*H.HISTORY_COLUMNS), full.select(*H.HISTORY_COLUMNS))
    assert stored.count() == full.count()


def test_a_stored_run_keeps_no_typed_inputs(spark, tmp_path):
    from starforge.plans import pipeline
    from starforge.sources import tables
    from tests.oracle import data_root

    feeds = pipeline.Feeds.from_tables(spark, data_root("sf0.001"))
    run = pipeline.daily_load_run(spark, feeds, str(tmp_path), pipeline.newest_line_date(feeds)).run_folder
    assert tables.path_exists(spark, f"{run}/fact_match_results")
    assert not tables.path_exists(spark, f"{run}/stage")
