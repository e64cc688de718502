"""In-release sync, change envelopes and the windowed replay of all runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import diff_rows
from conftest import data_dir
from marquee.operators import lifecycle
from marquee.plans import lifecycle_queries
from marquee.sources.tables import Source

STATE = ("tmdb_id bigint, title string, status string, popularity double, vote_count int, "
         "vote_average double, first_seen_at timestamp, updated_at timestamp")
SNAP = "tmdb_id bigint, title string, popularity double, vote_count int, vote_average double"
T0 = dt.datetime(2025, 1, 1)


def _state(spark, rows):
    return spark.createDataFrame(rows, STATE)


def test_sync_rules(spark):
    state = _state(spark, [
        (1, "A", "Now Playing", 1.0, 10, 5.0, T0, T0),          # moves at exactly 7 days
        (2, "B", "Holdover", 2.0, 20, 6.0, T0, T0),             # moves at exactly 21 days
        (3, "C", "Now Playing", 3.0, 30, 7.0, T0, T0),          # only the title changes
        (4, "D", "Now Playing", 4.0, 40, 8.0, T0, T0),          # leaves the snapshot
    ])
    at7 = T0 + dt.timedelta(days=7)
    snap = spark.createDataFrame([(1, "A", 1.5, 10, 5.0), (3, "C renamed", 3.0, 30, 7.0),
                                  (5, "E", 9.0, 1, 1.0)], SNAP)
    got = {r["tmdb_id"]: r for r in lifecycle.sync_snapshot(state, snap, at7).collect()}
    assert set(got) == {1, 3, 5}
    assert got[1]["status"] == "Holdover" and got[1]["updated_at"] == at7
    assert got[3]["title"] == "C" and got[3]["updated_at"] == T0
    assert got[5]["status"] == "Now Playing" and got[5]["first_seen_at"] == at7
    at21 = T0 + dt.timedelta(days=21)
    snap2 = spark.createDataFrame([(2, "B", 2.5, 20, 6.0)], SNAP)
    row = lifecycle.sync_snapshot(state, snap2, at21).collect()[0]
    assert row["status"] == "Leaving Soon"
    empty = spark.createDataFrame([], SNAP)
    assert lifecycle.sync_snapshot(state, empty, at21).count() == 0


def test_changes_envelopes(spark):
    before = _state(spark, [(1, "A", "Now Playing", 1.0, 10, 5.0, T0, T0),
                            (2, "B", "Now Playing", 2.0, 20, 6.0, T0, T0),
                            (3, "C", "Now Playing", 3.0, 30, 7.0, T0, T0)])
    after = _state(spark, [(1, "A", "Now Playing", 1.0, 10, 5.0, T0, T0),
                           (2, "B", "Holdover", 2.5, 20, 6.0, T0, T0),
                           (4, "D", "Now Playing", 4.0, 40, 8.0, T0, T0)])
    ops = {r["tmdb_id"]: r for r in lifecycle.snapshot_changes(before, after, T0).collect()}
    assert {k: v["op"] for k, v in ops.items()} == {2: "u", 3: "d", 4: "c"}
    assert ops[3]["after"] is None and ops[4]["before"] is None
    assert ops[2]["ts_ms"] == int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    initial = lifecycle.snapshot_changes(before, after, T0, initial=True).collect()
    assert sorted(r["op"] for r in initial) == ["r", "r", "r"]


def _loop_replay(spark, folder):
    """Brute force: apply each run in order with the single-run sync."""
    src = Source(spark, folder)
    landed = src("landed_responses")
    snaps = lifecycle.now_playing_snapshot(landed).cache()
    runs = lifecycle.runs_in_order(landed).orderBy("run_index").collect()
    state = src("film_lifecycle").select(*lifecycle.STATE_COLUMNS)
    changes = 0
    for run in runs:
        snap = snaps.filter(F.col("run_id") == run["run_id"])
        nxt = lifecycle.sync_snapshot(state, snap, run["run_at"])
        nxt = spark.createDataFrame(nxt.collect(), nxt.schema)
        changes += lifecycle.snapshot_changes(state, nxt, run["run_at"]).count()
        state = nxt
    return state.collect(), changes


def test_replay_equals_run_by_run_sync(spark):
    folder = data_dir("sf0.001")
    expected_state, expected_changes = _loop_replay(spark, folder)
    got = lifecycle_queries.replay_now_playing_runs(spark, folder).collect()
    assert all(r["changes"] == expected_changes for r in got)
    problems = diff_rows([tuple(r)[:-1] for r in got], expected_state)
    assert not problems, "\n".join(problems)


def test_snapshot_rounds_binary_value(spark):
    payload = ('{"page": 1, "total_pages": 1, "results": ['
               '{"id": 7, "title": "", "name": "Seven", "popularity": 2.0005, '
               '"vote_average": 2.675},'
               '{"id": 7, "title": "Other", "popularity": 1.0},'
               '{"id": 8, "popularity": 3.0}]}')
    landed = spark.createDataFrame(
        [(1, "now_playing", "r1", 1, None, None, None, T0, 200, payload)],
        "response_id bigint, endpoint string, run_id string, page int, tmdb_id bigint, "
        "imdb_id string, video_id string, fetched_at timestamp, http_status int, payload string")
    rows = {r["tmdb_id"]: r for r in lifecycle.now_playing_snapshot(landed).collect()}
    assert rows[7]["title"] == "Seven"
    assert rows[7]["popularity"] == round(2.0005, 3)
    assert rows[7]["vote_average"] == round(2.675, 1)
    assert rows[8]["title"] == "Unknown" and rows[8]["vote_count"] == 0
