"""End-to-end jobs: results, and reruns that leave every table unchanged."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import diff_rows
from conftest import data_dir
from marquee.operators import lifecycle
from marquee.plans import jobs
from marquee.plans.warehouse import Warehouse, health_counts, rebuild_models
from marquee.sources.tables import Source

TODAY = "2026-01-20"


def test_catalog_refresh_is_repeatable(spark, scratch):
    folder = data_dir("sf0.001")
    src = Source(spark, folder)
    landed = src("landed_responses")
    at = dt.datetime(2026, 1, 15)
    wh = Warehouse(spark, os.path.join(scratch, "wh"), seed_dir=folder)
    health, checks, fresh = jobs.refresh_catalog(wh, landed, at, "b1", TODAY)
    assert {r["status"] for r in health.collect()} == {"ok"}
    assert checks.count() == 39 and fresh.count() == 6
    first = {name: wh.bronze(name).collect() for name in
             ("raw_tmdb_movies", "raw_omdb_enrichment", "raw_youtube_trailer_stats")}
    gold_first = wh.gold("mart_roi_by_decade").collect()
    jobs.refresh_catalog(wh, landed, at, "b1", TODAY)
    for name, rows in first.items():
        assert not diff_rows(wh.bronze(name).collect(), rows), name
    assert not diff_rows(wh.gold("mart_roi_by_decade").collect(), gold_first)
    movies = wh.bronze("raw_tmdb_movies")
    decoded_ids = {r["tmdb_id"] for r in movies.filter(F.col("_batch_id") == "b1").collect()}
    assert decoded_ids and all(
        movies.filter(F.col("tmdb_id") == i).filter(F.col("_batch_id") != "b1").count() == 0
        for i in list(decoded_ids)[:5])


def test_buzz_refresh_lands_each_record_once(spark, scratch):
    folder = data_dir("sf0.001")
    src = Source(spark, folder)
    at = dt.datetime(2026, 2, 1)
    wh = Warehouse(spark, os.path.join(scratch, "wh"), seed_dir=folder)
    args = (src("landed_responses"), src("stream_records"), src("sentiment_lexicon"), at, at,
            TODAY)
    mart = jobs.refresh_buzz(wh, *args, run_tag="r1").collect()
    events = wh.bronze("raw_buzz_events").count()
    scores = wh.bronze("raw_buzz_sentiment").count()
    assert events > src("raw_buzz_events").count()
    unscored = (wh.bronze("raw_buzz_events").filter(F.col("text").isNotNull())
                .select("event_id").distinct()
                .join(wh.bronze("raw_buzz_sentiment"), "event_id", "left_anti").count())
    assert unscored == 0
    again = jobs.refresh_buzz(wh, *args, run_tag="r1").collect()
    assert wh.bronze("raw_buzz_events").count() == events
    assert wh.bronze("raw_buzz_sentiment").count() == scores
    assert not diff_rows(mart, again)


def test_lifecycle_refresh_shows_synced_films(spark, scratch):
    folder = data_dir("sf0.001")
    src = Source(spark, folder)
    now = dt.datetime(2026, 3, 1)
    wh = Warehouse(spark, os.path.join(scratch, "wh"), seed_dir=folder)
    current = {r["tmdb_id"]: r for r in jobs.refresh_lifecycle(
        wh, src("landed_responses"), src("stream_records"), now, now, TODAY, "r1").collect()}
    synced = lifecycle.sync_latest_run(src("film_lifecycle"), src("landed_responses"), now)
    changed = lifecycle.snapshot_changes(src("film_lifecycle"), synced, now)
    for r in changed.collect():
        if r["op"] == "d":
            assert r["tmdb_id"] not in current
        else:
            got = current[r["tmdb_id"]]
            assert (got["status"], got["popularity"], got["last_change_ts"]) == (
                r["after"]["status"], r["after"]["popularity"], now)
    state = wh.state("film_lifecycle").collect()
    assert not diff_rows(state, synced.collect())
    rows = wh.bronze("raw_cdc_film_lifecycle").count()
    jobs.refresh_lifecycle(wh, src("landed_responses"), src("stream_records"), now, now, TODAY,
                           "r1")
    assert wh.bronze("raw_cdc_film_lifecycle").count() == rows


def _stop_at(monkeypatch, owner, name, after):
    """Makes ``owner.name`` fail, before or after doing its work, until undone."""
    real = getattr(owner, name)

    def stopped(*args, **kwargs):
        if after:
            real(*args, **kwargs)
        raise KeyboardInterrupt(name)

    monkeypatch.setattr(owner, name, stopped)


def _rows(table):
    return table.drop("ingested_at", "kafka_offset", "kafka_partition", "change_id").collect()


def test_stopped_refreshes_lose_and_repeat_nothing(spark, scratch, monkeypatch):
    """Each job stops between two steps and starts again on a later day."""
    import pytest

    folder = data_dir("sf0.001")
    src = Source(spark, folder)
    at, later = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)

    def lifecycle_job(wh, clock):
        jobs.refresh_lifecycle(wh, src("landed_responses"), src("stream_records"), at, clock,
                               TODAY, "r1")

    def buzz_job(wh, clock):
        jobs.refresh_buzz(wh, src("landed_responses"), src("stream_records"),
                          src("sentiment_lexicon"), clock, at, TODAY, "r1")

    for job, table, stops in (
            (lifecycle_job, "raw_cdc_film_lifecycle",
             [(jobs.transport, "publish", True), (Warehouse, "replace_state", True),
              (jobs.landing, "land_change_stream", True)]),
            (buzz_job, "raw_buzz_events",
             [(jobs.transport, "seed_topic", True), (jobs.transport, "publish", True)])):
        whole = Warehouse(spark, os.path.join(scratch, f"{table}-whole"), seed_dir=folder)
        job(whole, at)
        expected = _rows(whole.bronze(table))
        for number, (owner, name, after) in enumerate(stops):
            wh = Warehouse(spark, os.path.join(scratch, f"{table}-{number}"), seed_dir=folder)
            with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
                _stop_at(patch, owner, name, after)
                job(wh, at)
            job(wh, later)
            assert not diff_rows(_rows(wh.bronze(table)), expected), name
        assert whole.gold("mart_buzz_vs_critics" if job is buzz_job else
                          "mart_film_lifecycle_current") is not None


def test_rebuilding_one_model_reads_the_others_as_they_stand(spark, scratch):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, os.path.join(scratch, "wh"), seed_dir=folder)
    rebuild_models(wh, TODAY)
    films = sum(r["film_count"] for r in wh.gold("mart_roi_by_decade").collect())
    wh.replace_bronze("raw_tmdb_movies", wh.bronze("raw_tmdb_movies").limit(5))
    rebuild_models(wh, TODAY, only=["mart_roi_by_decade"])
    assert sum(r["film_count"] for r in wh.gold("mart_roi_by_decade").collect()) == films


def test_health_of_missing_tables_is_failed(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), seed_dir=scratch)
    assert set(health_counts(wh, TODAY).values()) == {None}


def test_stopped_restore_ends_with_the_same_tables(spark, scratch, monkeypatch):
    """A backfill that stops before scoring, is started again and then repeated."""
    import pytest

    src = Source(spark, data_dir("sf0.001"))
    at = dt.datetime(2026, 2, 1)
    wh = Warehouse(spark, os.path.join(scratch, "restored"))

    def restore():
        return {(r["layer"], r["name"]): r["row_count"] for r in jobs.restore_warehouse(
            wh, src("landed_responses"), src("stream_records"), src("sentiment_lexicon"),
            at, "b1", TODAY).collect()}

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        _stop_at(patch, jobs.landing, "land_change_stream", True)
        restore()
    rows = restore()
    assert {layer for layer, _ in rows} == {"bronze", "silver", "gold"}
    events = wh.bronze("raw_buzz_events")
    assert rows["bronze", "raw_buzz_events"] == events.count() > 0
    assert rows["bronze", "raw_buzz_sentiment"] == events.where(
        "text is not null").select("event_id").distinct().count()
    movies = src("landed_responses").where("endpoint = 'movie'")
    assert 0 < rows["bronze", "raw_tmdb_movies"] <= movies.count()
    assert restore() == rows


def test_appended_rows_leave_the_stored_ones_alone(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    score = wh.bronze("raw_buzz_sentiment").schema

    def scores(*events):
        rows = [[event if field.name == "event_id" else None for field in score] for event in events]
        return spark.createDataFrame(rows, score)

    def stored():
        return sorted(r["event_id"] for r in wh.bronze("raw_buzz_sentiment").collect())

    wh.replace_bronze("raw_buzz_sentiment", scores("a", "b"))
    before = set(wh.bronze("raw_buzz_sentiment").inputFiles())
    assert [r["event_id"] for r in wh.append_bronze("raw_buzz_sentiment", scores("c")).collect()] == ["c"]
    wh.append_bronze("raw_buzz_sentiment", scores("d"))
    assert stored() == ["a", "b", "c", "d"]
    assert before < set(wh.bronze("raw_buzz_sentiment").inputFiles())
    wh.replace_bronze("raw_buzz_sentiment", scores("e"))
    assert stored() == ["e"]
