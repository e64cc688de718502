"""Decoders of landed responses, keyed upserts and the fetch backlogs."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from conftest import data_dir
from marquee.operators import bronze
from marquee.sources.schemas import LANDED_RESPONSES
from marquee.sources.tables import Source

T0 = dt.datetime(2025, 5, 1, 12, 0)


def _landed(spark, rows):
    full = []
    for i, r in enumerate(rows, 1):
        base = dict(response_id=i, endpoint=None, run_id=None, page=None, tmdb_id=None,
                    imdb_id=None, video_id=None, fetched_at=T0, http_status=200, payload="{}")
        base.update(r)
        full.append(tuple(base[f.name] for f in LANDED_RESPONSES.fields))
    return spark.createDataFrame(full, LANDED_RESPONSES)


def _discover_brute(rows, target, max_pages=500):
    """Reads each run's pages in order, as a fetch loop would."""
    latest = {}
    for r in rows:
        key = (r["run_id"], r["page"])
        if key not in latest or (r["fetched_at"], r["response_id"]) > (
                latest[key]["fetched_at"], latest[key]["response_id"]):
            latest[key] = r
    out = {}
    for run in {k[0] for k in latest}:
        seen, order, read = set(), [], 0
        page = 1
        while page <= max_pages and read < target:
            r = latest.get((run, page))
            if r is None or r["http_status"] != 200:
                break
            results = (json.loads(r["payload"]) or {}).get("results") or []
            if not results:
                break
            for item in results:
                read += 1
                if item.get("id") is not None and item["id"] not in seen:
                    seen.add(item["id"])
                    order.append(item["id"])
            page += 1
        out[run] = order[:target]
    return out


def test_upsert_keeps_batch_repeats_and_is_idempotent(spark):
    cols = "tmdb_id bigint, title string"
    target = spark.createDataFrame([(1, "old1"), (2, "old2"), (None, "nokey")], cols)
    batch = spark.createDataFrame([(2, "new2a"), (2, "new2b"), (3, "new3"), (None, "n")], cols)
    once = bronze.upsert_by_key(target, batch, ["tmdb_id"])
    rows = sorted((r["tmdb_id"] or -1, r["title"]) for r in once.collect())
    assert rows == [(-1, "n"), (-1, "nokey"), (1, "old1"), (2, "new2a"), (2, "new2b"),
                    (3, "new3")]
    keyed = batch.filter(F.col("tmdb_id").isNotNull())
    first = spark.createDataFrame(bronze.upsert_by_key(target, keyed, ["tmdb_id"]).collect(), cols)
    again = bronze.upsert_by_key(first, keyed, ["tmdb_id"])
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, first.collect()),
                                                                    key=str)


def test_backlogs_exclude_done_work(spark):
    src = Source(spark, data_dir("sf0.001"))
    movies, enrichment = src("raw_tmdb_movies"), src("raw_omdb_enrichment")
    done = {r["imdb_id"] for r in enrichment.select("imdb_id").collect()}
    got = bronze.critic_backlog(movies, enrichment, cap=5).collect()
    assert [r["rank"] for r in got] == [1, 2, 3, 4, 5] or len(got) < 5
    assert all(r["imdb_id"] not in done and r["imdb_id"] for r in got)
    pops = [r["popularity"] for r in got]
    assert pops == sorted(pops, reverse=True)
    trailers = src("raw_youtube_trailer_stats")
    have = {r["tmdb_id"] for r in trailers.select("tmdb_id").collect()}
    backlog = bronze.trailer_backlog(movies, trailers, cap=10).collect()
    assert all(r["tmdb_id"] not in have for r in backlog)
    assert all(r["search_text"].endswith(f"{r['year']} official trailer") for r in backlog)
