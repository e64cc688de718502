"""Model rules on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from marquee.operators import dashboard, gold, silver
from marquee.sources import records as rec
from marquee.sources.schemas import (
    RAW_CDC_FILM_LIFECYCLE,
    RAW_OMDB_ENRICHMENT,
    RAW_TMDB_MOVIES,
    RAW_YOUTUBE_TRAILER_STATS,
    STREAM_RECORDS,
)

T = dt.datetime(2025, 3, 1)


def _rows(spark, schema, dicts):
    return spark.createDataFrame([tuple(d.get(f.name) for f in schema.fields) for d in dicts],
                                 schema)


def _movie(tmdb_id, **kw):
    base = dict(tmdb_id=tmdb_id, title=f"Film {tmdb_id}", release_date="2026-05-01",
                genres='[{"id": 18, "name": "Drama"}]', budget=1000, revenue=2000, runtime=90,
                vote_average=7.25, vote_count=10, popularity=1.0, production_companies="[]",
                belongs_to_collection="null", _loaded_at=T, _batch_id="b")
    base.update(kw)
    return base


def test_stg_movies_cleaning(spark):
    raw = _rows(spark, RAW_TMDB_MOVIES, [
        _movie(1, budget=0, genres="[]", release_date="2026-05-01"),
        _movie(2, release_date="2020-01-01", _loaded_at=T - dt.timedelta(days=1)),
        _movie(2, release_date="tbd"),
        _movie(3, release_date="2023-02-30"),
        _movie(4, release_date="2021", belongs_to_collection='{"id": 5, "name": "Saga"}'),
        _movie(5, belongs_to_collection='{"id": 5, "name": "Saga"}',
               production_companies='[{"name": "Studio"}]', vote_average=7.25),
    ])
    got = {r["movie_id"]: r for r in silver.stg_movies(raw).collect()}
    assert set(got) == {1, 5}
    one = got[1]
    assert one["budget_usd"] is None and one["primary_genre"] is None
    assert one["genres_array"] == [] and one["collection_id"] is None
    assert one["release_decade"] == 2020 and one["tmdb_rating"] == 7.3
    assert got[5]["collection_id"] == "5" and got[5]["production_company"] == "Studio"


def test_stg_enrichment_parsing(spark):
    def row(imdb, **kw):
        base = dict(imdb_id=imdb, tmdb_id=1, _loaded_at=T)
        base.update(kw)
        return base
    raw = _rows(spark, RAW_OMDB_ENRICHMENT, [
        row("a", box_office="$1,250,300", rotten_tomatoes="88%", metacritic="N/A",
            imdb_rating="7.4", awards="Won 3 Oscars. 41 wins & 60 nominations total"),
        row("b", box_office="N/A", metacritic="7.5", awards="Nominated for 1 Oscar. 1 win"),
        row("c", awards="N/A", imdb_rating="N/A"),
        row(None, awards=None),
    ])
    got = {r["imdb_id"]: r for r in silver.stg_enrichment(raw).collect()}
    a, b, c = got["a"], got["b"], got["c"]
    assert (a["box_office_usd"], a["rt_score"], a["metacritic_score"]) == (1250300, 88, None)
    assert (a["won_oscar"], a["oscar_wins"], a["total_award_wins"], a["total_nominations"]) == (
        True, 3, 41, 60)
    assert (b["won_oscar"], b["oscar_wins"], b["total_award_wins"], b["total_nominations"]) == (
        False, None, 1, None)
    assert b["box_office_usd"] is None and b["metacritic_score"] == 8
    assert c["won_oscar"] is False and c["imdb_rating"] is None
    assert got[None]["won_oscar"] is None


def test_engagement_rate(spark):
    raw = _rows(spark, RAW_YOUTUBE_TRAILER_STATS, [
        dict(tmdb_id=1, youtube_video_id="a", view_count=1000, like_count=30, comment_count=3,
             snapshot_at=T, _loaded_at=T),
        dict(tmdb_id=2, youtube_video_id="b", view_count=0, like_count=30, comment_count=3,
             snapshot_at=T, _loaded_at=T)])
    got = {r["tmdb_id"]: r["engagement_rate"] for r in
           silver.stg_trailer_engagement(raw).collect()}
    assert got == {1: 0.033, 2: None}


def test_calendar(spark):
    movies = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2024, 1, 7),)],
                                   "release_date date")
    days = {r["full_date"]: r for r in gold.dim_date(movies, "2024-01-10").collect()}
    assert min(days) == dt.date(1930, 1, 1) and max(days) == dt.date(2024, 1, 10)
    sunday = days[dt.date(2024, 1, 7)]
    assert (sunday["day_of_week"], sunday["is_weekend"], sunday["day_name"]) == (0, True, "Sunday")
    assert days[dt.date(2021, 1, 1)]["week_of_year"] == 53
    assert days[dt.date(2021, 1, 1)]["date_key"] == 20210101


def _films(spark, rows):
    cols = ("tmdb_id bigint, title string, release_year int, release_decade int, "
            "primary_genre string, budget_usd bigint, revenue_usd bigint, roi_ratio double, "
            "is_profitable boolean, trailer_views bigint, trailer_engagement double, "
            "composite_score double, tmdb_rating double, popularity_score double")
    return spark.createDataFrame(rows, cols)


def test_roi_and_composite_rules(spark):
    movies = spark.createDataFrame(
        [(1, 999, 5000, 8.0), (2, 1000, 2000, None), (3, 10000, 20001, None)],
        "movie_id bigint, budget_usd bigint, revenue_usd bigint, tmdb_rating double")
    for c, t in (("title", "string"), ("release_date", "date"), ("release_year", "int"),
                 ("release_decade", "int"), ("primary_genre", "string"),
                 ("genres_array", "array<string>"), ("runtime_minutes", "int"),
                 ("original_language", "string"), ("production_company", "string"),
                 ("collection_id", "string"), ("collection_name", "string"),
                 ("tmdb_vote_count", "int"), ("popularity_score", "double")):
        movies = movies.withColumn(c, F.lit(None).cast(t))
    enrichment = spark.createDataFrame([(1, 90, None, None)],
                                       "tmdb_id bigint, rt_score int, metacritic_score int, "
                                       "imdb_rating decimal(3,1)")
    for c, t in (("box_office_usd", "bigint"), ("won_oscar", "boolean"), ("oscar_wins", "int"),
                 ("total_award_wins", "int"), ("total_nominations", "int")):
        enrichment = enrichment.withColumn(c, F.lit(None).cast(t))
    trailers = spark.createDataFrame([], "tmdb_id bigint, view_count bigint, like_count bigint, "
                                         "engagement_rate double, days_before_release int")
    got = {r["tmdb_id"]: r for r in gold.films(movies, enrichment, trailers).collect()}
    assert (got[1]["roi_ratio"], got[1]["is_profitable"]) == (None, None)
    assert (got[2]["roi_ratio"], got[2]["is_profitable"]) == (2.0, False)
    assert (got[3]["roi_ratio"], got[3]["is_profitable"]) == (2.0, True)
    assert got[1]["composite_score"] == 85.0 and got[2]["composite_score"] is None
    assert got[2]["won_oscar"] is False


def test_decade_median_and_hype_labels(spark):
    films = _films(spark, [
        (i, f"F{i}", 2001, 2000, "Drama", 100, 100, roi, roi is not None and roi > 2, views,
         None, 70.0, 7.0, 1.0)
        for i, (roi, views) in enumerate([(1.0, 10), (5.0, 20), (3.0, 30), (2.0, 40),
                                          (4.0, 50), (None, 60)], 1)])
    decade = gold.mart_roi_by_decade(films).collect()[0]
    assert (decade["film_count"], decade["films_with_roi"], decade["median_roi"],
            decade["avg_roi"], decade["profitable_pct"]) == (6, 5, 3.0, 3.0, 60.0)
    labels = {r["trailer_views"]: r["outcome_label"]
              for r in gold.mart_hype_vs_revenue(films).collect()}
    assert labels == {10: "Overlooked", 20: "Hidden gem", 30: "Delivered", 40: "Overhyped",
                      50: "Delivered"}


def test_buzz_shares_and_threshold(spark):
    cols = ("event_id string, tmdb_id bigint, title string, author string, event_ts timestamp, "
            "sentiment_compound double, sentiment_label string")
    events = [("a", 1, "X", "u1", T, 0.5, "positive"), ("b", 1, "X", "u1", T, 0.4, "positive"),
              ("c", 1, "X", None, T, -0.3, "negative"), ("d", 1, "X", "u2", T, None, None)]
    titles = spark.createDataFrame([], "tmdb_id bigint, primary_genre string, release_year int")
    row = gold.mart_film_buzz(spark.createDataFrame(events, cols), titles).collect()[0]
    assert (row["buzz_events"], row["scored_events"], row["distinct_authors"]) == (4, 3, 2)
    assert (row["pct_positive"], row["pct_negative"], row["avg_sentiment"]) == (66.7, 33.3, 0.2)
    buzz = spark.createDataFrame([(1, "X", 29), (2, "Y", 30)],
                                 "tmdb_id bigint, title string, scored_events bigint")
    for c, t in (("primary_genre", "string"), ("release_year", "int"), ("buzz_events", "bigint"),
                 ("avg_sentiment", "double"), ("pct_negative", "double")):
        buzz = buzz.withColumn(c, F.lit(None).cast(t))
    buzz = buzz.withColumn("pct_positive", F.lit(60.0))
    films = spark.createDataFrame([(1, 50, 1.0, 1.0, 1.0), (2, 50, 1.0, 1.0, 1.0)],
                                  "tmdb_id bigint, rt_score int, composite_score double, "
                                  "tmdb_rating double, roi_ratio double")
    gap = gold.mart_buzz_vs_critics(buzz, films).collect()
    assert [(r["tmdb_id"], r["divergence"]) for r in gap] == [(2, 10.0)]


def _change(cid, op, tmdb, ts, offset, status="Now Playing"):
    return dict(change_id=cid, op=op, op_label=rec.OP_LABELS.get(op, op), tmdb_id=tmdb,
                title="T", after_status=None if op == "d" else status,
                before_status=None if op == "c" else status, source_ts=ts,
                ingested_at=T, kafka_partition=0, kafka_offset=offset)


def test_deciding_change_rules(spark):
    titles = spark.createDataFrame([], "tmdb_id bigint, primary_genre string, release_year int")
    raw = _rows(spark, RAW_CDC_FILM_LIFECYCLE, [
        _change("0-1", "c", 1, T, 1), _change("0-2", "d", 1, T + dt.timedelta(days=2), 2),
        _change("0-3", "u", 1, T + dt.timedelta(days=1), 3),
        _change("0-4", "d", 2, T, 4), _change("0-5", "c", 2, T, 5),
        _change("0-6", "u", 3, None, 9), _change("0-7", "c", 3, T, 6),
        _change("0-7", "c", 3, T, 6),
    ])
    stg = silver.stg_film_lifecycle(raw)
    assert stg.count() == 7
    current = {r["tmdb_id"] for r in gold.mart_film_lifecycle_current(stg, titles).collect()}
    assert current == {2, 3}
    changes = {r["change_id"]: r["status_changed"] for r in gold.mart_lifecycle_changes(stg).collect()}
    assert changes["0-1"] is True and changes["0-2"] is True and changes["0-3"] is False


def test_change_envelope_decoding(spark):
    def record(offset, value):
        return ("cdc.public.film_lifecycle", 1, offset, None,
                None if value is None else json.dumps(value).encode(), T)
    rows = [record(1, {"op": "t", "ts_ms": 0}), record(2, None),
            record(3, {"op": "d", "ts_ms": 1700000000000, "before": {"tmdb_id": 5, "title": "B"},
                       "source": {"lsn": 7}}),
            record(4, "not an object")]
    got = {r["change_id"]: r for r in rec.decode_changes(
        spark.createDataFrame(rows, STREAM_RECORDS), T).collect()}
    assert set(got) == {"1-1", "1-3"}
    assert got["1-1"]["op_label"] == "t" and got["1-1"]["source_ts"] is None
    assert got["1-3"]["tmdb_id"] == 5 and got["1-3"]["title"] == "B" and got["1-3"]["lsn"] == 7
    assert got["1-3"]["op_label"] == "delete" and got["1-3"]["after_status"] is None


def test_film_of_the_day_rotates(spark):
    pool = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "rank int, tmdb_id bigint")
    assert dashboard.film_of_the_day(pool, "2025-01-01").collect()[0]["tmdb_id"] == 20
    assert dashboard.film_of_the_day(pool.limit(0), "2025-01-01").count() == 0


def test_remakes_share_hype_labels(spark):
    films = _films(spark, [(1, "Same", 1990, 1990, "Drama", 1, 1, 2.0, False, 1, None, 80.0, 7.0,
                            1.0),
                           (2, "Same", 2020, 2020, "Drama", 1, 1, 2.0, False, 1, None, 80.0, 7.0,
                            1.0)]).withColumn("rt_score", F.lit(90)).withColumn(
        "won_oscar", F.lit(True)).withColumn("oscar_wins", F.lit(1))
    hype = spark.createDataFrame([("Same", "Hidden gem"), ("Same", "Overlooked")],
                                 "title string, outcome_label string")
    prestige = dashboard.discover_by_mood(films, hype, ["prestige"]).collect()
    assert len(prestige) == 4
    verdict = dashboard.film_verdict(films, hype, "SAME").collect()
    assert [(r["tmdb_id"], r["outcome_label"]) for r in verdict] == [(1, "Hidden gem")]


def test_search_wildcards(spark):
    titles = spark.createDataFrame([(1, "The 50% Club", 2001), (2, "A_B", 2002),
                                    (3, "Back\\slash", 2003)],
                                   "tmdb_id bigint, title string, release_year int")
    assert [r["tmdb_id"] for r in dashboard.search_films(titles, "B%").collect()] == [3, 2, 1]
    assert dashboard.search_films(titles, "a").count() == 0
    assert [r["tmdb_id"] for r in dashboard.search_films(titles, "0%").collect()] == [1]
    assert [r["tmdb_id"] for r in dashboard.search_films(titles, "k\\s").collect()] == [3]
    assert [r["tmdb_id"] for r in dashboard.search_films(titles, "a_b").collect()] == [2]
