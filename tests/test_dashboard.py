"""Dashboard figures, feed counts and newsletter rows on small tables built by hand."""

from __future__ import annotations

import random
import statistics

import pytest
from conftest import data_dir

from marquee.functions.expressions import exact_medians
from marquee.operators import dashboard, gold
from marquee.plans import newsletter_queries

FILM = ("tmdb_id bigint, title string, release_year int, primary_genre string, budget_usd bigint, "
        "revenue_usd bigint, roi_ratio double, is_profitable boolean, tmdb_rating double, "
        "tmdb_vote_count bigint, rt_score int, metacritic_score int, composite_score double, "
        "won_oscar boolean, oscar_wins int, popularity_score double, imdb_rating decimal(3,1)")


@pytest.fixture(scope="module")
def films(spark):
    return spark.createDataFrame([
        (1, "Ada", 2000, "Drama", 2_000_000, 8_000_000, 4.0, True, 8.0, 1500, 90, 85, 85.0, True,
         2, 1.0, None),
        (2, "Bo", 2000, "Drama", 1_000_000, 4_000_000, 4.0, True, 7.0, 1000, 60, 60, 65.0, False,
         0, 1.0, None),
        (3, "Cy", 2001, "Comedy", 999_999, 9_999_990, 10.0, True, 6.0, 999, 10, 20, 40.0, False,
         0, 2.0, None),
        (4, "Di", 2001, None, 5_000_000, 2_500_000, 0.5, False, 9.0, 2000, 95, None, 92.0, False,
         0, 1.0, None),
        (5, "Ed", None, "Comedy", None, None, None, None, None, 5000, 50, 50, 50.0, True,
         1, None, None)], FILM)


@pytest.fixture(scope="module")
def hype(spark):
    return spark.createDataFrame(
        [("A", 2000, "Drama", 100, 1.0, 50.0, "Overhyped"),
         ("B", 2001, "Drama", 101, 1.1, None, "Overhyped"),
         ("C", 2002, None, 5, 3.0, 70.0, "Hidden gem"),
         ("D", 2003, "Comedy", 1000, 9.0, 80.0, "Delivered")],
        "title string, release_year int, primary_genre string, trailer_views bigint, "
        "roi_ratio double, composite_score double, outcome_label string")


def _rows(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def test_catalog_figures(films):
    assert _rows(dashboard.headline_metrics(films)) == [(5, 2000, 2001, 2)]
    assert _rows(dashboard.roi_summary(films)) == [(4.63, 4.0, 75.0)]
    assert _rows(dashboard.roi_summary(films.limit(0))) == [(None, None, None)]
    assert _rows(dashboard.critical_summary(films)) == [(5, 66.4, 2, 5, 40.0)]


def test_film_rankings(films):
    def ranking(df):
        return _rows(df, "rank", "tmdb_id")

    assert ranking(dashboard.top_roi_films(films)) == [(1, 1), (2, 2), (3, 4)]
    assert ranking(dashboard.featured_pool(films)) == [(1, 4), (2, 1)]
    assert ranking(dashboard.best_reviewed(films, 4)) == [(1, 4), (2, 1), (3, 2), (4, 5)]
    columns = "tmdb_id", "audience_score", "gap"
    assert _rows(dashboard.audience_over_critics(films), *columns) == [
        (2, 70.0, 10.0), (1, 80.0, -10.0)]
    assert _rows(dashboard.critics_over_audience(films), *columns) == [
        (1, 80.0, 10.0), (2, 70.0, -10.0)]


def test_genres(films):
    assert _rows(dashboard.genre_leaderboard(films)) == []
    assert _rows(dashboard.genre_leaderboard(films, min_films=2)) == [
        (1, "Comedy", 2, 10.0, 6.0), (2, "Drama", 2, 4.0, 7.5)]
    assert set(_rows(gold.mart_genre_trends(films))) == {
        ("Drama", 2000, 2, 1_500_000.0, 6_000_000.0, 4.0, 7.5, 1.0),
        ("Comedy", 2001, 1, 999_999.0, 9_999_990.0, 10.0, 6.0, 2.0),
        ("Comedy", None, 1, None, None, None, None, None)}


def test_hype_figures(hype):
    assert set(_rows(dashboard.hype_counts(hype))) == {
        ("Overhyped", 2, 1.1, 101.0), ("Hidden gem", 1, 3.0, 5.0), ("Delivered", 1, 9.0, 1000.0)}
    assert _rows(dashboard.hype_examples(hype, limit=1)) == [
        ("Hidden gem", 1, "C", 2002, 5, 3.0), ("Overhyped", 1, "B", 2001, 101, 1.1)]
    assert ("B", 2001, "Drama", 101, 1.1, None, "Overhyped") in _rows(dashboard.hype_scatter(hype))


def test_ticker_puts_unknown_popularity_last(spark):
    current = spark.createDataFrame(
        [(3, "Cy", None, "now"), (2, "Bo", 5.0, "now"), (1, "Ada", 5.0, "now")],
        "tmdb_id bigint, title string, popularity double, status string")
    assert _rows(dashboard.ticker_films(current, 3), "tmdb_id") == [(1,), (2,), (3,)]


def test_weekly_newsletter_has_one_row_per_digest(spark):
    folder = data_dir("sf0.001")
    picks = {row["email"]: row["main_tmdb_id"]
             for row in newsletter_queries.subscriber_digests(spark, folder).collect()}
    weekly = newsletter_queries.weekly_newsletter(spark, folder, "2026-01-09").collect()
    assert {row["email"]: row["main_tmdb_id"] for row in weekly} == picks
    assert all(row["issue_date"] == "9 January 2026" and row["subject"] for row in weekly)


def test_exact_medians_equal_sorted_middles(spark):
    draw = random.Random(3)
    groups = {None: [1.0], "odd": [draw.choice((-2.5, 0.0, 3.001, 3.002, 1e9)) for _ in range(101)],
              "even": [round(draw.expovariate(0.1), 3) for _ in range(500)],
              "two": [-1e6, 1e6], "none": [None]}
    df = spark.createDataFrame([(key, v) for key, values in groups.items() for v in values],
                               "g string, x double")
    assert dict(_rows(exact_medians(df, "x", ["g"]))) == {
        key: statistics.median(values) for key, values in groups.items() if key != "none"}
