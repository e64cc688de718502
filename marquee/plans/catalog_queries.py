"""Entry points of the warehouse models and dashboard queries.

Each function takes a session and a folder holding the Bronze tables (one
Parquet dataset per table) and returns the query's DataFrame with the
documented defaults for its parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import dashboard, gold, silver
from marquee.plans.models import Models
from marquee.sources.tables import Source

# Events for each task of a shared audience. All pairs of films grow with the square of the
# events, so the pairs in one task still grow with the events.
EVENTS_PER_TASK = 10_000


def models(spark: SparkSession, source_dir: str, today: dt.date | str | None = None) -> Models:
    return Models(Source(spark, source_dir), today=today)


# ------------------------------------------------------------------ silver

def stg_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).stg_movies


def stg_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).stg_enrichment


def stg_trailer_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).stg_trailer_engagement


def stg_buzz(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).stg_buzz


def stg_film_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).stg_film_lifecycle


# ------------------------------------------------------------------ gold

def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).dim_date


def dim_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).dim_titles


def fact_title_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).fact_title_performance


def genre_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).mart_genre_trends


def roi_by_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).mart_roi_by_decade


def approx_roi_by_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.approx_roi_by_decade(models(spark, source_dir).films)


def hype_vs_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).mart_hype_vs_revenue


def film_buzz(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).mart_film_buzz


def approx_film_buzz(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    return gold.approx_film_buzz(m.buzz_events, m.dim_titles)


def buzz_vs_critics(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).mart_buzz_vs_critics


def shared_audience(spark: SparkSession, source_dir: str, min_scored: int = 30,
                    limit: int = 10) -> DataFrame:
    """People who discussed this film also discussed those."""
    src = Source(spark, source_dir)
    raw_events = src("raw_buzz_events")
    tasks = max(spark.sparkContext.defaultParallelism, -(-raw_events.count() // EVENTS_PER_TASK))
    events = silver.stg_buzz(raw_events.repartition(tasks, "event_id"), src("raw_buzz_sentiment"),
                             text_tiebreak=False)
    return gold.shared_audience(events, min_scored, limit, tasks)


def film_run_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each film's statuses in release began and ended."""
    return gold.film_run_history(models(spark, source_dir).stg_film_lifecycle)


def film_lifecycle_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).mart_film_lifecycle_current


def lifecycle_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).mart_lifecycle_changes


# ------------------------------------------------------------------ dashboard

def headline_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.headline_metrics(models(spark, source_dir).dim_titles)


def roi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.roi_summary(models(spark, source_dir).fact_title_performance)


def top_roi_films(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.top_roi_films(models(spark, source_dir).films)


def genre_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.genre_leaderboard(models(spark, source_dir).films)


def featured_pool(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.featured_pool(models(spark, source_dir).films)


def film_of_the_day(spark: SparkSession, source_dir: str,
                    day: dt.date | str | None = None) -> DataFrame:
    pool = dashboard.featured_pool(models(spark, source_dir).films)
    return dashboard.film_of_the_day(pool, day or dt.date.today())


def ticker_films(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.ticker_films(models(spark, source_dir).mart_film_lifecycle_current)


def critical_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.critical_summary(models(spark, source_dir).fact_title_performance)


def best_reviewed(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.best_reviewed(models(spark, source_dir).films)


def audience_over_critics(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.audience_over_critics(models(spark, source_dir).films)


def critics_over_audience(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.critics_over_audience(models(spark, source_dir).films)


def hype_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.hype_counts(models(spark, source_dir).mart_hype_vs_revenue)


def hype_scatter(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.hype_scatter(models(spark, source_dir).mart_hype_vs_revenue)


def hype_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.hype_examples(models(spark, source_dir).mart_hype_vs_revenue)


def search_films(spark: SparkSession, source_dir: str, q: str = "the") -> DataFrame:
    return dashboard.search_films(models(spark, source_dir).dim_titles, q)


def film_verdict(spark: SparkSession, source_dir: str, title: str | None = None) -> DataFrame:
    """Verdict of ``title``; by default the most popular clean film's title."""
    m = models(spark, source_dir)
    if title is None:
        title = _most_popular_title(m)
    return dashboard.film_verdict(m.films, m.mart_hype_vs_revenue, title)


def _most_popular_title(m: Models) -> str:
    from pyspark.sql import functions as F
    row = (m.stg_movies.filter(F.col("title").isNotNull())
           .orderBy(F.col("popularity_score").desc_nulls_last(), F.col("movie_id").asc())
           .select("title").limit(1).collect())
    return row[0]["title"] if row else ""


def discover_by_mood(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    return dashboard.discover_by_mood(m.films, m.mart_hype_vs_revenue)
