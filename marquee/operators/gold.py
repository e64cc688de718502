"""Gold layer: calendar and title dimensions, the performance fact and marts.

``films`` is the fact row together with its title's descriptive columns.  The
title dimension and the fact are both one-to-one with ``stg_movies`` through
``title_key``, so ``films`` is built in one pass over the Silver inputs
instead of joining the two Gold tables back on ``title_key``: one large join
fewer, with identical rows.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.expressions import (
    date_key,
    exact_medians,
    latest_per_key,
    pct,
    ranked_per_group,
    rnd,
    rounded_mean,
    title_key,
)

TITLE_COLUMNS = [
    "title_key", "tmdb_id", "content_type", "title", "release_date", "release_year",
    "release_decade", "primary_genre", "genres_array", "runtime_minutes",
    "original_language", "production_company", "is_franchise", "collection_name",
]

FACT_COLUMNS = [
    "title_key", "release_date_key", "budget_usd", "revenue_usd", "box_office_usd",
    "roi_ratio", "is_profitable", "tmdb_rating", "tmdb_vote_count", "rt_score",
    "metacritic_score", "imdb_rating", "composite_score", "trailer_views",
    "trailer_likes", "trailer_engagement", "days_before_release", "won_oscar",
    "oscar_wins", "total_award_wins", "total_nominations", "popularity_score",
]

HYPE_LABELS = ("Overhyped", "Hidden gem", "Delivered", "Overlooked")


def _as_date(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value.cast("date")
    return F.lit(str(value)).cast("date")


def dim_date(stg_movies: DataFrame, today: dt.date | str) -> DataFrame:
    """One row per day from min(1930-01-01, first release) to max(today, last release)."""
    bounds = stg_movies.agg(
        F.least(F.lit("1930-01-01").cast("date"), F.min("release_date")).alias("lo"),
        F.greatest(_as_date(today), F.max("release_date")).alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    dow = F.dayofweek("d") - 1
    return days.select(
        date_key("d").alias("date_key"),
        F.col("d").alias("full_date"),
        F.year("d").alias("year"),
        F.quarter("d").alias("quarter"),
        F.month("d").alias("month"),
        F.date_format("d", "MMMM").alias("month_name"),
        F.weekofyear("d").alias("week_of_year"),
        dow.alias("day_of_week"),
        F.date_format("d", "EEEE").alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
    )


def dim_titles(stg_movies: DataFrame) -> DataFrame:
    """Descriptive columns of every clean film keyed by its surrogate key."""
    return stg_movies.select(
        title_key("movie_id").alias("title_key"),
        F.col("movie_id").alias("tmdb_id"),
        F.lit("movie").alias("content_type"),
        "title", "release_date", "release_year", "release_decade", "primary_genre",
        "genres_array", "runtime_minutes", "original_language", "production_company",
        F.col("collection_id").isNotNull().alias("is_franchise"),
        "collection_name",
    )


def films(stg_movies: DataFrame, stg_enrichment: DataFrame,
          stg_trailer_engagement: DataFrame) -> DataFrame:
    """Fact rows with their title columns (fact joined to titles on title_key).

    Enrichment is unique per IMDb id but joined on ``tmdb_id``, so a film
    with several enrichment rows gets one row each.
    """
    enrichment = stg_enrichment.select(
        F.col("tmdb_id").alias("__e_id"), "box_office_usd", "rt_score",
        "metacritic_score", "imdb_rating", "won_oscar", "oscar_wins",
        "total_award_wins", "total_nominations")
    trailers = stg_trailer_engagement.select(
        F.col("tmdb_id").alias("__t_id"), F.col("view_count").alias("trailer_views"),
        F.col("like_count").alias("trailer_likes"),
        F.col("engagement_rate").alias("trailer_engagement"), "days_before_release")
    joined = (stg_movies
              .join(enrichment, F.col("movie_id") == F.col("__e_id"), "left")
              .join(trailers, F.col("movie_id") == F.col("__t_id"), "left"))
    has_budget = F.col("budget_usd") >= 1000
    raw_roi = F.col("revenue_usd").cast("double") / F.col("budget_usd")
    scores = F.array_compact(F.array(
        F.col("tmdb_rating") * 10, F.col("rt_score").cast("double"),
        F.col("metacritic_score").cast("double"),
        F.col("imdb_rating").cast("double") * 10))
    composite = F.when(
        F.size(scores) > 0,
        rnd(F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + x) / F.size(scores), 1))
    return joined.select(
        title_key("movie_id").alias("title_key"),
        date_key("release_date").alias("release_date_key"),
        "budget_usd", "revenue_usd", "box_office_usd",
        F.when(has_budget, rnd(raw_roi, 3)).alias("roi_ratio"),
        F.when(has_budget, raw_roi > 2).alias("is_profitable"),
        "tmdb_rating", "tmdb_vote_count", "rt_score", "metacritic_score", "imdb_rating",
        composite.alias("composite_score"),
        "trailer_views", "trailer_likes", "trailer_engagement", "days_before_release",
        F.coalesce("won_oscar", F.lit(False)).alias("won_oscar"),
        "oscar_wins", "total_award_wins", "total_nominations", "popularity_score",
        F.col("movie_id").alias("tmdb_id"),
        F.lit("movie").alias("content_type"),
        "title", "release_date", "release_year", "release_decade", "primary_genre",
        "genres_array", "runtime_minutes", "original_language", "production_company",
        F.col("collection_id").isNotNull().alias("is_franchise"),
        "collection_name",
    )


def fact_title_performance(films_df: DataFrame) -> DataFrame:
    """The 22 fact columns of each film row."""
    return films_df.select(*FACT_COLUMNS)


def mart_genre_trends(films_df: DataFrame) -> DataFrame:
    """Per non-NULL primary genre and release year: counts and rounded means."""
    return (films_df.filter(F.col("primary_genre").isNotNull())
            .groupBy("primary_genre", "release_year")
            .agg(F.count(F.lit(1)).alias("film_count"),
                 rounded_mean("budget_usd", 0).alias("avg_budget_usd"),
                 rounded_mean("revenue_usd", 0).alias("avg_revenue_usd"),
                 rounded_mean("roi_ratio", 2).alias("avg_roi"),
                 rounded_mean("tmdb_rating", 2).alias("avg_tmdb_rating"),
                 rounded_mean("popularity_score", 1).alias("avg_popularity")))


def _roi_decade_aggs(median: Column) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("film_count"),
        F.count("roi_ratio").alias("films_with_roi"),
        rounded_mean("roi_ratio", 2).alias("avg_roi"),
        rnd(median, 2).alias("median_roi"),
        rounded_mean("budget_usd", 0).alias("avg_budget_usd"),
        rounded_mean("revenue_usd", 0).alias("avg_revenue_usd"),
        pct(F.count_if(F.col("is_profitable")), F.count("roi_ratio")).alias("profitable_pct"),
    ]


def mart_roi_by_decade(films_df: DataFrame) -> DataFrame:
    """Per release decade: counts, mean and exact median ROI, money, profitable share."""
    medians = exact_medians(films_df.select(F.col("release_decade").alias("__decade"), "roi_ratio"),
                            "roi_ratio", ["__decade"])
    decades = films_df.groupBy("release_decade").agg(*_roi_decade_aggs(F.lit(None)))
    columns = [rnd("__median", 2).alias(c) if c == "median_roi" else c for c in decades.columns]
    return (decades.join(medians, F.col("release_decade").eqNullSafe(F.col("__decade")), "left")
            .select(*columns).orderBy("release_decade"))


def approx_roi_by_decade(films_df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As ``mart_roi_by_decade`` with an approximate median (fixed-size sketch)."""
    median = F.percentile_approx("roi_ratio", 0.5, accuracy)
    return (films_df.groupBy("release_decade")
            .agg(*_roi_decade_aggs(median))
            .orderBy("release_decade"))


def mart_hype_vs_revenue(films_df: DataFrame) -> DataFrame:
    """Labels films by trailer views and ROI against the medians of both.

    The medians are one global row, broadcast to every task of the base.
    """
    base = films_df.filter(F.col("trailer_views").isNotNull() & F.col("roi_ratio").isNotNull())
    measures = base.select(F.explode(F.create_map(
        F.lit("views"), F.col("trailer_views").cast("double"),
        F.lit("roi"), F.col("roi_ratio"))).alias("measure", "value"))
    medians = exact_medians(measures, "value", ["measure"]).agg(
        F.max(F.when(F.col("measure") == "views", F.col("__median"))).alias("__med_views"),
        F.max(F.when(F.col("measure") == "roi", F.col("__median"))).alias("__med_roi"))
    high_views = F.col("trailer_views") >= F.col("__med_views")
    high_roi = F.col("roi_ratio") >= F.col("__med_roi")
    label = (F.when(high_views & ~high_roi, "Overhyped")
             .when(~high_views & high_roi, "Hidden gem")
             .when(high_views & high_roi, "Delivered")
             .otherwise("Overlooked"))
    return base.crossJoin(F.broadcast(medians)).select(
        "title", "release_year", "primary_genre", "budget_usd", "revenue_usd",
        "roi_ratio", "trailer_views", "trailer_engagement", "composite_score",
        label.alias("outcome_label"))


def _film_buzz_aggs(distinct_authors: Column) -> list[Column]:
    scored = F.count("sentiment_compound")
    return [
        F.count(F.lit(1)).alias("buzz_events"),
        distinct_authors.alias("distinct_authors"),
        scored.alias("scored_events"),
        rounded_mean("sentiment_compound", 3).alias("avg_sentiment"),
        pct(F.count_if(F.col("sentiment_label") == "positive"), scored).alias("pct_positive"),
        pct(F.count_if(F.col("sentiment_label") == "negative"), scored).alias("pct_negative"),
        F.max("event_ts").alias("last_event_ts"),
    ]


FILM_BUZZ_COLUMNS = [
    "tmdb_id", "title", "primary_genre", "release_year", "buzz_events",
    "distinct_authors", "scored_events", "avg_sentiment", "pct_positive",
    "pct_negative", "last_event_ts",
]


def _with_title_facts(per_film: DataFrame, dim_titles_df: DataFrame) -> DataFrame:
    titles = dim_titles_df.select(F.col("tmdb_id").alias("__d_id"), "primary_genre",
                                  "release_year")
    return (per_film.join(titles, per_film["tmdb_id"] == F.col("__d_id"), "left")
            .select(*FILM_BUZZ_COLUMNS))


def mart_film_buzz(stg_buzz_df: DataFrame, dim_titles_df: DataFrame) -> DataFrame:
    """Buzz per film and event title, with the catalog's genre and year.

    Events are aggregated per (film, title) before the title join, so the
    join sees one row per group however skewed the events are.  The exact
    distinct-author count is planned by Spark as a first aggregation keyed
    by (film, title, author), which spreads a hot film over many tasks.
    """
    per_film = stg_buzz_df.groupBy("tmdb_id", "title").agg(
        *_film_buzz_aggs(F.count_distinct("author")))
    return (_with_title_facts(per_film, dim_titles_df)
            .orderBy(F.col("buzz_events").desc(), F.col("last_event_ts").desc_nulls_last()))


def approx_film_buzz(stg_buzz_df: DataFrame, dim_titles_df: DataFrame,
                     precision: int = 13) -> DataFrame:
    """As ``mart_film_buzz`` with a sketched estimate of distinct authors.

    The sketch lists its values while a film has few authors and never grows
    beyond 2^``precision`` cells; 13 keeps the estimate well inside 5% of the count.
    """
    authors = F.hll_sketch_estimate(F.hll_sketch_agg("author", precision))
    per_film = stg_buzz_df.groupBy("tmdb_id", "title").agg(
        *_film_buzz_aggs(F.coalesce(authors, F.lit(0).cast("bigint"))))
    return (_with_title_facts(per_film, dim_titles_df)
            .orderBy(F.col("buzz_events").desc(), F.col("last_event_ts").desc_nulls_last()))


def mart_buzz_vs_critics(film_buzz_df: DataFrame, films_df: DataFrame,
                         min_scored: int = 30) -> DataFrame:
    """Audience positive share against the critics' score for well-discussed films."""
    buzz = film_buzz_df.filter(F.col("scored_events") >= min_scored).select(
        "tmdb_id", "title", "primary_genre", "release_year", "buzz_events",
        "scored_events", "avg_sentiment", "pct_positive", "pct_negative")
    critics = films_df.filter(F.col("rt_score").isNotNull()).select(
        F.col("tmdb_id").alias("__f_id"), F.col("rt_score").alias("critic_score"),
        "composite_score", "tmdb_rating", "roi_ratio")
    return (buzz.join(critics, buzz["tmdb_id"] == F.col("__f_id"), "inner")
            .drop("__f_id")
            .withColumn("divergence", rnd(F.col("pct_positive") - F.col("critic_score"), 1))
            .orderBy(F.col("buzz_events").desc()))


def shared_audience(stg_buzz_df: DataFrame, min_scored: int = 30, limit: int = 10,
                    tasks: int | None = None) -> DataFrame:
    """For each well-discussed film, the films whose authors overlap most with its own.

    A film counts with ``min_scored`` scored events; its audience is everyone who
    wrote about it.  Films meet through the people they share, and people who
    wrote about the same films are counted together.  Films are dealt into blocks,
    and all pairs between two blocks are counted and ranked in one task, so a task
    keeps only its own pairs however active an author or popular a film is.
    ``tasks``, by default Spark's number of shuffle partitions, should grow with the
    number of events.
    """
    tasks = tasks or int(stg_buzz_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # About eight pairs of blocks for each task, which evens out their sizes.
    blocks = math.ceil(math.sqrt(16 * tasks))
    films = stg_buzz_df.groupBy("tmdb_id").agg(F.count("sentiment_compound").alias("scored")).where(
        F.col("scored") >= min_scored).select("tmdb_id")
    members = (stg_buzz_df.where(F.col("author").isNotNull()).select("tmdb_id", "author")
               .join(films, "tmdb_id", "left_semi").distinct())
    sizes = members.groupBy("tmdb_id").agg(F.count("*").alias("authors"))
    sets = (members.groupBy("author").agg(F.sort_array(F.collect_list("tmdb_id")).alias("films"))
            .where(F.size("films") > 1).groupBy("films").agg(
                F.min("author").alias("author"), F.count("*").alias("people")))
    block = F.pmod(F.xxhash64("tmdb_id"), F.lit(blocks)).cast("int").alias("block")
    parts = (sets.select("author", "people", F.explode("films").alias("tmdb_id")).join(sizes, "tmdb_id")
             .repartition(tasks, "author").groupBy("author", "people", block)
             .agg(F.collect_list(F.struct("tmdb_id", "authors")).alias("films")))
    met = parts.join(parts.select("author", F.col("block").alias("other_block"), F.col("films").alias("others")),
                     "author").where(F.col("block") <= F.col("other_block")).repartition(
        tasks, "block", "other_block")
    pairs = (met.select("block", "other_block", "people", "others", F.explode("films").alias("a"))
             .select("block", "other_block", "people", "a", F.explode("others").alias("b"))
             .where((F.col("block") < F.col("other_block")) | (F.col("a.tmdb_id") < F.col("b.tmdb_id")))
             .groupBy("block", "other_block", F.col("a.tmdb_id").alias("film"), F.col("a.authors").alias("own"),
                      F.col("b.tmdb_id").alias("other"), F.col("b.authors").alias("others"))
             .agg(F.sum("people").alias("shared_authors")))
    overlap = F.col("shared_authors") / (F.col("own") + F.col("others") - F.col("shared_authors"))
    found = pairs.select("shared_authors", overlap.alias("overlap"), F.inline(F.array(
        F.struct(F.col("film").alias("tmdb_id"), F.col("other").alias("other_tmdb_id")),
        F.struct(F.col("other").alias("tmdb_id"), F.col("film").alias("other_tmdb_id")))))
    return ranked_per_group(found, ["tmdb_id"], [F.desc("overlap"), F.asc("other_tmdb_id")],
                            limit).select("tmdb_id", "rank", "other_tmdb_id", "shared_authors", "overlap")


def film_run_history(stg_film_lifecycle_df: DataFrame) -> DataFrame:
    """Each film's time in release as periods of constant status, from its changes.

    A delete, or a change of unknown kind, ends a period; a film that returns
    starts a new one.  Changes without a source time have no place in it.
    """
    order = ["source_ts", "kafka_offset", "change_id"]
    by_time = Window.partitionBy("tmdb_id").orderBy(*order)
    showing = F.coalesce(F.col("op_label") != "delete", F.lit(False))
    steps = stg_film_lifecycle_df.where(F.col("source_ts").isNotNull()).select(
        "tmdb_id", "title", F.col("after_status").alias("status"), "after_popularity", *order,
        showing.alias("showing"), F.lead("source_ts").over(by_time).alias("next_ts"))
    continued = F.coalesce(F.lag("showing").over(by_time), F.lit(False)) & F.lag("status").over(
        by_time).eqNullSafe(F.col("status"))
    opened = steps.withColumn("opens", F.col("showing") & ~continued)
    numbered = opened.withColumn("period", F.count_if("opens").over(by_time.rowsBetween(
        Window.unboundedPreceding, Window.currentRow)).cast("int"))
    last = F.struct(*order)
    return numbered.where("showing").groupBy("tmdb_id", "period").agg(
        F.max_by("title", last).alias("title"), F.max_by("status", last).alias("status"),
        F.min("source_ts").alias("started_at"), F.max_by("next_ts", last).alias("ended_at"),
        F.count("*").alias("changes"), F.max("after_popularity").alias("peak_popularity"))


def mart_film_lifecycle_current(stg_film_lifecycle_df: DataFrame,
                                dim_titles_df: DataFrame) -> DataFrame:
    """Current state of each film in release from its deciding change.

    The newest change by source time (NULL lowest), then offset, decides;
    only afterwards are deletes dropped, so a late, older update never
    revives a deleted film.
    """
    deciding = latest_per_key(
        stg_film_lifecycle_df, ["tmdb_id"],
        [F.col("source_ts").desc_nulls_last(), F.col("kafka_offset").desc_nulls_last(),
         F.col("change_id").desc_nulls_last()])
    return current_from_deciding(deciding, dim_titles_df)


def current_from_deciding(deciding: DataFrame, dim_titles_df: DataFrame) -> DataFrame:
    """Current films from one deciding change per film."""
    live = deciding.filter(F.col("op_label").isNotNull() & (F.col("op_label") != "delete"))
    titles = dim_titles_df.select(F.col("tmdb_id").alias("__d_id"), "primary_genre",
                                  "release_year")
    return (live.join(titles, live["tmdb_id"] == F.col("__d_id"), "left")
            .select("tmdb_id", "title", F.col("after_status").alias("status"),
                    F.col("after_popularity").alias("popularity"),
                    F.col("after_vote_count").alias("vote_count"),
                    F.col("after_vote_avg").alias("vote_average"),
                    "primary_genre", "release_year",
                    F.col("source_ts").alias("last_change_ts"))
            .orderBy(F.col("popularity").desc_nulls_last()))


def mart_lifecycle_changes(stg_film_lifecycle_df: DataFrame) -> DataFrame:
    """Every non-snapshot change, newest first, with a null-safe status flag."""
    return (stg_film_lifecycle_df
            .filter(F.col("op_label").isNotNull() & (F.col("op_label") != "snapshot"))
            .select("change_id", "tmdb_id", "title", "op_label", "before_status",
                    "after_status",
                    (~F.col("before_status").eqNullSafe(F.col("after_status")))
                    .alias("status_changed"),
                    "before_popularity", "after_popularity", "before_vote_count",
                    "after_vote_count", "source_ts", "kafka_offset")
            .orderBy(F.col("source_ts").desc_nulls_last(),
                     F.col("kafka_offset").desc_nulls_last())
            .drop("kafka_offset"))
