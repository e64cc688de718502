"""Dashboard queries over the Gold models.

``films`` is the fact joined to its titles (see ``gold.films``), ``hype`` the
hype-versus-revenue mart, ``titles`` the title dimension and ``current`` the
films in release.  Every top-k has a final unique tie-break, and lists carry a
1-based rank assigned after the limit.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.expressions import (
    exact_medians,
    pct,
    ranked,
    ranked_per_group,
    rnd,
    rounded_mean,
)


def headline_metrics(titles: DataFrame) -> DataFrame:
    """Films, first and last release year and number of primary genres."""
    return titles.agg(F.count(F.lit(1)).alias("total_films"),
                      F.min("release_year").alias("first_year"),
                      F.max("release_year").alias("last_year"),
                      F.count_distinct("primary_genre").alias("genres"))


def roi_summary(fact: DataFrame) -> DataFrame:
    """Catalog-wide mean and exact median ROI and profitable share."""
    summary = fact.agg(rounded_mean("roi_ratio", 2).alias("avg_roi"),
                       pct(F.count_if(F.col("is_profitable")), F.count("roi_ratio"))
                       .alias("profitable_pct"))
    return summary.crossJoin(exact_medians(fact, "roi_ratio")).select(
        "avg_roi", rnd("__median", 2).alias("median_roi"), "profitable_pct")


def top_roi_films(films: DataFrame, limit: int = 10) -> DataFrame:
    """Highest ROI among budgets of at least one million."""
    pool = films.filter(F.col("roi_ratio").isNotNull() & (F.col("budget_usd") >= 1_000_000))
    top = ranked(pool, [F.col("roi_ratio").desc(), F.col("tmdb_id").asc()], limit)
    return top.select("rank", "tmdb_id", "title", "release_year", "primary_genre",
                      "budget_usd", "revenue_usd", "roi_ratio", "tmdb_rating")


def genre_leaderboard(films: DataFrame, limit: int = 8, min_films: int = 10) -> DataFrame:
    """Genres with at least ``min_films`` films ranked by their rounded mean ROI."""
    per_genre = (films.filter(F.col("primary_genre").isNotNull())
                 .groupBy("primary_genre")
                 .agg(F.count(F.lit(1)).alias("films"),
                      rounded_mean("roi_ratio", 2).alias("avg_roi"),
                      rounded_mean("tmdb_rating", 2).alias("avg_rating"))
                 .filter(F.col("films") >= min_films))
    top = ranked(per_genre, [F.col("avg_roi").desc_nulls_last(),
                             F.col("primary_genre").asc()], limit)
    return top.select("rank", "primary_genre", "films", "avg_roi", "avg_rating")


def featured_pool(films: DataFrame, limit: int = 60) -> DataFrame:
    """Acclaimed films: composite >= 80 with audience and critic scores present."""
    pool = films.filter((F.col("composite_score") >= 80) & F.col("tmdb_rating").isNotNull()
                        & F.col("rt_score").isNotNull())
    strength = F.col("composite_score") + F.lit(5.0) * F.col("tmdb_rating")
    top = ranked(pool, [strength.desc(), F.col("tmdb_id").asc()], limit)
    return top.select("rank", "tmdb_id", "title", "release_year", "primary_genre",
                      "composite_score", "tmdb_rating", "rt_score", "metacritic_score",
                      "roi_ratio", "won_oscar", "oscar_wins")


def film_of_the_day(pool: DataFrame, day: dt.date | str) -> DataFrame:
    """The pool row at rank (day-of-year mod pool size) + 1; no row for an empty pool.

    The pool is bounded by its limit, so counting it in one window is cheap.
    """
    d = F.dayofyear(F.lit(str(day)).cast("date"))
    n = F.count(F.lit(1)).over(Window.partitionBy())
    return (pool.withColumn("__n", n)
            .filter(F.col("rank") == F.pmod(d, F.col("__n")) + 1)
            .drop("__n"))


def ticker_films(current: DataFrame, limit: int = 30) -> DataFrame:
    """Most popular films in release."""
    top = ranked(current, [F.col("popularity").desc_nulls_last(), F.col("tmdb_id").asc()],
                 limit)
    return top.select("rank", "tmdb_id", "title", "popularity", "status")


def critical_summary(fact: DataFrame) -> DataFrame:
    """Films with a composite score, its mean, Oscar winners and critic coverage."""
    scored = F.count("composite_score")
    winners = F.count_if(F.col("won_oscar"))
    return fact.agg(scored.alias("scored"),
                    rounded_mean("composite_score", 1).alias("avg_composite"),
                    winners.alias("oscar_winners"),
                    F.count("rt_score").alias("with_rt"),
                    pct(winners, scored).alias("winners_pct"))


def best_reviewed(films: DataFrame, limit: int = 12) -> DataFrame:
    """Non-NULL composite, ranked by composite then critics' score."""
    pool = films.filter(F.col("composite_score").isNotNull())
    top = ranked(pool, [F.col("composite_score").desc(), F.col("rt_score").desc_nulls_last(),
                        F.col("tmdb_id").asc()], limit)
    return top.select("rank", "tmdb_id", "title", "release_year", "primary_genre",
                      "composite_score", "rt_score", "metacritic_score", "imdb_rating",
                      "won_oscar", "oscar_wins")


def _score_gap(films: DataFrame, gap: Column, limit: int) -> DataFrame:
    pool = films.filter(F.col("rt_score").isNotNull() & F.col("metacritic_score").isNotNull()
                        & F.col("tmdb_rating").isNotNull()
                        & (F.col("tmdb_vote_count") >= 1000))
    top = ranked(pool.withColumn("__gap", gap),
                 [F.col("__gap").desc(), F.col("tmdb_id").asc()], limit)
    return top.select("rank", "tmdb_id", "title", "release_year", "rt_score",
                      rnd(F.col("tmdb_rating") * 10, 0).alias("audience_score"),
                      rnd("__gap", 0).alias("gap"))


def audience_over_critics(films: DataFrame, limit: int = 7) -> DataFrame:
    """Widely voted films the audience rates above the critics (unrounded gap)."""
    return _score_gap(films, F.col("tmdb_rating") * 10 - F.col("rt_score"), limit)


def critics_over_audience(films: DataFrame, limit: int = 7) -> DataFrame:
    """Widely voted films the critics rate above the audience (unrounded gap)."""
    return _score_gap(films, F.col("rt_score") - F.col("tmdb_rating") * 10, limit)


def hype_scatter(hype: DataFrame) -> DataFrame:
    """Every hype-labelled film: views against ROI, with composite and label."""
    return hype.select("title", "release_year", "primary_genre", "trailer_views",
                       "roi_ratio", "composite_score", "outcome_label")


def hype_counts(hype: DataFrame) -> DataFrame:
    """Films per hype label with mean ROI and mean trailer views."""
    return hype.groupBy("outcome_label").agg(
        F.count(F.lit(1)).alias("films"),
        rounded_mean("roi_ratio", 1).alias("avg_roi"),
        rounded_mean("trailer_views", 0).alias("avg_views"))


def hype_examples(hype: DataFrame, labels: Sequence[str] = ("Overhyped", "Hidden gem"),
                  limit: int = 6) -> DataFrame:
    """Most viewed films of each requested label.

    ``row_number() <= limit`` per label lets Spark keep only ``limit`` rows
    per label in every task before the shuffle.
    """
    rows = hype.filter(F.col("outcome_label").isin(list(labels)))
    top = ranked_per_group(rows, ["outcome_label"],
                           [F.col("trailer_views").desc_nulls_last(),
                            F.col("title").asc_nulls_last(),
                            F.col("release_year").asc_nulls_last(),
                            F.col("roi_ratio").asc_nulls_last()], limit)
    return (top.select("outcome_label", "rank", "title", "release_year", "trailer_views",
                       "roi_ratio")
            .orderBy("outcome_label", "rank"))


def like_pattern(q: str) -> str:
    """``%q%`` for LIKE with ``%``/``_`` kept as wildcards and backslash literal."""
    return "%" + q.lower().replace("\\", "\\\\") + "%"


def search_films(titles: DataFrame, q: str, limit: int = 8) -> DataFrame:
    """Titles containing ``q`` (case-insensitive, wildcards allowed), newest first."""
    if q is None or len(q) < 2:
        return ranked(titles.limit(0), [F.col("tmdb_id").asc()], None).select(
            "rank", "tmdb_id", "title", "release_year")
    hits = titles.filter(F.lower("title").like(like_pattern(q)))
    top = ranked(hits, [F.col("release_year").desc_nulls_last(), F.col("title").asc_nulls_last(),
                        F.col("tmdb_id").asc()], limit)
    return top.select("rank", "tmdb_id", "title", "release_year")


def _with_hype_label(films: DataFrame, hype: DataFrame) -> DataFrame:
    """Films left-joined to every hype row with exactly the same title."""
    labels = hype.select(F.col("title").alias("__h_title"), "outcome_label")
    return films.join(labels, films["title"] == F.col("__h_title"), "left").drop("__h_title")


def film_verdict(films: DataFrame, hype: DataFrame, title: str) -> DataFrame:
    """The verdict card of one title (case-insensitive exact match)."""
    wanted = F.lower("title") == F.lower(F.lit(title))
    joined = _with_hype_label(films.filter(wanted), hype.filter(wanted))
    top = joined.orderBy(F.col("tmdb_id").asc(), F.col("outcome_label").asc_nulls_last(),
                         F.col("rt_score").desc_nulls_last(),
                         F.col("composite_score").desc_nulls_last()).limit(1)
    return top.select("tmdb_id", "title", "release_year", "primary_genre", "composite_score",
                      "rt_score", "tmdb_rating", "roi_ratio", "outcome_label", "won_oscar",
                      "oscar_wins")


def _genre(*names: str) -> Column:
    return F.col("primary_genre").isin(list(names))


def mood_rules() -> dict[str, Column]:
    """Mood rules of the discovery page: mood -> predicate over a film row."""
    c = F.col
    return {
        "prestige": _genre("Drama", "Biography") & (c("composite_score") >= 75)
        & (c("won_oscar") | (c("rt_score") >= 80)),
        "blockbuster": _genre("Action", "Adventure", "Science Fiction")
        & (c("roi_ratio") >= 2) & (c("budget_usd") >= 50_000_000),
        "feel-good": _genre("Comedy", "Animation", "Family", "Romance")
        & (c("tmdb_rating") >= 7.0) & (c("composite_score") >= 60),
        "mind-bending": _genre("Science Fiction", "Thriller", "Mystery", "Horror")
        & (c("composite_score") >= 65) & (c("tmdb_rating") >= 6.5),
        "hidden-gem": (c("outcome_label") == "Hidden gem") & (c("composite_score") >= 60),
        "dark-slow-burn": _genre("Drama", "Thriller", "Crime")
        & (c("rt_score") >= 75) & (c("composite_score") >= 70),
    }


def discover_by_mood(films: DataFrame, hype: DataFrame, moods: Sequence[str] | None = None,
                     limit: int = 24) -> DataFrame:
    """Films per mood, best composite first.

    One pass tags each film row with every mood it satisfies and explodes the
    tags, instead of scanning the films once per mood.
    """
    rules = mood_rules()
    chosen = list(rules) if moods is None else list(moods)
    unknown = [m for m in chosen if m not in rules]
    if unknown:
        raise ValueError(f"unknown mood(s): {unknown}; known: {sorted(rules)}")
    tagged = _with_hype_label(films, hype).withColumn(
        "__moods", F.array_compact(F.array(*[F.when(rules[m], F.lit(m)) for m in chosen])))
    rows = tagged.filter(F.size("__moods") > 0).withColumn("mood", F.explode("__moods"))
    top = ranked_per_group(rows, ["mood"], [F.col("composite_score").desc_nulls_last(),
                                            F.col("tmdb_id").asc()], limit)
    return (top.select("mood", "rank", "tmdb_id", "title", "release_year", "primary_genre",
                       "composite_score", "rt_score", "tmdb_rating", "roi_ratio")
            .orderBy("mood", "rank"))
