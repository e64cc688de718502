"""Silver layer: one cleaned, typed row per entity, deduplicated from Bronze.

Each model is a lazy DataFrame over its Bronze input.  Deduplication keeps the
newest delivery per key with ``latest_per_key`` and only then applies the
filters that must follow it (a film whose newest row has a bad date is dropped
even when an older row had a good one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from marquee.functions.expressions import (
    digits_only,
    iso_instant,
    latest_per_key,
    na_to_null,
    nullif_zero,
    rnd,
    strict_date,
)

_NAMED_LIST = ArrayType(StructType([
    StructField("id", LongType()), StructField("name", StringType())]))
_COLLECTION = StructType([
    StructField("id", LongType()), StructField("name", StringType())])


def stg_movies(raw_tmdb_movies: DataFrame) -> DataFrame:
    """One analytic row per released film.

    Newest load per ``tmdb_id`` (ties: higher popularity, higher vote count,
    lower batch id), then only films whose release date is a real
    ``YYYY-MM-DD`` day.  Zero money and runtime mean unknown.
    """
    latest = latest_per_key(
        raw_tmdb_movies, ["tmdb_id"],
        [F.col("_loaded_at").desc_nulls_last(), F.col("popularity").desc_nulls_last(),
         F.col("vote_count").desc_nulls_last(), F.col("_batch_id").asc_nulls_last()])
    dated = latest.withColumn("__date", strict_date("release_date")).filter(
        F.col("__date").isNotNull())
    genres = F.coalesce(
        F.transform(F.from_json("genres", _NAMED_LIST), lambda g: g["name"]),
        F.array().cast(ArrayType(StringType())))
    collection = F.from_json("belongs_to_collection", _COLLECTION)
    companies = F.from_json("production_companies", _NAMED_LIST)
    year = F.year("__date")
    return dated.select(
        F.col("tmdb_id").alias("movie_id"),
        "title",
        "original_title",
        F.col("__date").alias("release_date"),
        year.cast("int").alias("release_year"),
        (F.floor(year / 10) * 10).cast("int").alias("release_decade"),
        genres.alias("genres_array"),
        F.get(genres, 0).alias("primary_genre"),
        nullif_zero("budget").cast("bigint").alias("budget_usd"),
        nullif_zero("revenue").cast("bigint").alias("revenue_usd"),
        nullif_zero("runtime").cast("int").alias("runtime_minutes"),
        rnd("vote_average", 1).alias("tmdb_rating"),
        F.col("vote_count").cast("int").alias("tmdb_vote_count"),
        F.col("popularity").alias("popularity_score"),
        F.col("status").alias("content_status"),
        "original_language",
        collection["id"].cast("string").alias("collection_id"),
        collection["name"].alias("collection_name"),
        F.get(companies, 0)["name"].alias("production_company"),
        "_loaded_at",
    )


def stg_enrichment(raw_omdb_enrichment: DataFrame) -> DataFrame:
    """One row per IMDb id with numbers parsed from the critic display strings.

    ``N/A`` is NULL everywhere but in the awards text.  Award counts are the
    first ``Won <n> Oscar``, ``<n> win`` and ``<n> nomination`` (case-sensitive);
    ``won_oscar`` is the case-insensitive ``won...oscar`` prefix test.
    """
    latest = latest_per_key(
        raw_omdb_enrichment, ["imdb_id"],
        [F.col("_loaded_at").desc_nulls_last(), F.col("tmdb_id").desc_nulls_last()])

    def award_count(pattern: str):
        found = F.regexp_extract("awards", pattern, 1)
        return F.when(found != "", found).try_cast("int")

    return latest.select(
        "imdb_id",
        "tmdb_id",
        digits_only(na_to_null("box_office")).alias("box_office_usd"),
        digits_only(na_to_null("rotten_tomatoes")).try_cast("int").alias("rt_score"),
        rnd(na_to_null("metacritic").try_cast("double"), 0).try_cast("int")
        .alias("metacritic_score"),
        na_to_null("imdb_rating").try_cast("decimal(3,1)").alias("imdb_rating"),
        digits_only(na_to_null("imdb_votes")).alias("imdb_votes"),
        na_to_null("rated").alias("mpaa_rating"),
        F.col("awards").ilike("won%oscar%").alias("won_oscar"),
        award_count(r"Won ([0-9]+) Oscar").alias("oscar_wins"),
        award_count(r"([0-9]+) win").alias("total_award_wins"),
        award_count(r"([0-9]+) nomination").alias("total_nominations"),
        "_loaded_at",
    )


def stg_trailer_engagement(raw_youtube_trailer_stats: DataFrame) -> DataFrame:
    """Newest trailer snapshot per film with (likes + comments) / views."""
    latest = latest_per_key(
        raw_youtube_trailer_stats, ["tmdb_id"],
        [F.col("snapshot_at").desc_nulls_last(), F.col("_loaded_at").desc_nulls_last(),
         F.col("youtube_video_id").desc_nulls_last()])
    return latest.select(
        "tmdb_id", "youtube_video_id", "video_title", "view_count", "like_count",
        "comment_count",
        rnd(F.try_divide((F.col("like_count") + F.col("comment_count")).cast("double"),
                         F.col("view_count")), 5).alias("engagement_rate"),
        "days_before_release", "snapshot_at",
    )


# Deliveries tied on time and offset: prefer the more complete one.
BUZZ_TIEBREAK = ("tmdb_id", "title", "author", "event_time", "source", "page")


def stg_buzz(raw_buzz_events: DataFrame, raw_buzz_sentiment: DataFrame,
             text_tiebreak: bool = True) -> DataFrame:
    """Newest delivery per buzz event, film events only, with stored sentiment.

    Deliveries tied on every other column are finally ordered by their text.
    Models that never use the text pass ``text_tiebreak=False``: the rows
    left to choose between then differ only in text, so their result is the
    same and the scan skips the text column.  The dedup and the sentiment
    join both partition on ``event_id``, so the join reuses the dedup's
    shuffle on the event side.
    """
    tiebreak = BUZZ_TIEBREAK + (("text",) if text_tiebreak else ())
    latest = latest_per_key(
        raw_buzz_events, ["event_id"],
        [F.col("ingested_at").desc_nulls_last(), F.col("kafka_offset").desc_nulls_last()]
        + [F.col(c).desc_nulls_last() for c in tiebreak])
    events = latest.filter(F.col("tmdb_id").isNotNull())
    scores = raw_buzz_sentiment.select(
        "event_id", F.col("compound").alias("sentiment_compound"),
        F.col("label").alias("sentiment_label"))
    return events.join(scores, "event_id", "left").select(
        "event_id", "source", "tmdb_id", "title", "page",
        F.col("text").alias("edit_summary"), "author",
        iso_instant("event_time").alias("event_ts"), "ingested_at",
        "sentiment_compound", "sentiment_label",
    )


def stg_film_lifecycle(raw_cdc_film_lifecycle: DataFrame) -> DataFrame:
    """Newest delivery per change id, film changes only."""
    latest = latest_per_key(
        raw_cdc_film_lifecycle, ["change_id"],
        [F.col("ingested_at").desc_nulls_last(), F.col("kafka_offset").desc_nulls_last()])
    return latest.filter(F.col("tmdb_id").isNotNull()).select(
        "change_id", "op", "op_label", "tmdb_id", "title", "after_status",
        "after_popularity", "after_vote_count", "after_vote_avg", "before_status",
        "before_popularity", "before_vote_count", "before_vote_avg", "source_ts",
        "ingested_at", "kafka_offset",
    )
