"""Entry points of the audience-buzz and sentiment queries.

Each function takes a session and a folder of input tables.  Clock parameters
default to the current time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import buzz, sentiment, silver
from marquee.plans.jobs import append_sentiment
from marquee.plans.warehouse import Warehouse
from marquee.session import new_run_folder
from marquee.sources import records as rec
from marquee.sources.tables import Source
from marquee.streaming import producers, transport


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _stg_movies(src: Source) -> DataFrame:
    return silver.stg_movies(src("raw_tmdb_movies"))


def comment_targets(spark: SparkSession, source_dir: str, limit: int = 200) -> DataFrame:
    src = Source(spark, source_dir)
    return buzz.comment_targets(src("raw_youtube_trailer_stats"), _stg_movies(src), limit)


def comment_events(spark: SparkSession, source_dir: str, pages: int = 1) -> DataFrame:
    src = Source(spark, source_dir)
    targets = buzz.comment_targets(src("raw_youtube_trailer_stats"), _stg_movies(src))
    return buzz.comment_events(src("landed_responses"), targets, pages)


def social_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    records = rec.of_topic(Source(spark, source_dir)("stream_records"), rec.SOCIAL_TOPIC)
    return rec.social_posts(records)


def title_watchlist(spark: SparkSession, source_dir: str) -> DataFrame:
    return buzz.title_watchlist(_stg_movies(Source(spark, source_dir)))


def match_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Source(spark, source_dir)
    posts = rec.social_posts(rec.of_topic(src("stream_records"), rec.SOCIAL_TOPIC))
    return buzz.match_mentions(posts, buzz.title_watchlist(_stg_movies(src)))


def wiki_edit_events(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Source(spark, source_dir)
    return buzz.wiki_edit_events(src("stream_records"), _stg_movies(src))


def publish_buzz_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes the events of all three producers on the buzz topic; returns its records."""
    src = Source(spark, source_dir)
    movies = _stg_movies(src)
    targets = buzz.comment_targets(src("raw_youtube_trailer_stats"), movies)
    comments = buzz.comment_events(src("landed_responses"), targets)
    posts = rec.social_posts(rec.of_topic(src("stream_records"), rec.SOCIAL_TOPIC))
    mentions = buzz.match_mentions(posts, buzz.title_watchlist(movies))
    edits = buzz.wiki_edit_events(src("stream_records"), movies)
    topic_dir = f"{new_run_folder(spark, 'topics')}/{rec.BUZZ_TOPIC}"
    transport.publish(buzz.buzz_records(comments, mentions, edits), topic_dir, rec.BUZZ_TOPIC)
    return producers.read_published(spark, topic_dir)


def feed_yield(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Source(spark, source_dir)
    movies = _stg_movies(src)
    records = src("stream_records")
    social = rec.of_topic(records, rec.SOCIAL_TOPIC)
    targets = buzz.comment_targets(src("raw_youtube_trailer_stats"), movies)
    comments = buzz.comment_events(src("landed_responses"), targets)
    mentions = buzz.match_mentions(rec.social_posts(social), buzz.title_watchlist(movies))
    scanned_wiki = rec.wiki_changes(rec.of_topic(records, rec.WIKI_TOPIC))
    edits = buzz.wiki_edit_events(records, movies)
    return buzz.feed_yield(rec.post_messages(social), mentions, scanned_wiki, edits,
                           targets, comments)


def score_sentiment(spark: SparkSession, source_dir: str, scored_at=None) -> DataFrame:
    src = Source(spark, source_dir)
    return sentiment.score_sentiment(src("raw_buzz_events"), src("sentiment_lexicon"),
                                     scored_at or _now())


def update_sentiment(spark: SparkSession, source_dir: str, scored_at=None,
                     rescore: bool = False) -> DataFrame:
    """Appends missing scores to the stored ones in a new warehouse; returns the new scores."""
    warehouse = Warehouse(spark, new_run_folder(spark, "warehouse"), seed_dir=source_dir)
    return append_sentiment(warehouse, Source(spark, source_dir)("sentiment_lexicon"),
                            scored_at or _now(), rescore)


def sentiment_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return sentiment.sentiment_distribution(Source(spark, source_dir)("raw_buzz_sentiment"))
