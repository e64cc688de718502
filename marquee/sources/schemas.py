"""Declared schemas of every input table, payload and stream message.

Nothing is inferred: tables are conformed to these types on read, and JSON
payloads are parsed with explicit schemas (missing fields become NULL, extra
fields are ignored).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(spec: str) -> StructType:
    """Builds a StructType from 'name type, name type' text."""
    types = {
        "bigint": LongType(), "int": IntegerType(), "double": DoubleType(),
        "string": StringType(), "timestamp": TimestampType(),
        "boolean": BooleanType(), "binary": BinaryType(),
    }
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


RAW_TMDB_MOVIES = _schema(
    "tmdb_id bigint, imdb_id string, title string, original_title string, "
    "release_date string, genres string, budget bigint, revenue bigint, runtime int, "
    "vote_average double, vote_count int, popularity double, status string, "
    "original_language string, production_companies string, "
    "belongs_to_collection string, overview string, _loaded_at timestamp, "
    "_batch_id string")

RAW_OMDB_ENRICHMENT = _schema(
    "imdb_id string, tmdb_id bigint, box_office string, rotten_tomatoes string, "
    "metacritic string, imdb_rating string, imdb_votes string, rated string, "
    "awards string, _loaded_at timestamp")

RAW_YOUTUBE_TRAILER_STATS = _schema(
    "tmdb_id bigint, youtube_video_id string, video_title string, view_count bigint, "
    "like_count bigint, comment_count bigint, published_at string, "
    "snapshot_at timestamp, days_before_release int, _loaded_at timestamp")

RAW_BUZZ_EVENTS = _schema(
    "event_id string, source string, tmdb_id bigint, title string, page string, "
    "text string, author string, event_time string, ingested_at timestamp, "
    "kafka_partition int, kafka_offset bigint")

RAW_BUZZ_SENTIMENT = _schema(
    "event_id string, compound double, pos double, neu double, neg double, "
    "label string, scored_at timestamp")

RAW_CDC_FILM_LIFECYCLE = _schema(
    "change_id string, op string, op_label string, tmdb_id bigint, title string, "
    "after_status string, after_popularity double, after_vote_count bigint, "
    "after_vote_avg double, before_status string, before_popularity double, "
    "before_vote_count bigint, before_vote_avg double, source_ts timestamp, "
    "lsn bigint, ingested_at timestamp, kafka_partition int, kafka_offset bigint")

FILM_LIFECYCLE = _schema(
    "tmdb_id bigint, title string, status string, popularity double, vote_count int, "
    "vote_average double, first_seen_at timestamp, updated_at timestamp")

NEWSLETTER_SUBSCRIBERS = _schema(
    "email string, genre_pref string, subscribed_at timestamp, active boolean")

SUBSCRIPTION_REQUESTS = _schema(
    "seq bigint, email string, genre string, action string, requested_at timestamp")

LANDED_RESPONSES = _schema(
    "response_id bigint, endpoint string, run_id string, page int, tmdb_id bigint, "
    "imdb_id string, video_id string, fetched_at timestamp, http_status int, "
    "payload string")

STREAM_RECORDS = _schema(
    "topic string, partition int, offset bigint, key binary, value binary, "
    "timestamp timestamp")

SENTIMENT_LEXICON = _schema("token string, valence double")

TABLES: dict[str, StructType] = {
    "raw_tmdb_movies": RAW_TMDB_MOVIES,
    "raw_omdb_enrichment": RAW_OMDB_ENRICHMENT,
    "raw_youtube_trailer_stats": RAW_YOUTUBE_TRAILER_STATS,
    "raw_buzz_events": RAW_BUZZ_EVENTS,
    "raw_buzz_sentiment": RAW_BUZZ_SENTIMENT,
    "raw_cdc_film_lifecycle": RAW_CDC_FILM_LIFECYCLE,
    "film_lifecycle": FILM_LIFECYCLE,
    "newsletter_subscribers": NEWSLETTER_SUBSCRIBERS,
    "subscription_requests": SUBSCRIPTION_REQUESTS,
    "landed_responses": LANDED_RESPONSES,
    "stream_records": STREAM_RECORDS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
}

# Load-time column of each Bronze source, as the sources declare it.
LOADED_AT_COLUMNS = {
    "raw_tmdb_movies": "_loaded_at",
    "raw_omdb_enrichment": "_loaded_at",
    "raw_youtube_trailer_stats": "_loaded_at",
    "raw_buzz_events": "ingested_at",
    "raw_buzz_sentiment": "scored_at",
    "raw_cdc_film_lifecycle": "ingested_at",
}

# ---------------------------------------------------------------- payloads

DISCOVER_PAGE = StructType([
    StructField("page", IntegerType()),
    StructField("total_pages", IntegerType()),
    StructField("results", ArrayType(StructType([
        StructField("id", LongType()),
        StructField("title", StringType()),
        StructField("name", StringType()),
        StructField("popularity", DoubleType()),
        StructField("vote_count", IntegerType()),
        StructField("vote_average", DoubleType()),
    ]))),
])

MOVIE_DETAIL = StructType([
    StructField("id", LongType()),
    StructField("imdb_id", StringType()),
    StructField("title", StringType()),
    StructField("original_title", StringType()),
    StructField("release_date", StringType()),
    StructField("budget", LongType()),
    StructField("revenue", LongType()),
    StructField("runtime", IntegerType()),
    StructField("vote_average", DoubleType()),
    StructField("vote_count", IntegerType()),
    StructField("popularity", DoubleType()),
    StructField("status", StringType()),
    StructField("original_language", StringType()),
    StructField("overview", StringType()),
])

CRITIC_PAYLOAD = StructType([
    StructField("Response", StringType()),
    StructField("BoxOffice", StringType()),
    StructField("Ratings", ArrayType(StructType([
        StructField("Source", StringType()),
        StructField("Value", StringType()),
    ]))),
    StructField("Metascore", StringType()),
    StructField("imdbRating", StringType()),
    StructField("imdbVotes", StringType()),
    StructField("Rated", StringType()),
    StructField("Awards", StringType()),
])

TRAILER_SEARCH = StructType([
    StructField("items", ArrayType(StructType([
        StructField("id", StructType([StructField("videoId", StringType())])),
        StructField("snippet", StructType([
            StructField("title", StringType()),
            StructField("publishedAt", StringType()),
        ])),
    ]))),
])

VIDEO_STATS = StructType([
    StructField("items", ArrayType(StructType([
        StructField("statistics", StructType([
            StructField("viewCount", StringType()),
            StructField("likeCount", StringType()),
            StructField("commentCount", StringType()),
        ])),
    ]))),
])

COMMENT_PAGE = StructType([
    StructField("items", ArrayType(StructType([
        StructField("snippet", StructType([
            StructField("topLevelComment", StructType([
                StructField("id", StringType()),
                StructField("snippet", StructType([
                    StructField("textDisplay", StringType()),
                    StructField("authorDisplayName", StringType()),
                    StructField("publishedAt", StringType()),
                ])),
            ])),
        ])),
    ]))),
])

SOCIAL_MESSAGE = StructType([
    StructField("kind", StringType()),
    StructField("did", StringType()),
    StructField("commit", StructType([
        StructField("operation", StringType()),
        StructField("collection", StringType()),
        StructField("record", StructType([
            StructField("text", StringType()),
            StructField("langs", ArrayType(StringType())),
            StructField("createdAt", StringType()),
        ])),
    ])),
])

WIKI_CHANGE = StructType([
    StructField("wiki", StringType()),
    StructField("type", StringType()),
    StructField("title", StringType()),
    StructField("comment", StringType()),
    StructField("user", StringType()),
    StructField("timestamp", StringType()),
    StructField("meta", StructType([StructField("dt", StringType())])),
])

# Buzz event message: every field is read as text first so numbers and odd
# types survive; tmdb_id is then narrowed to an integer where it is one.
BUZZ_MESSAGE = StructType([
    StructField(name, StringType()) for name in
    ("event_id", "source", "tmdb_id", "title", "page", "text", "author", "event_time")
])

_IMAGE = StructType([
    StructField("tmdb_id", LongType()),
    StructField("title", StringType()),
    StructField("status", StringType()),
    StructField("popularity", DoubleType()),
    StructField("vote_count", LongType()),
    StructField("vote_average", DoubleType()),
])

CHANGE_ENVELOPE = StructType([
    StructField("op", StringType()),
    StructField("ts_ms", LongType()),
    StructField("source", StructType([StructField("lsn", LongType())])),
    StructField("before", _IMAGE),
    StructField("after", _IMAGE),
])

# Full row image of the operational table, as change envelopes carry it.
STATE_IMAGE = StructType([
    StructField("tmdb_id", LongType()),
    StructField("title", StringType()),
    StructField("status", StringType()),
    StructField("popularity", DoubleType()),
    StructField("vote_count", IntegerType()),
    StructField("vote_average", DoubleType()),
    StructField("first_seen_at", TimestampType()),
    StructField("updated_at", TimestampType()),
])
