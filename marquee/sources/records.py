"""Decoders of transport records (topic, partition, offset, key, value).

The same functions serve a batch DataFrame and a streaming one: they are
stateless row transformations, so a stream read of the records decodes
exactly like a batch read.  The record frame has the shape of Spark's Kafka
source (binary key and value), so a Kafka read plugs in unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.sources.schemas import BUZZ_MESSAGE, CHANGE_ENVELOPE, SOCIAL_MESSAGE, WIKI_CHANGE

BUZZ_TOPIC = "buzz_events"
CHANGE_TOPIC = "cdc.public.film_lifecycle"
SOCIAL_TOPIC = "social_firehose"
WIKI_TOPIC = "wiki_recentchange"

# Change operation codes and their labels; other codes pass through as given.
OP_LABELS = {"c": "insert", "u": "update", "d": "delete", "r": "snapshot"}


def of_topic(records: DataFrame, topic: str) -> DataFrame:
    return records.filter(F.col("topic") == topic)


def value_text(records: DataFrame) -> Column:
    return F.col("value").cast("string")


def is_json_object(text: Column) -> Column:
    return F.json_object_keys(text).isNotNull()


def parsed_once(parsed: Column) -> Column:
    """The parsed message as a column computed once per record.

    Several predicates read fields of the parsed message; Catalyst would
    push each of them below the projection and parse the JSON once per
    predicate.  A one-element ``explode`` is a generator, below which
    predicates on its output are not pushed, so the text is parsed once.
    """
    return F.explode(F.array(parsed))


# ------------------------------------------------------------ buzz events

def decode_buzz(records: DataFrame, ingested_at) -> DataFrame:
    """Buzz records as Bronze buzz rows; non-object values are left out.

    A missing or empty ``event_id`` gets the first 16 hex characters of the
    SHA-256 of ``<topic>-<partition>-<offset>``, so a redelivered record gets
    the same id every time.
    """
    text = value_text(records)
    parsed = records.select("topic", "partition", "offset", text.alias("__v")).filter(
        is_json_object(F.col("__v"))).withColumn("m", F.from_json("__v", BUZZ_MESSAGE))
    fallback_id = F.substring(
        F.sha2(F.concat_ws("-", "topic", F.col("partition").cast("string"),
                           F.col("offset").cast("string")), 256), 1, 16)
    tmdb_text = F.trim(F.col("m.tmdb_id"))
    return parsed.select(
        F.when(F.col("m.event_id") != "", F.col("m.event_id")).otherwise(fallback_id)
        .alias("event_id"),
        F.col("m.source").alias("source"),
        F.when(tmdb_text.rlike(r"^-?[0-9]+$"), tmdb_text).try_cast("bigint").alias("tmdb_id"),
        F.col("m.title").alias("title"),
        F.col("m.page").alias("page"),
        F.col("m.text").alias("text"),
        F.col("m.author").alias("author"),
        F.col("m.event_time").alias("event_time"),
        _ts(ingested_at).alias("ingested_at"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
    )


def undecodable(records: DataFrame) -> DataFrame:
    """Records whose value is NULL or not a JSON object (kept aside, not landed)."""
    return records.filter(~F.coalesce(is_json_object(value_text(records)), F.lit(False)))


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value.cast("timestamp")
    return F.lit(str(value)).cast("timestamp")


# ------------------------------------------------------------ change envelopes

def op_label(op: Column) -> Column:
    label = F.when(op.isNull(), F.lit(None).cast("string"))
    for code, name in OP_LABELS.items():
        label = label.when(op == code, name)
    return label.otherwise(op)


def decode_changes(records: DataFrame, ingested_at) -> DataFrame:
    """Change envelopes flattened to Bronze change rows.

    Tombstones (NULL values) are skipped and non-object values left out.  Id
    and title come from the after image, else the before image; the source
    time is the top-level ``ts_ms``, NULL when 0 or absent.
    """
    text = value_text(records)
    env = (records.filter(F.col("value").isNotNull())
           .select("partition", "offset", text.alias("__v"))
           .filter(is_json_object(F.col("__v")))
           .withColumn("e", F.from_json("__v", CHANGE_ENVELOPE)))
    after, before = F.col("e.after"), F.col("e.before")
    ts_ms = F.col("e.ts_ms")
    return env.select(
        F.concat_ws("-", F.col("partition").cast("string"), F.col("offset").cast("string"))
        .alias("change_id"),
        F.col("e.op").alias("op"),
        op_label(F.col("e.op")).alias("op_label"),
        F.when(after.isNotNull(), after["tmdb_id"]).otherwise(before["tmdb_id"])
        .alias("tmdb_id"),
        F.when(after.isNotNull(), after["title"]).otherwise(before["title"]).alias("title"),
        after["status"].alias("after_status"),
        after["popularity"].alias("after_popularity"),
        after["vote_count"].alias("after_vote_count"),
        after["vote_average"].alias("after_vote_avg"),
        before["status"].alias("before_status"),
        before["popularity"].alias("before_popularity"),
        before["vote_count"].alias("before_vote_count"),
        before["vote_average"].alias("before_vote_avg"),
        F.when(ts_ms != 0, F.timestamp_millis(ts_ms)).alias("source_ts"),
        F.col("e.source.lsn").alias("lsn"),
        _ts(ingested_at).alias("ingested_at"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
    )


def undecodable_changes(records: DataFrame) -> DataFrame:
    """Non-tombstone change records whose value is not a JSON object."""
    return records.filter(F.col("value").isNotNull()
                          & ~F.coalesce(is_json_object(value_text(records)), F.lit(False)))


# ------------------------------------------------------------ social posts

def post_messages(records: DataFrame) -> DataFrame:
    """Firehose messages that create a post (before text and language filters)."""
    m = parsed_once(F.from_json(value_text(records), SOCIAL_MESSAGE))
    return (records.select("partition", "offset", m.alias("m"))
            .filter((F.col("m.kind") == "commit") & (F.col("m.commit.operation") == "create")
                    & (F.col("m.commit.collection") == "app.bsky.feed.post")))


def social_posts(records: DataFrame) -> DataFrame:
    """English original posts with text.

    ``langs`` must be absent, empty or contain exactly ``en``.
    """
    langs = F.col("m.commit.record.langs")
    text = F.col("m.commit.record.text")
    return (post_messages(records)
            .filter((text != "") & (langs.isNull() | (F.size(langs) == 0)
                                    | F.array_contains(langs, "en")))
            .select("partition", "offset", F.col("m.did").alias("did"),
                    text.alias("text"), langs.alias("langs"),
                    F.col("m.commit.record.createdAt").alias("created_at")))


# ------------------------------------------------------------ page edits

def wiki_changes(records: DataFrame) -> DataFrame:
    """Parsed ``data:`` lines of English-encyclopedia edits and page creations."""
    lines = (records.select(value_text(records).alias("__v"))
             .filter(F.col("__v").startswith("data: "))
             .select(F.substring(F.col("__v"), 7, 1 << 30).alias("__j"))
             .filter(is_json_object(F.col("__j")))
             .select(parsed_once(F.from_json("__j", WIKI_CHANGE)).alias("w")))
    return lines.filter((F.col("w.wiki") == "enwiki") & F.col("w.type").isin("edit", "new"))
