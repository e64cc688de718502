"""Buzz producers: post selection, title matching, page edits, publishing round trip."""

from __future__ import annotations

import json

import pytest

from conftest import data_dir
from marquee.plans import buzz_queries, job_queries
from marquee.sources import records as rec
from marquee.sources.schemas import STREAM_RECORDS


def _records(spark, topic, values):
    rows = [(topic, 0, i, None, None if v is None else v.encode(), None)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, STREAM_RECORDS)


def _post(text, langs="absent", kind="commit", op="create"):
    record = {"text": text, "createdAt": "2025-01-01T00:00:00Z"}
    if langs != "absent":
        record["langs"] = langs
    return json.dumps({"did": "did:x", "kind": kind, "commit": {
        "operation": op, "collection": "app.bsky.feed.post", "record": record}})


def test_social_posts_language_rule(spark):
    values = [_post("a", "absent"), _post("b", []), _post("c", ["en"]), _post("d", ["en-US"]),
              _post("", ["en"]), _post("f", ["en"], op="delete"), "not json", None]
    got = [r["text"] for r in rec.social_posts(_records(spark, rec.SOCIAL_TOPIC, values))
           .orderBy("offset").collect()]
    assert got == ["a", "b", "c"]


def _watch(spark, titles):
    rows = [(t.lower(), i + 1, t, " " in t.lower()) for i, t in enumerate(titles)]
    return spark.createDataFrame(rows, "title_lower string, tmdb_id bigint, title string, "
                                       "multi_word boolean")


@pytest.mark.parametrize("query", [
    buzz_queries.match_mentions,
    buzz_queries.feed_yield,
    buzz_queries.publish_buzz_events,
    job_queries.social_buzz_stream,
])
def test_word_runs_of_posts_are_not_held_in_memory(spark, query):
    spark.conf.set("spark.sql.maxBroadcastTableSize", "8m")
    try:
        assert query(spark, data_dir("sf0.01")).count()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
