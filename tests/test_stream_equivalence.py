"""Stream queries over whole tables equal their batch counterparts."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from conftest import data_dir
from marquee.plans import catalog_queries, job_queries
from marquee.sources import records as rec
from marquee.sources.tables import Source

SCALES = ["sf0.01", "odd"]


def _values(df):
    return sorted((r["key"], json.dumps(json.loads(r["value"]), sort_keys=True))
                  for r in df.collect())


@pytest.mark.parametrize("scale", SCALES)
def test_incremental_marts_equal_full_rebuilds(spark, scale):
    folder = data_dir(scale)
    assert not diff_rows(job_queries.film_buzz_stream(spark, folder).collect(),
                         catalog_queries.film_buzz(spark, folder).collect())
    assert not diff_rows(job_queries.lifecycle_current_stream(spark, folder).collect(),
                         catalog_queries.film_lifecycle_current(spark, folder).collect())


@pytest.mark.parametrize("scale", SCALES)
def test_landings_equal_batch_decoding(spark, scale):
    folder = data_dir(scale)
    records = Source(spark, folder)("stream_records")
    landed = job_queries.land_buzz_stream(spark, folder)
    at = landed.agg(F.max("ingested_at")).collect()[0][0]
    expected = rec.decode_buzz(rec.of_topic(records, rec.BUZZ_TOPIC), at)
    assert not diff_rows(landed.collect(), expected.collect())
    changes = job_queries.land_change_stream(spark, folder)
    at = changes.agg(F.max("ingested_at")).collect()[0][0]
    expected = rec.decode_changes(rec.of_topic(records, rec.CHANGE_TOPIC), at)
    assert not diff_rows(changes.collect(), expected.collect())
