"""End-to-end jobs: loads, the daily catalog refresh, the weekly buzz refresh and
the daily in-release refresh.  Each calls the operators in a fixed order against
one ``Warehouse``; clocks are arguments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators import bronze, buzz, lifecycle, quality, sentiment
from marquee.plans.warehouse import (
    Warehouse,
    freshness_inputs,
    health_counts,
    publish_layers,
    rebuild_models,
)
from marquee.sources import landed as landed_src
from marquee.sources import records as rec
from marquee.streaming import landing, transport

BUZZ_MODELS = ["stg_buzz", "mart_film_buzz", "mart_buzz_vs_critics"]
RESTORED = ["raw_tmdb_movies", "raw_omdb_enrichment", "raw_youtube_trailer_stats",
            "raw_buzz_events", "raw_buzz_sentiment", "raw_cdc_film_lifecycle"]
LIFECYCLE_MODELS = ["stg_film_lifecycle", "mart_film_lifecycle_current",
                    "mart_lifecycle_changes"]


# ------------------------------------------------------------ loads

def load_movie_details(warehouse: Warehouse, landed: DataFrame, loaded_at,
                       batch_id: str) -> DataFrame:
    """Decodes movie-detail responses and upserts them into raw_tmdb_movies by tmdb_id."""
    batch = landed_src.decode_movies(landed, loaded_at, batch_id)
    table = bronze.upsert_by_key(warehouse.bronze("raw_tmdb_movies"), batch, ["tmdb_id"])
    return warehouse.replace_bronze("raw_tmdb_movies", table)


def load_critic_scores(warehouse: Warehouse, landed: DataFrame, loaded_at) -> DataFrame:
    """Decodes successful critic lookups and upserts them into raw_omdb_enrichment by imdb_id."""
    batch = landed_src.decode_critics(landed, loaded_at)
    table = bronze.upsert_by_key(warehouse.bronze("raw_omdb_enrichment"), batch, ["imdb_id"])
    return warehouse.replace_bronze("raw_omdb_enrichment", table)


def load_trailer_stats(warehouse: Warehouse, landed: DataFrame, now) -> DataFrame:
    """Joins first search hits to statistics and upserts raw_youtube_trailer_stats by tmdb_id."""
    batch = landed_src.decode_trailers(landed, warehouse.bronze("raw_tmdb_movies"), now)
    table = bronze.upsert_by_key(warehouse.bronze("raw_youtube_trailer_stats"), batch,
                                 ["tmdb_id"])
    return warehouse.replace_bronze("raw_youtube_trailer_stats", table)


# ------------------------------------------------------------ catalog

def refresh_catalog(warehouse: Warehouse, landed: DataFrame, loaded_at, batch_id: str,
                    today, fail_when_unhealthy: bool = False
                    ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Loads the three catalog sources, rebuilds every model and reports health.

    Returns (layer health, check results, source freshness).  With
    ``fail_when_unhealthy`` an empty or unreadable layer raises
    ``quality.UnhealthyLayers`` after everything is written.
    """
    load_movie_details(warehouse, landed, loaded_at, batch_id)
    load_critic_scores(warehouse, landed, loaded_at)
    load_trailer_stats(warehouse, landed, loaded_at)
    checks = rebuild_models(warehouse, today).cache()
    checks.count()
    health = quality.layer_health(warehouse.spark, health_counts(warehouse, today, published=True))
    freshness = quality.source_freshness(warehouse.spark, freshness_inputs(warehouse))
    if fail_when_unhealthy:
        quality.assert_healthy(health)
    return health, checks, freshness


# ------------------------------------------------------------ buzz

def append_sentiment(warehouse: Warehouse, lexicon: DataFrame, scored_at,
                     rescore: bool = False) -> DataFrame:
    """Adds scores of texts without one to raw_buzz_sentiment and returns them.

    ``rescore`` discards all stored scores and scores every text again.
    """
    scores = sentiment.update_sentiment(
        warehouse.bronze("raw_buzz_events"), warehouse.bronze("raw_buzz_sentiment"), lexicon,
        scored_at, rescore)
    write = warehouse.replace_bronze if rescore else warehouse.append_bronze
    return write("raw_buzz_sentiment", scores)


def refresh_buzz(warehouse: Warehouse, landed: DataFrame, stream_records: DataFrame,
                 lexicon: DataFrame, ingested_at, scored_at, today, run_tag: str) -> DataFrame:
    """Publishes trailer comments, lands the buzz topic, scores new text, rebuilds buzz marts."""
    spark = warehouse.spark
    movies = warehouse.models(today).stg_movies
    targets = buzz.comment_targets(warehouse.bronze("raw_youtube_trailer_stats"), movies)
    comments = buzz.comment_events(landed, targets)
    topic_dir = warehouse.topic_dir(rec.BUZZ_TOPIC)
    transport.seed_topic(stream_records, topic_dir, rec.BUZZ_TOPIC)
    transport.publish(buzz.buzz_records(comments), topic_dir, rec.BUZZ_TOPIC, run=run_tag)
    landing.land_buzz_stream(spark, topic_dir, warehouse.landed_dir("raw_buzz_events"),
                             warehouse.checkpoint_dir("land_buzz"), ingested_at,
                             rejects_dir=f"{warehouse.root}/rejects/buzz_events")
    append_sentiment(warehouse, lexicon, scored_at)
    rebuild_models(warehouse, today, only=BUZZ_MODELS, build_all=True)
    return warehouse.gold("mart_film_buzz")


# ------------------------------------------------------------ in release

def _change_records(changes: DataFrame) -> DataFrame:
    """Envelopes as (key, value) records, each delete followed by a tombstone."""
    env = lifecycle.envelope_json(changes).withColumn("__order", F.lit(0))
    tombstones = (env.filter(F.get_json_object("value", "$.op") == "d")
                  .withColumn("value", F.lit(None).cast("string"))
                  .withColumn("__order", F.lit(1)))
    return env.unionByName(tombstones).select("key", "value", "tmdb_id", "__order")


def _film_of_change(key: Column) -> Column:
    return F.get_json_object(key, "$.tmdb_id")


def refresh_lifecycle(warehouse: Warehouse, landed: DataFrame, stream_records: DataFrame,
                      now, ingested_at, today, run_tag: str) -> DataFrame:
    """Syncs the latest snapshot, publishes and lands its changes, rebuilds lifecycle marts.

    The operational table is replaced after its changes are published: a run that
    stops in between finds the same changes again and publishes them once.
    """
    spark = warehouse.spark
    state = warehouse.state("film_lifecycle")
    after = lifecycle.sync_latest_run(state, landed, now)
    records = _change_records(lifecycle.snapshot_changes(state, after, now))
    topic_dir = warehouse.topic_dir(rec.CHANGE_TOPIC)
    transport.seed_topic(stream_records, topic_dir, rec.CHANGE_TOPIC, _film_of_change)
    transport.publish(records, topic_dir, rec.CHANGE_TOPIC, order="__order", route=_film_of_change,
                      run=run_tag)
    warehouse.replace_state("film_lifecycle", after)
    landing.land_change_stream(spark, topic_dir, warehouse.landed_dir("raw_cdc_film_lifecycle"),
                               warehouse.checkpoint_dir("land_changes"), ingested_at,
                               rejects_dir=f"{warehouse.root}/rejects/changes")
    rebuild_models(warehouse, today, only=LIFECYCLE_MODELS, build_all=True)
    return warehouse.gold("mart_film_lifecycle_current")


# ------------------------------------------------------------ backfill

def restore_warehouse(warehouse: Warehouse, landed: DataFrame, stream_records: DataFrame,
                      lexicon: DataFrame, loaded_at, batch_id: str, today) -> DataFrame:
    """Rebuilds a lost warehouse from landed responses and transport records alone.

    ``warehouse`` has no seed tables and a root that only this restore writes to.
    Each step replaces its table or goes on from its checkpoint, so a restore that
    stopped anywhere is simply started again.  Returns every table's layer, name
    and number of rows.
    """
    spark = warehouse.spark
    movies = warehouse.replace_bronze(
        "raw_tmdb_movies", landed_src.decode_movies(landed, loaded_at, batch_id))
    warehouse.replace_bronze("raw_omdb_enrichment", landed_src.decode_critics(landed, loaded_at))
    warehouse.replace_bronze("raw_youtube_trailer_stats",
                             landed_src.decode_trailers(landed, movies, loaded_at))

    buzz_topic, change_topic = map(warehouse.topic_dir, (rec.BUZZ_TOPIC, rec.CHANGE_TOPIC))
    transport.seed_topic(stream_records, buzz_topic, rec.BUZZ_TOPIC)
    landing.land_buzz_stream(spark, buzz_topic, warehouse.landed_dir("raw_buzz_events"),
                             warehouse.checkpoint_dir("land_buzz"), loaded_at,
                             rejects_dir=f"{warehouse.root}/rejects/buzz_events")
    transport.seed_topic(stream_records, change_topic, rec.CHANGE_TOPIC, _film_of_change)
    landing.land_change_stream(spark, change_topic, warehouse.landed_dir("raw_cdc_film_lifecycle"),
                               warehouse.checkpoint_dir("land_changes"), loaded_at,
                               rejects_dir=f"{warehouse.root}/rejects/changes")
    append_sentiment(warehouse, lexicon, loaded_at, rescore=True)

    published = publish_layers(warehouse, today).select("layer", "name", "row_count")
    bronze_rows = [("bronze", name, warehouse.bronze(name).count()) for name in RESTORED]
    return spark.createDataFrame(bronze_rows, published.schema).unionByName(published)
