"""Entry points of the loads, checks, warehouse publishing, jobs and streams.

Each function takes a session and a folder of input tables.  Jobs that write
get a fresh warehouse root under the session's work folder, seeded from the
input folder, and return their result read back from storage.  Clock
parameters default to times derived from the inputs, so results depend only
on the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import bronze, quality
from marquee.plans import jobs
from marquee.plans.models import Models
from marquee.plans.warehouse import (
    Warehouse,
    freshness_inputs,
    health_counts,
    publish_layers as publish_warehouse_layers,
    query_gold as run_gold_query,
    rebuild_models as rebuild_warehouse_models,
)
from marquee.session import new_run_folder
from marquee.sources import landed as landed_src
from marquee.sources import storage
from marquee.sources.schemas import TABLES
from marquee.sources.tables import Source
from marquee.streaming import landing, marts, producers


def _warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse(spark, new_run_folder(spark, "warehouse"), seed_dir=source_dir)


def _latest_fetch(landed: DataFrame, *endpoints: str):
    row = (landed.filter(F.col("endpoint").isin(*endpoints))
           .agg(F.max("fetched_at").alias("t")).collect()[0]["t"])
    return row or dt.datetime(1970, 1, 1)


def _today() -> dt.date:
    return dt.date.today()


# ------------------------------------------------------------ backlogs

def discover_ids(spark: SparkSession, source_dir: str, target: int = 10000) -> DataFrame:
    return landed_src.discover_ids(Source(spark, source_dir)("landed_responses"), target)


def critic_backlog(spark: SparkSession, source_dir: str, cap: int = 900) -> DataFrame:
    src = Source(spark, source_dir)
    return bronze.critic_backlog(src("raw_tmdb_movies"),
                                 src("raw_omdb_enrichment", missing_ok=True), cap)


def trailer_backlog(spark: SparkSession, source_dir: str, cap: int = 90) -> DataFrame:
    src = Source(spark, source_dir)
    return bronze.trailer_backlog(src("raw_tmdb_movies"),
                                  src("raw_youtube_trailer_stats", missing_ok=True), cap)


# ------------------------------------------------------------ loads

def load_movie_details(spark: SparkSession, source_dir: str) -> DataFrame:
    landed = Source(spark, source_dir)("landed_responses")
    at = _latest_fetch(landed, "movie")
    return jobs.load_movie_details(_warehouse(spark, source_dir), landed, at,
                                   f"landed-{at:%Y%m%d%H%M%S}")


def load_critic_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    landed = Source(spark, source_dir)("landed_responses")
    return jobs.load_critic_scores(_warehouse(spark, source_dir), landed,
                                   _latest_fetch(landed, "critic"))


def load_trailer_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    landed = Source(spark, source_dir)("landed_responses")
    return jobs.load_trailer_stats(_warehouse(spark, source_dir), landed,
                                   _latest_fetch(landed, "trailer_search", "video_stats"))


# ------------------------------------------------------------ checks and health

def declared_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    models = Models(Source(spark, source_dir), today=_today())
    return quality.declared_checks(models.get)


def layer_health(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.layer_health(spark, health_counts(_warehouse(spark, source_dir), _today()))


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, new_run_folder(spark, "warehouse"), seed_dir=source_dir)
    return quality.source_freshness(spark, freshness_inputs(warehouse))


# ------------------------------------------------------------ warehouse

def publish_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_warehouse_layers(_warehouse(spark, source_dir), _today())


def rebuild_models(spark: SparkSession, source_dir: str) -> DataFrame:
    return rebuild_warehouse_models(_warehouse(spark, source_dir), _today())


ROI_BY_DECADE_QUESTION = (
    "SELECT release_decade, film_count, median_roi FROM gold.mart_roi_by_decade "
    "WHERE film_count >= :min_films ORDER BY release_decade")


def query_gold(spark: SparkSession, source_dir: str, sql: str = ROI_BY_DECADE_QUESTION,
               args: dict | None = None) -> DataFrame:
    """Publishes the layers, then answers a read-only question over Gold."""
    publish_warehouse_layers(_warehouse(spark, source_dir), _today())
    return run_gold_query(spark, sql, args if args is not None else {"min_films": 1})


# ------------------------------------------------------------ jobs

def refresh_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    landed = Source(spark, source_dir)("landed_responses")
    at = _latest_fetch(landed, "movie", "critic", "trailer_search", "video_stats")
    health, _, _ = jobs.refresh_catalog(_warehouse(spark, source_dir), landed, at,
                                        f"landed-{at:%Y%m%d%H%M%S}", _today())
    return health


def _after_all_inputs(src: Source):
    """One hour after the newest time in the landed and streamed inputs."""
    times = [
        src("landed_responses").agg(F.max("fetched_at")).collect()[0][0],
        src("raw_cdc_film_lifecycle").agg(F.max("ingested_at")).collect()[0][0],
        src("raw_cdc_film_lifecycle").agg(F.max("source_ts")).collect()[0][0],
        src("raw_buzz_events").agg(F.max("ingested_at")).collect()[0][0],
        src("stream_records").agg(F.max("timestamp")).collect()[0][0],
    ]
    known = [t for t in times if t is not None]
    return (max(known) if known else dt.datetime(1970, 1, 1)) + dt.timedelta(hours=1)


def restore_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of every table after a backfill from landed responses and transport records."""
    src = Source(spark, source_dir)
    landed = src("landed_responses")
    at = _latest_fetch(landed, "movie", "critic", "trailer_search", "video_stats")
    return jobs.restore_warehouse(
        Warehouse(spark, new_run_folder(spark, "warehouse")), landed, src("stream_records"),
        src("sentiment_lexicon"), at, f"landed-{at:%Y%m%d%H%M%S}", _today())


def refresh_buzz(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Source(spark, source_dir)
    at = _after_all_inputs(src)
    return jobs.refresh_buzz(_warehouse(spark, source_dir), src("landed_responses"),
                             src("stream_records"), src("sentiment_lexicon"), at, at,
                             _today(), run_tag=f"{at:%Y%m%d%H%M%S}")


def refresh_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Source(spark, source_dir)
    at = _after_all_inputs(src)
    return jobs.refresh_lifecycle(_warehouse(spark, source_dir), src("landed_responses"),
                                  src("stream_records"), at, at, _today(),
                                  run_tag=f"{at:%Y%m%d%H%M%S}")


# ------------------------------------------------------------ streams

def _stream_folder(spark: SparkSession, purpose: str) -> str:
    return new_run_folder(spark, purpose)


def land_buzz_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands every buzz record of the transport table, read as a stream."""
    src = Source(spark, source_dir)
    root = _stream_folder(spark, "land_buzz")
    at = src("stream_records").agg(F.max("timestamp")).collect()[0][0] or dt.datetime(1970, 1, 1)
    landing.land_buzz_stream(spark, f"{source_dir.rstrip('/')}/stream_records.parquet",
                             f"{root}/table", f"{root}/checkpoint", at,
                             rejects_dir=f"{root}/rejects")
    return landing.read_landed(spark, f"{root}/table", schema=TABLES["raw_buzz_events"])


def land_change_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands every change record of the transport table, read as a stream."""
    src = Source(spark, source_dir)
    root = _stream_folder(spark, "land_changes")
    at = src("stream_records").agg(F.max("timestamp")).collect()[0][0] or dt.datetime(1970, 1, 1)
    landing.land_change_stream(spark, f"{source_dir.rstrip('/')}/stream_records.parquet",
                               f"{root}/table", f"{root}/checkpoint", at,
                               rejects_dir=f"{root}/rejects")
    return landing.read_landed(spark, f"{root}/table", schema=TABLES["raw_cdc_film_lifecycle"])


def film_buzz_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-film buzz mart kept current while buzz deliveries stream in."""
    src = Source(spark, source_dir)
    root = _stream_folder(spark, "film_buzz_stream")
    models = Models(src, today=_today())
    marts.film_buzz_stream(spark, f"{source_dir.rstrip('/')}/raw_buzz_events.parquet",
                           src("raw_buzz_sentiment"), models.dim_titles, f"{root}/changes",
                           f"{root}/mart", f"{root}/checkpoint")
    return marts.read_film_buzz(spark, f"{root}/mart").orderBy(
        F.col("buzz_events").desc(), F.col("last_event_ts").desc_nulls_last())


def lifecycle_current_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The in-release table kept current while change deliveries stream in."""
    src = Source(spark, source_dir)
    root = _stream_folder(spark, "lifecycle_current_stream")
    models = Models(src, today=_today())
    marts.lifecycle_current_stream(
        spark, f"{source_dir.rstrip('/')}/raw_cdc_film_lifecycle.parquet", models.dim_titles,
        f"{root}/state", f"{root}/mart", f"{root}/checkpoint")
    return storage.read_latest(spark, f"{root}/mart").orderBy(
        F.col("popularity").desc_nulls_last())


def social_buzz_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buzz records published from the social firehose, read as a stream."""
    src = Source(spark, source_dir)
    root = _stream_folder(spark, "social_buzz_stream")
    producers.social_buzz_stream(spark, f"{source_dir.rstrip('/')}/stream_records.parquet",
                                 Models(src).stg_movies, f"{root}/topic", f"{root}/counts",
                                 f"{root}/checkpoint")
    return producers.read_published(spark, f"{root}/topic")


def wiki_buzz_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buzz records published from the encyclopedia change stream, read as a stream."""
    src = Source(spark, source_dir)
    root = _stream_folder(spark, "wiki_buzz_stream")
    producers.wiki_buzz_stream(spark, f"{source_dir.rstrip('/')}/stream_records.parquet",
                               Models(src).stg_movies, f"{root}/topic", f"{root}/counts",
                               f"{root}/checkpoint")
    return producers.read_published(spark, f"{root}/topic")

