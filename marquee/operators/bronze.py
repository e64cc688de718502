"""Bronze-layer operations: keyed upserts and the fetch backlogs.

An upsert removes the target rows whose key occurs in the batch and adds the
whole batch (repeats inside a batch survive; a NULL key never matches).  The
result is a new table state; writing it is left to the storage layer, which
writes a fresh snapshot instead of changing files in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.expressions import latest_per_key, ranked


def upsert_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``target`` without rows whose key is in ``batch``, plus all of ``batch``.

    Applying the same batch twice gives the same table.
    """
    batch_keys = batch.select(*keys).distinct()
    kept = target.join(batch_keys, list(keys), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def critic_backlog(raw_movies: DataFrame, raw_enrichment: DataFrame, cap: int = 900) -> DataFrame:
    """Most popular (tmdb_id, imdb_id) pairs not yet enriched, for the next lookups.

    The cap applies after excluding enriched ids; a pair's popularity is the
    highest among its raw rows.
    """
    pairs = (raw_movies.filter(F.col("imdb_id").isNotNull() & (F.col("imdb_id") != ""))
             .groupBy("tmdb_id", "imdb_id").agg(F.max("popularity").alias("popularity")))
    done = raw_enrichment.select("imdb_id").filter(F.col("imdb_id").isNotNull()).distinct()
    todo = pairs.join(done, "imdb_id", "left_anti")
    top = ranked(todo, [F.col("popularity").desc_nulls_last(), F.col("tmdb_id").asc(),
                        F.col("imdb_id").asc()], cap)
    return top.select("tmdb_id", "imdb_id", "popularity", "rank")


def trailer_backlog(raw_movies: DataFrame, raw_trailers: DataFrame, cap: int = 90) -> DataFrame:
    """Most popular films with a release date text and no trailer row yet.

    Each film's row is its newest load (ties: higher popularity, then the
    later batch id).  The search text is ``<title> <year> official trailer``.
    """
    latest = latest_per_key(raw_movies, ["tmdb_id"],
                            [F.col("_loaded_at").desc_nulls_last(),
                             F.col("popularity").desc_nulls_last(),
                             F.col("_batch_id").desc_nulls_last()])
    have = raw_trailers.select("tmdb_id").filter(F.col("tmdb_id").isNotNull()).distinct()
    todo = latest.filter(F.col("release_date").isNotNull()).join(have, "tmdb_id", "left_anti")
    top = ranked(todo, [F.col("popularity").desc_nulls_last(), F.col("tmdb_id").asc()], cap)
    year = F.substring("release_date", 1, 4)
    return top.select("tmdb_id", "title", "release_date", year.alias("year"),
                      F.concat_ws(" ", F.col("title"), year, F.lit("official trailer"))
                      .alias("search_text"),
                      "rank")
