"""Published layers, check-gated rebuilds, data checks and the read-only query guard."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from marquee.__main__ import main
from marquee.plans.models import Models
from marquee.plans.warehouse import Warehouse, publish_layers, query_gold, rebuild_models
from marquee.sources.tables import Source


def test_publish_layers_counts_and_repeat(spark, scratch):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, os.path.join(scratch, "wh"), seed_dir=folder)
    first = {(r["layer"], r["name"]): r["row_count"] for r in publish_layers(wh, "2026-01-01").collect()}
    m = Models(Source(spark, folder), today="2026-01-01")
    for (layer, name), n in first.items():
        assert n == m.get(name).count(), name
    second = {(r["layer"], r["name"]): r["row_count"] for r in publish_layers(wh, "2026-01-01").collect()}
    assert first == second and len(first) == 15
    assert spark.table("gold.mart_roi_by_decade").count() == first[("gold", "mart_roi_by_decade")]
    assert {r.name for r in spark.catalog.listDatabases()} >= {"bronze", "silver", "gold"}
    other = spark.newSession()
    assert other.table("silver.stg_movies").count() == first[("silver", "stg_movies")]
    assert main(["health", "--tables", folder, "--warehouse", wh.root]) == 0
    answer = query_gold(spark, "SELECT count(*) AS n FROM gold.dim_titles WHERE release_year >= :y",
                        {"y": 2000}).collect()[0]["n"]
    assert answer == m.dim_titles.filter(F.col("release_year") >= 2000).count()


@pytest.mark.parametrize("sql", [
    "DROP TABLE gold.dim_titles",
    "WITH x AS (SELECT 1) INSERT INTO gold.dim_titles SELECT * FROM x",
    "SELECT 1; DROP TABLE gold.dim_titles",
    "CREATE TABLE t AS SELECT 1",
    "SELECT java_method('java.lang.System', 'lineSeparator')",
    "SELECT `reflect`('java.lang.System', 'lineSeparator')",
    "SELECT * FROM bronze.raw_tmdb_movies",
    "SELECT (SELECT max(x.tmdb_id) FROM bronze.raw_tmdb_movies x) AS m",
    "SHOW TABLES",
])
def test_query_guard_refuses_writes(spark, sql):
    with pytest.raises(ValueError):
        query_gold(spark, sql)


def test_query_guard_ignores_words_inside_literals(spark):
    assert query_gold(spark, "SELECT 'drop table' AS s").collect()[0]["s"] == "drop table"
    answer = query_gold(spark, "WITH x AS (SELECT replace('a;b', ';', :to) AS s) SELECT * FROM x",
                        {"to": "-"})
    assert answer.collect()[0]["s"] == "a-b"


def test_query_guard_refuses_files(spark):
    path = os.path.join(data_dir("sf0.001"), "raw_tmdb_movies.parquet")
    with pytest.raises(ValueError):
        query_gold(spark, f"SELECT * FROM parquet.`{path}`")


def test_rebuild_skips_models_built_on_a_failed_check(spark, scratch):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, os.path.join(scratch, "wh"), seed_dir=folder)
    movies = wh.bronze("raw_tmdb_movies")
    # A made-up row with a valid date but no title fails stg_movies' not-null check.
    broken = movies.limit(1).withColumn("tmdb_id", F.lit(-7).cast("bigint")).withColumn(
        "title", F.lit(None).cast("string")).withColumn("release_date", F.lit("2020-01-01"))
    wh.replace_bronze("raw_tmdb_movies", movies.unionByName(broken))
    rows = {(r["model"], r["check_name"], r["column_name"]): r
            for r in rebuild_models(wh, "2026-01-01").collect()}
    assert len(rows) == 39
    assert rows[("stg_movies", "not_null", "title")]["status"] == "fail"
    assert rows[("dim_titles", "unique", "title_key")]["status"] == "skip"
    assert rows[("dim_titles", "unique", "title_key")]["failures"] is None
    assert rows[("mart_film_buzz", "unique", "tmdb_id")]["status"] == "skip"
    assert rows[("stg_buzz", "unique", "event_id")]["status"] == "pass"
    assert rows[("stg_film_lifecycle", "unique", "change_id")]["status"] == "pass"
    only = rebuild_models(wh, "2026-01-01", only=["stg_buzz"]).collect()
    assert {r["model"] for r in only} == {"stg_buzz"}
