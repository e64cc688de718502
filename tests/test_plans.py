"""Plan shape, partition-count invariance and the change-capture round trip."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import diff_rows
from conftest import data_dir
from marquee.operators import gold, lifecycle, silver
from marquee.plans import buzz_queries, catalog_queries, lifecycle_queries
from marquee.sources import records as rec
from marquee.sources.schemas import STREAM_RECORDS
from marquee.sources.tables import Source


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_stay_in_the_jvm(spark):
    folder = data_dir("sf0.01")
    for build in (catalog_queries.film_buzz, catalog_queries.roi_by_decade,
                  catalog_queries.discover_by_mood, catalog_queries.film_lifecycle_current,
                  buzz_queries.score_sentiment, buzz_queries.match_mentions):
        plan = _plan(build(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, build.__name__


def test_dedup_limits_rows_before_the_shuffle(spark):
    plan = _plan(catalog_queries.stg_movies(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in spark_formatted(
        catalog_queries.stg_movies(spark, data_dir("sf0.01")))


def spark_formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_topic_filter_and_columns_reach_the_scan(spark):
    posts = buzz_queries.social_posts(spark, data_dir("sf0.01"))
    text = spark_formatted(posts)
    pushed = text.split("PushedFilters:")[1].split("\n")[0]
    assert "EqualTo(topic,social_firehose)" in pushed
    scan = text.split("ReadSchema:")[1].split("\n")[0]
    assert "key" not in scan and "timestamp" not in scan
    physical = _plan(posts)
    assert physical.count("from_json") == 1, "the message is parsed once per record"


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.01")
    src = Source(spark, folder)
    events = src("raw_buzz_events").repartition(13, "author").orderBy(F.rand(5))
    titles = gold.dim_titles(silver.stg_movies(src("raw_tmdb_movies")))
    scores = src("raw_buzz_sentiment").repartition(3)
    scrambled = gold.mart_film_buzz(silver.stg_buzz(events, scores, text_tiebreak=False), titles)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        got = scrambled.collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert not diff_rows(got, catalog_queries.film_buzz(spark, folder).collect())


def test_change_envelopes_replay_to_the_synced_state(spark):
    folder = data_dir("sf0.01")
    src = Source(spark, folder)
    state = src("film_lifecycle")
    now = dt.datetime(2026, 2, 1)
    after = lifecycle.sync_latest_run(state, src("landed_responses"), now).cache()
    initial = lifecycle.snapshot_changes(state, state, now, initial=True)
    changes = lifecycle.snapshot_changes(state, after, now)
    envelopes = lifecycle.envelope_json(initial).unionByName(lifecycle.envelope_json(changes))
    ordered = envelopes.withColumn("__o", F.monotonically_increasing_id())
    records = ordered.select(
        F.lit(rec.CHANGE_TOPIC).alias("topic"), F.lit(0).alias("partition"),
        F.col("__o").alias("offset"), F.col("key").cast("binary"),
        F.col("value").cast("binary"), F.lit(now).alias("timestamp"))
    decoded = rec.decode_changes(spark.createDataFrame(records.collect(), STREAM_RECORDS), now)
    titles = gold.dim_titles(silver.stg_movies(src("raw_tmdb_movies")))
    current = gold.mart_film_lifecycle_current(silver.stg_film_lifecycle(decoded), titles)
    got = current.select("tmdb_id", "title", "status", "popularity", "vote_count",
                         "vote_average").collect()
    expected = after.select("tmdb_id", "title", "status", "popularity",
                            F.col("vote_count").cast("bigint"), "vote_average").collect()
    assert not diff_rows(got, expected)


def test_sync_of_latest_run_equals_replaying_only_that_run(spark):
    folder = data_dir("sf0.001")
    src = Source(spark, folder)
    landed = src("landed_responses")
    latest = lifecycle.latest_run(landed).collect()[0]
    one_run = landed.filter(~((F.col("endpoint") == "now_playing")
                              & (F.col("run_id") != latest["run_id"])))
    replayed = lifecycle.replay_now_playing_runs(src("film_lifecycle"), one_run).drop("changes")
    synced = lifecycle_queries.sync_snapshot(spark, folder)
    assert not diff_rows(replayed.collect(), synced.collect())
