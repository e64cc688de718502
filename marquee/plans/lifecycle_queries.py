"""Entry points of the change-capture and in-release queries.

Each function takes a session and a folder of input tables.  Where a query has
a clock parameter the default is the time of the landed run it applies, so
results depend only on the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import lifecycle
from marquee.plans.warehouse import Warehouse
from marquee.session import new_run_folder
from marquee.sources.tables import Source


def now_playing_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifecycle.now_playing_snapshot(Source(spark, source_dir)("landed_responses"))


def latest_run_time(landed: DataFrame):
    """Time of the latest now-playing run (one scalar), or None without runs."""
    row = lifecycle.latest_run(landed).select("run_at").collect()
    return row[0]["run_at"] if row else None


def sync_snapshot(spark: SparkSession, source_dir: str, run_id: str | None = None,
                  now=None) -> DataFrame:
    """Replaces the operational table in a new warehouse and returns it as stored."""
    src = Source(spark, source_dir)
    landed = src("landed_responses")
    when = now if now is not None else latest_run_time(landed)
    after = lifecycle.sync_latest_run(src("film_lifecycle"), landed, when or "1970-01-01",
                                      run_id)
    warehouse = Warehouse(spark, new_run_folder(spark, "warehouse"), seed_dir=source_dir)
    return warehouse.replace_state("film_lifecycle", after)


def snapshot_changes(spark: SparkSession, source_dir: str, run_id: str | None = None,
                     now=None, initial: bool = False) -> DataFrame:
    src = Source(spark, source_dir)
    landed = src("landed_responses")
    when = now if now is not None else latest_run_time(landed)
    when = when or "1970-01-01"
    after = lifecycle.sync_latest_run(src("film_lifecycle"), landed, when, run_id)
    return lifecycle.snapshot_changes(src("film_lifecycle"), after, when, initial)


def replay_now_playing_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Source(spark, source_dir)
    return lifecycle.replay_now_playing_runs(src("film_lifecycle"), src("landed_responses"))
