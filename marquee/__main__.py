"""Command line: run a warehouse job or print a query.

    python -m marquee refresh-catalog  --tables DIR --warehouse DIR [--loaded-at TS] [--batch-id ID]
    python -m marquee refresh-buzz     --tables DIR --warehouse DIR [--at TS] [--run-tag TAG]
    python -m marquee refresh-lifecycle --tables DIR --warehouse DIR [--at TS] [--run-tag TAG]
    python -m marquee rebuild          --tables DIR --warehouse DIR [--only MODEL ...]
    python -m marquee publish          --tables DIR --warehouse DIR
    python -m marquee health           --tables DIR --warehouse DIR
    python -m marquee query NAME       --tables DIR [--limit N]

``--tables`` is the folder of landed and Bronze tables (``<table>.parquet``);
``--warehouse`` is where Bronze snapshots, Gold tables, topics and
checkpoints live.  Clocks default to the current time.  ``health`` and
``refresh-catalog`` print layer health and source freshness, and exit with 1
when a layer is empty or cannot be read.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame

from marquee.operators import quality
from marquee.plans import (
    buzz_queries,
    catalog_queries,
    job_queries,
    jobs,
    lifecycle_queries,
    newsletter_queries,
)
from marquee.plans.warehouse import (
    Warehouse,
    freshness_inputs,
    health_counts,
    publish_layers,
    rebuild_models,
)
from marquee.session import build_session
from marquee.sources.tables import Source

QUERY_MODULES = (catalog_queries, buzz_queries, lifecycle_queries, newsletter_queries,
                 job_queries)


def _time(text: str | None) -> dt.datetime:
    if text:
        return dt.datetime.fromisoformat(text)
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _report(health: DataFrame, freshness: DataFrame) -> int:
    """Prints both reports; 1 when a layer is unhealthy, else 0."""
    freshness.show(truncate=False)
    health.show(truncate=False)
    return 0 if all(row["status"] == "ok" for row in health.collect()) else 1


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marquee")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh-catalog", "refresh-buzz", "refresh-lifecycle", "rebuild", "publish",
                 "health"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True)
        p.add_argument("--warehouse", required=True)
        p.add_argument("--at", dest="at")
        p.add_argument("--loaded-at", dest="loaded_at")
        p.add_argument("--batch-id", dest="batch_id")
        p.add_argument("--run-tag", dest="run_tag")
        p.add_argument("--only", nargs="*")
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("--tables", required=True)
    q.add_argument("--limit", type=int, default=50)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "query":
        for module in QUERY_MODULES:
            if hasattr(module, args.name):
                getattr(module, args.name)(spark, args.tables).show(args.limit, truncate=False)
                return 0
        print(f"unknown query {args.name}", file=sys.stderr)
        return 2

    src = Source(spark, args.tables)
    warehouse = Warehouse(spark, args.warehouse, seed_dir=args.tables)
    today = dt.date.today()
    if args.command == "refresh-catalog":
        at = _time(args.loaded_at)
        health, checks, freshness = jobs.refresh_catalog(
            warehouse, src("landed_responses"), at,
            args.batch_id or f"batch-{at:%Y%m%d%H%M%S}", today)
        checks.where("status <> 'pass'").show(50, truncate=False)
        return _report(health, freshness)
    if args.command == "health":
        return _report(
            quality.layer_health(spark, health_counts(warehouse, today, published=True)),
            quality.source_freshness(spark, freshness_inputs(warehouse)))
    if args.command == "refresh-buzz":
        at = _time(args.at)
        jobs.refresh_buzz(warehouse, src("landed_responses"), src("stream_records"),
                          src("sentiment_lexicon"), at, at, today,
                          args.run_tag or f"{at:%Y%m%d%H%M%S}").show(20, truncate=False)
        return 0
    if args.command == "refresh-lifecycle":
        at = _time(args.at)
        jobs.refresh_lifecycle(warehouse, src("landed_responses"), src("stream_records"), at,
                               at, today, args.run_tag or f"{at:%Y%m%d%H%M%S}").show(
            20, truncate=False)
        return 0
    if args.command == "rebuild":
        results = rebuild_models(warehouse, today, only=args.only)
        results.show(50, truncate=False)
        return 0 if all(r["status"] != "fail" for r in results.collect()) else 1
    publish_layers(warehouse, today).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
