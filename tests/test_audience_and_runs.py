"""Shared audiences and release periods against plain Python versions."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

from conftest import data_dir
from marquee.operators import gold
from marquee.plans import catalog_queries


def plain_audiences(events, min_scored, limit):
    scored, authors = defaultdict(int), defaultdict(set)
    for film, author, compound in events:
        scored[film] += compound is not None
        if author is not None:
            authors[film].add(author)
    films = [film for film, n in scored.items() if n >= min_scored]
    rows = []
    for film in films:
        found = []
        for other in films:
            shared = len(authors[film] & authors[other])
            if other != film and shared:
                found.append((-shared / len(authors[film] | authors[other]), other, shared))
        rows += [(film, rank, other, shared, -overlap)
                 for rank, (overlap, other, shared) in enumerate(sorted(found)[:limit], 1)]
    return sorted(rows)


def test_shared_audience_equals_all_pairs_of_films(spark):
    draw = random.Random(3)
    events = [(draw.randint(1, 12), draw.choice(["A", "a", None, "", *map(str, range(25))]),
               draw.choice([None, 0.1])) for _ in range(500)]
    events += [(film, "everywhere", None) for film in range(1, 13)] + [(99, "alone", 0.5)] * 30
    table = spark.createDataFrame(events, "tmdb_id bigint, author string, sentiment_compound double")
    got = sorted(map(tuple, gold.shared_audience(table, 18, 4).collect()))
    assert got == plain_audiences(events, 18, 4)
    assert gold.shared_audience(table.limit(0)).collect() == []


def test_shared_audience_over_whole_tables(spark):
    folder = data_dir("sf0.01")
    events = catalog_queries.stg_buzz(spark, folder).select(
        "tmdb_id", "author", "sentiment_compound").collect()
    got = sorted(map(tuple, catalog_queries.shared_audience(spark, folder).collect()))
    assert got == plain_audiences(events, 30, 10) and got


def test_films_are_paired_in_more_tasks_the_more_events_there_are(spark, monkeypatch):
    monkeypatch.setattr(catalog_queries, "EVENTS_PER_TASK", 100, raising=False)
    folder = data_dir("sf0.01")
    events = spark.read.parquet(f"{folder}/raw_buzz_events.parquet").count()
    plan = catalog_queries.shared_audience(spark, folder)._jdf.queryExecution().executedPlan().toString()
    tasks = re.findall(r"hashpartitioning\(block#\d+, other_block#\d+, (\d+)\)", plan)
    assert tasks and {int(n) for n in tasks} == {-(-events // 100)}


def test_events_are_dealt_to_more_tasks_and_pairs_of_films_only_once(spark, monkeypatch):
    monkeypatch.setattr(catalog_queries, "EVENTS_PER_TASK", 100)
    folder = data_dir("sf0.01")
    events = spark.read.parquet(f"{folder}/raw_buzz_events.parquet").count()
    plan = catalog_queries.shared_audience(spark, folder)._jdf.queryExecution().executedPlan().toString()
    tasks = re.findall(r"hashpartitioning\(event_id#\d+, (\d+)\)", plan)
    assert tasks and {int(n) for n in tasks} == {-(-events // 100)}
    assert not re.search(r"hashpartitioning\(film#\d+L?, other#", plan)


def plain_runs(changes):
    by_film = defaultdict(list)
    for change in changes:
        if change["source_ts"] is not None:
            by_film[change["tmdb_id"]].append(change)
    rows = []
    for film, own in by_film.items():
        own.sort(key=lambda c: (c["source_ts"], -1 if c["kafka_offset"] is None else c["kafka_offset"],
                                c["change_id"]))
        periods, current = [], None
        for change in own:
            if current is not None:
                current["next"] = change["source_ts"]
            if change["op_label"] in (None, "delete"):
                current = None
                continue
            if current is None or current["status"] != change["after_status"]:
                current = {"status": change["after_status"], "started_at": change["source_ts"],
                           "changes": 0, "peaks": []}
                periods.append(current)
            current |= {"title": change["title"], "next": None}
            current["changes"] += 1
            if change["after_popularity"] is not None:
                current["peaks"].append(change["after_popularity"])
        for number, p in enumerate(periods, 1):
            rows.append((film, number, p["title"], p["status"], p["started_at"], p["next"],
                         p["changes"], max(p["peaks"], default=None)))
    return sorted(rows, key=str)


def test_periods_equal_a_walk_through_the_changes(spark):
    draw = random.Random(5)
    start = dt.datetime(2026, 1, 1)
    rows = [(f"c{i:03d}", draw.randint(1, 6), f"T{draw.randint(1, 3)}",
             draw.choice(["insert", "update", "update", "snapshot", "delete", None]),
             draw.choice(["Now Playing", "Holdover", None]), draw.choice([None, 1.0, 2.5]),
             None if draw.random() < 0.05 else start + dt.timedelta(hours=draw.randint(0, 40)),
             draw.choice([None, i])) for i in range(300)]
    table = spark.createDataFrame(rows, "change_id string, tmdb_id bigint, title string, op_label string, "
                                        "after_status string, after_popularity double, "
                                        "source_ts timestamp, kafka_offset bigint").repartition(4)
    got = sorted(map(tuple, gold.film_run_history(table).collect()), key=str)
    assert got == plain_runs(table.collect())


def test_periods_over_whole_tables(spark):
    folder = data_dir("sf0.01")
    changes = catalog_queries.stg_film_lifecycle(spark, folder).collect()
    got = sorted(map(tuple, catalog_queries.film_run_history(spark, folder).collect()), key=str)
    assert got == plain_runs(changes) and got
