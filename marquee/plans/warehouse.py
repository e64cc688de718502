"""The published warehouse: Bronze, Silver and Gold namespaces over one root folder.

Layout under ``root``:

``bronze/<table>/v=NNNNNN``   upserted Bronze tables, one complete snapshot each;
``bronze/<table>/landed``     rows appended by the stream landings, by ingest day;
``bronze/<table>/added/...``  rows that jobs appended to a snapshot, one folder each time;
``silver/<model>/v=NNNNNN``   Silver models as last built, behind catalog views;
``gold/<table>/v=NNNNNN``     Gold tables, replaced by writing a new snapshot;
``state/<table>/v=NNNNNN``    operational tables (films in release, subscribers);
``topics/<topic>``            transport records (one Parquet file per publish);
``checkpoints/<query>``       streaming checkpoints.

A Bronze table with no snapshot yet reads from ``seed_dir`` (the folder of
input tables), so a fresh warehouse starts from the landed data as it stands.
"""

from __future__ import annotations

import datetime as dt
import re

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession

from marquee.operators import quality
from marquee.plans.models import BRONZE_INPUTS, GOLD_MODELS, SILVER_MODELS, UPSTREAM, Models
from marquee.sources import storage
from marquee.sources.schemas import LOADED_AT_COLUMNS, TABLES
from marquee.sources.tables import conform, empty_table, read_table, table_path

APPEND_ONLY = ("raw_buzz_events", "raw_cdc_film_lifecycle")
NAMESPACES = ("bronze", "silver", "gold")


class Warehouse:
    """Tables of one warehouse root, seeded from a folder of input tables."""

    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_dir = seed_dir

    # ---------------------------------------------------------------- paths
    def bronze_dir(self, name: str) -> str:
        return f"{self.root}/bronze/{name}"

    def landed_dir(self, name: str) -> str:
        return f"{self.root}/bronze/{name}/landed"

    def added_dir(self, name: str) -> str:
        """Rows appended to the newest snapshot; the next snapshot starts without any."""
        path = storage.latest_version_path(self.spark, self.bronze_dir(name))
        return f"{self.bronze_dir(name)}/added/{path.rsplit('/', 1)[1] if path else 'seed'}"

    def gold_dir(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    def state_dir(self, name: str) -> str:
        return f"{self.root}/state/{name}"

    def topic_dir(self, topic: str) -> str:
        return f"{self.root}/topics/{re.sub(r'[^A-Za-z0-9_]+', '_', topic)}"

    def checkpoint_dir(self, query: str) -> str:
        return f"{self.root}/checkpoints/{query}"

    # ---------------------------------------------------------------- reads
    def _seed(self, name: str, required: bool = False) -> DataFrame:
        if self.seed_dir is None and not required:
            return empty_table(self.spark, name)
        return read_table(self.spark, self.seed_dir or self.root, name, missing_ok=not required)

    def bronze(self, name: str, required: bool = False) -> DataFrame:
        """Current Bronze table: its newest snapshot, else the seed, plus added and landed rows.

        A table that exists nowhere reads as empty, or fails when ``required``.
        """
        snap = storage.read_latest(self.spark, self.bronze_dir(name))
        base = conform(snap, TABLES[name]) if snap is not None else self._seed(name, required)
        if added := storage.complete_folders(self.spark, self.added_dir(name)):
            rows = self.spark.read.schema(TABLES[name]).parquet(*added)
            base = base.unionByName(conform(rows, TABLES[name]))
        if name in APPEND_ONLY and storage.path_exists(self.spark, self.landed_dir(name)):
            landed = self.spark.read.schema(TABLES[name]).option(
                "basePath", self.landed_dir(name)).parquet(self.landed_dir(name))
            base = base.unionByName(conform(landed, TABLES[name]))
        return base

    def state(self, name: str) -> DataFrame:
        snap = storage.read_latest(self.spark, self.state_dir(name))
        return conform(snap, TABLES[name]) if snap is not None else self._seed(name)

    def gold(self, name: str) -> DataFrame | None:
        return storage.read_latest(self.spark, self.gold_dir(name))

    # ---------------------------------------------------------------- writes
    def replace_bronze(self, name: str, df: DataFrame) -> DataFrame:
        return conform(storage.replace_table(conform(df, TABLES[name]), self.bronze_dir(name)),
                       TABLES[name])

    def append_bronze(self, name: str, df: DataFrame) -> DataFrame:
        """Adds rows to a Bronze table without writing its other rows again; returns them."""
        path = storage.write_version(conform(df, TABLES[name]), self.added_dir(name))
        return conform(self.spark.read.parquet(path), TABLES[name])

    def replace_state(self, name: str, df: DataFrame) -> DataFrame:
        return conform(storage.replace_table(conform(df, TABLES[name]), self.state_dir(name)),
                       TABLES[name])

    def models(self, today=None, overrides: dict[str, DataFrame] | None = None) -> Models:
        return Models(self.bronze, today=today, overrides=overrides)

    # ---------------------------------------------------------------- catalog
    def create_namespaces(self) -> None:
        for ns in NAMESPACES:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION "
                           f"'{self.root}/catalog/{ns}'")

    def _point_table(self, qualified: str, path: str) -> None:
        """Points a catalog table at a complete snapshot folder."""
        if self.spark.catalog.tableExists(qualified):
            self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {qualified}")
        else:
            self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")

    def register_bronze(self, name: str) -> None:
        """Registers a Bronze table over its newest snapshot (or its seed file).

        A table with added or landed rows is first written out whole, so the catalog
        shows every row that the warehouse reads.
        """
        if storage.complete_folders(self.spark, self.added_dir(name)) or (
                name in APPEND_ONLY and storage.path_exists(self.spark, self.landed_dir(name))):
            path = storage.write_version(self.bronze(name), f"{self.root}/catalog-copies/{name}")
            self._point_table(f"bronze.{name}", path)
            return
        path = storage.latest_version_path(self.spark, self.bronze_dir(name))
        if path is None and self.seed_dir is not None:
            seed = table_path(self.seed_dir, name)
            path = seed if storage.path_exists(self.spark, seed) else None
        if path is not None:
            self._point_table(f"bronze.{name}", path)

    def publish_silver(self, name: str, df: DataFrame) -> DataFrame:
        """Writes a new snapshot of a Silver model, then turns its catalog view to it.

        The view outlives the session and shows the model as last built.
        """
        path = storage.write_version(df, f"{self.root}/silver/{name}")
        self.spark.sql(f"CREATE OR REPLACE VIEW silver.{name} AS SELECT * FROM parquet.`{path}`")
        return self.spark.read.parquet(path)

    def publish_gold(self, name: str, df: DataFrame) -> DataFrame:
        """Writes a new snapshot of a Gold table, then repoints the catalog table."""
        path = storage.write_version(df, self.gold_dir(name))
        self._point_table(f"gold.{name}", path)
        return self.spark.read.parquet(path)


def _upstream_closure(name: str) -> set[str]:
    seen: set[str] = set()
    stack = list(UPSTREAM[name])
    while stack:
        dep = stack.pop()
        if dep not in seen:
            seen.add(dep)
            stack.extend(UPSTREAM[dep])
    return seen


def build_order() -> list[str]:
    return list(SILVER_MODELS) + list(GOLD_MODELS)


def rebuild_models(warehouse: Warehouse, today=None, only: list[str] | None = None,
                   build_all: bool = False) -> DataFrame:
    """Rebuilds Silver views and Gold tables in dependency order, checking each.

    A model is built only if every check on every model it depends on,
    directly or not, passed; otherwise its checks report ``skip``, unless
    ``build_all`` asks for every model whatever its checks say.  With
    ``only``, just those models are rebuilt and checked, and the others are
    read as they stand (published Gold tables, else built from Bronze).
    """
    spark = warehouse.spark
    today = today if today is not None else dt.date.today()
    targets = build_order() if only is None else [m for m in build_order() if m in set(only)]
    unknown = set(only or []) - set(build_order())
    if unknown:
        raise ValueError(f"unknown models: {sorted(unknown)}")
    warehouse.create_namespaces()
    overrides: dict[str, DataFrame] = {}
    if only is not None:
        for name in GOLD_MODELS:
            if name not in targets:
                existing = warehouse.gold(name)
                if existing is not None:
                    overrides[name] = existing
    models = warehouse.models(today, overrides)
    failed: set[str] = set()
    results: list[tuple] = []
    for name in targets:
        checks = [c for c in quality.DECLARED_CHECKS if c.model == name]
        if _upstream_closure(name) & failed and not build_all:
            failed.add(name)
            results.extend((c.model, c.check_name, c.column_name, None, "skip") for c in checks)
            continue
        publish = warehouse.publish_silver if name in SILVER_MODELS else warehouse.publish_gold
        observed, counts = quality.observe_checks(models.get(name), checks)
        models.store(name, publish(name, observed))
        failures = counts()
        rest = [check for check in checks if check not in failures]
        if rest:
            found = {(r["check_name"], r["column_name"]): r["failures"]
                     for r in quality.run_checks(rest, models.get).collect()}
            failures |= {c: found[c.check_name, c.column_name] for c in rest}
        results.extend((c.model, c.check_name, c.column_name, failures[c],
                        "fail" if failures[c] else "pass") for c in checks)
        if any(failures.values()):
            failed.add(name)
    return spark.createDataFrame(results, quality.RESULT_SCHEMA + ", status string")


def publish_layers(warehouse: Warehouse, today=None) -> DataFrame:
    """Creates the namespaces, registers Silver views and replaces Gold tables.

    Bronze tables are registered over their current snapshot.  Returns one
    row per published object with its row count.
    """
    spark = warehouse.spark
    today = today if today is not None else dt.date.today()
    warehouse.create_namespaces()
    for name in sorted({t for inputs in BRONZE_INPUTS.values() for t in inputs}):
        warehouse.register_bronze(name)
    models = warehouse.models(today)
    rows = []
    for name in SILVER_MODELS:
        models.store(name, warehouse.publish_silver(name, models.get(name)))
        rows.append(("silver", name, "view", models.get(name).count()))
    for name in GOLD_MODELS:
        models.store(name, warehouse.publish_gold(name, models.get(name)))
        rows.append(("gold", name, "table", models.get(name).count()))
    return spark.createDataFrame(rows, "layer string, name string, kind string, row_count bigint")


_LOGICAL = "org.apache.spark.sql.catalyst.plans.logical."
_REFLECTIVE = re.compile(r"\b(java_method|reflect|try_reflect)\b", re.IGNORECASE)


def _nodes(plan):
    """A parsed statement's nodes, those of its WITH clauses included."""
    yield plan
    for below in (plan.children(), plan.innerChildren()):
        for i in range(below.size()):
            if hasattr(below.apply(i), "innerChildren"):
                yield from _nodes(below.apply(i))


def query_gold(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Runs a caller's read-only query over the published Gold tables, values bound.

    Spark's own parser says whether the text is one query, before anything runs.
    Once names are resolved, every relation must be a Gold table, so files, other
    namespaces and views are refused, as are functions that call Java methods.
    """
    gateway, session = spark.sparkContext._gateway, spark._jsparkSession
    try:
        parsed = session.sessionState().sqlParser().parsePlan(sql)
    except Exception as error:
        raise ValueError("not a single valid query") from error
    for node in _nodes(parsed):
        if any(is_instance_of(gateway, node, _LOGICAL + kind)
               for kind in ("Command", "ParsedStatement")):
            raise ValueError("the query may only read")
    if _REFLECTIVE.search(parsed.toString()) or _REFLECTIVE.search(
            re.sub(r"'(?:[^'\\]|\\.|'')*'", "", sql)):
        raise ValueError("functions that call Java methods are refused")
    answer = spark.sql(sql, args=args or {})
    plan = answer._jdf.queryExecution().analyzed()
    inner = plan.subqueriesAll()
    for tree in [plan, *(inner.apply(i) for i in range(inner.size()))]:
        leaves = tree.collectLeaves()
        for leaf in (leaves.apply(i) for i in range(leaves.size())):
            kind = leaf.getClass().getSimpleName()
            if kind == "LogicalRelation" and leaf.catalogTable().isDefined():
                if leaf.catalogTable().get().identifier().database().get() == "gold":
                    continue
            elif kind in ("OneRowRelation", "OneRowRelation$", "LocalRelation", "CTERelationRef"):
                continue
            raise ValueError("only tables of the gold namespace can be read")
    return answer


def health_counts(warehouse: Warehouse, today=None,
                  published: bool = False) -> dict[str, int | None]:
    """Rows per layer, None where a table cannot be read.

    With ``published`` the Gold counts are those of the stored tables, so a table
    that was never written shows as unreadable; otherwise they are built from Bronze.
    """
    models = Models(lambda name: warehouse.bronze(name, required=True), today=today)
    gold = warehouse.gold if published else models.get
    return {
        "raw_tmdb_movies": quality.count_or_none(
            lambda: warehouse.bronze("raw_tmdb_movies", required=True)),
        "stg_movies": quality.count_or_none(lambda: models.stg_movies),
        "fact_title_performance": quality.count_or_none(lambda: gold("fact_title_performance")),
        "mart_hype_vs_revenue": quality.count_or_none(lambda: gold("mart_hype_vs_revenue")),
    }


def freshness_inputs(warehouse: Warehouse) -> dict[str, DataFrame | None]:
    tables: dict[str, DataFrame | None] = {}
    for name in LOADED_AT_COLUMNS:
        try:
            tables[name] = warehouse.bronze(name)
        except Exception:
            tables[name] = None
    return tables

