"""Films in release: now-playing snapshots, the in-release sync and its changes.

The operational table (``film_lifecycle``) holds one row per film in release.
Each landed now-playing run is reduced to a snapshot, which the sync applies:
new films enter as Now Playing, films whose metrics moved are updated with an
age-based status, films missing from the snapshot leave.  Every step is a
DataFrame function; replaying many runs is done per film with windows, since
a film's history never depends on other films.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.landed import latest_response
from marquee.sources.schemas import DISCOVER_PAGE

STATE_COLUMNS = ["tmdb_id", "title", "status", "popularity", "vote_count", "vote_average",
                 "first_seen_at", "updated_at"]
MAX_NOW_PLAYING_PAGES = 5
IMAGE_TYPE = ("struct<tmdb_id:bigint,title:string,status:string,popularity:double,"
              "vote_count:int,vote_average:double,first_seen_at:timestamp,"
              "updated_at:timestamp>")


def round_binary(values: Column, digits: Column) -> Column:
    """Rounds the exact binary value of each double, ties to even.

    Spark's ``bround`` rounds the shortest decimal text of a double (2.675 is
    a tie there, while the stored double lies just below it), so this one
    rounding runs in Arrow batches with Python's correctly rounded ``round``.
    The batch function is defined here so it is shipped by value to workers.
    """
    def batch(vals: pd.Series, ds: pd.Series) -> pd.Series:
        return pd.Series([None if pd.isna(v) else round(float(v), int(d))
                          for v, d in zip(vals, ds)], dtype="float64")

    return F.pandas_udf(batch, "double")(values, digits)


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value.cast("timestamp")
    return F.lit(str(value)).cast("timestamp")


def now_playing_snapshot(landed: DataFrame, max_pages: int = MAX_NOW_PLAYING_PAGES) -> DataFrame:
    """One row per run and film of each landed now-playing run.

    Pages are read from 1 while the page number is within the lesser of
    ``max_pages`` and the previous page's ``total_pages``; a missing page ends
    the run.  A film seen twice keeps its most popular entry, first seen on
    ties.  Popularity is rounded to 3 and the rating to 1 decimal.
    """
    pages = latest_response(landed, "now_playing", ["run_id", "page"])
    parsed = pages.select("run_id", "page", F.from_json("payload", DISCOVER_PAGE).alias("p"))
    by_page = Window.partitionBy("run_id").orderBy("page")
    before = by_page.rowsBetween(Window.unboundedPreceding, -1)
    allows_next = (F.col("page") + 1) <= F.least(F.lit(max_pages),
                                                 F.coalesce(F.col("p.total_pages"), F.lit(1)))
    read = (parsed.filter(F.col("page") >= 1)
            .withColumn("__pos", F.row_number().over(by_page))
            .withColumn("__go", F.coalesce(F.min(allows_next.cast("int")).over(before), F.lit(1)))
            .filter((F.col("page") == F.col("__pos")) & (F.col("__go") == 1)))
    entries = (read.select("run_id", "page", F.posexplode("p.results").alias("place", "r"))
               .filter(F.col("r.id").isNotNull())
               .withColumn("__pop", F.coalesce(F.col("r.popularity"), F.lit(0.0))))
    w = Window.partitionBy("run_id", F.col("r.id")).orderBy(
        F.col("__pop").desc(), F.col("page").asc(), F.col("place").asc())
    best = entries.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1)
    title = (F.when(F.col("r.title") != "", F.col("r.title"))
             .when(F.col("r.name").isNotNull(), F.col("r.name"))
             .otherwise(F.lit("Unknown")))
    return best.select(
        "run_id",
        F.col("r.id").alias("tmdb_id"),
        title.alias("title"),
        round_binary(F.col("__pop"), F.lit(3)).alias("popularity"),
        F.coalesce(F.col("r.vote_count"), F.lit(0)).cast("int").alias("vote_count"),
        round_binary(F.coalesce(F.col("r.vote_average"), F.lit(0.0)), F.lit(1))
        .alias("vote_average"),
    )


def runs_in_order(landed: DataFrame) -> DataFrame:
    """Now-playing runs with their time (latest fetch) and 1-based order."""
    runs = (landed.filter(F.col("endpoint") == "now_playing")
            .groupBy("run_id").agg(F.max("fetched_at").alias("run_at")))
    return runs.withColumn("run_index", F.row_number().over(
        Window.orderBy(F.col("run_at").asc(), F.col("run_id").asc())))


def latest_run(landed: DataFrame) -> DataFrame:
    """The run with the latest fetch time (ties: higher run id), one row."""
    runs = (landed.filter(F.col("endpoint") == "now_playing")
            .groupBy("run_id").agg(F.max("fetched_at").alias("run_at")))
    return runs.orderBy(F.col("run_at").desc(), F.col("run_id").desc()).limit(1)


def _age_status(first_seen: Column, now: Column) -> Column:
    return (F.when(first_seen > now - F.expr("INTERVAL 7 DAYS"), F.lit("Now Playing"))
            .when(first_seen > now - F.expr("INTERVAL 21 DAYS"), F.lit("Holdover"))
            .otherwise(F.lit("Leaving Soon")))


def _metrics_moved(a: str, b: str) -> Column:
    return ~(F.col(f"{a}.popularity").eqNullSafe(F.col(f"{b}.popularity"))
             & F.col(f"{a}.vote_count").eqNullSafe(F.col(f"{b}.vote_count"))
             & F.col(f"{a}.vote_average").eqNullSafe(F.col(f"{b}.vote_average")))


def sync_snapshot(state: DataFrame, snapshot: DataFrame, now) -> DataFrame:
    """The next operational state after applying one snapshot at time ``now``.

    A full outer join on ``tmdb_id``: snapshot-only films are inserted,
    state-only films are dropped, and a film in both is updated only when a
    metric differs (title and status then follow; first_seen_at never does).
    """
    now_c = _ts(now)
    s = state.select(*STATE_COLUMNS).alias("s")
    n = snapshot.select("tmdb_id", "title", "popularity", "vote_count",
                        "vote_average").alias("n")
    joined = s.join(n, F.col("s.tmdb_id") == F.col("n.tmdb_id"), "right")
    is_new = F.col("s.tmdb_id").isNull()
    moved = _metrics_moved("s", "n")
    first_seen = F.when(is_new, now_c).otherwise(F.col("s.first_seen_at"))
    take_new = is_new | moved

    def pick(column: str) -> Column:
        return F.when(take_new, F.col(f"n.{column}")).otherwise(F.col(f"s.{column}"))

    status = (F.when(is_new, F.lit("Now Playing"))
              .when(moved, _age_status(F.col("s.first_seen_at"), now_c))
              .otherwise(F.col("s.status")))
    return joined.select(
        F.col("n.tmdb_id").cast("bigint").alias("tmdb_id"),
        pick("title").alias("title"),
        status.alias("status"),
        pick("popularity").cast("double").alias("popularity"),
        pick("vote_count").cast("int").alias("vote_count"),
        pick("vote_average").cast("double").alias("vote_average"),
        first_seen.alias("first_seen_at"),
        F.when(take_new, now_c).otherwise(F.col("s.updated_at")).alias("updated_at"),
    )


def _image(prefix: str) -> Column:
    return F.when(F.col(f"{prefix}.tmdb_id").isNotNull(), F.struct(
        F.col(f"{prefix}.tmdb_id").cast("bigint").alias("tmdb_id"),
        F.col(f"{prefix}.title").alias("title"),
        F.col(f"{prefix}.status").alias("status"),
        F.col(f"{prefix}.popularity").cast("double").alias("popularity"),
        F.col(f"{prefix}.vote_count").cast("int").alias("vote_count"),
        F.col(f"{prefix}.vote_average").cast("double").alias("vote_average"),
        F.col(f"{prefix}.first_seen_at").alias("first_seen_at"),
        F.col(f"{prefix}.updated_at").alias("updated_at")))


def snapshot_changes(before: DataFrame, after: DataFrame, now,
                     initial: bool = False) -> DataFrame:
    """Row-level changes between two states as envelopes with full images.

    ``c`` (after only), ``d`` (before only) and ``u`` (differs in any column,
    NULLs equal); unchanged rows give nothing.  ``initial`` emits every after
    row as ``r``.  ``ts_ms`` is ``now`` in epoch milliseconds.
    """
    ts_ms = F.unix_millis(_ts(now))
    if initial:
        a = after.select(*STATE_COLUMNS).alias("a")
        return a.select(F.col("a.tmdb_id").cast("bigint").alias("tmdb_id"), F.lit("r").alias("op"),
                        F.lit(None).cast(IMAGE_TYPE).alias("before"),
                        _image("a").alias("after"), ts_ms.alias("ts_ms"))
    b = before.select(*STATE_COLUMNS).alias("b")
    a = after.select(*STATE_COLUMNS).alias("a")
    joined = b.join(a, F.col("b.tmdb_id") == F.col("a.tmdb_id"), "full_outer")
    b_img, a_img = _image("b"), _image("a")
    op = (F.when(F.col("b.tmdb_id").isNull(), F.lit("c"))
          .when(F.col("a.tmdb_id").isNull(), F.lit("d"))
          .otherwise(F.lit("u")))
    return (joined.filter(~b_img.eqNullSafe(a_img))
            .select(F.coalesce(F.col("a.tmdb_id"), F.col("b.tmdb_id")).cast("bigint")
                    .alias("tmdb_id"),
                    op.alias("op"), b_img.alias("before"), a_img.alias("after"),
                    ts_ms.alias("ts_ms")))


def replay_runs(state: DataFrame, snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Applies every run in order to ``state``; final state plus change count.

    ``snapshots`` holds (run_id, tmdb_id, title, popularity, vote_count,
    vote_average); ``runs`` holds (run_id, run_at, run_index 1..R).  Each
    film's history is a window over its own appearances: a film absent from
    the previous step is inserted, a present one is updated when its metrics
    moved (the previous step's metrics are always that step's snapshot
    values), and a film missing from the next run is deleted there.
    """
    total_runs = runs.agg(F.coalesce(F.max("run_index"), F.lit(0)).alias("__R"))
    seen = (snapshots.join(runs.select("run_id", "run_at", "run_index"), "run_id")
            .select("tmdb_id", F.col("run_index").alias("idx"), F.col("run_at").alias("now"),
                    "title", "popularity", "vote_count", "vote_average",
                    F.lit(None).cast("string").alias("status"),
                    F.lit(None).cast("timestamp").alias("first_seen_at"),
                    F.lit(None).cast("timestamp").alias("updated_at")))
    initial = state.select(
        "tmdb_id", F.lit(0).alias("idx"), F.lit(None).cast("timestamp").alias("now"),
        "title", F.col("popularity").cast("double"), F.col("vote_count").cast("int"),
        F.col("vote_average").cast("double"), "status", "first_seen_at", "updated_at")
    rows = initial.unionByName(seen)
    w = Window.partitionBy("tmdb_id").orderBy("idx")
    prev_idx = F.lag("idx").over(w)
    is_initial = F.col("idx") == 0
    inserted = ~is_initial & (prev_idx.isNull() | (prev_idx != F.col("idx") - 1))
    moved = ~(F.col("popularity").eqNullSafe(F.lag("popularity").over(w))
              & F.col("vote_count").eqNullSafe(F.lag("vote_count").over(w))
              & F.col("vote_average").eqNullSafe(F.lag("vote_average").over(w)))
    flagged = (rows.withColumn("__ins", inserted)
               .withColumn("__upd", ~is_initial & ~F.col("__ins") & moved)
               .withColumn("__next", F.lead("idx").over(w))
               .withColumn("__streak", F.sum(F.col("__ins").cast("int")).over(
                   w.rowsBetween(Window.unboundedPreceding, 0))))
    streak = Window.partitionBy("tmdb_id", "__streak").orderBy("idx")
    running = streak.rowsBetween(Window.unboundedPreceding, 0)
    first_seen = F.first(F.when(F.col("__ins"), F.col("now"))
                         .otherwise(F.col("first_seen_at")), ignorenulls=True).over(running)
    with_first = flagged.withColumn("__first_seen", first_seen)
    set_here = (F.when(F.col("__ins"), F.struct(F.col("title"), F.lit("Now Playing").alias("status"),
                                               F.col("now").alias("updated_at")))
                .when(F.col("__upd"), F.struct(F.col("title"),
                                              _age_status(F.col("__first_seen"), F.col("now"))
                                              .alias("status"),
                                              F.col("now").alias("updated_at")))
                .when(is_initial, F.struct("title", "status", "updated_at")))
    effective = with_first.withColumn(
        "__eff", F.last(set_here, ignorenulls=True).over(running))
    with_r = effective.crossJoin(F.broadcast(total_runs))
    deleted = (F.col("idx") < F.col("__R")) & (F.col("__next").isNull()
                                               | (F.col("__next") != F.col("idx") + 1))
    counted = with_r.withColumn(
        "__changes_here", F.col("__ins").cast("int") + F.col("__upd").cast("int")
        + deleted.cast("int"))
    total_changes = counted.agg(F.coalesce(F.sum("__changes_here"), F.lit(0))
                                .cast("bigint").alias("changes"))
    final = counted.filter(F.col("idx") == F.col("__R")).select(
        F.col("tmdb_id").cast("bigint").alias("tmdb_id"),
        F.col("__eff.title").alias("title"),
        F.col("__eff.status").alias("status"),
        "popularity", "vote_count", "vote_average",
        F.col("__first_seen").alias("first_seen_at"),
        F.col("__eff.updated_at").alias("updated_at"))
    return final.crossJoin(F.broadcast(total_changes))


def replay_now_playing_runs(state: DataFrame, landed: DataFrame) -> DataFrame:
    """Final in-release table after every landed run, with the total change count."""
    return replay_runs(state, now_playing_snapshot(landed), runs_in_order(landed))


def sync_latest_run(state: DataFrame, landed: DataFrame, now,
                    run_id: str | None = None) -> DataFrame:
    """``sync_snapshot`` with the snapshot of ``run_id`` (default: the latest run)."""
    snaps = now_playing_snapshot(landed)
    chosen = (latest_run(landed).select("run_id") if run_id is None
              else landed.sparkSession.createDataFrame([(run_id,)], "run_id string"))
    return sync_snapshot(state, snaps.join(chosen, "run_id", "left_semi"), now)


def envelope_json(changes: DataFrame, lsn: Column | None = None) -> DataFrame:
    """Change rows as message key and JSON value, timestamps in epoch millis."""
    def image_json(name: str) -> Column:
        img = F.col(name)
        return F.when(img.isNotNull(), F.struct(
            img["tmdb_id"].alias("tmdb_id"), img["title"].alias("title"),
            img["status"].alias("status"), img["popularity"].alias("popularity"),
            img["vote_count"].alias("vote_count"), img["vote_average"].alias("vote_average"),
            F.unix_millis(img["first_seen_at"]).alias("first_seen_at"),
            F.unix_millis(img["updated_at"]).alias("updated_at")))

    source = F.struct((lsn if lsn is not None else F.lit(None).cast("bigint")).alias("lsn"))
    value = F.to_json(F.struct(image_json("before").alias("before"),
                               image_json("after").alias("after"),
                               source.alias("source"), F.col("op").alias("op"),
                               F.col("ts_ms").alias("ts_ms")),
                      {"ignoreNullFields": "false"})
    key = F.to_json(F.struct(F.col("tmdb_id").alias("tmdb_id")))
    return changes.select("tmdb_id", key.alias("key"), value.alias("value"))

