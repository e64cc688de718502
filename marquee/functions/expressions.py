"""Column expressions shared by the models.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c: ColumnOrName, digits: int) -> Column:
    """Rounds half away from zero to ``digits`` decimals.

    Scales, rounds to a whole number and scales back, so the result is the
    same as the common ``round(x * 10^n) / 10^n`` of SQL engines, including
    for values such as 1.005 whose binary form lies just under the half.
    """
    scale = float(10 ** digits)
    return F.round(col(c) * F.lit(scale), 0) / F.lit(scale)


def rounded_mean(c: ColumnOrName, digits: int) -> Column:
    """Mean rounded half away from zero, independent of summation order.

    Values are summed as decimals with 16 places, so the result does not depend
    on how rows are partitioned; only the final division is done in floating
    point.  NULL when there are no values.
    """
    c = col(c)
    total = F.sum(c.cast("decimal(38,16)"))
    mean_scaled = total.cast("double") * F.lit(float(10 ** digits)) / F.count(c)
    return F.round(mean_scaled, 0) / F.lit(float(10 ** digits))


def nullif_zero(c: ColumnOrName) -> Column:
    c = col(c)
    return F.when(c != 0, c)



def strict_date(text: ColumnOrName) -> Column:
    """A DATE from ``YYYY-MM-DD`` text that names a real calendar day, else NULL.

    Bare years, year-months, ``tbd`` and impossible days such as 2023-02-30
    all give NULL.
    """
    t = col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(t, "yyyy-MM-dd"))


_ISO_INSTANT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?"
                r"(Z|[+-][0-9]{2}:[0-9]{2})?$")


def iso_instant(text: ColumnOrName) -> Column:
    """An ISO-8601 date-time text as a UTC timestamp; anything else is NULL.

    Accepts an optional fraction and a ``Z`` or ``+hh:mm`` offset (converted
    to UTC); no zone reads as UTC and a date alone is midnight.  Epoch-second
    text and junk give NULL.
    """
    t = col(text)
    zoned = (F.when(F.length(t) == 10, F.concat(t, F.lit("T00:00:00Z")))
             .when(t.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})$") & (F.length(t) > 10), t)
             .otherwise(F.concat(t, F.lit("Z"))))
    return F.when(t.rlike(_ISO_INSTANT), zoned.try_cast("timestamp"))


def digits_only(text: ColumnOrName) -> Column:
    """The digits of a display string as a number, NULL when none remain."""
    digits = F.regexp_replace(col(text), r"[^0-9]", "")
    return F.when(digits != "", digits).try_cast("bigint")


def na_to_null(c: ColumnOrName) -> Column:
    c = col(c)
    return F.when(c != "N/A", c)


def date_key(d: ColumnOrName) -> Column:
    """yyyymmdd as an integer."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def title_key(movie_id: ColumnOrName) -> Column:
    """Stable surrogate key of a film: hex MD5 of ``<id>-movie``."""
    return F.md5(F.concat_ws("-", col(movie_id).cast("string"), F.lit("movie")))


def latest_per_key(df: DataFrame, keys: Sequence[str],
                   order: Sequence[Column]) -> DataFrame:
    """Keeps the first whole row per key under ``order``.

    NULL keys form one group.  Written as ``row_number() == 1`` so Spark
    plans a WindowGroupLimit on each side of the shuffle: every map task
    forwards at most one row per key, which also tames a hot key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("__rn", F.row_number().over(w))
            .filter(F.col("__rn") == 1)
            .drop("__rn"))


def ranked(df: DataFrame, order: Sequence[Column], limit: int | None,
           rank_col: str = "rank") -> DataFrame:
    """Top ``limit`` rows under ``order`` with a 1-based rank column.

    The limit is applied first (a TakeOrderedAndProject, which keeps only
    ``limit`` rows per task), so the unpartitioned window that numbers the
    rows sees at most ``limit`` rows.
    """
    top = df.orderBy(*order)
    if limit is not None:
        top = top.limit(int(limit))
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def ranked_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                     limit: int, rank_col: str = "rank") -> DataFrame:
    """Top ``limit`` rows per group with a 1-based rank column."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .filter(F.col(rank_col) <= limit))


def pct(part: ColumnOrName, whole: ColumnOrName, digits: int = 1) -> Column:
    """100 x part / whole rounded; NULL when whole is 0 or NULL."""
    return rnd(F.try_divide(F.lit(100.0) * col(part), col(whole)), digits)


def exact_medians(df: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """``keys`` and the exact median of ``value`` (``__median``), ignoring NULLs.

    Values are counted first, and the counts summed over bands of about half a
    percent in width; only the band or two holding the middle are looked at value
    by value, so no task holds all values of a group.  Without ``keys`` there is
    always one row.
    """
    v = F.col("__v")
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*keys, F.col(value).cast("double").alias("__v"))
              .agg(F.count(F.lit(1)).alias("__n"))
              .withColumn("__band", F.floor(F.signum(v) * F.log1p(F.abs(v)) * 200)))
    whole = Window.partitionBy(*keys)
    bands = (counts.groupBy(*keys, "__band").agg(F.sum("__n").alias("__in_band"))
             .withColumn("__before", F.sum("__in_band").over(whole.orderBy("__band"))
                         - F.col("__in_band"))
             .withColumn("__all", F.sum("__in_band").over(whole)))
    # Places of the two middle values, counted from 0; the same one for odd counts.
    low, high = F.floor((F.col("__all") - 1) / 2), F.floor(F.col("__all") / 2)
    middle = bands.where((F.col("__before") <= high)
                         & (F.col("__before") + F.col("__in_band") > low))
    same = [F.col(f"c.{name}").eqNullSafe(F.col(f"m.{name}")) for name in [*keys, "__band"]]
    within = Window.partitionBy(*keys, "__band").orderBy("__v")
    placed = (counts.alias("c").join(F.broadcast(middle.alias("m")), reduce(and_, same))
              .select("c.*", "__before", "__all")
              .withColumn("__end", F.col("__before") + F.sum("__n").over(within)))

    def holds(place: Column) -> Column:
        return ((F.col("__end") > place) & (F.col("__end") - F.col("__n") <= place)).cast("int")

    return placed.groupBy(*keys).agg(
        F.sum(v * (holds(low) + holds(high)) / 2).alias("__median"))
