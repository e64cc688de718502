"""Reading input tables as DataFrames with declared types.

A folder holds one Parquet dataset per table (``<folder>/<name>.parquet``).
Each read is conformed to the declared schema: columns are selected by name
and cast, and a column the file lacks becomes a typed NULL, so downstream
plans see a stable schema and Parquet still prunes the unread columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.sources.schemas import TABLES


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Selects the schema's columns in order, cast to their declared types."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{source}`").try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], TABLES[name])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               missing_ok: bool = False) -> DataFrame:
    """Reads ``name`` from ``folder``, conformed to its declared schema.

    With ``missing_ok`` an absent table reads as empty, which is how the
    backlogs treat a table that was never created.
    """
    try:
        df = spark.read.parquet(table_path(folder, name))
    except Exception as exc:
        if missing_ok and "PATH_NOT_FOUND" in str(exc):
            return empty_table(spark, name)
        raise
    return conform(df, TABLES[name])


class Source:
    """Lazily read tables of one folder, each read at most once per instance."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __call__(self, name: str, missing_ok: bool = False) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name, missing_ok)
        return self._cache[name]
