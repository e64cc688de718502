"""Versioned snapshot tables on any Hadoop-compatible file system.

Plain Parquet has no MERGE or DELETE, so a table that changes (an upserted
Bronze table, a replaced Gold table, an operational state) is kept as a
sequence of complete snapshots: ``<table>/v=000001``, ``v=000002``, ...  A new
state is always written to a fresh version folder and becomes visible only
once Spark's committer has finished it (its ``_SUCCESS`` marker exists), so a
reader never sees a partly written table and never reads a folder that is
being overwritten.  One job writes a given table at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that the caller wrote itself and no longer reads."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def _versions(spark: SparkSession, table_dir: str) -> list[tuple[int, str, bool]]:
    fs, hpath = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            full = status.getPath().toString()
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(full + "/_SUCCESS"))
            found.append((int(name[len(_PREFIX):]), full, bool(done)))
    return sorted(found)


def complete_folders(spark: SparkSession, folder: str) -> list[str]:
    """Folders directly below ``folder`` whose write has finished."""
    fs, hpath = _fs(spark, folder)
    below = [s.getPath().toString() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return [path for path in below if path_exists(spark, path + "/_SUCCESS")]


def latest_version_path(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest complete snapshot, or None when there is none."""
    complete = [path for _, path, done in _versions(spark, table_dir) if done]
    return complete[-1] if complete else None


def read_latest(spark: SparkSession, table_dir: str, schema: StructType | None = None,
                default: DataFrame | None = None) -> DataFrame | None:
    """The newest complete snapshot, else ``default``."""
    path = latest_version_path(spark, table_dir)
    if path is None:
        return default
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Writes ``df`` as the next snapshot of the table and returns its folder.

    The new folder never existed before (``errorifexists``), so a failed or
    repeated task attempt cannot corrupt an older snapshot.
    """
    spark = df.sparkSession
    versions = _versions(spark, table_dir)
    number = (versions[-1][0] + 1) if versions else 1
    path = f"{table_dir.rstrip('/')}/{_PREFIX}{number:06d}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_table(df: DataFrame, table_dir: str, schema: StructType | None = None) -> DataFrame:
    """Writes the next snapshot and returns it read back from storage.

    Reading back cuts the lineage of the new state, so a chain of updates
    never grows one ever-longer plan.
    """
    path = write_version(df, table_dir)
    reader = df.sparkSession.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def version_path(table_dir: str, number: int) -> str:
    return f"{table_dir.rstrip('/')}/{_PREFIX}{number:06d}"


def write_numbered(df: DataFrame, table_dir: str, number: int) -> str:
    """Writes snapshot ``number`` (overwriting an unfinished or replayed one)."""
    path = version_path(table_dir, number)
    df.write.mode("overwrite").parquet(path)
    return path


def read_before(spark: SparkSession, table_dir: str, number: int,
                schema: StructType | None = None) -> DataFrame | None:
    """The newest complete snapshot numbered below ``number``, or None."""
    older = [path for n, path, done in _versions(spark, table_dir) if done and n < number]
    if not older:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(older[-1])
