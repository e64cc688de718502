"""Running Python text functions over whole columns in Arrow batches.

A text function sees a short list of texts at a time, so a batch of very long
documents never exists twice in Python.  Tables are read with only the columns
a job needs; whatever else a table carries, clashing names included, is never
selected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import new_run_folder

SLICE = 256
ARROW_TYPES = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(),
    "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()), "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}


def text_column(start: Callable[[], Callable[[list], list[tuple]]],
                fields: dict[str, str]) -> Callable[[Column], Column]:
    """A column function giving one struct per value of its argument.

    ``start`` runs once per task and returns the function applied to each list
    of values; that function returns one tuple per value, in the order of
    ``fields`` (name to SQL type).
    """
    types = [ARROW_TYPES[kind] for kind in fields.values()]

    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        judge = start()
        for batch in batches:
            rows = []
            for first in range(0, len(batch), SLICE):
                rows += judge(batch.slice(first, SLICE).to_pylist())
            columns = zip(*rows) if rows else [()] * len(types)
            yield pa.StructArray.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, types)],
                names=list(fields))

    returned = ", ".join(f"{name} {kind}" for name, kind in fields.items())
    return lambda values: F.arrow_udf(column, returned)(values)


def saved(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` under the shared work folder and reads it back.

    Later steps then start from files that outlive any executor, and a costly
    step runs once however often its result is read.
    """
    path = new_run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_remainder(doc_id: str, parts: int) -> Column:
    """crc32 of an id's decimal text modulo ``parts``, for fixed folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def balanced_sample(labelled: DataFrame, label: str, size: int) -> DataFrame:
    """About ``size`` rows with a ``doc_id``, in equal parts for each value of ``label``.

    Every task picks its own rows by hashed id, so nothing is gathered to choose
    them.  Labels with fewer rows give all they have; null labels give none.
    """
    usable = labelled.where(F.col(label).isNotNull())
    counts = {row[label]: row["count"] for row in usable.groupBy(label).count().collect()}
    chosen = F.lit(False)
    for value, rows in counts.items():
        one_in = -(-rows * len(counts) // size)
        chosen |= (F.col(label) == value) & (F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0)
    return usable.where(chosen)


class WordHashes(dict):
    """64-bit hashes of words (bytes), each computed once until ``limit`` is reached."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


MULTIPLIER = 0x9E3779B97F4A7C15


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Rolling polynomial hash (mod 2^64) of every ``width`` consecutive codes."""
    if len(codes) < width:
        return codes[:0]
    total = np.zeros(len(codes) - width + 1, np.uint64)
    for shift in range(width):
        total *= np.uint64(MULTIPLIER)
        total += codes[shift:shift + len(total)]
    return total
