"""Packing tokenised documents into fixed-length training sequences.

Best fit over counts: only the histogram of piece lengths is planned, at most
one entry per length up to the sequence length, however many documents there
are.  The plan says which ranks of each length stand in which sequences;
pieces then find their place by their rank within their length.  Ranking moves
only keys and lengths; the token ids join their places at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.texts import SLICE, saved
from marquee.llm.tokens import ID_BYTES, TEXTS, as_bytes, byte_tokenizer

PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                    ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.list_(pa.int32()))])


class Slots(NamedTuple):
    """Pieces ``first_rank`` up to ``end_rank`` of one length: ``per_sequence`` of
    them, side by side from ``offset``, in each sequence from ``first_sequence``."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_slots(counts: dict[int, int], capacity: int) -> list[Slots]:
    """Best-fit decreasing over a length histogram.

    Sequences with equal room are handled as one group, so the work and the
    plan depend on the number of lengths, not on the number of pieces.
    """
    rooms: dict[int, list[tuple[int, int]]] = {}
    plan: list[Slots] = []
    opened = 0

    def place(length, rank, sequence, sequences, each, room):
        plan.append(Slots(length, rank, rank + sequences * each, sequence, each, capacity - room))
        rooms.setdefault(room - each * length, []).append((sequence, sequences))

    for length in sorted(counts, reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(f"length {length} does not fit sequences of {capacity}")
        rank, left = 0, counts[length]
        while left:
            room = min((r for r in rooms if r >= length), default=capacity)
            each = room // length
            if room in rooms:
                sequence, available = rooms[room].pop()
                if not rooms[room]:
                    del rooms[room]
            else:
                sequence, available = opened, -(-left // each)
                opened += available
            full = min(available, left // each)
            if full:
                place(length, rank, sequence, full, each, room)
                rank, left = rank + full * each, left - full * each
            if full < available and left:
                place(length, rank, sequence + full, 1, left, room)
                rank, left, full = rank + left, 0, full + 1
            if full < available:
                rooms.setdefault(room, []).append((sequence + full, available - full))
    return plan


def cut(n_ids: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be shorter than full."""
    first = n_ids % capacity or min(n_ids, capacity)
    starts = [0, *range(first, n_ids, capacity)]
    return [(start, end - start) for start, end in zip(starts, [*starts[1:], n_ids])]


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int,
                     texts_at_once: int = TEXTS) -> DataFrame:
    """One row per piece of each document with its token ids and their crc32; null text is empty.

    ``end_id`` closes each document.  ``piece_id`` tells all rows apart, but only
    once the result is written: another run may number them differently.
    """
    ending = as_bytes([end_id])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(tokenizer_file)
        for batch in batches:
            for first in range(0, batch.num_rows, texts_at_once):
                part = batch.slice(first, texts_at_once)
                texts = [text or "" for text in part["text"].to_pylist()]
                rows, encoded = [], tokenizer.encode(texts)
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoded):
                    ids += ending
                    for number, (start, length) in enumerate(cut(len(ids) // ID_BYTES, capacity)):
                        digest = crc32(ids[start * ID_BYTES:(start + length) * ID_BYTES])
                        rows.append((doc_id, number, start, length, digest))
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), PIECES.types)]
                # Pieces follow each other as their ids do, so their lengths cut the joined ids.
                joined = np.frombuffer(ending.join([*encoded, b""]), "<i4")
                ends = np.cumsum([0, *(row[3] for row in rows)], dtype=np.int32)
                found = pa.RecordBatch.from_arrays(
                    [*columns, pa.ListArray.from_arrays(ends, joined)], schema=PIECES)
                for start in range(0, len(found), SLICE):
                    yield found.slice(start, SLICE)
        # What follows runs in the JVM, which needs the memory more.
        pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        pieces, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>",
    ).withColumn("piece_id", F.monotonically_increasing_id())


def pack(spark: SparkSession, pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` up to ``capacity``.

    ``pieces`` must read the same on every run (a table, not a computation) and
    have a ``piece_id`` of its own in each row, which the result leaves out.
    Only ids and lengths are ranked; the other columns join their places after.
    Ranks within a length are counted per salt, then shifted by the counts of
    the salts before, so a length that a third of all pieces share is spread
    over many tasks.  Which of several pieces of one length takes which slot
    carries no meaning.  An empty table gives an empty result.
    """
    counts = {row["length"]: row["n"] for row in
              pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    salts = 256 + sum(counts.values()) // 100_000
    salted = pieces.select("piece_id", "length",
                           F.pmod(F.xxhash64("piece_id"), F.lit(salts)).alias("salt"))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(
        Window.unboundedPreceding, -1)
    shifts = salted.groupBy("length", "salt").agg(F.count("*").alias("n")).select(
        "length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    within = Window.partitionBy("length", "salt").orderBy("piece_id")
    ranked = (salted.withColumn("rank", F.row_number().over(within) - 1)
              .join(shifts, ["length", "salt"])
              .withColumn("rank", F.col("rank") + F.col("shift")))
    # The plan's size is bounded by the sequence length, so it can be broadcast.
    plan = spark.createDataFrame(
        plan_slots(counts, capacity),
        "slot_length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, "
        "per_sequence bigint, slot_offset bigint")
    within_slots = F.col("rank") - F.col("first_rank")
    places = ranked.join(
        F.broadcast(plan),
        (F.col("length") == F.col("slot_length"))
        & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")),
    ).select(
        "piece_id",
        (F.col("first_sequence")
         + F.floor(within_slots / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("slot_offset")
         + within_slots % F.col("per_sequence") * F.col("length")).alias("offset"))
    return pieces.join(places, "piece_id").drop("piece_id")


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str,
                   capacity: int = 2048, end_id: int = 0, texts_at_once: int = TEXTS) -> DataFrame:
    """Places every document's tokens in sequences of at most ``capacity`` ids.

    Each row holds a piece's ``ids``, which fill sequence ``sequence_id`` from ``offset``,
    and their ``ids_crc32`` (as little-endian 32-bit integers); a caller that reads only
    the digest leaves the ids where they were written.
    Needs ``doc_id`` and ``text``; other columns are ignored.  A null or empty
    text is a document of its end id alone; repeated rows are documents of
    their own.  Longer documents are cut, with the short piece first.  Encoding
    fewer ``texts_at_once`` takes less memory and more time.
    """
    pieces = tokenized_pieces(docs, tokenizer_file, capacity, end_id, texts_at_once)
    return pack(spark, saved(spark, pieces, "packing"), capacity)
