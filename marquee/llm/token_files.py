"""Token ids as compressed binary files, in document order, with random access.

Each file holds consecutive documents.  Ids are stored in blocks of 256 by
patched frame of reference: subtract the block's minimum, pack at the width
that fits most of the block, and keep the high parts of the few wider values
in exception lists.  Block starts are indexed, so any id range decodes alone.

File layout (little-endian): 8-byte magic; eight uint64 counts (documents, ids,
blocks, packed words, exceptions, three unused); document ids (int64), null
flags (uint8), document ends (uint64); per block the minimum (uint32), width
(uint8), first packed word and first exception (uint64); packed words (uint64);
exception positions (uint8) and high parts (uint32).
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.texts import SLICE, saved
from marquee.llm.tokens import TEXTS, as_bytes, byte_tokenizer
from marquee.session import new_run_folder

MAGIC = b"TOKPFOR1"
BLOCK = 256
WORD_BITS = 64
PERCENTILE = 0.95
FILE_IDS = 1 << 22
FILES_PER_TASK = 4
SECTIONS = (("doc_ids", "<i8", "docs"), ("doc_null", "u1", "docs"), ("doc_ends", "<u8", "docs"),
            ("minimum", "<u4", "blocks"), ("width", "u1", "blocks"), ("first_word", "<u8", "blocks"),
            ("first_exception", "<u8", "blocks"), ("words", "<u8", "words"),
            ("positions", "u1", "exceptions"), ("high", "<u4", "exceptions"))
COUNTS = ("docs", "ids", "blocks", "words", "exceptions")


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 256 values as rows of 4 x ``width`` 64-bit words."""
    packed = np.zeros((len(values), BLOCK * width // WORD_BITS), np.uint64)
    for place in range(BLOCK if width else 0):
        word, shift = divmod(place * width, WORD_BITS)
        packed[:, word] |= values[:, place] << np.uint64(shift)
        if shift + width > WORD_BITS:
            packed[:, word + 1] |= values[:, place] >> np.uint64(WORD_BITS - shift)
    return packed


def unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    values = np.zeros((len(packed), BLOCK), np.uint64)
    for place in range(BLOCK if width else 0):
        word, shift = divmod(place * width, WORD_BITS)
        values[:, place] = packed[:, word] >> np.uint64(shift)
        if shift + width > WORD_BITS:
            values[:, place] |= packed[:, word + 1] << np.uint64(WORD_BITS - shift)
    return values & np.uint64((1 << width) - 1)


def encode_file(doc_ids: list[int | None], documents: list[bytes]) -> bytes:
    """The bytes of one file from packed ids (see ``tokens``) per document."""
    ids = np.frombuffer(b"".join(documents), "<u4")
    n_blocks = -(-len(ids) // BLOCK)
    blocks = np.resize(ids, (n_blocks, BLOCK)) if n_blocks else np.zeros((0, BLOCK), "<u4")
    if n_blocks:
        blocks = blocks.copy()
        blocks.reshape(-1)[len(ids):] = ids[-1]
    minimum = blocks.min(axis=1) if n_blocks else np.zeros(0, "<u4")
    rest = (blocks - minimum[:, None]).astype(np.uint64)
    typical = np.partition(rest, int(BLOCK * PERCENTILE), axis=1)[:, int(BLOCK * PERCENTILE)]
    powers = np.uint64(1) << np.arange(33, dtype=np.uint64)
    width = np.searchsorted(powers, typical, side="right").astype(np.uint8)
    wide, places = np.nonzero(rest >> width[:, None].astype(np.uint64))
    high = (rest[wide, places] >> width[wide].astype(np.uint64)).astype("<u4")
    sizes = width.astype(np.uint64) * np.uint64(BLOCK // WORD_BITS)
    first_word = np.cumsum(sizes, dtype=np.uint64) - sizes
    words = np.zeros(int(sizes.sum()), np.uint64)
    for bits in np.unique(width):
        chosen = np.flatnonzero(width == bits)
        low = rest[chosen] & np.uint64((1 << int(bits)) - 1)
        packed = pack_bits(low, int(bits))
        words[first_word[chosen][:, None] + np.arange(packed.shape[1], dtype=np.uint64)] = packed
    parts = {
        "doc_ids": [doc_id or 0 for doc_id in doc_ids],
        "doc_null": [doc_id is None for doc_id in doc_ids],
        "doc_ends": np.cumsum([len(each) // 4 for each in documents]),
        "minimum": minimum, "width": width, "first_word": first_word,
        "first_exception": np.searchsorted(wide, np.arange(n_blocks)),
        "words": words, "positions": places, "high": high}
    counts = [len(doc_ids), len(ids), n_blocks, len(words), len(high), 0, 0, 0]
    return b"".join([MAGIC, np.array(counts, "<u8").tobytes(),
                     *(np.asarray(parts[name]).astype(kind).tobytes()
                       for name, kind, _ in SECTIONS)])


class TokenFile:
    """A file's bytes, opened for reading any range of ids."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        self.counts = dict(zip(COUNTS, np.frombuffer(data, "<u8", 5, 8).tolist()))
        place = 72
        for name, kind, count in SECTIONS:
            values = np.frombuffer(data, kind, self.counts[count], place)
            place += values.nbytes
            setattr(self, name, values)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` up to ``end``, decoding only the blocks that hold them."""
        if start >= end:
            return np.zeros(0, "<u4")
        first, last = start // BLOCK, -(-end // BLOCK)
        values = np.zeros((last - first, BLOCK), np.uint64)
        width = self.width[first:last]
        for bits in np.unique(width):
            chosen = np.flatnonzero(width == bits)
            columns = np.arange(BLOCK // WORD_BITS * int(bits), dtype=np.uint64)
            packed = self.words[self.first_word[first:last][chosen][:, None] + columns]
            values[chosen] = unpack_bits(packed, int(bits))
        bounds = np.append(self.first_exception, self.counts["exceptions"])[first:last + 1]
        inside = slice(int(bounds[0]), int(bounds[-1]))
        rows = np.repeat(np.arange(last - first), np.diff(bounds).astype(np.int64))
        values[rows, self.positions[inside]] |= (
            self.high[inside].astype(np.uint64) << width[rows].astype(np.uint64))
        values += self.minimum[first:last, None]
        return values.reshape(-1)[start - first * BLOCK:end - first * BLOCK].astype("<u4")

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """(document id, first id's place in the file, ids) of each document in order."""
        everything = self.ids(0, self.counts["ids"])
        start = 0
        for doc_id, null, end in zip(self.doc_ids.tolist(), self.doc_null.tolist(),
                                     self.doc_ends.tolist()):
            yield None if null else doc_id, start, everything[start:end]
            start = end


def write_token_files(spark: SparkSession, docs: DataFrame, tokenizer_file: str,
                      end_id: int = 0) -> DataFrame:
    """Writes all documents in ascending id order; returns the table of files.

    Each returned row names a file with its place in the order, its number of
    ids and the ids before it.  File names are unique to the attempt that wrote
    them: only files in the returned table count, so what a lost task leaves
    behind is never read.  Null ids sort first, a null text is empty, and rows
    that share an id stand next to each other in any order.
    """
    folder = new_run_folder(spark, "token-files")
    ending = as_bytes([end_id])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(tokenizer_file)
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        task = TaskContext.get().partitionId()
        doc_ids, documents, size, number = [], [], 0, 0

        def close() -> pa.RecordBatch:
            name = f"{task:06d}-{number:06d}-{uuid.uuid4().hex}.tokens"
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(encode_file(doc_ids, documents))
            return pa.RecordBatch.from_pydict({
                "part": pa.array([task], pa.int32()), "number": pa.array([number], pa.int32()),
                "path": [f"{folder}/{name}"], "n_ids": pa.array([size], pa.int64())})

        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS):
                part = batch.slice(first, TEXTS)
                texts = [text or "" for text in part["text"].to_pylist()]
                for doc_id, ids in zip(part["doc_id"].to_pylist(), tokenizer.encode(texts)):
                    doc_ids.append(doc_id)
                    documents.append(ids + ending)
                    size += len(documents[-1]) // 4
                    if size >= FILE_IDS:
                        yield close()
                        doc_ids, documents, size, number = [], [], 0, number + 1
        if doc_ids:
            yield close()

    ordered = (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    files = saved(spark, ordered.mapInArrow(
        write, "part int, number int, path string, n_ids bigint"), "token-file-lists")
    # One row per task, then one task per part: no task sees all files.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("number").rowsBetween(
        Window.unboundedPreceding, -1)
    return files.join(parts, "part").select(
        "part", "number", "path", "n_ids",
        (F.col("before") + F.coalesce(F.sum("n_ids").over(within), F.lit(0))).alias("start"))


def read_token_files(files: DataFrame, with_ids: bool = True) -> DataFrame:
    """One row per document read back from the files: its place among all ids,
    number of ids, their crc32, and the ids themselves unless turned off."""
    ids_type = pa.list_(pa.int64())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                store, place = fs.FileSystem.from_uri(path)
                with store.open_input_stream(place) as stream:
                    documents = TokenFile(stream.read()).documents()
                rows = [(doc_id, before + start, len(ids), zlib.crc32(ids.tobytes()),
                         ids if with_ids else None) for doc_id, start, ids in documents]
                for first in range(0, len(rows), SLICE):
                    columns = list(zip(*rows[first:first + SLICE]))
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(values, pa.int64()) for values in columns[:4]),
                         pa.array(columns[4], ids_type)],
                        names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    # A number of its own keeps adaptive execution from merging the short list into one task.
    spread = files.select("path", "start").repartition(files.count() // FILES_PER_TASK + 1, "path")
    return spread.mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids array<bigint>")
