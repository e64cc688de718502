"""Fill-in-the-middle training texts: a passage moved to the end, behind markers.

Every text is cut into pieces keyed by its row and their place in the output.
One shuffle, sorted within its partitions, brings a row's pieces together in
output order, where they stream into the digest of the new text.  The same
pieces, sorted back to the places that markers and form give them, restore the
original.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
# Shares in percent: texts that stay plain, and changed texts that start with the suffix.
PLAIN_SHARE, SUFFIX_FIRST_SHARE = 10, 20
PIECE_CHARS = 1 << 16
# Text that one task puts together; a task sorts its pieces in memory or spills them.
TASK_BYTES = 32_000_000


class Cut(NamedTuple):
    """Where a text is cut, in code points, and how its parts are arranged."""

    n: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None


def cut_of(doc_id: int | None, text: str, seed: int = 1) -> Cut:
    """The cut drawn for a document; the same id and length always give the same.

    Empty texts and texts that hold a marker stay plain, so a marker in any
    other output is one that was put there.
    """
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    first, second, changed, order = (int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4))
    n = len(text)
    if not n or changed % 100 >= 100 - PLAIN_SHARE or any(marker in text for marker in MARKERS):
        return Cut(n, PLAIN, None, None)
    start, end = sorted((first % (n + 1), second % (n + 1)))
    form = SUFFIX_FIRST if order % 100 < SUFFIX_FIRST_SHARE else PREFIX_FIRST
    return Cut(n, form, start, end - start)


def output_pieces(text: str, cut: Cut) -> Iterator[str]:
    """The new text from left to right: markers, and parts in pieces of bounded length."""
    if cut.form == PLAIN:
        sections = [(None, 0, cut.n)]
    else:
        start, end = cut.prefix_chars, cut.prefix_chars + cut.middle_chars
        prefix, suffix = (PREFIX, 0, start), (SUFFIX, end, cut.n)
        sections = [prefix, suffix] if cut.form == PREFIX_FIRST else [suffix, prefix]
        sections.append((MIDDLE, start, end))
    for marker, start, end in sections:
        if marker:
            yield marker
        for place in range(start, end, PIECE_CHARS):
            yield text[place:min(end, place + PIECE_CHARS)]


def source_order(pieces: Iterable[str], form: str) -> list[str]:
    """An output's pieces without markers, in the order they had in the original."""
    if form == PLAIN:
        return list(pieces)
    ranks = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
    placed, section = [], 0
    for number, piece in enumerate(pieces):
        if piece in ranks:
            section = ranks[piece]
        else:
            placed.append((section, number, piece))
    return [piece for *_, piece in sorted(placed)]


def keyed_pieces(rows: Iterable[tuple]) -> Iterator[tuple]:
    """((row's key, place), piece) for every piece; place 0 holds the document's id and cut.

    The key is made of the row's content, its number among equal rows and the
    task, so it is the same if a lost task runs again with its rows in another order.
    """
    task, equal = TaskContext.get().partitionId(), Counter()
    for doc_id, text in rows:
        text = text or ""
        content = xxhash.xxh3_128_intdigest(f"{doc_id}:{text}".encode())
        key = (content, task, equal[content])
        equal[content] += 1
        cut = cut_of(doc_id, text)
        yield (*key, 0), (doc_id, *cut)
        for place, piece in enumerate(output_pieces(text, cut), 1):
            yield (*key, place), piece


def spread(key: tuple) -> int:
    """Sends a row's pieces to one partition, and equal rows to different ones."""
    content, task, copy, _ = key
    return content + task + copy


def assembled(with_output: bool):
    """Turns sorted pieces into one result row per document."""

    def assemble(pieces: Iterable[tuple]) -> Iterator[tuple]:
        for _, own in groupby(pieces, key=lambda keyed: keyed[0][:3]):
            _, (doc_id, n, form, prefix_chars, middle_chars) = next(own)
            output, restored, parts = hashlib.sha256(), hashlib.sha256(), []
            for _, piece in own:
                output.update(piece.encode())
                parts.append(piece)
            for piece in source_order(parts, form):
                restored.update(piece.encode())
            yield (doc_id, n, form, prefix_chars, middle_chars, output.hexdigest(),
                   restored.hexdigest(), "".join(parts) if with_output else None)

    return assemble


def fill_in_middle(spark: SparkSession, docs: DataFrame, with_output: bool = True) -> DataFrame:
    """Rearranges every text; one row per input row, in no order.

    Needs ``doc_id`` and ``text``; other columns are ignored.  ``form`` tells the
    arrangement, ``output`` is the new text unless turned off, and the two
    digests are of the new text and of the original rebuilt from it.  Lengths
    are in code points and null for plain texts.  A null text is an empty one,
    a null id draws a cut of its own, and equal rows give equal results.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = rows.rdd.mapPartitions(keyed_pieces).repartitionAndSortWithinPartitions(
        size // TASK_BYTES + 1, spread)
    return spark.createDataFrame(
        ordered.mapPartitions(assembled(with_output)),
        "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, "
        "output_sha256 string, restored_sha256 string, output string", verifySchema=False)
