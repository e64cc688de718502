"""Groups of documents that share most of their five-word sequences.

Two documents link when the Jaccard similarity of their sets of word n-grams
reaches a threshold; a group is everything reachable by links.  The overlap
counts come from the sparse product of the document by n-gram matrix with its
transpose, worked in blocks of n-grams:

1. Documents with equal sets are one row of the matrix.  Rows are cut into
   column blocks, and a block keeps only n-grams that stand in several rows.
2. A row links to another only if enough of its n-grams are kept, which leaves
   near copies and little else.
3. Ordered from rare to frequent, two linked rows share an n-gram early in both
   orders.  Each row is first compared with the most typical row it meets there.
4. Pairs still in different groups are compared if their sizes and the places of
   the shared n-gram allow enough overlap.  Pairs inside a group need no
   comparison, so a large group of near copies never becomes all its pairs.

Every link between different texts is found or implied by other links.  Sets are
identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.texts import SLICE, WordHashes, saved, window_hashes

WORDS = 5
PERCENT = 75
# Text behind one block of n-grams: about two million of them.
BLOCK_BYTES = 14_000_000
CHUNK_ENTRIES, CHUNK_ROWS = 2_000_000, 60_000

LISTS = (pa.list_(pa.int64()), pa.list_(pa.int32()))
FOUND = ["doc_id", "n_shingles", "key", "ngrams", "held"]
TILES = pa.schema([
    ("block", pa.int64()), ("keys", pa.binary()), ("owners", pa.binary()), ("ngrams", pa.binary()),
    *((name, pa.list_(pa.int64())) for name in ("doc_ids", "sizes", "sets"))])


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of each five words; of all words when there are fewer."""
    codes = hashes.of((text or "").encode().lower().split())
    return np.unique(window_hashes(codes, min(WORDS, len(codes)))) if len(codes) else codes


def set_key(own: np.ndarray) -> int:
    """A signed 64-bit name for a set of shingles."""
    return int.from_bytes(xxhash.xxh3_64_digest(own.tobytes()), "little", signed=True)


def matrix_tiles(docs: DataFrame, block_bits: int) -> DataFrame:
    """The matrix in tiles: a few thousand documents by one of 2^``block_bits`` blocks.

    Rows with a negative block hold no tile but the documents of one stretch of
    input with the size and name of each one's set, so texts are cut only once.
    """

    def cut(keys: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        entries = np.concatenate(sets)
        owners = np.repeat(np.arange(len(sets), dtype="<u2"), [len(own) for own in sets])
        order = np.argsort(entries)
        entries, owners = entries[order], owners[order]
        blocks = (entries >> np.uint64(63 - block_bits) >> np.uint64(1)).astype(np.int64)
        names = np.array(keys, "<i8")
        starts = np.append(0, np.flatnonzero(np.diff(blocks)) + 1)
        tiles = {"block": blocks[starts].tolist(), "keys": [], "owners": [], "ngrams": []}
        for start, end in zip(starts, [*starts[1:], len(entries)]):
            used, own = np.unique(owners[start:end], return_inverse=True)
            tiles["keys"].append(names[used].tobytes())
            tiles["owners"].append(own.astype("<u2").tobytes())
            tiles["ngrams"].append(entries[start:end].astype("<u8").tobytes())
        return pa.RecordBatch.from_arrays(
            [pa.array(tiles[field.name], field.type) if field.name in tiles
             else pa.nulls(len(starts), field.type) for field in TILES], schema=TILES)

    def names_row(group: int, documents: list[tuple]) -> pa.RecordBatch:
        held = dict(zip(("doc_ids", "sizes", "sets"), map(list, zip(*documents))))
        held["block"] = -1 - group % (1 << block_bits)
        return pa.RecordBatch.from_arrays(
            [pa.array([held.get(field.name)], field.type) for field in TILES], schema=TILES)

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, found, size, documents = WordHashes(), {}, 0, []
        group = TaskContext.get().partitionId()
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE):
                part = batch.slice(first, SLICE)
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    own = shingles(text, hashes)
                    key = set_key(own) if len(own) else None
                    documents.append((doc_id, len(own), key))
                    if key is not None and key not in found:
                        found[key] = own
                        size += len(own)
                    if size >= CHUNK_ENTRIES or len(found) >= CHUNK_ROWS:
                        yield cut(list(found), list(found.values()))
                        found, size = {}, 0
                    if len(documents) >= CHUNK_ROWS:
                        yield names_row(group, documents)
                        documents, group = [], group + 1
        if found:
            yield cut(list(found), list(found.values()))
        if documents:
            yield names_row(group, documents)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        tile, "block bigint, keys binary, owners binary, ngrams binary, "
        "doc_ids array<bigint>, sizes array<bigint>, sets array<bigint>")


def shared_ngrams(tiles: pa.Table) -> pa.Table:
    """For each row of one block, its n-grams that other rows hold too, and in how many.

    A negative block gives its documents instead, without n-grams.
    """
    block = tiles["block"][0].as_py()
    if block < 0:
        columns = [pc.list_flatten(tiles[name]) for name in ("doc_ids", "sizes", "sets")]
        return pa.table([*columns, *(pa.nulls(len(columns[0]), kind) for kind in LISTS)], names=FOUND)
    parts = [np.frombuffer(each, "<i8") for each in tiles["keys"].to_pylist()]
    bases, keys = np.cumsum([0, *map(len, parts)]), np.concatenate(parts)
    rows = np.concatenate([base + np.frombuffer(each, "<u2")
                           for base, each in zip(bases, tiles["owners"].to_pylist())])
    ngrams = np.frombuffer(b"".join(tiles["ngrams"].to_pylist()), "<u8")
    # A set that several stretches of input hold counts once.
    first = np.zeros(len(keys), bool)
    first[np.unique(keys, return_index=True)[1]] = True
    ngrams, rows = ngrams[first[rows]], rows[first[rows]]
    order = np.argsort(ngrams, kind="stable")
    ngrams, rows = ngrams[order], rows[order]
    starts = np.append(0, np.flatnonzero(ngrams[1:] != ngrams[:-1]) + 1)
    held = np.diff(starts, append=len(ngrams))
    several = np.repeat(held > 1, held)
    held = np.repeat(held[held > 1], held[held > 1])
    ngrams, rows = ngrams[several], rows[several]
    order = np.argsort(rows, kind="stable")
    present = np.bincount(rows, minlength=len(keys))
    offsets = np.append(0, np.cumsum(present[present > 0])).astype(np.int32)
    ids = ngrams[order].view(np.int64)
    own = keys[present > 0]
    return pa.table([
        pa.nulls(len(own), pa.int64()), pa.nulls(len(own), pa.int64()), pa.array(own),
        pa.ListArray.from_arrays(offsets, ids),
        pa.ListArray.from_arrays(offsets, held[order].astype(np.int32))], names=FOUND)


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); the root is the least node reachable.

    Alternates large and small stars until nothing changes; each step is written
    to the shared folder, so lineage stays short and a lost executor costs little.
    """

    def star(edges: DataFrame, large: bool) -> DataFrame:
        turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        near = edges.union(turned) if large else edges.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = near.groupBy("a").agg(F.min("b").alias("least"))
        root = F.least("a", "least")
        joined = near.join(least, "a")
        moved = joined.where(F.col("b") > F.col("a")) if large else joined
        found = moved.select(F.col("b").alias("a"), root.alias("b"))
        if not large:
            found = found.union(least.select("a", F.col("least").alias("b")))
        return found.where(F.col("a") != F.col("b")).distinct()

    edges = saved(spark, links.select("a", "b").where(F.col("a") != F.col("b")).distinct(), "links")
    state = None
    while True:
        edges = saved(spark, star(star(edges, True), False), "links")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            roots = edges.select(F.col("b").alias("node")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                roots.select("node", F.col("node").alias("root")))
        state = now


def linked(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs (a, b) whose exact overlap reaches the threshold."""
    left = rows.select(F.col("key").alias("a"), F.col("n").alias("n_a"), F.col("ngrams").alias("of_a"))
    right = rows.select(F.col("key").alias("b"), F.col("n").alias("n_b"), F.col("ngrams").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(left, "a").join(right, "b").where(
        100 * both >= PERCENT * (F.col("n_a") + F.col("n_b") - both)).select("a", "b")


def typical_pairs(early: DataFrame) -> DataFrame:
    """Each row with the most typical row of about its size among those it meets early."""
    meeting = ["ngram", F.floor(F.log("n") / F.log(F.lit(100 / PERCENT))).alias("size")]
    met = early.select(*meeting, "key", F.struct("typical", "key").alias("rated"))
    hubs = met.groupBy("ngram", "size").agg(F.max("rated").alias("hub"))
    return (met.join(hubs, ["ngram", "size"]).where(F.col("hub.key") != F.col("key"))
            .groupBy(F.col("key").alias("a")).agg(F.max("hub").alias("hub"))
            .select("a", F.col("hub.key").alias("b")))


def open_pairs(early: DataFrame) -> DataFrame:
    """Pairs of rows in different groups that could overlap enough.

    ``most`` is the largest partner a row can have, given where the shared n-gram
    stands in its order.  Before rows are paired, those are dropped that no row of
    another group under the same n-gram can match.
    """
    groups = early.groupBy("ngram", "root").agg(F.max("most").alias("most"), F.min("n").alias("n"))
    ends = groups.groupBy("ngram").agg(
        F.max(F.struct("most", "root")).alias("top"), F.min(F.struct("n", "root")).alias("low"),
        F.count("*").alias("groups")).where(F.col("groups") > 1)
    seconds = groups.join(ends, "ngram").groupBy("ngram").agg(
        F.max(F.when(F.col("root") != F.col("top.root"), F.col("most"))).alias("most_2"),
        F.min(F.when(F.col("root") != F.col("low.root"), F.col("n"))).alias("n_2"))
    bounds = ends.join(seconds, "ngram")
    other_most = F.when(F.col("root") == F.col("top.root"), F.col("most_2")).otherwise(F.col("top.most"))
    other_n = F.when(F.col("root") == F.col("low.root"), F.col("n_2")).otherwise(F.col("low.n"))
    active = early.join(bounds, "ngram").where(
        (F.col("n") <= other_most) & (F.col("most") >= other_n)).select(
        "ngram", "key", "root", "n", "most")
    a, b = active.alias("a"), active.alias("b")
    larger = (F.col("a.n") < F.col("b.n")) | (
        (F.col("a.n") == F.col("b.n")) & (F.col("a.key") < F.col("b.key")))
    return a.where("n <= most").join(
        b, (F.col("a.ngram") == F.col("b.ngram")) & larger & (F.col("a.root") != F.col("b.root"))
        & (F.col("b.n") <= F.col("a.most")) & (F.col("a.n") <= F.col("b.most"))
        & (100 * F.col("a.n") >= PERCENT * F.col("b.n"))
    ).select(F.col("a.key").alias("a"), F.col("b.key").alias("b")).distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (least id of its group) per row.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Letters A to Z are
    compared without case.  A document without words has no shingles and forms a
    group of its own; rows that repeat an id are documents of their own.
    """
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    block_bits = (size // BLOCK_BYTES).bit_length()
    found = saved(spark, matrix_tiles(docs, block_bits).groupBy("block").applyInArrow(
        shared_ngrams, "doc_id bigint, n_shingles bigint, key bigint, ngrams array<bigint>, "
        "held array<int>"), "shared-ngrams")
    names = found.where(F.col("n_shingles").isNotNull()).select("doc_id", "n_shingles", "key")
    shared = found.where(F.col("ngrams").isNotNull()).select("key", "ngrams", "held")
    sizes = names.where(F.col("key").isNotNull()).groupBy("key").agg(F.max("n_shingles").alias("n"))

    enough = -F.floor(-F.col("n") * PERCENT / 100)
    gathered = F.flatten(F.collect_list(F.arrays_zip("held", "ngrams")))
    able = (shared.groupBy("key").agg(gathered.alias("found")).join(sizes, "key")
            .withColumn("kept", F.size("found")).where(F.col("kept") >= enough)
            .withColumn("ordered", F.array_sort("found")))
    rows = saved(spark, able.select(
        "key", "n", "kept", F.col("ordered.ngrams").alias("ngrams"),
        F.slice("ordered.ngrams", 1, (F.col("kept") - enough + 1).cast("int")).alias("early")),
        "near-copies")
    # Places count the row's own n-grams first, which stand before all shared ones.
    place = F.col("n") - F.col("kept") + F.col("pos")
    early = rows.select("key", "n", "kept", F.posexplode("early").alias("pos", "ngram")).select(
        "key", "n", "ngram", (F.col("kept") / F.col("n")).alias("typical"),
        F.floor((F.col("n") - place) * (100 + PERCENT) / PERCENT - F.col("n")).alias("most"))

    near = saved(spark, linked(typical_pairs(early), rows), "near-links")
    first = saved(spark, components(spark, near), "groups")
    rooted = early.join(first.select(F.col("node").alias("key"), "root"), "key", "left").withColumn(
        "root", F.coalesce("root", "key"))
    rest = linked(open_pairs(saved(spark, rooted, "early-ngrams")), rows)
    roots = components(spark, near.union(rest))

    grouped = saved(spark, names.join(
        roots.select(F.col("node").alias("key"), "root"), "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "key").alias("root")), "document-groups")
    least = grouped.where(F.col("root").isNotNull()).groupBy("root").agg(
        F.min("doc_id").alias("least"))
    return grouped.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
