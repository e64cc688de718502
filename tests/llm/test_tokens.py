"""Packing, token files and word BPE against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import corpus_queries, packing, token_files, word_bpe
from marquee.llm.tokens import ByteTokenizer


def library(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@pytest.fixture()
def byte_file(tokenizers_dir):
    return os.path.join(tokenizers_dir, "byte_bpe_50k.json")


def test_byte_ids_equal_the_library(byte_file, odd_texts):
    texts = [text or "" for text in odd_texts]
    expected = [library(byte_file).encode(t, add_special_tokens=False).ids for t in texts]
    for cached_words in (1, 600_000):
        got = ByteTokenizer(byte_file, cached_words).encode(texts)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == expected


def test_word_ids_equal_the_library(spark, documents, tokenizers_dir, odd_texts):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    reference = library(path)
    ids = documents(odd_texts).select("doc_id", word_bpe.encoder(path)("text").alias("ids"))
    rows = ids.select("doc_id", "ids", word_bpe.decoder(path)("ids").alias("back")).collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        expected = reference.encode(odd_texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.back == reference.decode(expected, skip_special_tokens=False)


def test_plan_fills_sequences_without_gaps():
    draw = random.Random(1)
    for capacity in (1, 7, 64):
        counts = {n: draw.choice([1, 3, 50]) for n in range(1, capacity + 1) if draw.random() < 0.7}
        filled, ranks = defaultdict(list), defaultdict(list)
        for slot in packing.plan_slots(counts, capacity):
            for rank in range(slot.first_rank, slot.end_rank):
                sequence, place = divmod(rank - slot.first_rank, slot.per_sequence)
                filled[slot.first_sequence + sequence].append(
                    (slot.offset + place * slot.length, slot.length))
                ranks[slot.length].append(rank)
        assert {n: sorted(r) for n, r in ranks.items()} == {n: [*range(c)] for n, c in counts.items()}
        for pieces in filled.values():
            end = 0
            for offset, length in sorted(pieces):
                assert offset == end
                end += length
            assert end <= capacity


def test_every_document_is_packed_whole(spark, documents, byte_file, odd_texts):
    rows = packing.pack_documents(spark, documents(odd_texts), byte_file, capacity=64).collect()
    reference, pieces = library(byte_file), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
    assert len({(row.sequence_id, row.offset) for row in rows}) == len(rows)
    for doc_id, text in enumerate(odd_texts):
        ids, start = reference.encode(text or "", add_special_tokens=False).ids + [0], 0
        for number, row in enumerate(sorted(pieces[doc_id], key=lambda r: r.piece)):
            assert (row.piece, row.start, row.ids) == (number, start, ids[start:start + row.length])
            assert number == 0 or row.length == 64
            start += row.length
        assert start == len(ids) and (len(ids) > 64) == (len(pieces[doc_id]) > 1)


def test_packed_sequences_hold_the_documents_tokens(spark, documents, byte_file, odd_texts, tmp_path):
    """Repeated and missing document ids included."""
    docs = documents(odd_texts).withColumn("doc_id", F.expr("nullif(doc_id % 50, 0)"))
    expected = sorted(library(byte_file).encode(text or "", add_special_tokens=False).ids + [0]
                      for text in odd_texts)
    rows = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    sequences, whole = defaultdict(list), []
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == len(sequences[row.sequence_id])
        sequences[row.sequence_id] += row.ids
        if row.start == 0 and row.length < 2048:
            whole.append(row.ids)
    assert max(map(len, sequences.values())) <= 2048
    assert sum(map(len, sequences.values())) == sum(map(len, expected))
    assert [ids for ids in expected if len(ids) < 2048] == sorted(
        ids for ids in whole if ids[-1] == 0)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    digests = corpus_queries.packed_documents(spark, str(tmp_path)).select("ids_crc32").collect()
    assert sorted(row.ids_crc32 for row in digests) == sorted(
        zlib.crc32(np.array(row.ids, "<u4").tobytes()) for row in rows)


def test_packing_an_empty_table(spark, documents, byte_file):
    assert packing.pack_documents(spark, documents([]), byte_file).collect() == []


def test_token_file_round_trip():
    draw = np.random.default_rng(3)
    documents = [draw.choice([3, 9, 50_256, 2**32 - 1], size, p=[0.5, 0.44, 0.05, 0.01]).astype("<u4")
                 for size in (1, 0, 255, 256, 257, 5000)]
    ids = [None, -4, 7, 7, 8, 9]
    file = token_files.TokenFile(token_files.encode_file(ids, [d.tobytes() for d in documents]))
    everything = np.concatenate(documents)
    assert [doc_id for doc_id, _, _ in file.documents()] == ids
    assert all((a == b).all() for (_, _, a), b in zip(file.documents(), documents))
    for start, end in ((0, 0), (255, 257), (300, 301), (0, len(everything))):
        assert (file.ids(start, end) == everything[start:end]).all()


def test_token_files_keep_document_order(spark, documents, byte_file, odd_texts):
    files = token_files.write_token_files(spark, documents(odd_texts).repartition(5), byte_file)
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.doc_id)
    start = 0
    for row, text in zip(rows, odd_texts, strict=True):
        assert row.ids == library(byte_file).encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.start, row.n_tokens) == (start, len(row.ids))
        start += row.n_tokens
    empty = token_files.write_token_files(spark, documents([]), byte_file)
    assert token_files.read_token_files(empty).collect() == []
