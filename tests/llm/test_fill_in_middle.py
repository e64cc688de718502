"""Rearranged texts against an arrangement worked out at once per text."""

from __future__ import annotations

import hashlib

from marquee.llm import fill_in_middle
from marquee.llm.fill_in_middle import cut_of


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    start, end = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h3 % 100 >= 90:
        return "plain", text
    if h4 % 100 < 20:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_text_is_rearranged_and_restored(spark, documents, odd_texts):
    texts = [*odd_texts, "has <S> in it", "<P>", "a<", ">b", "é" * 70_000 + "日本" * 40_000]
    rows = fill_in_middle.fill_in_middle(spark, documents(texts).repartition(3)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        form, output = expected(row["doc_id"], text)
        assert (row["form"], row["output"], row["n"]) == (form, output, len(text))
        assert row["output_sha256"] == hashlib.sha256(output.encode()).hexdigest()
        assert row["restored_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert (row["prefix_chars"] is None) == (form == "plain")
    assert {row["form"] for row in rows} == {"plain", "psm", "spm"}


def test_repeated_rows_and_null_ids_keep_their_number(spark, documents):
    docs = documents(["same words"]).union(documents(["same words"])).union(
        documents(["same words"])).coalesce(1)
    nulls = spark.createDataFrame([(None, "x y"), (None, "x y"), (None, None)],
                                  "doc_id bigint, text string")
    rows = fill_in_middle.fill_in_middle(spark, docs.select("doc_id", "text").union(nulls)).collect()
    assert len(rows) == 6
    assert len({row["output"] for row in rows if row["doc_id"] == 0}) == 1
    assert fill_in_middle.fill_in_middle(spark, documents([])).collect() == []


def test_pieces_do_not_depend_on_the_order_of_rows(spark):
    rows = [(1, "a b"), (2, "c"), (1, "a b"), (3, None)]

    def keyed(own):
        return sorted(fill_in_middle.keyed_pieces(own), key=lambda piece: piece[0])

    forward, backward = (spark.sparkContext.parallelize(own, 1).mapPartitions(keyed).collect()
                         for own in (rows, rows[::-1]))
    assert forward == backward


def test_cut_parts_add_up():
    for doc_id in range(200):
        cut = cut_of(doc_id, "x" * doc_id)
        if cut.form != "plain":
            assert cut.prefix_chars + cut.middle_chars <= cut.n == doc_id
