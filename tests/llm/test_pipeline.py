"""Stages from documents to packed sequences, on texts made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline

NORTH, SOUTH = "sk fj ngr thv", "ala eno iri oru"


def text(draw, syllables, n=60):
    parts = syllables.split()
    return " ".join("".join(draw.choices(parts, k=3)) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")


def test_language_stage_drops_texts_without_language(spark):
    draw = random.Random(1)
    rows = [(i, text(draw, (NORTH, SOUTH)[i % 2]), ("north", "south")[i % 2], "x") for i in range(60)]
    rows += [(100, text(draw, NORTH), None, "x"), (101, "12 34 !!", "north", "x"), (102, None, None, "x")]
    docs = table(spark, rows)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    found = {row["doc_id"]: row["lang"] for row in kept.collect()}
    assert found == {i: ("north", "south")[i % 2] for i in range(60)} | {100: None}
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1, "each text is judged once"
    unlabelled = table(spark, [(i, t, None, "x") for i, t, *_ in rows])
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, "").count() == 61


def test_quality_stage_drops_repetition(spark):
    draw = random.Random(2)
    docs = table(spark, [(1, text(draw, NORTH), "n", "x"), (2, "one two three four\n" * 40, "n", "x"),
                         (3, "short", "n", "x"), (4, None, "n", "x")])
    assert [r["doc_id"] for r in corpus_pipeline.keep_varied_texts(spark, docs, "").collect()] == [1]


def test_one_document_of_each_group_stays_even_with_repeated_ids(spark):
    draw = random.Random(3)
    base = text(draw, NORTH)
    texts = [(1, base), (1, base), (1, base + " end"), (1, text(draw, SOUTH)), (None, base), (2, None),
             (3, text(draw, SOUTH))]
    docs = table(spark, [(i, t, "n", "x") for i, t in texts]).repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sum((row["text"] or "").startswith(base) for row in kept) == 1
    assert len(kept) == 4


def test_all_stages_run_one_after_another(spark, tmp_path):
    draw = random.Random(4)
    rows = [(i, text(draw, (NORTH, SOUTH)[i % 2]), ("north", "south")[i % 2], "x") for i in range(40)]
    rows += [(50 + i, rows[i][1], "north", "x") for i in range(0, 10, 2)] + [(99, "...", None, "x")]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len({row["doc_id"] for row in packed}) == 40
    assert sum(row["length"] for row in packed) == sum(len(row["ids"]) for row in packed)
