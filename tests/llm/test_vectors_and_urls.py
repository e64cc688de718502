"""Nearest vectors against all pairs, and verdicts on addresses."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import neighbours, url_rules


def test_nearest_vectors_reach_recall_and_break_ties(spark):
    draw = np.random.default_rng(2)
    data = draw.normal(size=(1200, 24))
    data[300:700] = data[300]  # one vector holds a third of the rows
    rows = [(i, vector.tolist(), 1) for i, vector in enumerate(data)]
    odd = [(5000, None, 1), (5050, [0.0] * 24, 1), (5100, [float("nan")] * 24, 1), (5150, [None] * 24, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, rank int")
    found = {}
    for row in neighbours.nearest(table, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(row.query_id, []).append((row["rank"], row.vec_id, row.score))
    data = data.astype("f4").astype(float)
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    right = 0
    assert sorted(found) == list(range(0, 1200, 50))
    for query, got in found.items():
        scores = unit @ unit[query]
        scores[query] = -2
        best = np.lexsort((np.arange(1200), -scores.round(12)))[:5]
        assert [rank for rank, _, _ in sorted(got)] == [1, 2, 3, 4, 5]
        assert all(abs(scores[vec_id] - score) < 1e-9 for _, vec_id, score in got)
        right += len({vec_id for _, vec_id, _ in got} & set(best.tolist()))
    assert right >= 0.9 * 5 * len(found)
    assert [v for _, v, _ in sorted(found[300])] == [301, 302, 303, 304, 305]


def test_share_compared_falls_among_clustered_vectors():
    """Most vectors are never compared where near ones are near, and fewer in larger tables."""
    draw = np.random.default_rng(3)
    shares = []
    for size in (2000, 16000):
        centres = draw.normal(size=(size // 20, 32))
        data = np.repeat(centres, 20, axis=0) + 0.3 * draw.normal(size=(size, 32))
        forest, ids = neighbours.Forest(np.arange(size), data), np.arange(0, size, size // 50)
        compared = right = 0
        unit = data / np.linalg.norm(data, axis=1, keepdims=True)
        for query, ranges in zip(ids.tolist(), forest.ranges(data[ids])):
            rows, scores = forest.compared(query, data[query], ranges, 5)
            exact = unit @ unit[query]
            exact[query] = -2
            right += len(set(np.argsort(-exact)[:5]) & set(rows[np.argsort(-scores)[:5]]))
            compared += len(rows)
        assert right >= 0.9 * 5 * len(ids)
        shares.append(compared / size / len(ids))
    assert shares[1] < shares[0] < 0.2


def test_urls_follow_the_longest_rule_then_patterns(spark):
    cases = {
        "http://A.Example.NET/en/1?x=/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/fr/": ("example.net", "/fr/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "https://www.example.com/de/2#top": ("www.example.com", "/de/2", "example.com/de/", "block"),
        "https://notexample.com/de/2": ("notexample.com", "/de/2", None, "allow"),
        "https://casino.example.com/en/": ("casino.example.com", "/en/", None, "block"),
        "https://example.com/online-poker?a": ("example.com", "/online-poker", None, "block"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "h") for i, url in enumerate(cases)],
                                  "page_id bigint, url string, host string")
    rows = sorted(url_rules.judge_urls(pages).collect(), key=lambda r: r.page_id)
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == list(cases.values())
    assert url_rules.judge_urls(pages.limit(0)).collect() == []
