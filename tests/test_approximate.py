"""Approximate marts stay within their stated error of the exact ones."""

from __future__ import annotations

import math

from conftest import data_dir
from marquee.plans import catalog_queries


def test_distinct_authors_estimate_is_close(spark):
    for scale in ("sf0.01", "sf0.1"):
        folder = data_dir(scale)
        exact = {(r["tmdb_id"], r["title"]): r for r in
                 catalog_queries.film_buzz(spark, folder).collect()}
        approx = {(r["tmdb_id"], r["title"]): r for r in
                  catalog_queries.approx_film_buzz(spark, folder).collect()}
        assert exact.keys() == approx.keys()
        for key, row in exact.items():
            e, a = row["distinct_authors"], approx[key]["distinct_authors"]
            assert (a == 0) == (e == 0)
            assert abs(a - e) <= (1 if e < 20 else 0.05 * e), (key, e, a)
            for col in ("buzz_events", "scored_events", "avg_sentiment", "pct_positive"):
                assert row[col] == approx[key][col]


def test_approximate_median_rank_is_near_the_middle(spark):
    folder = data_dir("sf0.1")
    films = catalog_queries.models(spark, folder).films
    ratios: dict[int, list[float]] = {}
    for r in films.select("release_decade", "roi_ratio").collect():
        if r["roi_ratio"] is not None:
            ratios.setdefault(r["release_decade"], []).append(r["roi_ratio"])
    exact = {r["release_decade"]: r for r in catalog_queries.roi_by_decade(spark, folder).collect()}
    for r in catalog_queries.approx_roi_by_decade(spark, folder).collect():
        values = sorted(ratios.get(r["release_decade"], []))
        if not values:
            assert r["median_roi"] is None
            continue
        n = len(values)
        middle = math.ceil(n / 2)
        slack = max(1, int(0.01 * n))
        allowed = {round(v * 100) / 100 for v in values[max(0, middle - 1 - slack):middle + slack]}
        assert r["median_roi"] in allowed
        same = exact[r["release_decade"]]
        assert (r["film_count"], r["films_with_roi"], r["avg_roi"]) == (
            same["film_count"], same["films_with_roi"], same["avg_roi"])
