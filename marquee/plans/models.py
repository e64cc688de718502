"""The warehouse model graph: Bronze inputs -> Silver views -> Gold models.

``Models`` wires the operators together lazily.  Each model is built at most
once per instance; nothing runs until an action.  ``stg_movies`` and
``films`` feed several Gold models, so a full build may ``persist`` them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from marquee.operators import gold, silver

BronzeReader = Callable[[str], DataFrame]

SILVER_MODELS = ("stg_movies", "stg_enrichment", "stg_trailer_engagement", "stg_buzz",
                 "stg_film_lifecycle")
GOLD_MODELS = ("dim_date", "dim_titles", "fact_title_performance", "mart_genre_trends",
               "mart_roi_by_decade", "mart_hype_vs_revenue", "mart_film_buzz",
               "mart_buzz_vs_critics", "mart_film_lifecycle_current",
               "mart_lifecycle_changes")

# Direct upstream models of every model (Bronze tables are not listed).
UPSTREAM: dict[str, tuple[str, ...]] = {
    "stg_movies": (), "stg_enrichment": (), "stg_trailer_engagement": (), "stg_buzz": (),
    "stg_film_lifecycle": (),
    "dim_date": ("stg_movies",),
    "dim_titles": ("stg_movies",),
    "fact_title_performance": ("stg_movies", "stg_enrichment", "stg_trailer_engagement"),
    "mart_genre_trends": ("fact_title_performance", "dim_titles"),
    "mart_roi_by_decade": ("fact_title_performance", "dim_titles"),
    "mart_hype_vs_revenue": ("fact_title_performance", "dim_titles"),
    "mart_film_buzz": ("stg_buzz", "dim_titles"),
    "mart_buzz_vs_critics": ("mart_film_buzz", "fact_title_performance", "dim_titles"),
    "mart_film_lifecycle_current": ("stg_film_lifecycle", "dim_titles"),
    "mart_lifecycle_changes": ("stg_film_lifecycle",),
}

BRONZE_INPUTS: dict[str, tuple[str, ...]] = {
    "stg_movies": ("raw_tmdb_movies",),
    "stg_enrichment": ("raw_omdb_enrichment",),
    "stg_trailer_engagement": ("raw_youtube_trailer_stats",),
    "stg_buzz": ("raw_buzz_events", "raw_buzz_sentiment"),
    "stg_film_lifecycle": ("raw_cdc_film_lifecycle",),
}


class Models:
    """Lazily built Silver and Gold models over one set of Bronze tables."""

    def __init__(self, bronze: BronzeReader, today: dt.date | str | None = None,
                 overrides: dict[str, DataFrame] | None = None):
        self.bronze = bronze
        self.today = today if today is not None else dt.date.today()
        self.overrides = dict(overrides or {})

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def _given(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return self.overrides[name] if name in self.overrides else build()

    # ---------------------------------------------------------------- silver
    @cached_property
    def stg_movies(self) -> DataFrame:
        return self._given("stg_movies",
                           lambda: silver.stg_movies(self.bronze("raw_tmdb_movies")))

    @cached_property
    def stg_enrichment(self) -> DataFrame:
        return self._given("stg_enrichment",
                           lambda: silver.stg_enrichment(self.bronze("raw_omdb_enrichment")))

    @cached_property
    def stg_trailer_engagement(self) -> DataFrame:
        return self._given("stg_trailer_engagement", lambda: silver.stg_trailer_engagement(
            self.bronze("raw_youtube_trailer_stats")))

    @cached_property
    def stg_buzz(self) -> DataFrame:
        return self._given("stg_buzz", lambda: silver.stg_buzz(
            self.bronze("raw_buzz_events"), self.bronze("raw_buzz_sentiment")))

    @cached_property
    def buzz_events(self) -> DataFrame:
        """``stg_buzz`` for models that never read the text (which is then not scanned)."""
        if "stg_buzz" in self.overrides:
            return self.overrides["stg_buzz"]
        return silver.stg_buzz(self.bronze("raw_buzz_events"), self.bronze("raw_buzz_sentiment"),
                               text_tiebreak=False)

    @cached_property
    def stg_film_lifecycle(self) -> DataFrame:
        return self._given("stg_film_lifecycle", lambda: silver.stg_film_lifecycle(
            self.bronze("raw_cdc_film_lifecycle")))

    # ---------------------------------------------------------------- gold
    @cached_property
    def dim_date(self) -> DataFrame:
        return self._given("dim_date", lambda: gold.dim_date(self.stg_movies, self.today))

    @cached_property
    def dim_titles(self) -> DataFrame:
        return self._given("dim_titles", lambda: gold.dim_titles(self.stg_movies))

    @cached_property
    def films(self) -> DataFrame:
        """Fact rows with their title columns; from the stored tables when both are given."""
        if {"fact_title_performance", "dim_titles"} <= self.overrides.keys():
            facts, titles = self.fact_title_performance, self.dim_titles
            own = [c for c in titles.columns if c == "title_key" or c not in facts.columns]
            return facts.join(titles.select(*own), "title_key")
        return self._given("films", lambda: gold.films(
            self.stg_movies, self.stg_enrichment, self.stg_trailer_engagement))

    def store(self, name: str, built: DataFrame) -> None:
        """From now on ``name`` reads the stored table, here and in models built later."""
        self.overrides[name] = built
        self.__dict__[name] = built
        self.__dict__.pop("films", None)

    @cached_property
    def fact_title_performance(self) -> DataFrame:
        return self._given("fact_title_performance",
                           lambda: gold.fact_title_performance(self.films))

    @cached_property
    def mart_genre_trends(self) -> DataFrame:
        return self._given("mart_genre_trends", lambda: gold.mart_genre_trends(self.films))

    @cached_property
    def mart_roi_by_decade(self) -> DataFrame:
        return self._given("mart_roi_by_decade", lambda: gold.mart_roi_by_decade(self.films))

    @cached_property
    def mart_hype_vs_revenue(self) -> DataFrame:
        return self._given("mart_hype_vs_revenue",
                           lambda: gold.mart_hype_vs_revenue(self.films))

    @cached_property
    def mart_film_buzz(self) -> DataFrame:
        return self._given("mart_film_buzz",
                           lambda: gold.mart_film_buzz(self.buzz_events, self.dim_titles))

    @cached_property
    def mart_buzz_vs_critics(self) -> DataFrame:
        return self._given("mart_buzz_vs_critics",
                           lambda: gold.mart_buzz_vs_critics(self.mart_film_buzz, self.films))

    @cached_property
    def mart_film_lifecycle_current(self) -> DataFrame:
        return self._given("mart_film_lifecycle_current", lambda: gold.mart_film_lifecycle_current(
            self.stg_film_lifecycle, self.dim_titles))

    @cached_property
    def mart_lifecycle_changes(self) -> DataFrame:
        return self._given("mart_lifecycle_changes",
                           lambda: gold.mart_lifecycle_changes(self.stg_film_lifecycle))
