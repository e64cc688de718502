"""Language identification by word frequency, backing off to character n-grams.

A word that training has seen scores by its log frequency in each language.
An unseen word scores by the longest character n-grams known: it is covered
from the left, each step with the longest known n-gram at that place.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.texts import balanced_sample, text_column

LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 5
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Log frequencies per language, in the order of ``languages``."""

    languages: tuple[str, ...]
    words: dict[str, tuple[float, ...]]
    grams: dict[str, tuple[float, ...]]


def _log_shares(counts: dict[str, Counter], keys, languages) -> dict[str, tuple[float, ...]]:
    totals = {lang: counts[lang].total() + 1.0 for lang in languages}
    return {key: tuple(math.log((counts[lang][key] + 0.1) / totals[lang]) for lang in languages)
            for key in keys}


def fit_languages(labelled: DataFrame, sample: int = 20_000,
                  words: int = 20_000) -> LanguageModel:
    """Learns from rows with ``doc_id``, ``text`` and ``lang``.

    About ``sample`` rows are used, in equal parts for each language, and the
    ``words`` most frequent words of each are kept, so the model's size is
    bounded.  Rows with a null text or language teach nothing.
    """
    texts = balanced_sample(labelled.where(F.col("text").isNotNull()), "lang", sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                found[lang].update(LETTERS.findall(text.lower()))
        rows = [(lang, word, n) for lang, own in found.items() for word, n in own.items()]
        if rows:
            yield pa.RecordBatch.from_pydict(
                dict(zip(("lang", "word", "n"), map(list, zip(*rows)))))

    totals = (texts.select("lang", "text").mapInArrow(count, "lang string, word string, n bigint")
              .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = totals.withColumn("place", place).where(F.col("place") <= words)
    counts: dict[str, Counter] = defaultdict(Counter)
    for row in top.select("lang", "word", "n").collect():
        counts[row["lang"]][row["word"]] = row["n"]
    languages = tuple(sorted(counts))
    grams: dict[str, Counter] = defaultdict(Counter)
    for lang, own in counts.items():
        for word, n in own.items():
            for start in range(len(word)):
                for size in range(1, min(LONGEST_GRAM, len(word) - start) + 1):
                    grams[lang][word[start:start + size]] += n
    known = {gram for own in grams.values() for gram, n in own.items() if n >= 5}
    return LanguageModel(languages, _log_shares(counts, set().union(*counts.values()), languages),
                         _log_shares(grams, known, languages))


class _Scorer:
    """Scores per distinct stretch of text, one matrix row each."""

    def __init__(self, model: LanguageModel, limit: int = 300_000):
        self.model, self.limit = model, limit
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((limit + 1, len(model.languages)), np.float32)

    def _word(self, word: str) -> np.ndarray:
        known = self.model.words.get(word)
        if known is not None:
            return np.array(known)
        total, place, steps = np.zeros(len(self.model.languages)), 0, 0
        while place < len(word):
            size = min(LONGEST_GRAM, len(word) - place)
            while size and word[place:place + size] not in self.model.grams:
                size -= 1
            if size:
                total += self.model.grams[word[place:place + size]]
                steps += 1
            place += size or 1
        return total / max(1, steps)

    def judge(self, text: str | None) -> tuple[str, float]:
        if not text or not self.model.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        total = np.zeros(len(self.model.languages))
        pieces = text.split()
        for first in range(0, len(pieces), self.limit):
            part = pieces[first:first + self.limit]
            if len(self.rows) + len(part) > self.limit:
                self.rows.clear()
            for piece in [piece for piece in set(part) if piece not in self.rows]:
                row = self.rows[piece] = len(self.rows)
                self.scores[row] = sum(map(self._word, LETTERS.findall(piece.lower())))
            rows = np.fromiter(map(self.rows.__getitem__, part), np.int64, len(part))
            total += self.scores[rows].sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def language_of(model: LanguageModel) -> Callable[[Column], Column]:
    """Text column to ``lang_pred`` and ``score`` (the language's share, 0 to 1).

    Null texts and texts without a letter are ``und`` with score 0, as is every
    text when training saw no language.  Equal scores go to the first name.
    """

    def start():
        scorer = _Scorer(model)
        return lambda texts: [scorer.judge(text) for text in texts]

    return text_column(start, {"lang_pred": "string", "score": "double"})
