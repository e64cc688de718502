"""Toxic spans and document scores from a linear-chain conditional random field.

Only documents carry labels, so tokens are labelled first: a word or word stem
that stands far more often in toxic than in clean documents, and too often for
chance, is evidence, however rare it is.  How much must speak against chance is
chosen by cross-validation.  Evidence inside toxic documents labels its tokens,
and a two-state chain trained on those labels weighs each token's evidence
together with its neighbours'.

Most tokens carry no evidence and share one potential.  A run of them is a power
of one 2 x 2 matrix, so forward-backward visits only the tokens with evidence
and still gives exact marginals for any length of text.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.texts import (
    WordHashes,
    balanced_sample,
    saved,
    text_column,
    window_hashes,
)

LETTERS = re.compile(r"[^\W\d_]+")
STEMS = (4, 5)
# Least log odds of each level of evidence; below the first there is none.
LEVELS = (1.5, 3.0, 4.5)
STRONG = 2
# Likelihood ratios (2 ln) against chance that evidence may have to reach; 11 is about 1 in 1,000.
SIGNIFICANCE = (11, 15, 20, 25, 35, 50, 80)
FOLDS = 4
COPY_WORDS = 5
# Starting values: weight of the toxic state at each level, entering it, staying in it.
START = np.array([-4.0, -1.0, 1.0, 3.0, -2.0, 1.0])


def features(token: str) -> set[str]:
    """A token's words and their stems, in lower case."""
    found = set()
    for word in LETTERS.findall(token.lower()):
        found.add(word)
        found.update(word[:size] + "-" for size in STEMS if len(word) > size)
    return found


class ToxicityModel(NamedTuple):
    evidence: dict[str, int]
    weights: tuple[float, ...]


class EvidenceLevels(dict):
    """Level of evidence of each distinct token, worked out once."""

    def __init__(self, evidence: dict[str, int], limit: int = 400_000):
        super().__init__()
        self.evidence, self.limit = evidence, limit

    def __missing__(self, token: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        level = self[token] = max((self.evidence.get(f, 0) for f in features(token)), default=0)
        return level

    def of(self, text: str | None) -> np.ndarray:
        tokens = (text or "").split()
        return np.fromiter(map(self.__getitem__, tokens), np.int8, len(tokens))


def potentials(weights) -> np.ndarray:
    """2 x 2 matrices, one per level: from the state before to the token's state."""
    enter, stay = weights[-2:]
    emission = np.exp(np.stack([np.zeros(len(weights) - 2), weights[:-2]], axis=1))
    return np.exp([[0.0, enter], [0.0, stay]])[None] * emission[:, None, :]


def matrix_powers(matrix: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """``matrix`` to each power, divided by its largest eigenvalue to that power."""
    values, vectors = np.linalg.eig(matrix)
    ratios = (values / values.max()).real[None, :] ** steps[:, None]
    return np.einsum("ij,nj,jk->nik", vectors.real, ratios, np.linalg.inv(vectors).real)


def marginals(levels: np.ndarray, weights) -> tuple[np.ndarray, np.ndarray]:
    """Places of the tokens with evidence and the chance of each being toxic."""
    places = np.flatnonzero(levels)
    if not len(places):
        return places, np.zeros(0)
    by_level = potentials(np.asarray(weights))
    gaps = np.diff(np.concatenate([[-1], places, [len(levels)]])) - 1
    runs = matrix_powers(by_level[0], gaps)
    steps = runs[:-1] @ by_level[levels[places]]
    forward, backward = np.empty((len(places), 2)), np.empty((len(places), 2))
    state = np.array([1.0, 0.0])
    for i, step in enumerate(steps):
        state = state @ step
        state = forward[i] = state / state.sum()
    state = runs[-1].sum(axis=1)
    for i in range(len(places) - 1, -1, -1):
        backward[i] = state / state.sum()
        state = steps[i] @ backward[i]
    joint = forward * backward
    return places, joint[:, 1] / joint.sum(axis=1)


class Chains:
    """Labelled documents laid end to end, for fitting the weights."""

    def __init__(self, sequences: list[tuple[np.ndarray, np.ndarray]]):
        """``sequences`` holds (levels, toxic flags) per document."""
        levels = [levels for levels, _ in sequences]
        places = [np.flatnonzero(each) for each in levels]
        self.ends = np.cumsum([0, *map(len, places)])
        self.before = np.concatenate([np.diff(p, prepend=-1) - 1 for p in places])
        self.after = np.array([len(own) - 1 - (p[-1] if len(p) else -1)
                               for own, p in zip(levels, places)])
        self.active = np.concatenate([own[p] for own, p in zip(levels, places)])
        self.levels = np.concatenate(levels)
        self.states = np.concatenate([flags for _, flags in sequences]).astype(np.int8)
        self.previous = np.concatenate([np.concatenate([[0], flags[:-1]])[:len(flags)]
                                        for _, flags in sequences]).astype(np.int8)

    def log_likelihood(self, weights: np.ndarray) -> float:
        """Mean over documents, less a penalty for leaving the starting values."""
        by_level = potentials(weights)
        largest = np.linalg.eigvals(by_level[0]).real.max()
        steps = (matrix_powers(by_level[0], self.before) @ by_level[self.active]).tolist()
        last = matrix_powers(by_level[0], self.after).sum(axis=2).tolist()
        total = np.log(by_level[self.levels, self.previous, self.states]).sum()
        total -= (self.before.sum() + self.after.sum()) * math.log(largest)
        for (start, end), (clean_end, toxic_end) in zip(zip(self.ends, self.ends[1:]), last):
            clean, toxic = 1.0, 0.0
            for (cc, ct), (tc, tt) in steps[start:end]:
                clean, toxic = clean * cc + toxic * tc, clean * ct + toxic * tt
                scale = clean + toxic
                clean, toxic, total = clean / scale, toxic / scale, total - math.log(scale)
            total -= math.log(clean * clean_end + toxic * toxic_end)
        return total / len(last) - 0.01 * float(((weights - START) ** 2).sum())


def fit_weights(sequences: list[tuple], rounds: int = 25) -> np.ndarray:
    """Gradient ascent with a step that grows on success and shrinks on failure."""
    weights, step = START.copy(), 0.5
    if not sequences:
        return weights
    log_likelihood = Chains(sequences).log_likelihood
    best = log_likelihood(weights)
    for _ in range(rounds):
        nudge = 1e-3 * np.eye(len(weights))
        slope = np.array([log_likelihood(weights + each) - best for each in nudge])
        trial = weights + step * slope / max(1e-12, np.abs(slope).max())
        value = log_likelihood(trial)
        if value > best:
            weights, best, step = trial, value, step * 1.3
        else:
            step /= 3
    return weights


def copy_marks():
    """Smallest and largest hash of a text's word sequences, which its near copies mostly share."""
    hashes = WordHashes()

    def marks(text: str) -> tuple[int, int]:
        codes = hashes.of(text.lower().encode().split())
        found = window_hashes(codes, min(COPY_WORDS, len(codes))).view(np.int64)
        return int(found.min()), int(found.max())

    return lambda texts: [marks(text) for text in texts]


def without_copies(labelled: DataFrame) -> DataFrame:
    """One row per label of texts that are copies of each other, with a ``fold``.

    Words of a text that was copied often would otherwise look like evidence.
    """
    marks = text_column(copy_marks, {"low": "bigint", "high": "bigint"})
    return (labelled.select("doc_id", "text", "toxic", marks("text").alias("marks"))
            .groupBy("toxic", "marks.low", "marks.high")
            .agg(F.min("doc_id").alias("doc_id"), F.min_by("text", "doc_id").alias("text"))
            .select("doc_id", "text", "toxic",
                    F.pmod(F.xxhash64("low"), F.lit(FOLDS)).cast("int").alias("fold")))


def against_chance(toxic: Column, clean: Column, toxic_share: float) -> Column:
    """Likelihood ratio (2 ln) of these counts to a word that ignores the label."""

    def part(count, share):
        return F.when(count > 0, count * F.log(count / ((toxic + clean) * share))).otherwise(0.0)

    return 2 * (part(toxic, toxic_share) + part(clean, 1 - toxic_share))


def best_significance(rows: DataFrame, evidence: list[list[dict[str, int]]],
                      totals: dict[bool, int]) -> int:
    """Index of the significance with the fewest mistakes on texts it was not learned from.

    ``evidence`` holds, for each fold, what the other folds teach at each
    significance.  A clean text with strong evidence is a mistake, and so is a
    toxic one without.  Both labels weigh the same; of equals the first is taken.
    """

    strong = [[{feature for feature, level in each.items() if level >= STRONG} for each in fold]
              for fold in evidence]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrong = np.zeros(len(SIGNIFICANCE))
        for batch in batches:
            for text, toxic, fold in zip(*(batch[name].to_pylist()
                                           for name in ("text", "toxic", "fold"))):
                own = set().union(*map(features, set(text.split())))
                for i, known in enumerate(strong[fold]):
                    wrong[i] += (known.isdisjoint(own) == bool(toxic)) / totals[bool(toxic)]
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(wrong)), pa.int32()),
                                          "wrong": pa.array(wrong)})

    wrong = rows.select("text", "toxic", "fold").mapInArrow(judge, "i int, wrong double")
    found = {row["i"]: row["wrong"] for row in
             wrong.groupBy("i").agg(F.sum("wrong").alias("wrong")).collect()}
    return min(found, key=lambda i: (round(found[i], 9), i))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 10_000,
                 chains: int = 400) -> ToxicityModel:
    """Learns from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``: 0 or 1).

    About ``sample`` labels are drawn, half of them toxic, before any text is
    read; evidence comes from their documents, and the chain's weights from about
    ``chains`` of those.  Null texts and labels teach nothing; without examples
    of both labels there is no evidence at all.
    """
    drawn = balanced_sample(labels.select("doc_id", "toxic"), "toxic", sample)
    # The sample's size bounds what is broadcast.
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(
        F.broadcast(drawn), "doc_id")
    rows = saved(docs.sparkSession, without_copies(texts), "toxicity")
    sizes = Counter()
    for row in rows.groupBy("fold", "toxic").count().collect():
        sizes[row["fold"], bool(row["toxic"])] += row["count"]
    totals = {label: sum(sizes[fold, label] for fold in range(FOLDS)) for label in (False, True)}
    if not all(totals.values()):
        return ToxicityModel({}, tuple(START))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(Counter)
        for batch in batches:
            for text, label, fold in zip(*(batch[name].to_pylist()
                                           for name in ("text", "toxic", "fold"))):
                counts[fold, bool(label)].update(set().union(*map(features, set(text.split()))))
        for (fold, label), found in counts.items():
            yield pa.RecordBatch.from_pydict({
                "feature": pa.array(found.keys(), pa.string()),
                "part": pa.array([2 * fold + label] * len(found), pa.int32()),
                "n": pa.array(found.values(), pa.int64())})

    counts = (rows.select("text", "toxic", "fold")
              .mapInArrow(count, "feature string, part int, n bigint").groupBy("feature")
              .agg(*(F.sum(F.when(F.col("part") == part, F.col("n")).otherwise(0)).alias(f"n{part}")
                     for part in range(2 * FOLDS))))
    # What all folds but one teach, for each fold, and last what all teach.
    tests = []
    for left_out in range(FOLDS + 1):
        folds = [fold for fold in range(FOLDS) if fold != left_out]
        clean, toxic = (sum(F.col(f"n{2 * fold + label}") for fold in folds) for label in (0, 1))
        n_clean, n_toxic = (sum(sizes[fold, label] for fold in folds) for label in (False, True))
        odds = F.log((toxic + 0.5) / (n_toxic + 1)) - F.log((clean + 0.5) / (n_clean + 1))
        ratio = against_chance(toxic, clean, n_toxic / max(1, n_toxic + n_clean))
        tests.append(F.when(odds >= LEVELS[0], F.struct(ratio.alias("ratio"), odds.alias("odds"))))
    candidates = counts.select("feature", F.array(*tests).alias("tests")).where(
        F.exists("tests", lambda test: test["ratio"] >= SIGNIFICANCE[0])).collect()
    evidence = [[{row["feature"]: sum(test["odds"] >= level for level in LEVELS)
                  for row in candidates if (test := row["tests"][part]) and test["ratio"] >= least}
                 for least in SIGNIFICANCE] for part in range(FOLDS + 1)]
    evidence = evidence[-1][best_significance(rows, evidence[:-1], totals)]
    levels = EvidenceLevels(evidence)
    sequences = []
    for row in balanced_sample(rows, "toxic", chains).select("text", "toxic").toLocalIterator():
        own = levels.of(row["text"])
        sequences.append((own, (own >= STRONG) & bool(row["toxic"])))
    return ToxicityModel(evidence, tuple(fit_weights(sequences).tolist()))


def toxic_spans(model: ToxicityModel) -> Callable[[Column], Column]:
    """Text column to ``score`` and the character ranges of tokens tagged toxic.

    The score is the largest chance of any token being toxic.  Null and empty
    texts, and texts without evidence, score 0 and have no spans.
    """

    def start():
        levels = EvidenceLevels(model.evidence)

        def judge(text: str | None) -> tuple:
            places, chances = marginals(levels.of(text), model.weights)
            tagged = set(places[chances >= 0.5].tolist())
            if not tagged:
                return float(chances.max(initial=0.0)), [], []
            spans = [token.span() for i, token in enumerate(re.finditer(r"\S+", text))
                     if i in tagged]
            starts, ends = zip(*spans)
            return float(chances.max()), list(starts), list(ends)

        return lambda texts: [judge(text) for text in texts]

    return text_column(start, {"score": "double", "span_starts": "array<int>",
                               "span_ends": "array<int>"})
