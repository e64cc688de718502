"""Licence notices in documents, found through an index of their rare words.

Document frequencies of all words of the known notices are counted over the
corpus.  Every notice is indexed under its rarest words with their positions.  A
document's rare words fetch the notices they stand in; each place then votes for
where the notice would start.  Votes that agree, but for a few added or missing
words, make a candidate, which must hold the notice's mandatory phrases and enough
of its words in order.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.texts import text_column

# Phrases that give a label wherever their words stand consecutively.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Short names of licences as they follow "licensed under" and in SPDX lines.
SHORT_NAMES = {
    "apache-2.0": ("apache license version 2 0", "apache license 2 0", "apache 2 0"),
    "mit": ("mit license", "mit"),
    "bsd": ("bsd license", "bsd 2 clause", "bsd 3 clause"),
    "isc": ("isc license", "isc"),
    "mpl-2.0": ("mozilla public license version 2 0", "mozilla public license 2 0", "mpl 2 0"),
    "cc0-1.0": ("cc0 1 0",),
    "cc-by-4.0": ("cc by 4 0", "creative commons attribution 4 0"),
    "cc-by-nc-4.0": ("cc by nc 4 0", "creative commons attribution noncommercial 4 0"),
    "cc-by-sa-4.0": ("cc by sa 4 0", "creative commons attribution sharealike 4 0"),
    **{f"{short}-{version}": (
        f"gnu {name} version {words}", f"gnu {name} v{words}", f"{short} {words}",
        f"{short} v{words}", f"{short}v{words.removesuffix(' 0')}")
       for short, name, version, words in (
           ("gpl", "general public license", "2.0", "2"),
           ("gpl", "general public license", "3.0", "3"),
           ("lgpl", "lesser general public license", "2.1", "2 1"),
           ("lgpl", "lesser general public license", "3.0", "3"),
           ("agpl", "affero general public license", "3.0", "3"))},
}
GNU_HEADER = ("free software you can redistribute it and or modify it under the terms of the gnu {} "
              "as published by the free software foundation either version {} of the license")
# Label, mandatory phrases and wording of public licence notices and of the lines
# that open the licences' full texts.
NOTICES = (
    *((label, (name, "under"), f"{verb} under {article}{name}")
      for label, names in SHORT_NAMES.items() for name in names
      for verb in ("licensed", "released") for article in ("the ", "")),
    *((label, (f"license identifier {name}",), f"spdx license identifier {name}")
      for label, names in SHORT_NAMES.items() for name in names),
    *((label, (f"gnu {name}", f"version {version} of the license"), GNU_HEADER.format(name, version))
      for label, name, version in (
          ("gpl-2.0", "general public license", "2"), ("gpl-3.0", "general public license", "3"),
          ("lgpl-2.1", "lesser general public license", "2 1"),
          ("lgpl-3.0", "lesser general public license", "3"),
          ("agpl-3.0", "affero general public license", "3"))),
    *((label, (title,), title) for label, title in (
        ("gpl-2.0", "gnu general public license version 2 june 1991"),
        ("gpl-3.0", "gnu general public license version 3 29 june 2007"),
        ("lgpl-2.1", "gnu lesser general public license version 2 1 february 1999"),
        ("lgpl-3.0", "gnu lesser general public license version 3 29 june 2007"),
        ("agpl-3.0", "gnu affero general public license version 3 19 november 2007"),
        ("apache-2.0", "apache license version 2 0 january 2004"),
        ("mpl-2.0", "mozilla public license version 2 0 1 definitions"),
        ("cc0-1.0", "cc0 1 0 universal"))),
    ("mit", ("hereby granted free of charge", "any person obtaining"),
     "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", ("for any purpose with or without fee is hereby granted",),
     "permission to use copy modify and or distribute this software for any purpose with or "
     "without fee is hereby granted"),
    ("mpl-2.0", ("mozilla public license",),
     "subject to the terms of the mozilla public license version 2 0"),
    ("mpl-2.0", ("mozilla public license", "v 2 0"),
     "subject to the terms of the mozilla public license v 2 0"),
    ("bsd", ("redistribution and use",),
     "redistribution and use in source and binary forms with or without modification are permitted"),
)
MIN_COVERAGE = 0.8
# Share of a notice's weight, rarest words first, that is looked up in a document.
LOOKED_UP = 0.5
NOTICE_WORDS = tuple(word.encode() for word in
                     sorted({word for _, _, notice in NOTICES for word in notice.split()}))
# A-Z to lower case, other letters and digits kept, every other ASCII character a space.
WORD_BYTES = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def phrase_places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    places, place = [], -1
    try:
        while True:
            place = words.index(phrase[0], place + 1)
            if words[place:place + len(phrase)] == phrase:
                places.append(place)
    except ValueError:
        return places


def notice_word_counts(docs: DataFrame) -> dict[bytes, int]:
    """In how many documents each notice word stands; at most one row per word."""

    def start():
        numbers = {word: number for number, word in enumerate(NOTICE_WORDS)}
        return lambda texts: [([numbers[word] for word in numbers.keys() & set(words_of(text))],)
                              for text in texts]

    present = text_column(start, {"words": "array<int>"})
    counts = (docs.select(present("text").alias("found"))
              .select(F.explode("found.words").alias("word")).groupBy("word").count())
    return {NOTICE_WORDS[row["word"]]: row["count"] for row in counts.collect()}


def common_weight(notice: list[bytes], words: list[bytes], start: int, spare: int,
                  weights: dict[bytes, float]) -> float:
    """Largest weight of notice words that stand in order from ``start`` on.

    Each may stand up to ``spare`` words later than in the notice, so added, missing
    and changed words cost only themselves.
    """
    best = [0.0] * (spare + 2)
    for place, word in enumerate(notice, start):
        for shift in range(spare + 1):
            here = place + shift
            if 0 <= here < len(words) and words[here] == word:
                best[shift] += weights[word]
            best[shift] = max(best[shift], best[shift + 1], best[shift - 1] if shift else 0.0)
        best[-1] = best[spare]
    return best[spare]


class _Notices:
    def __init__(self, frequency: dict[bytes, int]):
        self.rarity = {word: 1 / math.log2(2 + frequency.get(word, 0)) for word in NOTICE_WORDS}
        self.texts = [notice.encode().split() for _, _, notice in NOTICES]
        self.totals = [sum(map(self.rarity.get, notice)) for notice in self.texts]
        self.phrases = [phrase.encode().split() for phrase in PHRASES]
        self.required = [[phrase.encode().split() for phrase in phrases]
                         for _, phrases, _ in NOTICES]
        self.required_words = [set().union(*phrases) for phrases in self.required]
        # Notices under the rarest word of their mandatory phrases.
        self.led = defaultdict(list)
        # Per notice, the positions of its rarest words.
        self.postings: list[dict[bytes, list[int]]] = []
        for number, notice in enumerate(self.texts):
            self.led[min(self.required_words[number], key=self.rank)].append(number)
            positions, weight = {}, 0.0
            for word in sorted(set(notice), key=self.rank):
                if weight >= LOOKED_UP * self.totals[number]:
                    break
                positions[word] = [i for i, other in enumerate(notice) if other == word]
                weight += self.rarity[word] * len(positions[word])
            self.postings.append(positions)

    def rank(self, word: bytes) -> tuple[float, bytes]:
        return -self.rarity[word], word

    def starts(self, number: int, places: dict[bytes, list[int]], spare: int) -> list[int]:
        """Where a notice may start: the words looked up leave enough coverage possible."""
        votes: dict[int, float] = defaultdict(float)
        looked_up = 0.0
        for word, positions in self.postings[number].items():
            looked_up += self.rarity[word] * len(positions)
            for place in places.get(word, ()):
                for position in positions:
                    votes[place - position] += self.rarity[word]
        least = looked_up - (1 - MIN_COVERAGE) * self.totals[number] - 1e-9
        together: dict[int, float] = defaultdict(float)
        for start, weight in votes.items():
            for earlier in range(start - spare, start + 1):
                together[earlier] += weight
        return sorted(start for start, weight in together.items() if weight >= least)

    def coverage(self, number: int, words: list[bytes], start: int, spare: int) -> float:
        """Share of the notice's weight that stands at ``start``; 0 without a mandatory phrase."""
        notice = self.texts[number]
        if start >= 0 and words[start:start + len(notice)] == notice:
            return 1.0
        there = words[max(0, start):max(0, start + len(notice) + spare)]
        if not all(phrase_places(there, phrase) for phrase in self.required[number]):
            return 0.0
        return min(1.0, common_weight(notice, words, start, spare, self.rarity) / self.totals[number])

    def findings(self, words: list[bytes], distinct: set[bytes]) -> dict[str, float]:
        """Best coverage per label of the notices found."""
        fetched = [number for word in self.led.keys() & distinct for number in self.led[word]
                   if self.required_words[number] <= distinct]
        if not fetched:
            return {}
        places = defaultdict(list)
        wanted = set().union(*(self.postings[number] for number in fetched))
        for place, word in enumerate(words):
            if word in wanted:
                places[word].append(place)
        found: dict[str, float] = {}
        for number in fetched:
            label, spare = NOTICES[number][0], len(self.texts[number]) // 4
            for start in self.starts(number, places, spare):
                if found.get(label) == 1:
                    break
                share = self.coverage(number, words, start, spare)
                if share >= MIN_COVERAGE:
                    found[label] = max(found.get(label, 0.0), share)
        return found

    def scan(self, text: str | None) -> tuple:
        words = words_of(text)
        distinct = set(words)
        places, base = [], set()
        for phrase, label in zip(self.phrases, PHRASES.values()):
            if distinct.issuperset(phrase) and (found := phrase_places(words, phrase)):
                places += found
                base.add(label)
        notices = self.findings(words, distinct)
        return (len(words), len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(base)), ",".join(sorted(base | notices.keys())),
                max([*notices.values(), float(bool(base))]))


def license_scan(frequency: dict[bytes, int]):
    """Text column to word count, phrase places, labels and the best match's coverage.

    Null and empty texts have no words and no labels; ``first_word`` and
    ``last_word`` are null where no phrase stands.
    """

    def start():
        notices = _Notices(frequency)
        return lambda texts: [notices.scan(text) for text in texts]

    return text_column(start, {
        "n_words": "bigint", "n_base": "bigint", "first_word": "bigint", "last_word": "bigint",
        "base_labels": "string", "labels": "string", "score": "double"})
