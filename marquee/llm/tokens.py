"""Byte-level BPE token ids of whole texts, with repeated words encoded once.

A byte-level BPE never joins characters across a single space that stands
between two visible characters, so a text is the sequence of its
space-separated words, each encoded with the space before it.  The new words of
a list of texts are merged together as numpy matrices; the ids of a text are the
joined ids of its words.  Texts with other white space next to a space go to the
tokenizers library whole.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

ID_BYTES = 4
# Texts to encode in one go: the more, the fewer and larger matrices.
TEXTS = 1024
# How a byte-level BPE cuts text before merging: short endings, letters, digits, marks, white space.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LONGEST_PIECE = 32
# Beyond the basic plane and among control characters, the library's classes may differ.
UNUSUAL = r"[\U00010000-\U0010FFFF\x1c-\x1f\x85]"
NO_MERGE = np.iinfo(np.int32).max


def as_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


def byte_symbols() -> list[str]:
    """The visible character that stands for each byte in vocabulary files: the
    byte's own where Latin-1 shows one, else the next from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(byte if byte in shown else next(spare)) for byte in range(256)]


class Merges:
    """The merges of a vocabulary file, applied to many short pieces at once."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        ids = model["vocab"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.size = len(ids)
        keys = np.array([ids[left] * self.size + ids[right] for left, right in pairs], np.int64)
        self.order = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.order]
        self.merged = np.array([ids[left + right] for left, right in pairs], np.int32)
        self.of_byte = np.array([ids[symbol] for symbol in byte_symbols()], np.int32)
        self.byte_ranks = self.ranks(self.of_byte[:, None], self.of_byte[None, :])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair among the merges; NO_MERGE for others."""
        keys = left.astype(np.int64) * self.size + right
        places = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[places] == keys, self.order[places], NO_MERGE)

    def merge(self, data: np.ndarray, starts: np.ndarray, length: int, ids: np.ndarray) -> None:
        """Puts the ids of pieces of ``length`` bytes at their starts in ``ids``.

        Every row that can still be merged loses exactly one boundary per turn,
        the first of its lowest-ranked pairs, so all rows keep equal lengths.
        """
        own = data[starts[:, None] + np.arange(length)]
        symbols, ranks = self.of_byte[own], self.byte_ranks[own[:, :-1], own[:, 1:]]
        while length > 1:
            rows = np.arange(len(starts))
            place = ranks.argmin(axis=1)
            best = ranks[rows, place]
            open_rows = best < NO_MERGE
            if not open_rows.all():
                done = ~open_rows
                ids[starts[done][:, None] + np.arange(length)] = symbols[done]
                starts, symbols, ranks, place, best = (
                    each[open_rows] for each in (starts, symbols, ranks, place, best))
                rows = rows[:len(starts)]
            if not len(starts):
                return
            symbols[rows, place] = self.merged[best]
            symbols = symbols[np.arange(length) != place[:, None] + 1].reshape(len(starts), length - 1)
            ranks = ranks[np.arange(length - 1) != place[:, None]].reshape(len(starts), length - 2)
            length -= 1
            before, after = np.flatnonzero(place > 0), np.flatnonzero(place < length - 1)
            for changed, left in ((before, place[before] - 1), (after, place[after])):
                ranks[changed, left] = self.ranks(symbols[changed, left], symbols[changed, left + 1])
        ids[starts] = symbols[:, 0]


class ByteTokenizer:
    """Encodes texts to ids packed as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, cached_words: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already fills the cores
        self.tokenizer, self.merges = Tokenizer.from_file(path), Merges(path)
        special = map(regex.escape, (
            token.content for token in self.tokenizer.get_added_tokens_decoder().values()))
        self.left_to_library = regex.compile("|".join([UNUSUAL, *special]))
        # Anything that needs a look at single words: white space beside a space, and the above.
        self.exception = regex.compile("|".join([r" \s|\s ", self.left_to_library.pattern]))
        self.cached_words = cached_words
        # Packed ids of words with the space before them; None for words that start or end
        # in other white space, whose ids depend on what stands beside them.
        self.ids: dict[str, bytes | None] = {}

    def whole(self, text: str) -> bytes:
        return as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def learn(self, words: set[str]) -> None:
        """Adds the ids of new words."""
        plain = list(words)
        if self.exception.search(f" {' '.join(plain)} "):
            plain = self.without_exceptions(plain)
        if plain:
            self.ids.update(zip(plain, self.merged_words(plain)))

    def without_exceptions(self, words: list[str]) -> list[str]:
        """Words to merge here; the others get their ids from the library, or None."""
        plain = []
        for word in words:
            if not word or word[0].isspace() or word[-1].isspace():
                self.ids[word] = None
            elif self.left_to_library.search(word):
                self.ids[word] = self.whole(" " + word)
            else:
                plain.append(word)
        return plain

    def merged_words(self, words: list[str]) -> Iterator[bytes]:
        """Packed ids of each word with a space before it."""
        joined = " " + " ".join(words)
        pieces = PIECES.findall(joined)
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        if not joined.isascii():  # from characters to bytes
            codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
            ends = np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF))[ends - 1]
        data = np.frombuffer(joined.encode(), np.uint8)
        starts = np.append(0, ends[:-1])
        lengths = ends - starts
        ids = np.full(len(data), -1, np.int32)
        for length in np.unique(lengths).tolist():
            chosen = np.flatnonzero(lengths == length)
            if length <= LONGEST_PIECE:
                self.merges.merge(data, starts[chosen], length, ids)
            else:
                for piece in chosen.tolist():
                    own = np.frombuffer(self.whole(pieces[piece]), "<i4")
                    ids[starts[piece]:starts[piece] + len(own)] = own
        placed = ids >= 0
        packed = ids[placed].astype("<u4").tobytes()
        # Words begin at the spaces.
        places = (np.cumsum(placed) - placed)[data == 32] * ID_BYTES
        places = [*places.tolist(), len(packed)]
        return map(packed.__getitem__, map(slice, places, places[1:]))

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.split(" ") for text in texts]
        new = set().union(*(words[1:] for words in split)) - self.ids.keys()
        if len(self.ids) + len(new) > self.cached_words:  # keep only words in use
            used = set().union(*split)
            self.ids = {word: self.ids[word] for word in self.ids.keys() & used}
        self.learn(new)
        packed = []
        for text, (first, *words) in zip(texts, split):
            if words and (not first or first[-1].isspace()):
                packed.append(self.whole(text))
                continue
            try:
                packed.append(self.whole(first) + b"".join(map(self.ids.__getitem__, words)))
            except TypeError:  # a word without ids of its own
                packed.append(self.whole(text))
        return packed


@lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer per file and Python worker, kept between tasks."""
    return ByteTokenizer(path)
