"""Encoding and decoding with a lower-casing word BPE, merged here.

A vocabulary file gives merges for words whose last symbol carries a word-end
mark.  Short words hold their parts and the ranks of adjacent parts in two
contiguous arrays: find the lowest rank, drop the boundary there, refresh the
two ranks beside it, repeat.  Very long words use a heap over linked parts,
which gives the same merges without rescanning.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.llm.texts import SLICE
from marquee.llm.tokens import as_bytes, byte_symbols

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
NO_MERGE = 1 << 40
SHORT_WORD = 256


class WordBpe:
    """Encodes texts to ids and decodes ids to their symbols joined by spaces."""

    def __init__(self, path: str, cached_words: int = 300_000):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        special = {each["content"]: each["id"] for each in spec["added_tokens"]}
        named = {i: symbol for symbol, i in (vocabulary | special).items()}
        self.symbols = pa.array([named.get(i) for i in range(max(named) + 1)], pa.string())
        self.inner = [vocabulary[symbol] for symbol in byte_symbols()]
        self.final = [vocabulary[symbol + end] for symbol in byte_symbols()]
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for rank, (left, right) in enumerate(model["merges"]):
            self.ranks[vocabulary[left], vocabulary[right]] = rank
            self.merged.append(vocabulary[left + right])
        self.special = special
        self.special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.cached_words = cached_words
        self.word_ids: dict[str, list[int]] = {}
        self.chunk_ids: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word's bytes after all merges."""
        parts = [self.inner[byte] for byte in word]
        parts[-1] = self.final[word[-1]]
        if len(parts) > SHORT_WORD:
            return self._merge_long(parts)
        rank_of = self.ranks.get
        ranks = [rank_of(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < NO_MERGE:
            place = ranks.index(lowest)
            parts[place] = self.merged[lowest]
            del parts[place + 1], ranks[place]
            if place:
                ranks[place - 1] = rank_of((parts[place - 1], parts[place]), NO_MERGE)
            if place < len(ranks):
                ranks[place] = rank_of((parts[place], parts[place + 1]), NO_MERGE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        size = len(parts)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        waiting: list[tuple[int, int, int, int]] = []

        def offer(place: int) -> None:
            if place >= 0 and after[place] < size:
                pair = parts[place], parts[after[place]]
                if pair in self.ranks:
                    heapq.heappush(waiting, (self.ranks[pair], place, *pair))

        for place in range(size):
            offer(place)
        while waiting:
            rank, place, left, right = heapq.heappop(waiting)
            gone = after[place]
            if parts[place] != left or gone >= size or parts[gone] != right:
                continue
            parts[place], parts[gone] = self.merged[rank], -1
            after[place] = after[gone]
            if after[gone] < size:
                before[after[gone]] = place
            offer(before[place])
            offer(place)
        return [part for part in parts if part >= 0]

    def _chunk(self, chunk: str) -> bytes:
        """Ids of text without single spaces, special tokens included."""
        ids: list[int] = []
        for piece in self.special_pattern.split(chunk) if self.special_pattern else [chunk]:
            if piece in self.special:
                ids.append(self.special[piece])
                continue
            if not piece.isascii():  # lower-case each character alone, so without final sigma
                piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")
            for word in WORD.findall(piece.lower()):
                known = self.word_ids.get(word)
                if known is None:
                    if len(self.word_ids) >= self.cached_words:
                        self.word_ids.clear()
                    known = self.word_ids[word] = self.merge(word.encode())
                ids += known
        return as_bytes(ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids per text.  No word or special token contains a space, so each
        distinct stretch between spaces is encoded once."""
        split = [text.split(" ") for text in texts]
        chunks = set().union(*split)
        if len(self.chunk_ids) > self.cached_words:
            self.chunk_ids = {c: self.chunk_ids[c] for c in chunks if c in self.chunk_ids}
        self.chunk_ids.update((c, self._chunk(c)) for c in chunks if c not in self.chunk_ids)
        return [b"".join(map(self.chunk_ids.__getitem__, each)) for each in split]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Each list's symbols joined by single spaces; null lists give empty texts."""
        symbols = self.symbols.take(ids.flatten())
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum([0, *sizes], dtype=np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(ends, symbols), " ")


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    """One encoder per file and Python worker, kept between tasks."""
    return WordBpe(path)


def encoder(path: str) -> Callable[[Column], Column]:
    """Text column to ``array<int>`` of token ids; null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = word_bpe(path)
        for batch in batches:
            packed = []
            for first in range(0, len(batch), SLICE):
                packed += bpe.encode([t or "" for t in batch.slice(first, SLICE).to_pylist()])
            offsets = np.cumsum([0, *(len(each) // 4 for each in packed)]).astype("<i4")
            yield pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), "<i4"))

    return encode


def decoder(path: str) -> Callable[[Column], Column]:
    """``array<int>`` of token ids to text; null and empty arrays give an empty text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = word_bpe(path)
        for batch in batches:
            texts = [bpe.decode(batch.slice(first, SLICE)) for first in range(0, len(batch), SLICE)]
            yield pa.concat_arrays([pa.array([], pa.string()), *texts])

    return decode
