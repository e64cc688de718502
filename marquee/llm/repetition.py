"""Quality rules on how much of a text repeats itself.

Rolling hashes of every run of 5, 8 and 12 words find the runs that occur more
than once in a text; the share of its characters that such runs cover, and the
share inside repeated lines, decide whether it is kept.
"""

from __future__ import annotations

import numpy as np

from marquee.llm.texts import WordHashes, text_column, window_hashes

SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
BASE_WINDOW, BASE_PERCENT = 8, 30
# Largest share of characters inside repeated runs of so many words, and repeated lines.
MAX_RUN_SHARE = {5: 0.40, 8: 0.35, 12: 0.30}
MAX_LINE_SHARE = 0.35


def covered_words(codes: np.ndarray, width: int) -> np.ndarray:
    """Marks the words that stand in a run of ``width`` words found twice or more."""
    marks = np.zeros(len(codes), bool)
    runs = window_hashes(codes, width)
    if len(runs) < 2:
        return marks
    ordered = np.sort(runs)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(repeated):
        starts = np.flatnonzero(np.isin(runs, repeated))
        steps = np.bincount(starts, minlength=len(codes) + width)
        steps -= np.bincount(starts + width, minlength=len(steps))
        marks = np.cumsum(steps)[:len(codes)] > 0
    return marks


def measure(text: str | None, hashes: WordHashes) -> tuple:
    text = text or ""
    words = text.encode().split()  # on the six ASCII spaces alone
    n_words = len(words)
    word_chars = len(text) - sum(map(text.count, SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    seen, dup_lines, dup_line_chars = set(), 0, 0
    for line in text.split("\n"):
        if line in seen:
            dup_lines += 1
            dup_line_chars += len(line) - sum(map(line.count, SPACES))
        elif line.strip(SPACES):
            seen.add(line)
    codes = hashes.of(words)
    repeat = {width: covered_words(codes, width) for width in {BASE_WINDOW, *MAX_RUN_SHARE}}
    n_repeat = int(repeat[BASE_WINDOW].sum())
    shares = {}
    if any(marks.any() for marks in repeat.values()):
        sizes = np.fromiter(map(len, words), np.int64, n_words)
        shares = {width: float(sizes[marks].sum() / sizes.sum())
                  for width, marks in repeat.items()}
    line_share = dup_line_chars / max(1, word_chars)
    base_failed = n_words < MIN_WORDS or 100 * n_repeat > BASE_PERCENT * n_words
    kept = not base_failed and line_share <= MAX_LINE_SHARE and all(
        shares.get(width, 0.0) <= most for width, most in MAX_RUN_SHARE.items())
    return (n_words, word_chars, symbols, dup_lines, n_repeat, base_failed, kept,
            max(shares.values(), default=0.0), line_share)


def _start():
    hashes = WordHashes()
    return lambda texts: [measure(text, hashes) for text in texts]


#: Text column to its measures and verdict.  Null and empty texts have no words,
#: so they fail; texts shorter than a run have no repeated run of that length.
repetition = text_column(_start, {
    "n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
    "n_repeat_words": "bigint", "base_failed": "boolean", "kept": "boolean",
    "repeated_share": "double", "repeated_line_share": "double"})
