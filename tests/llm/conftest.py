"""Small tables that the tests of corpus operators build."""

from __future__ import annotations

import os
import random

import pytest

COLUMNS = "doc_id bigint, text string, lang string, length int, score string, key string"


@pytest.fixture()
def documents(spark):
    """Builds documents from texts, with further columns whose names clash with results."""

    def build(texts, first=0, lang=None):
        rows = [(first + i, text, lang, 7, "x", None) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, COLUMNS)

    return build


@pytest.fixture()
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def odd_texts():
    """Made-up texts with unusual white space, scripts, special tokens and lengths."""
    draw = random.Random(5)
    parts = ["a", "it's", "don't!", " ", "  ", "\n", "\t", "\r", " ", "12", "é", "Σίσυφος", "ΣΑΣ",
             "日本", "é", "<|endoftext|>", "...", "foo.\nBar", "x,", "🙂", "\x1c", "İ", "_"]
    mixed = ["".join(draw.choice(parts) for _ in range(draw.randint(1, 30))) for _ in range(300)]
    return [None, "", " ", "word", "word", "long" * 3000, "ab, " * 5000, *mixed]
