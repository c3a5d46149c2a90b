"""Counts that describe how a text is written, for the quality operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
WINDOW = 8  # a power of two
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_capitals", "n_exclaims", "n_distinct_words",
]
SHARES = [
    "symbol_share", "capital_share", "exclaim_share", "repeat_share",
    "dup_line_share", "word_length", "distinct_share", "log_words",
]


def repeated_words(words: list[bytes]) -> int:
    """Words in windows of 8 that occur twice or more in the text, the first included."""
    if len(words) <= WINDOW:
        return 0
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    # Names of windows of 1, 2, 4 and 8 words: equal windows have equal names.
    names = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    width, count = 1, len(number)
    while width < WINDOW:
        found, names = np.unique(names[:-width] * count + names[width:], return_inverse=True)
        width, count = 2 * width, len(found)
        if count == len(names):
            return 0
    starts = np.flatnonzero(np.bincount(names)[names] > 1)
    steps = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + WINDOW, minlength=len(words) + 1)
    return int((np.cumsum(steps) > 0).sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; null counts as empty."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(raw) - len(raw.translate(None, _CAPITALS)),
        text.count("!"),
        len(set(words)),
    )


def document_counts(docs: DataFrame) -> DataFrame:
    """doc_id and ``COUNTS`` (long) of every whole text."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = np.array([text_counts(t) for t in batch["text"]], np.int64).reshape(-1, len(COUNTS))
            yield pd.concat([batch[["doc_id"]], pd.DataFrame(counts, columns=COUNTS, index=batch.index)], axis=1)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{c} long" for c in COUNTS)
    return docs.select("doc_id", "text").mapInPandas(each, f"doc_id {id_type}, {columns}")


def shares() -> dict[str, Column]:
    """``SHARES``: shares and averages made of the counts, comparable between short and long texts."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    values = [
        F.col("n_symbols") / chars,
        F.col("n_capitals") / chars,
        F.col("n_exclaims") / words,
        F.col("n_repeat_words") / words,
        F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        F.col("word_chars") / words,
        F.log1p("n_distinct_words") / F.log1p(words),
        F.log1p("n_words"),
    ]
    return dict(zip(SHARES, values))
