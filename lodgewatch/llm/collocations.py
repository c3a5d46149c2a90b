"""Phrases whose words occur together far more often than apart.

Counting every n-gram exactly would move nearly the whole text, since most n-grams
are rare. A first pass therefore only finds which may be frequent: n-grams are dealt
into parts by hash, and each part's counts are merged in a Misra-Gries summary. Its
capacity exceeds the part's occurrences divided by the least frequency wanted, so no
frequent n-gram is lost. The second pass counts the survivors exactly, as text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodgewatch.llm.common import stored
from lodgewatch.llm.frequent_hashes import frequent_hashes
from lodgewatch.operators.joins import hot_keys, salted_join

LONGEST = 3
LEAST_COUNT = 10
# A shorter phrase goes if a longer one accounts for this percentage of it.
ABSORBED_PERCENT = 50
UNKNOWN = "und"

# Every character that ends a piece of text becomes a full stop, which no word holds.
_PLAIN = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", b"......... ")
_STOP = b"."

# Text of one language that is counted at a time, and words of it: fewer than 2 ** 21,
# so that the numbers of three words fit in 64 bits.
BLOCK_BYTES = 6_000_000
BLOCK_WORDS = 1_000_000


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """(language, words and full stops) of texts put together; LONGEST - 1 more words
    follow each block but the last of a text, so that n-grams across the cut are whole."""
    held: dict[str, list[bytes]] = {}
    size = 0

    def cut() -> Iterator[tuple[str, list[bytes]]]:
        for lang, texts in held.items():
            words = b"\n".join(texts).lower().translate(_PLAIN).replace(_STOP, b" . ").split()
            for at in range(0, len(words), BLOCK_WORDS):
                yield lang, words[at : at + BLOCK_WORDS + LONGEST - 1]
        held.clear()

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            held.setdefault(lang, []).append(text)
            size += len(text)
            if size > BLOCK_BYTES:
                yield from cut()
                size = 0
    yield from cut()


def _numbered(lang: str, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words from 1 on, 0 for full stops, and a hash for each number."""
    number = {_STOP: 0}
    for word in words:
        number.setdefault(word, len(number))
    seed = xxhash.xxh32_intdigest(lang)
    hashes = np.array([xxhash.xxh3_64_intdigest(w, seed) for w in number], np.uint64)
    return np.fromiter(map(number.__getitem__, words), np.int64, len(words)), hashes


def _ngrams(numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, the places where an n-gram starts that belong to this block."""
    whole = numbers > 0
    for n in range(1, LONGEST + 1):
        starts = whole[: len(numbers) - n + 1].copy()
        for k in range(1, n):
            starts &= whole[k : len(numbers) - n + 1 + k]
        yield n, np.flatnonzero(starts[:BLOCK_WORDS])


def _hashed(hashes: np.ndarray, numbers: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    mixed = np.zeros(len(starts), np.uint64)
    for k in range(n):
        mixed = (mixed ^ hashes[numbers[starts + k]]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def frequent_ngrams(docs: DataFrame, least_count: int = LEAST_COUNT) -> DataFrame:
    """(lang, phrase, count) of every phrase of up to ``LONGEST`` words that occurs
    ``least_count`` times or more in a language; the phrase "" counts all its words."""
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for lang, words in _blocks(batches):
            numbers, hashes = _numbered(lang, words)
            yield np.concatenate([_hashed(hashes, numbers, starts, n) for n, starts in _ngrams(numbers)])

    # A word and the space after it take about six bytes.
    maybe = frequent_hashes(texts, hashed, LONGEST * size // 6, least_count)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _blocks(batches):
            numbers, hashes = _numbered(lang, words)
            phrases, counts = [b""], [np.count_nonzero(numbers[:BLOCK_WORDS])]
            for n, starts in _ngrams(numbers):
                starts = starts[maybe.passing(_hashed(hashes, numbers, starts, n))]
                key = np.zeros(len(starts), np.int64)
                for k in range(n):
                    key = (key << 21) | numbers[starts + k]
                _, first, found = np.unique(key, return_index=True, return_counts=True)
                phrases += [b" ".join(words[i : i + n]) for i in starts[first].tolist()]
                counts.append(found)
            columns = [pa.array([lang] * len(phrases)), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(np.hstack(counts))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "count"])

    counted = texts.mapInArrow(each, "lang string, phrase string, count long")
    return counted.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).filter(
        (F.col("count") >= least_count) | (F.col("phrase") == "")
    )


def cut_score() -> Column:
    """A million times a * a / (l * r), rounded down; exact for counts below 10 ** 16."""
    a, l, r = (F.col(c).cast("decimal(16,0)") for c in "alr")
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), l * r)


def collocations(docs: DataFrame, top: int, least_count: int = LEAST_COUNT) -> DataFrame:
    """The ``top`` phrases of two or three words per language by how firmly they hang together.

    ASCII letters count as small. Phrases don't cross the characters ``.,;:!?`` or line
    ends. ``a`` counts a phrase's occurrences, overlaps included, ``l`` and ``r`` those of
    its two halves, and ``score`` is a million times a * a / (l * r), rounded down, at the
    weakest cut. A phrase that mostly occurs within a longer one is left out. Columns:
    lang, rank, phrase, a, l, r, n (all words of the language) and score.

    Null texts are empty and a null lang is ``und``. Rows that repeat an id all count.
    An empty table gives an empty result.
    """
    counted = stored(frequent_ngrams(docs, least_count), "frequent-ngrams")
    words = F.split("phrase", " ")
    found = counted.filter("phrase <> ''").select("lang", "phrase", words.alias("words"), F.col("count").alias("a"))
    candidates = found.filter(F.size("words") > 1)
    joined = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = candidates.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"),
        joined(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"),
    )
    for side, count in (("left", "l"), ("right", "r")):
        counts = found.select("lang", F.col("phrase").alias(side), F.col("a").alias(count))
        hot = hot_keys(cuts.groupBy("lang", side).count(), ["lang", side], "count")
        cuts = salted_join(cuts, counts, ["lang", side], hot=hot)
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(cut_score().alias("score"), "k", "l", "r")).alias("cut"))
    inside = candidates.filter(F.size("words") > 2).select(
        "lang",
        F.col("a").alias("longer"),
        F.explode(F.array(*[joined(F.lit(i), F.size("words") - 1) for i in (1, 2)])).alias("phrase"),
    )
    longest = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = weakest.join(longest, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < ABSORBED_PERCENT * F.col("a"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    # One row per language.
    totals = counted.filter("phrase = ''").select("lang", F.col("count").alias("n"))
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
