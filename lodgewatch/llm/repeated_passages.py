"""Removing passages of words that an earlier document already has, by suffix trees.

Two texts share a passage where their suffixes share a deep inner node of the suffix
tree. One tree of all suffixes fits in no memory, so it is built in subtrees, each of the
suffixes with one prefix. Two measures keep what is moved small. Only suffixes at anchors
are filed: of the ``PREFIX`` words in a row that a window of ``WIDTH`` words holds, those with
the lowest hash, which equal windows have in the same place. And prefixes that occur only once
are left out, as no inner node is below them. Prefixes that too many suffixes share are
made as long as a window: what is below one of them is a single node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgewatch.llm.common import stored
from lodgewatch.llm.frequent_hashes import FrequentHashes, frequent_hashes
from lodgewatch.operators.joins import hot_keys, salted_join

WIDTH = 13
PREFIX = 4
_PLACES = WIDTH - PREFIX + 1
# Words whose anchors are looked for at a time.
BLOCK_WORDS = 500_000
# Bytes of text in one subtree, and in the subtrees that are built together.
SUBTREE_BYTES = 2_000_000
_LAST = np.iinfo(np.int64).max
# An odd number and its inverse modulo 2 ** 64.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class _Block:
    """Words of several texts with the stretches of windows that share an anchor."""

    def __init__(self, pieces: list[tuple[int, int, int, list[bytes]]]) -> None:
        self.words = [word for *_, words in pieces for word in words]
        sizes = np.array([len(words) for *_, words in pieces])
        ends = np.cumsum(sizes)
        number = {word: i for i, word in enumerate(dict.fromkeys(self.words))}
        hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in number], np.uint64)
        hashes = hashes[np.fromiter(map(number.__getitem__, self.words), np.int64, len(self.words))]
        # Sums of the words' hashes times powers of _BASE: their differences name stretches.
        powers = np.multiply.accumulate(np.full(len(hashes) + 1, _BASE))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1])])
        self._inverse = np.multiply.accumulate(np.full(len(hashes) + 1, _INVERSE))
        mixed = np.zeros(len(hashes) - PREFIX + 1, np.uint64)
        for k in range(PREFIX):
            mixed = (mixed ^ hashes[k : len(mixed) + k]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        # The lowest hash in each window and the first place that has it, by doubling.
        low, place, width = mixed, np.arange(len(mixed)), 1
        while width < _PLACES:
            shift = min(width, _PLACES - width)
            n = len(low) - shift
            right = low[shift:] < low[:n]
            low, place = np.where(right, low[shift:], low[:n]), np.where(right, place[shift:], place[:n])
            width += shift
        piece = np.repeat(np.arange(len(sizes)), sizes)[: len(low)]
        whole = np.arange(len(low)) + WIDTH <= ends[piece]
        new = np.concatenate([[True], (place[1:] != place[:-1]) | (piece[1:] != piece[:-1])])[: len(low)]
        self.first = np.flatnonzero(new & whole)
        stops = np.append(np.flatnonzero(new), len(low))
        after = stops[np.searchsorted(stops, self.first, "right")]
        self.windows = np.minimum(after, ends[piece[self.first]] - WIDTH + 1) - self.first
        self.anchor = low[self.first]
        self._pieces, self._piece, self._begin = pieces, piece[self.first], (ends - sizes)[piece[self.first]]

    def rows(self, chosen: np.ndarray, with_text: bool) -> pa.RecordBatch:
        first = self.first[chosen]
        stop = first + self.windows[chosen] + WIDTH - 1
        content = (self._sums[stop] - self._sums[first]) * self._inverse[first]
        facts = np.array([p[:3] for p in self._pieces], np.int64).reshape(-1, 3)[self._piece[chosen]]
        columns = {
            "anchor": self.anchor[chosen].view(np.int64),
            "content": content.view(np.int64),
            "n": self.windows[chosen].astype(np.int32),
            "doc": facts[:, 1],
        }
        if with_text:
            texts = [b" ".join(self.words[a:b]) for a, b in zip(first.tolist(), stop.tolist())]
            columns["raw"] = pa.array(texts, pa.binary())
        else:
            columns |= {"text_key": facts[:, 0], "first": facts[:, 2] + first - self._begin[chosen]}
        return pa.RecordBatch.from_pydict(columns)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    """Blocks of (text_key, doc, text) rows; long texts are cut so that no window is lost."""
    held, size = [], 0
    for batch in batches:
        for key, doc, text in zip(*[c.to_pylist() for c in batch.columns]):
            words = text.split()
            for at in range(0, len(words) - WIDTH + 1, BLOCK_WORDS):
                held.append((key, doc, at, words[at : at + BLOCK_WORDS + WIDTH - 1]))
                size += len(held[-1][3])
                if size >= BLOCK_WORDS:
                    yield _Block(held)
                    held, size = [], 0
    if held:
        yield _Block(held)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        yield batch.column(0).to_numpy().view(np.uint64)


def _stretches(texts: DataFrame, repeated: FrequentHashes, with_text: bool) -> DataFrame:
    """Stretches of windows whose anchor may occur again: as text, or with their place."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            yield block.rows(np.flatnonzero(repeated.passing(block.anchor)), with_text)

    more = "raw binary" if with_text else "text_key long, first long"
    return texts.mapInArrow(each, f"anchor long, content long, n int, doc long, {more}")


def earliest_equal(texts: list[bytes], n: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For the first ``n`` windows of each text, the least ``doc`` that has the same window.

    Nodes of the suffix tree are named level by level: two suffixes are below one node
    at a depth if the halves of their prefixes are below the same nodes at half of it.
    """
    words = [w for t in texts for w in t.split()]
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    names, depth = np.fromiter(map(number.__getitem__, words), np.int64, len(words)), 1
    while depth < WIDTH:
        step = min(depth, WIDTH - depth)
        pairs = names[: len(names) - step] * (names.max() + 1) + names[step:]
        names, depth = np.unique(pairs, return_inverse=True)[1], depth + step
    ends = np.cumsum(n + WIDTH - 1)
    row = np.repeat(np.arange(len(n)), n)
    leaves = names[np.arange(len(row)) + (ends - n - WIDTH + 1 - (np.cumsum(n) - n))[row]]
    least = np.full(leaves.max() + 1, _LAST)
    np.minimum.at(least, leaves, doc[row])
    return least[leaves]


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per distinct stretch, the runs of its windows that a document before its first one has.

    Rows of (anchor, content, n, doc, raw) come by anchor; several subtrees are built together.
    """

    def build(rows: list[tuple]) -> pa.RecordBatch:
        anchor, content, n, doc, raw = zip(*rows)
        n, doc = np.array(n), np.array(doc)
        row, before = np.repeat(np.arange(len(n)), n), earliest_equal(raw, n, doc)
        start = np.arange(len(row)) - (np.cumsum(n) - n)[row]
        earlier = np.flatnonzero(before < doc[row])
        row, start = row[earlier], start[earlier]
        begins = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(start) != 1)])[: len(row)])
        ends = np.append(begins[1:], len(row))[: len(begins)] - 1
        columns = [np.array(anchor)[row[begins]], np.array(content)[row[begins]], start[begins], start[ends] + 1]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "content", "start", "stop"])

    held, size = [], 0
    for batch in batches:
        for row in zip(*[c.to_pylist() for c in batch.columns]):
            if size >= SUBTREE_BYTES and row[0] != held[-1][0]:
                yield build(held)
                held, size = [], 0
            held.append(row)
            size += len(row[-1])
    if held:
        yield build(held)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of the stretches by itself, named by a digest of its words."""
    for batch in batches:
        rows = []
        for anchor, content, n, doc, raw in zip(*[c.to_pylist() for c in batch.columns]):
            words = raw.split()
            rows += [(xxhash.xxh3_128_digest(b" ".join(words[i : i + WIDTH])), anchor, content, doc, i) for i in range(n)]
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["window", "anchor", "content", "doc", "start"])


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts, spans = batch.columns
        n_words, n_removed, kept = [], [], []
        for text, runs in zip(texts.to_pylist(), spans.to_pylist()):
            words, left, upto = text.split(), [], 0
            for run in sorted((r["start"], r["stop"]) for r in runs or ()):
                left += words[upto : run[0]]
                upto = max(upto, run[1])
            left += words[upto:]
            n_words.append(len(words))
            n_removed.append(len(words) - len(left))
            kept.append(b" ".join(left))
        columns = [ids, pa.array(n_words), pa.array(n_removed), pa.array(kept, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and kept, the words that stay, space-joined.

    Every word goes that is covered by a window of ``WIDTH`` words which a document with
    a smaller doc_id also has. Windows are judged on the texts as they are. ``doc_id`` is a
    whole number; a null one comes after all others, and rows that share an id don't
    take words from each other. Null texts are empty. An empty table gives an empty result.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).select(
        F.xxhash64("doc_id", "text").alias("text_key"), F.coalesce("doc_id", F.lit(_LAST)).cast("long").alias("doc"), "text", "doc_id"
    )
    texts = keyed.select("text_key", "doc", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A word and the space after it take about six bytes; every sixth window starts a stretch.
    repeated = frequent_hashes(texts, lambda batches: (b.anchor for b in _blocks(batches)), size // 36, 2)

    places = stored(_stretches(texts, repeated, False), "stretches")
    key = ["anchor", "content"]
    distinct = stored(
        places.groupBy(*key, "n").agg(F.min("doc").alias("first_doc"), F.count(F.lit(1)).alias("count")),
        "distinct-stretches",
    )
    # Where all stretches with an anchor are equal, their text needs no tree.
    varied = frequent_hashes(distinct.select("anchor"), _anchors, distinct.count(), 2)
    suffixes = stored(
        _stretches(texts, varied, True)
        .groupBy(*key, "n")
        .agg(F.min("doc").alias("doc"), F.any_value("raw").alias("raw"))
        .select(*key, "n", "doc", "raw"),
        "suffixes",
    )
    # At most one prefix per SUBTREE_BYTES of text.
    crowded = suffixes.groupBy("anchor").agg(F.sum(F.octet_length("raw")).alias("size")).filter(F.col("size") > SUBTREE_BYTES)
    crowded = F.broadcast(stored(crowded.select("anchor"), "crowded-prefixes"))
    runs = suffixes.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    runs = runs.mapInArrow(_subtrees, "anchor long, content long, start long, stop long")
    windows = suffixes.join(crowded, "anchor", "left_semi").mapInArrow(
        _windows, "window binary, anchor long, content long, doc long, start long"
    )
    least = windows.groupBy("window").agg(F.min("doc").alias("before"), F.count(F.lit(1)).alias("count")).filter("count > 1")
    longer = salted_join(windows, least.drop("count"), ["window"], hot=hot_keys(least, ["window"], "count"))
    longer = longer.filter("before < doc").select("anchor", "content", "start", (F.col("start") + 1).alias("stop"))
    runs = runs.unionByName(longer)
    runs = runs.groupBy("anchor", "content").agg(F.collect_list(F.struct("start", "stop")).alias("runs"))

    # Later documents lose a whole stretch to its first one, which loses the runs found in others.
    first = distinct.drop("n").join(runs, key, "left")
    first = stored(first.filter("count > 1 or runs is not null"), "repeated-stretches")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n").cast("long").alias("stop")))
    lost = F.when(F.col("doc") > F.col("first_doc"), whole).otherwise(F.col("runs"))
    spans = (
        salted_join(places, first.drop("count"), key, hot=hot_keys(first, key, "count"))
        .select("text_key", "first", F.explode(lost).alias("run"))
        .select("text_key", F.struct((F.col("first") + F.col("run.start")).alias("start"), (F.col("first") + F.col("run.stop") + WIDTH - 1).alias("stop")).alias("span"))
        .groupBy("text_key")
        .agg(F.collect_list("span").alias("spans"))
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return keyed.select("text_key", "doc_id", "text").join(spans, "text_key", "left").select("doc_id", "text", "spans").mapInArrow(
        _removed, f"doc_id {id_type}, n_words long, n_removed long, kept string"
    )
