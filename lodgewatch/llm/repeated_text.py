"""Removing passages that occur more than once, by suffix arrays.

A passage is any string of ``WIDTH`` bytes. Suffix arrays find equal ones within a
shard, so strings that may be equal must share a shard: every string is filed under
its anchor, the 32 bytes in it with the lowest hash, which equal strings have in the
same place. Strings of one document that follow each other and have the same anchor
form a stretch. Stretches whose anchor occurs only once hold nothing that is
repeated; equal stretches are kept once, with their number. Anchors with more text
than a shard takes are split, and the shards' sorted strings are merged by binary
search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgewatch.llm.common import stored
from lodgewatch.llm.suffix_arrays import repeated_starts
from lodgewatch.operators.joins import hot_keys, salted_join

WIDTH = 200
ANCHOR = 32  # bytes, a power of two
_PLACES = WIDTH - ANCHOR + 1
# Bytes of stretches in one suffix array; anchors with more are split.
SHARD_BYTES = 2_000_000
# Bytes of a text that anchors are looked for in at a time.
_TEXT_PART = 1 << 22
_BYTE_VALUES = np.random.default_rng(8).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _stretches(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First string, number of strings and anchor hash of each stretch in a text of ``WIDTH`` bytes or more."""
    hashes, width = _BYTE_VALUES[np.frombuffer(text, np.uint8)], 1
    while width < ANCHOR:
        hashes = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + hashes[width:]
        hashes ^= hashes >> np.uint64(29)
        width *= 2
    # The lowest hash in each window and the first place that has it, by doubling.
    low, place, width = hashes, np.arange(len(hashes), dtype=np.int32), 1

    def lower(shift: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        right = low[shift : shift + n] < low[:n]
        return np.where(right, low[shift : shift + n], low[:n]), np.where(right, place[shift : shift + n], place[:n])

    while 2 * width <= _PLACES:
        low, place = lower(width, len(low) - width)
        width *= 2
    low, place = lower(_PLACES - width, len(low) - (_PLACES - width))
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    return first, np.diff(np.append(first, len(place))), low[first]


def stretches(docs: DataFrame) -> DataFrame:
    """(anchor, content, text_key, first, n) of every stretch; ``docs`` has text_key and text.

    ``content`` is a hash of the stretch's bytes, from its first string to the end of its last.
    """

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, text in zip(batch["text_key"], batch["text"]):
                raw = (text or "").encode()
                for at in range(0, max(len(raw) - WIDTH + 1, 0), _TEXT_PART):
                    part = raw[at : at + _TEXT_PART + WIDTH - 1]
                    first, n, anchor = _stretches(part)
                    spans = zip(first.tolist(), (first + n + WIDTH - 1).tolist())
                    content = np.array([xxhash.xxh3_64_intdigest(part[a:b]) for a, b in spans], np.uint64)
                    found.append((np.full(len(first), key), first + at, n, anchor.view(np.int64), content.view(np.int64)))
            if found:
                key, first, n, anchor, content = map(np.concatenate, zip(*found))
                yield pd.DataFrame({"anchor": anchor, "content": content, "text_key": key, "first": first, "n": n})

    return docs.mapInPandas(each, "anchor long, content long, text_key long, first int, n int")


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Groups of rows with whole (anchor, part) keys and about ``SHARD_BYTES`` of text."""
    held: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch["raw"].map(len).sum()
        if size < SHARD_BYTES:
            continue
        rows = pd.concat(held, ignore_index=True)
        keys = rows[["anchor", "part"]]
        open_ = (keys == keys.iloc[-1]).all(axis=1)
        if not open_.all():
            yield rows[~open_]
        held, size = [rows[open_]], rows["raw"][open_].map(len).sum()
    if held:
        yield pd.concat(held, ignore_index=True)


def _found_in_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of repeated strings in each stretch; of split anchors also one digest per
    distinct string that other shards may have."""
    for rows in _shards(batches):
        rows = rows.drop_duplicates(["anchor", "content"])
        sizes = rows["raw"].map(len).to_numpy()
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        n, total = rows["n"].to_numpy(), rows["count"].to_numpy()
        places, again, first = repeated_starts(rows["raw"].tolist(), n, WIDTH)
        row = np.searchsorted(offsets, places, "right") - 1
        again |= total[row] > 1
        start = places - offsets[row]
        anchor, content = rows["anchor"].to_numpy(), rows["content"].to_numpy()
        by_place = np.argsort(places[again])
        hit_row, hit = row[again][by_place], start[again][by_place]
        begins = np.flatnonzero(np.concatenate([[True], (np.diff(hit_row) != 0) | (np.diff(hit) != 1)])[: len(hit)])
        ends = np.append(begins[1:], len(hit)) - 1 if len(begins) else begins
        r = hit_row[begins]
        runs = pd.DataFrame({"anchor": anchor[r], "content": content[r], "start": hit[begins], "stop": hit[ends] + 1})
        yield runs.assign(part=0, parts=1, digest=None)
        shared = np.flatnonzero(first & (rows["parts"].to_numpy()[row] > 1))
        if len(shared):
            raw, r = b"".join(rows["raw"]), row[shared]
            digest = [xxhash.xxh3_128_digest(raw[p : p + WIDTH]) for p in places[shared].tolist()]
            yield pd.DataFrame(
                {
                    "anchor": anchor[r], "content": content[r], "start": start[shared], "stop": start[shared] + 1,
                    "part": rows["part"].to_numpy()[r], "parts": rows["parts"].to_numpy()[r], "digest": digest,
                }
            )


def _merge_shards(rows: pd.DataFrame) -> pd.DataFrame:
    """Strings of one shard that another has, by binary search in its sorted digests."""
    rows = rows.sort_values("digest", ignore_index=True)
    digests = np.array(rows["digest"].tolist(), "V16").view(">u8").reshape(-1, 2)
    high, part = digests[:, 0].astype(np.uint64), rows["part"].to_numpy()
    again = np.zeros(len(rows), bool)
    for one in np.unique(part):
        mine, others = np.flatnonzero(part == one), np.flatnonzero(part != one)
        at = np.searchsorted(high[others], high[mine])
        near = others[np.minimum(at, len(others) - 1)] if len(others) else mine
        again[mine] = (near != mine) & (digests[near] == digests[mine]).all(1)
    return rows.loc[again, ["anchor", "content", "start", "stop"]]


def repeated_runs(contents: DataFrame) -> DataFrame:
    """Runs [start, stop) of strings in each distinct stretch that occur again somewhere.

    ``contents`` has anchor, content, n, count (of equal stretches) and raw (bytes).
    """
    parts = (
        contents.groupBy("anchor").agg(F.sum(F.octet_length("raw")).alias("size"))
        .filter(F.col("size") > SHARD_BYTES)
        .select("anchor", F.ceil(2 * F.col("size") / SHARD_BYTES).cast("int").alias("parts"))
    )
    # There are at most (bytes / SHARD_BYTES) anchors to split.
    dealt = contents.join(F.broadcast(parts), "anchor", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod("content", F.col("parts")).cast("int")).repartition("anchor", "part")
    found = stored(
        dealt.sortWithinPartitions("anchor", "part").mapInPandas(
            _found_in_shards, "anchor long, content long, start int, stop int, part int, parts int, digest binary"
        ),
        "repeated-runs",
    )
    across = (
        found.filter("digest is not null")
        .withColumn("slice", F.pmod(F.crc32("digest"), F.col("parts")))
        .groupBy("anchor", "slice")
        .applyInPandas(_merge_shards, "anchor long, content long, start int, stop int")
    )
    return found.filter("digest is null").select("anchor", "content", "start", "stop").unionByName(across)


def _removed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"], batch["spans"]):
            raw = (text or "").encode()
            kept, upto, n_spans = [], 0, 0
            removed_to = -1
            for span in sorted((s["start"], s["stop"]) for s in (spans if spans is not None else ())):
                if span[0] > removed_to:
                    n_spans += 1
                    kept.append(raw[upto : span[0]])
                removed_to = upto = max(upto, span[1])
            kept.append(raw[upto:])
            left = b"".join(kept)
            rows.append((len(raw), len(raw) - len(left), n_spans, left))
        found = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
        yield found.assign(doc_id=batch["doc_id"].to_numpy())


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and kept, the bytes that stay.

    Every byte goes that is covered by a string of ``WIDTH`` bytes which also starts
    anywhere else, in the same document or another. Strings are judged on the texts as
    they are. n_spans counts the removed runs. What stays may cut a character in two,
    so it is binary. Null texts are empty; rows that repeat an id are documents of
    their own, so each has the other's strings. An empty table gives an empty result.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_key"))
    found = stored(stretches(keyed.select("text_key", "text")), "stretches")
    twice = found.groupBy("anchor").count().filter("count > 1")
    distinct = (
        found.groupBy("anchor", "content", "n")
        .agg(F.count(F.lit(1)).alias("count"), F.min(F.struct("text_key", "first")).alias("at"))
        .join(twice.select("anchor"), "anchor", "left_semi")
    )
    distinct = stored(distinct.select("anchor", "content", "n", "count", "at.*"), "distinct-stretches")
    raw = F.substring(F.col("text").cast("binary"), F.col("first") + 1, F.col("n") + WIDTH - 1)
    contents = distinct.join(keyed.select("text_key", "text"), "text_key").select(
        "anchor", "content", "n", "count", raw.alias("raw")
    )
    runs = repeated_runs(contents)
    hot = hot_keys(distinct, ["anchor", "content"], "count")
    spans = (
        salted_join(found.select("anchor", "content", "text_key", "first"), runs, ["anchor", "content"], hot=hot)
        .select(
            "text_key",
            F.struct(
                (F.col("first") + F.col("start")).alias("start"),
                (F.col("first") + F.col("stop") + WIDTH - 1).alias("stop"),
            ).alias("span"),
        )
        .groupBy("text_key").agg(F.collect_list("span").alias("spans"))
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(spans, "text_key", "left").select("doc_id", "text", "spans").mapInPandas(
        _removed, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
