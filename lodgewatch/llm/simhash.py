"""Near duplicates: SimHash fingerprints that differ in few bits.

Fingerprints are cut into blocks of bits. Two fingerprints that differ in at
most ``max_bits`` bits must agree on the other blocks, so documents meet on
every choice of that many blocks, and a pair that meets is verified by its
Hamming distance. Copies share a fingerprint and take part once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgewatch.llm.common import row_key, spare_name, stored
from lodgewatch.operators.joins import hot_keys, salted_join
from lodgewatch.operators.portfolios import connected_components

BITS = 64
SEED = 42
# Fingerprints compared in one go; larger buckets are split.
BUCKET_PART = 20_000
# Fingerprints that may share a key by chance, on average.
SHARED_BY_CHANCE = 8
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of a text, each counted as often as it occurs.

    A-Z is lower-cased. A text of fewer words is one shingle; no words give 0.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    stops = ends[min(shingle, len(words)) - 1 :]
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, n, _HASHES_AT_ONCE):
        spans = zip(starts[at : at + _HASHES_AT_ONCE].tolist(), stops[at : at + _HASHES_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, as_is, fingerprint) per document: a hash of the text as it is, and the
    fingerprint's 64 bits as a long."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle) for t in batch["text"]], np.uint64).view(np.int64)
            yield batch[["doc_id", "as_is"]].assign(fingerprint=bits)

    texts = docs.select("doc_id", "text", _as_is().alias("as_is"))
    return texts.mapInPandas(each, f"doc_id {_id_type(docs)}, as_is long, fingerprint long")


def _as_is() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def agreeing_blocks(n_values: int, max_bits: int) -> int:
    """How many blocks a key joins: two, or more for large tables, so that few values share a key by chance."""
    agree = 2
    while n_values > SHARED_BY_CHANCE << (BITS * agree // (max_bits + agree)):
        agree += 1
    return agree


def block_masks(max_bits: int, agree: int = 2) -> list[int]:
    """Bit masks such that two values at most ``max_bits`` apart agree under one of them.

    There are ``agree`` blocks more than bits may differ, so that many at least agree.
    """
    n = max_bits + agree
    edges = [BITS * i // n for i in range(n + 1)]
    blocks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, agree)]


def linked(values: np.ndarray, max_bits: int) -> np.ndarray:
    """Links (two rows of values) that connect them just as all pairs within
    ``max_bits`` would.

    Grows one group after another: each member in turn takes in what is near it
    and not yet in a group, so a group of n values has n - 1 links.
    """
    links, left = [np.empty((2, 0), values.dtype)], values
    while len(left) > 1:
        group, left = [left[0]], left[1:]
        while group and len(left):
            one = group.pop()
            near = np.bitwise_count(left ^ one) <= max_bits
            if near.any():
                found, left = left[near], left[~near]
                links.append(np.stack([np.full(len(found), one), found]))
                group.extend(found)
    return np.concatenate(links, axis=1)


def fingerprint_links(distinct: DataFrame, max_bits: int, agree: int | None = None) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to connect every group.

    Keys join ``agree`` blocks; by default that follows the number of fingerprints.
    """
    agree = agree or agreeing_blocks(distinct.count(), max_bits)
    signed = lambda m: m - (1 << BITS) if m >> (BITS - 1) else m
    keys = F.array(
        *[
            F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("bits"))
            for i, m in enumerate(block_masks(max_bits, agree))
        ]
    )
    met = distinct.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    # A bucket of several parts is compared part against part. There are at most
    # (rows / BUCKET_PART) such buckets.
    parts = met.groupBy("mask", "bits").count().filter(F.col("count") > BUCKET_PART).select(
        "mask", "bits", F.ceil(F.col("count") / BUCKET_PART).cast("long").alias("parts")
    )
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    with_others = F.transform(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda j: j != part),
        lambda j: F.struct(F.least(part, j).alias("i"), F.greatest(part, j).alias("j")),
    )
    alone = F.array(F.struct(F.lit(0).cast("long").alias("i"), F.lit(0).cast("long").alias("j")))
    buckets = (
        met.join(F.broadcast(parts), ["mask", "bits"], "left")
        .select("mask", "bits", "fingerprint", F.explode(F.when(F.col("parts") > 1, with_others).otherwise(alone)).alias("p"))
        .groupBy("mask", "bits", "p")
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
    )

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [linked(np.asarray(m, np.int64).view(np.uint64), max_bits) for m in batch["members"]]
            a, b = np.concatenate([np.empty((2, 0), np.uint64), *found], axis=1).view(np.int64)
            yield pd.DataFrame({"a": a, "b": b})

    return buckets.mapInPandas(each, "a long, b long")


def _components(docs: DataFrame, shingle: int, max_bits: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fingerprints of the documents; each distinct one with its number n and the label
    of its component; and per label the first document, by id and then by text."""
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "as_is")).alias("first")
    groups = stored(prints.groupBy("fingerprint").agg(first, F.count(F.lit(1)).alias("n")), "fingerprint-groups")
    links = stored(fingerprint_links(groups.select("fingerprint"), max_bits).distinct(), "fingerprint-links")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b"))
    labels = connected_components(links, nodes).withColumnRenamed("node", "fingerprint")
    labelled = stored(
        groups.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint")), "components"
    )
    return prints, labelled, labelled.groupBy("label").agg(F.min("first").alias("first")).select("label", "first.*")


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """Per document: doc_id, fingerprint (hex) and component_id.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; component_id is the smallest doc_id that links lead to, its own
    included. Null and empty texts have fingerprint zero and are linked like any
    other. Null ids never name a component unless all its ids are null; rows
    that repeat an id each get a row. An empty table gives an empty result.
    """
    prints, labelled, firsts = _components(docs, shingle, max_bits)
    named = labelled.join(firsts, "label").select("fingerprint", F.col("doc_id").alias("component_id"))
    return salted_join(prints, named, ["fingerprint"], hot=hot_keys(labelled, ["fingerprint"], "n")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near duplicates.

    The one with the smallest id stays, null ids coming last. One row stays also
    where rows of a group share their id, or whole rows are repeated.
    """
    _, _, firsts = _components(docs, shingle, max_bits)
    key = spare_name(docs, "_row_key")
    kept = firsts.select(row_key(F.col("doc_id"), F.col("as_is")).alias(key))
    keyed = docs.withColumn(key, row_key(F.col("doc_id"), _as_is()))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).drop(key)
