"""Exact duplicates: sorted runs of text digests, merged in a tree.

Each partition's documents form a run of digests. In every round, groups of
``FAN_IN`` runs are merged: runs meet by digest, so a task merges one slice of
the digests, never whole runs, and each merged run holds one entry per digest
with the best document seen so far. A text with very many copies thus shrinks
to one entry per run before it ever meets the others. Only DataFrame functions
are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgewatch.llm.common import WHITE_SPACE, row_key, spare_name, stored
from lodgewatch.operators.joins import hot_keys, salted_join

FAN_IN = 16
# Rounds of merging; partitions beyond FAN_IN ** ROUNDS share a run.
ROUNDS = 3

# Texts are the same if all three agree: the SHA-256 digest, and as its check a
# second hash and the length.
_SAME = ["digest", "check", "n_bytes"]


def text_digests(docs: DataFrame) -> DataFrame:
    """Per document: the digests of its text without white space, its length in
    code points and a hash of the text as it is. Null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        F.char_length("text").cast("long").alias("chars"),
        F.xxhash64("text").alias("as_is"),
        F.regexp_replace("text", WHITE_SPACE, "").alias("bare"),
    ).select(
        "doc_id",
        "chars",
        "as_is",
        F.unhex(F.sha2("bare", 256)).alias("digest"),
        F.xxhash64("bare").alias("check"),
        F.octet_length("bare").cast("long").alias("n_bytes"),
    )


def merge_runs(digests: DataFrame) -> DataFrame:
    """One row per distinct text: how many documents have it, and the best of them.

    The best has the most code points, then the smallest id; null ids come last.
    """
    run = F.pmod(F.spark_partition_id(), F.lit(FAN_IN**ROUNDS))
    best = F.struct(
        (-F.col("chars")).alias("neg_chars"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "as_is"
    )
    runs = digests.select(*_SAME, best.alias("best"), F.lit(1).cast("long").alias("group_size"), run.alias("run"))
    for _ in range(ROUNDS):
        runs = (
            runs.withColumn("run", F.floor(F.col("run") / FAN_IN))
            .groupBy("run", *_SAME)
            .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size"))
        )
    return runs.select(
        *_SAME, "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.as_is").alias("keep_as_is")
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per document, the document that stays for its text.

    Texts are the same when they are identical after deleting white space; a
    null text is empty. Columns: doc_id, keep_id, group_size, kept,
    text_sha256 (of the text without white space) and as_is, a hash of the
    text. Rows that repeat an id and text are copies of one document: each
    counts in group_size and each is marked like the others. An empty table
    gives an empty result.
    """
    digests = stored(text_digests(docs), "digests")
    groups = stored(merge_runs(digests), "digest-groups")
    return salted_join(digests, groups, _SAME, hot=hot_keys(groups, _SAME, "group_size")).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("as_is") == F.col("keep_as_is"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "as_is",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without exact duplicates, all columns as they were.

    One row stays for each text, also where whole rows are repeated.
    """
    key = spare_name(docs, "_row_key")
    kept = exact_duplicates(docs).filter("kept").select(row_key(F.col("doc_id"), F.col("as_is")).alias(key))
    keyed = docs.withColumn(key, row_key(F.col("doc_id"), F.xxhash64(F.coalesce("text", F.lit("")))))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).drop(key)
