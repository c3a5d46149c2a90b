"""Token totals by source, language and tokenizer version, kept current by changes.

A batch of changes is committed as signed counts: what a document had before is
taken off, what it has now is added, so totals are plain sums over all batches.
A batch stores its changes per document, which later batches look up, and then
their sums by source, language and tokenizer, which the totals are made of. It
counts once its sums are complete; committing it again changes nothing.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.llm.byte_bpe import read_ranks
from lodgewatch.sources.versions import complete_versions, timestamp_name, write_version

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ["source", "lang", "tokenizer"]
_SCHEMA = "key string, source string, lang string, tokenizer string, documents long, tokens long"


class TokenRollups:
    """Signed counts of committed batches under a shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def batches(self) -> list[str]:
        """Names of the complete batches; of several attempts at one, the first."""
        names: dict[str, str] = {}
        for name in complete_versions(self.spark, f"{self.root}/sums"):
            names.setdefault(name.rsplit(".", 1)[0], name)
        return list(names.values())

    def _signed(self, part: str) -> DataFrame:
        """Signed counts of all batches: ``documents`` has them per document, ``sums`` added up."""
        paths = [f"{self.root}/{part}/{name}" for name in self.batches()]
        schema = _SCHEMA if part == "documents" else _SCHEMA.removeprefix("key string, ")
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def commit(self, batch_id: str, changes: DataFrame) -> None:
        """Commit changes unless the batch is complete already.

        ``changes`` has doc_id, source, lang, tokenizer and tokens: the count that a
        document now has under a tokenizer version. Null tokens delete it. Inserting
        a document that exists revises it, deleting an unknown one does nothing, and
        a change that a batch repeats counts once; of different changes to the same
        document and version, the one with the most tokens holds. A null doc_id is an
        id like others.
        """
        name = "b" + base64.b16encode(batch_id.encode()).decode()
        if name in {attempt.rsplit(".", 1)[0] for attempt in self.batches()}:
            return
        new = F.struct(F.col("tokens").cast("long").alias("tokens"), "source", "lang")
        latest = (
            changes.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("?")).alias("key"), "tokenizer", new.alias("new"))
            .groupBy("key", "tokenizer").agg(F.max("new").alias("new"))
            .select("key", "tokenizer", "new.*")
        )
        added = latest.filter("tokens is not null").select(
            "key", "source", "lang", "tokenizer", F.lit(1).cast("long").alias("documents"), "tokens"
        )
        counts = [F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")]
        touched = latest.select("key", "tokenizer")
        removed = (
            self._signed("documents").join(touched, ["key", "tokenizer"], "left_semi")
            .groupBy("key", *KEYS).agg(*counts)
            .select("key", *KEYS, (-F.col("documents")).alias("documents"), (-F.col("tokens")).alias("tokens"))
        )
        net = added.unionByName(removed).groupBy("key", *KEYS).agg(*counts).filter("documents != 0 or tokens != 0")
        attempt = f"{name}.{timestamp_name()}"
        written = self.spark.read.schema(_SCHEMA).parquet(write_version(net, f"{self.root}/documents", attempt))
        write_version(written.groupBy(*KEYS).agg(*counts), f"{self.root}/sums", attempt)

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, documents, tokens; null sources and languages have rows of their own."""
        sums = self._signed("sums").groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.filter("documents != 0 or tokens != 0")


def count_tokens(docs: DataFrame, rank_file: str, tokenizer: str) -> DataFrame:
    """doc_id, source, lang, tokenizer and tokens of every whole text; null texts have none."""
    ranks = read_ranks(rank_file)

    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = tiktoken.Encoding(tokenizer, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        for texts in batches:
            yield pd.Series([len(coder.encode_ordinary(t or "")) for t in texts], dtype="int64")

    tokens = F.pandas_udf(each, "long")("text")
    return docs.select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), tokens.alias("tokens"))
