"""From raw documents to token ids: the stages of corpus preparation, in order.

Each stage takes what the one before it kept. Stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.llm import byte_bpe, exact_dedup, simhash, source_mix, toxicity
from lodgewatch.llm.common import read, stored
from lodgewatch.llm.queries import (
    FINGERPRINT_BITS,
    MIX_SHARE,
    SHINGLE_WORDS,
    SOURCE_WEIGHTS,
    tokenizer_path,
)


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, does not reject."""
    return toxicity.drop_toxic(docs, read(spark, tables_dir, "labels"))


def without_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with nearly the same fingerprint."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, FINGERPRINT_BITS)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.mix_documents(docs, SOURCE_WEIGHTS, MIX_SHARE)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, n_tokens, token_ids (little-endian unsigned 32-bit integers) and the text they decode to."""
    coded = byte_bpe.encode_documents(docs, byte_bpe.read_ranks(tokenizer_path()))
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        "token_ids",
        F.decode("decoded", "UTF-8").alias("text"),
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_exact_duplicates),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed),
    ("byte-pair encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each is stored before the next one starts."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
