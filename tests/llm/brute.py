"""Small documents with odd rows, made up for the tests, and plain helpers."""

import random

from pyspark.sql.types import LongType, StringType, StructField, StructType

SCHEMA = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("text", StringType()),
        StructField("lang", StringType()),
        StructField("source", StringType()),
        # Columns that other tables may bring along, named like ones the operators make.
        StructField("kept", StringType()),
        StructField("size", StringType()),
    ]
)

_SYLLABLES = ["ka", "lo", "mi", "ter", "an", "dou", "es", "ri", "vel", "un"]


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def documents(spark, rows):
    """A documents table of (doc_id, text) or (doc_id, text, lang, source) rows."""
    full = [(*r, *[None] * (4 - len(r)), "yes", None) for r in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}
