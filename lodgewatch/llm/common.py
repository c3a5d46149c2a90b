"""What several corpus operators share: reading, storing, sampling, filtering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.sources.versions import stored as stored

# The white space that separates words: space, tab, line feed, vertical tab,
# form feed and carriage return. It is also what bytes.split() splits on.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: a fixed split into folds.

    A null id counts as the empty text.
    """
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(divisor))


def bounded_sample(rows: DataFrame, size: int) -> DataFrame:
    """About ``size`` rows of a table with a doc_id, or all if it has fewer.

    Rows are chosen by a hash of their id, so a rerun chooses the same ones.
    Only for fitting models on labelled rows.
    """
    total = rows.count()
    share = min(1.0, size / max(total, 1))
    slots = 1 << 30
    return rows.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(slots)) < int(share * slots))


def spare_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of df has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def lowest_label(labels: DataFrame, name: str) -> DataFrame:
    """doc_id and one label per document; of different ones the lowest. Rows without either go."""
    return labels.select("doc_id", F.col(name).cast("long").alias(name)).dropna().groupBy("doc_id").agg(F.min(name).alias(name))


def row_key(doc_id: Column, *more: Column) -> Column:
    """A never-null text that is equal exactly where id and further values are equal."""
    return F.concat_ws(":", *[F.coalesce(c.cast("string"), F.lit("?")) for c in (doc_id, *more)])
