"""Keyed tables that streams keep as changes, merged when they are read.

A micro-batch writes only the rows it changes, into a folder of its own. Readers merge
the changes with the last compacted table. Once ``COMPACT_AT`` batches have come since,
the merged rows are written as the next one, so a read never takes many folders and a
row is rewritten once in ``COMPACT_AT`` batches. Replays and crashes are harmless:
only complete folders count, and a batch that has one isn't written again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lodgewatch.operators.merge import union_batches
from lodgewatch.sources import versions

COMPACT_AT = 16

Merge = Callable[[list[DataFrame]], DataFrame]


def newest_row(key: list[str]) -> Merge:
    """A merge by which the row of the latest batch stands for its key."""
    return lambda batches: union_batches(batches, key)


def all_rows(batches: list[DataFrame]) -> DataFrame:
    """A merge that keeps every row, for tables that only grow."""
    return reduce(DataFrame.unionByName, batches)


def batch_version(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """Path of the complete version written for this batch, if any."""
    prefix = versions.batch_name(batch_id)
    done = [n for n in versions.complete_versions(spark, root) if n.startswith(prefix)]
    return f"{root.rstrip('/')}/{done[0]}" if done else None


def write_batch_version(
    spark: SparkSession, df: DataFrame, root: str, batch_id: int, fmt: str = "parquet", options: dict | None = None
) -> str:
    """Write df as this batch's version unless a complete one exists.

    A crashed attempt may leave an incomplete directory behind; each attempt
    writes to its own directory, and only complete ones are ever read.
    """
    existing = batch_version(spark, root, batch_id)
    if existing:
        return existing
    name = f"{versions.batch_name(batch_id)}-{uuid.uuid4().hex[:8]}"
    return versions.write_version(df, root, name=name, fmt=fmt, options=options)


def _folders(spark: SparkSession, root: str) -> list[str]:
    """The compacted table, if any, and the changes since, oldest first."""
    base = versions.complete_versions(spark, f"{root}/compacted")[-1:]
    covered = base[0].rsplit("-", 1)[0] if base else ""
    changes: dict[str, str] = {}
    for name in versions.complete_versions(spark, f"{root}/changes"):
        batch = name.rsplit("-", 1)[0]
        if batch > covered:
            # Of several complete attempts at a batch, the first.
            changes.setdefault(batch, f"{root}/changes/{name}")
    return [*[f"{root}/compacted/{b}" for b in base], *changes.values()]


def read_changes(spark: SparkSession, root: str, merge: Merge) -> DataFrame | None:
    """The table under ``root`` as of its newest batch; None before the first one."""
    folders = _folders(spark, root.rstrip("/"))
    return merge([spark.read.parquet(f) for f in folders]) if folders else None


def newest_batch(spark: SparkSession, root: str) -> int | None:
    """Number of the last batch written under ``root``."""
    names = versions.complete_versions(spark, f"{root.rstrip('/')}/changes")
    return int(names[-1].rsplit("-", 1)[0].partition("=")[2]) if names else None


def write_changes(spark: SparkSession, changes: DataFrame, root: str, batch_id: int, merge: Merge) -> None:
    """Add the rows that a batch changes, and compact the table when that is due."""
    root = root.rstrip("/")
    write_batch_version(spark, changes, f"{root}/changes", batch_id)
    if len(_folders(spark, root)) > COMPACT_AT:
        write_batch_version(spark, read_changes(spark, root, merge), f"{root}/compacted", newest_batch(spark, root))
