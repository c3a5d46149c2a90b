"""Versioned output directories.

State is never overwritten in place: every run writes a new directory under a
root and readers take the newest complete one, which is the newest whose
``_SUCCESS`` marker exists. Writing over the directory being read would fail
half-way and lose the previous state. Version names sort in creation order.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: the checkpoint directory of the session.

    Jobs keep intermediate tables and their versioned outputs there, never on a
    machine-local disk, so lost executors or a restarted driver find them again.
    Where no checkpoint directory is set, a folder in the session's warehouse,
    which is shared too, becomes the checkpoint directory.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
    return context.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run under the shared folder."""
    return f"{shared_dir(spark)}/lodgewatch/{purpose}/{timestamp_name()}"


def timestamp_name(prefix: str = "v") -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{prefix}{stamp}-{uuid.uuid4().hex[:8]}"


def batch_name(batch_id: int) -> str:
    """Version name of a streaming micro-batch; replays map to the same name."""
    return f"batch={batch_id:012d}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Names of the complete versions under root, oldest first."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        if status.isDirectory():
            child = status.getPath()
            if fs.exists(child.suffix("/" + SUCCESS)):
                names.append(child.getName())
    return sorted(names)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Full path of the newest complete version under root, or None."""
    names = complete_versions(spark, root)
    return f"{root.rstrip('/')}/{names[-1]}" if names else None


def is_complete(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path.rstrip("/") + "/" + SUCCESS)
    return bool(fs.exists(p))


def write_version(
    df: DataFrame,
    root: str,
    name: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> str:
    """Write df as a new version directory under root and return its path.

    The target must not exist yet; Spark writes ``_SUCCESS`` only once every
    task has committed, which is what makes the version complete.
    """
    path = f"{root.rstrip('/')}/{name or timestamp_name()}"
    df.write.mode("errorifexists").format(fmt).options(**(options or {})).save(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder.

    Used by iterative jobs so each round starts from stored data, not from an
    ever longer plan; a lost executor then recomputes one round, not all.
    """
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write df to the cluster's shared folder and read it back.

    Cuts the lineage: what follows starts from stored rows, also after an
    executor is lost, and a result that is used twice is computed once. Unlike a
    checkpoint, the stored rows have their own size, not the one estimated for the
    plan that made them.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
