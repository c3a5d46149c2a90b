"""Global row positions without gathering rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgewatch.sources.versions import cut_lineage


def with_position(df: DataFrame, order_by: list[str], out: str = "position") -> DataFrame:
    """Add a 1-based position in ``order_by`` order (which must be a total order).

    The sorted rows are checkpointed so their range partitions are fixed, then
    each partition's row count is summed into an offset over a table of one row
    per partition, and the offset plus the row's index inside its partition
    gives the position. A window over the whole table would instead pull every
    row into a single task.
    """
    ordered = cut_lineage(df.orderBy(*order_by))
    part = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    indexed = ordered.withColumns({"_part": part, "_local": local})
    sizes = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        indexed.join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_offset") + F.col("_local") + 1).cast("long"))
        .drop("_part", "_local", "_offset")
    )
