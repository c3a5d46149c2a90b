"""Join patterns that keep hot keys from landing in one task.

Two kinds of skew are common here. New listings have no address and no host
yet, so null keys are frequent; they can never match, and left joins send
them around the shuffle only to come back unmatched. And a few keys are hot:
one host or one company holds a large share of listings, one condominium tower
a large share of sales. Rows with those keys are spread over several tasks by
a salt, and the small side's rows of those keys are repeated once per salt value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _all_present(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


# Join keys of rows that cannot match start with this character, which no
# key on the other side may start with.
_NO_MATCH = "\u0000"


def left_join_present(
    left: DataFrame, right: DataFrame, keys: list[str], hot: DataFrame | None = None
) -> DataFrame:
    """Left equi-join on string ``keys`` where null keys never match.

    A left row with any null key joins on a sentinel key of its own, drawn
    from a hash of the row, that matches nothing: the rows spread over all
    tasks instead of hashing together, and the plan stays a single join
    (splitting the rows and unioning them back would compute the input
    twice). With a ``hot`` key table (from ``hot_keys``) those keys are spread
    over several tasks; without one, adaptive execution splits skewed partitions.
    """
    present = _all_present(keys)
    sentinel = F.concat(F.lit(_NO_MATCH), F.xxhash64(*[F.col(c) for c in left.columns]).cast("string"))
    join_keys = [f"_jk{i}" for i in range(len(keys))]
    keyed_left = left.withColumns(
        {j: F.when(present, F.col(k).cast("string")).otherwise(sentinel) for j, k in zip(join_keys, keys)}
    )
    keyed_right = (
        right.filter(present & ~F.col(keys[0]).cast("string").startswith(_NO_MATCH))
        .withColumns({j: F.col(k).cast("string") for j, k in zip(join_keys, keys)})
        .drop(*keys)
    )
    if hot is not None:
        renamed_hot = hot.select(*[F.col(k).cast("string").alias(j) for j, k in zip(join_keys, keys)], "_buckets")
        joined = salted_join(keyed_left, keyed_right, join_keys, "left", hot=renamed_hot)
    else:
        joined = keyed_left.join(keyed_right, join_keys, "left")
    return joined.drop(*join_keys)


# Rows of one key a single join task should take before the key is split.
ROWS_PER_TASK = 2_000_000


def hot_keys(key_counts: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    """Keys holding more than ``ROWS_PER_TASK`` rows, with how many tasks each needs.

    The result has at most (total rows / ``ROWS_PER_TASK``) rows whatever the
    data, which is the bound that makes it safe to broadcast.
    """
    return key_counts.filter(F.col(count_col) > ROWS_PER_TASK).select(
        *keys, F.ceil(F.col(count_col) / F.lit(ROWS_PER_TASK)).cast("int").alias("_buckets")
    )


def salted_join(
    big: DataFrame, small: DataFrame, keys: list[str], how: str = "inner", *, hot: DataFrame
) -> DataFrame:
    """Equi-join where ``small`` holds few rows per key and ``big`` may hold very many.

    Each big row draws a salt from a hash of its own values, so a retried task
    draws the same one; each small row is repeated for every salt value of its
    key. A key in ``hot`` (from ``hot_keys``) gets as many salt values as it
    needs tasks, every other key one.
    """
    spread = F.xxhash64(*[F.col(c) for c in big.columns])
    buckets = F.coalesce(F.col("_buckets"), F.lit(1))
    salted_big = (
        big.join(F.broadcast(hot), keys, "left")
        .withColumn("_salt", F.pmod(spread, buckets.cast("long")))
        .drop("_buckets")
    )
    salted_small = (
        small.join(F.broadcast(hot), keys, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), (buckets - 1).cast("bigint"))))
        .drop("_buckets")
    )
    return salted_big.join(salted_small, keys + ["_salt"], how).drop("_salt")


def attach_key_count(df: DataFrame, key: str, out: str, blank_counts: bool = True) -> DataFrame:
    """Add the number of rows sharing each non-null ``key`` value; null keys get null.

    With ``blank_counts`` false, rows whose key is the empty string get null
    too. The counts come from a map-side combined aggregation and are joined
    back with salting, instead of a window that would put every row of a hot
    key in one task.
    """
    counted = F.col(key).isNotNull() if blank_counts else F.col(key).isNotNull() & (F.col(key) != F.lit(""))
    counts = df.filter(counted).groupBy(key).agg(F.count(F.lit(1)).alias(out))
    return left_join_present(df, counts, [key], hot=hot_keys(counts, [key], out))
