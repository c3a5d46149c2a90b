"""Addresses that were typed wrong: the city address meant, at most one edit away."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgewatch.functions.text import blank_to_null, norm_address_part
from lodgewatch.operators.addresses import ADDRESS

# Words of street names that count as equal to their short form.
SHORT_WORDS = {"STREET": "ST", "AVENUE": "AVE", "ROAD": "RD", "LANE": "LN", "DRIVE": "DR"}


def _distinct_addresses(tables: list[DataFrame]) -> DataFrame:
    """Addresses trimmed and in capitals, once each, with ``name``: the street's name in short words."""
    short = F.col("street_name")
    for word, brief in SHORT_WORDS.items():
        short = F.regexp_replace(short, rf"\b{word}\b", brief)
    parts = [blank_to_null(norm_address_part(F.col(c))).alias(c) for c in ADDRESS]
    each = reduce(DataFrame.unionByName, [t.select(*parts) for t in tables])
    return each.dropna().distinct().withColumn("name", short)


def one_left_out(text: Column) -> Column:
    """The text and every text that leaves out one of its characters.

    Texts at most one added, dropped or replaced character apart have one in common.
    """
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    shorter = F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), shorter))


def one_edit_join(left: DataFrame, right: DataFrame, on: list[str], column: str) -> DataFrame:
    """Pairs of rows equal in ``on`` whose ``column`` differs by at most one edit.

    The right side's column becomes ``near_`` and its name; ``edits`` is 0 or 1. Rows are
    joined on what the texts have in common, never all with all.
    """
    near = f"near_{column}"
    keyed = left.withColumn("_common", F.explode(one_left_out(F.col(column))))
    other = right.withColumnRenamed(column, near).withColumn("_common", F.explode(one_left_out(F.col(near))))
    # Spark takes the texts with a character left out for as small as the texts themselves,
    # so it would hand all of them to every task.
    pairs = keyed.join(other.hint("merge"), [*on, "_common"]).drop("_common")
    return pairs.withColumn("edits", F.levenshtein(column, near)).filter("edits <= 1").distinct()


def misspelt_addresses(typed: list[DataFrame], parcels: DataFrame, permits: DataFrame) -> DataFrame:
    """Per typed address that isn't in the city, the nearest city addresses and their permits.

    Typed and city addresses are compared without case, outer spaces and the difference
    between long and short street words. A street name that the city has is taken as
    right, so only the number may be wrong; in any other, one character may be. Only the
    matches with the fewest edits of a typed address stay. Blank parts never match.
    """
    city = _distinct_addresses([parcels])
    judged = _distinct_addresses(typed).join(city, ADDRESS, "left_anti")
    found = city.select(
        "name", F.col("street_number").alias("number"), F.col("street_number").alias("city_street_number"),
        F.col("street_name").alias("city_street_name"),
    )
    streets = city.select("name").distinct()
    wrong_number = one_edit_join(judged.withColumn("number", F.col("street_number")), found, ["name"], "number")
    renamed = one_edit_join(judged.select("name").distinct().join(streets, "name", "left_anti"), streets, [], "name")
    wrong_name = judged.join(renamed, "name").join(
        found.withColumnRenamed("name", "near_name").withColumnRenamed("number", "street_number"), ["near_name", "street_number"]
    )
    columns = [*ADDRESS, "city_street_number", "city_street_name", "edits"]
    matches = wrong_number.select(*columns, "name").unionByName(wrong_name.select(*columns, F.col("near_name").alias("name")))
    fewest = matches.groupBy(*ADDRESS).agg(F.min("edits").alias("edits"))
    permitted = _distinct_addresses([permits]).select(
        F.col("street_number").alias("city_street_number"), "name", F.lit(True).alias("permitted")
    ).distinct()
    return (
        matches.join(fewest, [*ADDRESS, "edits"])
        .join(permitted, ["city_street_number", "name"], "left")
        .select(*columns, F.coalesce("permitted", F.lit(False)).alias("permitted"))
    )
