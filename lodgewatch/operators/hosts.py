"""Hosts of listings, taken from landed listing-detail pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgewatch.functions.text import lookup_key


def extract_hosts(parsed_details: DataFrame) -> DataFrame:
    """Host id and name of each listing from its most recent detail page.

    The page with the latest ``fetched_at`` wins (ties: greatest detail id) as a
    whole, so an older page never fills a value the newest one lacks. Copies of
    a landed page do not change a max, so they need no removal first.
    """
    newest = F.max(F.struct("fetched_at", "detail_id", "host_id", "host_name")).alias("_w")
    return parsed_details.groupBy("listing_id").agg(newest).select(
        "listing_id", "_w.detail_id", "_w.fetched_at", "_w.host_id", "_w.host_name"
    )


def fill_hosts(registry: DataFrame, hosts: DataFrame) -> DataFrame:
    """Fill blank host ids and names from fetched hosts, never overwriting a value.

    Adds ``filled``: which of the two was filled ('none', 'id', 'name', 'both').
    """
    fetched = hosts.select(
        F.col("listing_id").alias("id"), F.col("host_id").alias("_f_id"), F.col("host_name").alias("_f_name")
    )
    joined = registry.join(fetched, "id", "left")
    got_id = F.col("host_id").isNull() & F.col("_f_id").isNotNull()
    got_name = F.col("host_name").isNull() & F.col("_f_name").isNotNull()
    filled = (
        F.when(got_id & got_name, F.lit("both"))
        .when(got_id, F.lit("id"))
        .when(got_name, F.lit("name"))
        .otherwise(F.lit("none"))
    )
    return (
        joined.withColumn("filled", filled)
        .withColumn("host_id", F.coalesce("host_id", "_f_id"))
        .withColumn("host_name", F.coalesce("host_name", "_f_name"))
        .drop("_f_id", "_f_name")
    )


def host_name_variants(parsed_details: DataFrame) -> DataFrame:
    """Host ids whose detail pages spell the host name in more than one way."""
    named = parsed_details.filter(F.col("host_id").isNotNull() & F.col("host_name").isNotNull())
    return (
        named.groupBy("host_id")
        .agg(
            F.array_sort(F.collect_set("host_name")).alias("names"),
            F.count_distinct("listing_id").alias("listings"),
            F.count_distinct("detail_id").alias("pages"),
        )
        .filter(F.size("names") >= 2)
    )


def detail_fetch_worklist(registry: DataFrame) -> DataFrame:
    """Listings lacking a host id or name, with the key an outside fetcher needs."""
    no_id = F.col("host_id").isNull()
    no_name = F.col("host_name").isNull()
    return registry.filter(no_id | no_name).select(
        "id",
        F.when(no_id & no_name, F.lit("both")).when(no_id, F.lit("id")).otherwise(F.lit("name")).alias("missing"),
        lookup_key(F.col("id")).alias("lookup_key"),
    )
