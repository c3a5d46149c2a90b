"""Cases for enforcement: properties let without the permit that their district asks for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgewatch.operators.addresses import ADDRESS
from lodgewatch.operators.spatial import spatial_join
from lodgewatch.sources.versions import cut_lineage


def utc_date(instant: Column) -> Column:
    return F.to_date(F.to_utc_timestamp(instant, F.current_timezone()))


def stays(review_pages: DataFrame) -> DataFrame:
    """(id, day) of every reviewed stay, once each, on the first day its review is dated."""
    reviews = review_pages.select(F.col("listing_id").alias("id"), F.inline("reviews")).dropna(subset=["review_id"])
    first = reviews.groupBy("id", "review_id").agg(F.min("created_at").alias("at"))
    return first.dropna(subset=["at"]).select("id", utc_date(F.col("at")).alias("day"))


def unpermitted_stays(listings: DataFrame, review_pages: DataFrame, terms: DataFrame) -> DataFrame:
    """(id, stays, first_stay, last_stay) of stays on days without a valid permit at the address.

    Addresses match as exact text. Permits before the first known one aren't on record,
    so earlier stays don't count.
    """
    known_from = terms.agg(F.min("valid_from")).first()[0]
    stayed = listings.select("id", *ADDRESS).join(stays(review_pages), "id").filter(F.col("day") >= F.lit(known_from).cast("date"))
    stayed = cut_lineage(stayed.groupBy("id", *ADDRESS, "day").agg(F.count(F.lit(1)).alias("stays")))
    in_force = F.col("day").between(F.col("valid_from"), F.coalesce("valid_to", "day"))
    permitted = (
        stayed.select(*ADDRESS, "day").distinct()
        .join(terms.select(*ADDRESS, "valid_from", "valid_to").distinct(), ADDRESS)
        .filter(in_force).select(*ADDRESS, "day").distinct()
    )
    return stayed.join(permitted, [*ADDRESS, "day"], "left_anti").groupBy("id").agg(
        F.sum("stays").alias("stays"), F.min("day").alias("first_stay"), F.max("day").alias("last_stay")
    )


def enforcement_cases(
    unpermitted: DataFrame, registry: DataFrame, zones: DataFrame, review_pages: DataFrame, terms: DataFrame
) -> DataFrame:
    """One row per property with unpermitted listings where rentals must register.

    A property is an address, the street in capitals. ``unpermitted`` has the listings with
    host and owner, ``registry`` their points, and ``zones`` the columns of ``scan_regions``
    with ``registration_required``. Columns: the address, its listings, hosts and owner, and the
    number and days of the stays that reviews prove while no permit was valid.
    """
    strict = zones.filter("registration_required")
    inside = spatial_join(registry.select("id", "lat", "lon"), strict, ["zone_id"]).select("id").distinct()
    cases = unpermitted.dropna(subset=["street_name"]).join(inside, "id", "left_semi")
    proven = unpermitted_stays(cases, review_pages, terms)
    return (
        cases.join(proven, "id", "left")
        .groupBy(F.upper("street_name").alias("street_name"), "street_number")
        .agg(
            F.array_sort(F.collect_set("id")).alias("listings"),
            F.array_sort(F.collect_set("host_id")).alias("hosts"),
            F.max("owner_name").alias("owner_name"),
            F.coalesce(F.sum("stays"), F.lit(0)).cast("long").alias("unpermitted_stays"),
            F.min("first_stay").alias("first_stay"),
            F.max("last_stay").alias("last_stay"),
        )
    )


def rental_purchase_prices(sales: DataFrame, listed: DataFrame) -> DataFrame:
    """Per year: purchases of properties that are now short-term rentals, and all others.

    All sales of a parcel on one UTC day are one purchase at the greatest amount. It is
    ``listed`` if a sale with that amount has one of the listed addresses. Sales without a
    parcel or date, or at 0 or 1, which stand for transfers without a price, are left out.
    Columns: year, listed, purchases and their median_amount.
    """
    marks = listed.select(*ADDRESS).distinct().withColumn("listed", F.lit(True))
    priced = sales.filter("sale_amount > 1 and parcel_number is not null and sale_date is not null")
    dated = priced.join(marks, ADDRESS, "left").select(
        "parcel_number", utc_date(F.col("sale_date")).alias("day"), "sale_amount", F.coalesce("listed", F.lit(False)).alias("listed")
    )
    purchases = dated.groupBy("parcel_number", "day").agg(F.max(F.struct("sale_amount", "listed")).alias("p"))
    # Equal amounts are counted first, so that a year's amounts are few.
    amounts = purchases.groupBy(F.year("day").alias("year"), "p.listed", "p.sale_amount").agg(F.count(F.lit(1)).alias("n"))
    return amounts.groupBy("year", "listed").agg(
        F.sum("n").alias("purchases"), F.percentile("sale_amount", 0.5, F.col("n")).cast("double").alias("median_amount")
    )
