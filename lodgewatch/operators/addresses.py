"""Address matching between registry listings, permits and assessor parcels.

Addresses are matched as text. The default is the exact comparison the
project has always used, where case and spaces count; the normalized variants
trim outer spaces and ignore case on both sides, to find listings that miss a
permit or a parcel only because of typing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgewatch.functions.owners import normalize_owner_name
from lodgewatch.functions.text import blank_to_null, norm_address_part
from lodgewatch.operators.joins import left_join_present
from lodgewatch.sources.versions import cut_lineage

ADDRESS = ["street_number", "street_name"]


def _keys(number: Column, name: Column, normalize: bool) -> tuple[Column, Column]:
    if normalize:
        return blank_to_null(norm_address_part(number)), blank_to_null(norm_address_part(name))
    return blank_to_null(number), blank_to_null(name)


def permit_keys(permits: DataFrame, normalize: bool = False) -> DataFrame:
    """Distinct permit addresses as join keys ``_k_number``, ``_k_name``; blanks dropped."""
    n, s = _keys(F.col("street_number"), F.col("street_name"), normalize)
    return (
        permits.select(n.alias("_k_number"), s.alias("_k_name"))
        .filter(F.col("_k_number").isNotNull() & F.col("_k_name").isNotNull())
        .distinct()
    )


def flag_approved(registry: DataFrame, permits: DataFrame, normalize: bool = False) -> DataFrame:
    """Add ``approved``: whether the listing's address is on the permit list.

    A listing with a blank number or name is never approved. Repeated permits
    give one row per listing. Any stored ``approved`` value is replaced.
    """
    n, s = _keys(F.col("street_number"), F.col("street_name"), normalize)
    keyed = registry.drop("approved").withColumn("_k_number", n).withColumn("_k_name", s)
    marks = permit_keys(permits, normalize).withColumn("_permit", F.lit(True))
    joined = left_join_present(keyed, marks, ["_k_number", "_k_name"])
    return joined.withColumn("approved", F.coalesce(F.col("_permit"), F.lit(False))).drop(
        "_k_number", "_k_name", "_permit"
    )


def whole_parcels(parcels: DataFrame) -> DataFrame:
    """Parcels that are not condominium units (their unit is null)."""
    return parcels.filter(F.col("unit").isNull())


def _listing_parcel_keys(registry: DataFrame, normalize: bool) -> DataFrame:
    if normalize:
        n, s = _keys(F.col("street_number"), F.col("street_name"), True)
    else:
        n, s = F.col("street_number"), F.upper(F.col("street_name"))
    return registry.withColumn("_k_number", n).withColumn("_k_name", s)


def _parcel_keys(parcels: DataFrame, normalize: bool) -> DataFrame:
    if normalize:
        n, s = _keys(F.col("street_number"), F.col("street_name"), True)
    else:
        n, s = F.col("street_number"), F.col("street_name")
    return whole_parcels(parcels).select(
        n.alias("_k_number"), s.alias("_k_name"), "parcel_id", F.col("owner_name").alias("_owner_raw")
    )


def attach_owner(registry: DataFrame, parcels: DataFrame, on_multiple: str = "first", normalize: bool = False) -> DataFrame:
    """Add ``parcel_id`` and the cleaned ``owner_name`` of the whole parcel at each address.

    The listing's street name is upper-cased to meet the assessor's spelling;
    the parcel side is used as given. With several whole parcels at one
    address, ``on_multiple="first"`` keeps the smallest parcel id and
    ``"all"`` keeps one row per parcel. The stored owner name is replaced.
    """
    keyed = _listing_parcel_keys(registry.drop("owner_name", "parcel_id"), normalize)
    parcel_rows = _parcel_keys(parcels, normalize)
    if on_multiple == "first":
        parcel_rows = (
            parcel_rows.filter(F.col("_k_number").isNotNull() & F.col("_k_name").isNotNull())
            .groupBy("_k_number", "_k_name")
            .agg(F.min(F.struct("parcel_id", "_owner_raw")).alias("_p"))
            .select("_k_number", "_k_name", "_p.parcel_id", "_p._owner_raw")
        )
    elif on_multiple != "all":
        raise ValueError("on_multiple must be 'first' or 'all'")
    owners = parcel_rows.withColumn("owner_name", normalize_owner_name(F.col("_owner_raw"))).drop("_owner_raw")
    joined = left_join_present(keyed, owners, ["_k_number", "_k_name"])
    return joined.drop("_k_number", "_k_name")


def distinct_listed_addresses(registry: DataFrame) -> DataFrame:
    """One surviving listing per known street address, with its coordinates.

    The street name is upper-cased without trimming. The listing with the
    smallest id compared as text survives, as the first row of a file sorted
    by id would.
    """
    known = registry.filter(
        F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
        & F.col("street_number").isNotNull()
        & F.col("street_name").isNotNull()
    ).select(F.upper("street_name").alias("street_name"), "street_number", "id", "lat", "lon")
    best = known.groupBy("street_name", "street_number").agg(F.min(F.struct("id", "lat", "lon")).alias("_w"))
    return best.select("street_name", "street_number", "_w.id", "_w.lat", "_w.lon")


def duplicate_permits(permits: DataFrame) -> DataFrame:
    """Permit addresses listed more than once after trimming and ignoring case."""
    normed = permits.select(
        norm_address_part(F.col("street_number")).alias("norm_street_number"),
        norm_address_part(F.coalesce(F.col("street_name"), F.lit(""))).alias("norm_street_name"),
        F.struct("street_number", "street_name").alias("_exact"),
    )
    return (
        normed.groupBy("norm_street_number", "norm_street_name")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_exact").alias("spellings"))
        .filter(F.col("rows") >= 2)
    )


def permit_coverage(permits: DataFrame, registry: DataFrame) -> DataFrame:
    """Per distinct exact permit address: registry listings matching it exactly
    and after normalizing both sides. Zero marks a permit with no known listing."""
    addresses = permits.select("street_number", "street_name").distinct()
    listings = registry.select("id", "street_number", "street_name")

    def counts(normalize: bool, out: str) -> DataFrame:
        n, s = _keys(F.col("street_number"), F.col("street_name"), normalize)
        return (
            listings.select(n.alias("_k_number"), s.alias("_k_name"))
            .filter(F.col("_k_number").isNotNull() & F.col("_k_name").isNotNull())
            .groupBy("_k_number", "_k_name")
            .agg(F.count(F.lit(1)).alias(out))
        )

    result = addresses
    for normalize, out in ((False, "listings_exact"), (True, "listings_normalized")):
        n, s = _keys(F.col("street_number"), F.col("street_name"), normalize)
        keyed = result.withColumn("_k_number", n).withColumn("_k_name", s)
        result = left_join_present(keyed, counts(normalize, out), ["_k_number", "_k_name"]).drop(
            "_k_number", "_k_name"
        )
    return result.select(
        "street_number",
        "street_name",
        F.coalesce("listings_exact", F.lit(0)).cast("long").alias("listings_exact"),
        F.coalesce("listings_normalized", F.lit(0)).cast("long").alias("listings_normalized"),
    )


def unpermitted_sightings(registry: DataFrame, observations: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each listing with a known address was seen in a crawl, and how
    often on a day when no permit was valid there.

    A permit is valid from its first to its last day, without end if the last is
    null, never if the first is. Addresses are matched as exact text.
    """
    known = registry.select("id", *ADDRESS).dropna(subset=ADDRESS)
    # Stored, since the days to look up and the counts both need them.
    seen = cut_lineage(observations.select("id", "crawl_date").join(known, "id"))
    in_force = F.col("crawl_date").between(F.col("valid_from"), F.coalesce("valid_to", "crawl_date"))
    permitted = (
        seen.select(*ADDRESS, "crawl_date").distinct()
        .join(terms.select(*ADDRESS, "valid_from", "valid_to").distinct(), ADDRESS)
        .filter(in_force)
        .select(*ADDRESS, "crawl_date", F.lit(True).alias("_permitted"))
        .distinct()
    )
    missed = F.when(F.col("_permitted").isNull(), F.col("crawl_date"))
    return seen.join(permitted, [*ADDRESS, "crawl_date"], "left").groupBy("id", *ADDRESS).agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count(missed).alias("unpermitted"),
        F.min(missed).alias("first_unpermitted"),
        F.max(missed).alias("last_unpermitted"),
    )


def multi_listing_addresses(registry: DataFrame) -> DataFrame:
    """Street addresses held by two or more listings, with their hosts and ids."""
    known = registry.filter(F.col("street_number").isNotNull() & F.col("street_name").isNotNull())
    return (
        known.groupBy(F.upper("street_name").alias("street_name"), "street_number")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct("host_id").alias("hosts"),
            F.array_sort(F.collect_list("id")).alias("ids"),
        )
        .filter(F.col("listings") >= 2)
    )


def address_mismatch_report(registry: DataFrame, parcels: DataFrame, permits: DataFrame) -> DataFrame:
    """Listings that miss a parcel or a permit only because of case or outer spaces."""
    listings = registry.filter(F.col("street_number").isNotNull() & F.col("street_name").isNotNull()).select(
        "id", "street_number", "street_name"
    )

    def parcel_flag(df: DataFrame, normalize: bool, out: str) -> DataFrame:
        keyed = _listing_parcel_keys(df, normalize)
        marks = (
            _parcel_keys(parcels, normalize)
            .select("_k_number", "_k_name")
            .filter(F.col("_k_number").isNotNull() & F.col("_k_name").isNotNull())
            .distinct()
            .withColumn(out, F.lit(True))
        )
        joined = left_join_present(keyed, marks, ["_k_number", "_k_name"])
        return joined.withColumn(out, F.coalesce(out, F.lit(False))).drop("_k_number", "_k_name")

    def permit_flag(df: DataFrame, normalize: bool, out: str) -> DataFrame:
        return flag_approved(df, permits, normalize).withColumnRenamed("approved", out)

    flagged = parcel_flag(listings, False, "parcel_exact")
    flagged = parcel_flag(flagged, True, "parcel_norm")
    flagged = permit_flag(flagged, False, "permit_exact")
    flagged = permit_flag(flagged, True, "permit_norm")
    return flagged.filter(
        (F.col("parcel_norm") & ~F.col("parcel_exact")) | (F.col("permit_norm") & ~F.col("permit_exact"))
    ).select("id", "street_number", "street_name", "parcel_exact", "parcel_norm", "permit_exact", "permit_norm")
