"""One entry point per named query: ``name(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the landed tables as ``<table>.parquet``.
Jobs that write (registry versions, reports, map layers, stream tables) write
into a fresh folder under the session's shared checkpoint folder and return
what they wrote, read back.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch import DEFAULT_CITY
from lodgewatch.functions.owners import normalize_owner_name
from lodgewatch.functions.text import double_text
from lodgewatch.operators import (
    addresses,
    candidates,
    clusters,
    crawl,
    enforcement,
    history,
    hosts,
    maps,
    merge,
    owners,
    portfolios,
    pyramid,
    sales,
    spatial,
    spelling,
    tiles,
    turnover,
)
from lodgewatch.operators import versions as register_versions
from lodgewatch.operators.joins import attach_key_count
from lodgewatch.plans import registry as registry_jobs
from lodgewatch.plans import reports
from lodgewatch.schemas import REGISTRY_COLUMNS
from lodgewatch.sources import geojson, pages, versions
from lodgewatch.sources import registry as reg
from lodgewatch.sources import sales as sale_source
from lodgewatch.sources.tables import landed_files, read_table, table_path
from lodgewatch.streaming.hosts import run_host_updates
from lodgewatch.streaming.progress import run_crawl_progress
from lodgewatch.streaming.refresh import run_incremental_refresh

CITY = DEFAULT_CITY
# Listings are a crowd where at least so many lie so near to one of them.
CROWD_METRES = 200.0
CROWD_LISTINGS = 5
LOG = logging.getLogger("lodgewatch")


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def _stored(spark, d):
    return registry_jobs.stored_registry(spark, d)


def _observations(spark, d):
    return crawl.crawl_observations(_t(spark, d, "search_pages"), CITY)


def _hosted(spark, d):
    return hosts.fill_hosts(_stored(spark, d), registry_jobs.registry_hosts(spark, d))


def _regions(spark, d):
    return geojson.scan_regions(_t(spark, d, "neighborhoods"))


# Crawl inputs


def tile_grid(spark: SparkSession, d: str) -> DataFrame:
    return crawl.tile_grid(_t(spark, d, "search_areas"))


def scan_search_pages(spark: SparkSession, d: str) -> DataFrame:
    return pages.scan_search_pages(_t(spark, d, "search_pages"))


def flatten_listings(spark: SparkSession, d: str) -> DataFrame:
    return pages.flatten_listings(_t(spark, d, "search_pages"))


def validate_pages(spark: SparkSession, d: str) -> DataFrame:
    """Bad pages with their reason, also written to a quarantine table."""
    bad = pages.validate_pages(_t(spark, d, "search_pages"), CITY)
    path = versions.write_version(bad, versions.fresh_dir(spark, "quarantine"))
    return spark.read.parquet(path)


def dedupe_crawl_listings(spark: SparkSession, d: str) -> DataFrame:
    return _observations(spark, d)


def crawl_frontier(spark: SparkSession, d: str) -> DataFrame:
    return crawl.crawl_frontier(tile_grid(spark, d), _t(spark, d, "search_pages"))


def crawl_coverage(spark: SparkSession, d: str) -> DataFrame:
    return crawl.crawl_coverage(tile_grid(spark, d), _t(spark, d, "search_pages"), CITY)


def late_landed_pages(spark: SparkSession, d: str) -> DataFrame:
    return crawl.late_landed_pages(_t(spark, d, "search_pages"))


def refetch_conflicts(spark: SparkSession, d: str) -> DataFrame:
    return crawl.refetch_conflicts(_t(spark, d, "search_pages"))


def approx_distinct_listings_per_crawl(spark: SparkSession, d: str) -> DataFrame:
    return crawl.approx_distinct_listings_per_crawl(_t(spark, d, "search_pages"))


def approx_distinct_listings_per_tile(spark: SparkSession, d: str) -> DataFrame:
    return crawl.approx_distinct_listings_per_tile(_t(spark, d, "search_pages"))


def adaptive_tile_subdivision(spark: SparkSession, d: str) -> DataFrame:
    rows = pages.explode_listings(pages.parse_search_pages(_t(spark, d, "search_pages")))
    return tiles.adaptive_tile_subdivision(tile_grid(spark, d), rows)


def listing_presence_history(spark: SparkSession, d: str) -> DataFrame:
    crawl_dates = _t(spark, d, "search_pages").select("crawl_id", "crawl_date").distinct()
    return history.listing_presence_history(_observations(spark, d), crawl_dates)


def listing_survival(spark: SparkSession, d: str) -> DataFrame:
    """How long new listings stay online, per rental type."""
    return turnover.listing_survival(_observations(spark, d), _stored(spark, d), _t(spark, d, "search_pages"))


def missed_listings(spark: SparkSession, d: str) -> DataFrame:
    """Estimated number of listings in each crawl and tile, those it missed included."""
    search = _t(spark, d, "search_pages")
    return turnover.missed_listings(crawl.crawl_observations(search, CITY, crawl.TILE_KEY[1:]), crawl.crawls(search))


def title_review_history(spark: SparkSession, d: str) -> DataFrame:
    return history.title_review_history(_observations(spark, d))


def reviews_last_12_months(spark: SparkSession, d: str) -> DataFrame:
    return history.reviews_last_12_months(versions.cut_lineage(_observations(spark, d)))


def review_recency(spark: SparkSession, d: str) -> DataFrame:
    dated = history.latest_reviews(spark.read.parquet(table_path(d, "review_pages")))
    return history.review_recency(versions.cut_lineage(_observations(spark, d))).join(dated, "id", "left")


def crawl_merge_summary(spark: SparkSession, d: str) -> DataFrame:
    crawl_dates = _t(spark, d, "search_pages").select("crawl_id", "crawl_date")
    return history.crawl_merge_summary(_stored(spark, d), versions.cut_lineage(_observations(spark, d)), crawl_dates)


# Detail pages and hosts


def scan_detail_pages(spark: SparkSession, d: str) -> DataFrame:
    return pages.scan_detail_pages(_t(spark, d, "detail_pages"))


def extract_hosts(spark: SparkSession, d: str) -> DataFrame:
    return registry_jobs.registry_hosts(spark, d)


def host_name_variants(spark: SparkSession, d: str) -> DataFrame:
    return hosts.host_name_variants(pages.parse_detail_pages(_t(spark, d, "detail_pages")))


def fill_hosts(spark: SparkSession, d: str) -> DataFrame:
    return _hosted(spark, d).select("id", "host_id", "host_name", "filled")


def detail_fetch_worklist(spark: SparkSession, d: str) -> DataFrame:
    return hosts.detail_fetch_worklist(_stored(spark, d))


def host_portfolio_counts(spark: SparkSession, d: str) -> DataFrame:
    hosted = _hosted(spark, d).select("id", "host_id")
    return attach_key_count(hosted, "host_id", "count_by_host_id").select("id", "host_id", "count_by_host_id")


def host_portfolios(spark: SparkSession, d: str) -> DataFrame:
    flagged = addresses.flag_approved(_hosted(spark, d), _t(spark, d, "permits"))
    return portfolios.host_portfolios(flagged)


# Registry


def scan_registry(spark: SparkSession, d: str) -> DataFrame:
    """The typed registry; ids stored more than once are reported in the log."""
    duplicates = reg.duplicate_registry_ids(_t(spark, d, "registry")).agg(
        F.count(F.lit(1)).alias("ids"), F.sum("rows").alias("rows")
    ).first()
    if duplicates["ids"]:
        LOG.warning("registry stores %d ids more than once (%d rows)", duplicates["ids"], duplicates["rows"])
    return _stored(spark, d)


def registry_quality_report(spark: SparkSession, d: str) -> DataFrame:
    return reg.registry_quality_report(_t(spark, d, "registry"))


def merge_snapshot(spark: SparkSession, d: str) -> DataFrame:
    search = _t(spark, d, "search_pages")
    chosen, as_of = merge.resolve_crawl(search)
    observed = crawl.crawl_observations(search.filter(F.col("crawl_id") == F.lit(chosen)), CITY)
    return merge.merge_snapshot(_stored(spark, d), observed, as_of)


def _refreshed(spark: SparkSession, d: str) -> DataFrame:
    root = versions.fresh_dir(spark, "registry")
    path = registry_jobs.run_refresh(spark, d, root, city=CITY, seed_table=registry_jobs.seed_table(d))
    return reg.scan_registry(reg.read_registry_csv(spark, path))


def refresh_registry(spark: SparkSession, d: str) -> DataFrame:
    return _refreshed(spark, d)


def rebuild_registry(spark: SparkSession, d: str) -> DataFrame:
    root = versions.fresh_dir(spark, "registry")
    path = registry_jobs.run_rebuild(spark, d, root, city=CITY, seed_table=registry_jobs.seed_table(d))
    return reg.scan_registry(reg.read_registry_csv(spark, path))


def refresh_cities(spark: SparkSession, d: str) -> DataFrame:
    """The refreshed registries of all searched cities, with their city."""
    written = registry_jobs.run_refresh_cities(
        spark, d, versions.fresh_dir(spark, "city-registries"), CITY, registry_jobs.seed_table(d)
    )
    rows = [
        reg.scan_registry(reg.read_registry_csv(spark, path)).select(F.lit(city).alias("city"), *REGISTRY_COLUMNS)
        for city, path in written.items()
    ]
    nothing = reg.scan_registry(reg.empty_registry(spark)).select(F.lit("").alias("city"), *REGISTRY_COLUMNS)
    return reduce(DataFrame.unionByName, rows or [nothing])


def relisted_properties(spark: SparkSession, d: str) -> DataFrame:
    sightings = _observations(spark, d).groupBy("id").agg(F.min("crawl_date").alias("first_seen"))
    return history.relisted_properties(rebuild_registry(spark, d), _stored(spark, d).select("id"), sightings)


def incremental_refresh(spark: SparkSession, d: str) -> DataFrame:
    work = versions.fresh_dir(spark, "incremental_refresh")
    landing, glob = landed_files(spark, d, "search_pages")
    path = run_incremental_refresh(
        spark, d, landing, work, city=CITY, seed_table=registry_jobs.seed_table(d), file_glob=glob
    )
    return reg.scan_registry(reg.read_registry_csv(spark, path))


def export_registry_csv(spark: SparkSession, d: str) -> DataFrame:
    return registry_jobs.export_registry(spark, _stored(spark, d), versions.fresh_dir(spark, "registry_csv"))


def active_listings(spark: SparkSession, d: str) -> DataFrame:
    _, as_of = merge.resolve_crawl(_t(spark, d, "search_pages"))
    day = F.lit(as_of).cast("date")
    return _refreshed(spark, d).select(
        "id",
        "last_seen",
        F.coalesce(F.col("last_seen") == day, F.lit(False)).alias("active"),
        F.datediff(day, F.col("last_seen")).alias("days_since_seen"),
    )


def registry_changes(spark: SparkSession, d: str) -> DataFrame:
    before = _stored(spark, d)
    after = _refreshed(spark, d)

    def text(prefix: str):
        out = []
        for c in REGISTRY_COLUMNS[1:]:
            col = F.col(f"{prefix}{c}")
            if c in ("lat", "lon"):
                col = double_text(col)
            elif c == "approved":
                col = F.when(col, F.lit("true")).when(~col, F.lit("false"))
            elif c == "last_seen":
                col = F.date_format(col, "yyyy-MM-dd")
            else:
                col = col.cast("string")
            out.append(col)
        return out

    b = before.select("id", *[F.col(c).alias(f"b_{c}") for c in REGISTRY_COLUMNS[1:]], F.lit(True).alias("_b"))
    a = after.select("id", *[F.col(c).alias(f"a_{c}") for c in REGISTRY_COLUMNS[1:]])
    joined = a.join(b, "id", "left")
    olds, news = text("b_"), text("a_")
    cells = [
        F.struct(F.lit(c).alias("column"), o.alias("old_value"), n.alias("new_value"))
        for c, o, n in zip(REGISTRY_COLUMNS[1:], olds, news)
    ]
    inserted = F.when(
        F.col("_b").isNull(),
        F.array(F.struct(F.lit("id").alias("column"), F.lit(None).cast("string").alias("old_value"), F.col("id").alias("new_value"))),
    ).otherwise(F.array().cast("array<struct<column:string,old_value:string,new_value:string>>"))
    exploded = joined.select("id", F.explode(F.concat(inserted, F.array(*cells))).alias("c"))
    return exploded.filter(~F.col("c.old_value").eqNullSafe(F.col("c.new_value"))).select(
        "id", "c.column", "c.old_value", "c.new_value"
    )


def coordinate_corrections(spark: SparkSession, d: str) -> DataFrame:
    stored = _stored(spark, d).filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    latest = (
        _observations(spark, d)
        .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("id")
        .agg(F.max(F.struct("crawl_date", "crawl_id", "lat", "lon")).alias("_c"))
    )
    joined = stored.join(latest, "id")
    dlat = F.abs(F.col("lat") - F.col("_c.lat"))
    dlon = F.abs(F.col("lon") - F.col("_c.lon"))
    return joined.filter((F.col("lat") != F.col("_c.lat")) | (F.col("lon") != F.col("_c.lon"))).select(
        "id",
        F.col("lat").alias("stored_lat"),
        F.col("lon").alias("stored_lon"),
        F.col("_c.lat").alias("crawled_lat"),
        F.col("_c.lon").alias("crawled_lon"),
        F.greatest(dlat, dlon).alias("shift_deg"),
        F.col("street_number").isNotNull().alias("has_address"),
    )


def status_history(spark: SparkSession, d: str) -> DataFrame:
    """Periods in which each listing was green, red or gray across registry versions."""
    return register_versions.status_history(_t(spark, d, "registry_versions"))


def registry_blame(spark: SparkSession, d: str) -> DataFrame:
    """Since when each value of the newest registry version has stood there."""
    return register_versions.registry_blame(_t(spark, d, "registry_versions"))


# Addresses, permits and owners


def unpermitted_sightings(spark: SparkSession, d: str) -> DataFrame:
    """How often each listing was advertised while no permit was valid at its address."""
    return addresses.unpermitted_sightings(_stored(spark, d), _observations(spark, d), _t(spark, d, "permit_terms"))


def flag_approved(spark: SparkSession, d: str) -> DataFrame:
    flagged = addresses.flag_approved(_stored(spark, d), _t(spark, d, "permits"))
    return flagged.select("id", "street_number", "street_name", "approved")


def flag_approved_normalized(spark: SparkSession, d: str) -> DataFrame:
    flagged = addresses.flag_approved(_stored(spark, d), _t(spark, d, "permits"), normalize=True)
    return flagged.select("id", "street_number", "street_name", "approved")


def duplicate_permits(spark: SparkSession, d: str) -> DataFrame:
    return addresses.duplicate_permits(_t(spark, d, "permits"))


def address_candidates(spark: SparkSession, d: str) -> DataFrame:
    """Streets where listings of unknown address may be, nearest first."""
    return candidates.address_candidates(_stored(spark, d), _t(spark, d, "permits"), _t(spark, d, "streets"))


def address_candidate_accuracy(spark: SparkSession, d: str) -> DataFrame:
    """How often the suggested streets of past registry versions were right."""
    past = reg.scan_registry(_t(spark, d, "registry_versions"), ["version_date"])
    return candidates.candidate_accuracy(past, _t(spark, d, "permits"), _t(spark, d, "streets"))


def misspelt_addresses(spark: SparkSession, d: str) -> DataFrame:
    """City addresses meant by typed ones that don't exist, and whether those have a permit."""
    permits = _t(spark, d, "permits")
    typed = [_t(spark, d, "registry_versions"), permits, _t(spark, d, "permit_terms")]
    return spelling.misspelt_addresses(typed, _t(spark, d, "parcels"), permits)


def permit_coverage(spark: SparkSession, d: str) -> DataFrame:
    return addresses.permit_coverage(_t(spark, d, "permits"), _stored(spark, d))


def normalize_owner_names(spark: SparkSession, d: str) -> DataFrame:
    return _t(spark, d, "parcels").select(
        "parcel_id", F.col("owner_name").alias("owner_raw"), normalize_owner_name(F.col("owner_name")).alias("owner_name")
    )


def attach_owner(spark: SparkSession, d: str) -> DataFrame:
    return addresses.attach_owner(_stored(spark, d), _t(spark, d, "parcels")).select("id", "parcel_id", "owner_name")


def attach_owner_all(spark: SparkSession, d: str) -> DataFrame:
    owned = addresses.attach_owner(_stored(spark, d), _t(spark, d, "parcels"), on_multiple="all")
    return owned.select("id", "parcel_id", "owner_name")


def owner_portfolio_counts(spark: SparkSession, d: str) -> DataFrame:
    # Stored once: the count reads the rows twice, and the optimizer would
    # otherwise carry the whole owner-name rewrite through both joins.
    owned = versions.cut_lineage(attach_owner(spark, d).select("id", "owner_name"))
    counted = attach_key_count(owned, "owner_name", "count_by_owner_name", blank_counts=False)
    return counted.select("id", "owner_name", "count_by_owner_name")


def owner_portfolios(spark: SparkSession, d: str) -> DataFrame:
    cleaned = addresses.whole_parcels(_t(spark, d, "parcels")).select(
        normalize_owner_name(F.col("owner_name")).alias("owner_name")
    )
    return portfolios.owner_portfolios(attach_owner(spark, d), cleaned)


def owner_identities(spark: SparkSession, d: str) -> DataFrame:
    """The owner behind each parcel where one owner's name is spelt in several ways."""
    return owners.owner_identities(_t(spark, d, "parcels"))


def address_mismatch_report(spark: SparkSession, d: str) -> DataFrame:
    return addresses.address_mismatch_report(_stored(spark, d), _t(spark, d, "parcels"), _t(spark, d, "permits"))


def distinct_listed_addresses(spark: SparkSession, d: str) -> DataFrame:
    return addresses.distinct_listed_addresses(_stored(spark, d))


def multi_listing_addresses(spark: SparkSession, d: str) -> DataFrame:
    return addresses.multi_listing_addresses(_stored(spark, d))


def portfolio_components(spark: SparkSession, d: str) -> DataFrame:
    hosted = _hosted(spark, d)
    owned = addresses.attach_owner(hosted, _t(spark, d, "parcels"))
    return portfolios.portfolio_components(owned.select("id", "host_id", "owner_name"))


# Compliance and the map


def compliance_status(spark: SparkSession, d: str) -> DataFrame:
    flagged = addresses.flag_approved(_stored(spark, d), _t(spark, d, "permits"))
    return maps.compliance_status(flagged).select(
        "id", F.col("type").alias("rental_type"), "street_number", "street_name", "approved", "status"
    )


def _classified(spark, d):
    return maps.compliance_status(addresses.flag_approved(_stored(spark, d), _t(spark, d, "permits")))


def unpermitted_listings(spark: SparkSession, d: str) -> DataFrame:
    hosted = _hosted(spark, d).drop("count_by_host_id")
    counted = attach_key_count(hosted, "host_id", "count_by_host_id")
    flagged = maps.compliance_status(addresses.flag_approved(counted, _t(spark, d, "permits")))
    owned = addresses.attach_owner(flagged.filter(F.col("status") == "red"), _t(spark, d, "parcels"))
    return owned.select("id", "street_number", "street_name", "host_id", "host_name", "owner_name", "count_by_host_id")


def host_compliance(spark: SparkSession, d: str) -> DataFrame:
    """Per host: listings by compliance class, hosts filled from detail pages."""
    hosted = hosts.fill_hosts(_stored(spark, d), registry_jobs.registry_hosts(spark, d))
    return maps.host_compliance(maps.compliance_status(addresses.flag_approved(hosted, _t(spark, d, "permits"))))


def registry_report(spark: SparkSession, d: str) -> DataFrame:
    """Summary of the registry refreshed from the latest crawl."""
    _, as_of = merge.resolve_crawl(_t(spark, d, "search_pages"))
    return reports.registry_report(_refreshed(spark, d), as_of)


def map_markers(spark: SparkSession, d: str) -> DataFrame:
    return maps.map_markers(_classified(spark, d), CITY)


def unpermitted_clusters(spark: SparkSession, d: str) -> DataFrame:
    """Spots where listings without a permit crowd together."""
    return clusters.density_clusters(_classified(spark, d).filter("status = 'red'"), CROWD_METRES, CROWD_LISTINGS)


def marker_pyramid(spark: SparkSession, d: str) -> DataFrame:
    """The map's markers grouped by map tile at every zoom level."""
    return pyramid.marker_pyramid(_classified(spark, d))


def map_layer(spark: SparkSession, d: str) -> DataFrame:
    features, _ = reports.run_map_layer(_classified(spark, d), _t(spark, d, "streets"), versions.fresh_dir(spark, "map"))
    return features


# Neighbourhoods and sales


def scan_regions(spark: SparkSession, d: str) -> DataFrame:
    return _regions(spark, d)


def scan_streets(spark: SparkSession, d: str) -> DataFrame:
    return geojson.scan_streets(_t(spark, d, "streets"))


def listing_neighborhoods(spark: SparkSession, d: str) -> DataFrame:
    points = _stored(spark, d).select("id", "lat", "lon")
    return spatial.spatial_join(points, _regions(spark, d), ["neighborhood_id", "name"]).select(
        "id", "neighborhood_id", "name"
    )


def listings_per_region(spark: SparkSession, d: str) -> DataFrame:
    listed = addresses.distinct_listed_addresses(_stored(spark, d))
    return spatial.count_in_regions(listed, _regions(spark, d), "neighborhood_id", "name", "listed_addresses")


def neighborhood_compliance(spark: SparkSession, d: str) -> DataFrame:
    statuses = _classified(spark, d).select("id", "lat", "lon", "status")
    matched = spatial.spatial_join(statuses, _regions(spark, d), ["neighborhood_id"])
    counts = matched.groupBy("neighborhood_id", "status").agg(F.count(F.lit(1)).alias("listings"))
    grid = _regions(spark, d).select(
        "neighborhood_id", "name", F.explode(F.array(F.lit("green"), F.lit("red"), F.lit("gray"))).alias("status")
    )
    return grid.join(counts, ["neighborhood_id", "status"], "left").select(
        "neighborhood_id", "name", "status", F.coalesce("listings", F.lit(0)).cast("long").alias("listings")
    )


def _zones(spark, d):
    areas = spark.read.parquet(table_path(d, "zoning_areas"))
    return geojson.scan_regions(areas, "zone_id").join(areas.select("zone_id", "registration_required"), "zone_id")


def zoning_requirement_lookup(spark: SparkSession, d: str) -> DataFrame:
    from lodgewatch.operators.zoning import zoning_requirement

    return zoning_requirement(_classified(spark, d), _zones(spark, d))


def enforcement_cases(spark: SparkSession, d: str) -> DataFrame:
    """Properties let without the permit that their zoning area asks for, with proven stays."""
    reviews = spark.read.parquet(table_path(d, "review_pages"))
    unpermitted = versions.cut_lineage(unpermitted_listings(spark, d))
    return enforcement.enforcement_cases(
        unpermitted, _stored(spark, d), _zones(spark, d), reviews, _t(spark, d, "permit_terms")
    )


def typed_sales(spark: SparkSession, d: str) -> DataFrame:
    """Sales with parsed dates; missing and unparsable dates are reported in the log."""
    raw = _t(spark, d, "parcel_sales")
    counts = sale_source.unparsable_sale_dates(raw).first()
    LOG.info("sales: %d rows, %d without a date, %d with an unparsable date", counts["sales"], counts["missing"] or 0, counts["unparsable"] or 0)
    return sale_source.typed_sales(raw)


def _typed_sales(spark, d):
    return sale_source.typed_sales(_t(spark, d, "parcel_sales"))


def latest_sale_per_parcel(spark: SparkSession, d: str) -> DataFrame:
    return sales.latest_sale_per_parcel(_typed_sales(spark, d))


def recent_latest_sales(spark: SparkSession, d: str) -> DataFrame:
    return sales.recent_latest_sales(_typed_sales(spark, d))


def listed_address_sales(spark: SparkSession, d: str) -> DataFrame:
    return sales.listed_address_sales(distinct_listed_addresses(spark, d), recent_latest_sales(spark, d))


def rental_purchase_prices(spark: SparkSession, d: str) -> DataFrame:
    """Yearly number and median price of purchases of today's short-term rentals and of all others."""
    since = F.col("sale_date") >= sales.cutoff_literal(sales.DEFAULT_CUTOFF)
    return enforcement.rental_purchase_prices(_typed_sales(spark, d).filter(since), distinct_listed_addresses(spark, d))


def region_sales(spark: SparkSession, d: str) -> DataFrame:
    report, _ = reports.run_region_sales(spark, d, versions.fresh_dir(spark, "region_sales"))
    return report


def region_sales_counts(spark: SparkSession, d: str) -> DataFrame:
    listed = listings_per_region(spark, d)
    report = reports.region_sales(_stored(spark, d), _t(spark, d, "parcel_sales"), _regions(spark, d))
    sold = report.groupBy("neighborhood_id").agg(
        F.count(F.lit(1)).alias("recent_sales"),
        F.count(F.when(F.col("sale_amount") == 0, F.lit(1))).alias("zero_amount_sales"),
        F.count_distinct("street_name", "street_number").alias("listed_sold_addresses"),
    )
    zero = F.lit(0).cast("long")
    return listed.join(sold, "neighborhood_id", "left").select(
        "neighborhood_id",
        "name",
        "listed_addresses",
        F.coalesce("recent_sales", zero).alias("recent_sales"),
        F.coalesce("zero_amount_sales", zero).alias("zero_amount_sales"),
        F.coalesce("listed_sold_addresses", zero).alias("listed_sold_addresses"),
    )


def sales_turned_rentals(spark: SparkSession, d: str) -> DataFrame:
    """Sales since 2000 after which the property became a short-term rental."""
    return register_versions.sales_turned_rentals(
        _t(spark, d, "registry_versions"), _typed_sales(spark, d), _regions(spark, d)
    )


# Streams


def stream_host_updates(spark: SparkSession, d: str) -> DataFrame:
    work = versions.fresh_dir(spark, "stream_host_updates")
    landing, glob = landed_files(spark, d, "detail_pages")
    return run_host_updates(spark, landing, f"{work}/table", f"{work}/checkpoint", file_glob=glob)


def stream_crawl_progress(spark: SparkSession, d: str) -> DataFrame:
    work = versions.fresh_dir(spark, "stream_crawl_progress")
    landing, glob = landed_files(spark, d, "search_pages")
    progress = run_crawl_progress(spark, landing, f"{work}/table", f"{work}/checkpoint", file_glob=glob)
    grid = tile_grid(spark, d).select("area_id", "tile_id")
    return progress.join(grid, ["area_id", "tile_id"], "left_semi").select(*progress.columns)
