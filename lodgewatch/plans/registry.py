"""Registry jobs: refresh from one crawl, rebuild from every crawl, export.

A refresh merges one crawl into the stored registry, fills hosts from detail
pages, recomputes the permit flag, the owner and both portfolio counts, and
writes the result as a new version directory. Pages that fail validation are
written to a quarantine table with their reason instead of aborting the run.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch import DEFAULT_CITY
from lodgewatch.functions.text import blank_to_null
from lodgewatch.operators import addresses, crawl, hosts, merge
from lodgewatch.operators.joins import attach_key_count
from lodgewatch.operators.ordering import with_position
from lodgewatch.schemas import REGISTRY_COLUMNS, REGISTRY_TYPED
from lodgewatch.sources import pages as landed
from lodgewatch.sources import registry as reg
from lodgewatch.sources import versions
from lodgewatch.sources.tables import read_table, read_table_if_any, table_path

TEXT_COLUMNS = [f.name for f in REGISTRY_TYPED.fields if f.dataType.simpleString() == "string"]


def stored_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored registry of a tables folder, typed and one row per id."""
    return reg.scan_registry(read_table(spark, tables_dir, "registry"))


def registry_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hosts.extract_hosts(landed.parse_detail_pages(read_table(spark, tables_dir, "detail_pages")))


def enrich_registry(
    merged: DataFrame, host_table: DataFrame, permits: DataFrame | None, parcels: DataFrame
) -> DataFrame:
    """Derived registry columns: hosts filled where blank, the permit flag, the
    owner of the whole parcel, and the host and owner portfolio counts over the
    result. Blank text becomes null. Without a permit list it isn't known which
    listings are approved, so the flag is null."""
    cleaned = merged.select(
        *[blank_to_null(F.col(c)).alias(c) if c in TEXT_COLUMNS else F.col(c) for c in REGISTRY_COLUMNS]
    )
    filled = hosts.fill_hosts(cleaned, host_table).drop("filled")
    filled = filled.withColumns({"host_id": blank_to_null(F.col("host_id")), "host_name": blank_to_null(F.col("host_name"))})
    if permits is None:
        flagged = filled.withColumn("approved", F.lit(None).cast("boolean"))
    else:
        flagged = addresses.flag_approved(filled, permits)
    owned = addresses.attach_owner(flagged, parcels).drop("parcel_id")
    owned = owned.withColumn("owner_name", blank_to_null(F.col("owner_name")))
    # Each count reads the rows twice (to count, then to join back), so they
    # are stored once here rather than recomputed from the landed tables.
    owned = versions.cut_lineage(owned)
    counted = attach_key_count(owned.drop("count_by_host_id"), "host_id", "count_by_host_id")
    counted = attach_key_count(counted.drop("count_by_owner_name"), "owner_name", "count_by_owner_name")
    return counted.select(*[F.col(c).cast(REGISTRY_TYPED[c].dataType).alias(c) for c in REGISTRY_COLUMNS])


def refresh_registry_frame(
    spark: SparkSession,
    tables_dir: str,
    stored: DataFrame,
    crawl_id: int | None = None,
    city: str = DEFAULT_CITY,
    as_of=None,
    parsed: DataFrame | None = None,
    records_dir: str | None = None,
    use_permits: bool = True,
) -> DataFrame:
    """The next registry from ``stored`` (typed) and one crawl, as a DataFrame.

    Without ``crawl_id`` the latest crawl is used; ``as_of`` (the crawl's
    date) may be passed when the caller has already looked it up, and
    ``parsed`` the crawl's pages already parsed by ``parse_search_pages``.
    Permits and parcels are read from ``records_dir`` where they don't lie
    beside the pages; ``use_permits`` is false for a city that the permit list
    doesn't cover."""
    pages = read_table(spark, tables_dir, "search_pages")
    if crawl_id is None or as_of is None:
        chosen, as_of = merge.resolve_crawl(pages, crawl_id)
    else:
        chosen = crawl_id
    if parsed is None:
        parsed = landed.parse_search_pages(pages.filter(F.col("crawl_id") == F.lit(chosen)), city)
    observed = crawl.dedupe_crawl_listings(landed.explode_listings(parsed), city)
    merged = merge.merge_snapshot(stored, observed, as_of).drop("change")
    records = records_dir or tables_dir
    return enrich_registry(
        merged,
        registry_hosts(spark, tables_dir),
        read_table_if_any(spark, records, "permits") if use_permits else None,
        read_table(spark, records, "parcels"),
    )


def rebuild_registry_frame(
    spark: SparkSession,
    tables_dir: str,
    stored: DataFrame,
    city: str = DEFAULT_CITY,
    parsed: DataFrame | None = None,
) -> DataFrame:
    """The registry after every landed crawl at once, as a DataFrame.

    ``parsed`` is the output of ``parse_search_pages`` when the caller has
    already parsed the landed pages."""
    if parsed is None:
        parsed = landed.parse_search_pages(read_table(spark, tables_dir, "search_pages"), city)
    rows = landed.explode_listings(parsed)
    valid = rows.filter(F.col("reason").isNull() & (F.col("city") == F.lit(city)))
    merged = merge.apply_accumulated(stored, merge.accumulate_observations(valid))
    return enrich_registry(
        merged,
        registry_hosts(spark, tables_dir),
        read_table_if_any(spark, tables_dir, "permits"),
        read_table(spark, tables_dir, "parcels"),
    )


def load_stored(spark: SparkSession, registry_root: str, seed_table: str | None = None) -> DataFrame:
    """The registry to start from: the newest complete version under
    ``registry_root``, else the seed table (a Parquet text table), else empty."""
    latest = reg.read_latest_registry(spark, registry_root)
    if latest is None and seed_table is not None:
        latest = spark.read.schema(reg.REGISTRY_TEXT).parquet(seed_table)
    if latest is None:
        latest = reg.empty_registry(spark)
    return reg.scan_registry(latest)


def quarantine_pages(pages: DataFrame, root: str, city: str = DEFAULT_CITY, name: str | None = None) -> str:
    """Write the pages that fail validation, with their reason, as a new version."""
    bad = landed.validate_pages(pages, city)
    return versions.write_version(bad, root, name=name)


def _write_quarantine(parsed: DataFrame, root: str) -> str:
    """Write the invalid pages of already parsed pages, with their reason, as a new version."""
    bad = parsed.filter(F.col("reason").isNotNull()).select("page_id", "crawl_id", "reason").dropDuplicates(["page_id"])
    return versions.write_version(bad, root)


def _check_strict(spark: SparkSession, quarantine_path: str, strict: bool) -> None:
    """With ``strict``, stop the run when any landed page was quarantined."""
    if strict:
        bad = spark.read.parquet(quarantine_path).count()
        if bad:
            raise ValueError(f"{bad} landed pages failed validation; see {quarantine_path}")


def run_refresh(
    spark: SparkSession,
    tables_dir: str,
    registry_root: str,
    crawl_id: int | None = None,
    city: str = DEFAULT_CITY,
    seed_table: str | None = None,
    quarantine_root: str | None = None,
    strict: bool = False,
    records_dir: str | None = None,
    use_permits: bool = True,
) -> str:
    """Refresh the registry stored under ``registry_root`` from one crawl.

    Reads the newest complete registry version (or the seed), quarantines the
    crawl's invalid pages (with ``strict``, fails instead of going on without
    them), and writes the next registry as a new version directory, sorted by
    id; the version read is never touched. Returns the new version's path.
    ``records_dir`` and ``use_permits`` are as in ``refresh_registry_frame``.
    """
    stored = load_stored(spark, registry_root, seed_table)
    pages = read_table(spark, tables_dir, "search_pages")
    chosen, as_of = merge.resolve_crawl(pages, crawl_id)
    # The crawl's pages are parsed once, for the quarantine table and the merge.
    parsed = versions.cut_lineage(
        landed.parse_search_pages(pages.filter(F.col("crawl_id") == F.lit(chosen)), city)
    )
    quarantined = _write_quarantine(parsed, quarantine_root or f"{registry_root.rstrip('/')}_quarantine")
    _check_strict(spark, quarantined, strict)
    refreshed = refresh_registry_frame(
        spark, tables_dir, stored, chosen, city, as_of, parsed, records_dir, use_permits
    )
    return reg.write_registry_csv(refreshed, registry_root)


def run_refresh_cities(
    spark: SparkSession, tables_dir: str, root: str, home_city: str = DEFAULT_CITY, seed_table: str | None = None
) -> dict[str, str]:
    """Refresh one registry per searched city; returns each city's new version.

    The seed and the permit list belong to ``home_city``. Other cities start
    empty and have no known approvals. Versions lie under ``registry/city=...``
    and invalid pages with their reasons under ``quarantine/city=...``. The loop
    is over the cities of the search areas, a table kept by hand.
    """
    areas = read_table(spark, tables_dir, "search_areas")
    cities = [r["city"] for r in areas.select("city").dropna().distinct().orderBy("city").collect()]
    written = {}
    for city in cities:
        folder = f"city={quote(city, safe='')}"
        at_home = city == home_city
        written[city] = run_refresh(
            spark,
            tables_dir,
            f"{root}/registry/{folder}",
            city=city,
            seed_table=seed_table if at_home else None,
            quarantine_root=f"{root}/quarantine/{folder}",
            use_permits=at_home,
        )
    return written


def run_rebuild(
    spark: SparkSession,
    tables_dir: str,
    registry_root: str,
    city: str = DEFAULT_CITY,
    seed_table: str | None = None,
    quarantine_root: str | None = None,
    strict: bool = False,
) -> str:
    """Rebuild the registry from the stored one and every landed crawl; write a new version.

    Invalid pages are quarantined; with ``strict`` the run fails on them."""
    stored = load_stored(spark, registry_root, seed_table)
    pages = read_table(spark, tables_dir, "search_pages")
    # Parsed once, for the quarantine table and for the rebuild.
    parsed = versions.cut_lineage(landed.parse_search_pages(pages, city))
    quarantined = _write_quarantine(parsed, quarantine_root or f"{registry_root.rstrip('/')}_quarantine")
    _check_strict(spark, quarantined, strict)
    rebuilt = rebuild_registry_frame(spark, tables_dir, stored, city, parsed=parsed)
    return reg.write_registry_csv(rebuilt, registry_root)


def export_registry(spark: SparkSession, typed: DataFrame, root: str) -> DataFrame:
    """Write the registry CSV as a new version and return what reads back from
    it, as text, with each row's 1-based position in id order."""
    path = reg.write_registry_csv(typed, root)
    back = reg.read_registry_csv(spark, path)
    return with_position(back, ["id"]).select("position", *REGISTRY_COLUMNS)


def seed_table(tables_dir: str) -> str:
    return table_path(tables_dir, "registry")
