"""Landed search and detail responses.

Bodies are parsed once per landed row into Spark's VARIANT type. Field access
then reads the binary form without re-parsing the text. Rows that landed twice
are identical copies, so the raw bodies are never shuffled to remove them:
aggregations that ignore copies (max, min, count distinct) are used where
possible, and outputs keyed by page are de-duplicated after the body has been
reduced to a few small columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgewatch import DEFAULT_CITY
from lodgewatch.functions.text import review_count

SEARCH_RESULTS = "$.data.presentation.staysSearch.results.searchResults"
NEXT_CURSOR = "$.data.presentation.staysSearch.results.paginationInfo.nextPageCursor"

# The listing fields the jobs read; any other fields of a result are ignored.
LISTING_TYPE = (
    "struct<id:string,city:string,name:string,"
    "coordinate:struct<latitude:double,longitude:double>,"
    "roomTypeCategory:string,avgRatingLocalized:string>"
)

DETAIL_SECTIONS = "$.data.presentation.stayProductDetailPage.sections"
HOST_SECTIONS = DETAIL_SECTIONS + ".sbuiData.sectionConfiguration.root.sections"
NAME_SECTIONS = DETAIL_SECTIONS + ".sections"
HOST_SECTION_ID = "HOST_OVERVIEW_DEFAULT"
NAME_SECTION_ID = "MEET_YOUR_HOST"

PAGE_KEYS = ["page_id", "crawl_id", "crawl_date", "area_id", "tile_id", "page_no", "fetched_at", "landed_at"]


def _quarantine_reason(is_json: Column, readable: Column, entries: Column, city: str) -> Column:
    def lacks_city(lst):
        return lst.isNotNull() & lst["city"].isNull()

    def lacks_field(lst):
        return (lst["city"] == F.lit(city)) & (
            lst["id"].isNull()
            | lst["coordinate"]["latitude"].isNull()
            | lst["coordinate"]["longitude"].isNull()
            | lst["roomTypeCategory"].isNull()
        )

    return (
        F.when(~is_json, F.lit("unreadable"))
        .when(~readable, F.lit("no_results"))
        .when(F.exists(entries, lacks_city), F.lit("missing_city"))
        .when(F.exists(entries, lacks_field), F.lit("missing_field"))
    )


def parse_body(body: Column) -> Column:
    """The one JSON document that a page body is, or null.

    Text after the document, or a second one, makes the body unreadable, as does an
    object that has a key twice: which of its values holds is not defined.
    """
    documents = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$", "array<variant>")
    return F.when(F.size(documents) == 1, F.element_at(documents, 1))


def parse_search_pages(pages: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """Every landed search row with its parsed results.

    Adds ``entries`` (one struct per search result, null where the result holds
    no listing object), ``next_cursor`` and ``reason``: why the refresh cannot
    use the page, or null for a valid page. Copies are kept.
    """
    with_doc = pages.select(*PAGE_KEYS, parse_body(F.col("body")).alias("_doc"))
    parsed = with_doc.select(
        *PAGE_KEYS,
        F.col("_doc").isNotNull().alias("_json"),
        F.try_variant_get("_doc", SEARCH_RESULTS, "array<variant>").alias("_results"),
        F.try_variant_get("_doc", NEXT_CURSOR, "string").alias("next_cursor"),
    )
    with_entries = parsed.select(
        *PAGE_KEYS,
        "_json",
        "next_cursor",
        F.col("_results").isNotNull().alias("readable"),
        F.transform("_results", lambda e: F.try_variant_get(e, "$.listing", LISTING_TYPE)).alias("entries"),
    )
    return with_entries.select(
        *PAGE_KEYS,
        "readable",
        "entries",
        "next_cursor",
        _quarantine_reason(F.col("_json"), F.col("readable"), F.col("entries"), city).alias("reason"),
    )


def scan_search_pages(pages: DataFrame) -> DataFrame:
    """One row per landed page with its parse state, result count and cursor."""
    parsed = parse_search_pages(pages)
    return parsed.select(
        "page_id",
        "crawl_id",
        "area_id",
        "tile_id",
        "page_no",
        "fetched_at",
        "readable",
        F.when(F.col("readable"), F.size("entries")).alias("results"),
        F.when(F.col("readable"), F.size(F.filter("entries", lambda x: x.isNotNull()))).alias("listings"),
        "next_cursor",
    ).dropDuplicates(["page_id"])


def explode_listings(parsed: DataFrame) -> DataFrame:
    """One row per listing entry of every readable page (copies kept).

    Carries the page keys and the page's quarantine reason.
    """
    rows = parsed.select(*PAGE_KEYS, "reason", F.posexplode("entries").alias("position", "lst")).filter(
        F.col("lst").isNotNull()
    )
    return rows.select(
        "page_id",
        "position",
        "crawl_id",
        "crawl_date",
        "area_id",
        "tile_id",
        "page_no",
        "fetched_at",
        "landed_at",
        "reason",
        F.col("lst.id").alias("id"),
        F.col("lst.city").alias("city"),
        F.col("lst.name").alias("title"),
        F.col("lst.coordinate.latitude").alias("lat"),
        F.col("lst.coordinate.longitude").alias("lon"),
        F.col("lst.roomTypeCategory").alias("room_type"),
        F.col("lst.avgRatingLocalized").alias("rating_text"),
        review_count(F.col("lst.avgRatingLocalized")).alias("review_count"),
    )


FLATTEN_COLUMNS = [
    "page_id",
    "position",
    "crawl_id",
    "crawl_date",
    "area_id",
    "tile_id",
    "page_no",
    "fetched_at",
    "id",
    "city",
    "title",
    "lat",
    "lon",
    "room_type",
    "rating_text",
    "review_count",
]


def flatten_listings(pages: DataFrame) -> DataFrame:
    """One observation per listing entry of every readable page, all cities."""
    return explode_listings(parse_search_pages(pages)).select(*FLATTEN_COLUMNS).dropDuplicates(
        ["page_id", "position"]
    )


def validate_pages(pages: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """Landed pages the refresh cannot use, one row per page with the first reason."""
    return (
        parse_search_pages(pages, city)
        .filter(F.col("reason").isNotNull())
        .select("page_id", "crawl_id", "reason")
        .dropDuplicates(["page_id"])
    )


def _first_section(doc: Column, path: str, section_id: str) -> Column:
    sections = F.try_variant_get(doc, path, "array<variant>")
    matching = F.filter(sections, lambda s: F.try_variant_get(s, "$.sectionId", "string") == F.lit(section_id))
    return F.try_element_at(matching, F.lit(1))


def parse_detail_pages(details: DataFrame) -> DataFrame:
    """Every landed detail row with host id, host name and whether sections exist."""
    with_doc = details.select(
        "detail_id", "listing_id", "fetched_at", "landed_at", parse_body(F.col("body")).alias("_doc")
    )
    host = _first_section(F.col("_doc"), HOST_SECTIONS, HOST_SECTION_ID)
    name = _first_section(F.col("_doc"), NAME_SECTIONS, NAME_SECTION_ID)
    return with_doc.select(
        "detail_id",
        "listing_id",
        "fetched_at",
        "landed_at",
        F.coalesce(
            F.try_variant_get("_doc", DETAIL_SECTIONS, "map<string,variant>").isNotNull(), F.lit(False)
        ).alias("has_sections"),
        F.try_variant_get(host, "$.loggingData.eventData.pdpContext.hostId", "string").alias("host_id"),
        F.try_variant_get(name, "$.section.cardData.name", "string").alias("host_name"),
    )


def scan_detail_pages(details: DataFrame) -> DataFrame:
    """One row per landed detail page (copies once) with its host id and name."""
    return (
        parse_detail_pages(details)
        .select("detail_id", "listing_id", "fetched_at", "has_sections", "host_id", "host_name")
        .dropDuplicates(["detail_id"])
    )
