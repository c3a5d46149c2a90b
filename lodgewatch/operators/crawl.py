"""Crawl operators: search tiles, per-crawl observations and crawl audits.

A crawl searches every area tile by tile, page by page, and lands each response
as a row of ``search_pages``. These operators work on the landed rows only;
fetching is outside the library.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgewatch import DEFAULT_CITY
from lodgewatch.sources.pages import explode_listings, parse_search_pages
from lodgewatch.sources.versions import cut_lineage, fresh_dir, write_version

TILE_KEY = ["crawl_id", "area_id", "tile_id"]

# lg of the number of HyperLogLog buckets used for distinct listing estimates:
# exact while a group's ids fit the sketch's list and set modes (small groups),
# about 0.8% standard error beyond, at most 16 KB per group.
HLL_LG_K = 14


def tile_grid(areas: DataFrame) -> DataFrame:
    """Cut every search area into n x n tiles, walking from the north-east corner.

    Row i steps south by dlat and column j steps west by dlng. The arithmetic is
    applied as given even when an area lists its corners swapped.
    """
    n = F.col("subdivisions")
    steps = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    cells = areas.select("area_id", "ne_lat", "ne_lng", "sw_lat", "sw_lng", "subdivisions", F.explode(steps).alias("i"))
    cells = cells.select("*", F.explode(steps).alias("j"))
    dlat = F.abs(F.col("ne_lat") - F.col("sw_lat")) / n
    dlng = F.abs(F.col("ne_lng") - F.col("sw_lng")) / n
    tile_ne_lat = F.col("ne_lat") - dlat * F.col("i")
    tile_ne_lng = F.col("ne_lng") - dlng * F.col("j")
    return cells.select(
        "area_id",
        (F.col("i") * n + F.col("j")).cast("int").alias("tile_id"),
        tile_ne_lat.alias("tile_ne_lat"),
        tile_ne_lng.alias("tile_ne_lng"),
        (tile_ne_lat - dlat).alias("tile_sw_lat"),
        (tile_ne_lng - dlng).alias("tile_sw_lng"),
    )


def dedupe_crawl_listings(
    listing_rows: DataFrame, city: str = DEFAULT_CITY, page_columns: list[str] | None = None
) -> DataFrame:
    """One observation per listing per crawl for ``city``, from valid pages only.

    ``page_columns`` are further columns of the page it came from, such as its tile.

    The last arrival wins as a whole row: the greatest by area, tile, page,
    fetch time, page id and position. A max over a struct is combined map-side,
    so a listing repeated on many pages never gathers in one place.
    """
    valid = listing_rows.filter(F.col("reason").isNull() & (F.col("city") == F.lit(city)))
    winner = F.max(
        F.struct(
            "area_id",
            "tile_id",
            "page_no",
            "fetched_at",
            "page_id",
            "position",
            "crawl_date",
            "lat",
            "lon",
            "room_type",
            "title",
            "review_count",
        )
    ).alias("_w")
    return (
        valid.groupBy("crawl_id", "id")
        .agg(winner)
        .select(
            "crawl_id",
            "_w.crawl_date",
            "id",
            "_w.lat",
            "_w.lon",
            F.col("_w.room_type").alias("type"),
            "_w.title",
            "_w.review_count",
            *[F.col("_w")[c].alias(c) for c in page_columns or []],
        )
    )


def crawl_observations(
    pages: DataFrame, city: str = DEFAULT_CITY, page_columns: list[str] | None = None
) -> DataFrame:
    """Per-crawl observations straight from landed search pages."""
    return dedupe_crawl_listings(explode_listings(parse_search_pages(pages, city)), city, page_columns)


def crawls(pages: DataFrame) -> DataFrame:
    """One row per crawl with its date."""
    return pages.groupBy("crawl_id").agg(F.max("crawl_date").alias("crawl_date"))


def _tile_stats(parsed: DataFrame) -> DataFrame:
    last = F.max(F.struct("page_no", "fetched_at", "page_id", "next_cursor"))
    return parsed.groupBy(*TILE_KEY).agg(
        F.count_distinct("page_id").alias("pages"),
        F.max("page_no").alias("last_page_no"),
        last["next_cursor"].alias("last_cursor"),
    )


def _crawl_tiles(crawl_ids: DataFrame, tiles: DataFrame) -> DataFrame:
    """Every crawl paired with every tile of the fixed search grid."""
    return crawl_ids.crossJoin(tiles.select("area_id", "tile_id"))


def crawl_frontier(tiles: DataFrame, pages: DataFrame) -> DataFrame:
    """Per crawl and tile: pages landed, the last page and cursor, and completeness.

    A tile is complete once its last page carries no continuation cursor.
    Tiles without pages appear with zero pages and are incomplete.
    """
    return frontier_from_parsed(tiles, parse_search_pages(pages))


def frontier_from_parsed(tiles: DataFrame, parsed: DataFrame) -> DataFrame:
    """``crawl_frontier`` over pages already parsed by ``parse_search_pages``."""
    stats = _tile_stats(parsed)
    grid = _crawl_tiles(parsed.select("crawl_id").distinct(), tiles)
    joined = grid.join(stats, TILE_KEY, "left")
    pages_col = F.coalesce("pages", F.lit(0)).cast("long")
    return joined.select(
        *TILE_KEY,
        pages_col.alias("pages"),
        "last_page_no",
        "last_cursor",
        ((pages_col > 0) & F.col("last_cursor").isNull()).alias("complete"),
    )


def crawl_coverage(tiles: DataFrame, pages: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """Per crawl: pages landed and quarantined, refetched positions, tiles
    finished, and distinct listings seen in valid pages and in the city."""
    # Bodies are parsed once; every count below reads the stored parse.
    parsed = cut_lineage(parse_search_pages(pages, city))
    page_counts = parsed.groupBy("crawl_id").agg(
        F.max("crawl_date").alias("crawl_date"),
        F.count_distinct("page_id").alias("pages"),
        F.count_distinct(F.when(F.col("reason").isNotNull(), F.col("page_id"))).alias("bad_pages"),
    )
    refetched = (
        parsed.groupBy("crawl_id", "area_id", "tile_id", "page_no")
        .agg(F.count_distinct("page_id").alias("_fetches"))
        .groupBy("crawl_id")
        .agg(F.count(F.when(F.col("_fetches") > 1, F.lit(1))).alias("refetched"))
    )
    frontier = (
        frontier_from_parsed(tiles, parsed)
        .groupBy("crawl_id")
        .agg(
            F.count(F.lit(1)).alias("tiles"),
            F.count(F.when(F.col("complete"), F.lit(1))).alias("tiles_complete"),
        )
    )
    rows = explode_listings(parsed)
    listings = (
        rows.filter(F.col("reason").isNull())
        .groupBy("crawl_id")
        .agg(F.count_distinct("id").alias("listings"))
    )
    city_listings = dedupe_crawl_listings(rows, city).groupBy("crawl_id").agg(F.count(F.lit(1)).alias("city_listings"))
    out = page_counts
    for part in (refetched, frontier, listings, city_listings):
        out = out.join(part, "crawl_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "crawl_id",
        "crawl_date",
        "pages",
        "bad_pages",
        F.coalesce("refetched", zero).alias("refetched"),
        F.coalesce("tiles", zero).alias("tiles"),
        F.coalesce("tiles_complete", zero).alias("tiles_complete"),
        F.coalesce("listings", zero).alias("listings"),
        F.coalesce("city_listings", zero).alias("city_listings"),
    )


def late_landed_pages(pages: DataFrame) -> DataFrame:
    """Pages that landed after a later crawl had started landing.

    A crawl's first landing is the earliest ``landed_at`` of its pages. A page
    is late when it landed after the first landing of some later crawl, in
    (crawl_date, crawl_id) order. Each crawl carries the first landings of the
    crawls after it, so a page is judged within its own row.
    """
    per_crawl = pages.groupBy("crawl_id").agg(
        F.max("crawl_date").alias("crawl_date"), F.min("landed_at").alias("first_landing")
    )
    later = Window.orderBy(F.desc("crawl_date"), F.desc("crawl_id")).rowsBetween(Window.unboundedPreceding, -1)
    followed = per_crawl.select("crawl_id", F.collect_list("first_landing").over(later).alias("_later"))
    landed = pages.select("page_id", "crawl_id", "landed_at").dropDuplicates(["page_id"])
    overtaken_by = F.size(F.filter("_later", lambda first: first < F.col("landed_at"))).cast("long")
    return (
        landed.join(followed, "crawl_id")
        .select("page_id", "crawl_id", "landed_at", overtaken_by.alias("overtaken_by"))
        .filter(F.col("overtaken_by") > 0)
    )


def refetch_conflicts(pages: DataFrame) -> DataFrame:
    """Page positions fetched more than once in a crawl, and whether the fetches
    listed different listings."""
    position = ["crawl_id", "area_id", "tile_id", "page_no"]
    refetched = (
        pages.groupBy(*position)
        .agg(F.count_distinct("page_id").alias("_fetches"))
        .filter(F.col("_fetches") >= 2)
        .select(*position)
    )
    # Stored, so that their size is known before the join; then only the bodies
    # of refetched positions are parsed, once.
    spark = pages.sparkSession
    refetched = spark.read.parquet(write_version(refetched, fresh_dir(spark, "refetched")))
    parsed = cut_lineage(parse_search_pages(pages.join(refetched, position, "left_semi")))
    rows = explode_listings(parsed).filter(F.col("id").isNotNull())
    id_sets = rows.groupBy("page_id").agg(F.array_sort(F.collect_set("id")).alias("_ids"))
    fetches = (
        parsed.select(*position, "page_id")
        .dropDuplicates(["page_id"])
        .join(id_sets, "page_id", "left")
        .withColumn("_ids", F.coalesce("_ids", F.array().cast("array<string>")))
        .groupBy(*position)
        .agg(F.count(F.lit(1)).alias("fetches"), F.count_distinct("_ids").alias("_sets"))
        .filter(F.col("fetches") >= 2)
    )
    union = rows.groupBy(*position).agg(F.count_distinct("id").alias("ids_union"))
    return fetches.join(union, position, "left").select(
        *position,
        "fetches",
        (F.col("_sets") > 1).alias("differing"),
        F.coalesce("ids_union", F.lit(0)).cast("long").alias("ids_union"),
    )


def _approx_distinct(value: Column) -> Column:
    """Estimated number of distinct texts.

    Two values may share a place in a sketch, which shows in small groups, where
    the count is otherwise exact. A second sketch over other hashes tells them
    apart, so there the larger estimate holds.
    """
    first = F.hll_sketch_estimate(F.hll_sketch_agg(value, HLL_LG_K))
    second = F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("+"), value), HLL_LG_K))
    return F.when((first < 100) & (second < 100), F.greatest(first, second)).otherwise(first).cast("double")


def approx_distinct_listings_per_tile(pages: DataFrame) -> DataFrame:
    """Estimated distinct listings per crawl and tile, with exact page counts.

    HyperLogLog sketches merge map-side, so the estimate needs no shuffle of
    listing ids; while a tile holds few ids the sketch is still an exact list.
    """
    rows = explode_listings(parse_search_pages(pages))
    estimates = rows.groupBy(*TILE_KEY).agg(_approx_distinct(F.col("id")).alias("approx_listings"))
    page_counts = pages.groupBy(*TILE_KEY).agg(F.count_distinct("page_id").alias("pages"))
    return estimates.join(page_counts, TILE_KEY).select(*TILE_KEY, "pages", "approx_listings")


def approx_distinct_listings_per_crawl(pages: DataFrame) -> DataFrame:
    """Estimated distinct listings seen by each crawl, any city; zero for a
    crawl without readable listings."""
    rows = explode_listings(parse_search_pages(pages))
    estimates = rows.groupBy("crawl_id").agg(_approx_distinct(F.col("id")).alias("approx_listings"))
    return crawls(pages).join(estimates, "crawl_id", "left").select(
        "crawl_id", "crawl_date", F.coalesce("approx_listings", F.lit(0.0)).alias("approx_listings")
    )
