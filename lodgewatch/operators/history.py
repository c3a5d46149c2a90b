"""Listing history across crawls: presence, versions of title and reviews, activity.

All operators take per-crawl observations (one row per crawl and listing, as
from ``dedupe_crawl_listings``). Windows are partitioned by listing id, so a
window group holds one listing's observations, at most one per crawl.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CRAWL_ORDER = ["crawl_date", "crawl_id"]


def listing_presence_history(observations: DataFrame, crawl_dates: DataFrame) -> DataFrame:
    """First and last sighting of each listing, how often it was seen, and how
    many crawls ran between its first and last sighting.

    ``crawl_dates`` holds one row per crawl (crawl_id, crawl_date). Crawls in
    a date range are counted from cumulative counts per date, joined on the two
    end dates, so no range join is needed.
    """
    per_id = observations.groupBy("id").agg(
        F.min("crawl_date").alias("first_seen"),
        F.max("crawl_date").alias("last_seen"),
        F.count_distinct("crawl_id").alias("crawls_seen"),
    )
    per_day = crawl_dates.groupBy("crawl_date").agg(F.count_distinct("crawl_id").alias("_n"))
    upto = Window.orderBy("crawl_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = per_day.select(
        "crawl_date",
        F.sum("_n").over(upto).alias("_upto"),
        (F.sum("_n").over(upto) - F.col("_n")).alias("_before"),
    )
    starts = cumulative.select(F.col("crawl_date").alias("first_seen"), "_before")
    ends = cumulative.select(F.col("crawl_date").alias("last_seen"), "_upto")
    return (
        per_id.join(starts, "first_seen", "left")
        .join(ends, "last_seen", "left")
        .select(
            "id",
            "first_seen",
            "last_seen",
            "crawls_seen",
            (F.col("_upto") - F.col("_before")).cast("long").alias("crawls_since_first"),
        )
    )


def title_review_history(observations: DataFrame) -> DataFrame:
    """Slowly changing versions of each listing's title and review count.

    Consecutive observations with equal title and review count (nulls equal)
    form one version, valid from its first crawl date until the next version's.
    """
    ordered = Window.partitionBy("id").orderBy(*CRAWL_ORDER)
    prev_title = F.lag("title").over(ordered)
    prev_reviews = F.lag("review_count").over(ordered)
    first = F.row_number().over(ordered) == 1
    starts = observations.withColumn(
        "_starts",
        (first | ~(F.col("title").eqNullSafe(prev_title) & F.col("review_count").eqNullSafe(prev_reviews))).cast("int"),
    )
    numbered = starts.withColumn(
        "_version", F.sum("_starts").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    versions = numbered.groupBy("id", "_version").agg(
        F.min(F.struct(*CRAWL_ORDER, "title", "review_count")).alias("_first"),
        F.count(F.lit(1)).alias("crawls"),
    )
    by_version = Window.partitionBy("id").orderBy("_version")
    return versions.select(
        "id",
        F.col("_first.crawl_date").alias("valid_from"),
        F.lead(F.col("_first.crawl_date")).over(by_version).alias("valid_to"),
        F.col("_first.title").alias("title"),
        F.col("_first.review_count").alias("review_count"),
        "crawls",
    )


def reviews_last_12_months(observations: DataFrame) -> DataFrame:
    """Reviews gained by each listing in the year before its latest sighting.

    The base is the latest observation at least 365 days older than the
    latest one that has a review count.
    """
    latest = observations.groupBy("id").agg(F.max(F.struct(*CRAWL_ORDER, "review_count")).alias("_l"))
    latest = latest.select(
        "id", F.col("_l.crawl_date").alias("latest_date"), F.col("_l.review_count").alias("latest_reviews")
    )
    base = (
        observations.join(latest.select("id", "latest_date"), "id")
        .filter(
            (F.col("crawl_date") <= F.date_sub(F.col("latest_date"), 365)) & F.col("review_count").isNotNull()
        )
        .groupBy("id")
        .agg(F.max(F.struct(*CRAWL_ORDER, "review_count")).alias("_b"))
    )
    joined = latest.join(base, "id", "left")
    has_base = F.col("_b").isNotNull() & F.col("latest_reviews").isNotNull()
    return joined.select(
        "id",
        "latest_date",
        "latest_reviews",
        F.when(has_base, F.col("_b.crawl_date")).alias("base_date"),
        F.when(has_base, F.col("_b.review_count")).alias("base_reviews"),
        F.when(has_base, F.col("latest_reviews") - F.col("_b.review_count")).alias("gained"),
    )


def latest_reviews(review_pages: DataFrame) -> DataFrame:
    """(id, last_review_at): the newest dated review on any landed page of a listing."""
    newest = F.array_max(F.transform("reviews", lambda r: r["created_at"]))
    return review_pages.groupBy(F.col("listing_id").alias("id")).agg(F.max(newest).alias("last_review_at"))


def review_recency(observations: DataFrame) -> DataFrame:
    """When each listing last received a review, bracketed by crawl dates.

    Search results carry review counts, not review dates. The latest review
    happened after the crawl before the last rise of the count and no later than
    the crawl that saw the rise; a falling count means that reviews were removed.
    ``last_review_after`` is null when the count never rose after the first sighting.
    """
    counted = observations.filter(F.col("review_count").isNotNull())
    ordered = Window.partitionBy("id").orderBy(*CRAWL_ORDER)
    marked = counted.withColumn("_prev_date", F.lag("crawl_date").over(ordered)).withColumn(
        "_prev_count", F.lag("review_count").over(ordered)
    )
    rises = marked.filter(F.col("_prev_count").isNull() | (F.col("review_count") > F.col("_prev_count")))
    last_rise = rises.groupBy("id").agg(
        F.max(F.struct(*CRAWL_ORDER, "review_count", "_prev_date", "_prev_count")).alias("_r")
    )
    seen = observations.groupBy("id").agg(F.max("crawl_date").alias("last_seen"))
    return seen.join(last_rise, "id", "left").select(
        "id",
        F.col("_r.review_count").alias("reviews"),
        F.when(F.col("_r._prev_count").isNotNull(), F.col("_r._prev_date")).alias("last_review_after"),
        F.col("_r.crawl_date").alias("last_review_by"),
        "last_seen",
        F.when(F.col("_r._prev_count").isNotNull(), F.datediff("last_seen", F.col("_r.crawl_date")))
        .alias("days_since_last_review"),
    )


def crawl_merge_summary(stored_ids: DataFrame, observations: DataFrame, crawl_dates: DataFrame | None = None) -> DataFrame:
    """New, matched and stale listing counts of each crawl, in crawl order,
    against the ids known before it (the stored ones and earlier crawls').
    ``crawl_dates`` (crawl_id, crawl_date) lists every crawl to report.

    Each id's first appearance is found by one aggregation, the stored registry
    acting as a crawl before all others; counts of first appearances summed
    over earlier crawls give the number of known ids, so no crawl is compared
    with all earlier ones.
    """
    stored = stored_ids.select("id").distinct().select(
        "id", F.struct(F.lit(0).alias("_k"), F.lit(None).cast("date").alias("crawl_date"), F.lit(None).cast("long").alias("crawl_id")).alias("_at")
    )
    seen = observations.select(
        "id", F.struct(F.lit(1).alias("_k"), "crawl_date", "crawl_id").alias("_at")
    )
    first = stored.unionByName(seen).groupBy("id").agg(F.min("_at").alias("_at"))
    new_counts = first.groupBy(F.col("_at._k").alias("_k"), F.col("_at.crawl_date").alias("crawl_date"), F.col("_at.crawl_id").alias("crawl_id")).agg(F.count(F.lit(1)).alias("_new"))
    sizes = observations.groupBy("crawl_id").agg(F.max("crawl_date").alias("crawl_date"), F.count(F.lit(1)).alias("_n"))
    if crawl_dates is not None:
        # Every crawl gets a row, also one without any valid observation.
        every = crawl_dates.groupBy("crawl_id").agg(F.max("crawl_date").alias("crawl_date"))
        sizes = every.join(sizes.drop("crawl_date"), "crawl_id", "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    crawl_new = new_counts.filter(F.col("_k") == 1).select("crawl_id", "_new")
    crawl_rows = (
        sizes.join(crawl_new, "crawl_id", "left")
        .select(F.lit(1).alias("_k"), "crawl_date", "crawl_id", "_n", F.coalesce("_new", F.lit(0)).alias("_new"))
    )
    stored_row = new_counts.filter(F.col("_k") == 0).select(
        "_k", "crawl_date", "crawl_id", F.lit(0).cast("long").alias("_n"), "_new"
    )
    timeline = crawl_rows.unionByName(stored_row)
    earlier = Window.orderBy("_k", "crawl_date", "crawl_id").rowsBetween(Window.unboundedPreceding, -1)
    known = timeline.withColumn("_known", F.coalesce(F.sum("_new").over(earlier), F.lit(0)))
    return known.filter(F.col("_k") == 1).select(
        "crawl_id",
        "crawl_date",
        F.col("_new").cast("long").alias("new"),
        (F.col("_n") - F.col("_new")).cast("long").alias("matched"),
        (F.col("_known") - (F.col("_n") - F.col("_new"))).cast("long").alias("stale"),
    )


EARTH_RADIUS_M = 6_371_000.0
RELISTED_WITHIN_M = 250.0


def _cube(lat, lon) -> list:
    """The cube, with edges of ``RELISTED_WITHIN_M``, that a point on the globe lies in.
    Points that near each other are in the same or in touching cubes, also
    across the date line."""
    lat, lon = F.radians(lat), F.radians(lon)
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return [F.floor(a * (EARTH_RADIUS_M / RELISTED_WITHIN_M)) for a in axes]


def relisted_properties(listings: DataFrame, stored_ids: DataFrame, first_seen: DataFrame) -> DataFrame:
    """New listings with a vanished one of the same host at the same spot.

    ``listings`` is a registry, ``stored_ids`` has the ids that aren't new and
    ``first_seen`` (id, first_seen) the first sightings. A predecessor was last
    seen before the new listing was first seen, at most ``RELISTED_WITHIN_M``
    away; of several, the one seen last is named, then the nearest, then the
    smallest id. Listings meet by host and cube of space, so a host with very
    many listings is spread over its places.
    """
    placed = listings.select("id", "host_id", "lat", "lon", "last_seen").dropna(subset=["host_id", "lat", "lon"])
    new = placed.drop("last_seen").join(stored_ids, "id", "left_anti").join(first_seen, "id")
    for axis, cell in zip("xyz", _cube(F.col("lat"), F.col("lon"))):
        new = new.withColumn(f"_{axis}", F.explode(F.sequence(cell - 1, cell + 1)))
    # Of listings at one point that vanished on one day only the first can be named.
    old = placed.groupBy("host_id", "lat", "lon", "last_seen").agg(F.min("id").alias("previous_id"))
    x, y, z = _cube(F.col("lat"), F.col("lon"))
    old = old.select(
        "host_id", x.alias("_x"), y.alias("_y"), z.alias("_z"),
        F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), "previous_id", F.col("last_seen").alias("_gone"),
    )
    a, b = F.radians("lat"), F.radians("_lat")
    half = F.pow(F.sin((a - b) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(F.col("lon") - F.col("_lon")) / 2), 2)
    found = (
        new.join(old, ["host_id", "_x", "_y", "_z"])
        .filter(F.col("_gone") < F.col("first_seen"))
        .withColumn("distance_m", 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0)))))
        .filter(F.col("distance_m") <= RELISTED_WITHIN_M)
        .withColumn("gap_days", F.datediff("first_seen", "_gone"))
    )
    best = found.groupBy("id", "host_id", "first_seen").agg(F.min(F.struct("gap_days", "distance_m", "previous_id", "_gone")).alias("b"))
    return best.select(
        "id", "host_id", "first_seen", "b.previous_id", F.col("b._gone").alias("previous_last_seen"), "b.gap_days", "b.distance_m"
    )
