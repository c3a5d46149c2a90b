"""How long listings stay online, and how many a crawl misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodgewatch.sources.versions import cut_lineage


def listing_survival(observations: DataFrame, known: DataFrame, crawl_dates: DataFrame) -> DataFrame:
    """Kaplan-Meier curve of the days that new listings stay online, one per rental type.

    Only listings whose start is known count: not in ``known`` (ids) and not seen on the first
    of ``crawl_dates``. One still seen on the last date is unfinished. Any other ended on the
    first crawl date that it was missing from for good. Columns: type, days, at_risk,
    ended and survival, the share that stays longer. Each curve starts at 0 days.
    """
    dates = crawl_dates.select("crawl_date").distinct()
    # One row per crawl date.
    following = dates.select(
        F.col("crawl_date").alias("last_seen"), F.lead("crawl_date").over(Window.orderBy("crawl_date")).alias("gone")
    )
    lives = observations.groupBy("id").agg(
        F.min("crawl_date").alias("first_seen"),
        F.max("crawl_date").alias("last_seen"),
        F.min(F.struct("crawl_date", "crawl_id", "type"))["type"].alias("type"),
    )
    start = dates.agg(F.min("crawl_date")).first()[0]
    new = lives.join(known.select("id"), "id", "left_anti").filter(F.col("first_seen") > F.lit(start))
    lengths = new.join(F.broadcast(following), "last_seen").select(
        "type", F.datediff(F.coalesce("gone", "last_seen"), "first_seen").alias("days"), F.col("gone").isNotNull().alias("over")
    )
    # From here on one row per type and length.
    per_length = lengths.groupBy("type", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("over").alias("ended"))
    starts = lengths.select("type").distinct().select("type", F.lit(0).alias("days"), *[F.lit(0).cast("long").alias(c) for c in ("n", "ended")])
    counts = per_length.unionByName(starts).groupBy("type", "days").agg(F.sum("n").alias("n"), F.sum("ended").alias("ended"))
    longer = Window.partitionBy("type").orderBy(F.desc("days"))
    upto = Window.partitionBy("type").orderBy("days")
    at_risk = counts.withColumn("at_risk", F.sum("n").over(longer)).filter("ended > 0 or days = 0")
    return at_risk.select(
        "type", "days", "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(upto).alias("survival")
    )


def missed_listings(observations: DataFrame, crawls: DataFrame) -> DataFrame:
    """Estimate of the listings that were there in each crawl and tile, seen or not.

    Capture and recapture: a listing seen both before and after a crawl was there. The share
    of those that the crawl found tells how complete it is. Columns: crawl_id, area_id,
    tile_id, seen, known, found, and estimate with the bounds low and high of its 95 %
    interval (Chapman's estimator).

    ``observations`` has one row per crawl and listing with its area_id and tile_id;
    ``crawls`` one row per crawl with its crawl_date. A known listing that the crawl missed
    counts in the tile where it was seen last.
    """
    tile = ["area_id", "tile_id"]
    # One row per crawl.
    order = cut_lineage(crawls.select("crawl_id", F.row_number().over(Window.orderBy("crawl_date", "crawl_id")).alias("at")))
    by_listing = Window.partitionBy("id").orderBy("at")
    seen = observations.join(F.broadcast(order), "crawl_id").select(
        *tile, "at", F.lead("at").over(by_listing).alias("next"), F.lag("at").over(by_listing).isNotNull().alias("before")
    )
    # A listing missing from the crawls between two sightings adds 1 from the first of them
    # on and takes it off at the next sighting, whatever the number of crawls between.
    steps = F.when(
        F.col("next") > F.col("at") + 1,
        F.array(F.struct((F.col("at") + 1).alias("at"), F.lit(1).alias("step")), F.struct(F.col("next").alias("at"), F.lit(-1).alias("step"))),
    )
    changes = seen.select(*tile, F.inline(steps)).groupBy(*tile, "at").agg(F.sum("step").alias("step"))
    by_tile = Window.partitionBy(*tile).orderBy("at")
    missed = (
        changes.select(*tile, "at", F.sum("step").over(by_tile).alias("missed"), F.lead("at").over(by_tile).alias("until"))
        .filter("missed > 0")
        .select(*tile, "missed", F.explode(F.sequence(F.col("at"), F.col("until") - 1)).alias("at"))
    )
    found = seen.groupBy(*tile, "at").agg(
        F.count(F.lit(1)).alias("seen"), F.count_if(F.col("before") & F.col("next").isNotNull()).alias("found")
    )
    s, k, f = (F.col(c).cast("double") for c in ("seen", "known", "found"))
    estimate = (s + 1) * (k + 1) / (f + 1) - 1
    spread = 1.96 * F.sqrt((s + 1) * (k + 1) * (s - f) * (k - f) / ((f + 1) * (f + 1) * (f + 2)))
    zero = F.lit(0).cast("long")
    counts = found.join(missed, [*tile, "at"], "full_outer").select(
        *tile, "at", F.coalesce("seen", zero).alias("seen"), F.coalesce("found", zero).alias("found"), F.coalesce("missed", zero).alias("missed")
    )
    counts = counts.withColumn("known", F.col("found") + F.col("missed")).filter("known > 0")
    return counts.join(F.broadcast(order), "at").select(
        "crawl_id", *tile, "seen", "known", "found", estimate.alias("estimate"),
        F.greatest(s + k - f, estimate - spread).alias("low"), (estimate + spread).alias("high"),
    )
