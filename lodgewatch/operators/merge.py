"""Folding crawl observations into the stored registry without losing manual edits.

Stored rows win for everything a person may have corrected (coordinates, type,
address, comments); the crawl wins for what the site owns (title and review
count, even when the crawl gives null) and sets ``last_seen``. Rows are never
deleted.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgewatch.schemas import REGISTRY_COLUMNS, REGISTRY_TYPED

CRAWL_OWNED = ["title", "review_count"]


def resolve_crawl(pages: DataFrame, crawl_id: int | None = None) -> tuple[int, _dt.date]:
    """The crawl to refresh from and its date; by default the latest crawl.

    Only the two small key columns are aggregated, and only the chosen id and
    date come back to the driver, where they become literals that prune scans.
    """
    keys = pages.select("crawl_id", "crawl_date")
    if crawl_id is not None:
        keys = keys.filter(F.col("crawl_id") == F.lit(crawl_id))
    row = keys.agg(F.max(F.struct("crawl_date", "crawl_id")).alias("c")).first()
    if row is None or row["c"] is None:
        raise ValueError("no landed crawl" if crawl_id is None else f"crawl {crawl_id} has no landed pages")
    return int(row["c"]["crawl_id"]), row["c"]["crawl_date"]


def merge_snapshot(stored: DataFrame, observed: DataFrame, as_of) -> DataFrame:
    """Upsert one crawl's observations into the stored registry.

    ``observed`` holds one row per id (id, lat, lon, type, title, review_count).
    Adds ``change``: 'new', 'matched' or 'stale'. Applying the same crawl twice
    gives the same rows.
    """
    obs = observed.select(
        "id",
        F.lit(True).alias("_o"),
        *[F.col(c).alias(f"_o_{c}") for c in ("lat", "lon", "type", "title", "review_count")],
    )
    st = stored.select(*REGISTRY_COLUMNS, F.lit(True).alias("_s"))
    joined = st.join(obs, "id", "full_outer")
    in_s = F.col("_s").isNotNull()
    in_o = F.col("_o").isNotNull()
    day = F.lit(as_of).cast("date")

    def pick(c: str):
        field = REGISTRY_TYPED[c].dataType
        if c == "last_seen":
            return F.when(in_o, day).otherwise(F.col(c)).alias(c)
        if c in CRAWL_OWNED:
            return F.when(in_o, F.col(f"_o_{c}")).otherwise(F.col(c)).cast(field).alias(c)
        if c in ("lat", "lon", "type"):
            return F.when(in_s, F.col(c)).otherwise(F.col(f"_o_{c}")).cast(field).alias(c)
        return F.col(c).cast(field).alias(c)

    change = F.when(in_s & in_o, F.lit("matched")).when(in_o, F.lit("new")).otherwise(F.lit("stale"))
    return joined.select(*[pick(c) for c in REGISTRY_COLUMNS], change.alias("change"))


def accumulate_observations(observations: DataFrame) -> DataFrame:
    """Per id, the observation of its latest and of its earliest crawl.

    ``observations`` are per-crawl listing rows still carrying the page keys
    that decide the winner inside a crawl. Latest is a max over (crawl_date,
    crawl_id, area, tile, page, fetch time, page id, position); earliest is a min
    over (crawl_date, crawl_id) and then the same in-crawl winner, expressed by
    negating the numeric in-crawl keys. Both are associative, commutative and
    unaffected by copies, so folding crawls in any order, in any batches, or
    twice, gives the same state.
    """
    latest = F.max(
        F.struct(
            "crawl_date",
            "crawl_id",
            "area_id",
            "tile_id",
            "page_no",
            "fetched_at",
            "page_id",
            "position",
            "title",
            "review_count",
        )
    )
    earliest = F.min(
        F.struct(
            "crawl_date",
            "crawl_id",
            (-F.col("area_id")).alias("n_area"),
            (-F.col("tile_id")).alias("n_tile"),
            (-F.col("page_no")).alias("n_page"),
            (-F.unix_micros("fetched_at")).alias("n_fetched"),
            (-F.col("page_id")).alias("n_page_id"),
            (-F.col("position")).alias("n_position"),
            "lat",
            "lon",
            F.col("room_type").alias("type"),
        )
    )
    return observations.groupBy("id").agg(latest.alias("latest"), earliest.alias("earliest"))


def merge_accumulated(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine two accumulated states (as from ``accumulate_observations``)."""
    both = left.unionByName(right)
    return both.groupBy("id").agg(F.max("latest").alias("latest"), F.min("earliest").alias("earliest"))


def apply_accumulated(stored: DataFrame, accumulated: DataFrame) -> DataFrame:
    """The registry after every accumulated crawl, before derived columns.

    Observed ids take title, review count and last_seen from their latest
    crawl. Stored ids keep every other stored value; new ids take coordinates
    and type from their earliest crawl and have no address or comments.
    """
    acc = accumulated.select(
        "id",
        F.lit(True).alias("_o"),
        F.col("latest.title").alias("_o_title"),
        F.col("latest.review_count").alias("_o_review_count"),
        F.col("latest.crawl_date").alias("_o_last_seen"),
        F.col("earliest.lat").alias("_o_lat"),
        F.col("earliest.lon").alias("_o_lon"),
        F.col("earliest.type").alias("_o_type"),
    )
    st = stored.select(*REGISTRY_COLUMNS, F.lit(True).alias("_s"))
    joined = st.join(acc, "id", "full_outer")
    in_s = F.col("_s").isNotNull()
    in_o = F.col("_o").isNotNull()

    def pick(c: str):
        field = REGISTRY_TYPED[c].dataType
        if c in ("title", "review_count", "last_seen"):
            return F.when(in_o, F.col(f"_o_{c}")).otherwise(F.col(c)).cast(field).alias(c)
        if c in ("lat", "lon", "type"):
            return F.when(in_s, F.col(c)).otherwise(F.col(f"_o_{c}")).cast(field).alias(c)
        return F.col(c).cast(field).alias(c)

    return joined.select(*[pick(c) for c in REGISTRY_COLUMNS])


def union_batches(batches: list[DataFrame], key: list[str]) -> DataFrame:
    """Keyed union of result batches: on a key present in several, the row
    of the later batch wins as a whole."""
    if not batches:
        raise ValueError("no batches")
    columns = batches[0].columns
    payload = [c for c in columns if c not in key]
    tagged = None
    for ordinal, batch in enumerate(batches):
        part = batch.select(*key, F.struct(F.lit(ordinal).alias("_batch"), *payload).alias("_row"))
        tagged = part if tagged is None else tagged.unionByName(part)
    latest = tagged.groupBy(*key).agg(F.max("_row").alias("_row"))
    return latest.select(*key, *[F.col("_row")[c].alias(c) for c in payload]).select(*columns)
