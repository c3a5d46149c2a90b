"""Adaptive search tiles: split tiles whose searches hit the result cap.

A search returns at most a fixed number of results, so a dense tile hides
listings. Each tile whose landed results reach the cap is cut into 2 x 2
quadrants, and each quadrant is refined the same way, until every tile is
under the cap. A point's quadrant at depth d is the first d bits of its position
in the base tile (row and column of a 2^d x 2^d grid), so every round is one
aggregation and one equi-join with the tiles that are still to be judged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgewatch.sources.versions import cut_lineage

# Results one search returns at most: 15 pages of 18 results.
SEARCH_RESULT_CAP = 270

# Positions inside a base tile are whole numbers of this many bits: far finer than
# coordinates are, so listings that share a position can't be told apart.
POSITION_BITS = 40

BASE = ["crawl_id", "area_id", "tile_id"]


def _position(ne: Column, point: Column, span: Column) -> Column:
    """Steps from the north-east edge; points outside the tile are moved to its edge."""
    steps = F.lit(1 << POSITION_BITS)
    return F.least(F.greatest(F.floor((ne - point) / span * steps), F.lit(0)), steps - 1).cast("long")


def adaptive_tile_subdivision(tiles: DataFrame, listing_rows: DataFrame, cap: int = SEARCH_RESULT_CAP) -> DataFrame:
    """Final tiles of every crawl after splitting those at or over ``cap``.

    ``tiles`` is the base grid (``tile_grid``); ``listing_rows`` holds the
    listings each tile's search returned (crawl_id, area_id, tile_id, id, lat,
    lon). Returns one row per final tile: its base tile, depth, row and column
    inside the base tile, bounds, distinct listings, and ``over_cap`` for a tile
    at the cap that can't be split, as its listings share one position. The final
    tiles cover every base tile of the areas a crawl searched, those without
    listings included. Listings without coordinates count towards their base tile.
    """
    base = tiles.select(
        "area_id",
        "tile_id",
        "tile_ne_lat",
        "tile_ne_lng",
        (F.col("tile_ne_lat") - F.col("tile_sw_lat")).alias("_dlat"),
        (F.col("tile_ne_lng") - F.col("tile_sw_lng")).alias("_dlng"),
    )
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    points = cut_lineage(
        listing_rows.filter(F.col("id").isNotNull())
        .groupBy(*BASE, "id")
        .agg(F.min(F.when(located, F.struct("lat", "lon"))).alias("_at"))
        .join(base, ["area_id", "tile_id"])
        .select(
            *BASE,
            _position(F.col("tile_ne_lat"), F.col("_at.lat"), F.col("_dlat")).alias("_y"),
            _position(F.col("tile_ne_lng"), F.col("_at.lon"), F.col("_dlng")).alias("_x"),
        )
    )
    key = [*BASE, "depth", "row", "col"]

    def count(depth: int, rows: DataFrame) -> DataFrame:
        """Listings of each tile at a depth, and whether they are in more than one place."""
        cell = lambda c: F.coalesce(F.shiftright(c, POSITION_BITS - depth), F.lit(0)).cast("long")
        placed = rows.withColumns({"depth": F.lit(depth), "row": cell("_y"), "col": cell("_x")})
        apart = (F.min("_y") != F.max("_y")) | (F.min("_x") != F.max("_x"))
        return placed.groupBy(*key).agg(F.count(F.lit(1)).alias("listings"), apart.alias("_apart"))

    searched = listing_rows.select("crawl_id", "area_id").distinct().join(base.select("area_id", "tile_id"), "area_id")
    zero = F.lit(0).cast("long")
    wanted = searched.select(*BASE, F.lit(0).alias("depth"), zero.alias("row"), zero.alias("col"))
    finals, depth, rows = [], 0, points
    while True:
        found = cut_lineage(
            wanted.join(count(depth, rows), key, "left").withColumns(
                {"listings": F.coalesce("listings", zero), "_apart": F.coalesce("_apart", F.lit(False))}
            )
        )
        over = F.col("listings") >= cap
        finals.append(found.filter(~over | ~F.col("_apart")).select(*key, "listings", over.alias("over_cap")))
        dense = found.filter(over & F.col("_apart")).select(*key)
        if dense.limit(1).count() == 0:
            break
        depth += 1
        quadrants = F.array(*[F.struct(F.lit(r).alias("r"), F.lit(c).alias("c")) for r in (0, 1) for c in (0, 1)])
        wanted = dense.withColumn("_q", F.explode(quadrants)).select(
            *BASE,
            F.lit(depth).alias("depth"),
            (F.col("row") * 2 + F.col("_q.r")).cast("long").alias("row"),
            (F.col("col") * 2 + F.col("_q.c")).cast("long").alias("col"),
        )
        rows = points.filter(F.col("_y").isNotNull())
    result = reduce(DataFrame.unionByName, finals)
    shaped = result.join(base, ["area_id", "tile_id"])
    size_lat = F.col("_dlat") / F.pow(F.lit(2.0), F.col("depth"))
    size_lng = F.col("_dlng") / F.pow(F.lit(2.0), F.col("depth"))
    ne_lat = F.col("tile_ne_lat") - size_lat * F.col("row")
    ne_lng = F.col("tile_ne_lng") - size_lng * F.col("col")
    return shaped.select(
        *BASE,
        "depth",
        "row",
        "col",
        ne_lat.alias("ne_lat"),
        ne_lng.alias("ne_lng"),
        (ne_lat - size_lat).alias("sw_lat"),
        (ne_lng - size_lng).alias("sw_lng"),
        "listings",
        "over_cap",
    )
