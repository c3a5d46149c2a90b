"""Point-in-region join.

Spark has no spatial join, so it is composed from an equi-join and an exact
test. Each region's bounding box is cut into grid cells, larger ones for larger
regions, and each point falls in one cell of every size, so joining on the cell
finds every candidate region once, without pairing every point with every
region. Candidates are then checked against the box and the exact
boundary-inclusive polygon test. Adaptive query execution broadcasts the regions
if they are small and otherwise splits a hot cell such as a dense downtown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgewatch.functions.geometry import in_box, point_in_multipolygon

# Cell sizes in degrees. A region uses the smallest that cuts its longer side into
# at most CELLS_PER_SIDE cells; the largest does so for the whole globe.
CELL_SIZES = [0.01, 0.16, 2.56, 40.96]
CELLS_PER_SIDE = 16


def _cell(value: Column, size: Column) -> Column:
    return F.floor(value / size).cast("long")


def region_cells(regions: DataFrame, region_cols: list[str]) -> DataFrame:
    """One row per (region, grid cell) its bounding box touches; invalid regions dropped."""
    extent = F.greatest(F.col("max_lon") - F.col("min_lon"), F.col("max_lat") - F.col("min_lat"))
    fitting = F.filter(F.array(*map(F.lit, CELL_SIZES)), lambda size: extent <= size * CELLS_PER_SIDE)
    size = F.col("_size")
    xs = F.sequence(_cell(F.col("min_lon"), size), _cell(F.col("max_lon"), size))
    ys = F.sequence(_cell(F.col("min_lat"), size), _cell(F.col("max_lat"), size))
    keep = [*region_cols, "polygons", "min_lon", "min_lat", "max_lon", "max_lat", "_size"]
    sized = regions.filter(F.col("valid")).withColumn("_size", F.coalesce(F.get(fitting, F.lit(0)), F.lit(CELL_SIZES[-1])))
    return sized.select(*keep, F.explode(xs).alias("_cx")).select(*keep, "_cx", F.explode(ys).alias("_cy"))


def spatial_join(points: DataFrame, regions: DataFrame, region_cols: list[str], x: str = "lon", y: str = "lat") -> DataFrame:
    """Inner join of points to the scanned regions containing them.

    ``regions`` is the output of ``scan_regions``; ``region_cols`` are the
    region columns to carry (id and name). One output row per point and
    matching region; points on a boundary match, points in holes do not.
    """
    px, py = F.col(x), F.col(y)
    cells = [
        F.struct(F.lit(s).alias("_size"), _cell(px, F.lit(s)).alias("_cx"), _cell(py, F.lit(s)).alias("_cy"))
        for s in CELL_SIZES
    ]
    placed = points.filter(px.isNotNull() & py.isNotNull()).select("*", F.inline(F.array(*cells)))
    joined = placed.join(region_cells(regions, region_cols), ["_size", "_cx", "_cy"])
    hit = in_box(px, py, F.col("min_lon"), F.col("min_lat"), F.col("max_lon"), F.col("max_lat")) & point_in_multipolygon(
        F.col("polygons"), px, py
    )
    return joined.filter(hit).drop("_size", "_cx", "_cy", "polygons", "min_lon", "min_lat", "max_lon", "max_lat")


def count_in_regions(
    points: DataFrame, regions: DataFrame, id_col: str, name_col: str, out: str
) -> DataFrame:
    """Number of points inside each region; every region appears, zero when none."""
    matched = spatial_join(points, regions, [id_col])
    counts = matched.groupBy(id_col).agg(F.count(F.lit(1)).alias(out))
    return (
        regions.select(id_col, name_col)
        .join(counts, id_col, "left")
        .select(id_col, name_col, F.coalesce(out, F.lit(0)).cast("long").alias(out))
    )
