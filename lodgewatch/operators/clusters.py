"""Clusters of points by density, whatever their shape.

A point with enough others near it is a core; cores near each other share a cluster, and
other points near a core join it. The map is cut into cells whose points are all near each
other. So the points of a full cell are cores without measuring anything, and cells, not
points, are linked to clusters. Only points of sparse cells, few in each, are measured
against those around them. Two full cells are linked by the first of their sample points
that are near each other; only where no samples are, their points are compared, and of
those only points whose samples leave it open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgewatch.operators.portfolios import connected_components
from lodgewatch.sources.versions import cut_lineage

EARTH_RADIUS = 6_371_000.0
# Parts of a cell along each side that have a sample point each.
PARTS = 8


def great_circle(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Metres between two points on a sphere."""
    half = lambda a, b: F.sin(F.radians(b - a) / 2)
    share = half(lat1, lat2) ** 2 + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2) ** 2
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(share, F.lit(1.0))))


def _apart(a: str, b: str) -> Column:
    return great_circle(*[F.col(f"{side}.{c}") for side in (a, b) for c in ("lat", "lon")])


def _columns_at(row: Column, side: float) -> Column:
    """Cells around the globe in a row of cells: few enough that each is at most ``side`` degrees wide."""
    nearest_equator = F.least(F.abs(row), F.abs(row + 1)) * side
    wide = F.ceil(360 * F.cos(F.radians(F.least(nearest_equator, F.lit(90.0)))) / side)
    return F.greatest(wide, F.lit(1)).cast("long")


def _placed(points: DataFrame, side: float) -> DataFrame:
    """``points`` with their cell (row, column) and the part of the cell that they are in."""
    row = F.floor(F.col("lat") / side).cast("long")
    across = (F.col("lon") + 180) / 360 * _columns_at(F.col("row"), side)
    part = lambda share: F.least(F.floor((share - F.floor(share)) * PARTS), F.lit(PARTS - 1))
    return points.withColumn("row", row).select(
        "*",
        F.pmod(F.floor(across).cast("long"), _columns_at(F.col("row"), side)).alias("column"),
        (part(F.col("lat") / side) * PARTS + part(across)).cast("int").alias("part"),
    )


def _around(cells: DataFrame, side: float, metres: float) -> DataFrame:
    """Pairs of a cell and every cell that a point within ``metres`` of one in it may be in, itself included."""
    degrees = F.lit(metres * 1.0001 / EARTH_RADIUS * 180 / 3.141592653589793)
    rows = F.ceil(degrees / side).cast("long")
    near = cells.select("row", "column", F.explode(F.sequence(F.col("row") - rows, F.col("row") + rows)).alias("near_row"))
    # The nearer pole decides how many degrees of longitude the metres may span.
    edge = F.greatest(*[F.abs(F.col(c) + i) for c in ("row", "near_row") for i in (0, 1)]) * side
    reach = F.sin(F.radians(degrees)) / F.cos(F.radians(F.least(edge, F.lit(90.0))))
    span = F.when((edge < 90) & (reach < 1), F.degrees(F.asin(reach))).otherwise(360.0)
    own, other = (_columns_at(F.col(c), side) for c in ("row", "near_row"))
    first = F.floor((F.col("column") / own - span / 360) * other).cast("long")
    last = F.floor(((F.col("column") + 1) / own + span / 360) * other).cast("long")
    # Once around at most.
    columns = F.sequence(first, F.least(last, first + other - 1))
    return near.select("row", "column", "near_row", F.explode(columns).alias("c")).select(
        "row", "column", "near_row", F.pmod("c", _columns_at(F.col("near_row"), side)).alias("near_column")
    )


def density_clusters(points: DataFrame, metres: float, least_points: int) -> DataFrame:
    """Cluster of each point that has one: id, cluster, core and listings, the cluster's size.

    ``points`` has id, lat and lon. A core has ``least_points`` points within ``metres``, itself
    included. A cluster is named by its smallest core id. A point that isn't a core joins
    its nearest core, the smallest id among equals, and links nothing. Points in no
    cluster and those without coordinates are left out.
    """
    # The corners of a cell are less than ``metres`` apart.
    side = metres / EARTH_RADIUS * 180 / 3.141592653589793 / 1.4143
    cell, near_cell = ["row", "column"], ["near_row", "near_column"]
    placed = cut_lineage(_placed(points.select("id", "lat", "lon").dropna(), side))
    sizes = cut_lineage(placed.groupBy(*cell).agg(F.count(F.lit(1)).alias("n")))
    around = cut_lineage(
        _around(sizes, side, metres)
        .join(sizes.select(*[F.col(c).alias(f"near_{c}") for c in cell], F.col("n").alias("near_n")), near_cell)
        .join(sizes, cell)
    )
    at = F.struct("lat", "lon").alias("at")
    here = placed.select("id", *cell, "part", at)
    there = placed.select(F.col("id").alias("near_id"), *[F.col(c).alias(n) for c, n in zip(cell, near_cell)], F.struct("lat", "lon").alias("near_at"))

    sparse = around.filter(F.col("n") < least_points)
    counted = (
        here.join(sparse, cell).join(there, near_cell).filter(_apart("at", "near_at") <= metres)
        .groupBy("id").agg(F.count(F.lit(1)).alias("near"))
        .filter(F.col("near") >= least_points).select("id")
    )
    full = here.join(sizes.filter(F.col("n") >= least_points), cell).select("id")
    core = cut_lineage(here.join(full.unionByName(counted), "id", "left_semi"))

    # Cells with cores are linked through samples: the smallest core of each part.
    name = lambda row, column: F.concat_ws(":", row, column)
    samples = core.groupBy(*cell, "part").agg(F.min(F.struct("id", "at"))["at"].alias("at"))
    other = lambda df: df.select(*[F.col(c).alias(f"near_{c}") for c in df.columns])
    pairs = around.select(*cell, *near_cell).filter(F.struct(*cell) < F.struct(*near_cell))
    # A part's points are at most a PARTS-th of the cell's diagonal from its sample.
    slack = 2 * metres / PARTS * 1.01
    measured = cut_lineage(
        samples.join(pairs, cell).join(other(samples), near_cell)
        .withColumn("apart", _apart("at", "near_at")).filter(F.col("apart") <= metres + slack)
        .select(*cell, "part", *near_cell, "near_part", "apart")
    )
    sure = measured.filter(F.col("apart") <= metres).select(*cell, *near_cell).distinct()
    open_ = measured.join(sure, [*cell, *near_cell], "left_anti")
    compared = (
        core.join(open_, [*cell, "part"]).join(other(core).drop("near_id"), [*near_cell, "near_part"])
        .filter(_apart("at", "near_at") <= metres).select(*cell, *near_cell).distinct()
    )
    edges = sure.unionByName(compared).select(name(*cell).alias("a"), name(*near_cell).alias("b"))
    labels = connected_components(edges, core.select(name(*cell).alias("node")))
    labelled = core.withColumn("node", name(*cell)).join(labels, "node").select("id", *cell, "at", "label")

    border = (
        here.join(core, "id", "left_anti").join(sparse, cell)
        .join(other(labelled), near_cell)
        .withColumn("apart", _apart("at", "near_at")).filter(F.col("apart") <= metres)
        .groupBy("id").agg(F.min(F.struct("apart", "near_id", "near_label"))["near_label"].alias("label"))
    )
    members = cut_lineage(
        labelled.select("id", "label", F.lit(True).alias("core")).unionByName(border.select("id", "label", F.lit(False).alias("core")))
    )
    clusters = members.groupBy("label").agg(
        F.min(F.when(F.col("core"), F.col("id"))).alias("cluster"), F.count(F.lit(1)).alias("listings")
    )
    return members.join(clusters, "label").select("id", "cluster", "core", "listings")
