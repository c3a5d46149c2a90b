"""Nearest-neighbour join from points to named lines.

Points share the search: it runs once for the middle of each small tile that has points,
and a point is only measured against the lines that may be nearest somewhere in its tile.
So many points in a town cost little more than its area.

The middle first gets a bound: some ``k`` lines near it can't be further away than their
own sample points. Samples are looked up in grid cells of growing size, so a tile in
town is done after the smallest ones and a remote one searches on. Then only lines in
the cells within the bound are measured exactly.

Distances are metres in the plane that touches the globe at the point, with longitude
and latitude as straight axes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodgewatch.functions.geometry import METRES_PER_DEGREE, metres_to_segment
from lodgewatch.sources.versions import cut_lineage

# Cells for samples, in degrees: each ``SAMPLE_STEP`` times larger than the one before;
# the largest holds the globe. A cell has samples from as many smaller cells a side.
SAMPLE_CELLS = [0.001 * 8**i for i in range(7)]
SAMPLE_STEP = 8
# Cells for lines double in size from the smallest up to one that holds the globe.
SMALLEST_CELL = 0.001
LEVELS = 20
# A search looks at this many cells from the point to the edge of its bound, or one more.
CELLS_TO_BOUND = 4
# Side of a tile in degrees, and metres from its middle to a corner at most.
TILE = 0.001
TO_CORNER = TILE * METRES_PER_DEGREE * 0.7072
# Nearer to a pole, degrees of longitude differ too much within a tile: points search alone.
TILED_TO = 80.0
# The plane of a point differs from that of its tile's middle by less than 1 in 10,000, and
# rounding must not push a line just outside a bound.
ROUNDED = 1.0002
# Ends of a straight piece of a line.
PIECE = ["ax", "ay", "bx", "by"]


def _cell(value: Column, size: Column | float) -> Column:
    return F.floor(value / size).cast("long")


def line_segments(lines: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ax, ay, bx, by of every straight piece of the column ``lines``.

    A line of a single position is a piece without length.
    """
    line, n = F.col("line"), F.size("line")

    def piece(i: Column) -> Column:
        a, b = F.get(line, i), F.get(line, F.least(i + 1, n - 1))
        return F.struct(*[F.get(p, F.lit(j)).alias(c) for p, j, c in ((a, 0, "ax"), (a, 1, "ay"), (b, 0, "bx"), (b, 1, "by"))])

    pieces = F.transform(F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))), piece)
    return lines.select(*keys, F.explode("lines").alias("line")).filter(n > 0).select(*keys, F.inline(pieces)).dropna()


def _samples(segments: DataFrame, within: list[str], size: float, k: int) -> DataFrame:
    """Start points of at most ``k`` lines from every part of a cell."""
    part = [_cell(F.col(c), size / SAMPLE_STEP).alias(p) for c, p in (("ax", "_px"), ("ay", "_py"))]
    one = segments.groupBy(*within, *part, "name").agg(F.min(F.struct("ax", "ay")).alias("at"))
    few = Window.partitionBy(*within, "_px", "_py").orderBy("name")
    kept = one.withColumn("_n", F.row_number().over(few)).filter(F.col("_n") <= k)
    return kept.select(*within, "name", "at.*", _cell(F.col("at.ax"), size).alias("_cx"), _cell(F.col("at.ay"), size).alias("_cy"))


def _spread(df: DataFrame) -> DataFrame:
    """Store a small table in many parts, as each of its rows becomes many in the joins to come."""
    return cut_lineage(df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))


def _bounds(points: DataFrame, segments: DataFrame, within: list[str], k: int) -> DataFrame:
    """``points`` with ``bound``: metres within which their ``k`` nearest lines lie, or all if there are fewer."""
    found, left = [], points
    keys = [*within, "id", "lat", "lon"]
    for size in SAMPLE_CELLS:
        around = lambda c: F.explode(F.sequence(_cell(F.col(c), size) - 1, _cell(F.col(c), size) + 1))
        cells = left.withColumn("_cx", around("lon")).withColumn("_cy", around("lat"))
        away = metres_to_segment(*[F.col(c) for c in ("lat", "lon", "ax", "ay", "ax", "ay")])
        nearest = (
            cells.join(_spread(_samples(segments, within, size, k)), [*within, "_cx", "_cy"])
            .groupBy(*keys, "name").agg(F.min(away).alias("away"))
            .groupBy(*keys).agg(F.slice(F.sort_array(F.collect_list("away")), 1, k).alias("away"))
        )
        if size != SAMPLE_CELLS[-1]:
            nearest = nearest.filter(F.size("away") == k)
        done = cut_lineage(nearest.select(*keys, F.array_max("away").alias("bound")))
        found.append(done)
        left = _spread(left.join(done.select(*within, "id"), [*within, "id"], "left_anti"))
        if left.isEmpty():
            break
    return reduce(DataFrame.unionByName, found)


def _filed(segments: DataFrame, levels: list[int]) -> DataFrame:
    """``segments`` once for each cell they touch, at each of the levels.

    Long segments are cut to the size of a cell first, so that one across the map takes
    the cells along it, not all in its bounding box.
    """
    size = F.lit(SMALLEST_CELL) * F.pow(F.lit(2.0), F.col("_level"))
    dx, dy = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    cuts = F.greatest(F.lit(1), F.ceil(F.greatest(F.abs(dx), F.abs(dy)) / size)).cast("int")
    sized = segments.withColumn("_level", F.explode(F.array(*map(F.lit, levels)))).withColumn("_cuts", cuts)
    pieces = sized.withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_cuts") - 1)))

    def cells(start: str, length: Column) -> Column:
        ends = [_cell(F.col(start) + length * (F.col("_i") + i) / F.col("_cuts"), size) for i in (0, 1)]
        return F.explode(F.sequence(F.least(*ends), F.greatest(*ends)))

    placed = pieces.withColumn("_cx", cells("ax", dx)).withColumn("_cy", cells("ay", dy))
    return placed.drop("_i", "_cuts").distinct()


def _tiled(points: DataFrame) -> DataFrame:
    """``points`` with their tile's name and middle."""
    alone = F.abs("lat") > TILED_TO
    middle = lambda c: F.when(alone, F.col(c)).otherwise((_cell(F.col(c), TILE) + 0.5) * TILE)
    return points.withColumns({"mid_lat": middle("lat"), "mid_lon": middle("lon")}).withColumn(
        "tile", F.concat_ws(":", "mid_lat", "mid_lon")
    )


def _contenders(placed: DataFrame, candidates: DataFrame, within: list[str], k: int) -> DataFrame:
    """``distance_m`` of each point to the lines of its tile that may be among its ``k`` nearest.

    Those are no further away than the ``k`` lines nearest to the tile's middle can be from
    the point. Rows stay with their tile, so that points aren't dealt out again with every
    line near them.
    """
    tile = [*within, "tile"]
    nearest = (
        candidates.groupBy(*tile, "name").agg(F.min("from_middle").alias("away"))
        .groupBy(*tile).agg(F.array_max(F.slice(F.sort_array(F.collect_list("away")), 1, k)).alias("reach"))
    )
    away = metres_to_segment(*[F.col(c) for c in ("lat", "lon", *PIECE)])
    to_middle = metres_to_segment(*[F.col(c) for c in ("lat", "lon", "mid_lon", "mid_lat", "mid_lon", "mid_lat")])
    return (
        placed.join(nearest, tile).withColumn("reach", (F.col("reach") + to_middle) * ROUNDED + 0.001)
        .join(candidates, tile).withColumn("away", away).filter(F.col("away") <= F.col("reach"))
        .groupBy(*tile, "id", "name").agg(F.min("away").alias("distance_m"))
    )


def nearest_lines(points: DataFrame, lines: DataFrame, k: int, within: list[str] | None = None) -> DataFrame:
    """The ``k`` nearest lines of each point: id, rank, name and distance_m.

    ``points`` has id, lat and lon; ``lines`` has name and ``lines``, arrays of [lon, lat]
    positions. Rows of one name are one line. Equal distances go by name. Points with
    a null coordinate are left out. With ``within``, columns that both tables have, only
    lines that agree in them count, and the result has them too.
    """
    within = within or []
    segments = _spread(line_segments(lines, [*within, "name"]).distinct())
    placed = cut_lineage(_tiled(points.select(*within, "id", "lat", "lon").dropna(subset=["lat", "lon"])))
    middles = placed.select(*within, F.col("tile").alias("id"), F.col("mid_lat").alias("lat"), F.col("mid_lon").alias("lon")).distinct()
    bounds = _bounds(_spread(middles), segments, within, k)

    # A point's lines are at most twice its way to the middle further from there.
    to_point = F.when(F.abs("lat") > TILED_TO + TILE, 0.0).otherwise(TO_CORNER)
    bounds = bounds.withColumn("bound", (F.col("bound") + 2 * to_point) * ROUNDED + 0.001)
    dlat = F.col("bound") / METRES_PER_DEGREE
    dlon = F.least(dlat / F.abs(F.cos(F.radians("lat"))), F.lit(720.0))
    fitting = F.ceil(F.log2(F.greatest("_dlat", "_dlon") / (CELLS_TO_BOUND * SMALLEST_CELL)))
    level = F.least(F.greatest(fitting, F.lit(0)), F.lit(LEVELS)).cast("int")
    reach = _spread(
        bounds.withColumn("_dlat", dlat).withColumn("_dlon", dlon).withColumn("_level", level)
    )
    levels = sorted(r[0] for r in reach.select("_level").distinct().collect())
    size = F.lit(SMALLEST_CELL) * F.pow(F.lit(2.0), F.col("_level"))
    around = lambda c, d: F.explode(F.sequence(_cell(F.col(c) - F.col(d), size), _cell(F.col(c) + F.col(d), size)))
    # How far the cell is from the point, as a share of the bound on each axis.
    off = lambda c, d, cell: F.greatest(F.col(cell) * size - F.col(c), F.col(c) - (F.col(cell) + 1) * size, F.lit(0.0)) / F.col(d)
    cells = (
        reach.withColumn("_cx", around("lon", "_dlon")).withColumn("_cy", around("lat", "_dlat"))
        .filter(F.pow(off("lon", "_dlon", "_cx"), 2) + F.pow(off("lat", "_dlat", "_cy"), 2) <= 1)
    )
    away = metres_to_segment(*[F.col(c) for c in ("lat", "lon", *PIECE)])
    candidates = (
        cells.join(_spread(_filed(segments, levels or [0])), [*within, "_level", "_cx", "_cy"])
        .withColumn("from_middle", away).filter(F.col("from_middle") <= F.col("bound"))
        .select(*within, F.col("id").alias("tile"), "name", *PIECE, "from_middle").distinct()
    )
    measured = _contenders(placed, cut_lineage(candidates), within, k)
    order = Window.partitionBy(*within, "tile", "id").orderBy("distance_m", "name")
    ranked = measured.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(*within, "id", "rank", "name", "distance_m")
