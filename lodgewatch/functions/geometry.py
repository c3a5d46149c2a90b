"""Planar point-in-polygon tests as Spark higher-order expressions.

Geometry is held as nested arrays of ``[x, y]`` positions (x = longitude,
y = latitude): a multipolygon is ``array<array<array<array<double>>>>``
(polygons, rings, positions, coordinates). A point matches a multipolygon when
it lies on the boundary of any ring or inside any polygon, where inside is the
even-odd rule over all rings of that polygon, so holes are excluded while their
edges still match.

All arithmetic is done on coordinates relative to the point. Subtracting two
nearby doubles is exact, so a point on a vertex or on an axis-parallel edge is
detected exactly, without division.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of a degree of latitude.
METRES_PER_DEGREE = 111_320.0


def _edge_indexes(ring: Column) -> Column:
    n = F.size(ring)
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def _relative(ring: Column, i: Column, px: Column, py: Column):
    n = F.size(ring)
    a = F.get(ring, i)
    b = F.get(ring, (i + 1) % n)
    return (
        F.try_element_at(a, F.lit(1)) - px,
        F.try_element_at(a, F.lit(2)) - py,
        F.try_element_at(b, F.lit(1)) - px,
        F.try_element_at(b, F.lit(2)) - py,
    )


def _on_edge(ring: Column, px: Column, py: Column) -> Column:
    def test(i):
        ax, ay, bx, by = _relative(ring, i, px, py)
        cross = ax * by - ay * bx
        return (
            (cross == 0)
            & (F.least(ax, bx) <= 0)
            & (F.greatest(ax, bx) >= 0)
            & (F.least(ay, by) <= 0)
            & (F.greatest(ay, by) >= 0)
        )

    return F.exists(_edge_indexes(ring), test)


def _crossings(ring: Column, px: Column, py: Column) -> Column:
    """Number of ring edges crossed by the ray from the point towards +x."""

    def test(i):
        ax, ay, bx, by = _relative(ring, i, px, py)
        cross = ax * by - ay * bx
        straddles = (ay > 0) != (by > 0)
        right = F.when(by > ay, cross > 0).otherwise(cross < 0)
        return straddles & right

    return F.size(F.filter(_edge_indexes(ring), test))


def point_in_multipolygon(polygons: Column, x: Column, y: Column) -> Column:
    """True when (x, y) is inside or on the boundary of the multipolygon.

    Null polygons or a null coordinate give null, which filters as false.
    """

    def polygon_hit(poly):
        boundary = F.exists(poly, lambda ring: _on_edge(ring, x, y))
        inside = F.aggregate(poly, F.lit(0), lambda acc, ring: acc + _crossings(ring, x, y)) % 2 == 1
        return boundary | inside

    return F.exists(polygons, polygon_hit)


def in_box(x: Column, y: Column, min_x: Column, min_y: Column, max_x: Column, max_y: Column) -> Column:
    """Closed bounding-box test, the cheap filter before the exact one."""
    return (x >= min_x) & (x <= max_x) & (y >= min_y) & (y <= max_y)


def make_point(lon: Column, lat: Column) -> Column:
    """A WGS84 point ``struct<lon, lat>`` from text or numeric coordinates;
    unreadable coordinates give null fields."""
    return F.struct(lon.try_cast("double").alias("lon"), lat.try_cast("double").alias("lat"))


def metres_to_segment(lat: Column, lon: Column, ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Metres from a point to the nearest point of the segment from (ax, ay) to (bx, by).

    Measured in the plane that touches the globe at the point, x = longitude.
    """
    east = F.lit(METRES_PER_DEGREE) * F.cos(F.radians(lat))
    x, y = east * (ax - lon), METRES_PER_DEGREE * (ay - lat)
    dx, dy = east * (bx - ax), METRES_PER_DEGREE * (by - ay)
    length = dx * dx + dy * dy
    share = F.when(length > 0, F.least(F.greatest(-(x * dx + y * dy) / length, F.lit(0.0)), F.lit(1.0))).otherwise(0.0)
    return F.hypot(x + share * dx, y + share * dy)
