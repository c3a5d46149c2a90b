"""GeoJSON layers held as text columns: neighbourhood boundaries and streets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POLYGON = "array<array<array<double>>>"
MULTIPOLYGON = "array<array<array<array<double>>>>"
LINESTRING = "array<array<double>>"
MULTILINESTRING = "array<array<array<double>>>"


def _coord(p: Column, i: int) -> Column:
    return F.try_element_at(p, F.lit(i))


def _bounds(positions: Column):
    xs = F.transform(positions, lambda p: _coord(p, 1))
    ys = F.transform(positions, lambda p: _coord(p, 2))
    return F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)


def scan_regions(regions: DataFrame, id_col: str = "neighborhood_id", name_col: str = "name") -> DataFrame:
    """One row per region with its multipolygon, part counts and bounding box.

    A Polygon becomes a one-polygon multipolygon. Null, non-JSON or other
    geometry types give ``valid`` false and null derived columns.
    """
    doc = regions.select(id_col, name_col, F.try_parse_json("geometry").alias("_doc"))
    kind = F.try_variant_get("_doc", "$.type", "string")
    poly = F.try_variant_get("_doc", "$.coordinates", POLYGON)
    multi = F.try_variant_get("_doc", "$.coordinates", MULTIPOLYGON)
    shaped = doc.select(
        id_col,
        name_col,
        F.when((kind == "Polygon") & poly.isNotNull(), F.array(poly))
        .when(kind == "MultiPolygon", multi)
        .alias("polygons"),
    )
    positions = F.flatten(F.flatten("polygons"))
    min_x, min_y, max_x, max_y = _bounds(positions)
    return shaped.select(
        id_col,
        name_col,
        F.col("polygons").isNotNull().alias("valid"),
        "polygons",
        F.when(F.col("polygons").isNotNull(), F.size("polygons")).alias("polygon_count"),
        F.aggregate("polygons", F.lit(0), lambda acc, p: acc + F.size(p)).alias("ring_count"),
        F.aggregate(
            "polygons", F.lit(0), lambda acc, p: acc + F.aggregate(p, F.lit(0), lambda a, r: a + F.size(r))
        ).alias("vertex_count"),
        min_x.alias("min_lon"),
        min_y.alias("min_lat"),
        max_x.alias("max_lon"),
        max_y.alias("max_lat"),
    )


def scan_streets(streets: DataFrame) -> DataFrame:
    """One row per street with its lines, counts and bounding box."""
    doc = streets.select("street_id", "name", F.try_parse_json("geometry").alias("_doc"))
    kind = F.try_variant_get("_doc", "$.type", "string")
    line = F.try_variant_get("_doc", "$.coordinates", LINESTRING)
    multi = F.try_variant_get("_doc", "$.coordinates", MULTILINESTRING)
    shaped = doc.select(
        "street_id",
        "name",
        F.when((kind == "LineString") & line.isNotNull(), F.array(line))
        .when(kind == "MultiLineString", multi)
        .alias("lines"),
    )
    positions = F.flatten("lines")
    min_x, min_y, max_x, max_y = _bounds(positions)
    return shaped.select(
        "street_id",
        "name",
        "lines",
        F.when(F.col("lines").isNotNull(), F.size("lines")).alias("line_count"),
        F.aggregate("lines", F.lit(0), lambda acc, ln: acc + F.size(ln)).alias("vertex_count"),
        min_x.alias("min_lon"),
        min_y.alias("min_lat"),
        max_x.alias("max_lon"),
        max_y.alias("max_lat"),
    )


def read_geojson(spark, path: str, id_col: str, name_property: str = "name"):
    """Read GeoJSON files (FeatureCollection, Feature or bare geometry) into
    rows of (id, name, geometry text), the shape of the region and street tables.

    Each file is one JSON document, read whole by one task. Features take their
    id from ``properties.id`` or the feature ``id``, else from the file and the
    feature's position; the name from ``properties.<name_property>``.
    """
    docs = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("_file"), F.try_parse_json("value").alias("_doc")
    )
    kind = F.try_variant_get("_doc", "$.type", "string")
    features = F.when(kind == "FeatureCollection", F.try_variant_get("_doc", "$.features", "array<variant>")).when(
        kind == "Feature", F.array("_doc")
    ).otherwise(F.array(F.parse_json(F.to_json(F.struct(F.lit("Feature").alias("type"), F.col("_doc").alias("geometry"))))))
    rows = docs.select("_file", F.posexplode(features).alias("_pos", "_f"))
    given_id = F.coalesce(
        F.try_variant_get("_f", "$.properties.id", "bigint"), F.try_variant_get("_f", "$.id", "bigint")
    )
    fallback_id = F.abs(F.xxhash64("_file", "_pos"))
    geometry = F.try_variant_get("_f", "$.geometry", "variant")
    return rows.select(
        F.coalesce(given_id, fallback_id).alias(id_col),
        F.try_variant_get("_f", f"$.properties.{name_property}", "string").alias("name"),
        F.when(geometry.isNotNull() & ~F.is_variant_null(geometry), F.to_json(geometry)).alias("geometry"),
    )
