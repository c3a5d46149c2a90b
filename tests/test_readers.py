"""Readers of landed CSV and GeoJSON copies, and small helpers."""

import json
import os

from pyspark.sql import functions as F

from lodgewatch.functions.geometry import make_point
from lodgewatch.operators.merge import union_batches
from lodgewatch.sources.geojson import read_geojson, scan_regions
from lodgewatch.sources.tables import read_csv_table


def test_csv_table_binds_by_name_and_types(spark, scratch):
    # A made-up landed sales file.
    path = os.path.join(scratch, "sales.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("SaleAmount,ParcelNumber,SaleDate,extra,sale_id\n")
        f.write("300,0001,2020/11/17 05:00:00+00,x,1\n")
        f.write(",,,y,2\n")
    df = read_csv_table(spark, path, "parcel_sales", {"SaleAmount": "sale_amount", "ParcelNumber": "parcel_number", "SaleDate": "sale_date"})
    rows = sorted(df.collect(), key=lambda r: r.sale_id)
    assert df.columns == ["sale_id", "parcel_number", "sale_date", "sale_amount", "street_number", "street_name"]
    assert (rows[0].sale_id, rows[0].parcel_number, rows[0].sale_amount, rows[0].street_name) == (1, "0001", 300, None)
    assert (rows[1].parcel_number, rows[1].sale_amount) == (None, None)


def test_geojson_files(spark, scratch):
    # Made-up GeoJSON files.
    folder = os.path.join(scratch, "geo")
    os.makedirs(folder)
    square = {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]}
    with open(os.path.join(folder, "bare.geojson"), "w") as f:
        json.dump({"type": "MultiPolygon", "coordinates": [square["coordinates"]]}, f)
    with open(os.path.join(folder, "many.geojson"), "w") as f:
        json.dump(
            {
                "type": "FeatureCollection",
                "features": [
                    {"type": "Feature", "properties": {"id": 5, "name": "Five"}, "geometry": square},
                    {"type": "Feature", "properties": {"name": "No geometry"}, "geometry": None},
                ],
            },
            f,
        )
    regions = read_geojson(spark, folder, "neighborhood_id")
    scanned = {r.name: r for r in scan_regions(regions).collect()}
    assert scanned["Five"].neighborhood_id == 5 and scanned["Five"].valid and scanned["Five"].vertex_count == 5
    assert scanned["No geometry"].valid is False
    bare = [r for r in scanned.values() if r.name is None]
    assert len(bare) == 1 and bare[0].polygon_count == 1 and bare[0].max_lon == 1.0


def test_union_batches_later_wins(spark):
    a = spark.createDataFrame([("1", "a1", 1), ("2", "a2", 2)], "id string, v string, n int")
    b = spark.createDataFrame([("2", "b2", None), ("3", "b3", 3)], "id string, v string, n int")
    got = {r.id: (r.v, r.n) for r in union_batches([a, b], ["id"]).collect()}
    assert got == {"1": ("a1", 1), "2": ("b2", None), "3": ("b3", 3)}


def test_make_point(spark):
    df = spark.createDataFrame([("-91.25", "44.5"), ("x", None)], "lon string, lat string")
    got = [tuple(r.p) for r in df.select(make_point(F.col("lon"), F.col("lat")).alias("p")).collect()]
    assert got == [(-91.25, 44.5), (None, None)]
