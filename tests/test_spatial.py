"""The grid spatial join against an exact brute-force point-in-polygon test."""

import json
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from lodgewatch.operators import spatial
from lodgewatch.plans import jobs
from lodgewatch.sources.geojson import scan_regions
from lodgewatch.sources.tables import read_table
from tests.conftest import data_dir


def _on_segment(p, a, b):
    (px, py), (ax, ay), (bx, by) = p, a, b
    cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    return cross == 0 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by)


def _inside_polygon(p, rings):
    px, py = p
    crossings = 0
    for ring in rings:
        n = len(ring)
        for i in range(n):
            a, b = ring[i], ring[(i + 1) % n]
            if _on_segment(p, a, b):
                return True
            (ax, ay), (bx, by) = a, b
            if (ay > py) != (by > py):
                x_cross = ax + (py - ay) * (bx - ax) / (by - ay)
                if px < x_cross:
                    crossings += 1
    return crossings % 2 == 1


def brute_force_matches(points, regions):
    out = set()
    for rid, polygons in regions:
        exact = [[[(Fraction(x), Fraction(y)) for x, y, *_ in ring] for ring in poly] for poly in polygons]
        for pid, x, y in points:
            p = (Fraction(x), Fraction(y))
            if any(_inside_polygon(p, poly) for poly in exact):
                out.add((pid, rid))
    return out


def _regions(spark, tables):
    rows = read_table(spark, tables, "neighborhoods").collect()
    out = []
    for r in rows:
        if r.geometry is None:
            continue
        g = json.loads(r.geometry)
        polys = [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
        out.append((r.neighborhood_id, polys))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_listing_neighborhoods_match_brute_force(spark, folder):
    tables = data_dir(folder)
    points = [(r.id, r.lon, r.lat) for r in jobs.scan_registry(spark, tables).collect() if r.lat is not None and r.lon is not None]
    want = brute_force_matches(points, _regions(spark, tables))
    got = {(r.id, r.neighborhood_id) for r in jobs.listing_neighborhoods(spark, tables).collect()}
    assert got == want


def test_regions_of_every_size_take_few_cells(spark):
    square = lambda x, y, side: json.dumps(
        {"type": "Polygon", "coordinates": [[[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]]}
    )
    sizes = [0.001, 0.05, 1.0, 30.0, 80.0]
    regions = scan_regions(
        spark.createDataFrame([(i, f"r{i}", square(-79.0, 5.0, side)) for i, side in enumerate(sizes)], "neighborhood_id long, name string, geometry string")
    )
    cells = spatial.region_cells(regions, ["neighborhood_id"]).groupBy("neighborhood_id").count().collect()
    assert len(cells) == len(sizes) and max(r["count"] for r in cells) <= (spatial.CELLS_PER_SIDE + 1) ** 2
    corners = [(i, -79.0 + side, 5.0 + side) for i, side in enumerate(sizes)]
    points = spark.createDataFrame([*corners, (9, -79.0, 5.0), (10, 10.0, 5.0)], "id long, lon double, lat double")
    found = {(r["id"], r["neighborhood_id"]) for r in spatial.spatial_join(points, regions, ["neighborhood_id"]).collect()}
    assert found == {(i, j) for i in range(5) for j in range(i, 5)} | {(9, j) for j in range(5)}


def test_grid_join_is_an_equi_join(spark):
    tables = data_dir("odd")
    points = jobs.scan_registry(spark, tables).select("id", "lat", "lon")
    regions = scan_regions(read_table(spark, tables, "neighborhoods"))
    plan = spatial.spatial_join(points, regions, ["neighborhood_id"])._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def _duck(sql_name, tables):
    import duckdb

    from lodgewatch.plans.reference_sql import reference_sql
    from tests.compare import TABLES

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{tables}/{t}.parquet')")
    rel = con.sql(reference_sql()[sql_name])
    return [dict(zip(rel.columns, row)) for row in rel.fetchall()]


def test_neighborhood_compliance_covers_every_status(spark):
    tables = data_dir("odd")
    rows = jobs.neighborhood_compliance(spark, tables).collect()
    hoods = read_table(spark, tables, "neighborhoods").count()
    assert len(rows) == 3 * hoods
    status = {r.id: r.status for r in jobs.compliance_status(spark, tables).collect()}
    matches = [(r.id, r.neighborhood_id) for r in jobs.listing_neighborhoods(spark, tables).collect()]
    for r in rows:
        assert r.listings == sum(1 for i, n in matches if n == r.neighborhood_id and status[i] == r.status)


def test_region_sales_counts_match_brute_force(spark):
    tables = data_dir("odd")
    report = jobs.region_sales(spark, tables).collect()
    listed = {r.neighborhood_id: r.listed_addresses for r in jobs.listings_per_region(spark, tables).collect()}
    for r in jobs.region_sales_counts(spark, tables).collect():
        mine = [s for s in report if s.neighborhood_id == r.neighborhood_id]
        assert r.listed_addresses == listed[r.neighborhood_id]
        assert r.recent_sales == len(mine)
        assert r.zero_amount_sales == sum(1 for s in mine if s.sale_amount == 0)
        assert r.listed_sold_addresses == len({(s.street_name, s.street_number) for s in mine})


def test_zoning_lookup_marks_listings_in_zones(spark):
    from lodgewatch.operators.zoning import zoning_requirement

    tables = data_dir("odd")
    classified = jobs._classified(spark, tables)
    # Downtown's rule is made to be pending, and all others to require registration.
    pending = F.when(F.col("name") != "Downtown", F.lit(True))
    regions = jobs._regions(spark, tables).withColumnRenamed("neighborhood_id", "zone_id")
    matches = {}
    for r in jobs.listing_neighborhoods(spark, tables).collect():
        matches.setdefault(r.id, set()).add(r.name)
    listings = {r.id: r for r in classified.collect()}
    found = {r.id: r for r in zoning_requirement(classified, regions.withColumn("registration_required", pending)).collect()}
    assert set(found) == set(listings)
    for i, r in found.items():
        ruled = matches.get(i, set()) - {"Downtown"}
        requires = True if ruled else None if matches.get(i) else False
        assert r.zones == sorted(ruled)
        assert r.requires_registration == requires
        lacks = None if listings[i].status == "gray" else not listings[i].approved
        expected = False if requires is False or lacks is False else None if requires is None or lacks is None else True
        assert r.unregistered_in_zone == expected
